import json
from pathlib import Path

import pytest

from playmart.cli import main
from playmart.queries import all_queries
from playmart.sources.feeds import LOG_KEYS
from tests.compare import assert_rows
from tests.feeds import EVENTS, write_feeds
from tests.rows import write_file, write_json_lines


def test_loads_maintains_and_queries_warehouse(spark, tmp_path, capsys):
    log_path, songs_path = write_feeds(tmp_path)
    target = str(tmp_path / "my warehouse")

    def run_cli(command, *options):
        main([command, "--target", target, *options])
        return capsys.readouterr().out

    run_cli("load", "--log", log_path, "--songs", songs_path, "--buckets", "2")
    assert run_cli("resume") == "wrote nothing\n"
    assert "|users     |1    |" in run_cli("audit")

    write_json_lines(tmp_path / "next/a.json", [{"event": {**EVENTS[0], "ts": 7_000}}])
    json_paths = [f"$.event.{key}" for key in LOG_KEYS]
    write_file(tmp_path / "paths.json", json.dumps({"jsonpaths": json_paths}))
    append_args = (
        "--log",
        str(tmp_path / "next"),
        "--paths",
        str(tmp_path / "paths.json"),
    )
    assert run_cli("append", *append_args) == "added 1 plays\n"

    run_cli("compact")
    assert run_cli("unused") == ""
    run_cli("publish", "--database", "music")
    assert (
        spark.table("music.songplays")
        .join(spark.table("music.time"), "start_time")
        .count()
        == 6
    )
    main(["query", "top_songs", "--data", target, "--output", str(tmp_path / "chart")])
    top_songs = spark.read.parquet(str(tmp_path / "chart"))
    assert_rows(
        top_songs.select("song_id", "plays"), [("SO1", 3), ("SO2", 1), ("SO3", 1)]
    )


def test_salvage_reports_malformed_records(spark, tmp_path, capsys):
    # The second line has an intentionally invalid status value.
    write_file(tmp_path / "log/a.json", '{"ts":1}\n{"status":"OK"}\n')
    main(
        [
            "salvage",
            "--target",
            str(tmp_path / "warehouse"),
            "--log",
            str(tmp_path / "log"),
        ]
    )
    assert "|bad_value|    status|    1|" in capsys.readouterr().out


def test_all_queries_are_documented():
    text = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    for name, query in all_queries().items():
        assert f"| `{name}` | {query.__doc__} |" in text


def test_lists_queries_and_rejects_unknown_query(capsys):
    main(["list"])
    assert "top_songs" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "."])

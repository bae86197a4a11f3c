import json
import os
from datetime import datetime

import pytest
from pyspark.sql.functions import substring_index

from playmart.ingest.compaction import compact_documents
from playmart.ingest.drift import profile_key_types
from playmart.ingest.inventory import build_folder_inventory
from playmart.session import session_settings
from playmart.sources.folders import read_documents, read_lines, read_numbered_lines
from tests.compare import assert_rows
from tests.rows import SONG_FILE_COLUMNS, create_dataframe, lines, write_file


def file_name():
    return substring_index("file_path", "/", -1)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    texts = [f"line {number}" if number % 7 else "" for number in range(1, 2_001)]
    write_file(tmp_path / "2020/02/big.json", "\n".join(texts) + "\n")
    write_file(tmp_path / "small.json", "only\rone")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        numbered_lines = read_numbered_lines(spark, str(tmp_path))
    assert_rows(
        numbered_lines.select(file_name(), "line_no", "line_text"),
        [
            ("small.json", 1, "only\rone"),
            *(("big.json", *line) for line in enumerate(texts, 1)),
        ],
    )


def test_multiline_song_file_is_read_as_one_document(spark, tmp_path):
    path = tmp_path / "A/B/C/song.json"
    write_file(path, '{\n  "title": "Tide"\n}\n')
    os.utime(path, (0, 1_583_020_800))
    documents = read_documents(spark, str(tmp_path))
    assert_rows(documents.drop("file_path"), [(datetime(2020, 3, 1), path.read_text())])


@pytest.mark.parametrize("name", ["missing", "empty"])
def test_folder_without_data_files_raises(spark, tmp_path, name):
    write_file(tmp_path / "empty/2020/_SUCCESS", "")
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path / name))


def test_inventory_lists_non_empty_files_recursively(spark, tmp_path):
    files = {
        "log/top.json": "{}\n \n{}",
        "log/2020/02/empty.json": "",
        "songs/A/B/C/song.json": '{\n"title":"é"}',
        "songs/A/blank.json": " \n",
    }
    for name, text in files.items():
        write_file(tmp_path / name, text)
    inventory = build_folder_inventory(
        spark, str(tmp_path / "log"), str(tmp_path / "songs")
    )
    assert_rows(
        inventory.withColumn("file_path", file_name()),
        [
            ("log", "top.json", 7, 2),
            ("song", "song.json", 15, 1),
            ("song", "blank.json", 2, 0),
        ],
    )


def test_compaction_preserves_all_keys_and_quarantines_malformed_documents(
    spark, tmp_path
):
    valid_docs = {
        "a": '{\r\n "title": "x\\ny", "lat": 41.10, "none": null, "more": {"k": [1]}\n}\n',
        'b"': "{ }",
        "c": '{"source_path": "stale", "year": 0, "none": null}',
    }
    # Intentionally malformed.
    malformed_docs = {"d": "{}{}", "e": "[1]"}
    rows = [
        (name, None, body)
        for name, body in {**valid_docs, **malformed_docs, "f": " "}.items()
    ]
    compacted = compact_documents(
        create_dataframe(spark, rows, **SONG_FILE_COLUMNS), str(tmp_path / "out")
    )

    records = [
        json.loads(row.line_text, parse_float=str) for row in compacted.collect()
    ]
    assert {record["source_path"]: record for record in records} == {
        name: {**json.loads(body, parse_float=str), "source_path": name}
        for name, body in valid_docs.items()
    }
    assert len(compacted.inputFiles()) == 1
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/set_aside")), malformed_docs.items()
    )


def test_drift_counts_duplicate_key_once_using_last_value(spark):
    raw = lines(spark, ['{"ts":"1","ts":2.5,"x":{}}', "{", "[]"])
    profile = profile_key_types(raw, "line_text", ["ts", "id"])
    assert_rows(
        profile.select("json_key", "json_type", "declared", "records"),
        [
            ("ts", "number", True, 1),
            ("x", "object", False, 1),
            ("id", "missing", True, 1),
        ],
    )

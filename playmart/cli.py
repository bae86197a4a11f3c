"""Command-line interface. Run `python -m playmart --help` for usage."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.ingest.admission import QUARANTINE, stage_with_quarantine
from playmart.ingest.inventory import build_folder_inventory
from playmart.maintenance.compaction import compact_tables
from playmart.maintenance.facts import append_delivery
from playmart.maintenance.nightly import load_new_files
from playmart.maintenance.privacy import erase_closed_accounts
from playmart.maintenance.retraction import retract_files
from playmart.plans import load
from playmart.quality.keys import audit_foreign_keys, audit_primary_keys
from playmart.queries import all_queries
from playmart.schemas import ALL_TABLES, STAGING_EVENTS, STAGING_SONGS, STAR_TABLES
from playmart.session import build_session
from playmart.sources.feeds import LOG_MAPPING, read_log_mapping
from playmart.sources.folders import read_numbered_lines
from playmart.sources.json_records import JsonMapping
from playmart.storage import files
from playmart.storage.warehouse import Warehouse

Command = Callable[[SparkSession, argparse.Namespace], None]

_OPTIONS = {
    "--target": {"required": True, "help": "the warehouse folder"},
    "--log": {
        "required": True,
        "help": "the folder tree of line-delimited JSON events",
    },
    "--songs": {"required": True, "help": "the folder tree of JSON song files"},
    "--paths": {"help": "a JSON file that lists the path of each log column"},
    "--mode": {"choices": ("overwrite", "append"), "default": "overwrite"},
    "--buckets": {
        "type": int,
        "help": "buckets of songplays and users (default: one per core)",
    },
    "--whole-numbers": {
        "action": "store_true",
        "help": "no decimals in durations and coordinates",
    },
    "--prefix": {
        "required": True,
        "help": "how the paths of the files to withdraw begin",
    },
    "--file-mib": {"type": int, "default": 128, "help": "the file size to aim at"},
    "--database": {"required": True, "help": "the catalog database to publish to"},
    "--data": {"required": True, "help": "a snapshot folder or a loaded warehouse"},
    "--output": {
        "help": "a new folder for the result as Parquet (default: show the first rows)"
    },
    "name": {"help": "one of the names that the `list` command prints"},
}


def _reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop and recreate the seven tables."""
    _require_deleted("the reset", load.reset(_warehouse(spark, args)))


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load both raw feeds into the staging tables."""
    load.stage(
        _warehouse(spark, args),
        args.log,
        args.songs,
        _resolve_log_mapping(spark, args),
        args.mode,
    )


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Populate the star schema from the staging tables."""
    load.transform(_warehouse(spark, args), args.mode, args.whole_numbers)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage and transform in a single resumable run."""
    feeds = args.log, args.songs, _resolve_log_mapping(spark, args)
    load.run(
        _warehouse(spark, args), *feeds, args.mode, whole_numbers=args.whole_numbers
    )


def _nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new files and update all seven tables."""
    feeds = args.log, args.songs, _resolve_log_mapping(spark, args)
    _write_or_show(load_new_files(_warehouse(spark, args), *feeds), args.output)


def _retract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retract log files loaded in error and delete the rows derived only from them."""
    matches_prefix = col("file_path").startswith(files.as_uri(spark, args.prefix))
    _write_or_show(retract_files(_warehouse(spark, args), matches_prefix), args.output)


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume an interrupted load."""
    written_tables = load.resume(_warehouse(spark, args))
    print("wrote", ", ".join(table.name for table in written_tables) or "nothing")


def _salvage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the valid lines of malformed log files and quarantine the rest."""
    warehouse = _warehouse(spark, args)
    lines = read_numbered_lines(spark, args.log)
    stage_with_quarantine(
        warehouse, lines, _resolve_log_mapping(spark, args), args.mode
    )
    warehouse.read(QUARANTINE).groupBy("outcome", "bad_column").count().show()


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage a log delivery and append its new rows to songplays, users and time."""
    warehouse = _warehouse(spark, args)
    load.stage_events(warehouse, args.log, _resolve_log_mapping(spark, args), "append")
    events = warehouse.read_last_append(STAGING_EVENTS)
    new_plays = append_delivery(warehouse, events, warehouse.read(STAGING_SONGS))
    print(f"added {new_plays.count()} plays")


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the data of users who closed their accounts."""
    warehouse = _warehouse(spark, args)
    erasure_report = erase_closed_accounts(warehouse)
    _write_or_show(erasure_report, args.output)
    if not erasure_report.filter("rows_left > 0").isEmpty():
        _require_deleted("the erasure", _find_unused_folders(warehouse))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact star schema tables fragmented by appends and restore their sort order."""
    _write_or_show(
        compact_tables(_warehouse(spark, args), args.file_mib * 2**20), args.output
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count primary key and foreign key violations."""
    tables = {table: _warehouse(spark, args).read(table) for table in STAR_TABLES}
    audit_primary_keys(tables).groupBy("table_name").count().show(truncate=False)
    audit_foreign_keys(tables, tables).groupBy("foreign_key").count().show(
        truncate=False
    )


def _inventory(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the files of both feeds with their sizes and record counts."""
    _write_or_show(build_folder_inventory(spark, args.log, args.songs), args.output)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the seven tables to the catalog under names that track the latest commit."""
    load.publish(_warehouse(spark, args), args.database)


def _list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print unused folders from earlier runs that are safe to delete."""
    for folder in _find_unused_folders(_warehouse(spark, args)):
        print(folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query."""
    _write_or_show(all_queries()[args.name](spark, args.data), args.output)


_COMMANDS: dict[str, tuple[Command, str]] = {
    "reset": (_reset, "--target --buckets"),
    "stage": (_stage, "--target --log --songs --paths --mode"),
    "transform": (_transform, "--target --mode --buckets --whole-numbers"),
    "load": (_load, "--target --log --songs --paths --mode --buckets --whole-numbers"),
    "nightly": (_nightly, "--target --log --songs --paths --buckets --output"),
    "retract": (_retract, "--target --prefix --output"),
    "resume": (_resume, "--target"),
    "salvage": (_salvage, "--target --log --paths --mode"),
    "append": (_append, "--target --log --paths"),
    "erase": (_erase, "--target --output"),
    "compact": (_compact, "--target --file-mib --output"),
    "audit": (_audit, "--target"),
    "inventory": (_inventory, "--log --songs --output"),
    "publish": (_publish, "--target --database"),
    "unused": (_list_unused, "--target"),
    "query": (_query, "name --data --output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(
        prog="playmart", description="A music warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="Print the ready-made queries.")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{query.__doc__}")
        return
    if args.command == "query" and args.name not in all_queries():
        parser.error(f"there is no query called {args.name}; see the `list` command")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    _COMMANDS[args.command][0](SparkSession.getActiveSession() or build_session(), args)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.target, getattr(args, "buckets", None))


def _resolve_log_mapping(spark: SparkSession, args: argparse.Namespace) -> JsonMapping:
    return read_log_mapping(spark, args.paths) if args.paths else LOG_MAPPING


def _find_unused_folders(warehouse: Warehouse) -> list[str]:
    return [
        folder for table in ALL_TABLES for folder in warehouse.unused_folders(table)
    ]


def _require_deleted(job: str, folders: Sequence[str]) -> None:
    """Exit with an error status if data that `job` should delete is still on disk."""
    if folders:
        raise SystemExit(
            "\n".join([f"{job} is incomplete until you delete:", *folders])
        )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)

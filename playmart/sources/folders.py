"""Read raw files recursively, as typed rows or as text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from playmart.operators.joins import lookup_join
from playmart.schemas import TableSpec
from playmart.sources.json_records import JsonMapping, parse_records, require_valid
from playmart.storage import files
from playmart.storage.scratch import materialize

# A folder to read recursively, or an explicit list of files.
Source = str | Sequence[str]

LINE_SEPARATOR = "\n"
# The record separator of JSON text sequences (RFC 7464). No JSON document can contain it.
DOCUMENT_SEPARATOR = "\x1e"

_LINES = ("_metadata.file_path", "value AS line_text")
_DOCUMENTS = (
    "_metadata.file_path",
    "timestampadd(MILLISECOND, unix_millis(_metadata.file_modification_time), "
    "TIMESTAMP_NTZ '1970-01-01 00:00:00') AS modified_at",
    "value AS body",
)


def scan_text(spark: SparkSession, source: Source, separator: str | None) -> DataFrame:
    """Read `source` into a `value` column, split on `separator` or one row per file if it is None.

    A folder without files is an error, because it usually means a mistyped path or a missed
    delivery, and loading it would silently empty the warehouse. As elsewhere in Spark, files and
    folders whose names start with `_` or `.` are treated as incomplete and skipped.
    """
    if not isinstance(source, str):
        source = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in source]
    elif not files.has_data_files(spark, source):
        raise FileNotFoundError(f"there are no files below {source}")
    wholetext = separator is None
    return spark.read.text(
        source, wholetext=wholetext, lineSep=separator, recursiveFileLookup=True
    )


def list_files(spark: SparkSession, folders: str | list[str]) -> DataFrame:
    """Return `path`, `length` and `file_path` (a URI) for each non-empty file under `folders`."""
    files_df = spark.read.load(folders, format="binaryFile", recursiveFileLookup=True)
    return files_df.select("path", "length", "_metadata.file_path")


def read_json_paths(
    spark: SparkSession, source: Source, mapping: JsonMapping
) -> DataFrame:
    """Read JSON lines as typed rows with their `file_path`, mapping columns by JSON path.

    An invalid record fails the job that evaluates the result.
    """
    parsed_df = parse_records(read_lines(spark, source), "line_text", mapping)
    return require_valid(parsed_df, [*mapping.table.columns, "file_path"])


def read_json_auto(
    spark: SparkSession, source: Source, table: TableSpec, bundled: bool = False
) -> DataFrame:
    """Read JSON documents as typed rows with their `file_path`, mapping columns by name.

    An invalid document fails the job that evaluates the result.
    """
    documents_df = read_documents(spark, source, bundled)
    parsed_df = parse_records(documents_df, "body", JsonMapping.by_name(table))
    return require_valid(parsed_df, [*table.columns, "file_path"])


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return `file_path` and `line_text` for each line in `source`."""
    return scan_text(spark, source, LINE_SEPARATOR).selectExpr(*_LINES)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines like `read_lines`, adding a 1-based `line_no` within each file.

    Large files are still read in parallel: lines are numbered within each block, then offset by
    the line count of the preceding blocks.
    """
    lines_df = materialize(
        scan_text(spark, folder, LINE_SEPARATOR).selectExpr(
            *_LINES,
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS tick",
        )
    )
    preceding_blocks = (
        Window.partitionBy("file_path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = zeroifnull(F.sum("lines").over(preceding_blocks)) - col("first_tick") + 1
    offsets_df = (
        lines_df.groupBy("file_path", "block")
        .agg(count("*").alias("lines"), F.min("tick").alias("first_tick"))
        .select("file_path", "block", offset.alias("shift"))
    )
    return lookup_join(lines_df, offsets_df, ["file_path", "block"]).selectExpr(
        "file_path", "tick + shift AS line_no", "line_text"
    )


def read_documents(
    spark: SparkSession, source: Source, bundled: bool = False
) -> DataFrame:
    """Return `file_path`, `modified_at` (UTC) and `body` for each document in `source`.

    Each file is read as one document regardless of its content. If `bundled` is set, files are
    read as JSON text sequences instead.
    """
    return scan_text(spark, source, DOCUMENT_SEPARATOR if bundled else None).selectExpr(
        *_DOCUMENTS
    )


def stream_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Streaming version of `read_lines`, with reader `options` such as `maxBytesPerTrigger`."""
    return _read_text_stream(spark, folder, LINE_SEPARATOR, options).selectExpr(*_LINES)


def stream_documents(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Streaming version of `read_documents`."""
    return _read_text_stream(spark, folder, None, options).selectExpr(*_DOCUMENTS)


def _read_text_stream(
    spark: SparkSession, folder: str, separator: str | None, options: dict[str, str]
) -> DataFrame:
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d").options(**options)
    wholetext = separator is None
    return reader.text(
        folder, wholetext=wholetext, lineSep=separator, recursiveFileLookup=True
    )

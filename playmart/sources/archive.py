"""Restore raw file trees from their Parquet archive.

A snapshot stores deliveries as tables with one row per log line or song file. Restoring them lets
the same jobs that load live folders run on an archived delivery.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, get, lit, regexp_extract, replace, split

from playmart.operators.sizing import task_count_by_size
from playmart.sources.folders import DOCUMENT_SEPARATOR, LINE_SEPARATOR
from playmart.storage import files


def to_single_line(text: Column | str) -> Column:
    """Replace line breaks with tabs; JSON treats the two alike, inside and outside strings."""
    return replace(replace(text, lit("\n"), lit("\t")), lit("\r"), lit("\t"))


def restore_log_files(lines_df: DataFrame, folder: str) -> str:
    """Write archived log lines partitioned by year and month folder, and return `folder`."""
    partition_cols = _folder_levels(2)
    df = lines_df.withColumns(partition_cols).select(
        *partition_cols, to_single_line("line_text")
    )
    df.write.partitionBy(*partition_cols).text(folder, lineSep=LINE_SEPARATOR)
    return folder


def restore_song_files(documents_df: DataFrame, folder: str) -> str:
    """Write archived song files partitioned by their three folder levels, and return `folder`.

    The songs in each folder are bundled into JSON text sequences, since creating one file per song
    would cost far more than loading it. Read them back with the `bundled` option.
    """
    # An embedded separator makes a body invalid JSON. Replacing it with another control character
    # keeps the record invalid without splitting it.
    body = replace("body", lit(DOCUMENT_SEPARATOR), lit("\x1f"))
    partition_cols = _folder_levels(3)
    partitioned_df = documents_df.repartitionByRange(
        task_count_by_size(documents_df), "file_path"
    )
    df = partitioned_df.withColumns(partition_cols).select(*partition_cols, body)
    df.write.partitionBy(*partition_cols).text(folder, lineSep=DOCUMENT_SEPARATOR)
    return folder


def restore_each_file(archive_df: DataFrame, folder: str) -> None:
    """Restore archived log or song files to their original paths, for jobs that track files."""
    files.make_folder(archive_df.sparkSession, folder)
    folder_uri = quote(files.qualify_path(archive_df.sparkSession, folder), safe=":/@")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, file_rows in groupby(rows, itemgetter("file_path")):
            if ".." in path.split("/"):
                raise ValueError(f"the archived path {path} leads out of its folder")
            fs.create_dir(f"{root}/{path}".rpartition("/")[0])
            with fs.open_output_stream(f"{root}/{path}", None, 2**16) as stream:
                stream.writelines(row["content"] for row in file_rows)
        return iter(())

    partitioned_df = archive_df.repartition("file_path")
    content = col("body")
    if "line_text" in archive_df.columns:
        partitioned_df = partitioned_df.sortWithinPartitions("file_path", "line_no")
        content = concat(to_single_line("line_text"), lit(LINE_SEPARATOR))
    content_df = partitioned_df.select(
        "file_path", content.cast("binary").alias("content")
    )
    content_df.mapInArrow(write_files, "unused int").write.format("noop").mode(
        "append"
    ).save()


def _folder_levels(depth: int) -> dict[str, Column]:
    """Return a column for each of the first `depth` folders below the feed root in `file_path`."""
    folder_names = split(regexp_extract("file_path", r"\A(.*)/", 1), "/")
    return {f"level_{level}": get(folder_names, level) for level in range(1, depth + 1)}

"""Compact single-song files into a few large files, which are far cheaper to list and open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    create_map,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    size,
    substr,
    to_json,
    try_parse_json,
    when,
)

from playmart.functions.text import JSON_WHITESPACE
from playmart.sources.archive import to_single_line
from playmart.sources.folders import LINE_SEPARATOR
from playmart.sources.json_records import with_members
from playmart.storage.scratch import materialize

SOURCE_KEY = "source_path"


def compact_documents(documents: DataFrame, output_path: str) -> DataFrame:
    """Write `documents` as JSON Lines under the new folder `output_path` and return the lines.

    Records go to `packed/` with an added `source_path` key. Bodies that are not a single JSON
    object are quarantined in the Parquet table `set_aside/`. The job fails if the number of lines
    read back differs from the number written.
    """
    line = when(isnotnull("members"), _inject_source_path()).alias("line")
    rejected_body = when(isnull("members"), col("body")).alias("body")
    parsed_documents = materialize(
        with_members(documents, "body").select("file_path", line, rejected_body)
    )
    valid_lines = parsed_documents.filter(isnotnull("line")).select("line")
    valid_lines.hint("rebalance").write.text(
        f"{output_path}/packed", lineSep=LINE_SEPARATOR
    )
    parsed_documents.filter(isnull("line")).drop("line").write.parquet(
        f"{output_path}/set_aside"
    )

    compacted = documents.sparkSession.read.text(
        f"{output_path}/packed", lineSep=LINE_SEPARATOR
    )
    expected_count = valid_lines.count()
    actual_count = compacted.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"packed {expected_count} records into {output_path} but read back {actual_count}"
        )
    return compacted.toDF("line_text")


def _inject_source_path() -> Column:
    """Add `source_path` to the JSON body, preserving the original text where possible."""
    source_entry = create_map(lit(SOURCE_KEY), col("file_path").cast("variant"))
    parsed = try_parse_json("body").cast("map<string, variant>")
    other_entries = map_filter(parsed, lambda key, _: key != SOURCE_KEY)
    body = to_single_line(btrim("body", lit(JSON_WHITESPACE)))
    spliced = concat(
        left(body, length(body) - 1), lit(","), substr(to_json(source_entry), lit(2))
    )
    cannot_splice = (size("members") == 0) | map_contains_key("members", SOURCE_KEY)
    return coalesce(
        when(cannot_splice, to_json(map_concat(other_entries, source_entry))), spliced
    )

"""Validate and stage log files, either quarantining invalid lines or rejecting whole files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from playmart.operators.joins import broadcast_or_salted_join
from playmart.schemas import TRACED_EVENTS, TableSpec
from playmart.sources.feeds import LOG_MAPPING, check_log_lines
from playmart.sources.json_records import (
    LOADED,
    JsonMapping,
    invalid_records,
    filter_valid_records,
)
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse, WriteMode

QUARANTINE = TableSpec(
    "quarantined_lines",
    {
        "file_path": "string",
        "line_no": "bigint",
        "line_text": "string",
        "outcome": "string",
        "bad_column": "string",
    },
)


def stage_with_quarantine(
    warehouse: Warehouse,
    lines: DataFrame,
    mapping: JsonMapping = LOG_MAPPING,
    mode: WriteMode = "overwrite",
) -> None:
    """Stage the valid numbered `lines` and quarantine the rest unchanged, with a failure reason."""
    parsed_lines = _parse_and_validate(lines, mapping)
    warehouse.write_all(
        {
            QUARANTINE: lambda: invalid_records(parsed_lines),
            TRACED_EVENTS: lambda: filter_valid_records(parsed_lines),
        },
        mode,
    )


def read_line_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each line's `stage_with_quarantine` outcome, with `ts` and `user_id` if staged."""
    staged = warehouse.read(TRACED_EVENTS).select(
        "file_path", "line_no", lit(LOADED).alias("outcome"), "ts", "user_id"
    )
    quarantined = warehouse.read(QUARANTINE).drop("line_text")
    return quarantined.unionByName(staged, allowMissingColumns=True)


def stage_valid_files(
    warehouse: Warehouse,
    lines: DataFrame,
    mapping: JsonMapping = LOG_MAPPING,
    mode: WriteMode = "overwrite",
) -> DataFrame:
    """Stage files with no invalid lines and return the validation result for every file."""
    parsed_lines = _parse_and_validate(lines, mapping)
    invalid_line_no = when(col("outcome") != LOADED, col("line_no"))
    # Files with only blank lines have no parsed rows, but still need a validation result.
    validation_results = materialize(
        parsed_lines.unionByName(lines.select("file_path"), allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            count("outcome").alias("records"),
            count(invalid_line_no).alias("invalid_records"),
            F.min(invalid_line_no).alias("first_invalid_line"),
        )
        .withColumn("accepted", col("invalid_records") == 0)
    )
    rejected_files = validation_results.filter("NOT accepted").select("file_path")
    accepted_lines = broadcast_or_salted_join(
        parsed_lines, rejected_files, ["file_path"], "left_anti"
    )
    warehouse.write(TRACED_EVENTS, accepted_lines, mode)
    return validation_results


def _parse_and_validate(lines: DataFrame, mapping: JsonMapping) -> DataFrame:
    """Parse `lines` and materialize them for reuse, keeping raw text only for invalid lines."""
    raw_if_invalid = when(col("outcome") != LOADED, col("line_text"))
    return materialize(
        check_log_lines(lines, mapping).withColumn("line_text", raw_if_invalid)
    )

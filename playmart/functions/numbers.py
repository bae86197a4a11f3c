"""Strict numeric parsing that behaves the same with ANSI mode on or off."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, struct, trim, when

from playmart.functions.text import is_blank

INTEGER_TYPES = ("int", "bigint")
INTEGER_PATTERN = r"\A-?\d+\z"
NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def try_parse_number(text: Column, sql_type: str) -> Column:
    """Parse `text` as `sql_type`, returning null if it is malformed or out of range.

    A plain cast would also accept `NaN`, `1d` and padded text. Decimals round half away from zero.
    """
    pattern = INTEGER_PATTERN if sql_type in INTEGER_TYPES else NUMBER_PATTERN
    number = when(text.rlike(pattern), text).try_cast(sql_type)
    return (
        when(F.abs(number) <= sys.float_info.max, number)
        if sql_type == "double"
        else number
    )


def parse_number_strict(col_name: str, sql_type: str) -> Column:
    """Parse a string column as `sql_type`; blanks become null and invalid values fail the job."""
    parse_error = raise_error(
        concat(lit(f"{col_name} is not a {sql_type}: "), col_name)
    )
    return when(
        ~is_blank(col_name),
        coalesce(try_parse_number(trim(col_name), sql_type), parse_error),
    )


def parse_coordinates(latitude_col: str, longitude_col: str, sql_type: str) -> Column:
    """Parse two string columns into a (latitude, longitude) struct; null if either is invalid."""
    latitude = try_parse_number(trim(latitude_col), sql_type)
    longitude = try_parse_number(trim(longitude_col), sql_type)
    return when(
        latitude.between(-90, 90) & longitude.between(-180, 180),
        struct(latitude.alias("latitude"), longitude.alias("longitude")),
    )

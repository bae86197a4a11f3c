from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from playmart.functions import time
from playmart.functions.events import delivery_date
from playmart.functions.numbers import parse_number_strict, try_parse_number
from playmart.functions.text import normalise_text
from tests.compare import assert_rows
from tests.rows import create_dataframe

CALENDAR_CASES = [
    # ts, start_time, hour, day, ISO week, month, year, weekday
    (1541894400000, datetime(2018, 11, 11), 0, 11, 45, 11, 2018, 0),
    (1542499199999, datetime(2018, 11, 17, 23, 59, 59), 23, 17, 46, 11, 2018, 6),
    (1546214400000, datetime(2018, 12, 31), 0, 31, 1, 12, 2018, 1),
    (1609459200000, datetime(2021, 1, 1), 0, 1, 53, 1, 2021, 5),
    (1582977600000, datetime(2020, 2, 29, 12), 12, 29, 9, 2, 2020, 6),
    # This wall-clock time falls in a daylight saving gap in the session time zone.
    (1520735400000, datetime(2018, 3, 11, 2, 30), 2, 11, 10, 3, 2018, 0),
    (0, datetime(1970, 1, 1), 0, 1, 1, 1, 1970, 4),
    (-1500, datetime(1969, 12, 31, 23, 59, 59), 23, 31, 1, 12, 1969, 3),
    (None,) * 8,
]


def test_calendar_fields_are_utc(spark):
    timestamp = time.epoch_ms_to_timestamp("ts")
    df = create_dataframe(spark, CALENDAR_CASES, ts="bigint")
    assert_rows(
        df.select("ts", timestamp, *time.calendar_fields(timestamp).values()),
        CALENDAR_CASES,
    )


def test_timestamps_just_before_epoch_fall_in_1969(spark):
    df = create_dataframe(spark, [(-1,)], ts="bigint").select(
        time.utc_date("ts"), time.hour_start("ts"), time.week_start(time.utc_date("ts"))
    )
    assert_rows(
        df, [(date(1969, 12, 31), datetime(1969, 12, 31, 23), date(1969, 12, 29))]
    )


def test_normalise_text_preserves_accents_and_non_ascii_spaces(spark):
    cases = [
        (" Café \t\n NOIR ", "café noir"),
        ("A B", "a b"),
        ("ΟΔΟΣ", "οδος"),
        ("\t", ""),
        (None, None),
    ]
    assert_rows(
        create_dataframe(spark, cases, text="string").select(
            "text", normalise_text("text")
        ),
        cases,
    )


@pytest.mark.parametrize(
    ("sql_type", "accepted", "refused"),
    [
        (
            "int",
            {"007": 7, "-2147483648": -(2**31)},
            ["+1", "1.0", " 1", "1\n", "2147483648", "١"],
        ),
        (
            "double",
            {"1e3": 1000.0, "-.5": -0.5},
            ["NaN", "Infinity", "1e999", "1d", "0x10", ""],
        ),
        (
            "decimal(18,5)",
            {"-0.000005": Decimal("-0.00001"), "1E2": 100},
            ["1e13", "3:41"],
        ),
    ],
)
def test_try_parse_number_accepts_only_valid_numbers(
    spark, sql_type, accepted, refused
):
    cases = [*accepted.items(), *((text, None) for text in refused)]
    df = create_dataframe(spark, cases, text="string")
    assert_rows(df.select("text", try_parse_number(col("text"), sql_type)), cases)


def test_parse_number_strict_reports_invalid_value(spark):
    df = create_dataframe(spark, [("north",)], latitude="string")
    with pytest.raises(SparkRuntimeException, match="latitude is not a double: north"):
        df.select(parse_number_strict("latitude", "double")).collect()


def test_delivery_date_is_parsed_from_file_name_prefix(spark):
    cases = [
        ("log/2020/02/2020-02-29-events.json", date(2020, 2, 29)),
        ("log/2020-02-29/events.json", None),
        ("log/2019-02-29-events.json", None),
        ("x2020-02-29.json", None),
    ]
    assert_rows(
        create_dataframe(spark, cases, file_path="string").select("*", delivery_date()),
        cases,
    )

"""Test the strict JSON parser. All records are synthetic, and many are intentionally malformed."""

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from playmart.schemas import STAGING_EVENTS, TableSpec
from playmart.sources.feeds import LOG_KEYS, check_log_lines, parse_events
from playmart.sources.json_records import JsonMapping, parse_records
from tests.compare import assert_rows
from tests.rows import lines

MALFORMED_RECORDS = [
    '{"ts":1}{"ts":2}',
    '{"ts":1},{"ts":2}',
    '{"ts":1},',
    '{"ts":1,}',
    '{"ts":1} trailing',
    '{"ts":1}]',
    '{"ts":1},{}]}',
    "{'ts':1}",
    "{ts:1}",
    '{"ts":01}',
    '{"other":NaN}',
    '{"other":"raw\ttab"}',
    '{"artist":"\\q,"ts":1}',
    '{"ts":1 /* note */}',
    '{"artist":"cut',
    '[{"ts":1}]',
    '"text"',
    "null",
    " ",
]
JSON_VALUES = [
    *(
        "null",
        "true",
        '""',
        '" "',
        '"text"',
        '"\\u00e9\\/\\""',
        '"{}"',
        '"[1]"',
        '"12, 3]"',
    ),
    *(
        "0",
        "-0",
        "7",
        '"7"',
        '"-007"',
        '"+7"',
        '" 7"',
        "7.0",
        "1e2",
        "41.10",
        "-0.0",
        "1E+400",
    ),
    *("2147483647", "2147483648", "9223372036854775807", "9223372036854775808"),
    *(
        "0.000005",
        "0.00000499999999999999999",
        "1234567890123.12345",
        "9999999999999.999995",
    ),
    *("{}", "[]", '{"a":1,"a":[2.50]}', '"NaN"'),
]


def expected_value(value, sql_type):
    """Apply the load's casting rules in plain Python; raise ValueError for an invalid value."""
    if isinstance(value, dict | list):
        raise ValueError(value)
    text = json.dumps(value) if isinstance(value, bool) else value
    if text is None or sql_type == "string":
        return text
    if text == "":
        return None
    if sql_type in ("int", "bigint"):
        limit = 2**31 if sql_type == "int" else 2**63
        if re.fullmatch(r"-?\d+", text) and -limit <= int(text) < limit:
            return int(text)
    elif re.fullmatch(r"[-+.eE\d]+", text) and math.isfinite(float(text)):
        if sql_type == "double":
            return float(text)
        rounded = Decimal(text).quantize(Decimal("0.00001"), ROUND_HALF_UP)
        if abs(rounded) < 10**13:
            return rounded
    raise ValueError(text)


def expected_record(text):
    try:
        record = json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed", None, None
    values = []
    for key, (name, sql_type) in zip(LOG_KEYS, STAGING_EVENTS.columns.items()):
        try:
            values.append(expected_value(record.get(key), sql_type))
        except ValueError:
            return "bad_value", name, None
    return "loaded", None, values


def generate_random_record(rng):
    keys = rng.choices([*LOG_KEYS, "TS", "extra"], k=rng.randint(0, 3))
    text = "{" + " , ".join(f'"{key}": {rng.choice(JSON_VALUES)}' for key in keys) + "}"
    if rng.random() < 0.4:
        position = rng.randrange(len(text))
        noise = rng.choice(["", *'{}[]",:\\1.-e\t'])
        text = text[:position] + noise + text[position + rng.randint(0, 1) :]
    return text


def test_parser_matches_python_reference_on_edge_cases_and_fuzzed_records(spark):
    rng = Random(0)
    texts = [f'{{"{key}":{value}}}' for key in LOG_KEYS for value in JSON_VALUES]
    texts += MALFORMED_RECORDS + [generate_random_record(rng) for _ in range(5_000)]
    parsed_rows = check_log_lines(lines(spark, texts)).collect()
    assert len(parsed_rows) == len(texts)
    for row in parsed_rows:
        values = (
            [row[name] for name in STAGING_EVENTS.columns]
            if row.outcome == "loaded"
            else None
        )
        assert (row.outcome, row.bad_column, values) == expected_record(
            row.line_text
        ), row
    assert {
        row.outcome for row in parsed_rows if row.line_text in MALFORMED_RECORDS
    } == {"malformed"}


def test_blank_lines_are_skipped(spark):
    assert check_log_lines(lines(spark, ["", " \t\r\n"])).count() == 0


def test_strict_parsing_fails_even_if_invalid_record_is_filtered_downstream(spark):
    parsed = parse_events(lines(spark, ['{"page":"Home","userId":"abc"}'], "day.json"))
    with pytest.raises(Exception, match="invalid record in day.json bad_value user_id"):
        parsed.filter("page = 'NextSong'").count()


def test_json_paths_extract_from_nested_objects_and_arrays(spark):
    table = TableSpec(
        "t", {"first": "string", "area": "string", "secs": "decimal(18,5)"}
    )
    mapping = JsonMapping(
        table, ["$.who.names[1]", "$['who']['home.area']", "$['a b'][0].secs"]
    )
    texts = [
        '{"who":{"names":["x",1.50],"home.area":"Oslo"},"a b":[{"secs":1234567890123.12345}]}',
        '{"who":{"names":[],"home":{"area":"no"}},"a b":"text"}',
        '{"Who":{"home.area":"wrong case"},"a b":null}',
        '{"who":{"home.area":{}}}',
    ]
    parsed = parse_records(lines(spark, texts), "line_text", mapping)
    assert_rows(
        parsed.filter("outcome = 'loaded'").select("line_no", *table.columns),
        [
            (1, "1.50", "Oslo", Decimal("1234567890123.12345")),
            (2, *[None] * 3),
            (3, *[None] * 3),
        ],
    )
    assert_rows(
        parsed.dropna(subset="bad_column").select("line_no", "bad_column"),
        [(4, "area")],
    )


def test_top_level_keys_may_repeat_or_differ_only_in_case(spark):
    table = TableSpec("t", {"a": "int", "b": "int", "c": "string"})
    mapping = JsonMapping(table, ["$.id", "$.ID", "$.id"])
    parsed = parse_records(lines(spark, ['{"ID":2,"id":1}']), "line_text", mapping)
    assert_rows(parsed.select("a", "b", "c"), [(1, 2, "1")])


@pytest.mark.parametrize(
    "path", ["ts", "$ts", "$.", "$..ts", "$[-1]", "$['ts]", "$[*]", "$.a b"]
)
def test_malformed_json_paths_are_rejected(path):
    with pytest.raises(ValueError, match="malformed JSON path"):
        JsonMapping(TableSpec("t", {"ts": "bigint"}), [path])


def test_mapping_requires_one_json_path_per_column():
    with pytest.raises(ValueError, match="18 columns but 1 JSON paths"):
        JsonMapping(STAGING_EVENTS, ["$.artist"])

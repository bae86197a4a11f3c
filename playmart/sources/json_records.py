"""Parse JSON text into typed rows with strict validation and no loss of precision.

Spark's JSON reader is too permissive for a load that must account for every record: it drops a
second object on a line, accepts single quotes, coerces nested objects to strings and passes
decimals through a double. The expressions here use its parsers but close those gaps.

Every record is parsed once by `from_json`, then validated and cast in ordinary projections. That
parser re-serializes numbers, objects and arrays when reading them as strings. Records where this
may matter (about 1% of log lines) are parsed again in *marked* form, which adds type markers first:
`"abc"` becomes `"=abc"` and `1.50` becomes `"1.50="`. Mappings with nested paths use the marked
form for every record.
"""

from __future__ import annotations

import json
import re
import secrets
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    nullifzero,
    raise_error,
    regexp_replace,
    reverse,
    rtrim,
    size,
    struct,
    substr,
    transform,
    when,
)

from playmart.functions.numbers import try_parse_number
from playmart.functions.text import is_blank
from playmart.schemas import TableSpec

LOADED = "loaded"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"

# A JSON path as a sequence of object keys and array indices.
ParsedPath = tuple[str | int, ...]

_PATH_STEP_PATTERN = re.compile(r"\.([^.\[\]'\"*\s]+)|\['([^']*)']|\[([0-9]{1,9})]")
_PATH_PATTERN = re.compile(rf"\$(?:{_PATH_STEP_PATTERN.pattern})*")

_STRING_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Skips keys and punctuation up to the next string or number. Matching stops at the first invalid
# token that starts like one, so a malformed record stays malformed.
_NEXT_VALUE_PATTERN = (
    rf'\G((?:[^"\d-]++|"{_STRING_PATTERN}"(?=\s*+:))*+)'
    rf'(?:"({_STRING_PATTERN})"|(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}}]))'
)
# Spark's parser ignores anything after the first value. To detect trailing content, each record is
# wrapped in an array with this random sentinel, which is the second element only if the record is
# exactly one complete value.
_SENTINEL = secrets.token_hex(8)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


@dataclass(frozen=True, eq=False)
class JsonMapping:
    """A positional mapping from JSON paths to the columns of a table.

    A path starts with `$` and continues with `.name`, `['name']` or `[index]` steps.
    """

    table: TableSpec
    paths: Sequence[str]

    def __post_init__(self) -> None:
        if len(self.paths) != len(self.table.columns):
            raise ValueError(
                f"{self.table.name} has {len(self.table.columns)} columns "
                f"but {len(self.paths)} JSON paths were given"
            )
        for path in self.paths:
            if not _PATH_PATTERN.fullmatch(path):
                raise ValueError(f"malformed JSON path: {path!r}")

    @classmethod
    def by_name(cls, table: TableSpec) -> JsonMapping:
        """Map each column to the top-level key of the same name (case-sensitive)."""
        return cls(table, [f"$['{name}']" for name in table.columns])


def parse_records(raw_df: DataFrame, text: str, mapping: JsonMapping) -> DataFrame:
    """Parse and validate each non-blank value of column `text`, keeping the columns of `raw_df`.

    Adds the table's typed columns, which are meaningful for loaded records only, and:

    - `outcome`: 'malformed' unless the text is exactly one strict JSON object, 'bad_value' if a
      value cannot be converted to its column's type, else 'loaded'.
    - `bad_column`: the first column whose value cannot be converted.

    String columns accept strings, and keep numbers and booleans verbatim. Numeric columns accept
    quoted or unquoted numbers and read '' as null. Objects and arrays are invalid in any column.
    """
    df = raw_df.filter(~is_blank(text)).withColumn("_text", col(text))
    *projections, output_cols = _parsing_steps(mapping.table, *mapping.paths)
    for projection in projections:
        df = df.withColumns(projection)
    # Emitting these through a generator stops the optimiser from inlining them into later filters.
    fields = struct(*(value.alias(name) for name, value in output_cols.items()))
    return df.select(*raw_df.columns, inline(array(fields)))


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from `parse_records`, without the validation columns."""
    return parsed_df.filter(col("outcome") == LOADED).drop("outcome", "bad_column")


def invalid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records from `parse_records` that failed validation."""
    return parsed_df.filter(col("outcome") != LOADED)


def require_valid(parsed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` of `parse_records`; an invalid record fails the job and names its file."""
    message = concat_ws(
        " ", lit("invalid record in"), "file_path", "outcome", "bad_column"
    )
    valid_record = when(col("outcome") == LOADED, array(struct(*columns)))
    return parsed_df.select(inline(valid_record.otherwise(raise_error(message))))


def with_members(raw_df: DataFrame, text: str) -> DataFrame:
    """Drop rows whose `text` is blank and add a `members` map column.

    It maps each top-level key to its marked value, keeping the last value of a duplicate key, and
    is null unless the text is exactly one strict JSON object. Read the values with `member_type`
    and `member_text`.
    """
    record = _unwrap_record(col("_pair"), "seal")
    keys = reverse(map_keys(record))
    values = reverse(map_values(record))
    key_set = array_distinct(keys)
    last_values = transform(key_set, lambda key: values[array_position(keys, key) - 1])
    deduplicated = when(
        size(key_set) < size(keys), map_from_arrays(key_set, last_values)
    )
    parsed = _parse_with_sentinel(_marked(col(text)), "map<string, string>", "seal")
    return (
        raw_df.filter(~is_blank(text))
        .withColumn("_pair", parsed)
        .select(
            *raw_df.columns,
            explode(array(deduplicated.otherwise(record))).alias("members"),
        )
    )


def member_type(marked: Column) -> Column:
    """Return the JSON type name of a marked value."""
    type_names = {
        "=": "string",
        "{": "object",
        "[": "array",
        "t": "boolean",
        "f": "boolean",
    }
    type_by_prefix = create_map(
        *(lit(text) for pair in type_names.items() for text in pair)
    )
    fallback_type = when(marked.isNull(), "null").otherwise("number")
    return coalesce(type_by_prefix[left(marked, lit(1))], fallback_type)


def member_text(marked: Column) -> Column:
    """Return a marked string unescaped, a number or boolean verbatim, or null for other types."""
    return when(marked.startswith("="), substr(marked, lit(2))).when(
        ~_is_nested(marked), rtrim(marked, lit("="))
    )


def _is_nested(marked: Column) -> Column:
    return marked.startswith("{") | marked.startswith("[")


def _marked(text: Column) -> Column:
    return regexp_replace(text, _NEXT_VALUE_PATTERN, '$1"$3=$2"')


def _parse_with_sentinel(text: Column, element_type: str, sentinel_key: str) -> Column:
    suffix = lit(f",{json.dumps({sentinel_key: _SENTINEL})}]}}")
    wrapped = concat(lit('{"pair":['), text, suffix)
    return from_json(
        wrapped, f"pair array<{element_type}>, damage string", _STRICT_JSON_OPTIONS
    )


def _unwrap_record(parsed: Column, sentinel_key: str) -> Column:
    """Extract the record from `_parse_with_sentinel`; null unless it is a single strict object."""
    is_valid = parsed["damage"].isNull() & (
        get(parsed["pair"], 1)[sentinel_key] == _SENTINEL
    )
    return when(is_valid, get(parsed["pair"], 0))


def _struct_types(keys: Sequence[str]) -> tuple[str, str]:
    """Return two all-string struct schemas, with fields named by key and by position.

    Positional names are needed because Spark's field resolution cannot tell `id` from `ID`.
    """
    named_fields = ", ".join(f"`{key.replace('`', '``')}` string" for key in keys)
    positional_fields = ", ".join(f"key_{i} string" for i in range(len(keys)))
    return f"struct<{named_fields}>", f"struct<{positional_fields}>"


def _parse_top_level(text: Column, keys: Sequence[str]) -> Column:
    named_schema, positional_schema = _struct_types(keys)
    parsed = _parse_with_sentinel(text, named_schema, keys[0])
    return parsed.cast(f"struct<pair array<{positional_schema}>, damage string>")


@cache
def _parsing_steps(table: TableSpec, *paths: str) -> list[dict[str, Column]]:
    """Build the projections that derive the `parse_records` output columns from `_text`."""
    parsed_paths = [
        tuple(
            int(index) if index else key or quoted
            for key, quoted, index in _PATH_STEP_PATTERN.findall(path)
        )
        for path in paths
    ]
    top_level_keys = (
        path[0] for path in parsed_paths if path and isinstance(path[0], str)
    )
    keys = list(dict.fromkeys(top_level_keys)) or ["seal"]
    is_flat = all(len(path) == 1 and path[0] in keys for path in parsed_paths)
    text = col("_text")
    plain = col("_plain")
    projections = []
    fields = [lit(None)] * len(parsed_paths)
    is_exact = lit(False)
    if is_flat:
        fields = [plain[f"key_{keys.index(key)}"] for (key,) in parsed_paths]
        is_exact = col("_ok")
        needs_reparse = reduce(
            or_, map(_may_be_altered, fields, table.columns.values())
        )
        projections += [
            {"_pair": _parse_top_level(text, keys)},
            {"_plain": _unwrap_record(col("_pair"), "key_0")},
            {"_ok": plain.isNotNull() & ~needs_reparse.eqNullSafe(True)},
        ]
    nested_projections, marked_values = _resolve_paths(
        parsed_paths, col("_marked"), keys
    )
    # Higher-order functions bypass codegen. Using them for marked records keeps the generated code
    # that runs for every record below the JVM's size limit for JIT compilation.
    unmarked_values = transform("_values", member_text)
    projections += [
        {"_pair": when(~is_exact, _parse_top_level(_marked(text), keys))},
        {"_marked": _unwrap_record(col("_pair"), "key_0")},
        *nested_projections,
        {"_values": when(isnotnull("_marked"), array(*marked_values))},
        {
            "_texts": when(is_exact, array(*fields)).otherwise(unmarked_values),
            "_first_nested": array_position(transform("_values", _is_nested), True),
        },
    ]
    return [*projections, *_typing_steps(table)]


def _typing_steps(table: TableSpec) -> list[dict[str, Column]]:
    """Build the projections that cast and validate the `_texts` array (null if malformed)."""
    numeric_cols = {}
    output_cols = {}
    bad_positions = [nullifzero("_first_nested")]
    for i, (name, sql_type) in enumerate(table.columns.items()):
        output_cols[name] = text = get("_texts", i)
        if sql_type != "string":
            numeric_cols[f"_number_{i}"] = try_parse_number(text, sql_type)
            output_cols[name] = col(f"_number_{i}")
            bad_positions.append(when(output_cols[name].isNull() & (text != ""), i + 1))
    output_cols["bad_column"] = get(lit(list(table.columns)), col("_first_unfit") - 1)
    output_cols["outcome"] = (
        when(isnull("_texts"), MALFORMED)
        .when(isnotnull("_first_unfit"), BAD_VALUE)
        .otherwise(LOADED)
    )
    return [
        numeric_cols,
        {"_first_unfit": least(*bad_positions, lit(None)).cast("int")},
        output_cols,
    ]


def _resolve_paths(
    paths: Sequence[ParsedPath], record: Column, keys: Sequence[str]
) -> tuple[list[dict[str, Column]], list[Column]]:
    """Return projections that parse each nested branch once, and the marked value for each path."""
    values = {(key,): record[f"key_{i}"] for i, key in enumerate(keys)}
    values[()], null, projections = (
        when(record.isNotNull(), "{"),
        lit(None).cast("string"),
        [],
    )
    for depth in range(1, max(map(len, paths))):
        branches, columns = defaultdict(list), {}
        for *parent, step in dict.fromkeys(
            p[: depth + 1] for p in paths if len(p) > depth
        ):
            branches[tuple(parent), isinstance(step, int)].append(step)
        for branch_index, ((parent, is_array), children) in enumerate(branches.items()):
            name, branch = f"_branch_{depth}_{branch_index}", values.get(parent, null)
            if is_array:
                columns[name] = from_json(
                    when(branch.startswith("["), branch), "array<string>"
                )
                child_values = [get(name, index) for index in children]
            else:
                named_schema, positional_schema = _struct_types(children)
                parsed = from_json(when(branch.startswith("{"), branch), named_schema)
                columns[name] = parsed.cast(positional_schema)
                child_values = [col(name)[f"key_{i}"] for i in range(len(children))]
            values.update(zip(((*parent, child) for child in children), child_values))
        projections.append(columns)
    return projections, [values.get(path, null) for path in paths]


def _may_be_altered(text: Column, sql_type: str) -> Column:
    """Check whether `from_json` may have changed a value in a way that matters for `sql_type`."""
    if sql_type == "string":
        # Match the start of a re-serialized number, object or array; ':' follows '9' in ASCII.
        is_infinite = text.isin('"Infinity"', '"-Infinity"', "Infinity")
        return ((text >= "-") & (text < ":")) | _is_nested(text) | is_infinite
    decimal_match = re.fullmatch(r"decimal\(\d+,(\d+)\)", sql_type)
    if not decimal_match:
        return lit(False)
    # A double safely preserves 14 digits, provided the value needs no rounding to fit the scale.
    scale = min(int(decimal_match[1]), 13)
    return ~text.rlike(rf"\A-?\d{{0,{14 - scale}}}(\.\d{{0,{scale}}})?\z")

"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.storage.scratch import materialize

# Use tiny Arrow batches and no coalescing, so small inputs cross batch and partition boundaries.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}
# Column names that operators use internally or that require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_found",
    "_fields",
    "_route",
    "_signals",
    "_pattern",
    "row",
    "a.b c",
)

_SYLLABLES = (
    "an ber co del en fi gor ha in jo ka lem mi nor ö pa qui re sa té u vo wen".split()
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words, determined by `seed`."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        length = min(num_words, rng.randint(5, 14))
        words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= length
    return " ".join(sentences)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Build rows covering null, empty, blank and very long text, duplicate rows/IDs and null IDs."""
    duplicate_text = generate_text(120, 901)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\x00",
        "漢字🙂 İẞ\u00a0x",
        generate_text(60_000, 900),
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 10, duplicate_text)] * 2,
        (first_id + 11, generate_text(90, 902)),
        (first_id + 11, generate_text(90, 903)),
        (None, generate_text(90, 904)),
        (None, None),
    ]


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Materialize `rows` as a table stored in three files."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return materialize(spark.createDataFrame(arrow_table).repartition(3))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and stale `output_cols`, each set to its own column name."""
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *output_cols)}
    )


def assert_conflicting_columns_preserved(result: DataFrame, rows: Sequence) -> None:
    """Assert that column names are unique and the `CONFLICTING_COLUMNS` values are unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum ID in each row's connected component. `edges` are row index pairs."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for row in components[right]:
                components[row] = components[left]
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]

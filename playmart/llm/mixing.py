"""Mix possibly overlapping sources according to target weights.

Documents are aggregated by membership pattern, the set of sources they belong to. A min-cost flow
allocates each pattern's tokens to its sources. The documents of a pattern are then ordered by a
seeded hash, and its sources are assigned consecutive segments that wrap around at the end, so no
document is resampled before all others in its pattern have been sampled. Segment boundaries are
stored as thresholds on the hash, so the documents can be sampled without shuffling their text.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    json_array_length,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from playmart.llm.documents import unique_column_name, word_count
from playmart.llm.flow import (
    Pattern,
    Source,
    allocate_capped_shares,
    solve_min_cost_flow,
)
from playmart.llm.tasks import checkpoint_and_free_shuffles
from playmart.operators.numbering import with_running_totals
from playmart.storage.scratch import release

# Limits the size of the flow network, which is solved on the driver and whose result is broadcast.
MAX_MEMBERSHIPS = 200_000

_QUOTA_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "routed": pa.int64(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "source": pa.string(),
        "laps": pa.int32(),
        "begin": pa.int64(),
        "end": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`.

    `quotas` has one row per `source` with its `source_size`, `target` and allocated tokens
    (`routed`). `decisions` has every input row with `draws`, the (source, copies) pairs it was
    sampled for, and their total `copies`.
    """

    quotas: DataFrame
    decisions: DataFrame

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each row of `decisions` repeated `copies` times."""
        copy_col = unique_column_name(self.decisions, "turn")
        exploded = self.decisions.withColumn(
            copy_col, explode(array_repeat(lit(0), "copies"))
        )
        return exploded.drop(copy_col)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    budget: float = 1.0,
    max_epochs: int = 2,
    sources: str = "source",
    size: Column | None = None,
    seed: int = 0,
) -> MixResult:
    """Sample whole documents, splitting `budget` times the corpus size across sources by weight.

    The `sources` column holds a source name or an array of names. `weights` either maps names to
    weights or is a sequence cycled over the names in code point order, nulls last. Each target is
    capped at `max_epochs` times the source size, with the excess redistributed to other sources,
    and no document is sampled more than `max_epochs` times. Each segment boundary is off by at most
    half a document. `size` defaults to the word count. Sampling depends only on `doc_id`, the sizes
    and `seed`.

    A null name or array is treated as a separate source; rows with an empty array or no weighted
    source are not sampled. Null or empty texts and null or negative sizes count as size 0, and long
    texts are never truncated. Rows with the same pattern and `doc_id`, including null, are sampled
    together. Empty input yields an empty mix. Existing `draws` and `copies` columns are replaced.
    """
    pattern = _pattern(docs, sources)
    sort_key = xxhash64(lit(seed), "doc_id")
    token_count = greatest(
        (word_count() if size is None else size).cast("bigint"), lit(0)
    )
    doc_sizes = docs.select(
        pattern.alias("pattern"), sort_key.alias("order"), token_count.alias("size")
    )
    sizes_by_key = checkpoint_and_free_shuffles(
        doc_sizes.groupBy("pattern", "order").agg(F.sum("size").alias("size"))
    )
    pattern_json, pattern_sizes = _collect_pattern_sizes(sizes_by_key)

    source_sizes = _compute_source_sizes(pattern_sizes)
    if not isinstance(weights, Mapping):
        weights = dict(zip(source_sizes, cycle(weights)))
    caps = {source: max_epochs * total for source, total in source_sizes.items()}
    targets = allocate_capped_shares(
        budget * sum(pattern_sizes.values()), weights, caps
    )
    flow = solve_min_cost_flow(
        pattern_sizes,
        {name: round(target) for name, target in targets.items()},
        max_epochs,
    )

    routed = Counter()
    for allocation in flow.values():
        routed.update(allocation)
    quotas = [
        (name, total, targets[name], routed[name])
        for name, total in source_sizes.items()
    ]
    thresholds = checkpoint_and_free_shuffles(
        _compute_thresholds(
            sizes_by_key,
            _create_dataframe(
                docs,
                _build_segments(pattern_json, pattern_sizes, flow),
                _SEGMENT_SCHEMA,
            ),
        )
    )
    release(sizes_by_key)
    return MixResult(
        _create_dataframe(docs, quotas, _QUOTA_SCHEMA),
        _sample_documents(docs, pattern, sort_key, thresholds),
    )


def _pattern(docs: DataFrame, sources: str) -> Column:
    """Return a row's membership pattern: its sorted sources as a JSON array."""
    if isinstance(docs.schema[sources].dataType, ArrayType):
        names = sort_array(array_distinct(col(sources).cast("array<string>")))
    else:
        names = array(col(sources).cast("string"))
    return coalesce(to_json(names), lit("[null]"))


def _collect_pattern_sizes(
    sizes_by_key: DataFrame,
) -> tuple[dict[Pattern, str], dict[Pattern, int]]:
    """Collect each pattern's JSON string and total size, in Spark's sort order for the strings."""
    totals = checkpoint_and_free_shuffles(
        sizes_by_key.groupBy("pattern").agg(F.sum("size").alias("size"))
    )
    num_memberships = totals.agg(F.sum(json_array_length("pattern"))).first()[0] or 0
    if num_memberships > MAX_MEMBERSHIPS:
        raise ValueError(
            f"{num_memberships} pairs of pattern and source are more than {MAX_MEMBERSHIPS};"
            " group the sources more coarsely"
        )
    rows = [
        (tuple(json.loads(encoded)), encoded, size)
        for encoded, size in sorted(totals.collect())
    ]
    release(totals)
    return {key: encoded for key, encoded, _ in rows}, {
        key: size for key, _, size in rows
    }


def _compute_source_sizes(pattern_sizes: Mapping[Pattern, int]) -> dict[Source, int]:
    """Return the total size of each source, in code point order with nulls last."""
    totals = Counter()
    for pattern, size in pattern_sizes.items():
        totals.update(dict.fromkeys(pattern, size))
    return dict(sorted(totals.items(), key=lambda entry: (entry[0] is None, entry[0])))


def _build_segments(
    pattern_json: Mapping[Pattern, str],
    pattern_sizes: Mapping[Pattern, int],
    flow: Mapping[Pattern, Mapping[Source, int]],
) -> list[tuple]:
    """Build `_SEGMENT_SCHEMA` rows with each segment's wraparound count and begin/end offsets."""
    segments, pattern_offset = [], 0
    for pattern, size in pattern_sizes.items():
        begin = 0
        for source, tokens in flow[pattern].items():
            if tokens:
                num_wraps, end = divmod(begin + tokens, size)
                offsets = pattern_offset + begin, pattern_offset + end
                segments.append((pattern_json[pattern], source, num_wraps, *offsets))
                begin = end
        pattern_offset += size
    return segments


def _compute_thresholds(sizes_by_key: DataFrame, segments: DataFrame) -> DataFrame:
    """Group segments by pattern, mapping each boundary to the preceding document's `order`."""
    cumulative = with_running_totals(
        sizes_by_key, ["pattern", "order"], reach=col("size")
    )

    def last_key_before(boundary_col: str) -> Column:
        midpoint_is_before = 2 * col("reach") - col("size") < 2 * col(boundary_col)
        return F.max(when(midpoint_is_before, col("order"))).alias(boundary_col)

    return (
        cumulative.join(broadcast(segments), "pattern")
        .groupBy("pattern", "source", "laps")
        .agg(last_key_before("begin"), last_key_before("end"))
        .groupBy("pattern")
        .agg(
            sort_array(collect_list(struct("source", "laps", "begin", "end"))).alias(
                "all"
            )
        )
    )


def _sample_documents(
    docs: DataFrame, pattern: Column, sort_key: Column, thresholds: DataFrame
) -> DataFrame:
    def count_copies(segment: Column) -> Column:
        begin, end = (
            when(sort_key <= segment[bound], 1).otherwise(0)
            for bound in ("begin", "end")
        )
        copies = segment["laps"] + end - begin
        return struct(segment["source"].alias("source"), copies.alias("copies"))

    join_key = unique_column_name(docs, "pattern")
    segments_col = unique_column_name(docs, "stretches")
    draws = F.filter(
        transform(segments_col, count_copies), lambda draw: draw["copies"] > 0
    )
    return (
        docs.join(
            broadcast(thresholds.toDF(join_key, segments_col)),
            pattern == col(join_key),
            "left",
        )
        .withColumn("draws", coalesce(draws, array()))
        .withColumn(
            "copies", aggregate("draws", lit(0), lambda acc, draw: acc + draw["copies"])
        )
        .drop(join_key, segments_col)
    )


def _create_dataframe(
    reference_df: DataFrame, rows: list[tuple], schema: pa.Schema
) -> DataFrame:
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return reference_df.sparkSession.createDataFrame(table)

"""An exact edit-distance join that avoids comparing all pairs.

If a string is split into k + 1 segments, any string within k edits contains one of them unchanged
at a nearby position. Joining on segments finds every match with few false positives (Li, Deng, Wang
and Feng, "Pass-Join: A Partition-based Method for Similarity Joins", VLDB 2011).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline, levenshtein

from playmart.operators.joins import lookup_join

_SEGMENT_KEY = ("_length", "_segment_no", "_segment")


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_text: str,
    right_text: str,
    max_edits: int,
) -> DataFrame:
    """Return distinct row pairs with equal `on` keys and strings at most `max_edits` apart.

    An edit inserts, deletes or replaces one code point; the distance is added as `edits`.
    """
    offsets = range(-max_edits, max_edits + 1)
    segments = range(max_edits + 1)
    # Segment i is shifted by at most i edits before it; the remaining edit budget applies after it.
    placements = [
        (length_diff, segment_no, shift)
        for length_diff in offsets
        for segment_no in segments
        for shift in offsets
        if abs(shift) <= segment_no
        and abs(length_diff - shift) <= max_edits - segment_no
    ]
    probes = left.select("*", _explode_segments(left_text, placements, len(segments)))
    index = right.select(
        "*", _explode_segments(right_text, [(0, n, 0) for n in segments], len(segments))
    )
    return (
        lookup_join(probes, index, [*on, *_SEGMENT_KEY])
        .drop(*_SEGMENT_KEY)
        .withColumn("edits", levenshtein(left_text, right_text, max_edits))
        .filter("edits >= 0")
        .distinct()
    )


def _explode_segments(
    text_col: str, placements: list[tuple[int, int, int]], num_segments: int
) -> Column:
    """Explode `text_col` into one segment key per (length difference, segment number, shift)."""

    def build_segment_expr(length_diff: int, segment_no: int, shift: int) -> str:
        length = f"(length(`{text_col}`) - ({length_diff}))"
        start, end = (
            f"int({length} * {n} div {num_segments})"
            for n in (segment_no, segment_no + 1)
        )
        return (
            f"struct({length} AS _length, {segment_no} AS _segment_no, "
            f"substr(`{text_col}`, {start} + ({shift}) + 1, {end} - {start}) AS _segment)"
        )

    return inline(
        expr(f"array({', '.join(build_segment_expr(*p) for p in placements)})")
    )

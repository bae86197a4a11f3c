"""Benchmark decontamination: find documents that contain test items, even if reordered.

Each word n-gram of an item is a seed. The seeds are broadcast and joined with the documents
map-side, so the corpus is never shuffled. Items that share enough seeds with a document are then
verified by greedy string tiling, and match if the tiles cover a large enough fraction of the item.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.arrays import flatten_binary, run_start_mask
from playmart.llm.documents import (
    document_key,
    unique_column_name,
    text_bytes,
    join_by_document_key,
)
from playmart.llm.tasks import (
    Batches,
    split_ranges_by_size,
    map_batches,
    checkpoint_and_free_shuffles,
)
from playmart.llm.tiling import BLANK, RollingHash, Tile, find_greedy_tiles
from playmart.operators.frames import union_all
from playmart.operators.numbering import with_running_totals

# Kana and Han characters, which are written without spaces, each count as a word.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = re.compile(rf"[^\W{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_TEXT_BYTES_PER_BATCH = 2**19
_MATCH_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32()))),
    }
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return the document (`key`, `doc_id`) and `item_id` pairs whose `tiles` reach `min_coverage`.

    Texts are compared as alphanumeric words, ignoring case and punctuation. A tile is a common
    sequence of at least `min_match` words, given by word offsets, and `coverage` is the fraction of
    the item's words covered by tiles. `benchmark` (`item_id`, `text`) is broadcast in blocks of up
    to `block_bytes` plus one item; each block requires one scan of the documents.

    Null and empty texts, and items shorter than `min_match` words, never match. Long texts are not
    truncated. Items are deduplicated by text, keeping the smallest id, while duplicate documents
    each produce their own rows. Ids may be null. Empty input returns no rows. Other columns are
    ignored.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError("min_match must be positive and min_coverage in (0, 1]")
    items = benchmark.groupBy(text_bytes().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    texts = docs.select(
        document_key().alias("key"),
        col("doc_id").cast("bigint"),
        text_bytes().alias("text"),
    )
    return union_all(
        _match_block(texts, SeedTable(block, min_match), min_coverage)
        for block in _blocks(items, block_bytes)
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Add a `contaminated` flag and the `item_id`, `coverage` and `tiles` of the best match.

    The best match has the highest coverage, with ties broken by the smallest item id. The match
    columns are null for clean documents. Existing columns with any of the four names are replaced.
    """
    ranking = struct((-col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    best_matches = matches.groupBy("key").agg(F.min(ranking).alias("best"))
    joined = join_by_document_key(
        docs, best_matches.select("key", "best.*").drop("rank")
    )
    return joined.withColumn("contaminated", col("coverage").isNotNull())


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the documents that appear in `matches`, leaving the other rows unchanged."""
    key = unique_column_name(docs, "key")
    return docs.join(
        matches.select(col("key").alias(key)), document_key() == col(key), "anti"
    )


def tokenize_words(text: bytes) -> list[str]:
    """Split a text into the case-folded words used for matching."""
    return _WORD_PATTERN.findall(text.decode(errors="replace").casefold())


def _blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[list[tuple[int | None, bytes]]]:
    """Collect the (id, text) of all items in size-bounded blocks, yielding at least one block."""
    item_bytes = length("text").cast("bigint") + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.select("item_id", "text").collect()
        return
    with_offsets = checkpoint_and_free_shuffles(
        with_running_totals(items, ["text"], end=item_bytes)
    )
    for start in range(0, total_bytes, block_bytes):
        ends_in_block = col("end").between(start + 1, start + block_bytes)
        if (
            block := with_offsets.where(ends_in_block)
            .select("item_id", "text")
            .collect()
        ):
            yield block


def _match_block(
    texts: DataFrame, seed_table: SeedTable, min_coverage: float
) -> DataFrame:
    broadcast_seeds = texts.sparkSession.sparkContext.broadcast(seed_table)

    def match_items(batches: Batches) -> Batches:
        for batch in batches:
            sizes = np.diff(flatten_binary(batch["text"])[1])
            for start, stop in split_ranges_by_size(sizes, _TEXT_BYTES_PER_BATCH):
                rows = batch.slice(start, stop - start).to_pylist()
                results = broadcast_seeds.value.matches(
                    [row["text"] for row in rows], min_coverage
                )
                matches = [rows[row_idx] | match for row_idx, match in results]
                yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)

    matches = checkpoint_and_free_shuffles(
        map_batches(texts, match_items, from_arrow_schema(_MATCH_SCHEMA))
    )
    broadcast_seeds.unpersist()
    return matches


class SeedTable:
    """The build side of the seed join: a block of items, with their seeds sorted by hash."""

    def __init__(self, items: Sequence[tuple[int | None, bytes]], min_match: int):
        self._item_ids = [item_id for item_id, _ in items]
        self._min_match = min_match
        unique_words = dict.fromkeys(
            word for _, text in items for word in tokenize_words(text)
        )
        self._vocabulary = {
            word: token for token, word in enumerate(unique_words, BLANK + 1)
        }
        self._tokens, self._bounds = self._tokenise([text for _, text in items])
        starts, hashes = RollingHash(self._tokens).windows(min_match)
        order = np.argsort(hashes)
        self._seed_starts = starts[order]
        self._seed_hashes = hashes[order]

    def matches(
        self, texts: Sequence[bytes], min_coverage: float
    ) -> Iterator[tuple[int, dict]]:
        """Yield the text index and a dict of `item_id`, `coverage` and `tiles` for each match."""
        if not len(self._seed_hashes):
            return
        tokens, bounds = self._tokenise(texts)
        starts, hashes = RollingHash(tokens).windows(self._min_match)
        seeds = np.searchsorted(self._seed_hashes, hashes)
        is_hit = self._seed_hashes.take(seeds, mode="clip") == hashes
        starts, seeds = starts[is_hit], seeds[is_hit]
        for text_idx, (low, high) in enumerate(
            pairwise(np.searchsorted(starts, bounds).tolist())
        ):
            if low == high:
                continue
            doc_tokens = tokens[bounds[text_idx] : bounds[text_idx + 1]]
            hits = zip(
                seeds[low:high].tolist(), (starts[low:high] - bounds[text_idx]).tolist()
            )
            for item_idx, doc_starts in self._candidates(hits, min_coverage):
                match = self._tile(item_idx, doc_tokens, doc_starts)
                if match["coverage"] >= min_coverage:
                    yield text_idx, match

    def _tokenise(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return all tokens and text offsets; `BLANK` ends each text and replaces unknown words."""
        tokens, bounds = [], [0]
        for text in texts:
            tokens.extend(
                map(self._vocabulary.get, tokenize_words(text), repeat(BLANK))
            )
            tokens.append(BLANK)
            bounds.append(len(tokens))
        return np.array(tokens, np.int32), np.array(bounds)

    def _item(self, item_idx: int) -> np.ndarray:
        return self._tokens[self._bounds[item_idx] : self._bounds[item_idx + 1] - 1]

    def _candidates(
        self, hits: Iterator[tuple[int, int]], min_coverage: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield candidate items and their hit positions from one document's (seed, position) hits.

        Seed coverage is an upper bound on tile coverage, so this filter has no false negatives.
        """
        starts_by_seed = defaultdict(list)
        for seed, start in hits:
            starts_by_seed[seed].append(start)
        seeds = np.array(list(starts_by_seed))
        stops = np.searchsorted(self._seed_hashes, self._seed_hashes[seeds], "right")
        positions = np.concatenate(
            [self._seed_starts[low:high] for low, high in zip(seeds, stops)]
        )
        order = np.argsort(positions)
        positions, seeds = positions[order], np.repeat(seeds, stops - seeds)[order]
        items = np.searchsorted(self._bounds, positions, "right") - 1
        run_starts = np.flatnonzero(run_start_mask(items))
        gaps = np.diff(positions, append=positions[-1] + self._min_match)
        covered = np.add.reduceat(np.minimum(gaps, self._min_match), run_starts)
        lengths = (
            self._bounds[items[run_starts] + 1] - self._bounds[items[run_starts]] - 1
        )
        eligible = covered / lengths >= min_coverage
        for low, high in zip(
            run_starts[eligible], np.append(run_starts[1:], len(items))[eligible]
        ):
            yield items[low], np.concatenate(
                [starts_by_seed[seed] for seed in set(seeds[low:high])]
            )

    def _tile(
        self, item_idx: int, doc_tokens: np.ndarray, doc_starts: np.ndarray
    ) -> dict:
        """Tile an item against only the document spans covered by its seeds."""
        covered = np.unique(doc_starts[:, None] + np.arange(self._min_match))
        positions = np.union1d(covered, covered + 1)
        excerpt = np.where(np.isin(positions, covered), doc_tokens[positions], BLANK)
        tiles = find_greedy_tiles(self._item(item_idx), excerpt, self._min_match)
        return {
            "item_id": self._item_ids[item_idx],
            "coverage": sum(tile.length for tile in tiles) / len(self._item(item_idx)),
            "tiles": [
                tile._replace(doc_start=int(positions[tile.doc_start]))
                for tile in tiles
            ],
        }

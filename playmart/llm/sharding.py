"""Shuffle rows uniformly into exactly sized shards with a single exchange.

In a uniform permutation, the row counts sent from each input block to each output cell
form a multivariate hypergeometric matrix. Sampling that matrix first, permuting every block
locally, exchanging and permuting every cell again therefore gives a uniform permutation (Gustedt,
"Randomized permutations in a coarse grained parallel environment", 2003).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, xxhash64

from playmart.llm.arrays import run_start_mask
from playmart.llm.documents import unique_column_name
from playmart.llm.tasks import make_arrow_udf, checkpoint_and_free_shuffles

# Maximum rows per input block, which is a contiguous range of rows in one file.
BLOCK_ROWS = 2**20


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a `shard` from 0 to `shards - 1` and a gapless, zero-based `slot` within it.

    Shard row counts differ by at most one, with lower-numbered shards taking the extra rows. Rows
    are identified by their position in the input files, so the same files and seed give the same
    result regardless of input splits or task retries. Any input other than a full Parquet scan is
    written to Parquet first.

    Column values are not inspected: nulls, empty or very long texts and duplicate rows each take
    one slot. Empty input yields empty output. Existing `shard` and `slot` columns are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    parquet_df = (
        rows if _is_full_parquet_scan(rows) else checkpoint_and_free_shuffles(rows)
    )
    metadata = parquet_df.metadataColumn("_metadata")
    file_id = xxhash64(metadata["file_path"])
    file_row_counts = (
        parquet_df.groupBy(metadata["file_path"], file_id).count().collect()
    )
    exchange = Exchange.plan(
        [(file, count) for _, file, count in sorted(file_row_counts)], shards, seed
    )

    route_col = unique_column_name(parquet_df, "route")
    route_udf = make_arrow_udf(
        rows.sparkSession, exchange.route, "shard int, cell_start bigint, origin bigint"
    )
    shard, cell_start, global_index = (
        col(route_col)[name] for name in ("shard", "cell_start", "origin")
    )
    cell_window = Window.partitionBy(shard, cell_start).orderBy(
        xxhash64(lit(seed), global_index)
    )
    return (
        parquet_df.withColumn(route_col, route_udf(file_id, metadata["row_index"]))
        .withColumns(
            {"shard": shard, "slot": cell_start + row_number().over(cell_window) - 1}
        )
        .drop(route_col)
    )


def write_shards(rows: DataFrame, output_dir: str, shards: int, seed: int = 0) -> None:
    """Shuffle `rows` and write them to a new `output_dir` as Parquet, partitioned by shard."""
    shuffled = shuffle_into_shards(rows, shards, seed)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _is_full_parquet_scan(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().analyzed()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString().lower() == "parquet"
    )


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, count: int
) -> np.ndarray:
    """Sample a multivariate hypergeometric distribution without NumPy's 10^9 population limit.

    Bernoulli sampling gives a uniform subset of roughly the right size. The surplus or shortfall,
    about the square root of the previous one, is then corrected iteratively in the same way.
    """
    sampled = np.zeros_like(population)
    while shortfall := count - int(sampled.sum()):
        pool = population - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


@dataclass(frozen=True)
class Exchange:
    """The marginals of the communication matrix, from which a task can derive any matrix row.

    A cell is a contiguous range of slots in one shard. The number of cells is roughly the number
    of rows per cell, so the work is distributed across the cluster even with few shards.
    """

    file_starts: dict[int, int]
    block_bounds: np.ndarray
    cell_bounds: np.ndarray
    seed: int
    _current: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def plan(
        cls, file_row_counts: list[tuple[int, int]], shards: int, seed: int
    ) -> Exchange:
        """Compute block and cell boundaries from (file ID, row count) pairs."""
        file_starts, block_starts, total = {}, [], 0
        for file_id, count in file_row_counts:
            file_starts[file_id] = total
            block_starts.extend(range(total, total + count, BLOCK_ROWS))
            total += count
        shard_sizes = total // shards + (np.arange(shards) < total % shards)
        cells_per_shard = math.isqrt(total) // shards + 1
        cell_bounds = (
            np.outer(shard_sizes, np.arange(cells_per_shard + 1)) // cells_per_shard
        )
        return cls(
            file_starts, np.array([*block_starts, total]), cell_bounds, seed % 2**64
        )

    def counts(self, block: int) -> np.ndarray:
        """Return the number of rows `block` sends to each cell.

        The cells' slots are split between the two halves of the block range, then recursively
        within the half containing `block`. Each split has its own seed, so all tasks compute the
        same result without materializing the full matrix.
        """
        slot_counts = np.diff(self.cell_bounds).ravel()
        low = 0
        high = len(self.block_bounds) - 1
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            num_lower_rows = int(self.block_bounds[middle] - self.block_bounds[low])
            lower_counts = sample_multivariate_hypergeometric(
                rng, slot_counts, num_lower_rows
            )
            if block < middle:
                slot_counts, high = lower_counts, middle
            else:
                slot_counts = slot_counts - lower_counts
                low = middle
        return slot_counts

    def cells(self, block: int) -> np.ndarray:
        """Return the destination cell of each row in `block` (the local permutation)."""
        # Cache the current block, since its rows arrive in many consecutive batches.
        if block not in self._current:
            counts = self.counts(block)
            rng = np.random.default_rng([self.seed, block, block + 1])
            self._current.clear()
            self._current[block] = rng.permutation(
                np.repeat(np.arange(len(counts)), counts)
            )
        return self._current[block]

    def route(self, file_ids: pa.Array, row_indices: pa.Array) -> pa.StructArray:
        """Return each row's shard, the first slot of its cell, and its global input index."""
        unique_ids, inverse = np.unique(file_ids.to_numpy(), return_inverse=True)
        starts = np.array(
            [self.file_starts[file_id] for file_id in unique_ids.tolist()], np.int64
        )
        global_indices = starts[inverse] + row_indices.to_numpy()
        blocks = np.searchsorted(self.block_bounds, global_indices, "right") - 1
        cells = np.empty_like(global_indices)
        for low, high in pairwise(
            [*np.flatnonzero(run_start_mask(blocks)), len(blocks)]
        ):
            block = int(blocks[low])
            cells[low:high] = self.cells(block)[
                global_indices[low:high] - self.block_bounds[block]
            ]
        shards, cell_indices = np.divmod(cells, self.cell_bounds.shape[1] - 1)
        fields = [
            shards.astype(np.int32),
            self.cell_bounds[shards, cell_indices],
            global_indices,
        ]
        return pa.StructArray.from_arrays(fields, ["shard", "cell_start", "origin"])

"""Exact top-k inner product search with norm ordering and Cauchy-Schwarz bounds (Li, Chan, Yiu and Mamoulis, SIGMOD 2017).

Vectors are rotated onto the candidates' singular vectors, which preserves inner products and concentrates most of
their value in the leading components, the *head*. Candidates are sorted by norm and split into blocks. Each query
is first scored against the highest-norm block to get a score threshold, and is then sent only to the blocks whose
norms are large enough to reach it. Each pair of a query block and a candidate block, a *tile*, has a bounded size.
Within a tile, candidates are scanned in descending norm order:

* a query terminates early once ``|q| |c|`` falls below its k-th best score;
* a candidate is pruned when ``head(q) . head(c) + |tail(q)| |tail(c)|`` falls below that score.

The remaining pairs are scored on the original components, so rounding errors in the rotation never affect results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallybarn.llm.batches import flatten_list_column, lengths_to_offsets
from tallybarn.llm.frames import checkpoint_and_release_shuffle
from tallybarn.operators.dedupe import keep_last
from tallybarn.operators.joins import join_dimension

# Bounds are widened by this fraction of |q| |c|, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9
# Integer and floating-point scores cannot overflow while |q| |c| is below these limits.
_OVERFLOW_LIMITS = {"i": 9e18, "f": 1e308}
_CANDIDATES_PER_STEP = 256
_PAIRS_PER_STEP = 8192


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    head_energy: float = 0.8,
    query_block: int = 4096,
    block_components: int = 1 << 21,
    max_width: int = 4096,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact integers for integer
    vectors and doubles otherwise. Ties go to the smaller ``vec_id``, and ``exclude_self`` skips the query's own id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the largest norm. If either input is empty, so is the
    result. The job fails if a score it has to compute overflows its type. Vectors with more than ``max_width``
    components are rejected, because every task holds a square rotation matrix of that dimension.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    score_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries, candidates = _prepare_vectors(queries, score_type), _prepare_vectors(
        candidates, score_type
    )
    (n_queries, query_width), (n_candidates, candidate_width) = (
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (queries, candidates)
    )
    width = max(query_width or 1, candidate_width or 1)
    if width > max_width:
        raise ValueError(
            f"a vector has {width} components; leave it out, or raise max_width from {max_width}"
        )
    padded = F.concat(
        "embedding",
        F.array_repeat(F.lit(0).cast(score_type), width - F.size("embedding")),
    )
    queries, candidates = queries.withColumn(
        "embedding", padded
    ), candidates.withColumn("embedding", padded)

    search = BlockSearch(
        *_principal_axes(candidates, width, head_energy), k, exclude_self
    )
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    block_rows = max(
        min(block_components // width, math.ceil(n_candidates / parallelism)), 1
    )
    candidate_layout = _BlockLayout.of(candidates, "-norm", block_rows)

    def search_tiles(
        tiled_queries: DataFrame, tiled_candidates: DataFrame
    ) -> DataFrame:
        tiles = tiled_queries.groupBy("row", "column").cogroup(
            tiled_candidates.groupBy("row", "column")
        )
        schema = f"query_id long, vec_id long, score {score_type}"
        return tiles.applyInArrow(
            lambda query_rows, candidate_rows: search.best(query_rows, candidate_rows),
            schema,
        )

    n_query_blocks = max(math.ceil(n_queries / query_block), 1)
    bucketed_queries = queries.withColumns(
        {
            "row": F.pmod(F.xxhash64("vec_id"), F.lit(n_query_blocks)),
            "column": F.lit(0).cast("long"),
        }
    )
    seed_results = checkpoint_and_release_shuffle(
        search_tiles(
            bucketed_queries,
            candidate_layout.tiled(
                "column",
                "row",
                n_query_blocks * (np.arange(len(candidate_layout.least)) == 0),
            ),
        )
    )

    score_thresholds = seed_results.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score").cast("double")).alias("to_beat")
    )
    needed_norm = F.when(
        F.col("to_beat") > 0, F.try_divide("to_beat", "norm") * (1 - _BOUND_TOLERANCE)
    ).otherwise(0)
    seeded_queries = queries.join(score_thresholds, "vec_id", "left").withColumn(
        "needed_norm", needed_norm
    )
    query_layout = _BlockLayout.of(seeded_queries, "needed_norm", query_block)
    tiles_per_row, tiles_per_column = tiles_needed(
        query_layout.least, -candidate_layout.least
    )
    remaining_results = search_tiles(
        query_layout.tiled("row", "column", tiles_per_row).filter("column > 0"),
        candidate_layout.tiled("column", "row", tiles_per_column).filter("column > 0"),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        seed_results.union(remaining_results)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def tiles_needed(
    needed_norms: np.ndarray, longest_norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the leading blocks of the other side that each query block and each candidate block must be paired with.

    ``needed_norms`` is the minimum candidate norm that each query block requires, in ascending order.
    ``longest_norms`` is the maximum norm in each candidate block, in descending order.
    """
    tiles_per_row = np.searchsorted(-longest_norms, -needed_norms, "right")
    return tiles_per_row, np.searchsorted(needed_norms, longest_norms, "right")


@dataclass(frozen=True)
class _BlockLayout:
    """Sorted rows labelled with run ids, the block index of each run, and each block's minimum sort key.

    A run never spans sort partitions. Short runs share a block, so the block count does not grow with the
    partition count.
    """

    rows: DataFrame
    runs: np.ndarray
    block_of_run: np.ndarray
    least: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, order: str, size: int) -> _BlockLayout:
        run_id = F.expr(f"monotonically_increasing_id() div {size}")
        rows = checkpoint_and_release_shuffle(
            rows.orderBy(F.expr(order), "vec_id").withColumn("run", run_id)
        )
        run_stats = rows.groupBy("run").agg(
            F.expr(f"min({order}) AS least"), F.count("*").alias("rows")
        )
        run_stats = run_stats.toArrow().sort_by("run")
        _, first_runs, block_of_run = np.unique(
            lengths_to_offsets(run_stats["rows"].to_numpy())[:-1] // size, True, True
        )
        return cls(
            rows,
            run_stats["run"].to_numpy(),
            block_of_run,
            run_stats["least"].to_numpy()[first_runs],
        )

    def tiled(
        self, block_col: str, other_block_col: str, meetings: np.ndarray
    ) -> DataFrame:
        """Replicate each row once per tile of its block; ``meetings`` holds the number of tiles for each block.

        ``block_col`` is set to the row's block index and ``other_block_col`` to the paired block's, counting from 0.
        """
        plan = pa.table(
            {
                "run": self.runs,
                block_col: self.block_of_run,
                "meetings": meetings[self.block_of_run],
            }
        )
        with_blocks = join_dimension(
            self.rows,
            checkpoint_and_release_shuffle(
                self.rows.sparkSession.createDataFrame(plan)
            ),
            ["run"],
            "inner",
        )
        replicated = with_blocks.filter("meetings > 0").withColumn(
            other_block_col, F.expr("explode(sequence(0L, meetings - 1))")
        )
        return replicated.drop("run", "meetings")


@dataclass(frozen=True)
class BlockSearch:
    """A pruned top-k scan of one candidate block for one query block."""

    rotation: np.ndarray
    head: int
    k: int
    exclude_self: bool

    def best(self, query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        """Return each query's top ``k`` candidates in the block that reach its optional ``to_beat`` threshold.

        Comparisons are written so that an overflowed bound never prunes a candidate.
        """
        with np.errstate(over="ignore", invalid="ignore"):
            return self._scan(query_rows, candidate_rows)

    def _scan(self, query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        query_ids, queries, query_norms, query_bounds = self._prepared(query_rows)
        candidate_arrays = self._prepared(candidate_rows)
        by_norm_desc = np.argsort(-candidate_arrays[2])
        ids, candidates, norms, bounds = (
            array[by_norm_desc] for array in candidate_arrays
        )
        top_k = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, candidates.dtype),
        )
        thresholds = np.full(len(queries), -np.inf)
        if "to_beat" in query_rows.column_names:
            thresholds[:] = query_rows["to_beat"].fill_null(-np.inf).to_numpy()
        start, step = 0, self.k + 1
        while start < len(ids):
            upper_bounds = query_norms * norms[start]
            cutoffs = thresholds - _BOUND_TOLERANCE * upper_bounds
            active = np.flatnonzero(~(upper_bounds < cutoffs))
            if not len(active):
                break
            pruned = (
                query_bounds[active] @ bounds[start : start + step].T
                < cutoffs[active, None]
            )
            if self.exclude_self:
                pruned |= query_ids[active, None] == ids[start : start + step]
            query_idx, candidate_idx = np.nonzero(~pruned)
            query_idx = active[query_idx]
            candidate_idx = candidate_idx + start
            scores = _scores(queries, query_idx, candidates, candidate_idx)
            for pair in np.flatnonzero(
                ~(upper_bounds[query_idx] < _OVERFLOW_LIMITS[scores.dtype.kind])
            ):
                _check_score_overflow(
                    queries[query_idx[pair]],
                    candidates[candidate_idx[pair]],
                    scores[pair].item(),
                )
            meets_cutoff = ~(scores < cutoffs[query_idx])
            new_entries = (
                query_idx[meets_cutoff],
                ids[candidate_idx[meets_cutoff]],
                scores[meets_cutoff],
            )
            top_k = self._keep_best(
                *map(np.concatenate, zip(top_k, new_entries)), thresholds
            )
            start = start + step
            step = min(2 * step, _CANDIDATES_PER_STEP)
        return pa.table(
            {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
        )

    def _prepared(self, rows: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the ids, vectors, norms and bound vectors (each rotated head followed by the norm of its tail)."""
        vectors = flatten_list_column(rows, "embedding").reshape(-1, len(self.rotation))
        rotated = vectors @ self.rotation
        bounds = np.column_stack(
            [rotated[:, : self.head], _norms(rotated[:, self.head :])]
        )
        return rows["vec_id"].to_numpy(), vectors, _norms(vectors), bounds

    def _keep_best(
        self,
        who: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Keep the top ``k`` entries per query index in ``who``, and update ``thresholds`` in place to the k-th score."""
        order = np.lexsort((ids, -scores, who))
        rank = np.arange(len(order)) - np.searchsorted(who[order], who[order])
        kth_idx = order[rank == self.k - 1]
        top_idx = order[rank < self.k]
        thresholds[who[kth_idx]] = scores[kth_idx]
        return who[top_idx], ids[top_idx], scores[top_idx]


def _scores(
    queries: np.ndarray, who: np.ndarray, candidates: np.ndarray, whom: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(who), candidates.dtype)
    for start in range(0, len(who), _PAIRS_PER_STEP):
        chunk = slice(start, start + _PAIRS_PER_STEP)
        scores[chunk] = np.einsum(
            "ij,ij->i", queries[who[chunk]], candidates[whom[chunk]]
        )
    return scores


def _check_score_overflow(
    query: np.ndarray, candidate: np.ndarray, score: float
) -> None:
    has_wrapped = isinstance(score, int) and score != query.astype(
        object
    ) @ candidate.astype(object)
    if has_wrapped or not math.isfinite(score):
        raise OverflowError("an inner product does not fit the type of the scores")


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms without squaring the components, which could overflow."""
    return np.hypot.reduce(vectors, axis=1, dtype=float)


def _prepare_vectors(rows: DataFrame, kind: str) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast(f"array<{kind}>"),
    )
    # This also drops null and NaN components: the predicate is null for the former, and Spark orders NaN above infinity.
    valid_rows = rows.filter(
        F.isnotnull("vec_id")
        & F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    )
    with_norms = valid_rows.withColumn(
        "norm", F.aggregate("embedding", F.lit(0.0), lambda norm, x: F.hypot(norm, x))
    )
    return checkpoint_and_release_shuffle(
        keep_last(with_norms, ["vec_id"], ["norm", "embedding"])
    )


def _principal_axes(
    candidates: DataFrame, width: int, head_energy: float
) -> tuple[np.ndarray, int]:
    """Return the candidates' right singular vectors, via their Gram matrix, and how many capture ``head_energy``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            vectors = (
                flatten_list_column(batch, "embedding").reshape(-1, width).astype(float)
            )
            gram += vectors.T @ vectors
        cells = np.flatnonzero(gram)
        yield pa.record_batch({"cell": cells, "value": gram.ravel()[cells]})

    partial_grams = candidates.select("embedding").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    cell_sums = (
        partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    gram = np.zeros(width * width)
    gram[cell_sums["cell"].to_numpy()] = np.nan_to_num(cell_sums["value"].to_numpy())
    axes, energies, _ = np.linalg.svd(
        gram.reshape(width, width) / (np.abs(gram).max() or 1)
    )
    return (
        axes,
        int(np.searchsorted(np.cumsum(energies), head_energy * energies.sum())) + 1,
    )

"""Exact top-k inner product search using a pivot index.

By the triangle inequality, the distance from a query to a candidate is at least
``|d(q, p) - d(x, p)|`` for every pivot ``p`` (Micó, Oncina and Vidal 1994). Since
``2 dot(q, x) = |q|^2 + |x|^2 - d(q, x)^2``, the largest of these lower bounds gives an upper bound
on the score. Candidates are scored in descending order of upper bound, and a query terminates
early once the next bound is below its k-th best score.

Pruning skips most of the work for clustered vectors and little for vectors spread evenly across
all dimensions. Results are exact in both cases.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from trophylake.llm.corpus import read_table
from trophylake.llm.words import owners, positions_within_segments
from trophylake.operators.skew import get_shuffle_partitions
from trophylake.sources.storage import materialize

QUANTIZATION_SCALE = 64
NUM_NEIGHBOURS = 20
NUM_PIVOTS = 32
PIVOT_SAMPLE_SIZE = 2048
QUERIES_PER_BLOCK = 4096
CANDIDATES_PER_BLOCK = 8192

_QUERY_STRIDE = 20
# Batch sizes are chosen so that the working arrays fit in a core's CPU cache.
_QUERY_BATCH_SIZE = 16
_CANDIDATE_BATCH_SIZE = 512
# Tolerance for floating-point error in distances, relative to the largest magnitude involved.
_BOUND_TOLERANCE = 1e-5
_SCORE_RANGE = (-(2**63), 2**63 - 1)


class VectorBlock(NamedTuple):
    """A block of pivot index rows as NumPy arrays."""

    ids: np.ndarray
    vectors: np.ndarray
    to_pivots: np.ndarray


def quantize(embeddings: DataFrame, scale: int = QUANTIZATION_SCALE) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Rows whose embedding is null or has a null or non-finite component are dropped.
    """
    components = col("embedding").cast("array<double>")
    all_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = transform(components, lambda x: floor(x * scale))
    return embeddings.filter(all_finite).select("vec_id", vector.alias("vector"))


def build_pivot_index(
    vectors: DataFrame,
    num_pivots: int = NUM_PIVOTS,
    sample_size: int = PIVOT_SAMPLE_SIZE,
) -> DataFrame:
    """Materialize the distinct ``vec_id, vector`` rows (integers) with their pivot distances in ``to_pivots``.

    Pivots are selected by farthest-point sampling from ``sample_size`` rows; they affect search
    speed but never the result. Rows with a null id or vector are dropped.
    """
    vectors_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    vectors_df = materialize(vectors_df.distinct())
    sample = (
        vectors_df.orderBy(xxhash64("vec_id", "vector")).limit(sample_size).toArrow()
    )
    pivots = _farthest_point_sample(
        _to_padded_matrix(sample["vector"].combine_chunks()).astype(float), num_pivots
    )

    def add_pivot_distances(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _pivot_distances(
                _to_padded_matrix(batch["vector"]).astype(float), pivots
            ).astype(np.float32)
            distance_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(pivots), distances.ravel()
            )
            yield batch.append_column("to_pivots", distance_lists)

    return materialize(
        vectors_df.mapInArrow(
            add_pivot_distances,
            "vec_id long, vector array<long>, to_pivots array<float>",
        )
    )


def top_k(
    index_df: DataFrame,
    is_query: Column,
    k: int = NUM_NEIGHBOURS,
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """For each pivot index row matching ``is_query``, find the top ``k`` rows with other ids by inner product.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by the smaller
    id, and a query with fewer than ``k`` candidates returns fewer rows. Each query block is paired
    with each candidate block in a tile of bounded size. Rows are hash-partitioned into blocks, so
    duplicate vectors are spread across them.

    Shorter vectors are zero-padded, and scores saturate at the 64-bit range. Different vectors that
    share an id are treated as separate queries and candidates. An empty index returns no rows.
    """
    keyed_df = index_df.withColumn("row_key", xxhash64("vec_id", "vector"))
    candidate_count, query_count = keyed_df.select(
        count("*"), count_if(is_query)
    ).first()
    num_query_blocks = max(1, math.ceil(query_count / queries_per_block))
    num_candidate_blocks = max(1, math.ceil(candidate_count / candidates_per_block))

    def assign_block_pairs(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> DataFrame:
        other_block_ids = explode(sequence(lit(0), lit(num_other_blocks - 1)))
        return df.withColumn(
            block_col, pmod("row_key", lit(num_blocks)).cast("int")
        ).withColumn(other_col, other_block_ids)

    queries_df = assign_block_pairs(
        keyed_df.filter(is_query),
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    candidates_df = assign_block_pairs(
        keyed_df,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    combined_df = queries_df.withColumn("asks", lit(True)).unionByName(
        candidates_df.withColumn("asks", lit(False))
    )
    tile_id = col("query_block").cast("long") * num_candidate_blocks + col(
        "candidate_block"
    )
    # Tiles are few and equally expensive, so assign them round-robin; hash partitioning would cause skew.
    num_tasks = min(
        num_query_blocks * num_candidate_blocks,
        get_shuffle_partitions(index_df.sparkSession),
    )
    tiles_df = combined_df.withColumns(
        {"tile": tile_id, "task": (tile_id % num_tasks).cast("int")}
    ).repartitionById(num_tasks, "task")

    def search_tile(tile: pa.Table) -> pa.Table:
        query_mask = tile["asks"].to_numpy()
        matrices = [
            _to_padded_matrix(tile[name].combine_chunks())
            for name in ("vector", "to_pivots")
        ]
        block = VectorBlock(tile["vec_id"].to_numpy(), *matrices)
        queries, candidates = (
            VectorBlock(*(column[mask] for column in block))
            for mask in (query_mask, ~query_mask)
        )
        query_idx, candidate_idx, scores, _ = search_block(queries, candidates, k)
        keys = {
            "query_id": queries.ids[query_idx],
            "row_key": tile["row_key"].to_numpy()[query_mask][query_idx],
        }
        return pa.table(
            {**keys, "vec_id": candidates.ids[candidate_idx], "score": scores}
        )

    matches_df = tiles_df.groupBy("task", "tile").applyInArrow(
        search_tile, "query_id long, row_key long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "row_key").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches in ``embeddings`` for each embedding whose id is divisible by 20."""
    index_df = build_pivot_index(quantize(read_table(spark, data_dir, "embeddings")))
    return top_k(index_df, col("vec_id") % _QUERY_STRIDE == 0)


def search_block(
    queries: VectorBlock, candidates: VectorBlock, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return each query's top k as query indices, candidate indices and scores, plus the number of pairs scored."""
    results = [np.zeros((3, 0), np.int64)]
    num_scored = 0
    if len(queries.ids) and len(candidates.ids):
        exact_dtype = _select_exact_dtype(queries.vectors, candidates.vectors)
        cast_queries, cast_candidates = (
            block._replace(vectors=block.vectors.astype(exact_dtype))
            for block in (queries, candidates)
        )
        for start, upper_bounds in _score_upper_bounds(queries, candidates):
            query_batch = VectorBlock(
                *(column[start : start + len(upper_bounds)] for column in cast_queries)
            )
            order, scores, thresholds = _score_in_order(
                query_batch, cast_candidates, upper_bounds, k
            )
            was_scored = scores > -math.inf
            num_scored += np.count_nonzero(was_scored)
            for row in range(len(upper_bounds)):
                meets_threshold = was_scored[row] & (scores[row] >= thresholds[row])
                indices = order[row, meets_threshold]
                row_scores = scores[row, meets_threshold].astype(np.int64)
                top_idx = np.lexsort((cast_candidates.ids[indices], ~row_scores))[:k]
                results.append(
                    np.array(
                        [
                            np.full(len(top_idx), start + row),
                            indices[top_idx],
                            row_scores[top_idx],
                        ]
                    )
                )
    return *np.concatenate(results, axis=1), num_scored


def _score_upper_bounds(
    queries: VectorBlock, candidates: VectorBlock
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query batch's start index and the score upper bound for every query-candidate pair."""
    query_sq_norms, candidate_sq_norms = (
        np.square(block.vectors.astype(float)).sum(axis=1)
        for block in (queries, candidates)
    )
    max_norm = math.sqrt(max(query_sq_norms.max(), candidate_sq_norms.max()))
    tolerance = _BOUND_TOLERANCE * (
        max_norm + float(max(queries.to_pivots.max(), candidates.to_pivots.max()))
    )
    dists_by_pivot = np.ascontiguousarray(candidates.to_pivots.T)
    for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        max_diff, diff = np.zeros(
            (2, len(queries.ids[batch]), len(candidate_sq_norms)), np.float32
        )
        for query_dists, candidate_dists in zip(
            queries.to_pivots[batch].T, dists_by_pivot
        ):
            np.subtract(query_dists[:, None], candidate_dists, out=diff)
            np.maximum(max_diff, np.abs(diff, out=diff), out=max_diff)
        dist_lower_bounds = np.maximum(max_diff.astype(float) - tolerance, 0)
        yield start, (
            (query_sq_norms[batch, None] + candidate_sq_norms) * (1 + _BOUND_TOLERANCE)
            - dist_lower_bounds**2
        ) / 2


def _score_in_order(
    queries: VectorBlock, candidates: VectorBlock, upper_bounds: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return, per query, candidate indices by descending bound, scores (-inf if skipped) and the k-th best score."""
    order, upper_bounds = _sort_bounds_descending(upper_bounds)
    scores = np.full(order.shape, -math.inf, queries.vectors.dtype)
    top_scores = np.full((len(order), k), -math.inf, scores.dtype)
    active = np.arange(len(order))
    for start in range(0, order.shape[1], _CANDIDATE_BATCH_SIZE):
        # An equal score could still win the tie-break on id, so only a strictly lower bound terminates a query.
        active = active[
            np.maximum(upper_bounds[active, start], _SCORE_RANGE[0])
            >= top_scores[active, 0]
        ]
        if not len(active):
            break
        batch = slice(start, start + _CANDIDATE_BATCH_SIZE)
        candidate_idx = order[active, batch]
        pairs = zip(candidate_idx, queries.vectors[active])
        products = np.array(
            [
                candidates.vectors.take(indices, axis=0).dot(query)
                for indices, query in pairs
            ]
        )
        is_self_match = candidates.ids[candidate_idx] == queries.ids[active, None]
        products = np.where(is_self_match, -math.inf, products.clip(*_SCORE_RANGE))
        scores[active, batch] = products
        top_scores[active] = np.partition(
            np.hstack([top_scores[active], products]), -k, axis=1
        )[:, -k:]
    return order, scores, top_scores[:, 0]


def _sort_bounds_descending(upper_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's indices sorted by descending upper bound, along with the sorted bounds.

    Bounds are finely quantized, rounding up, so that bound and index pack into one integer, which sorts several times faster.
    """
    index_bits = upper_bounds.shape[1].bit_length()
    max_bound = upper_bounds.max()
    step = (max_bound - upper_bounds.min() + 1) / (1 << 30 - index_bits)
    keys = ((max_bound - upper_bounds) / step).astype(
        np.int32
    ) << index_bits | np.arange(upper_bounds.shape[1], dtype=np.int32)
    keys.sort(axis=1)
    return keys & (1 << index_bits) - 1, max_bound - (keys >> index_bits) * step


def _select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that represents every partial sum of an inner product exactly."""
    max_magnitude = math.prod(
        np.linalg.norm(matrix.astype(float), axis=1).max() + 1
        for matrix in (left, right)
    )
    return (
        np.float32
        if max_magnitude < 2**24
        else np.float64 if max_magnitude < 2**53 else object
    )


def _farthest_point_sample(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots greedily: start at the origin, then repeatedly add the row farthest from its nearest pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), math.inf)
    while len(pivots) < min(num_pivots, len(sample) + 1):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    shared_dims = min(vectors.shape[1], pivots.shape[1])
    sq_norm_sums = np.square(vectors).sum(axis=1)[:, None] + np.square(pivots).sum(
        axis=1
    )
    return np.sqrt(
        np.maximum(
            sq_norm_sums - 2 * vectors[:, :shared_dims] @ pivots[:, :shared_dims].T, 0
        )
    )


def _to_padded_matrix(lists: pa.Array) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), values.dtype)
    matrix[owners(lengths), positions_within_segments(lengths)] = values
    return matrix

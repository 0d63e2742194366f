"""Context trees stored as a ``lang, path, count`` table, which may be far too large for a single machine.

A *leaf* is a maximum-length context encoded as an integer, most recent byte first. Every shorter
context is the ancestor of a range of leaves. A *slice* is a range partition of the leaves plus
their ancestors, and contains all the counts needed to encode a byte following any of those leaves.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    shiftright,
    when,
)

from trophylake.llm.context_trees import ContextTree
from trophylake.operators.ordered import running_sum, scan_in_order
from trophylake.sources.storage import materialize

# Maps each language to its (paths, counts) arrays, ordered by language name.
Counts = dict[str, tuple[np.ndarray, np.ndarray]]

_EMPTY_CONTEXT = 1


def group_counts_by_language(path_counts: pa.Table) -> Counts:
    grouped = (
        path_counts.group_by("lang")
        .aggregate([("path", "list"), ("count", "list")])
        .sort_by("lang")
    )
    rows = zip(
        grouped["lang"].to_pylist(),
        grouped["path_list"].to_numpy(),
        grouped["count_list"].to_numpy(),
    )
    return {lang: (paths, counts) for lang, paths, counts in rows}


def columns_to_lists(bits: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per column."""
    num_languages, num_lists = bits.shape
    return pa.ListArray.from_arrays(
        np.arange(num_lists + 1) * num_languages, bits.T.ravel()
    )


def select_most_frequent_contexts(trees: DataFrame, max_paths: int) -> DataFrame:
    """Return the paths, across all languages, of the empty context and the most frequent contexts that fit ``max_paths``.

    An ancestor context is at least as frequent and has a smaller key, so it is retained whenever a descendant is.
    """
    paths_df = trees.withColumn("context", shiftright("path", 8))
    contexts_df = materialize(
        paths_df.groupBy("context").agg(
            F.sum("count").alias("uses"), count("*").alias("paths")
        )
    )
    ranked_df = scan_in_order(
        contexts_df, [], [desc("uses"), "context"], through=running_sum(col("paths"))
    )
    top_contexts_df = ranked_df.filter(
        (col("through") <= max_paths) | (col("context") == _EMPTY_CONTEXT)
    )
    return paths_df.join(top_contexts_df, "context", "left_semi").drop("context")


def look_up_code_lengths(
    queries: DataFrame, trees: DataFrame, order: int, paths_per_slice: int
) -> DataFrame:
    """Return per-language code lengths (``bits``) for each query ``path``. Each task loads one slice and streams its queries."""
    boundaries = _slice_boundaries(trees, order, paths_per_slice)

    def find_slices(leaves: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, leaves.to_numpy(), "right"), pa.int32()
        )

    def compute_code_lengths(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_batches, slice_trees = [], []
        for batch in batches:
            if not slice_trees:
                count_batches.append(batch.filter(batch["lang"].is_valid()))
            paths = batch["path"].filter(batch["lang"].is_null())
            if len(paths):
                slice_trees = slice_trees or build_trees(
                    group_counts_by_language(pa.Table.from_batches(count_batches)),
                    order,
                )
                bits = np.array(
                    [tree.code_lengths(paths.to_numpy()) for tree in slice_trees]
                )
                yield pa.record_batch({"path": paths, "bits": columns_to_lists(bits)})

    first_slice, last_slice = (
        arrow_udf(find_slices, "int")(_padded_leaf(order, pad_byte))
        for pad_byte in (0, 255)
    )
    combined_df = trees.unionByName(queries, allowMissingColumns=True).withColumn(
        "slice", explode(sequence(first_slice, last_slice))
    )
    counts_first_df = combined_df.repartitionById(
        len(boundaries) + 1, "slice"
    ).sortWithinPartitions(isnull("lang"))
    return counts_first_df.mapInArrow(
        compute_code_lengths, "path long, bits array<double>"
    )


def build_trees(counts: Counts, order: int) -> list[ContextTree]:
    return [
        ContextTree(paths, path_counts, order) for paths, path_counts in counts.values()
    ]


def _slice_boundaries(trees: DataFrame, order: int, paths_per_slice: int) -> np.ndarray:
    """Return the range partition boundaries: the starting leaf of each slice after the first."""
    leaf_counts_df = materialize(
        trees.select(_padded_leaf(order, 0).alias("leaf")).groupBy("leaf").count()
    )
    cumulative_df = scan_in_order(
        leaf_counts_df, [], ["leaf"], through=running_sum(col("count"))
    )
    starts_df = cumulative_df.groupBy(ceil(col("through") / paths_per_slice)).agg(
        F.min("leaf").alias("leaf")
    )
    return np.sort(starts_df.toArrow()["leaf"].to_numpy())[1:]


def _padded_leaf(order: int, pad_byte: int) -> Column:
    """Return the leaf obtained by padding a path's context to ``order`` bytes with ``pad_byte``."""
    leaf = lit(0).cast("long")
    for depth in range(1, order + 1):
        prefix = shiftright("path", 8 * depth)
        leaf = leaf * 256 + when(prefix > _EMPTY_CONTEXT, prefix % 256).otherwise(
            pad_byte
        )
    return leaf

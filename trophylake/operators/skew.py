"""Skew-aware joins and sorts for data where one key holds a large share of the rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. That
excludes joining rows to an aggregate over the same key, the common pattern here, so hot keys are
salted explicitly. The choice of strategy affects performance only, never results.

All three joins support inner, left, semi and anti joins to a lookup table with one row per key:

* ``salted_join`` shuffles both sides and supports any column types.
* ``broadcast_or_salted_join`` first tries to broadcast a materialized lookup table to avoid a shuffle.
* ``materialize_and_join`` does the same for a lookup table that has not been computed yet.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from trophylake.sources.storage import materialize

ROWS_PER_TASK_SETTING = "spark.trophylake.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
BROADCAST_ROWS_SETTING = "spark.trophylake.broadcastRows"
DEFAULT_BROADCAST_ROWS = 2_000_000

# Maps each hot key's hash to its number of salt buckets.
HotKeys = dict[int, int]

_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampType)
# Any key beyond this per-partition cap has under a quarter of the rows of an average partition.
_HOT_KEYS_PER_PARTITION = 4
# Salt buckets are hash-partitioned, so several are needed per task to balance the load.
_SALT_BUCKETS_PER_TASK = 8
_SAMPLED_ROWS_AT_LIMIT = 100


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession, fan_out: int = 1) -> int:
    """Return the target number of input rows per task when each may expand into ``fan_out`` rows."""
    return max(
        1,
        int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
        // fan_out,
    )


def detect_hot_keys(
    df: DataFrame, keys: list[str], fan_out: int = 1, partitions: int | None = None
) -> HotKeys:
    """Sample the key columns to find keys that exceed the target number of rows per task.

    ``fan_out`` is the number of rows that each row may expand into downstream.
    ``partitions`` is the target partition count and defaults to the session's shuffle partitions.
    """
    rows_per_task = get_rows_per_task(df.sparkSession, fan_out)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / rows_per_task)
    key_counts_df = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("hash"))
        .count()
    )
    hot_keys_df = key_counts_df.filter(col("count") > rows_per_task * fraction).orderBy(
        desc("count")
    )
    partitions = partitions or get_shuffle_partitions(df.sparkSession)
    # Round up to powers of two so there are only a few distinct bucket counts.
    return {
        key_hash: _SALT_BUCKETS_PER_TASK
        * 2 ** math.ceil(math.log2(min(count / fraction / rows_per_task, partitions)))
        for key_hash, count in hot_keys_df.limit(
            _HOT_KEYS_PER_PARTITION * partitions
        ).collect()
    }


def is_hot_key(keys: list[str], hot: Iterable[int]) -> Column:
    """Return whether a row's key is in the result of ``detect_hot_keys``; never null."""
    return xxhash64(*keys).isin(*hot)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether all columns are fixed-width and the exact row count is within the broadcast limit."""
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return (
        all(isinstance(field.dataType, _FIXED_WIDTH) for field in df.schema)
        and df.count() <= max_rows
    )


def compute_salt(columns: list[str], num_buckets: Column) -> Column:
    """Compute a salt in ``[0, num_buckets)`` that distributes rows evenly, including exact duplicates.

    The salt depends on the given columns and the input partition but not on row order, so a task
    retried after executor loss sends every row to the same partition.
    """
    return pmod(xxhash64(*columns, spark_partition_id()), num_buckets).cast("int")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    fan_out: int = 1,
) -> DataFrame:
    """Join by splitting hot keys into salt buckets and replicating only those keys' lookup rows to each bucket.

    Pass ``hot`` when ``df`` is expensive to compute and its hot keys are known from its source.
    """
    if hot is None:
        hot = detect_hot_keys(df, on, fan_out)
    if not hot:
        return df.join(lookup_df, on, how)
    keys_by_bucket_count = {
        count: [key for key in hot if hot[key] == count] for count in set(hot.values())
    }
    num_buckets = coalesce(
        *[
            when(is_hot_key(on, keys), count)
            for count, keys in keys_by_bucket_count.items()
        ],
        lit(1),
    )
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = compute_salt(hashable_cols, num_buckets)
    if fan_out > 1:
        # Even the duplicates in one input split can overload a task, so salt by row ID; sorting makes that deterministic.
        df = df.sortWithinPartitions(*hashable_cols)
        salt = pmod(xxhash64(monotonically_increasing_id()), num_buckets).cast("int")
    salted_df = df.withColumn("_salt", when(num_buckets > 1, salt).otherwise(0))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    if fan_out > 1:
        # The input is small but the output is large, so Spark must neither broadcast nor coalesce the salted side.
        salted_df = salted_df.repartition(
            get_shuffle_partitions(df.sparkSession), *on, "_salt"
        ).hint("merge")
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Broadcast a materialized lookup table if it passes ``fits_broadcast``; otherwise use ``salted_join``."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    return salted_join(df, lookup_df, on, how)


def materialize_and_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Materialize the lookup table, then apply ``broadcast_or_salted_join``.

    Without materializing, Spark learns its size only after shuffling both sides.
    """
    return broadcast_or_salted_join(df, materialize(lookup_df), on, how)


def range_partition_with_tiebreak(
    df: DataFrame, *order_cols: Column | str
) -> DataFrame:
    """Range-partition rows, breaking ties by input partition ID so that tied rows can be split too."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_cols, "_origin")
        .drop("_origin")
    )


def skew_aware_sort(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Sort globally while distributing large groups of tied rows across tasks."""
    return range_partition_with_tiebreak(df, *order_cols).sortWithinPartitions(
        *order_cols
    )

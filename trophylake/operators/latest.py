"""Deduplication to one row per key. Uses aggregates so that hot keys are reduced before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def get_max_row_per_key(
    df: DataFrame, keys: list[str], order_cols: list[str], *aggregates: Column
) -> DataFrame:
    """Return the greatest row per key by ``order_cols``, along with any additional group aggregates.

    Ties are broken by the remaining columns from left to right. Nulls sort lowest and NaN is the highest number.
    """
    other_cols = [name for name in df.columns if name not in keys + order_cols]
    grouped_df = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *other_cols)).alias("_row"), *aggregates
    )
    output_cols = [name if name in keys else f"_row.{name}" for name in df.columns]
    return grouped_df.select(*output_cols, *grouped_df.columns[len(keys) + 1 :])


def get_rows_to_upsert(
    target_df: DataFrame, source_df: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Return the latest source row per key if the key is new or the row is strictly newer than the target's.

    The target must be unique by key. ``merge_action`` marks each row as ``updated`` or ``inserted``.
    """
    latest_df = get_max_row_per_key(
        source_df.select(*target_df.columns), [key], [version_col]
    )
    joined_df = latest_df.join(
        target_df.select(key, col(version_col).alias("_stored")), key, "left"
    )
    action = when(col("_stored").isNull(), "inserted").when(
        col(version_col) > col("_stored"), "updated"
    )
    return joined_df.select(*target_df.columns, action.alias("merge_action")).filter(
        col("merge_action").isNotNull()
    )

"""Window functions for groups that are too large for one task.

A regular window sends a whole group to a single task. Here large groups are range-partitioned into
consecutive blocks. The window is evaluated per block, and the state carried over from the group's
other blocks (such as their sum or last value) comes from one summary row per block.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    rank,
    spark_partition_id,
    struct,
    when,
)

from trophylake.operators.skew import (
    HotKeys,
    detect_hot_keys,
    range_partition_with_tiebreak,
    is_hot_key,
    materialize_and_join,
)
from trophylake.sources.storage import materialize

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so it can be evaluated block by block."""

    within: Callable[[WindowSpec], Column]  # evaluates the function within one block
    summary: Callable[[Column], Column]  # aggregates a block, given the rows' sort key
    across: Callable[
        [Column, WindowSpec], Column
    ]  # computes the carry from the other blocks' summaries
    combine: Callable[[Column, Column], Column] = coalesce


# A callable with the same signature as ``scan_in_order``.
Scanner = Callable[..., DataFrame]


def running_sum(value: Column) -> Scan:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=_add_carry,
    )


def group_sum(value: Column) -> Scan:
    """Sum a non-null value over the row's whole group."""
    return Scan(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        )
        - summary,
        combine=_add_carry,
    )


def position() -> Scan:
    """Compute the 1-based row number within the group; tied rows get consecutive numbers."""
    return running_sum(lit(1))


def group_size() -> Scan:
    """Count the rows in the current row's group."""
    return group_sum(lit(1))


def last_non_null(value: Column) -> Scan:
    """Forward-fill the last non-null value. Requires an ascending order without ties."""
    return Scan(
        within=lambda window: last(value, ignorenulls=True).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
    )


def lag_value(value: Column) -> Scan:
    """Get the previous row's value. Requires non-null values and an ascending order without ties."""
    return Scan(
        within=lambda window: lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        across=lambda summary, window: lag(summary).over(window),
    )


def lead_value(value: Column) -> Scan:
    """Get the next row's value. Requires non-null values and an ascending order without ties."""
    return Scan(
        within=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda summary, window: lead(summary).over(window),
    )


def scan_in_order(
    rows: DataFrame, by: list[str], order: list[Column | str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed over each group of ``by`` in the given order.

    Groups may be arbitrarily large, and ``by`` may be empty. If most groups are small, use ``apply_ordered_scans``.
    """
    # Materialize because range boundaries are sampled, and both reads below must see the same boundaries.
    blocks_df = materialize(
        range_partition_with_tiebreak(rows, *by, *order).withColumn(
            "_block", spark_partition_id()
        )
    )
    num_blocks = len(blocks_df.inputFiles())
    if num_blocks <= 1:
        return _scan_by_window(blocks_df, [*by, "_block"], order, **scans).drop(
            "_block"
        )

    block_key = struct(*by, "_block").alias("_block_key")
    cross_block_window = Window.partitionBy(*by).orderBy("_block")
    # Only a block's first and last group can span other blocks, so this has at most two rows per block.
    carry_df = (
        blocks_df.groupBy(*by, "_block")
        .agg(
            *[scan.summary(struct(*order)).alias(name) for name, scan in scans.items()]
        )
        .select(
            block_key,
            *[
                scan.across(col(name), cross_block_window).alias(f"_carried_{name}")
                for name, scan in scans.items()
            ],
            count("*")
            .over(cross_block_window.rowsBetween(*_UNBOUNDED_FRAME))
            .alias("_blocks"),
        )
        .filter(col("_blocks") > 1)
    )
    repartitioned_df = blocks_df.repartitionById(num_blocks, "_block")
    scanned_df = _scan_by_window(
        repartitioned_df, [*by, "_block"], order, **scans
    ).select("*", block_key)
    combined_cols = [
        scan.combine(col(name), col(f"_carried_{name}")).alias(name)
        for name, scan in scans.items()
    ]
    return scanned_df.join(broadcast(carry_df), "_block_key", "left").select(
        *rows.columns, *combined_cols
    )


def apply_ordered_scans(
    rows: DataFrame,
    keys: list[str],
    transform: Callable[[DataFrame, Scanner], DataFrame],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run ``transform(rows, scan)`` with ``scan_in_order`` for hot keys and regular windows for the rest.

    Every grouping in ``transform`` must include ``keys``. It should aggregate before scanning,
    so that duplicate rows are never shuffled. Pass ``hot`` when ``rows`` is expensive
    to compute and its hot keys are known from its source.
    """
    return _route_by_skew(
        rows,
        keys,
        detect_hot_keys(rows, keys) if hot is None else hot,
        small=lambda df: transform(df, _scan_by_window),
        large=lambda df: transform(df, scan_in_order),
    )


def with_rank(
    rows: DataFrame,
    output_col: str,
    by: list[str],
    value_col: str,
    descending: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add each row's 1-based rank within its group. As in SQL ``RANK``, ties share a rank and leave gaps.

    Large groups are ranked from counts of their distinct values, so their rows are never sorted.
    ``hot`` is the result of ``detect_hot_keys`` for ``by``; if omitted, every group is treated as large.
    ``rows`` is read more than once, and the ``by`` and ``value_col`` columns must not contain nulls.
    """
    order = desc(value_col) if descending else asc(value_col)

    def rank_by_window(df: DataFrame) -> DataFrame:
        return df.withColumn(
            output_col,
            rank().over(Window.partitionBy(*by).orderBy(order)).cast("bigint"),
        )

    def rank_by_counts(df: DataFrame) -> DataFrame:
        counts_df = scan_in_order(
            df.groupBy(*by, value_col).count(),
            by,
            [order],
            through=running_sum(col("count")),
        )
        ranks_df = counts_df.select(
            *by, value_col, (col("through") - col("count") + 1).alias(output_col)
        )
        return materialize_and_join(df, ranks_df, [*by, value_col])

    return (
        rank_by_counts(rows)
        if hot is None
        else _route_by_skew(rows, by, hot, rank_by_window, rank_by_counts)
    )


def _route_by_skew(
    rows: DataFrame,
    keys: list[str],
    hot: HotKeys,
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    if not hot:
        return small(rows)
    is_hot = is_hot_key(keys, hot)
    return small(rows.filter(~is_hot)).unionByName(large(rows.filter(is_hot)))


def _scan_by_window(
    rows: DataFrame, by: list[str], order: list[Column | str], **scans: Scan
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    return rows.withColumns({name: scan.within(window) for name, scan in scans.items()})


def _add_carry(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))

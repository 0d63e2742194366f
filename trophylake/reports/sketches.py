"""Approximate reports built on fixed-size, mergeable sketches, which avoid shuffling raw values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from trophylake.functions.tiers import is_percentage
from trophylake.functions.utc import utc_week
from trophylake.plans.silver import silver_rows
from trophylake.settings import DEFAULT_RULE, SilverRule
from trophylake.sources.inputs import read_input
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import BRONZE_ACHIEVEMENTS, Table

WEEKLY_SKETCHES = Table(
    "history", "weekly_sketches", "week_start date, games binary, achievements binary"
)

# 2**15 registers take 32 KB and have a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
# Bounds a quantile's rank error to 1/2,000 of the row count.
_QUANTILE_ACCURACY = 2_000
# Bounds the error in a name's count to 0.022% of the row count.
_NAME_COUNTERS = 12_000
# Midpoint between the support at which a name must be reported (0.1%) and below which it must be excluded (0.05%).
_FREQUENT_NAME_SUPPORT = 0.00075
# At most this many names can each reach 0.05% support.
_MAX_FREQUENT_NAMES = 2_000


def weekly_sketches(achievements: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the games and (game, achievement name) pairs pulled in each UTC week."""
    achievement_hash = when(
        col("achievement_name").isNotNull(), xxhash64("appid", "achievement_name")
    )
    return (
        achievements.filter(col("appid").isNotNull())
        .groupBy(utc_week("pulled_at").alias("week_start"))
        .agg(
            hll_sketch_agg("appid", _HLL_LG_CONFIG_K).alias("games"),
            hll_sketch_agg(achievement_hash, _HLL_LG_CONFIG_K).alias("achievements"),
        )
    )


def estimate_weekly_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct counts from ``weekly_sketches`` output (one row per week)."""

    def cumulative_sketch(name: str) -> Column:
        return hll_union_agg(name).over(Window.orderBy("week_start"))

    sketch_columns = ("games", "achievements")
    return sketches.select(
        "week_start",
        *[hll_sketch_estimate(name).alias(name) for name in sketch_columns],
        *[
            hll_sketch_estimate(cumulative_sketch(name)).alias(f"{name}_so_far")
            for name in sketch_columns
        ],
    )


def approx_weekly_coverage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the number of distinct games and achievements pulled, per week and cumulatively."""
    sketches = weekly_sketches(read_input(spark, data_dir, BRONZE_ACHIEVEMENTS))
    return estimate_weekly_coverage(
        (warehouse or Warehouse.scratch(spark)).overwrite(WEEKLY_SKETCHES, sketches)
    )


def approx_completion_quantiles(
    spark: SparkSession, data_dir: str, rule: SilverRule = DEFAULT_RULE
) -> DataFrame:
    """Estimate completion percentiles 1 to 99 across silver, as a cheap way to set rarity thresholds."""
    silver = silver_rows(
        read_input(spark, data_dir, BRONZE_ACHIEVEMENTS), rule, ["percentage"]
    )
    percentiles = percentile_approx(
        "percentage",
        [percentile / 100 for percentile in range(1, 100)],
        _QUANTILE_ACCURACY,
    )
    return (
        silver.filter(is_percentage(col("percentage")))
        .agg(percentiles.alias("percentiles"))
        .select(posexplode("percentiles").alias("index", "percentage"))
        .select((col("index") + 1).alias("percentile_no"), "percentage")
    )


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent achievement names in bronze to identify placeholders.

    Returns every name found in at least 0.1% of the rows with a non-null name, and none below 0.05%.
    """
    name = col("achievement_name")
    top_names = call_function(
        "approx_top_k", name, lit(_MAX_FREQUENT_NAMES), lit(_NAME_COUNTERS)
    )
    return (
        read_input(spark, data_dir, BRONZE_ACHIEVEMENTS)
        .filter(name.isNotNull())
        .agg(top_names.alias("top"), count("*").alias("named_rows"))
        .select("named_rows", inline("top").alias("achievement_name", "estimated_rows"))
        .filter(col("estimated_rows") >= col("named_rows") * _FREQUENT_NAME_SUPPORT)
        .drop("named_rows")
    )

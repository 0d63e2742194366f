"""Reports on the distribution of completion percentages in silver.

These reports first aggregate the rows above the player threshold and then apply the silver rule to
the aggregates, so silver itself is never built. Only percentages from 0 to 100 are used, but all
rows count toward the rule.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from trophylake.functions.tiers import (
    is_percentage,
    popularity_band,
    percentage_or_null,
)
from trophylake.operators.ordered import (
    Scanner,
    group_sum,
    apply_ordered_scans,
    running_sum,
)
from trophylake.plans.silver import filter_by_min_players, aggregate_silver_games
from trophylake.settings import DEFAULT_RULE, SilverRule
from trophylake.sources.inputs import read_input
from trophylake.tables import BRONZE_ACHIEVEMENTS

_BUCKET_WIDTH = 5
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def completion_histogram(
    spark: SparkSession, data_dir: str, rule: SilverRule = DEFAULT_RULE
) -> DataFrame:
    """Bin silver percentages into 20 five-point buckets, keeping empty buckets; the last bucket includes 100."""
    percentage = col("percentage")
    bucket = least(
        floor(percentage / _BUCKET_WIDTH) * _BUCKET_WIDTH, lit(100 - _BUCKET_WIDTH)
    )
    game_bucket_counts = (
        filter_by_min_players(read_input(spark, data_dir, BRONZE_ACHIEVEMENTS), rule)
        .groupBy("appid", when(is_percentage(percentage), bucket).alias("bucket_low"))
        .count()
        .withColumn("played", F.sum("count").over(Window.partitionBy("appid")))
        .filter(
            (col("played") >= rule.min_achievements) & col("bucket_low").isNotNull()
        )
    )
    all_buckets = (
        spark.range(0, 100, _BUCKET_WIDTH, 1)
        .toDF("bucket_low")
        .withColumn("count", lit(0))
    )
    histogram = (
        game_bucket_counts.unionByName(all_buckets, allowMissingColumns=True)
        .groupBy(col("bucket_low").cast("int").alias("bucket_low"))
        .agg(F.sum("count").alias("row_count"), count("appid").alias("games"))
    )
    cumulative_window = Window.orderBy("bucket_low")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count_sum = F.sum("row_count")
    return histogram.withColumn(
        "cumulative_share",
        try_divide(
            row_count_sum.over(cumulative_window), row_count_sum.over(total_window)
        ),
    )


def game_completion_quartiles(
    spark: SparkSession, data_dir: str, rule: SilverRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each silver game's exact completion median and quartiles, using linear interpolation.

    They are derived from cumulative counts over each game's distinct percentages, because the
    ``percentile`` aggregate would hold all of a game's values in one task.
    """
    eligible_rows = filter_by_min_players(
        read_input(spark, data_dir, BRONZE_ACHIEVEMENTS), rule
    )
    percentages = eligible_rows.select(
        "appid", percentage_or_null(col("percentage")).alias("percentage")
    )
    games = apply_ordered_scans(percentages, ["appid"], _compute_quartiles)
    return games.filter(col("played") >= rule.min_achievements).drop("played")


def difficulty_by_popularity(
    spark: SparkSession, data_dir: str, rule: SilverRule = DEFAULT_RULE
) -> DataFrame:
    """Compare achievement count and mean completion across popularity bands, weighting games equally."""
    games = aggregate_silver_games(
        read_input(spark, data_dir, BRONZE_ACHIEVEMENTS),
        rule,
        popularity_band(F.max("player_count")).alias("band_low"),
        count_distinct("achievement_name").alias("size"),
        avg(percentage_or_null(col("percentage"))).alias("ease"),
    )
    return games.groupBy("band_low").agg(
        count("*").alias("games"),
        avg("size").alias("avg_achievements"),
        avg("ease").alias("avg_completion_percent"),
    )


def _compute_quartiles(played: DataFrame, scan: Scanner) -> DataFrame:
    value_counts = played.groupBy("appid", "percentage").agg(
        count("*").alias("rows"), count("percentage").alias("used")
    )
    cumulative_counts = scan(
        value_counts,
        ["appid"],
        ["percentage"],
        through=running_sum(col("used")),
        row_count=group_sum(col("used")),
        played=group_sum(col("rows")),
    )
    quartiles = [
        _interpolate_quantile(quantile).alias(name)
        for name, quantile in _QUARTILES.items()
    ]
    return (
        cumulative_counts.filter(col("used") > 0)
        .groupBy("appid", "played", "row_count")
        .agg(*quartiles)
    )


def _interpolate_quantile(quantile: float) -> Column:
    def value_at(index: Column) -> Column:
        return F.min(when(col("through") > index, col("percentage")))

    fractional_index = (col("row_count") - 1) * quantile
    lower = value_at(floor(fractional_index))
    upper = value_at(ceil(fractional_index))
    return lower + (upper - lower) * (fractional_index - floor(fractional_index))

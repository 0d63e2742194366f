"""Backfill end-of-week snapshots of the gold summary, which is overwritten on every rebuild."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lead,
    lit,
    try_divide,
    when,
)

from trophylake.functions.utc import utc_week
from trophylake.operators.skew import detect_hot_keys, salted_join
from trophylake.plans.gold import summarize_games
from trophylake.plans.silver import (
    exceeds_min_players,
    filter_by_min_players,
    silver_rows,
)
from trophylake.settings import DEFAULT_RULE, SilverRule
from trophylake.sources.inputs import read_input
from trophylake.sources.storage import materialize
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import BRONZE_ACHIEVEMENTS, Table

WEEKLY_SUMMARY = Table(
    "history",
    "weekly_summary",
    "appid bigint, game_name string, total_achievements bigint, avg_completion_percent double, "
    "hardest_achievement_percent double, easiest_achievement_percent double",
    "week_start date",
)

_TITLE_KEYS = ["appid", "game_name"]


def build_weekly_summaries(
    achievements_df: DataFrame, rule: SilverRule = DEFAULT_RULE
) -> DataFrame:
    """Build an end-of-week summary snapshot for every week with at least one pull.

    Rows are aggregated once into materialized totals per title and week, then accumulated, which avoids
    re-aggregating the history for each week. Window sizes and the week list are bounded by the number of weeks.
    """
    totals_df = materialize(_aggregate_weekly_totals(achievements_df, rule))
    eligible_df = totals_df.filter(col("appid").isNotNull())

    # A game qualifies in the week its cumulative row count first reaches the minimum.
    min_rows = max(rule.min_achievements, 1)
    cumulative_rows = F.sum("count").over(Window.partitionBy("appid").orderBy("week"))
    qualifying_weeks_df = (
        eligible_df.groupBy("appid", "week")
        .agg(F.sum("row_count").alias("count"))
        .withColumn("rows_so_far", cumulative_rows)
        .filter(
            (col("rows_so_far") >= min_rows)
            & (col("rows_so_far") - col("count") < min_rows)
        )
        .select("appid", col("week").alias("admitted"))
    )
    summaries_df = salted_join(
        _build_cumulative_summaries(eligible_df),
        qualifying_weeks_df,
        ["appid"],
        hot=detect_hot_keys(eligible_df, ["appid"]),
    )

    all_weeks = totals_df.agg(collect_set("week")).scalar()
    effective_weeks = F.filter(
        "all_weeks",
        lambda week: (week >= greatest("week", "admitted"))
        & coalesce(week < col("next_week"), lit(True)),
    )
    return summaries_df.withColumn("all_weeks", all_weeks).select(
        explode(effective_weeks).alias("week_start"), *WEEKLY_SUMMARY.names
    )


def rebuild_week(
    warehouse: Warehouse,
    achievements_df: DataFrame,
    week: date,
    rule: SilverRule = DEFAULT_RULE,
) -> None:
    """Overwrite only the partition for the week starting on the given Monday; a week without pulls is left empty."""
    if week.weekday() != 0:
        raise ValueError(f"weeks start on a Monday, and {week} is not one")
    week_start = datetime.combine(week, time(), timezone.utc)
    as_of_df = achievements_df.filter(
        col("pulled_at") < week_start + timedelta(weeks=1)
    )
    if as_of_df.filter(col("pulled_at") >= week_start).isEmpty():
        as_of_df = as_of_df.limit(0)
    warehouse.replace_partition(
        WEEKLY_SUMMARY, week, summarize_games(silver_rows(as_of_df, rule))
    )


def backfill_weekly_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rule: SilverRule = DEFAULT_RULE,
    week: date | None = None,
) -> DataFrame:
    """Write the summary history partitioned by week, or rebuild a single ``week``, and return the full table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    achievements_df = read_input(spark, data_dir, BRONZE_ACHIEVEMENTS)
    if week is None:
        warehouse.overwrite(
            WEEKLY_SUMMARY,
            build_weekly_summaries(achievements_df, rule).hint(
                "rebalance", "week_start"
            ),
        )
    else:
        rebuild_week(warehouse, achievements_df, week, rule)
    return warehouse.read(WEEKLY_SUMMARY).select("week_start", *WEEKLY_SUMMARY.names)


def _aggregate_weekly_totals(achievements_df: DataFrame, rule: SilverRule) -> DataFrame:
    """Aggregate incremental totals per title and ``week``.

    Rows that fail the player threshold are grouped under a null ``appid``, only to record their week.
    """
    with_week_df = achievements_df.withColumn("week", utc_week("pulled_at"))
    first_seen_df = (
        filter_by_min_players(with_week_df, rule)
        .filter(col("achievement_name").isNotNull())
        .groupBy(*_TITLE_KEYS, "achievement_name")
        .agg(F.min("week").alias("week"))
        .select(*_TITLE_KEYS, "week", lit(True).alias("is_debut"))
    )
    title_keys_or_null = [
        when(exceeds_min_players(rule), col(name)).alias(name) for name in _TITLE_KEYS
    ]
    return (
        with_week_df.select(*title_keys_or_null, "week", "percentage")
        .unionByName(first_seen_df, allowMissingColumns=True)
        .groupBy(*_TITLE_KEYS, "week")
        .agg(
            (count("*") - count("is_debut")).alias("row_count"),
            count("is_debut").alias("debuts"),
            F.sum("percentage").alias("total"),
            count("percentage").alias("known"),
            F.min("percentage").alias("lowest"),
            F.max("percentage").alias("highest"),
        )
    )


def _build_cumulative_summaries(totals_df: DataFrame) -> DataFrame:
    """Build each title's cumulative summary for every ``week`` in which it has rows, valid until ``next_week``."""
    window = Window.partitionBy(*_TITLE_KEYS).orderBy("week")
    return totals_df.select(
        *_TITLE_KEYS,
        "week",
        lead("week").over(window).alias("next_week"),
        F.sum("debuts").over(window).alias("total_achievements"),
        try_divide(F.sum("total").over(window), F.sum("known").over(window)).alias(
            "avg_completion_percent"
        ),
        F.min("lowest").over(window).alias("hardest_achievement_percent"),
        F.max("highest").over(window).alias("easiest_achievement_percent"),
    )

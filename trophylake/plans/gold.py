"""Gold layer: per-game summary, hardest achievements and games ranked by completion rate."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, desc_nulls_last, row_number

from trophylake.operators.skew import skew_aware_sort
from trophylake.plans.silver import build_silver_achievements, silver_rows
from trophylake.session import run_concurrently
from trophylake.settings import DEFAULT_RULE, SilverRule
from trophylake.sources.inputs import read_input
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import (
    BRONZE_ACHIEVEMENTS,
    GOLD_COMPLETION_FRIENDLY,
    GOLD_HARDEST,
    GOLD_SUMMARY,
    SILVER_ACHIEVEMENTS,
)


def summarize_games(silver: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the distinct achievement count and the mean, min and max percentage per game and exact title.

    Null percentages are ignored. NaN sorts above all numbers and makes the mean NaN. If a game's
    rows have different player counts, the maximum is used to keep the result deterministic.
    """
    return silver.groupBy("appid", "game_name").agg(
        count_distinct("achievement_name").alias("total_achievements"),
        avg("percentage").alias("avg_completion_percent"),
        F.min("percentage").alias("hardest_achievement_percent"),
        F.max("percentage").alias("easiest_achievement_percent"),
        F.max("player_count").alias("player_count"),
        *aggregates,
    )


def filter_unlocked(achievements: DataFrame) -> DataFrame:
    """Keep achievements with a positive unlock percentage. NaN is kept because it sorts above all numbers."""
    return achievements.filter(col("percentage") > 0)


def hardest_achievements(silver: DataFrame) -> DataFrame:
    """Return all unlocked achievements, rarest first."""
    return skew_aware_sort(filter_unlocked(silver), "percentage")


def rank_games_by_completion(summary: DataFrame) -> DataFrame:
    """Sort the output of ``summarize_games`` by mean completion, easiest first."""
    games = summary.withColumnRenamed("total_achievements", "achievement_count")
    return _sort_easiest_first(games.select(*GOLD_COMPLETION_FRIENDLY.names))


def rank_top_n(df: DataFrame, order_by: list[str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank_no``. Each task keeps only its local top N, avoiding a full sort."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def build_gold(warehouse: Warehouse, silver_table: str | None = None) -> DataFrame:
    """Overwrite the three gold tables from silver, or ``silver_table`` if given, and return the stored summary."""
    silver = (
        warehouse.spark.table(silver_table)
        if silver_table
        else warehouse.read(SILVER_ACHIEVEMENTS)
    )

    def write_game_tables() -> None:
        summary = warehouse.overwrite(GOLD_SUMMARY, summarize_games(silver))
        warehouse.overwrite(GOLD_COMPLETION_FRIENDLY, rank_games_by_completion(summary))

    run_concurrently(
        warehouse.spark,
        write_game_tables,
        lambda: warehouse.overwrite(GOLD_HARDEST, hardest_achievements(silver)),
    )
    return warehouse.read(GOLD_SUMMARY)


def build_gold_game_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rule: SilverRule = DEFAULT_RULE,
) -> DataFrame:
    """Rebuild silver and the gold per-game achievement summary."""
    warehouse = warehouse or Warehouse.scratch(spark)
    silver = build_silver_achievements(spark, data_dir, warehouse, rule)
    return warehouse.overwrite(GOLD_SUMMARY, summarize_games(silver))


def build_gold_hardest_achievements(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rule: SilverRule = DEFAULT_RULE,
) -> DataFrame:
    """Rebuild silver and the gold table of all unlocked achievements, rarest first."""
    warehouse = warehouse or Warehouse.scratch(spark)
    silver = build_silver_achievements(spark, data_dir, warehouse, rule)
    # Sort again after writing: the files are sorted, but a scan does not preserve their order.
    return hardest_achievements(
        warehouse.overwrite(GOLD_HARDEST, hardest_achievements(silver))
    )


def build_gold_completion_friendly(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rule: SilverRule = DEFAULT_RULE,
) -> DataFrame:
    """Rebuild silver and the gold ranking of games by mean completion, easiest first."""
    warehouse = warehouse or Warehouse.scratch(spark)
    silver = build_silver_achievements(spark, data_dir, warehouse, rule)
    return _sort_easiest_first(
        warehouse.overwrite(
            GOLD_COMPLETION_FRIENDLY, rank_games_by_completion(summarize_games(silver))
        )
    )


def hardest_top100(
    spark: SparkSession,
    data_dir: str,
    rule: SilverRule = DEFAULT_RULE,
    limit: int = 100,
) -> DataFrame:
    """Return the ``limit`` rarest unlocked achievements in silver. Duplicate rows are ranked separately."""
    silver = silver_rows(read_input(spark, data_dir, BRONZE_ACHIEVEMENTS), rule)
    return rank_top_n(
        filter_unlocked(silver),
        ["percentage", "appid", "game_name", "achievement_name", "player_count"],
        limit,
    )


def _sort_easiest_first(games: DataFrame) -> DataFrame:
    return games.orderBy(
        desc_nulls_last("avg_completion_percent"), "appid", "game_name"
    )

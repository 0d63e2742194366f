"""The silver layer: achievements of games that pass the player count and achievement count thresholds."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from trophylake.operators.skew import materialize_and_join
from trophylake.settings import DEFAULT_RULE, SilverRule
from trophylake.sources.inputs import read_input
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import BRONZE_ACHIEVEMENTS, SILVER_ACHIEVEMENTS


def exceeds_min_players(rule: SilverRule) -> Column:
    """Return a predicate for player counts above the minimum; null counts do not match."""
    return col("player_count") > rule.min_players


def filter_by_min_players(
    achievements: DataFrame, rule: SilverRule = DEFAULT_RULE
) -> DataFrame:
    """Return the bronze rows with a non-null ``appid`` and a player count above the silver minimum."""
    return achievements.filter(col("appid").isNotNull() & exceeds_min_players(rule))


def aggregate_silver_games(
    achievements: DataFrame, rule: SilverRule, *aggregates: Column
) -> DataFrame:
    """Compute the ``silver_rows`` count and any extra aggregates for each silver game, without a join.

    The count is of rows, not distinct names: it includes duplicates, null names and all titles of a game.
    """
    games = (
        filter_by_min_players(achievements, rule)
        .groupBy("appid")
        .agg(count("*").alias("silver_rows"), *aggregates)
    )
    return games.filter(col("silver_rows") >= rule.min_achievements)


def silver_rows(
    achievements: DataFrame,
    rule: SilverRule = DEFAULT_RULE,
    only: list[str] | None = None,
) -> DataFrame:
    """Return the rows above the player threshold for games with enough such rows, unchanged and not deduplicated.

    ``only`` restricts the result to ``appid`` and the listed columns.
    """
    eligible_rows = filter_by_min_players(achievements, rule).select(
        ["appid", *only] if only else SILVER_ACHIEVEMENTS.names
    )
    return materialize_and_join(
        eligible_rows,
        aggregate_silver_games(achievements, rule).select("appid"),
        ["appid"],
        "left_semi",
    )


def build_silver(
    warehouse: Warehouse,
    achievements: DataFrame,
    rule: SilverRule = DEFAULT_RULE,
    select_rows: Callable[[DataFrame, SilverRule], DataFrame] = silver_rows,
) -> DataFrame:
    """Overwrite the silver table and return its stored rows.

    Callers that may retry the write pass a memoised ``silver_rows`` so that per-game counts are computed only once.
    """
    return warehouse.overwrite(SILVER_ACHIEVEMENTS, select_rows(achievements, rule))


def build_silver_achievements(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rule: SilverRule = DEFAULT_RULE,
) -> DataFrame:
    """Rebuild the silver table from the bronze achievements."""
    return build_silver(
        warehouse or Warehouse.scratch(spark),
        read_input(spark, data_dir, BRONZE_ACHIEVEMENTS),
        rule,
    )


def silver_preview(
    spark: SparkSession, data_dir: str, rule: SilverRule = DEFAULT_RULE, size: int = 100
) -> DataFrame:
    """Return up to ``size`` arbitrary silver rows, evaluating the rule on the full bronze table."""
    return silver_rows(read_input(spark, data_dir, BRONZE_ACHIEVEMENTS), rule).limit(
        size
    )

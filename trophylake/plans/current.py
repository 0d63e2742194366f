"""Derive each game's current state from the full pull history in bronze."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from trophylake.functions.tiers import is_percentage
from trophylake.operators.latest import get_max_row_per_key
from trophylake.operators.skew import materialize_and_join
from trophylake.tables import BRONZE_CATALOG


def is_valid_list_entry() -> Column:
    """Check that a row has a non-null achievement name and a percentage from 0 to 100."""
    return col("achievement_name").isNotNull() & is_percentage(col("percentage"))


def clean_lists(achievements: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate valid entries by game, exact achievement name and ``extra_keys``, keeping the lowest percentage."""
    valid_entries = achievements.filter(
        col("appid").isNotNull() & is_valid_list_entry()
    )
    return valid_entries.groupBy("appid", "achievement_name", *extra_keys).agg(
        F.min("percentage").alias("percentage")
    )


def get_latest_pull_times(achievements: DataFrame) -> DataFrame:
    """Return each game's latest ``pulled_at``, even if that pull has no valid entries."""
    return (
        achievements.filter(col("appid").isNotNull())
        .groupBy("appid")
        .agg(F.max("pulled_at").alias("pulled_at"))
    )


def current_lists(achievements: DataFrame) -> DataFrame:
    """Return each game's current achievement list by applying ``clean_lists`` to its latest pull."""
    valid_entries = achievements.filter(is_valid_list_entry()).select(
        "appid", "pulled_at", "achievement_name", "percentage"
    )
    return clean_lists(
        materialize_and_join(
            valid_entries,
            get_latest_pull_times(achievements),
            ["appid", "pulled_at"],
            "left_semi",
        )
    )


def summarize_current_lists(achievements: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the ``achievements`` count and the given aggregates for each game with a non-empty current list."""
    return (
        current_lists(achievements)
        .groupBy("appid")
        .agg(count("*").alias("achievements"), *aggregates)
    )


def current_catalog(catalog: DataFrame) -> DataFrame:
    """Return each game's latest catalogue row, breaking ties by the greatest column values from left to right."""
    valid_rows = catalog.filter(col("appid").isNotNull()).select(*BRONZE_CATALOG.names)
    return get_max_row_per_key(valid_rows, ["appid"], ["pulled_at"])


def get_current_player_counts(player_counts: DataFrame) -> DataFrame:
    """Return each game's highest ``player_count`` at its latest ``pulled_at``, from player count or achievement rows."""
    valid_rows = player_counts.filter(col("appid").isNotNull())
    counts_per_pull = valid_rows.groupBy("appid", "pulled_at").agg(
        F.max("player_count").alias("player_count")
    )
    return counts_per_pull.groupBy("appid").agg(
        max_by("player_count", "pulled_at").alias("player_count"),
        F.max("pulled_at").alias("pulled_at"),
    )

"""Deduplicate and validate bronze achievements."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    find_in_set,
    lit,
    when,
)

from trophylake.functions.text import is_blank
from trophylake.functions.tiers import is_percentage
from trophylake.operators.latest import get_max_row_per_key
from trophylake.operators.skew import materialize_and_join
from trophylake.plans.run_metrics import record_metrics
from trophylake.session import run_concurrently
from trophylake.sources.inputs import read_input
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import BRONZE_ACHIEVEMENTS, BRONZE_PLAYER_COUNTS, Table

DEDUPED_ACHIEVEMENTS = Table(
    "silver",
    "deduped_achievements",
    f"{BRONZE_ACHIEVEMENTS.columns}, first_pulled_at timestamp, source_rows bigint",
)
VALID_ACHIEVEMENTS = Table("silver", "valid_achievements", BRONZE_ACHIEVEMENTS.columns)
QUARANTINED_ACHIEVEMENTS = Table(
    "quarantine", "achievements", f"{BRONZE_ACHIEVEMENTS.columns}, reasons string"
)


@dataclass(frozen=True)
class ValidationResult:
    """The stored valid and quarantined rows, and the violation count for each rule."""

    valid: DataFrame
    quarantined: DataFrame
    rows_per_rule: dict[str, int]


def get_latest_achievements(achievements: DataFrame) -> DataFrame:
    """Return the latest row per game and exact achievement name, with its first pull time and source row count."""
    return get_max_row_per_key(
        achievements.dropna(subset=["appid", "achievement_name"]),
        ["appid", "achievement_name"],
        ["pulled_at", "percentage", "player_count", "game_name"],
        F.min("pulled_at").alias("first_pulled_at"),
        count("*").alias("source_rows"),
    )


def with_rejection_reasons(
    achievements: DataFrame, player_counts: DataFrame
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the rules that each row violates (empty for valid rows)."""
    known_games = player_counts.select(
        "appid", lit(True).alias("is_counted")
    ).distinct()
    reasons = concat_ws(
        ",",
        *[
            when(is_violated, rule)
            for rule, is_violated in _build_violation_conditions().items()
        ],
    )
    joined = materialize_and_join(achievements, known_games, ["appid"], "left")
    return joined.select(*achievements.columns, reasons.alias("reasons"))


def validate_and_quarantine(
    warehouse: Warehouse, achievements: DataFrame, player_counts: DataFrame
) -> ValidationResult:
    """Write valid achievement rows to silver and invalid rows to the quarantine table."""
    validated = with_rejection_reasons(achievements, player_counts)
    valid, quarantined = run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(
            VALID_ACHIEVEMENTS, validated.filter(col("reasons") == "")
        ),
        lambda: warehouse.overwrite(
            QUARANTINED_ACHIEVEMENTS, validated.filter(col("reasons") != "")
        ),
    )
    violation_counts = [
        count_if(find_in_set(lit(rule), "reasons") > 0).alias(rule)
        for rule in _build_violation_conditions()
    ]
    rows_per_rule = quarantined.agg(*violation_counts).first().asDict()
    record_metrics(warehouse, "rows_per_broken_rule", rows_per_rule)
    return ValidationResult(valid, quarantined, rows_per_rule)


def dedupe_bronze_achievements(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the rows appended by repeated runs and write the latest row per game and achievement."""
    latest = get_latest_achievements(read_input(spark, data_dir, BRONZE_ACHIEVEMENTS))
    return (warehouse or Warehouse.scratch(spark)).overwrite(
        DEDUPED_ACHIEVEMENTS, latest
    )


def validate_bronze_achievements(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate bronze achievements and return the quarantined rows with all their rejection reasons."""
    achievements = read_input(spark, data_dir, BRONZE_ACHIEVEMENTS)
    player_counts = read_input(spark, data_dir, BRONZE_PLAYER_COUNTS)
    return validate_and_quarantine(
        warehouse or Warehouse.scratch(spark), achievements, player_counts
    ).quarantined


def _build_violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition, in the order used for ``reasons``."""
    appid = col("appid")
    percentage = col("percentage")
    player_count = col("player_count")
    return {
        "null_appid": appid.isNull(),
        "unknown_game": appid.isNotNull() & col("is_counted").isNull(),
        "no_game_name": is_blank(col("game_name")),
        "no_achievement_name": is_blank(col("achievement_name")),
        "null_percentage": percentage.isNull(),
        "bad_percentage": ~is_percentage(percentage),
        "bad_player_count": player_count.isNull() | (player_count < 0),
    }

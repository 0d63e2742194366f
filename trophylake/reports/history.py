"""Reports on changes between pulls: titles, achievement lists and percentages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    stack,
    try_divide,
    when,
)

from trophylake.functions.utc import MICROS_PER_WEEK, micros_between
from trophylake.operators.ordered import (
    Scanner,
    lead_value,
    group_size,
    apply_ordered_scans,
    position,
    lag_value,
)
from trophylake.operators.skew import materialize_and_join
from trophylake.plans.current import clean_lists
from trophylake.plans.lookups import filter_named_games
from trophylake.sources.inputs import read_input
from trophylake.tables import BRONZE_ACHIEVEMENTS, BRONZE_CATALOG


def game_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each game's titles from repeated catalogue pulls.

    Any change starts a new version, including a case change or a revert to an earlier title. If rows
    with the same timestamp conflict, the lexicographically greatest name is used.
    """
    return apply_ordered_scans(
        filter_named_games(read_input(spark, data_dir, BRONZE_CATALOG)),
        ["appid"],
        _build_name_versions,
    )


def achievement_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the achievements that games added or removed between consecutive pulls.

    Each row is emitted twice: as the later side of the diff with the previous pull, and as the earlier
    side of the diff with the next pull. A name on only one side of a diff was added or removed.
    """
    achievements = read_input(spark, data_dir, BRONZE_ACHIEVEMENTS).filter(
        col("appid").isNotNull()
    )
    pulls = apply_ordered_scans(
        achievements.select("appid", "pulled_at").distinct(),
        ["appid"],
        _with_adjacent_pull_times,
    )
    names = achievements.select("appid", "pulled_at", "achievement_name").filter(
        col("achievement_name").isNotNull()
    )
    pull_pairs = stack(
        lit(2), "before", "pulled_at", lit(True), "pulled_at", "after", lit(False)
    )
    diff_rows = materialize_and_join(names, pulls, ["appid", "pulled_at"]).select(
        "appid",
        "achievement_name",
        pull_pairs.alias("previous_pulled_at", "pulled_at", "is_later"),
    )
    change_type = when(bool_and("is_later"), "added").when(
        ~bool_or("is_later"), "removed"
    )
    return (
        diff_rows.dropna()
        .groupBy("appid", "pulled_at", "achievement_name", "previous_pulled_at")
        .agg(change_type.alias("change_type"))
        .filter(col("change_type").isNotNull())
    )


def completion_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure completion percentage drift across pulls for each achievement observed at least twice."""
    return apply_ordered_scans(
        read_input(spark, data_dir, BRONZE_ACHIEVEMENTS),
        ["appid", "achievement_name"],
        _compute_percentage_drift,
    )


def _build_name_versions(catalog: DataFrame, scan: Scanner) -> DataFrame:
    snapshots = scan(
        catalog.groupBy("appid", col("pulled_at").alias("valid_from")).agg(
            F.max("name").alias("name")
        ),
        ["appid"],
        ["valid_from"],
        old_name=lag_value(col("name")),
        sighting_no=position(),
        all_sightings=group_size(),
    )
    versions = scan(
        snapshots.filter(~col("name").eqNullSafe(col("old_name"))),
        ["appid"],
        ["valid_from"],
        version_no=position(),
        valid_to=lead_value(col("valid_from")),
        next_sighting_no=lead_value(col("sighting_no")),
    )
    snapshot_count = coalesce("next_sighting_no", col("all_sightings") + 1) - col(
        "sighting_no"
    )
    return versions.select(
        "appid",
        col("version_no").cast("int"),
        "name",
        "valid_from",
        "valid_to",
        snapshot_count.alias("sightings"),
    )


def _with_adjacent_pull_times(pulls: DataFrame, scan: Scanner) -> DataFrame:
    pulled_at = col("pulled_at")
    return scan(
        pulls,
        ["appid"],
        ["pulled_at"],
        before=lag_value(pulled_at),
        after=lead_value(pulled_at),
    )


def _compute_percentage_drift(achievements: DataFrame, scan: Scanner) -> DataFrame:
    cleaned = clean_lists(achievements, "pulled_at")
    observations = scan(
        cleaned,
        ["appid", "achievement_name"],
        ["pulled_at"],
        before=lag_value(col("percentage")),
    )
    first_percent = min_by("percentage", "pulled_at")
    last_percent = max_by("percentage", "pulled_at")
    elapsed_weeks = (
        micros_between(F.min("pulled_at"), F.max("pulled_at")) / MICROS_PER_WEEK
    )
    return (
        observations.groupBy("appid", "achievement_name")
        .agg(
            count("*").alias("observations"),
            first_percent.alias("first_percent"),
            last_percent.alias("last_percent"),
            try_divide(last_percent - first_percent, elapsed_weeks).alias(
                "change_per_week"
            ),
            F.max(F.abs(col("percentage") - col("before"))).alias("largest_step"),
        )
        .filter(col("observations") >= 2)
    )

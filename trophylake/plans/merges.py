"""Upserts of landed responses into tables that hold the current version of each game.

Only strictly newer data replaces stored data, so stale, late-arriving responses are ignored and
merges are idempotent. Each table is seeded from bronze on the first run, and the rows changed by the
latest merge are stored in ``ops.<table>_merge``. A merge with no changes does not rewrite its target.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from trophylake.operators.latest import get_rows_to_upsert
from trophylake.operators.skew import broadcast_or_salted_join
from trophylake.plans.calls import (
    get_calls_with_lists,
    explode_achievement_lists,
    get_latest_call_per_game,
    readings,
)
from trophylake.plans.catalog import catalog_rows, crawl_stops, get_pages_before_stop
from trophylake.plans.current import (
    current_catalog,
    get_current_player_counts,
    current_lists,
    is_valid_list_entry,
    get_latest_pull_times,
)
from trophylake.sources.inputs import read_input
from trophylake.sources.storage import materialize, delete_materialized
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import (
    ACHIEVEMENT_RESPONSES,
    BRONZE_ACHIEVEMENTS,
    BRONZE_CATALOG,
    BRONZE_PLAYER_COUNTS,
    CATALOG_PAGES,
    PLAYER_RESPONSES,
    Table,
)

CURRENT_CATALOG = Table("silver", "current_catalog", BRONZE_CATALOG.columns)
CURRENT_COUNTS = Table(
    "silver",
    "current_player_counts",
    "appid bigint, player_count bigint, counted_at timestamp",
)
CURRENT_LISTS = Table(
    "silver",
    "current_lists",
    "appid bigint, achievement_name string, percentage double",
)
# Stored separately from the lists because a game with an empty list has a timestamp but no rows.
LIST_TIMES = Table("silver", "current_list_times", "appid bigint, pulled_at timestamp")
LIST_MERGE = Table(
    "ops",
    "current_lists_merge",
    "appid bigint, achievement_name string, old_percentage double, new_percentage double, merge_action string",
)


def upsert_games(
    warehouse: Warehouse, table: Table, source: DataFrame, version_col: str
) -> DataFrame:
    """Upsert each game's latest source row into a table and return all its rows with their ``merge_action``."""
    changelog_table = Table(
        "ops", f"{table.name}_merge", f"{table.columns}, merge_action string"
    )
    changes = warehouse.overwrite(
        changelog_table,
        get_rows_to_upsert(warehouse.read(table), source, "appid", version_col),
    )
    unchanged_rows = _apply_changes(warehouse, table, changes.select("appid"), changes)
    return unchanged_rows.withColumn("merge_action", lit("kept")).unionByName(changes)


def replace_lists(warehouse: Warehouse, achievement_calls: DataFrame) -> DataFrame:
    """Replace each stored achievement list for which a newer one has landed.

    Returns every achievement present before or after the merge, with both percentages and its ``merge_action``.
    """
    stored_lists = warehouse.read(CURRENT_LISTS).withColumnRenamed(
        "percentage", "old_percentage"
    )
    pull_times = warehouse.read(LIST_TIMES)
    latest_calls = get_latest_call_per_game(
        get_calls_with_lists(achievement_calls), "elements"
    ).join(pull_times, "appid", "left")
    is_newer = col("pulled_at").isNull() | (col("fetched_at") > col("pulled_at"))
    newer_lists = materialize(
        latest_calls.filter(is_newer).select(
            "appid", col("fetched_at").alias("pulled_at"), "elements"
        )
    )

    old_pct = col("old_percentage")
    new_pct = col("new_percentage")
    comparison = (
        broadcast_or_salted_join(
            stored_lists, newer_lists.select("appid"), ["appid"], "left_semi"
        )
        .unionByName(
            explode_achievement_lists(newer_lists).filter(is_valid_list_entry()),
            allowMissingColumns=True,
        )
        .groupBy("appid", "achievement_name")
        .agg(
            F.min(old_pct).alias("old_percentage"),
            F.min("percentage").alias("new_percentage"),
        )
    )
    merge_action = (
        when(old_pct.isNull(), "inserted")
        .when(new_pct.isNull(), "deleted")
        .when(old_pct != new_pct, "updated")
    )
    changes = warehouse.overwrite(
        LIST_MERGE,
        comparison.withColumn("merge_action", merge_action).filter(
            merge_action.isNotNull()
        ),
    )
    upserts = changes.filter(new_pct.isNotNull()).withColumn("percentage", new_pct)
    unchanged_rows = _apply_changes(
        warehouse, CURRENT_LISTS, changes.select("appid", "achievement_name"), upserts
    )
    # Write the timestamps last so that, if the run fails first, a retry simply reapplies the same lists.
    _apply_changes(warehouse, LIST_TIMES, newer_lists.select("appid"), newer_lists)
    delete_materialized(newer_lists)
    return changes.union(
        unchanged_rows.select(
            "appid", "achievement_name", "percentage", "percentage", lit("kept")
        )
    )


def upsert_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the landed pages into a catalog with one row per game. Games are never deleted."""
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.exists(CURRENT_CATALOG):
        warehouse.overwrite(
            CURRENT_CATALOG,
            current_catalog(read_input(spark, data_dir, BRONZE_CATALOG)),
        )
    pages = read_input(spark, data_dir, CATALOG_PAGES)
    incoming_rows = catalog_rows(
        get_pages_before_stop(pages, materialize(crawl_stops(pages)))
    )
    return upsert_games(warehouse, CURRENT_CATALOG, incoming_rows, "pulled_at")


def upsert_player_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest landed player count for each game. Failed calls are ignored."""
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.exists(CURRENT_COUNTS):
        player_counts = get_current_player_counts(
            read_input(spark, data_dir, BRONZE_PLAYER_COUNTS)
        )
        warehouse.overwrite(
            CURRENT_COUNTS, player_counts.withColumnRenamed("pulled_at", "counted_at")
        )
    incoming_rows = get_latest_call_per_game(
        readings(read_input(spark, data_dir, PLAYER_RESPONSES)), "player_count"
    )
    return upsert_games(
        warehouse,
        CURRENT_COUNTS,
        incoming_rows.withColumnRenamed("fetched_at", "counted_at"),
        "counted_at",
    )


def merge_achievement_lists(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace stored achievement lists with newer landed ones and report each change. Failed calls delete nothing."""
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.exists(CURRENT_LISTS):
        bronze = read_input(spark, data_dir, BRONZE_ACHIEVEMENTS)
        warehouse.overwrite(LIST_TIMES, get_latest_pull_times(bronze))
        warehouse.overwrite(CURRENT_LISTS, current_lists(bronze))
    return replace_lists(warehouse, read_input(spark, data_dir, ACHIEVEMENT_RESPONSES))


def _apply_changes(
    warehouse: Warehouse, table: Table, changed_keys: DataFrame, upserts: DataFrame
) -> DataFrame:
    """Replace the rows matching ``changed_keys`` with ``upserts`` in a single write and return the unchanged rows."""

    def read_unchanged_rows() -> DataFrame:
        return broadcast_or_salted_join(
            warehouse.read(table), changed_keys, changed_keys.columns, "left_anti"
        )

    if not changed_keys.isEmpty():
        warehouse.overwrite(
            table, read_unchanged_rows().unionByName(upserts.select(*table.names))
        )
    return read_unchanged_rows()

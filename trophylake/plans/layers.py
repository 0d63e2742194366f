"""Entry points that orchestrate the bronze, silver and gold layers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from trophylake.operators.latest import get_max_row_per_key
from trophylake.plans.achievements import load_achievements
from trophylake.plans.catalog import load_catalog
from trophylake.plans.gold import build_gold
from trophylake.plans.loads import LoadResult
from trophylake.plans.player_counts import load_player_counts
from trophylake.plans.silver import build_silver, build_silver_achievements
from trophylake.settings import DEFAULT_RULE, SilverRule
from trophylake.sources.inputs import read_input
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


def load_bronze(
    warehouse: Warehouse,
    data_dir: str,
    budget: int | None = None,
    once_per_game: bool = False,
) -> tuple[LoadResult, LoadResult, LoadResult]:
    """Append the catalog, player counts and achievements, with each step reading the previous step's table.

    Bronze keeps duplicates, so a game gets one player count and achievement list per catalog row.
    Set ``once_per_game`` to look up only each game's latest row.
    """
    spark = warehouse.spark

    def read_games(table: Table) -> DataFrame:
        df = warehouse.read(table).select(*table.names)
        return (
            get_max_row_per_key(df, ["appid"], ["pulled_at"]) if once_per_game else df
        )

    warehouse.create_schemas("bronze", "silver", "gold")
    catalog_result = load_catalog(warehouse, read_input(spark, data_dir, CATALOG_PAGES))
    player_calls = read_input(spark, data_dir, PLAYER_RESPONSES)
    counts_result = load_player_counts(
        warehouse, read_games(BRONZE_CATALOG), player_calls, budget
    )
    achievement_calls = read_input(spark, data_dir, ACHIEVEMENT_RESPONSES)
    return (
        catalog_result,
        counts_result,
        load_achievements(
            warehouse, read_games(BRONZE_PLAYER_COUNTS), achievement_calls, budget
        ),
    )


def count_rows_per_game(
    tables: Mapping[str, DataFrame], *aggregates: Column
) -> DataFrame:
    """Count each table's rows per non-null ``appid`` in one aggregation, naming each count after its mapping key.

    Additional aggregates may reference any table's columns, which are null in rows from tables that lack them.
    """
    tagged_dfs = [
        df.withColumn("_table", lit(index)) for index, df in enumerate(tables.values())
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    count_cols = [
        count_if(col("_table") == index).alias(name)
        for index, name in enumerate(tables)
    ]
    return (
        combined.filter(col("appid").isNotNull())
        .groupBy("appid")
        .agg(*count_cols, *aggregates)
    )


def summarize_layer(warehouse: Warehouse, layer: str) -> DataFrame:
    """Count rows and distinct games for each registered table in a layer. Every table must have ``appid``."""
    table_stats = [
        df.agg(
            count("*").alias("row_count"), count_distinct("appid").alias("games")
        ).select(lit(name).alias("table_name"), "*")
        for name, df in warehouse.list_tables(layer).items()
    ]
    return reduce(DataFrame.unionByName, table_stats)


def run_bronze_layer(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    budget: int | None = None,
    once_per_game: bool = False,
) -> DataFrame:
    """Load the three bronze tables from the landed responses and return their row counts per game."""
    warehouse = warehouse or Warehouse.scratch(spark)
    load_bronze(warehouse, data_dir, budget, once_per_game)
    tables = {
        "catalog_rows": warehouse.read(BRONZE_CATALOG).select("appid"),
        "count_rows": warehouse.read(BRONZE_PLAYER_COUNTS).select(
            "appid", "player_count"
        ),
        "achievement_rows": warehouse.read(BRONZE_ACHIEVEMENTS).select("appid"),
    }
    return count_rows_per_game(
        tables, F.max("player_count").alias("player_count")
    ).filter(col("catalog_rows") > 0)


def run_gold_layer(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rule: SilverRule = DEFAULT_RULE,
) -> DataFrame:
    """Rebuild silver, build gold twice to demonstrate idempotency, and return statistics for the gold tables."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.create_schemas("silver", "gold")
    build_silver_achievements(spark, data_dir, warehouse, rule)
    build_gold(warehouse)
    build_gold(warehouse)
    return summarize_layer(warehouse, "gold")


def run_all_layers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rule: SilverRule = DEFAULT_RULE,
    budget: int | None = None,
    once_per_game: bool = False,
) -> DataFrame:
    """Run the full pipeline from landed responses to the three gold tables and return the stored summary."""
    warehouse = warehouse or Warehouse.scratch(spark)
    load_bronze(warehouse, data_dir, budget, once_per_game)
    build_silver(warehouse, warehouse.read(BRONZE_ACHIEVEMENTS), rule)
    return build_gold(warehouse)

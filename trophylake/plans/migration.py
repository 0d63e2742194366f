"""Migration of the warehouse layers to catalog tables in another file format."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from trophylake.operators.distinct import count_rows
from trophylake.plans.gold import build_gold
from trophylake.plans.silver import build_silver_achievements
from trophylake.session import run_concurrently
from trophylake.settings import DEFAULT_RULE, SilverRule
from trophylake.sources.inputs import CATALOG_SOURCE_PREFIX, read_input
from trophylake.sources.storage import qualify_path
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import (
    BRONZE_ACHIEVEMENTS,
    BRONZE_CATALOG,
    BRONZE_PLAYER_COUNTS,
    GOLD_COMPLETION_FRIENDLY,
    GOLD_HARDEST,
    GOLD_SUMMARY,
    SILVER_ACHIEVEMENTS,
    Table,
)

_TABLES_TO_COPY = (BRONZE_CATALOG, BRONZE_PLAYER_COUNTS, BRONZE_ACHIEVEMENTS)
_TABLES_TO_REBUILD = (
    SILVER_ACHIEVEMENTS,
    GOLD_SUMMARY,
    GOLD_HARDEST,
    GOLD_COMPLETION_FRIENDLY,
)


class CopyMismatch(RuntimeError):
    """Raised when a copy's rows do not exactly match its source. The copy is not published."""


def copy_table(warehouse: Warehouse, table: Table, source: DataFrame) -> None:
    """Copy the source into a bronze table, publishing it only if every row reads back unchanged."""

    def validate_copy(copied_rows: DataFrame) -> None:
        signed_rows = source.select(*table.names, lit(1).alias("sign")).union(
            copied_rows.select(*table.names, lit(-1))
        )
        if (
            mismatch_count := count_rows(signed_rows, table.names[0], "sign")
            .agg(F.sum("distinct_rows"))
            .first()[0]
        ):
            raise CopyMismatch(
                f"{mismatch_count} rows of {table.layer}.{table.name} differ in {warehouse.file_format}"
            )

    warehouse.overwrite(
        table, source.withColumn("segment", lit("migrated")), validate_copy
    )


def table_profile(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return a one-row profile of a registered table: its file format and its row, distinct row and game counts."""
    spark = warehouse.spark
    table_name = warehouse.catalog_name(table)
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {table_name}").collect()
    }
    counts_by_game = count_rows(spark.table(table_name).select(*table.names), "appid")
    return counts_by_game.select(
        lit(table.layer).alias("layer"),
        lit(table.name).alias("table_name"),
        lit(metadata["Provider"].lower()).alias("file_format"),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        coalesce(F.sum("distinct_rows"), lit(0)).alias("distinct_rows"),
        count("appid").alias("games"),
    )


def migrate_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rule: SilverRule = DEFAULT_RULE,
    to_format: str = "orc",
) -> DataFrame:
    """Copy bronze to a new warehouse in another format, then rebuild silver and gold using only catalog table names."""
    target = replace(warehouse or Warehouse.scratch(spark), file_format=to_format)
    target_catalog_source = CATALOG_SOURCE_PREFIX + target.schema_prefix
    is_path_source = not data_dir.startswith(CATALOG_SOURCE_PREFIX)
    if data_dir == target_catalog_source or (
        is_path_source
        and qualify_path(spark, data_dir) == qualify_path(spark, target.root)
    ):
        raise ValueError(
            "a warehouse cannot be migrated onto itself; name another folder and schema prefix"
        )
    sources = {table: read_input(spark, data_dir, table) for table in _TABLES_TO_COPY}
    target.create_schemas("bronze", "silver", "gold")
    run_concurrently(
        spark,
        *[partial(copy_table, target, table, df) for table, df in sources.items()],
    )
    build_silver_achievements(spark, target_catalog_source, target, rule)
    build_gold(target, target.catalog_name(SILVER_ACHIEVEMENTS))
    profiles = run_concurrently(
        spark,
        *[
            partial(table_profile, target, table)
            for table in _TABLES_TO_COPY + _TABLES_TO_REBUILD
        ],
    )
    return reduce(DataFrame.union, profiles)

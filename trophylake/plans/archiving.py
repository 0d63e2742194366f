"""Archive old, superseded pulls to keep the bronze tables from growing indefinitely."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from trophylake.functions.utc import MICROS_PER_DAY
from trophylake.operators.skew import broadcast_or_salted_join
from trophylake.plans.catalog import LOADED_CATALOG
from trophylake.session import run_concurrently
from trophylake.sources.inputs import get_input_name, read_input
from trophylake.sources.storage import materialize, delete_materialized
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import BRONZE_ACHIEVEMENTS, BRONZE_PLAYER_COUNTS, Table

RETENTION_DAYS = 28


def get_archive_table(table: Table) -> Table:
    return replace(table, layer="archive", partition="from_generation int")


def archive_old_rows(
    warehouse: Warehouse, table: Table, retention_days: int = RETENTION_DAYS
) -> None:
    """Move rows older than the retention period, measured from the table's latest pull, to its archive.

    Each game's latest pull is always retained. The archive is written first, partitioned by table
    generation, so retrying a run that failed before replacing the table overwrites the same partition.
    """
    warehouse.create(get_archive_table(table))
    df = warehouse.read(table)
    latest_df = materialize(
        df.groupBy("appid").agg(F.max("pulled_at").alias("latest_at"))
    )
    latest_pull_micros = latest_df.agg(F.max(unix_micros("latest_at"))).first()[0] or 0
    is_expired = col("pulled_at") < timestamp_micros(
        lit(latest_pull_micros - retention_days * MICROS_PER_DAY)
    )
    should_archive = is_expired & (
        col("appid").isNull() | (col("pulled_at") < col("latest_at"))
    )
    joined_df = broadcast_or_salted_join(df, latest_df, ["appid"], "left")
    if not joined_df.filter(should_archive).isEmpty():
        warehouse.replace_partition(
            get_archive_table(table),
            warehouse.generation(table),
            joined_df.filter(should_archive),
        )
        warehouse.overwrite(table, joined_df.filter(~should_archive))
    delete_materialized(latest_df)


def count_retained_and_archived_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Count each game's rows in a warehouse table and in its archive."""
    retained_df = warehouse.read(table).select(
        "appid", col("pulled_at").alias("kept_at")
    )
    combined_df = retained_df.unionByName(
        warehouse.read(get_archive_table(table)).select("appid"),
        allowMissingColumns=True,
    )
    return combined_df.groupBy(
        lit(get_input_name(table)).alias("table_name"), "appid"
    ).agg(
        count("kept_at").alias("kept_rows"),
        count_if(col("kept_at").isNull()).alias("archived_rows"),
        F.min("kept_at").alias("oldest_kept_at"),
    )


def archive_superseded_pulls(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Archive old, superseded pulls from the three bronze tables and return retained and archived counts per game.

    Tables missing from the warehouse are first copied from the data directory.
    """
    warehouse = warehouse or Warehouse.scratch(spark)

    def archive_table(table: Table) -> DataFrame:
        if not warehouse.exists(table):
            warehouse.overwrite(
                table,
                read_input(spark, data_dir, table).withColumn("segment", lit("copied")),
            )
        archive_old_rows(warehouse, table, retention_days)
        return count_retained_and_archived_rows(warehouse, table)

    warehouse.create_schemas("bronze", "archive")
    tables = (LOADED_CATALOG, BRONZE_PLAYER_COUNTS, BRONZE_ACHIEVEMENTS)
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(archive_table, table) for table in tables]),
    )

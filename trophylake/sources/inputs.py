"""Readers for the landing and bronze tables used as job inputs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trophylake.sources.storage import path_exists
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import RESPONSES_BY_ENDPOINT, Table

# A ``data_dir`` with this prefix selects registered tables of any format, such as ``bronze.achievements``.
# The rest of the value is prepended to table names: a schema prefix, or another catalog's name and a dot.
CATALOG_SOURCE_PREFIX = "catalog:"


def get_input_name(table: Table) -> str:
    """Return the table's name within a data folder, such as ``catalog_pages`` or ``bronze_catalog``."""
    return table.name if table.layer == "landing" else f"{table.layer}_{table.name}"


def resolve_input_location(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return ``<data_dir>/<input name>.parquet`` if it exists, else the table's path in the warehouse at ``data_dir``."""
    location = f"{data_dir.rstrip('/')}/{get_input_name(table)}.parquet"
    return (
        location
        if path_exists(spark, location)
        else Warehouse(spark, data_dir).location(table)
    )


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table's declared columns from a folder of Parquet tables, a Parquet warehouse or the Spark catalog."""
    if data_dir.startswith(CATALOG_SOURCE_PREFIX):
        return spark.table(
            f"{data_dir.removeprefix(CATALOG_SOURCE_PREFIX)}{table.layer}.{table.name}"
        ).select(*table.names)
    return (
        spark.read.schema(table.columns)
        .parquet(resolve_input_location(spark, data_dir, table))
        .selectExpr(*table.names)
    )


def union_calls_by_endpoint(calls_by_endpoint: Mapping[str, DataFrame]) -> DataFrame:
    """Union the calls to several services, adding an ``endpoint`` column to identify the source."""
    labeled_calls = [
        calls.withColumn("endpoint", lit(endpoint))
        for endpoint, calls in calls_by_endpoint.items()
    ]
    return reduce(DataFrame.unionByName, labeled_calls)


def read_all_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both response tables into one DataFrame with an ``endpoint`` column."""
    return union_calls_by_endpoint(
        {
            endpoint: read_input(spark, data_dir, table)
            for endpoint, table in RESPONSES_BY_ENDPOINT.items()
        }
    )

"""Spark catalog registration. Tables are external, so the DDL here never modifies data files."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from trophylake.sources.storage import qualify_path
from trophylake.tables import Table


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_to_sql_path_literal(spark, location)}"
    )


@dataclass(frozen=True)
class CatalogEntry:
    """A table's Spark catalog entry. The table comment records ``owner``, the path of the owning warehouse."""

    spark: SparkSession
    name: str
    table: Table
    file_format: str
    owner: str

    def exists(self) -> bool:
        """Return whether the table is registered. Raises if it has another owner, so that it is never modified."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        if self.spark.catalog.getTable(self.name).description != qualify_path(
            self.spark, self.owner
        ):
            raise ValueError(
                f"the catalog has another table named {self.name}; choose a schema prefix"
            )
        return True

    def create(self, location: str) -> None:
        partition_clause = (
            f"PARTITIONED BY ({self.table.partition_name})"
            if self.table.partition
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({self.table.schema}) USING {self.file_format} {partition_clause} "
            f"COMMENT {_to_sql_path_literal(self.spark, self.owner)} LOCATION {_to_sql_path_literal(self.spark, location)}"
        )
        if self.table.partition:
            self.refresh()

    def move(self, location: str) -> None:
        if self.table.partition or self._columns() != self.table.names:
            # Partitions keep their own locations and columns cannot be dropped, so recreate the table.
            self.spark.sql(f"DROP TABLE {self.name}")
            self.create(location)
        else:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_to_sql_path_literal(self.spark, location)}"
            )

    def add_partition(self, value: object) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({self.table.partition_name} = '{value}')"
        )

    def refresh(self) -> None:
        """Refresh catalog metadata to pick up files added to the table's location."""
        if self.table.partition:
            self.spark.catalog.recoverPartitions(self.name)
        else:
            self.spark.catalog.refreshTable(self.name)

    def _columns(self) -> list[str]:
        return [
            name for (name,) in self.spark.sql(f"SHOW COLUMNS IN {self.name}").collect()
        ]


def _to_sql_path_literal(spark: SparkSession, location: str) -> str:
    """Quote a path as a SQL literal, fully qualified because the catalog resolves relative paths against its own root."""
    return (
        "'"
        + qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )

"""A merge-on-read table for streaming upserts, whose write cost scales with the changes rather than the table size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from trophylake.operators.skew import broadcast_or_salted_join
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import Table


@dataclass(frozen=True)
class LiveTable:
    """A table that supports upserts and deletes by key on plain files.

    Each batch's changes are stored as one partition of ``<name>_changes``, and the view ``<name>``
    returns each key's rows from its latest batch. Every ``fold_every`` batches the partitions are
    compacted into one, which bounds the number of versions readers scan per key.
    """

    warehouse: Warehouse
    table: Table
    key: tuple[str, ...]
    fold_every: int = 20

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently replace the stored rows for the keys in ``df``, and return this batch's changes.

        A key may have several rows. A row whose optional ``is_removed`` column is true deletes its key.
        """
        if batch_id and batch_id % self.fold_every == 0:
            self._fold(batch_id - 1)
        flagged_df = (
            df
            if "is_removed" in df.columns
            else df.withColumn("is_removed", lit(False))
        )
        changes = self.warehouse.replace_partition(self._changes, batch_id, flagged_df)
        query = self._current_query(self.warehouse.catalog_name(self._changes))
        self.warehouse.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.warehouse.catalog_name(self.table)} AS {query}"
        )
        return changes

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the key values in ``keys_df``; empty before the first batch."""
        self.warehouse.create(self._changes)
        changes = self.warehouse.read(self._changes)
        return self._current(
            changes
            if keys_df is None
            else broadcast_or_salted_join(
                changes, keys_df, keys_df.columns, "left_semi"
            )
        )

    @property
    def _changes(self) -> Table:
        table = self.table
        return Table(
            table.layer,
            f"{table.name}_changes",
            f"{table.columns}, is_removed boolean",
            "batch_id bigint",
        )

    def _current(self, changes: DataFrame) -> DataFrame:
        return self.warehouse.spark.sql(
            self._current_query("{changes}"), changes=changes
        )

    def _current_query(self, changes_table: str) -> str:
        rank_expr = (
            f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY batch_id DESC)"
        )
        return (
            f"SELECT {', '.join(self.table.names)} FROM (SELECT *, {rank_expr} AS recency FROM {changes_table}) "
            "WHERE recency = 1 AND NOT is_removed"
        )

    def _fold(self, last_batch_id: int) -> None:
        snapshot = self._current(
            self.warehouse.read(self._changes).filter(col("batch_id") <= last_batch_id)
        )
        self.warehouse.overwrite(
            self._changes,
            snapshot.withColumns(
                {"is_removed": lit(False), "batch_id": lit(last_batch_id)}
            ),
        )

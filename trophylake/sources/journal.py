"""Incremental job state, where each step writes only its own rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from trophylake.sources.storage import glob_names
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import Table

FOLD_EVERY = 20


@dataclass(frozen=True)
class Journal:
    """A table with one partition per numbered step, such as a load or a streaming micro-batch.

    Each step reads only earlier partitions and overwrites its own, so retries are idempotent.
    """

    warehouse: Warehouse
    table: Table

    def before(self, step: int) -> DataFrame:
        """Return the rows written by all earlier steps."""
        self.warehouse.create(self.table)
        df = self.warehouse.read(self.table)
        return df.filter(col(self.table.partition_name) < step).select(
            *self.table.names
        )

    def write(self, step: int, df: DataFrame) -> DataFrame:
        """Overwrite the step's partition and return the stored rows."""
        return self.warehouse.replace_partition(self.table, step, df)

    def fold(self, step: int, compact: Callable[[DataFrame], DataFrame]) -> None:
        """Compact all earlier partitions into one at the start of every ``FOLD_EVERY``-th step.

        Compacted steps can no longer be replayed.
        """
        if step and step % FOLD_EVERY == 0 and step > self._last_step():
            compacted = compact(self.before(step))
            self.warehouse.overwrite(
                self.table,
                compacted.withColumn(self.table.partition_name, lit(step - 1)),
            )

    def is_folded(self, step: int) -> bool:
        """Return whether the step precedes the latest compaction."""
        return step < self._last_step() // FOLD_EVERY * FOLD_EVERY

    def _last_step(self) -> int:
        self.warehouse.create(self.table)
        pattern = f"{self.warehouse.location(self.table)}/{self.table.partition_name}=*"
        return max(
            (
                int(name.partition("=")[2])
                for name in glob_names(self.warehouse.spark, pattern)
            ),
            default=0,
        )

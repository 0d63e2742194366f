"""Helpers for reading input tables as file streams and running streaming queries.

Every streaming job stores its checkpoint and tables in one warehouse. When restarted with the same
warehouse, it resumes from the checkpoint and processes any new files. Spark may replay the last
micro-batch after a restart, so every sink overwrites rather than appends to stay idempotent.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from trophylake.operators.copies import deduplicate_within_batches
from trophylake.operators.skew import detect_hot_keys
from trophylake.session import ROCKSDB_STATE_STORE_CONFIG, unless_chosen
from trophylake.sources.inputs import resolve_input_location, get_input_name, read_input
from trophylake.sources.storage import file_size, is_folder
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import Table

_MIN_BYTES_PER_TASK = 256 * 1024


@dataclass(frozen=True)
class Cadence:
    """Trigger and micro-batch size settings for a stream.

    A batch contains at most ``max_files_per_batch`` files. If ``every`` is an interval such as
    ``"1 minute"``, the job runs indefinitely and each batch processes the newly arrived files. Otherwise
    the job processes the available files in approximately ``batches`` micro-batches and terminates.
    """

    batches: int = 3
    max_files_per_batch: int = 10_000
    every: str | None = None


CATCH_UP_TRIGGER = Cadence()


@dataclass(frozen=True)
class StreamingJobContext:
    """The sources and checkpoint of a named streaming job."""

    name: str
    warehouse: Warehouse
    data_dir: str
    cadence: Cadence = CATCH_UP_TRIGGER

    def read(self, table: Table) -> DataFrame:
        """Read an input table as a stream with its declared schema.

        A directory is monitored in place. A single file cannot grow or span micro-batches, so it is
        first split into several files. A table compacted since the stream first started is
        rejected, because all of its rows would be reprocessed.
        """
        spark = self.warehouse.spark
        generation = Warehouse(spark, self.data_dir).generation(table)
        self.warehouse.pin(
            f"{self.name}-from-{get_input_name(table)}", generation=generation
        )
        location = resolve_input_location(spark, self.data_dir, table)
        source_dir = (
            location if is_folder(spark, location) else self._split(table, location)
        )
        files_per_batch = self.cadence.max_files_per_batch
        if not self.cadence.every:
            num_files = len(
                spark.read.schema(table.columns).parquet(source_dir).inputFiles()
            )
            files_per_batch = min(
                math.ceil(num_files / self.cadence.batches) or math.inf, files_per_batch
            )
        # By default Spark ignores files over a week older than the newest, which could skip late-arriving files.
        options = {
            "maxFilesPerTrigger": files_per_batch,
            "recursiveFileLookup": True,
            "maxFileAge": "36500d",
        }
        return (
            spark.readStream.schema(table.columns)
            .options(**options)
            .parquet(source_dir)
        )

    def drop_copies(
        self, stream: DataFrame, keys: list[str], *source_tables: Table
    ) -> DataFrame:
        """Deduplicate a stream read from ``source_tables``, keeping the first row per key across all batches.

        Duplicates are also reduced before the shuffle if a source table has a hot key or could develop one.
        """

        def has_hot_key(table: Table) -> bool:
            df = read_input(self.warehouse.spark, self.data_dir, table)
            return bool(
                detect_hot_keys(df, [key for key in keys if key in table.names])
            )

        may_be_skewed = self.cadence.every or any(map(has_hot_key, source_tables))
        return (
            deduplicate_within_batches(stream, keys) if may_be_skewed else stream
        ).dropDuplicates(keys)

    def run(
        self,
        stream: DataFrame,
        sink: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Pass each micro-batch and its ID to ``sink``, blocking until the query terminates."""
        trigger = (
            {"processingTime": self.cadence.every}
            if self.cadence.every
            else {"availableNow": True}
        )
        checkpoint = self.warehouse.folder("_checkpoints", self.name)
        writer = (
            stream.writeStream.foreachBatch(sink)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
        )
        # A streaming query copies the session configuration at startup.
        with unless_chosen(self.warehouse.spark, ROCKSDB_STATE_STORE_CONFIG):
            query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _split(self, table: Table, file_path: str) -> str:
        replay_table = Table("replay", get_input_name(table), table.columns)
        if not self.warehouse.exists(replay_table):
            spark = self.warehouse.spark
            num_batches = self.cadence.batches
            df = spark.read.schema(table.columns).parquet(file_path)
            num_tasks = math.ceil(
                file_size(spark, file_path) / num_batches / _MIN_BYTES_PER_TASK
            )
            rows_per_file = math.ceil(
                df.count()
                / num_batches
                / min(num_tasks, spark.sparkContext.defaultParallelism)
            )
            replace(
                self.warehouse, file_format="parquet", rows_per_file=rows_per_file
            ).overwrite(replay_table, df)
        return self.warehouse.location(replay_table)

"""Declared tables stored as directories under one root and registered in the Spark catalog.

A table alternates between two directories, ``<root>/<layer>/<name>/even`` and ``.../odd``. An
overwrite writes to the inactive one and then marks it as current. A job can therefore read the table
it is overwriting, and a failed job leaves the previous data readable. Storage is the source of truth:
a new session finds every table even if its catalog starts empty. Each table supports one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from trophylake.sources.catalog_entry import CatalogEntry, create_schema
from trophylake.sources.storage import (
    glob_names,
    path_exists,
    create_scratch_folder,
    write_marker,
)
from trophylake.tables import Table

_GENERATION_MARKER_PREFIX = "_generation-"
_SAFE_VALUE_PATTERN = re.compile(r"[\w-]+", re.ASCII)


@dataclass(frozen=True)
class Warehouse:
    """File-based table storage under a root directory.

    ``schema_prefix`` is prepended to each layer's schema name, so that several warehouses can share
    a catalog. ``rows_per_file`` limits the rows per output file (0: unlimited) and only affects file layout.
    ``file_format`` may be any Spark file format, but only a Parquet warehouse can be used as a data directory.
    """

    spark: SparkSession
    root: str
    schema_prefix: str = ""
    file_format: str = "parquet"
    rows_per_file: int = 0

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory for the lifetime of the application."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def folder(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def catalog_name(self, table: Table) -> str:
        return f"{self._schema(table.layer)}.`{table.name}`"

    def create_schemas(self, *layers: str) -> None:
        for layer in layers:
            create_schema(self.spark, self._schema(layer), self.folder(layer))

    def list_tables(self, layer: str) -> dict[str, DataFrame]:
        """Return the tables registered in a layer's catalog schema, keyed by name."""
        schema = self._schema(layer)
        names = [
            row.tableName
            for row in self.spark.sql(f"SHOW TABLES IN {schema}").collect()
            if not row.isTemporary
        ]
        return {name: self.spark.table(f"{schema}.`{name}`") for name in names}

    def generation(self, table: Table) -> int | None:
        """Return the table's generation, incremented by each full overwrite, or ``None`` if it does not exist."""
        markers = glob_names(
            self.spark,
            self.folder(table.layer, table.name, "*", f"{_GENERATION_MARKER_PREFIX}*"),
        )
        return max(
            (int(marker.removeprefix(_GENERATION_MARKER_PREFIX)) for marker in markers),
            default=None,
        )

    def exists(self, table: Table) -> bool:
        return self.generation(table) is not None

    def location(self, table: Table) -> str:
        """Return the directory of the table's current generation."""
        generation = self.generation(table)
        if generation is None:
            raise FileNotFoundError(
                f"{table.layer}.{table.name} has not been written under {self.root}"
            )
        return self._slot(table, generation)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current generation. The result remains readable through one subsequent overwrite."""
        return self._read_folder(table, self.location(table))

    def holds(self, table: Table, df: DataFrame) -> bool:
        """Return whether the input files of ``df`` are exactly the table's current files in this warehouse."""
        return self.exists(table) and set(df.inputFiles()) == set(
            self.read(table).inputFiles()
        )

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self._switch(table, 0)

    def append(self, table: Table, df: DataFrame) -> None:
        with self._publishing(table, CatalogEntry.refresh):
            self.create(table)
            self._table_writer(table, df).mode("append").save(self.location(table))

    def append_partition(
        self, table: Table, partition_value: object, df: DataFrame
    ) -> DataFrame:
        """Append ``df`` to one partition and return that partition's stored rows."""
        with self._partition(table, partition_value) as path:
            self._writer(table, df, table.names).mode("append").save(path)
        return self._read_partition(table, path)

    def replace_partition(
        self, table: Table, partition_value: object, df: DataFrame
    ) -> DataFrame:
        """Overwrite one partition with ``df`` and return the stored rows. A failed write preserves the old data."""
        with self._partition(table, partition_value) as path:
            if path_exists(self.spark, path):
                old_files = glob_names(self.spark, f"{path}/part-*")
                self._swap_in(
                    table, df.withColumn(table.partition_name, lit(partition_value))
                )
                # Dynamic partition overwrite is a no-op for empty input, so truncate the partition in that case.
                df = (
                    df.limit(0)
                    if glob_names(self.spark, f"{path}/part-*") == old_files
                    else None
                )
            if df is not None:
                self._writer(table, df, table.names).mode("overwrite").save(path)
        return self._read_partition(table, path)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite or add the partitions present in ``df``. A failed write leaves all partitions unchanged."""
        with self._publishing(table, CatalogEntry.refresh):
            self.create(table)
            self._swap_in(table, df)

    def clear(self, table: Table) -> None:
        """Truncate or create the table, resetting its schema to the declared columns."""
        if self.exists(table):
            self.overwrite(
                table,
                self.spark.range(0).select(
                    *[lit(None).alias(name) for name in table.types]
                ),
            )
        self.create(table)

    def overwrite(
        self,
        table: Table,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        ``validate`` receives the new data before it is committed, and can raise to keep the previous generation.
        """
        current_generation = self.generation(table)
        generation = 0 if current_generation is None else current_generation + 1
        path = self._slot(table, generation)
        with self._publishing(table, lambda entry: entry.move(path)):
            self._table_writer(table, df).mode("overwrite").option(
                "partitionOverwriteMode", "static"
            ).save(path)
            stored_df = self._read_folder(table, path)
            if validate:
                validate(stored_df)
            self._switch(table, generation)
        return stored_df

    def pin(self, job_name: str, **settings: object) -> None:
        """Record a resumable job's initial settings, and raise ``ValueError`` if it resumes with different ones."""
        path = self.folder("_settings", job_name)
        requested = ",".join(f"{name}={value}" for name, value in settings.items())
        recorded = glob_names(self.spark, f"{path}/*")
        if not recorded:
            write_marker(self.spark, f"{path}/{requested}")
        elif recorded != [requested]:
            raise ValueError(
                f"{job_name} was begun with {recorded[0]} and cannot go on with {requested}"
            )

    def _schema(self, layer: str) -> str:
        return f"`{self.schema_prefix}{layer}`"

    def _slot(self, table: Table, generation: int) -> str:
        return self.folder(table.layer, table.name, "odd" if generation % 2 else "even")

    def _switch(self, table: Table, generation: int) -> None:
        write_marker(
            self.spark,
            f"{self._slot(table, generation)}/{_GENERATION_MARKER_PREFIX}{generation}",
        )

    def _read_folder(self, table: Table, path: str) -> DataFrame:
        return (
            self.spark.read.format(self.file_format)
            .schema(table.schema)
            .load(path)
            .select(*table.types)
        )

    def _writer(
        self, table: Table, df: DataFrame, columns: list[str]
    ) -> DataFrameWriter:
        typed_df = df.selectExpr(
            *[f"CAST(`{name}` AS {table.types[name]}) AS `{name}`" for name in columns]
        )
        return typed_df.write.format(self.file_format).option(
            "maxRecordsPerFile", self.rows_per_file
        )

    def _table_writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        writer = self._writer(table, df, list(table.types))
        return writer.partitionBy(table.partition_name) if table.partition else writer

    def _read_partition(self, table: Table, path: str) -> DataFrame:
        return self.spark.read.format(self.file_format).schema(table.columns).load(path)

    def _swap_in(self, table: Table, df: DataFrame) -> None:
        """Run a dynamic partition overwrite. Spark stages the output and commits it only after all tasks succeed."""
        writer = (
            self._table_writer(table, df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.save(self.location(table))

    @contextmanager
    def _partition(self, table: Table, partition_value: object) -> Iterator[str]:
        """Yield a partition's directory for writing, then register the partition in the catalog."""
        if not _SAFE_VALUE_PATTERN.fullmatch(str(partition_value)):
            raise ValueError(
                f"a partition is named by letters, digits, '-' and '_', not {partition_value!r}"
            )
        with self._publishing(
            table, lambda entry: entry.add_partition(partition_value)
        ):
            self.create(table)
            yield f"{self.location(table)}/{table.partition_name}={partition_value}"

    @contextmanager
    def _publishing(
        self, table: Table, update_entry: Callable[[CatalogEntry], None]
    ) -> Iterator[None]:
        """After the enclosed write, create the table's catalog entry, or call ``update_entry`` if it already exists."""
        entry = CatalogEntry(
            self.spark, self.catalog_name(table), table, self.file_format, self.root
        )
        is_registered = entry.exists()
        yield
        if is_registered:
            update_entry(entry)
        else:
            self.create_schemas(table.layer)
            entry.create(self.location(table))

"""Exact distinct row counts for wide tables, with a shuffle about the size of the input files.

Grouping by all columns shuffles nearly every row individually, at about five times its stored size, and
spills to disk. Instead, equal rows are hashed to the same bucket, and each bucket is shuffled as
compressed Parquet. Hashes only determine the bucket: rows are compared by their full values.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lit, pmod, when, xxhash64

from trophylake.operators.skew import (
    detect_hot_keys,
    is_hot_key,
    get_rows_per_task,
    get_shuffle_partitions,
)

# A task buffers about this multiple of ``get_rows_per_task`` rows uncompressed, regardless of table size.
_SHARES_IN_MEMORY = 4
# The standard zstd level. Arrow defaults to level 1, which is barely faster and misses many repeats.
_ZSTD_LEVEL = 3


def count_rows(df: DataFrame, key: str, weight_col: str | None = None) -> DataFrame:
    """Return ``row_count`` and ``distinct_rows`` per value of ``key``, including null. All columns must be flat.

    Equality follows ``groupBy``: null equals null, and NaN equals NaN. ``weight_col`` holds each row's
    multiplicity and is not compared. Equal rows whose weights sum to 0 are excluded.
    """
    normalized_cols = {
        name: _normalize_floats(name, dtype)
        for name, dtype in df.dtypes
        if name != weight_col
    }
    columns = list(normalized_cols)
    rows_per_task = get_rows_per_task(df.sparkSession)
    num_tasks = math.ceil(df.count() / rows_per_task)
    num_buckets = max(
        1,
        min(num_tasks, get_shuffle_partitions(df.sparkSession)),
        math.ceil(num_tasks / _SHARES_IN_MEMORY),
    )

    def sum_weights(table: pa.Table) -> pa.Table:
        sums = table.group_by(
            table.drop_columns("_weight").column_names, use_threads=False
        )
        sums = sums.aggregate([("_weight", "sum")])
        return sums.drop_columns("_weight_sum").append_column(
            "_weight", sums["_weight_sum"]
        )

    def serialize_buckets(tables: list[pa.Table]) -> pa.RecordBatch:
        # Sorting by key gives good compression regardless of the table's storage order.
        table = pa.concat_tables(tables).sort_by(
            [("_bucket", "ascending"), (key, "ascending")]
        )
        bucket_ids, offsets, sizes = np.unique(
            table["_bucket"].to_numpy(), return_index=True, return_counts=True
        )
        table = table.drop_columns("_bucket")
        payloads = []
        for offset, size in zip(offsets, sizes):
            sink = pa.BufferOutputStream()
            options = {
                "use_dictionary": False,
                "write_statistics": False,
                "store_schema": False,
            }
            pq.write_table(
                table.slice(offset, size),
                sink,
                compression="zstd",
                compression_level=_ZSTD_LEVEL,
                **options,
            )
            payloads.append(sink.getvalue().to_pybytes())
        return pa.record_batch(
            [pa.array(bucket_ids), pa.array(payloads)], names=["_bucket", "parcel"]
        )

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows, output_batches = [], 0, []
        for batch in batches:
            # Pre-aggregate so large groups of duplicates shrink before they are shuffled to one bucket.
            buffer.append(sum_weights(pa.table(batch)))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= _SHARES_IN_MEMORY * rows_per_task:
                output_batches.append(serialize_buckets(buffer))
                buffer, buffered_rows = [], 0
        if buffered_rows:
            output_batches.append(serialize_buckets(buffer))
        # Yield last so the socket never fills in both directions. The output is about the size of the input split.
        yield from output_batches

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
            for batch in batches
            for payload in batch["parcel"]
        )
        if tables := [file.read(use_threads=False) for file in files]:
            distinct = sum_weights(pa.concat_tables(tables)).select([key, "_weight"])
            nonzero = distinct.filter(pc.not_equal(distinct["_weight"], 0))
            counts = nonzero.group_by(key, use_threads=False).aggregate(
                [("_weight", "sum"), ("_weight", "count")]
            )
            yield from counts.select([key, "_weight_sum", "_weight_count"]).to_batches()

    # Rows with the same key compress well together, so co-locate them unless the key is too large for one task.
    bucket_hash = xxhash64(key)
    if num_buckets > 1 and (hot := detect_hot_keys(df, [key], partitions=num_buckets)):
        bucket_hash = when(is_hot_key([key], hot), xxhash64(*columns)).otherwise(
            bucket_hash
        )
    weighted_df = df.withColumns(normalized_cols).select(
        *columns, (col(weight_col) if weight_col else lit(1)).alias("_weight")
    )
    return (
        weighted_df.withColumn(
            "_bucket", pmod(bucket_hash, lit(num_buckets)).cast("int")
        )
        .mapInArrow(compress_partition, "_bucket int, parcel binary")
        .repartitionById(num_buckets, "_bucket")
        .mapInArrow(
            count_partition,
            f"`{key}` {dict(df.dtypes)[key]}, row_count bigint, distinct_rows bigint",
        )
        .groupBy(key)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("distinct_rows").alias("distinct_rows"),
        )
    )


def _normalize_floats(name: str, dtype: str) -> Column:
    """Normalize signed zeros and NaNs to one representation each, because Arrow compares floats bitwise."""
    value = col(name)
    if dtype not in ("float", "double"):
        return value
    return (
        when(value == 0, 0.0).when(isnan(value), math.nan).otherwise(value).cast(dtype)
    )

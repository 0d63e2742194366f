"""Utilities for Python tasks: size-bounded input chunks, per-worker model caching and shared storage I/O."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import TypeVar
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

T = TypeVar("T")

# Intermediate arrays use roughly 20 times as much memory as the input text.
CHUNK_BYTES = 1 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures a limit.

    A task holds several off-heap copies of each batch, and Spark's default is 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of rows with about ``chunk_bytes`` of ``text`` each. Individual texts are never split."""
    for batch in batches:
        for row_slice in _chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]
    # The worker is reused, so release memory that its next task may need.
    pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: Column
) -> Column:
    """Apply ``func`` to chunks of a non-null text column using an Arrow UDF."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _chunk_slices(texts, CHUNK_BYTES)]
        )

    return arrow_udf(apply_in_chunks, return_type)(text_col)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter that tasks call to obtain ``factory(*args)``. Arguments are broadcast, so their size must be bounded.

    The result is cached on the broadcast value: each worker builds it once and frees it when it moves on to other work.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def open_file(location: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def committed_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, unique to each attempt, and rename it to ``location`` on success."""
    file_system, path = _resolve_filesystem(location)
    directory, _, name = path.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}.tmp"
    file_system.create_dir(directory)
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    total_bytes = end_offsets.max(initial=0) + 1
    chunk_ids = end_offsets * max(1, round(total_bytes / chunk_bytes)) // total_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries) if start < end]


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and path. Arrow requires an escaped URI and ``s3`` instead of ``s3a``."""
    return FileSystem.from_uri(
        quote(location, safe="/:@").replace("s3a://", "s3://", 1)
    )

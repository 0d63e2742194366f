"""Count tokens per document in flat, unindexed token files."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
)

from trophylake.llm.tasks import open_file
from trophylake.operators.ordered import lag_value, running_sum, scan_in_order
from trophylake.operators.skew import get_shuffle_partitions
from trophylake.sources.storage import materialize

BLOCK_TOKENS = 1 << 22


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the ``path`` and ``length`` of the token files in a directory without reading their contents."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(directory)
        .select("path", "length")
    )


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each ``separator``-terminated document in ``files`` (``path``, ``length`` in bytes).

    Files are split into blocks that are scanned in parallel, so one huge file is as fast as many
    small ones. A prefix scan over one summary row per block then computes the number of preceding
    documents and the start of the block's first document, which may be many blocks earlier.

    Returns ``path``, ``ordinal`` (0-based within each file), ``start`` (token offset),
    ``n_tokens`` (excluding the separator) and ``terminated``. Consecutive separators produce an empty
    document. Tokens after the last separator form an unterminated document, and trailing bytes
    that do not form a complete token id are ignored. Empty files and rows with nulls are skipped,
    duplicate file listings are counted once, and other columns are ignored.
    """
    token_bytes = np.dtype(dtype).itemsize
    file_sizes_df = (
        files.select("path", expr(f"length div {token_bytes}").alias("file_tokens"))
        .dropna()
        .distinct()
    )
    block_starts = sequence(
        lit(0), col("file_tokens") - 1, lit(block_tokens).cast("long")
    )
    blocks_df = file_sizes_df.filter(col("file_tokens") > 0).withColumn(
        "block", explode(block_starts)
    )

    def find_document_ends(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, file_tokens, start in zip(*batch.to_pydict().values()):
                end = min(start + block_tokens, file_tokens)
                with open_file(path) as file:
                    token_ids = np.frombuffer(
                        file.read_at((end - start) * token_bytes, start * token_bytes),
                        dtype,
                        end - start,
                    )
                doc_ends = start + np.flatnonzero(token_ids == separator)
                if end == file_tokens and token_ids[-1] != separator:
                    doc_ends = np.append(doc_ends, end)
                if len(doc_ends):
                    record = {
                        "path": path,
                        "file_tokens": file_tokens,
                        "block": start,
                        "ends": doc_ends,
                    }
                    yield pa.RecordBatch.from_pylist(
                        [
                            {
                                **record,
                                "documents": len(doc_ends),
                                "last_end": doc_ends[-1],
                            }
                        ]
                    )

    schema = "path string, file_tokens long, block long, ends array<long>, documents long, last_end long"
    partitioned_df = blocks_df.repartition(
        get_shuffle_partitions(files.sparkSession), "path", "block"
    )
    return _blocks_to_documents(
        materialize(partitioned_df.mapInArrow(find_document_ends, schema))
    )


def _blocks_to_documents(blocks_df: DataFrame) -> DataFrame:
    """Explode each block's document end offsets into one row per document."""
    cumulative_df = scan_in_order(
        blocks_df.select("path", "block", "documents", "last_end"),
        ["path"],
        ["block"],
        through=running_sum(col("documents")),
        end_before=lag_value(col("last_end")),
    )
    joined_df = blocks_df.join(
        cumulative_df.select("path", "block", "through", "end_before"),
        ["path", "block"],
    )
    previous_ends = F.slice(
        array_prepend("ends", coalesce("end_before", lit(-1))), 1, size("ends")
    )
    documents_df = joined_df.select(
        "path",
        "file_tokens",
        (col("through") - col("documents")).alias("first_ordinal"),
        posexplode(arrays_zip(previous_ends.alias("before"), "ends")).alias(
            "place", "span"
        ),
    )
    start = col("span.before") + 1
    end = col("span.ends")
    return documents_df.select(
        "path",
        (col("first_ordinal") + col("place")).alias("ordinal"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (end < col("file_tokens")).alias("terminated"),
    )

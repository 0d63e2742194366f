"""Pack documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). The algorithm balances
the number of open bins (context windows) across fill levels, so the next item is likely to fill a
bin exactly, whatever its length.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from trophylake.llm.corpus import select_id_and_text, read_table
from trophylake.llm.tasks import text_chunks
from trophylake.llm.tokenizing import ENCODING_CHUNK_BYTES, shared_encoder
from trophylake.llm.words import lengths_to_offsets, owners, positions_within_segments
from trophylake.operators.skew import compute_salt, get_shuffle_partitions

WINDOW = 2048
END_ID = 1
DOCUMENTS_PER_LANE = 10_000


class SumOfSquaresPacker:
    """Online bin packer that places items one at a time, with no lookahead or repacking."""

    def __init__(self, window: int):
        self.window = window
        # Number of bins at each fill level, excluding empty and full bins.
        self.levels = np.zeros(window + 1, np.int64)
        self._waiting: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item of the given length and return its bin id and offset within that bin."""
        level = self._best_level(length)
        if level:
            self.levels[level] -= 1
            bin_id = self._waiting[level].pop()
        else:
            bin_id, self._opened = self._opened, self._opened + 1
        if level + length < self.window:
            self.levels[level + length] += 1
            self._waiting[level + length].append(bin_id)
        return bin_id, level

    def _best_level(self, length: int) -> int:
        """Return the fill level that minimizes the sum of squared counts (highest on ties); 0 means a new bin."""
        bin_counts = self.levels[: self.window - length + 1]
        removal_delta = np.where(bin_counts > 0, 1 - 2 * bin_counts, np.inf)
        insertion_delta = 2 * self.levels[length:] + 1
        removal_delta[0] = insertion_delta[-1] = 0
        return (
            self.window - length - int((removal_delta + insertion_delta)[::-1].argmin())
        )


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    window: int = WINDOW,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result into full windows plus a remainder.

    ``ids`` holds the token ids as little-endian 32-bit integers.
    """
    get_encoder = shared_encoder(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, ENCODING_CHUNK_BYTES):
            token_ids, token_counts = get_encoder().encode(chunk["text"], eos_id)
            piece_counts = -(-token_counts // window)
            doc_indices = owners(piece_counts)
            starts = positions_within_segments(piece_counts) * window
            lengths = np.minimum(token_counts[doc_indices] - starts, window)
            buffers = [
                None,
                pa.py_buffer(4 * lengths_to_offsets(lengths)),
                pa.py_buffer(token_ids.astype("<u4", copy=False)),
            ]
            columns = {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
            }
            binary_ids = pa.Array.from_buffers(
                pa.large_binary(), len(lengths), buffers
            ).cast(pa.binary())
            yield pa.record_batch(
                {**columns, "doc_tokens": token_counts[doc_indices], "ids": binary_ids}
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    pieces = select_id_and_text(documents).mapInArrow(tokenize_and_split, schema)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def assign_to_sequences(
    pieces: DataFrame, num_lanes: int, window: int = WINDOW
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` by hashing pieces into buckets (lanes) and packing each independently.

    Row order after a shuffle is nondeterministic, so each lane is sorted. Longest first wastes the least space.
    """

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows are sorted by lane, so only the current lane's packer needs to be cached.
        get_packer = lru_cache(maxsize=1)(lambda lane: SumOfSquaresPacker(window))
        for batch in batches:
            rows = zip(batch["lane"].to_pylist(), batch["length"].to_pylist())
            bin_ids, offsets = np.array(
                [get_packer(lane).place(length) for lane, length in rows]
            ).T
            sequence_ids = bin_ids * num_lanes + batch["lane"].to_numpy()
            yield batch.append_column(
                "sequence_id", pa.array(sequence_ids)
            ).append_column("offset", pa.array(offsets))

    bucketed = pieces.withColumn(
        "lane", compute_salt(["doc_id", "start", "ids_crc32"], lit(num_lanes))
    )
    partitioned = bucketed.repartitionById(
        min(num_lanes, get_shuffle_partitions(pieces.sparkSession)), "lane"
    )
    sorted_pieces = partitioned.sortWithinPartitions(
        "lane", desc("length"), "doc_id", "start", "ids_crc32"
    )
    schema = f"{bucketed.schema.toNullable().toDDL()}, sequence_id long, offset long"
    return sorted_pieces.mapInArrow(pack_batches, schema).drop("lane")


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    window: int = WINDOW,
    eos_id: int = END_ID,
    documents_per_lane: int = DOCUMENTS_PER_LANE,
    with_ids: bool = True,
) -> DataFrame:
    """Pack ``doc_id, text`` rows into sequences of at most ``window`` tokens, splitting only longer documents.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence and, if ``with_ids`` is set, the
    token ``ids``. Without token ids, only about 50 bytes per piece are shuffled.

    A null or empty text is encoded as the single token ``eos_id``. Every row is packed, including
    those with null or duplicate ids. Empty input returns no pieces, and other columns are ignored.
    """
    pieces = split_into_pieces(documents, tokenizer_path, window, eos_id)
    num_lanes = max(1, math.ceil(documents.count() / documents_per_lane))
    packed = assign_to_sequences(
        pieces if with_ids else pieces.drop("ids"), num_lanes, window
    )
    return packed.select(*packed.drop("ids").columns, "ids") if with_ids else packed


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id``, ``tokens`` (unpadded count), piece ``offsets`` and ``ids``.

    A sequence is padded to ``window`` tokens unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(window).cast("int")
    )
    padded_ids = rpad(token_ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "tokens",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each piece of ``documents`` when packed into 2,048-token sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), with_ids=False)

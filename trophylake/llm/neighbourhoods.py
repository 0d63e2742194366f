"""Split a corpus into small overlapping blocks (neighbourhoods) such that every similar pair shares a block.

This uses prefix filtering (Chaudhuri et al. 2006): under a global ordering, two similar sets must
share a key in their prefixes. Any ordering is correct, but sorting frequent shingles last keeps the
blocks small. Shingles are grouped by the smallest id of the documents containing them, so near
duplicates, which share many shingles, still co-occur in only a few neighbourhoods.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lag,
    lead,
    spark_partition_id,
    when,
)

from trophylake.llm.shingles import KEY_BITS, extract_shingles
from trophylake.llm.tasks import text_chunks
from trophylake.llm.words import mix64, owners, positions_within_segments, sum_segments
from trophylake.operators.skew import materialize_and_join
from trophylake.sources.storage import materialize

# Equal sets match on these columns; different sets collide with a probability of about 2 ** -120.
FINGERPRINT_COLUMNS = ["size", "key_sum", "mixed_sum"]

_SKETCH_BANDS, _BAND_CELLS = 64, 1 << 13
_SKETCH_CELLS = _SKETCH_BANDS * _BAND_CELLS
_MIN_FREQUENT_COUNT = 64
_MAX_FREQUENCY_LEVEL = 7
# The prefix grows by one key per this many keys in the set, and the required prefix overlap grows accordingly.
_KEYS_PER_EXTRA = 16

_SUMMARY_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", *FINGERPRINT_COLUMNS, "band")),
        ("cells", pa.list_(pa.int64())),
    ]
)


def summarise_shingles(texts: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Return each row's ``doc_id`` and ``FINGERPRINT_COLUMNS``, and each sketch cell's frequency level, in one pass.

    The sketch counts the shingles of all documents in a fixed number of cells. A cell's level is 0
    up to twice the median count, and increases by one for each eightfold increase in the count.
    """

    def summarise_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(_SKETCH_CELLS, np.int64)
        for chunk in text_chunks(batches):
            keys, bounds = extract_shingles(chunk["text"], width).as_sets()
            np.add.at(sketch, _sketch_cell_index(keys), 1)
            fingerprints = [
                np.diff(bounds),
                sum_segments(keys, bounds),
                sum_segments(mix64(keys.view(np.uint64)), bounds).view(np.int64),
            ]
            yield _build_summary_batch(
                doc_id=chunk["doc_id"], **dict(zip(FINGERPRINT_COLUMNS, fingerprints))
            )
        if sketch.any():
            yield _build_summary_batch(
                band=np.arange(_SKETCH_BANDS),
                cells=list(sketch.reshape(_SKETCH_BANDS, -1)),
            )

    schema = "doc_id long, size long, key_sum long, mixed_sum long, band long, cells array<long>"
    summary = materialize(texts.mapInArrow(summarise_batches, schema))
    cell_totals = vector_to_array(Summarizer.sum(array_to_vector("cells")))
    bands = (
        summary.filter(col("band").isNotNull())
        .groupBy("band")
        .agg(cell_totals)
        .toArrow()
        .sort_by("band")
    )
    counts = (
        bands[1].combine_chunks().flatten().to_numpy()
        if len(bands)
        else np.zeros(_SKETCH_CELLS)
    )
    frequency_ratios = np.maximum(
        counts / max(2 * np.median(counts), _MIN_FREQUENT_COUNT), 1
    )
    frequency_levels = np.minimum(
        np.ceil(np.log2(frequency_ratios) / 3), _MAX_FREQUENCY_LEVEL
    ).astype(np.uint8)
    return (
        summary.filter(col("band").isNull()).select("doc_id", *FINGERPRINT_COLUMNS),
        frequency_levels,
    )


def build_neighbourhoods(
    texts: DataFrame, frequency_levels: np.ndarray, width: int, percent: int
) -> DataFrame:
    """Return one ``leader, doc_id, size, reach`` row per member of each neighbourhood.

    Two similar documents both belong to the neighbourhood of their first shared shingle. There, each
    document's ``reach`` (its number of shingles from that one onward) is an upper bound on their overlap.
    """
    postings = _build_prefix_postings(
        texts.filter(col("doc_id").isNotNull()), frequency_levels, width, percent
    )

    # Frequent shingles are salted to avoid skew. They are assumed to be shared and get their leader by aggregation.
    is_frequent = col("key") >= 1 << KEY_BITS
    salted = postings.withColumn(
        "salt", when(is_frequent, F.hash("doc_id", spark_partition_id()))
    )
    size_window = Window.partitionBy("key", "salt").orderBy("size")
    size = col("size")
    has_candidate = (lag(size).over(size_window) >= _min_overlap(size, percent)) | (
        size >= _min_overlap(lead(size).over(size_window), percent)
    )
    leader = F.min("doc_id").over(
        size_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    shared_postings = salted.select(
        "*", leader.alias("leader"), (is_frequent | has_candidate).alias("shared")
    ).filter("shared")
    posting_stats = materialize(
        shared_postings.groupBy(
            "doc_id", "size", "leader", when(is_frequent, col("key")).alias("key")
        ).agg(F.max("reach").alias("reach"), count("*").alias("keys"))
    )

    # Prune documents with too few shared keys to be similar to any other, such as those sharing only a passage.
    shared_key_count = F.sum("keys").over(Window.partitionBy("doc_id", "size"))
    candidates = posting_stats.withColumn("keys", shared_key_count).filter(
        (col("keys") > floor(_min_overlap(size, percent) / _KEYS_PER_EXTRA))
        & (col("reach") >= _min_overlap(size, percent))
    )
    has_frequent_key = col("key").isNotNull()
    leaders = (
        posting_stats.filter(has_frequent_key)
        .groupBy("key")
        .agg(F.min("doc_id").alias("leader"))
    )
    candidates = materialize(candidates)
    frequent_key_members = materialize_and_join(
        candidates.filter(has_frequent_key).drop("leader"), leaders, ["key"]
    )
    members = (
        candidates.filter(~has_frequent_key)
        .unionByName(frequent_key_members)
        .groupBy("leader", "doc_id")
    )
    return members.agg(
        F.min("size").cast("long").alias("size"),
        F.max("reach").cast("long").alias("reach"),
    )


def _build_prefix_postings(
    texts: DataFrame, frequency_levels: np.ndarray, width: int, percent: int
) -> DataFrame:
    """Return a posting for each prefix key of each shingle set, with the frequency level in the key's high bits."""
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(frequency_levels)

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingles = extract_shingles(chunk["text"], width)
            key_levels = broadcast_levels.value[
                _sketch_cell_index(shingles.keys)
            ].astype(np.int64)
            shingle_sets = shingles._replace(
                keys=key_levels << KEY_BITS | shingles.keys
            ).as_sets()
            sizes = shingle_sets.sizes
            prefix_lengths = np.minimum(
                sizes * (100 - percent) // 100 + 1 + sizes // _KEYS_PER_EXTRA, sizes
            )
            row_indices = owners(prefix_lengths)
            positions = positions_within_segments(prefix_lengths)
            yield pa.record_batch(
                {
                    "key": shingle_sets.keys[
                        shingle_sets.bounds[row_indices] + positions
                    ],
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "size": sizes[row_indices].astype(np.int32),
                    "reach": (sizes[row_indices] - positions).astype(np.int32),
                }
            )

    return texts.mapInArrow(emit_postings, "key long, doc_id long, size int, reach int")


def _min_overlap(size: Column, percent: int) -> Column:
    """Return the minimum overlap a set needs with any similar set, which is also that set's minimum size."""
    return ceil(size.cast("long") * percent / 100)


def _sketch_cell_index(keys: np.ndarray) -> np.ndarray:
    return keys >> 32 & _SKETCH_CELLS - 1


def _build_summary_batch(**columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _SUMMARY_SCHEMA
        ],
        _SUMMARY_SCHEMA,
    )

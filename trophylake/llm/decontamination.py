"""Detect benchmark passages in training documents, allowing for word substitutions.

Spaced seeds are hashes of words under fixed masks that ignore some positions, as in Kucherov et al.,
"Multiseed Lossless Filtration" (2005). Wherever the substitutions fall in a window, at least one
mask skips all of them, so joining on seeds produces no false negatives.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    least,
    lit,
    reverse,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
    zip_with,
)

from trophylake.llm.corpus import select_id_and_text, read_table, exclude_keys
from trophylake.llm.tasks import text_chunks
from trophylake.llm.words import hash_windows, hash_words, split_normalized_words
from trophylake.operators.skew import salted_join
from trophylake.sources.storage import materialize

# Each seed sets three bits in one 64-bit cell of the Bloom filter, whose size ranges from 1 to 64 MiB.
_FILTER_CELL_BITS = (17, 23)
_FILTER_BIT_SHIFTS = (20, 26, 32)

# Each context word around a seed takes one bit of a signed 64-bit integer.
_MAX_CONTEXT_WORDS = 63

_SEEDS_SCHEMA = "seed long, position long, words long, context array<int>"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` consecutive words of a benchmark item with at most ``substitutions`` mismatches.

    Shorter items must match exactly and in full, and items with fewer than ``min_words`` words
    are ignored. In a mask, ``#`` is a word that must match and ``-`` is a wildcard.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("###-####", "##-###--##", "##-#--#-###")
    min_words: int = 8

    def __post_init__(self):
        if self.lead + self.window > _MAX_CONTEXT_WORDS:
            raise ValueError(
                f"the windows around a seed span over {_MAX_CONTEXT_WORDS} words; use longer masks"
            )
        mask_placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in mask_placements
            ):
                raise ValueError(
                    f"the masks miss a window whose words {substituted} are replaced"
                )

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


DEFAULT_OVERLAP = OverlapRule()


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_OVERLAP
) -> DataFrame:
    """Return one row per overlapping pair of document (``doc_id, text``) and benchmark item (``item_id, text``).

    ``first_word`` and ``end_word`` (exclusive) span the overlapping windows in the document, and
    ``substitutions`` is the minimum across those windows. Case, punctuation and whitespace are
    ignored. A passage shared by several items is attributed to the smallest ``item_id``.

    The corpus is scanned once and its text is not shuffled: only seeds that pass a bounded-size
    Bloom filter reach the join, each with its context words. The benchmark can be of any size.

    Null and empty texts never match, and an empty table yields no rows. Rows that share an id,
    including a null id, are aggregated together. Other columns are ignored.
    """
    seeds = materialize(_extract_benchmark_seeds(benchmark, rule))
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seeds)
    )
    hits = _extract_seeds(
        documents,
        "doc_id",
        rule,
        lambda hashes, *_: _might_contain(bloom_filter.value, hashes),
    )
    windows = _verify_hits(salted_join(materialize(hits), seeds, ["seed"]), rule)
    return windows.groupBy("doc_id", "item_id").agg(
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
        F.min("substitutions").alias("substitutions"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_OVERLAP
) -> DataFrame:
    """Drop rows that overlap a benchmark item, keeping all columns. Rows that share an id are checked independently."""
    row_key = xxhash64("doc_id", "text")
    overlaps = find_overlaps(
        documents.select(row_key.alias("doc_id"), "text"), benchmark, rule
    )
    return exclude_keys(documents, row_key, overlaps.select("doc_id"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ``documents`` that contain a ``benchmark`` passage, with the position of each overlap."""
    return find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _extract_seeds(
    df: DataFrame, key: str, rule: OverlapRule, predicate: Callable[..., np.ndarray]
) -> DataFrame:
    """Extract the seeds selected by ``predicate(seeds, word_counts, for_short_items)``, with their context words."""
    masks = [*((mask, False) for mask in rule.masks), ("#" * rule.min_words, True)]
    context_offsets = np.arange(-rule.lead, rule.window)

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, 1 << 19):
            words = split_normalized_words(chunk["text"])
            hashes = hash_words(words.values)
            word_counts = words.counts
            for mask, for_short_items in masks:
                offsets = _mask_offsets(mask)
                seeds = hash_windows(hashes, offsets)
                seed_idx = np.flatnonzero(
                    predicate(seeds, word_counts, for_short_items)
                )
                row_idx = np.searchsorted(words.bounds, seed_idx, "right") - 1
                fits_in_text = seed_idx + offsets[-1] < words.bounds[row_idx + 1]
                seed_idx = seed_idx[fits_in_text]
                row_idx = row_idx[fits_in_text]
                if not len(seed_idx):
                    continue
                context_idx = seed_idx[:, None] + context_offsets
                in_bounds = (context_idx >= words.bounds[row_idx, None]) & (
                    context_idx < words.bounds[row_idx + 1, None]
                )
                context = np.where(
                    in_bounds, hashes.take(context_idx, mode="clip").astype(np.int32), 0
                )
                yield pa.record_batch(
                    {
                        key: chunk[key].take(row_idx),
                        "seed": seeds[seed_idx].view(np.int64),
                        "position": seed_idx - words.bounds[row_idx],
                        "words": word_counts[row_idx],
                        "context": pa.ListArray.from_arrays(
                            np.arange(len(seed_idx) + 1) * len(context_offsets),
                            context.ravel(),
                        ),
                    }
                )

    return select_id_and_text(df, key).mapInArrow(
        scan_batches, f"{key} long, {_SEEDS_SCHEMA}"
    )


def _extract_benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    def mask_applies(
        _: np.ndarray, word_counts: np.ndarray, for_short_items: bool
    ) -> np.ndarray:
        return np.repeat((word_counts < rule.window) == for_short_items, word_counts)

    seeds_by_context = _extract_seeds(benchmark, "item_id", rule, mask_applies).groupBy(
        "seed",
        col("context").alias("item_context"),
        least("position", lit(rule.lead)).alias("item_before"),
        least(col("words") - col("position"), lit(rule.window)).alias("item_after"),
        least("words", lit(rule.window)).cast("int").alias("window"),
    )
    return seeds_by_context.agg(F.min("item_id").alias("item_id"))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    index_bits = int(np.clip(seeds.count().bit_length() + 1, *_FILTER_CELL_BITS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _FILTER_BIT_SHIFTS
        )
    )
    nonzero_cells = (
        seeds.groupBy(shiftrightunsigned("seed", 64 - index_bits))
        .agg(bit_or(bitmask))
        .toArrow()
    )
    cells = np.zeros(1 << index_bits, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return cells.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    cells = bloom_filter[
        (seeds >> (65 - len(bloom_filter).bit_length())).view(np.int64)
    ]
    is_hit = cells != 0
    cells, seeds = cells[is_hit], seeds[is_hit]
    is_hit[is_hit] = np.all(
        [cells >> (seeds >> shift & 63) & 1 for shift in _FILTER_BIT_SHIFTS], axis=0
    )
    return is_hit


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Verify, word by word, each window around a hit that fits within both texts.

    Each hit's words are compared once to build the ``differing`` bitmask, and each window counts the bits in its range.
    """
    mismatches = zip_with(
        "context",
        "item_context",
        lambda doc_word, item_word: (doc_word != item_word).cast("long"),
    )
    compared = hits.select(
        "doc_id",
        "item_id",
        "position",
        "window",
        aggregate(
            reverse(mismatches), lit(0).cast("long"), lambda acc, bit: 2 * acc + bit
        ).alias("differing"),
        least("position", "item_before").cast("int").alias("before"),
        least(col("words") - col("position"), "item_after").alias("after"),
    )
    lead, window = col("lead"), col("window")
    candidate_windows = compared.withColumn("lead", explode(sequence(lit(0), "before")))
    window_bits = expr(
        f"shiftright(differing, {rule.lead} - lead) & (shiftleft(1L, window) - 1)"
    )
    scored_windows = candidate_windows.filter(col("after") >= window - lead).withColumn(
        "substitutions", bit_count(window_bits)
    )
    max_substitutions = when(window == rule.window, rule.substitutions).otherwise(0)
    first_word = col("position") - lead
    return scored_windows.filter(col("substitutions") <= max_substitutions).select(
        "doc_id",
        "item_id",
        first_word.alias("first_word"),
        (first_word + window).alias("end_word"),
        "substitutions",
    )

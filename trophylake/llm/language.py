"""Compression-based language identification: predict the language whose model gives the shortest code length."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    when,
    zip_with,
)

from trophylake.llm.context_trees import MAX_ORDER, ContextTree, extract_context_paths
from trophylake.llm.corpus import (
    assign_fold,
    select_id_and_text,
    read_table,
    text_or_empty,
)
from trophylake.llm.stored_trees import (
    Counts,
    columns_to_lists,
    build_trees,
    group_counts_by_language,
    select_most_frequent_contexts,
    look_up_code_lengths,
)
from trophylake.llm.tasks import limit_arrow_batch_size, cache_per_worker, text_chunks
from trophylake.llm.words import sum_segments
from trophylake.operators.skew import salted_join
from trophylake.sources.storage import materialize

UNDETERMINED = "und"
ORDER = 3
MAX_PATHS = 2_000_000

_FOLDS, _HELD_OUT_FOLD = 4, 2


@dataclass(frozen=True)
class LanguageModel:
    """Per-language context trees, with the broadcast portion held in ``counts``.

    If the trees are too large to broadcast, ``stored`` holds them in full. Each task receives at
    most roughly ``max_paths`` paths.
    """

    order: int
    counts: Counts
    stored: DataFrame | None = None
    max_paths: int = MAX_PATHS


def fit_languages(
    documents: DataFrame, order: int = ORDER, max_paths: int = MAX_PATHS
) -> LanguageModel:
    """Fit next-byte counts for contexts of up to ``order`` bytes on every ``text`` with a non-null ``lang``.

    Counts are never pruned. Up to ``max_paths`` paths (16 bytes each) are broadcast and rarer
    contexts are scored through a join, so the limit does not affect results. Languages with no
    text are omitted from the model.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")

    def count_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                for chunk in text_chunks(
                    [batch.filter(pc.equal(batch["lang"], lang))], 1 << 22
                ):
                    paths, counts = pc.value_counts(
                        extract_context_paths(chunk["text"], order)[0]
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(paths)),
                            "path": paths,
                            "count": counts,
                        }
                    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("lang", "path").agg(F.sum("count").alias("count"))

    limit_arrow_batch_size(documents.sparkSession)
    labelled = documents.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    max_order_counts = sum_counts(
        labelled.mapInArrow(count_paths, "lang string, path long, count long")
    )
    sentinel_bits = [1 << 8 * (length + 1) for length in range(order + 1)]
    suffix_paths = explode(
        array(*[col("path") % sentinel + sentinel for sentinel in sentinel_bits])
    )
    paths = materialize(sum_counts(max_order_counts.withColumn("path", suffix_paths)))
    if paths.count() <= max_paths:
        return LanguageModel(order, group_counts_by_language(paths.toArrow()))
    return LanguageModel(
        order,
        group_counts_by_language(
            select_most_frequent_contexts(paths, max_paths).toArrow()
        ),
        paths,
        max_paths,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``code_bits`` for each row, based only on its full ``text``.

    The prediction is the language with the shortest code length (``code_bits``), with ties broken
    by name. The score is its posterior probability under a uniform prior over the model's languages.
    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Text is never shuffled. Ids may be null or duplicated, and other columns are ignored.
    """
    scored = _score_texts(select_id_and_text(documents), model)
    if model.stored is not None:
        scored = _add_rare_path_bits(scored, model)
    min_bits = col("code_bits")
    languages = lit(list(model.counts)).cast("array<string>")
    best_language = get(languages, array_position("bits", min_bits).cast("int") - 1)
    normalizer = aggregate(
        "bits", lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    return scored.withColumn(
        "code_bits", when(col("has_letter"), array_min("bits"))
    ).select(
        "doc_id",
        coalesce(best_language, lit(UNDETERMINED)).alias("lang_pred"),
        when(min_bits.isNotNull(), 1 / normalizer).otherwise(0.0).alias("score"),
        "code_bits",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of ``documents`` and predict on all rows, flagging the rest as ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_languages(documents.filter(assign_fold(_FOLDS) != _HELD_OUT_FOLD))
    held_out = assign_fold(_FOLDS).eqNullSafe(_HELD_OUT_FOLD).alias("held_out")
    return identify_languages(documents, model).select(
        "doc_id", held_out, "lang_pred", "score", "code_bits"
    )


def _score_texts(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each text's ``bits`` per language, excluding ``rare`` paths whose contexts are not broadcast."""
    order = model.order
    is_fully_broadcast = model.stored is None
    get_trees = cache_per_worker(texts.sparkSession, build_trees, model.counts, order)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            bits, rare_paths = _compute_code_lengths(
                get_trees(), chunk["text"], order, is_fully_broadcast
            )
            has_letter = pc.match_substring_regex(chunk["text"], r"\pL")
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "has_letter": has_letter,
                    "bits": bits,
                    "rare": rare_paths,
                }
            )

    return texts.mapInArrow(
        score_batches,
        "doc_id long, has_letter boolean, bits array<double>, rare array<long>",
    )


def _compute_code_lengths(
    trees: list[ContextTree], texts: pa.Array, order: int, is_fully_broadcast: bool
) -> tuple[pa.Array, pa.Array]:
    """Return each text's code lengths and rare paths. Counts are fixed, so each distinct path is looked up once."""
    paths, bounds = extract_context_paths(texts, order)
    encoded = pc.dictionary_encode(paths)
    distinct_paths = encoded.dictionary.to_numpy()
    path_indices = encoded.indices.to_numpy().astype(np.intp)
    is_broadcast = (
        np.full(len(distinct_paths), True)
        if is_fully_broadcast
        else np.any([tree.has_context(distinct_paths) for tree in trees], 0)
    )
    bits = np.zeros((len(trees), len(texts)))
    for lang_index, tree in enumerate(trees):
        bits[lang_index] = sum_segments(
            (tree.code_lengths(distinct_paths) * is_broadcast)[path_indices], bounds
        )
    rare_positions = np.flatnonzero(~is_broadcast[path_indices])
    return columns_to_lists(bits), pa.ListArray.from_arrays(
        np.searchsorted(rare_positions, bounds), paths[rare_positions]
    )


def _add_rare_path_bits(scored: DataFrame, model: LanguageModel) -> DataFrame:
    """Add rare-path code lengths from the stored trees to ``bits``. Row ids are materialized to keep them stable."""
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    rare_paths = scored.select("row", explode("rare").alias("path"))
    code_lengths = look_up_code_lengths(
        rare_paths.select("path").distinct(), model.stored, model.order, model.max_paths
    )
    totals = array(
        *[F.sum(col("bits")[lang_index]) for lang_index in range(len(model.counts))]
    )
    rare_path_bits = (
        salted_join(rare_paths, code_lengths, ["path"])
        .groupBy("row")
        .agg(totals.alias("more"))
    )
    combined_bits = zip_with("bits", "more", lambda bits, rare_bits: bits + rare_bits)
    return (
        scored.drop("rare")
        .join(rare_path_bits, "row", "left")
        .withColumn("bits", coalesce(combined_bits, "bits"))
    )

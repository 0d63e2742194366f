"""Toxicity scoring with weak supervision (Ratner et al., "Data Programming", 2016).

Lexicon and regex labeling functions vote on every document. A label model converts each combination
of votes to a probability, and a bag-of-words logistic regression is trained on those soft labels.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, posexplode, xxhash64
from pyspark.sql.types import StructType

from trophylake.llm.corpus import (
    assign_fold,
    select_id_and_text,
    read_table,
    text_or_empty,
)
from trophylake.llm.label_model import LabelModel, fit_label_model, sigmoid
from trophylake.llm.lexicon_mining import mine_lexicons
from trophylake.llm.tasks import map_texts, text_chunks
from trophylake.llm.voters import LEXICONS, Evidence, Voters
from trophylake.llm.words import Runs, lengths_to_offsets, hash_words, sum_segments
from trophylake.operators.skew import broadcast_or_salted_join
from trophylake.sources.storage import materialize, delete_materialized

THRESHOLD = 0.5
MAX_EXAMPLES = 30_000
MAX_VOTERS = 22

_FOLDS, _HELD_OUT_FOLD = 5, 0
_WORD_BUCKETS = 1 << 16
_TYPICAL_WORD_COUNT = 200
_REG_PARAM = 0.1
_ABUSE_COUNT_THRESHOLDS = np.array([1, 2, 3, 5, 8])
_ABUSE_RATIO_THRESHOLDS = np.array([0.001, 0.002, 0.005, 0.01, 0.02])
_NUM_FEATURES = (
    _WORD_BUCKETS + len(_ABUSE_COUNT_THRESHOLDS) + len(_ABUSE_RATIO_THRESHOLDS)
)


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, the fitted label model and the linear classifier's parameters."""

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic. The text must not be null."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features, values = _extract_features(self.voters.examine(texts))
            return pa.array(
                sigmoid(
                    self.intercept
                    + sum_segments(
                        self.weights[features.keys] * values, features.bounds
                    )
                )
            )

        return map_texts(score_batch, "double", text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on ``documents`` (``doc_id, text``). ``labels`` (``doc_id, toxic``) may be partial or empty.

    Labels are used to mine additional lexicons and to anchor the label model, which is fitted to the
    votes on all documents; it needs only one count per combination of at most ``MAX_VOTERS`` votes.
    Lexicon mining and the classifier each use a hash-based sample of at most ``max_examples`` rows.

    Labels other than 0 and 1, or with no matching document, are ignored. Conflicting labels resolve to 1.
    Null text is treated as empty. With no documents, every text scores 0. Other columns are ignored.
    """
    texts = select_id_and_text(documents)
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).filter(col("toxic").isin(0, 1))
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    labeled_sample = materialize(_sample_by_hash(texts, valid_labels, max_examples))
    voters = Voters(
        {
            **lexicons,
            **mine_lexicons(
                labeled_sample, [term for terms in lexicons.values() for term in terms]
            ),
        }
    )
    delete_materialized(labeled_sample)
    if len(voters.names) > MAX_VOTERS:
        raise ValueError(
            f"there are {len(voters.names)} voters; merge lexicons to have at most {MAX_VOTERS}"
        )
    label_model = _fit_label_model(texts, valid_labels, voters)
    examples = _sample_by_hash(
        texts,
        broadcast_or_salted_join(
            texts.select("doc_id"), valid_labels, ["doc_id"], "left"
        ),
        max_examples,
    )
    return ToxicityModel(
        voters, label_model, *_fit_classifier(examples, voters, label_model)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 or 0) for every row, based only on its full text, not its id."""
    scored = documents.select("doc_id", model.score(text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, keeping all columns. Does not shuffle."""
    return documents.filter(model.score(text_or_empty()) < THRESHOLD)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 80% training split of ``labels``; the rest is held out to measure accuracy."""
    return read_table(spark, data_dir, "labels").filter(
        assign_fold(_FOLDS) != _HELD_OUT_FOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` for toxicity, flagging those whose label was ``held_out`` from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents, fit_toxicity(documents, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id",
        assign_fold(_FOLDS).eqNullSafe(_HELD_OUT_FOLD).alias("held_out"),
        "score",
        "predicted",
    )


def _sample_by_hash(texts: DataFrame, ids: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows of ``ids`` by hash and attach one text to each by ``doc_id``."""
    sampled_ids = ids.distinct().orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    matched = texts.withColumnRenamed("doc_id", "id").join(
        broadcast(sampled_ids), col("id").eqNullSafe(col("doc_id"))
    )
    return matched.groupBy(*ids.columns).agg(F.max("text").alias("text"))


def _fit_label_model(texts: DataFrame, labels: DataFrame, voters: Voters) -> LabelModel:
    voter_bits = 1 << np.arange(len(voters.names))
    vote_bitmask = map_texts(
        lambda chunk: pa.array(voters.examine(chunk).votes @ voter_bits),
        "long",
        col("text"),
    )
    document_votes = materialize(texts.select("doc_id", vote_bitmask.alias("ballot")))
    counts = (
        broadcast_or_salted_join(document_votes, labels, ["doc_id"], "left")
        .groupBy("ballot", "toxic")
        .count()
        .toArrow()
    )
    counts = counts.sort_by([("ballot", "ascending"), ("toxic", "ascending")])
    votes = (counts["ballot"].to_numpy()[:, None] & voter_bits > 0).astype(int)
    return fit_label_model(
        votes,
        counts["count"].to_numpy(),
        counts["toxic"].to_numpy().astype(float),
        voters.polarity,
    )


def _fit_classifier(
    texts: DataFrame, voters: Voters, label_model: LabelModel
) -> tuple[np.ndarray, float]:
    """Train on soft labels: posterior ``p`` gives a positive example with weight ``p`` and a negative with ``1 - p``.

    Labeled texts use their label as the posterior.
    """

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            evidence = voters.examine(chunk["text"])
            posterior = pc.coalesce(
                chunk["toxic"].cast("double"),
                label_model.posterior(evidence.votes).round(3),
            )
            yield pa.record_batch(
                {
                    "posterior": posterior,
                    "features": _to_sparse_vectors(*_extract_features(evidence)),
                }
            )

    features_df = texts.mapInArrow(
        featurize, StructType().add("posterior", "double").add("features", VectorUDT())
    )
    weighted_labels = posexplode(F.array(1 - col("posterior"), "posterior")).alias(
        "label", "weight"
    )
    examples = materialize(
        features_df.select("features", weighted_labels).filter(col("weight") > 0)
    )
    if examples.isEmpty():
        return np.zeros(_NUM_FEATURES), -np.inf
    # Standardization would weaken the penalty on rare words and overfit to individual texts.
    l1_params = {
        "regParam": _REG_PARAM / math.sqrt(examples.count()),
        "elasticNetParam": 1.0,
        "standardization": False,
    }
    estimator = LogisticRegression(
        weightCol="weight", maxIter=40, tol=1e-3, **l1_params
    )
    model = estimator.fit(
        examples.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    )
    delete_materialized(examples)
    return model.coefficients.toArray(), model.intercept


def _extract_features(evidence: Evidence) -> tuple[Runs, np.ndarray]:
    """Return feature indices and values per text: hashed words, plus abuse count and ratio threshold indicators.

    Word features are downweighted in long texts, which can contain almost any word by chance.
    """
    indicators = np.hstack(
        [
            evidence.abuse[:, None] >= _ABUSE_COUNT_THRESHOLDS,
            evidence.abuse_share[:, None] >= _ABUSE_RATIO_THRESHOLDS,
        ]
    )
    text_indices, threshold_indices = np.nonzero(indicators)
    buckets = (hash_words(evidence.vocabulary) % _WORD_BUCKETS).astype(np.int32)[
        evidence.words.keys
    ]
    feature_indices = np.insert(
        buckets, evidence.words.bounds[text_indices], _WORD_BUCKETS + threshold_indices
    )
    features = Runs(
        feature_indices,
        evidence.words.bounds + lengths_to_offsets(indicators.sum(axis=1)),
    ).as_sets()
    word_values = np.repeat(
        _TYPICAL_WORD_COUNT / np.maximum(evidence.words.sizes, _TYPICAL_WORD_COUNT),
        features.sizes,
    )
    return features, np.where(features.keys < _WORD_BUCKETS, word_values, 1.0)


def _to_sparse_vectors(features: Runs, values: np.ndarray) -> pa.Array:
    """Encode features as sparse vectors in the storage format of Spark's ``VectorUDT``."""
    num_rows = len(features.sizes)
    list_arrays = [
        pa.ListArray.from_arrays(features.bounds, array)
        for array in (features.keys, values)
    ]
    fields = [
        np.zeros(num_rows, np.int8),
        np.full(num_rows, _NUM_FEATURES, np.int32),
        *list_arrays,
    ]
    return pa.StructArray.from_arrays(fields, ["type", "size", "indices", "values"])

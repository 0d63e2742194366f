"""Tests for weakly supervised toxicity scoring. The abusive texts are synthetic and not directed at anyone."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, table, words
from tests.support import collect_sorted_rows
from trophylake.llm.corpus import read_table
from trophylake.llm.label_model import fit_label_model
from trophylake.llm.lexicon_mining import mine_lexicons
from trophylake.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    toxicity_scores,
    training_labels,
)
from trophylake.llm.voters import LEXICONS, Voters

LABELS_SCHEMA = "doc_id long, toxic int"
JARGON = ["grok", "snarf", "blit", "quux", "zorch"]


def make_toxic_text(rng: Random, toxic_terms: list[str], length: int = 60) -> str:
    tokens = words(rng, length) + rng.choices(toxic_terms, k=max(3, length // 25))
    return " ".join(rng.sample(tokens, len(tokens)))


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.25
    vote_rates = np.array(
        [[0.02, 0.05, 0.3, 0.03, 0.6, 0.25], [0.7, 0.6, 0.35, 0.5, 0.1, 0.5]]
    )
    votes = rng.random((len(y_true), 6)) < vote_rates[y_true.astype(int)]
    # Add two labeling functions that are highly correlated with the sixth, which has low accuracy.
    votes = np.column_stack(
        [votes, votes[:, 5:] ^ (rng.random((len(y_true), 2)) < 0.02)]
    ).astype(int)
    polarity = np.array([1, 1, 1, 1, -1, 1, 1, 1])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(
        vote_patterns, counts, np.full(len(vote_patterns), np.nan), polarity
    )

    accuracies = [
        np.mean(y_true[vote_column == 1] == (sign > 0))
        for vote_column, sign in zip(votes.T, polarity)
    ]
    assert model.accuracies == pytest.approx(accuracies, abs=0.05)
    assert model.correlations[5, 6] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true)
        > np.mean((votes @ polarity > 0) == y_true) + 0.1
    )


def test_labeling_functions_match_words_stems_and_phrases():
    voters = Voters({**LEXICONS, "jargon": ["snarf*"]})
    texts = [
        "",
        "Shut up, IDIOT, you snarfling!",
        "Thanks! Please take out the trash, and snarf.",
    ]
    fired = [
        {name for name, vote in zip(voters.names, row) if vote}
        for row in voters.examine(pa.array(texts)).votes
    ]
    assert fired == [
        {"no_abuse"},
        {"insults", "jargon", "dismissal", "repeated_abuse", "dense_abuse"},
        {"contempt", "courteous"},
    ]


def test_duplicated_toxic_text_adds_few_benign_words_to_lexicons(spark):
    rng = Random(14)
    rows = [(make_toxic_text(rng, JARGON), 1) for _ in range(100)] + [
        (random_text(rng, 60), 0) for _ in range(900)
    ]
    examples_df = table(
        spark,
        "text string, toxic int",
        rows + [(make_toxic_text(rng, JARGON, 500), 1)] * 15,
    )
    mined_terms = sum(mine_lexicons(examples_df).values(), [])
    assert set(JARGON) <= set(mined_terms) and len(mined_terms) < 40


def test_learns_unknown_toxic_jargon_despite_invalid_labels(spark):
    rng = Random(15)
    texts = [
        random_text(rng, 60) if doc_id % 5 else make_toxic_text(rng, JARGON)
        for doc_id in range(1000)
    ]
    toxic_suffix_text = (
        f"{random_text(rng, 200_000)} {make_toxic_text(rng, JARGON, 200_000)}"
    )
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, texts[0]),
        (1, texts[1]),
        (-5, toxic_suffix_text),
    ]
    valid_labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [*valid_labels, (0, 0), (1, None), (2, 7), (None, 1), (99_999, 1)],
        "text",
    )
    corpus_df = documents(spark, rows, "score toxic features ballot")

    model = fit_toxicity(corpus_df, labels_df, max_examples=500)

    scored_rows = collect_sorted_rows(score_toxicity(corpus_df, model))
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score, _ in scored_rows
    )
    assert [doc_id for doc_id, _, predicted in scored_rows if predicted] == [
        None,
        *range(-5, 1000, 5),
    ]
    filtered_df = drop_toxic(corpus_df, model)
    assert (
        filtered_df.columns == corpus_df.columns
        and filtered_df.count() == len(rows) - 202
    )


def test_default_lexicons_detect_toxicity_without_labels(spark):
    rng = Random(16)
    toxic_terms = LEXICONS["insults"] + LEXICONS["contempt"]
    corpus_df = documents(
        spark,
        [
            (
                doc_id,
                (
                    random_text(rng, 60)
                    if doc_id % 5
                    else make_toxic_text(rng, toxic_terms)
                ),
            )
            for doc_id in range(300)
        ],
    )
    scored_df = score_toxicity(
        corpus_df, fit_toxicity(corpus_df, table(spark, LABELS_SCHEMA, []))
    )
    assert [
        doc_id for doc_id, _, predicted in collect_sorted_rows(scored_df) if predicted
    ] == list(range(0, 300, 5))


def test_held_out_f1_exceeds_threshold_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    rows = (
        toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out}.isdisjoint(
        row.doc_id for row in training_labels(spark, data_dir).collect()
    )
    true_positives = sum(row.predicted * row.toxic for row in held_out)
    assert 2 * true_positives / sum(row.predicted + row.toxic for row in held_out) > 0.9

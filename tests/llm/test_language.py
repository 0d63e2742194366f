"""Test language identification against a byte-level reference coder and check held-out accuracy."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, table
from tests.support import collect_sorted_rows
from trophylake.llm.context_trees import ContextTree, extract_context_paths
from trophylake.llm.corpus import read_table
from trophylake.llm.language import (
    fit_languages,
    identify_languages,
    language_predictions,
)

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {"aa": "ka lo mi é".split(), "bb": "sch tz ün ka".split()}


def context_byte_pairs(text: str, order: int) -> list[tuple[bytes, int]]:
    padded = b"\xff" * order + text.encode()
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def reference_code_length(training: list[str], text: str, order: int) -> float:
    next_byte_counts = defaultdict(Counter)
    for context, byte in (
        pair for sample in training for pair in context_byte_pairs(sample, order)
    ):
        for suffix_start in range(order + 1):
            next_byte_counts[context[suffix_start:]][byte] += 1

    def byte_probability(context: bytes, byte: int, excluded: set[int]) -> float:
        counts = next_byte_counts[context]
        total = sum(
            count for symbol, count in counts.items() if symbol not in excluded
        ) + len(counts)
        if byte in counts:
            return counts[byte] / total
        excluded = excluded | set(counts)
        escape_prob = len(counts) / total if counts else 1
        return escape_prob * (
            byte_probability(context[1:], byte, excluded)
            if context
            else 1 / (256 - len(excluded))
        )

    return -sum(
        math.log2(byte_probability(context, byte, set()))
        for context, byte in context_byte_pairs(text, order)
    )


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = Random(12)
    return [
        (random_text(rng, rng.randrange(30), SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(20)
    ]


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, examples, order):
    training = [text for text, lang in examples if lang == "aa"]
    model = fit_languages(
        table(spark, LABELLED_SCHEMA, [(text, "aa") for text in training]), order
    )
    texts = ["k", "kalo", training[1], "kaloschmi ünseen 😀"]

    scored = identify_languages(documents(spark, enumerate(texts)), model)

    assert [row[-1] for row in collect_sorted_rows(scored)] == pytest.approx(
        [reference_code_length(training, text, order) for text in texts]
    )
    tree = ContextTree(*model.counts["aa"], order)
    for path in extract_context_paths(pa.array(texts[-1:]), order)[0]:
        assert np.exp2(
            -tree.code_lengths(path & ~255 | np.arange(256))
        ).sum() == pytest.approx(1)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("order", "max_paths"), [(0, 5), (3, 10), (3, 200), (6, 300)])
def test_code_lengths_match_reference_when_trees_exceed_broadcast_limit(
    spark, examples, order, max_paths
):
    labelled = [*examples, ("\0\0\0\0a\1 😀😀", "aa")]
    model = fit_languages(table(spark, LABELLED_SCHEMA, labelled), order, max_paths)
    texts = ["k", "kaloschmi ünseen 😀", *(text for text, _ in labelled if text)]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[2])]

    def expected_row(doc_id: int | None, text: str) -> tuple:
        bits = {
            lang: reference_code_length(
                [sample for sample, label in labelled if label == lang], text, order
            )
            for lang in SYLLABLES
        }
        return (
            doc_id,
            min(bits, key=bits.get),
            pytest.approx(min(bits.values()), rel=1e-12),
        )

    scored = identify_languages(documents(spark, rows, "row bits rare"), model).drop(
        "score"
    )
    assert model.stored is not None
    assert collect_sorted_rows(scored) == [
        expected_row(*row)
        for row in sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    ]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_edge_cases_and_ties_with_partially_broadcast_model(spark, examples):
    relabelled = [(text, "cc") for text, lang in examples if lang == "bb"]
    training = table(
        spark,
        LABELLED_SCHEMA,
        [*examples, *relabelled, ("unlabelled", None), (None, "xx")],
        "path count",
    )
    model = fit_languages(training, max_paths=200)
    assert (
        list(model.counts) == ["aa", "bb", "cc"]
        and sum(len(paths) for paths, _ in model.counts.values()) <= 200
    )

    mostly_aa = f"{random_text(Random(0), 2000, SYLLABLES['bb'])} {random_text(Random(0), 400_000, SYLLABLES['aa'])}"
    rows = [
        (None, "kalomi"),
        (1, mostly_aa),
        *[(2, text) for text in (*EDGE_CASE_TEXTS[:4], "12 😀")],
    ]
    predicted = identify_languages(
        documents(spark, rows, "lang score lang_pred"), model
    )
    assert [row[:2] for row in collect_sorted_rows(predicted)] == [
        (None, "aa"),
        (1, "aa"),
    ] + [(2, "und")] * 5

    tied = identify_languages(
        documents(spark, [(1, "schtzün tzsch")]), fit_languages(training)
    )
    assert collect_sorted_rows(tied)[0][1:3] == ("bb", pytest.approx(0.5))


def test_predicts_undetermined_without_training_data(spark):
    model = fit_languages(table(spark, LABELLED_SCHEMA, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "text")]), model)
    ) == [(1, "und", 0.0, None)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    rows = (
        language_predictions(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97

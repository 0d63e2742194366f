"""Test the similarity join against a brute-force comparison of all pairs."""

from collections.abc import Iterable
from itertools import combinations
from random import Random

import duckdb
import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    substitute_words,
    random_text,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows
from trophylake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    link_documents,
    near_duplicate_classes,
)
from trophylake.llm.neighbourhoods import build_neighbourhoods, summarise_shingles
from trophylake.llm.signature_tree import SignatureTree
from trophylake.statements import load_statement


def compute_component_labels(
    node_count: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = np.arange(node_count)
    for edge in edges:
        low, high = sorted(labels[list(edge)])
        labels[labels == high] = low
    return labels.tolist()


def brute_force_similar_pairs(
    sets: list[set], threshold_percent: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]


def shingle_set(text: str | None, width: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def generate_near_duplicate_texts(rng: Random) -> list[str | None]:
    """Generate duplicates, near duplicates around the threshold, transitive chains and texts that only share a passage."""
    cluster_base = words(rng, 120)
    passage = words(rng, 90)
    chain = words(rng, 400)
    texts = [
        substitute_words(
            rng, cluster_base, rng.sample(range(120), rng.choice([0, 1, 1, 2, 3, 4]))
        )
        for _ in range(170)
    ]
    texts += [words(rng, rng.randrange(3, 30)) + passage for _ in range(110)]
    texts += [chain[start : start + 100] for start in range(0, 300, 9)]
    for length in [*range(1, 14), 44, 104, 504]:
        base = words(rng, length)
        texts += [
            base,
            *(base + words(rng, (length - 4) // 4 + extra) for extra in (0, 1)),
        ]
    all_texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\t",
        "É",
        "é",
        "a b " * 40,
        "A\nB " * 3,
    ]
    return rng.sample(all_texts, len(all_texts))


@pytest.mark.parametrize("seed", range(30))
def test_traversal_components_match_brute_force(seed):
    rng = Random(seed)
    bases = [rng.sample(range(3000), rng.choice([1, 5, 30, 400])) for _ in range(4)]
    sets = [
        {key for key in rng.choice(bases) if rng.random() < 0.88} | {0}
        for _ in range(rng.randint(1, 70))
    ]
    sides = np.array([rng.randrange(1 + seed % 2) for _ in sets])
    expected = [
        (i, j)
        for i, j in brute_force_similar_pairs(sets, 80)
        if sides[i] != sides[j] or len(set(sides)) == 1
    ]

    edges = list(
        SignatureTree(
            [np.array(sorted(shingles)) for shingles in sets],
            np.arange(len(sets)),
            sides,
        ).links(80)
    )

    assert {tuple(sorted(edge)) for edge in edges} <= set(expected)
    assert compute_component_labels(len(sets), edges) == compute_component_labels(
        len(sets), expected
    )


def test_traversal_prunes_dissimilar_and_already_connected_sets():
    rng = np.random.default_rng(0)
    common = rng.integers(1 << 60, size=95)
    near_duplicates = [
        np.sort(np.append(common, rng.integers(1 << 60, size=5))) for _ in range(500)
    ]
    dissimilar_sets = [np.sort(rng.integers(1 << 60, size=100)) for _ in range(500)]
    tree = SignatureTree(
        near_duplicates + dissimilar_sets, np.arange(1000), np.zeros(1000)
    )
    assert len(list(tree.links(80))) == tree.compared == 499


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(tile_shingles=6000),
        SimilarityConfig(55, 3, 9000),
    ],
)
def test_clusters_match_brute_force_regardless_of_tile_size(spark, similarity):
    texts = generate_near_duplicate_texts(Random(similarity.tile_shingles))
    sets = [shingle_set(text, similarity.width) for text in texts]
    expected = zip(
        range(len(sets)),
        map(len, sets),
        compute_component_labels(
            len(sets), brute_force_similar_pairs(sets, similarity.percent)
        ),
    )
    corpus = documents(spark, enumerate(texts), "size key leader tile component_id")
    assert collect_sorted_rows(link_documents(corpus, similarity)) == list(expected)


def test_shared_passage_alone_produces_no_candidates(spark):
    rng = Random(10)
    frequent = random_text(rng, 150)
    rare = random_text(rng, 20)
    texts = [
        f"{frequent if index < 200 else rare} {random_text(rng, 300)}"
        for index in range(220)
    ]
    corpus = documents(spark, enumerate(texts))
    assert build_neighbourhoods(
        corpus, summarise_shingles(corpus, 5)[1], 5, 80
    ).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_keeps_one_row_per_cluster_with_duplicate_rows_and_long_texts(spark):
    rng = Random(11)
    long_text = words(rng, 300_000)
    rows = [
        (1, " ".join(long_text)),
        (2, " ".join(substitute_words(rng, long_text, range(0, 300_000, 100)))),
    ]
    rows += [(3, "a b c")] * 40 + [
        (3, "second version"),
        (4, "Second  Version"),
        (5, None),
        (6, None),
        (None, "a b c"),
    ]
    corpus = documents(spark, rows, "key row count")
    deduplicated = drop_near_duplicates(corpus)
    assert deduplicated.columns == corpus.columns
    expected = [(None, "a b c"), rows[0], (3, "second version"), (5, None), (6, None)]
    assert collect_sorted_rows(deduplicated.select("doc_id", "text")) == expected


def test_clusters_match_reference_sql_on_sample_data(spark, sample_data):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(sample_data / "sf0.01" / "documents.parquet")
        ).to_view("documents")
        expected = connection.sql(
            load_statement("near_duplicate_classes")
        ).to_arrow_table()
    assert_same_rows(
        near_duplicate_classes(spark, str(sample_data / "sf0.01")), expected
    )

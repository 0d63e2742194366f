"""Test pivot-based top-k search against brute-force scoring of all pairs."""

import math
from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import table
from tests.support import assert_same_rows, collect_sorted_rows
from trophylake.llm.search import (
    VectorBlock,
    nearest_embeddings,
    build_pivot_index,
    quantize,
    search_block,
    top_k,
)
from trophylake.statements import load_statement

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    def rank_candidates(query_id: int) -> list[tuple]:
        dot_products = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        scores = {
            vec_id: max(-(2**63), min(product, 2**63 - 1))
            for vec_id, product in dot_products.items()
            if vec_id != query_id
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        return [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked, start=1)
        ]

    return [row for query_id in sorted(query_ids) for row in rank_candidates(query_id)]


def run_block_search(
    vectors: np.ndarray, query_count: int, k: int
) -> tuple[list[tuple], int]:
    points = vectors.astype(float)
    pivot_distances = np.linalg.norm(points[:, None] - points[-16:], axis=2).astype(
        np.float32
    )
    block = VectorBlock(np.arange(len(vectors)), vectors, pivot_distances)
    *match_columns, scored_count = search_block(
        VectorBlock(*(column[:query_count] for column in block)), block, k
    )
    return list(zip(*(column.tolist() for column in match_columns))), scored_count


@pytest.mark.parametrize("largest", [1, 40, 10**6, 10**9, 2**62])
def test_block_search_matches_brute_force_with_ties_at_any_magnitude(largest):
    vectors = np.random.default_rng(0).integers(
        -largest, largest, (1500, 3), endpoint=True
    )
    expected = brute_force_top_k(dict(enumerate(vectors.tolist())), list(range(40)), 7)
    assert run_block_search(vectors, 40, 7)[0] == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_block_search_prunes_most_clustered_candidates():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 32))
    vectors = (
        100 * centroids[rng.integers(30, size=6000)] + rng.normal(0, 5, (6000, 32))
    ).astype(int)
    matches, scored_count = run_block_search(vectors, 10, 20)
    expected = brute_force_top_k(dict(enumerate(vectors.tolist())), list(range(10)), 20)
    assert matches == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]
    assert scored_count < 0.35 * 10 * 6000


def test_multi_block_top_k_matches_brute_force_with_duplicate_and_invalid_vectors(
    spark,
):
    rng = Random(13)
    valid_vectors = [
        [rng.uniform(-1, 1) for _ in range(rng.choice([2, 4, 4, 5]))]
        for _ in range(120)
    ]
    valid_vectors += [[0.5, -0.25, 0.0, 1.0]] * 60 + [[], [0.0], [-1e-9]]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 1.0], [-math.inf]]
    rows = [
        *enumerate(valid_vectors + invalid_vectors, start=-20),
        (0, valid_vectors[20]),
        (None, [9.0]),
    ]
    vectors = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in enumerate(valid_vectors, start=-20)
    }
    indexed = build_pivot_index(
        quantize(table(spark, EMBEDDINGS_SCHEMA, rows, "vector score rank"))
    )

    matches = top_k(
        indexed,
        col("vec_id") % 2 == 0,
        k=5,
        queries_per_block=40,
        candidates_per_block=50,
    )

    assert collect_sorted_rows(matches) == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 2 == 0], 5
    )


def test_blocks_are_shuffled_once_with_passthrough_partitioning(spark, capsys):
    indexed = build_pivot_index(
        quantize(
            table(
                spark,
                EMBEDDINGS_SCHEMA,
                [(vec_id, [vec_id / 50]) for vec_id in range(50)],
            )
        )
    )
    top_k(indexed, col("vec_id") < 5, candidates_per_block=10).explain()
    exchanges = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert (
        len(exchanges) == 2
        and "query_id" in exchanges[0]
        and "passthrough" in exchanges[1]
    )


@pytest.mark.parametrize(
    ("count", "expected"), [(0, []), (1, []), (2, [(0, 1, 1, -4096)])]
)
def test_top_k_handles_fewer_than_k_candidates(spark, count, expected):
    rows = [(0, [1.0]), (1, [-1.0])][:count]
    assert (
        collect_sorted_rows(
            top_k(
                build_pivot_index(quantize(table(spark, EMBEDDINGS_SCHEMA, rows))),
                col("vec_id") == 0,
            )
        )
        == expected
    )


def test_nearest_embeddings_match_reference_sql_on_sample_data(spark, sample_data):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(sample_data / "sf0.1" / "embeddings.parquet")
        ).to_view("embeddings")
        expected = connection.sql(load_statement("nearest_embeddings")).to_arrow_table()
    assert_same_rows(nearest_embeddings(spark, str(sample_data / "sf0.1")), expected)

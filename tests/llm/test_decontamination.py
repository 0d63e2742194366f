"""Test spaced-seed overlap detection against a brute-force comparison of all windows."""

import re
from itertools import combinations
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    substitute_words,
    random_text,
    table,
    words,
)
from tests.support import collect_sorted_rows, session_settings
from trophylake.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_overlaps(
    rows: list[tuple], items: list[tuple], rule: OverlapRule
) -> set[tuple]:
    matches = {}
    for doc_id, text in rows:
        doc_words = re.findall(r"[^\W_]+", (text or "").lower())
        for item_id, item in items:
            item = (item or "").split()
            window = min(len(item), rule.window)
            for start in range(
                len(doc_words) - window + 1 if window >= rule.min_words else 0
            ):
                for item_start in range(len(item) - window + 1):
                    mismatches = sum(
                        map(
                            str.__ne__,
                            doc_words[start : start + window],
                            item[item_start:],
                        )
                    )
                    if mismatches <= (
                        rule.substitutions if window == rule.window else 0
                    ):
                        matches.setdefault((doc_id, item_id), []).append(
                            (start, start + window, mismatches)
                        )
    spans = {pair: list(zip(*windows)) for pair, windows in matches.items()}
    return {
        (*pair, min(starts), max(ends), min(counts))
        for pair, (starts, ends, counts) in spans.items()
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "rule", [OverlapRule(), OverlapRule(9, 1, ("####", "##-##"), 5)]
)
def test_overlaps_match_brute_force(spark, rule):
    rng = Random(2)
    items = [words(rng, count) for count in (13, 30, 12, 8, 7)]
    substitution_positions = [
        positions for count in (1, 2, 3) for positions in combinations(range(13), count)
    ]
    passages = [
        *items,
        *(
            substitute_words(rng, items[0], positions)
            for positions in substitution_positions
        ),
        *(substitute_words(rng, items[1], rng.sample(range(30), 6)) for _ in range(30)),
        *(items[1][4 : 4 + count] for count in range(6, 15)),
        substitute_words(rng, items[2], [5]),
    ]
    padded = [
        words(rng, rng.randrange(4)) + passage + words(rng, rng.randrange(4))
        for passage in passages
    ]
    texts = [
        *map(" ".join, padded),
        *EDGE_CASE_TEXTS,
        " ".join(items[0][:7]),
        " ".join(items[0][7:]),
    ]
    uppercase_text = ",\n".join(items[1]).upper()
    rows = [
        *enumerate(texts),
        (None, uppercase_text),
        (-1, uppercase_text),
        (-1, uppercase_text),
    ]
    benchmark = [
        *enumerate(map(" ".join, items)),
        (7, None),
        (8, ""),
        (0, " ".join(items[0])),
    ]

    overlaps = find_overlaps(
        documents(spark, rows, "seed item_id"),
        table(spark, BENCHMARK_SCHEMA, benchmark, "doc_id"),
        rule,
    )

    assert sorted(collect_sorted_rows(overlaps), key=str) == sorted(
        brute_force_overlaps(rows, benchmark, rule), key=str
    )


def test_overlap_at_end_of_long_text_is_attributed_to_lowest_item_id(spark):
    rng = Random(3)
    passage = random_text(rng, 15)
    corpus = documents(spark, [(1, f"{random_text(rng, 400_000)} {passage}")])
    benchmark = table(
        spark, BENCHMARK_SCHEMA, [(5, passage), (4, passage), (None, passage)]
    )
    assert collect_sorted_rows(find_overlaps(corpus, benchmark)) == [
        (1, 4, 400_000, 400_015, 0)
    ]


def test_window_comparison_compiles_without_codegen_fallback(spark):
    passage = random_text(Random(3), 14)
    with session_settings(spark, {"spark.sql.codegen.fallback": "false"}):
        overlaps = find_overlaps(
            documents(spark, [(1, passage)]),
            table(spark, BENCHMARK_SCHEMA, [(2, passage)]),
        )
        assert collect_sorted_rows(overlaps) == [(1, 2, 0, 14, 0)]


def test_only_contaminated_rows_are_dropped(spark):
    passage = random_text(Random(4), 20)
    corpus = documents(
        spark,
        [(1, passage), (1, "clean"), (None, passage), (None, None), (2, "")],
        "key row",
    )
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, passage)])
    decontaminated = drop_contaminated(corpus, benchmark)
    assert decontaminated.columns == corpus.columns
    assert collect_sorted_rows(decontaminated.select("doc_id", "text")) == [
        (None, None),
        (1, "clean"),
        (2, ""),
    ]
    assert drop_contaminated(corpus, benchmark.limit(0)).count() == 5
    assert find_overlaps(corpus.limit(0), benchmark).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("###-####",))


def test_rejects_windows_exceeding_max_comparison_span():
    with pytest.raises(ValueError, match="span"):
        OverlapRule(window=50)
    assert OverlapRule(50, 0, ("#" * 40,)).lead == 10

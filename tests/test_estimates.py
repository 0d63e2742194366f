"""Tests for sketch estimates and sampling against exact counts over the same rows."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from statistics import median

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    make_achievement_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from trophylake.plans.exports import (
    SAMPLED_ACHIEVEMENTS,
    draw_games,
    sample_games_by_popularity,
)
from trophylake.plans.silver import silver_preview
from trophylake.reports.sketches import (
    approx_completion_quantiles,
    approx_frequent_names,
    approx_weekly_coverage,
)
from trophylake.sources.inputs import read_input
from trophylake.statements import load_statement
from trophylake.tables import BRONZE_ACHIEVEMENTS


@pytest.fixture(scope="module")
def bronze() -> list[tuple]:
    """Build bronze rows whose cardinality far exceeds any sketch's capacity, mixed with edge-case rows."""
    rng = Random(0)
    rows = generate_edge_case_tables(seed=3)[BRONZE_ACHIEVEMENTS]
    for appid in range(1_000, 7_000):
        names = [f"ACH_{int(rng.paretovariate(0.4))}" for _ in range(6)] + [
            f"{appid}_{index}" for index in range(10)
        ]
        percentages = {name: rng.betavariate(0.6, 1.5) * 100 for name in names}
        for _ in range(rng.choice([1, 1, 2])):
            rows += make_achievement_rows(
                appid,
                percentages,
                at(rng.randrange(28)),
                rng.choice([3, 3, 3, 50, 20_000]),
            )
    return rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, bronze) -> str:
    return write_tables(tmp_path_factory.mktemp("many"), {BRONZE_ACHIEVEMENTS: bronze})


def test_weekly_coverage_is_within_five_percent(spark, data_dir, bronze):
    def count_distinct(pairs: set) -> list[int]:
        return [
            len({appid for appid, _ in pairs}),
            sum(name is not None for _, name in pairs),
        ]

    pairs_by_week = defaultdict(set)
    for appid, _, name, _, _, pulled_at in bronze:
        if appid is not None:
            pairs_by_week[pulled_at.date() - timedelta(days=pulled_at.weekday())].add(
                (appid, name)
            )

    estimates = collect_sorted_rows(approx_weekly_coverage(spark, data_dir))
    cumulative_pairs = set()
    assert [week for week, *_ in estimates] == sorted(pairs_by_week)
    for week, *estimated in estimates:
        cumulative_pairs |= pairs_by_week[week]
        assert estimated == pytest.approx(
            count_distinct(pairs_by_week[week]) + count_distinct(cumulative_pairs),
            rel=0.05,
            abs=2,
        )


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    silver_percentages = run_sql(load_statement("silver"), data_dir)[
        "percentage"
    ].to_pylist()
    values = sorted(
        value for value in silver_percentages if value is not None and 0 <= value <= 100
    )
    percentiles = dict(
        collect_sorted_rows(approx_completion_quantiles(spark, data_dir))
    )
    assert list(percentiles) == list(range(1, 100))
    for percentile, value in percentiles.items():
        lower_rank = bisect_left(values, value)
        upper_rank = bisect_right(values, value)
        assert lower_rank < upper_rank
        assert (
            lower_rank / len(values) - 0.005
            <= percentile / 100
            <= upper_rank / len(values) + 0.005
        )


def test_frequent_names_include_all_heavy_hitters_and_exclude_rare_names(
    spark, data_dir, bronze
):
    counts = Counter(row[2] for row in bronze if row[2] is not None)
    error_bound = counts.total() * 0.0005
    estimates = dict(collect_sorted_rows(approx_frequent_names(spark, data_dir)))
    assert (
        {name for name, count in counts.items() if count >= 2 * error_bound}
        <= estimates.keys()
        != set()
    )
    assert all(
        counts[name] >= error_bound >= abs(estimate - counts[name])
        for name, estimate in estimates.items()
    )


def test_stratified_sample_takes_ten_percent_per_band_without_id_bias(
    spark, data_dir, warehouse
):
    games_by_band = defaultdict(dict)
    for appid, band, silver_rows, *_ in collect_sorted_rows(
        run_sql(load_statement("silver_game_bands"), data_dir)
    ):
        games_by_band[band][appid] = silver_rows
    sample = collect_sorted_rows(sample_games_by_popularity(spark, data_dir, warehouse))

    for band, games in games_by_band.items():
        sampled_ids = [appid for appid, band_low, _, _ in sample if band_low == band]
        assert len(sampled_ids) == math.ceil(len(games) / 10)
        assert {
            (appid, band, games[appid], len(games) / len(sampled_ids))
            for appid in sampled_ids
        } <= set(sample)
        assert (
            len(sampled_ids) < 200
            or 0.35 < bisect_left(sampled_ids, median(games)) / len(sampled_ids) < 0.65
        )
    ids_sql = ", ".join(str(appid) for appid, *_ in sample)
    expected = run_sql(
        f"SELECT * FROM ({load_statement('build_silver_achievements')}) WHERE appid IN ({ids_sql})",
        data_dir,
    )
    assert_same_rows(warehouse.read(SAMPLED_ACHIEVEMENTS), expected)


def test_sample_depends_on_seed_but_not_row_order(spark, data_dir):
    df = read_input(spark, data_dir, BRONZE_ACHIEVEMENTS)
    sample = collect_sorted_rows(draw_games(df, seed=1))
    assert (
        collect_sorted_rows(draw_games(df.repartition(5, "percentage"), seed=1))
        == sample
        != collect_sorted_rows(draw_games(df, seed=2))
    )


@pytest.mark.parametrize(
    "job",
    [
        approx_weekly_coverage,
        approx_completion_quantiles,
        approx_frequent_names,
        sample_games_by_popularity,
        silver_preview,
    ],
)
def test_empty_input_produces_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []

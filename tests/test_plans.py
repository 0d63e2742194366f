"""Tests for the physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from tests.support import max_partition_fraction, get_query_plan
from trophylake.cli import jobs
from trophylake.plans.achievements import achievement_rows
from trophylake.plans.gold import summarize_games, hardest_top100
from trophylake.plans.silver import aggregate_silver_games, silver_rows
from trophylake.reports.difficulty import hardest_per_game
from trophylake.reports.related import group_names_by_game_set
from trophylake.settings import DEFAULT_RULE
from trophylake.sources.inputs import read_input
from trophylake.tables import (
    ACHIEVEMENT_RESPONSES,
    BRONZE_ACHIEVEMENTS,
    BRONZE_PLAYER_COUNTS,
)


@pytest.fixture
def achievements(spark, awkward_dir):
    return read_input(spark, awkward_dir, BRONZE_ACHIEVEMENTS)


def test_silver_rule_uses_predicate_pushdown_and_column_pruning(achievements):
    rows_plan = get_query_plan(silver_rows(achievements))
    games_plan = get_query_plan(aggregate_silver_games(achievements, DEFAULT_RULE))
    assert all(
        re.search(r"PushedFilters: .*GreaterThan\(player_count,1\)", plan)
        for plan in (rows_plan, games_plan)
    )
    assert "ReadSchema: struct<appid:bigint,player_count:bigint>" in games_plan


@pytest.mark.parametrize(
    "name", ["game_completion_quartiles", "completion_drift", "game_name_history"]
)
def test_rows_are_aggregated_before_window_shuffle(spark, awkward_dir, name):
    plan_tree = get_query_plan(jobs()[name](spark, awkward_dir)).partition("\n\n")[0]
    assert "Aggregate" in plan_tree.rpartition("Exchange")[2]


def test_summary_uses_partial_aggregation_before_shuffle(achievements):
    plan = get_query_plan(summarize_games(achievements))
    assert "partial_avg" in plan and "SinglePartition" not in plan


def test_top_n_limit_is_applied_per_partition_before_shuffle(
    spark, awkward_dir, achievements
):
    assert "TakeOrderedAndProject" in get_query_plan(hardest_top100(spark, awkward_dir))
    for top_n_df in (
        hardest_per_game(spark, awkward_dir),
        group_names_by_game_set(achievements),
    ):
        assert re.search(r"row_number\(\), \d+, Partial", get_query_plan(top_n_df))


def test_responses_are_parsed_without_python_udfs(spark, awkward_dir):
    inputs = [
        read_input(spark, awkward_dir, table)
        for table in (BRONZE_PLAYER_COUNTS, ACHIEVEMENT_RESPONSES)
    ]
    assert not re.search(
        "Python|Arrow|Pandas", get_query_plan(achievement_rows(*inputs))
    )


@pytest.mark.parametrize(
    "name",
    [
        "achievement_lookup_budget",
        "build_gold_hardest_achievements",
        "call_quota_usage",
        "easiest_full_completion",
        "hardest_games",
        "lookup_day_schedule",
        "similar_achievement_lists",
    ],
)
def test_plan_avoids_single_partition_and_cartesian_product(spark, awkward_dir, name):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop",
        get_query_plan(jobs()[name](spark, awkward_dir)),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["build_gold_hardest_achievements", "hardest_games", "lookup_day_schedule"]
)
def test_global_sort_is_distributed_across_partitions(spark, sample_data, name):
    assert (
        max_partition_fraction(jobs()[name](spark, str(sample_data / "sf0.01"))) < 0.25
    )

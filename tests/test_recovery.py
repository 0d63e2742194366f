"""Tests for scan counts and edge-case handling in layer updates. All data is synthetic."""

import math
from dataclasses import dataclass, field

import pytest
from pyspark.sql.functions import raise_error, udf

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    at,
    counting_reads,
    make_df,
    get_metrics,
    make_achievement_rows,
    collect_sorted_rows,
    run_sql,
    session_settings,
    write_tables,
)
from trophylake import SilverRule, Warehouse
from trophylake.plans.backfill import WEEKLY_SUMMARY, build_weekly_summaries
from trophylake.plans.recovery import update_layers
from trophylake.statements import load_statement
from trophylake.tables import BRONZE_ACHIEVEMENTS, SILVER_ACHIEVEMENTS, Table

EDGE_CASE_ROWS = [
    *make_achievement_rows(10, {"A": 1, "": None, None: 5}) * 4,
    *[(10, None, "A", math.nan, 5, at(7))] * 2,
    # Each is the only pull in its week. Those weeks appear in the history even though no row meets the player threshold.
    *make_achievement_rows(10, {"unplayed": 99}, at(14), players=1),
    *make_achievement_rows(10, {"uncounted": 99}, at(21), players=None),
    *make_achievement_rows(None, {"A": 2}, at(28)) * 12,
    # A game with many titles that only reaches the minimum row count in its second week.
    *[
        (20, f"Title {number}", "A", number, 5, at(35 if number < 9 else 42))
        for number in range(30)
    ],
    *make_achievement_rows(30, {name: 1 for name in "ABCDEFGHI"}),
]


@dataclass(frozen=True)
class FailFirstWriteWarehouse(Warehouse):
    pending: set[Table] = field(
        default_factory=lambda: {
            BRONZE_ACHIEVEMENTS,
            SILVER_ACHIEVEMENTS,
            WEEKLY_SUMMARY,
        }
    )

    def _writer(self, table, df, columns):
        if table in self.pending:
            self.pending.remove(table)
            self.spark.range(1).select(raise_error("lost")).collect()
        return super()._writer(table, df, columns)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_CONF], ids=["small", "as_if_large"]
)
def test_retried_update_matches_full_build_and_scans_bronze_twice_per_table(
    spark, warehouse, tmp_path, settings
):
    failing_warehouse = FailFirstWriteWarehouse(
        spark, warehouse.root, warehouse.schema_prefix
    )
    with session_settings(spark, settings), counting_reads(
        spark, BRONZE_ACHIEVEMENTS
    ) as rows_read:
        update_layers(
            failing_warehouse,
            "odd",
            make_df(spark, BRONZE_ACHIEVEMENTS, EDGE_CASE_ROWS),
        )

    data_dir = write_tables(tmp_path / "data", {BRONZE_ACHIEVEMENTS: EDGE_CASE_ROWS})
    history_df = warehouse.read(WEEKLY_SUMMARY).select(
        "week_start", *WEEKLY_SUMMARY.names
    )
    assert_same_rows(
        history_df, run_sql(load_statement("backfill_weekly_summary"), data_dir)
    )
    assert_same_rows(
        warehouse.read(SILVER_ACHIEVEMENTS),
        run_sql(load_statement("build_silver_achievements"), data_dir),
    )
    assert list(get_metrics(warehouse, "failed_writes").values()) == [1, 1, 1]
    assert rows_read.value == 4 * len(EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    ("needed", "days"), [(0, [0, 7]), (2, [0, 7]), (3, [7]), (4, [7]), (5, [])]
)
def test_game_appears_once_per_week_after_reaching_threshold(spark, needed, days):
    bronze_df = make_df(
        spark,
        BRONZE_ACHIEVEMENTS,
        make_achievement_rows(10, {"A": 1, "B": 2})
        + make_achievement_rows(10, {"A": 1, "B": 2}, at(7)),
    )
    history_df = build_weekly_summaries(bronze_df, SilverRule(1, needed))
    assert collect_sorted_rows(history_df.select("week_start")) == [
        (at(day).date(),) for day in days
    ]


def test_load_input_is_evaluated_once(spark, warehouse):
    rows_evaluated = spark.sparkContext.accumulator(0)
    count_row = udf(
        lambda: rows_evaluated.add(1) or True, "boolean"
    ).asNondeterministic()
    update_layers(
        warehouse,
        "odd",
        make_df(spark, BRONZE_ACHIEVEMENTS, EDGE_CASE_ROWS).filter(count_row()),
    )
    assert rows_evaluated.value == len(EDGE_CASE_ROWS)


def test_empty_load_rewrites_no_partitions_and_rerun_rewrites_only_its_own(
    spark, warehouse
):
    def load_and_get_changed_partitions(load_name: str, rows: list[tuple]) -> set[str]:
        files_before = set(warehouse.read(WEEKLY_SUMMARY).inputFiles())
        update_layers(
            warehouse,
            load_name,
            make_df(spark, BRONZE_ACHIEVEMENTS, rows),
            SilverRule(1, 1),
        )
        return {
            file.split("/")[-2]
            for file in files_before ^ set(warehouse.read(WEEKLY_SUMMARY).inputFiles())
        }

    warehouse.create(WEEKLY_SUMMARY)
    assert load_and_get_changed_partitions(
        "first", make_achievement_rows(10, {"A": 1})
    ) == {"week_start=2025-01-06"}
    assert load_and_get_changed_partitions("second", []) == set()
    assert load_and_get_changed_partitions(
        "second", make_achievement_rows(10, {"A": 3}, at(8))
    ) == {"week_start=2025-01-13"}
    assert load_and_get_changed_partitions("second", []) == set()
    assert collect_sorted_rows(
        warehouse.read(WEEKLY_SUMMARY).select("avg_completion_percent")
    ) == [(1,), (2,)]

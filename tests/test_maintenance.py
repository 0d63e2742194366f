"""Jobs that modify stored tables must be idempotent and safe to interrupt and replay."""

import math
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    call,
    counting_reads,
    make_df,
    make_achievement_body,
    get_metrics,
    make_achievement_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from trophylake import SilverRule, Warehouse
from trophylake.plans.backfill import backfill_weekly_summary
from trophylake.plans.cleaning import validate_and_quarantine
from trophylake.plans.compaction import (
    RowCountMismatch,
    compact_by_week,
    describe_weekly_layout,
)
from trophylake.plans.incremental import (
    SILVER_BY_LOAD,
    apply_load,
    refresh_gold_incrementally,
)
from trophylake.plans.merges import (
    merge_achievement_lists,
    upsert_catalog,
    upsert_player_counts,
)
from trophylake.plans.restartable import LoadStopped, load_achievements_in_batches
from trophylake.plans.silver import build_silver_achievements
from trophylake.sources.inputs import read_input
from trophylake.statements import load_statement
from trophylake.tables import (
    ACHIEVEMENT_RESPONSES,
    BRONZE_ACHIEVEMENTS,
    BRONZE_PLAYER_COUNTS,
    GOLD_COMPLETION_FRIENDLY,
    GOLD_HARDEST,
    GOLD_SUMMARY,
    SILVER_ACHIEVEMENTS,
)


@pytest.fixture
def achievements(spark, awkward_dir):
    return read_input(spark, awkward_dir, BRONZE_ACHIEVEMENTS)


@pytest.mark.parametrize(
    "merge", [upsert_catalog, upsert_player_counts, merge_achievement_lists]
)
def test_merge_is_idempotent(spark, tmp_path, warehouse, merge):
    tables = generate_edge_case_tables(seed=1)
    tables[BRONZE_ACHIEVEMENTS] += make_achievement_rows(
        999, {"kept": 1, "updated": 2, "deleted": 3}
    )
    tables[ACHIEVEMENT_RESPONSES] += [
        call(
            999,
            999,
            at(1),
            make_achievement_body({"kept": 1, "updated": 5, "inserted": 4}),
        )
    ]
    data_dir = write_tables(tmp_path, tables)

    first_df = merge(spark, data_dir, warehouse)
    files = set(Path(warehouse.folder("silver")).rglob("*"))
    second_df = merge(spark, data_dir, warehouse)

    assert set(Path(warehouse.folder("silver")).rglob("*")) == files
    assert ("updated",) in collect_sorted_rows(first_df.select("merge_action"))
    assert set(collect_sorted_rows(second_df.select("merge_action"))) == {("kept",)}
    audit_columns = ("merge_action", "old_percentage")
    assert_same_rows(
        second_df.drop(*audit_columns),
        first_df.filter("merge_action != 'deleted'").drop(*audit_columns),
    )


def test_restart_reprocesses_only_uncommitted_batches(spark, awkward_dir, warehouse):
    inputs = [
        read_input(spark, awkward_dir, table)
        for table in (BRONZE_PLAYER_COUNTS, ACHIEVEMENT_RESPONSES)
    ]

    def fail_on_second_batch(batch_no: int) -> None:
        if batch_no == 2:
            raise LoadStopped

    with pytest.raises(LoadStopped):
        load_achievements_in_batches(
            warehouse, *inputs, "march", 3, fail_on_second_batch
        )
    with pytest.raises(ValueError, match="begun with batches=3"):
        load_achievements_in_batches(warehouse, *inputs, "march", 4)
    assert load_achievements_in_batches(warehouse, *inputs, "march", 3) == [2, 3]
    assert load_achievements_in_batches(warehouse, *inputs, "march", 3) == []
    stored_df = warehouse.read(BRONZE_ACHIEVEMENTS).select(*SILVER_ACHIEVEMENTS.names)
    assert_same_rows(
        stored_df, run_sql(load_statement("ingest_achievements"), awkward_dir)
    )


@pytest.mark.parametrize("fold_every", [3, 20])
def test_newly_eligible_game_is_backfilled_and_replay_is_idempotent(
    spark, warehouse, monkeypatch, fold_every
):
    monkeypatch.setattr("trophylake.sources.journal.FOLD_EVERY", fold_every)
    loads = {
        1: make_achievement_rows(10, {"A": 10, "B": 20, "C": 30})
        + make_achievement_rows(20, {"A": 10}),
        2: make_achievement_rows(20, {"B": 20})
        + make_achievement_rows(30, {"A": 1, "B": 2, "C": 3}, players=1),
        3: make_achievement_rows(20, {"B": 60}),
    }

    def run_load(load_no: int) -> list[tuple]:
        summary_df = apply_load(
            warehouse,
            load_no,
            make_df(spark, BRONZE_ACHIEVEMENTS, loads[load_no]),
            SilverRule(1, 3),
        )
        return collect_sorted_rows(
            summary_df.select(
                "appid", "total_achievements", "avg_completion_percent", "last_load"
            )
        )

    assert run_load(1) == run_load(2) == [(10, 3, 20.0, 1)]
    assert run_load(3) == run_load(1) == [(10, 3, 20.0, 1), (20, 2, 30.0, 3)]
    assert warehouse.read(BRONZE_ACHIEVEMENTS).count() == 9
    assert warehouse.read(SILVER_BY_LOAD).count() == 6


def test_incremental_refresh_from_warehouse_bronze_matches_rebuild_without_appending(
    spark, awkward_dir, warehouse, achievements
):
    warehouse.append_partition(
        BRONZE_ACHIEVEMENTS, "first", achievements.filter("percentage > 20")
    )
    build_silver_achievements(spark, warehouse.root, warehouse)
    refresh_gold_incrementally(spark, warehouse.root, warehouse, load_starts=[at(20)])
    warehouse.append_partition(
        BRONZE_ACHIEVEMENTS,
        "late",
        achievements.filter("(percentage > 20) IS NOT TRUE"),
    )
    refresh_gold_incrementally(spark, warehouse.root, warehouse, load_starts=[at(20)])

    assert_same_rows(warehouse.read(BRONZE_ACHIEVEMENTS).drop("segment"), achievements)
    rebuild_jobs = {
        SILVER_ACHIEVEMENTS: "build_silver_achievements",
        GOLD_SUMMARY: "build_gold_game_summary",
        GOLD_HARDEST: "build_gold_hardest_achievements",
        GOLD_COMPLETION_FRIENDLY: "build_gold_completion_friendly",
    }
    for table, job in rebuild_jobs.items():
        for stored_df in (
            warehouse.read(table),
            spark.table(warehouse.catalog_name(table)).select(*table.names),
        ):
            assert_same_rows(stored_df, run_sql(load_statement(job), awkward_dir))


def test_load_after_full_rebuild_includes_all_bronze_rows(spark, warehouse):
    rule = SilverRule(1, 3)
    first_df, other_job_df, second_df = (
        make_df(spark, BRONZE_ACHIEVEMENTS, make_achievement_rows(10, {name: 10}))
        for name in "ABC"
    )
    apply_load(warehouse, 1, first_df, rule)
    warehouse.append_partition(BRONZE_ACHIEVEMENTS, "another-job", other_job_df)
    build_silver_achievements(spark, warehouse.root, warehouse, rule)
    assert (
        spark.table(warehouse.catalog_name(SILVER_ACHIEVEMENTS)).columns
        == SILVER_ACHIEVEMENTS.names
    )
    assert collect_sorted_rows(
        apply_load(warehouse, 2, second_df, rule).select(
            "total_achievements", "last_load"
        )
    ) == [(3, 2)]


def test_backfill_writes_no_history_for_week_without_pulls(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {
            BRONZE_ACHIEVEMENTS: make_achievement_rows(10, {"A": 1}, at(0))
            + make_achievement_rows(10, {"B": 3}, at(14))
        },
    )
    for week in (at(0).date(), at(7).date()):
        history_df = backfill_weekly_summary(
            spark, data_dir, warehouse, SilverRule(1, 1), week
        )
    assert collect_sorted_rows(history_df) == [
        (at(0).date(), 10, "Game 10", 1, 1.0, 1.0, 1.0)
    ]


def test_backfill_rerun_overwrites_only_target_week_partition(
    spark, awkward_dir, warehouse
):
    week = at(7).date()
    history_df = backfill_weekly_summary(spark, awkward_dir, warehouse)
    expected = history_df.toArrow()
    files = set(history_df.inputFiles())
    rerun_df = backfill_weekly_summary(spark, awkward_dir, warehouse, week=week)
    assert_same_rows(rerun_df, expected)
    assert (
        files - set(rerun_df.inputFiles())
        == {file for file in files if f"week_start={week}" in file}
        != set()
    )
    with pytest.raises(ValueError, match="Monday"):
        backfill_weekly_summary(
            spark, awkward_dir, warehouse, week=week + timedelta(days=1)
        )


def test_union_of_valid_and_quarantined_rows_equals_input(
    spark, awkward_dir, warehouse, achievements
):
    result = validate_and_quarantine(
        warehouse, achievements, read_input(spark, awkward_dir, BRONZE_PLAYER_COUNTS)
    )
    assert_same_rows(
        result.valid.union(result.quarantined.drop("reasons")), achievements
    )
    violation_counts = Counter(
        rule
        for *_, reasons in collect_sorted_rows(result.quarantined)
        for rule in reasons.split(",")
    )
    assert +Counter(get_metrics(warehouse, "rows_per_broken_rule")) == violation_counts


def test_compaction_preserves_rows_and_sizes_files_per_week(warehouse, achievements):
    replace(warehouse, rows_per_file=20).append_partition(
        BRONZE_ACHIEVEMENTS, "flushes", achievements
    )
    layout = compact_by_week(warehouse, rows_per_file=200).collect()

    assert_same_rows(warehouse.read(BRONZE_ACHIEVEMENTS).drop("segment"), achievements)
    assert all(1 <= week.file_count <= -(-week.row_count // 200) for week in layout)
    assert max(week.file_count for week in layout) > 1
    assert sum(week.distinct_rows for week in layout) == achievements.distinct().count()
    segment_counts_df = (
        warehouse.spark.table(warehouse.catalog_name(BRONZE_ACHIEVEMENTS))
        .groupBy("segment")
        .count()
    )
    assert dict(collect_sorted_rows(segment_counts_df)) == {
        f"week-{week.week_start}": week.row_count for week in layout
    }


def test_compaction_scans_old_files_twice_and_new_files_once(
    spark, warehouse, achievements
):
    replace(warehouse, rows_per_file=100).append_partition(
        BRONZE_ACHIEVEMENTS, "flushes", achievements
    )
    with counting_reads(spark, BRONZE_ACHIEVEMENTS) as rows_read:
        compact_by_week(warehouse).collect()
    assert rows_read.value == 3 * achievements.count()


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_compaction_stats_match_table_scan_with_nulls_and_duplicates(
    spark, warehouse, file_format
):
    duplicate_rows = make_achievement_rows(
        10, {"A": math.nan, "": 0.0, None: None}
    ) * 2 + make_achievement_rows(10, {"": -0.0})
    unique_rows = [(appid, None, "A", 1.0, None, at(7)) for appid in range(29)]
    df = make_df(
        spark,
        BRONZE_ACHIEVEMENTS,
        duplicate_rows
        + unique_rows
        + make_achievement_rows(None, {"A": 1}, at(microseconds=-1)) * 2,
    )
    warehouse = replace(warehouse, file_format=file_format)
    warehouse.append_partition(BRONZE_ACHIEVEMENTS, "flushes", df)

    layout_df = compact_by_week(warehouse, rows_per_file=15)

    assert collect_sorted_rows(layout_df) == [
        (at(-7).date(), 2, 1, 0, 1),
        (at(0).date(), 7, 3, 1, 1),
        (at(7).date(), 29, 29, 29, 2),
    ]
    assert_same_rows(layout_df, describe_weekly_layout(warehouse))


@pytest.mark.parametrize("kept", ["achievement_name = 'A'", "false"])
def test_compaction_preserves_original_table_on_row_loss(spark, warehouse, kept):
    df = make_df(
        spark, BRONZE_ACHIEVEMENTS, make_achievement_rows(10, {"A": 1, "B": 2})
    )
    warehouse.append_partition(BRONZE_ACHIEVEMENTS, "first", df)
    original_overwrite = Warehouse.overwrite

    def overwrite_with_row_loss(self, table, compacted_df, check):
        return original_overwrite(self, table, compacted_df.filter(kept), check)

    with patch.object(Warehouse, "overwrite", overwrite_with_row_loss), pytest.raises(
        RowCountMismatch
    ):
        compact_by_week(warehouse)
    assert collect_sorted_rows(
        warehouse.read(BRONZE_ACHIEVEMENTS).groupBy("segment").count()
    ) == [("first", 2)]


def test_compaction_preserves_original_table_on_concurrent_append(spark, warehouse):
    df = make_df(
        spark, BRONZE_ACHIEVEMENTS, make_achievement_rows(10, {"A": 1, "B": 2})
    )
    warehouse.append_partition(BRONZE_ACHIEVEMENTS, "first", df)
    original_overwrite = Warehouse.overwrite

    def overwrite_with_concurrent_append(*args):
        warehouse.append_partition(BRONZE_ACHIEVEMENTS, "second", df)
        return original_overwrite(*args)

    with patch.object(
        Warehouse, "overwrite", overwrite_with_concurrent_append
    ), pytest.raises(RowCountMismatch):
        compact_by_week(warehouse)
    assert collect_sorted_rows(
        warehouse.read(BRONZE_ACHIEVEMENTS).groupBy("segment").count()
    ) == [("first", 2), ("second", 2)]

"""Tests for incremental loads, the initial pull, recovery, migration and archiving. External services are stubbed."""

from dataclasses import dataclass
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.support import (
    at,
    call,
    make_catalog_row,
    count_body,
    make_df,
    make_achievement_body,
    page,
    make_catalog_page_body,
    make_achievement_rows,
    collect_sorted_rows,
    write_tables,
)
from trophylake import SilverRule, Warehouse
from trophylake.plans.archiving import (
    count_retained_and_archived_rows,
    archive_old_rows,
)
from trophylake.plans.backfill import WEEKLY_SUMMARY
from trophylake.plans.first_pull import DailyQuotaConfig, first_pull
from trophylake.plans.games import build_silver_games
from trophylake.plans.landings import load_new_landings
from trophylake.plans.migration import CopyMismatch, copy_table, migrate_warehouse
from trophylake.plans.recovery import update_layers
from trophylake.tables import (
    ACHIEVEMENT_RESPONSES,
    BRONZE_ACHIEVEMENTS,
    BRONZE_CATALOG,
    BRONZE_PLAYER_COUNTS,
    CATALOG_PAGES,
    PLAYER_RESPONSES,
)


@dataclass(frozen=True)
class FailAfterPlayerCountsWarehouse(Warehouse):
    def replace_partition(self, table, value, df):
        written_df = super().replace_partition(table, value, df)
        if table == BRONZE_PLAYER_COUNTS:
            raise OSError("stopped by the test")
        return written_df


def test_responses_are_deferred_until_game_arrives_and_load_once_despite_failure(
    spark, warehouse
):
    def append_rows(table, *rows) -> None:
        warehouse.append(table, make_df(spark, table, rows))

    def run_incremental_load(target: Warehouse = warehouse) -> list[tuple]:
        return collect_sorted_rows(
            load_new_landings(spark, warehouse.root, target, cutoffs=())
        )

    append_rows(
        CATALOG_PAGES,
        page(1, 1, make_catalog_page_body({20: "Late"})),
        page(2, 0, make_catalog_page_body({30: None})),
    )
    append_rows(
        PLAYER_RESPONSES,
        *[call(1, 20, at(), count_body(7))] * 2,
        call(2, 30, at(), count_body(1)),
    )
    append_rows(
        ACHIEVEMENT_RESPONSES, call(1, 20, at(1), make_achievement_body({"A": 5}))
    )
    assert run_incremental_load() == [(1, 30, 1, 0, 0, None)]

    append_rows(
        CATALOG_PAGES,
        page(1, 0, make_catalog_page_body({10: "First"})),
        page(2, 0, make_catalog_page_body({30: None})),
    )
    with pytest.raises(OSError, match="stopped by the test"):
        run_incremental_load(
            FailAfterPlayerCountsWarehouse(
                spark, warehouse.root, warehouse.schema_prefix
            )
        )
    assert run_incremental_load() == [(2, 10, 1, 0, 0, None), (2, 20, 1, 1, 1, 7)]
    assert run_incremental_load() == []
    assert collect_sorted_rows(warehouse.read(BRONZE_ACHIEVEMENTS).drop("segment")) == [
        (20, "Late", "A", 5.0, 7, at(1))
    ]


def test_first_pull_prioritizes_most_played_and_counts_only_returned_lists_against_quota(
    spark, warehouse
):
    catalog_df = make_df(
        spark,
        BRONZE_CATALOG,
        [make_catalog_row(appid, "A", at()) for appid in (1, 1, 2, 3, 4)],
    )
    count_bodies = {1: count_body(5), 2: count_body(9), 4: count_body(5)}
    achievement_bodies = {
        2: make_achievement_body({"A": 10, "B": 30}),
        3: make_achievement_body({"A": 1}),
        4: make_achievement_body({}),
    }
    args = (
        warehouse,
        catalog_df,
        count_bodies.__getitem__,
        achievement_bodies.__getitem__,
        DailyQuotaConfig(budget=2, wait_seconds=60, workers=2),
    )

    with patch("trophylake.plans.first_pull.time") as mock_time:
        games_df = first_pull(*args)

    assert collect_sorted_rows(games_df) == [
        (1, 5, 2, 3, False, 0, None),
        (2, 9, 1, 3, True, 2, 20.0),
        (3, 0, 4, 4, True, 1, 1.0),
        (4, 5, 3, 3, True, 0, None),
    ]
    assert [sleep_call.args for sleep_call in mock_time.sleep.call_args_list] == [
        (60,)
    ] * 3
    assert (
        warehouse.read(PLAYER_RESPONSES).count()
        == warehouse.read(ACHIEVEMENT_RESPONSES).count()
        == 4
    )
    with pytest.raises(ValueError, match="already has answers"):
        first_pull(*args)


def test_load_that_exhausts_retries_is_reported_and_leaves_data_unchanged(
    spark, warehouse
):
    first_df, second_df = (
        make_df(
            spark, BRONZE_ACHIEVEMENTS, make_achievement_rows(10, {"A": day}, at(day))
        )
        for day in (0, 8)
    )
    rule, failures = SilverRule(1, 1), []
    update_layers(warehouse, "first", first_df, rule)
    first_week_files = warehouse.read(WEEKLY_SUMMARY).inputFiles()

    failing_df = second_df.withColumn("appid", raise_error("lost").cast("bigint"))
    with pytest.raises(PySparkException, match="lost"):
        update_layers(
            warehouse,
            "second",
            failing_df,
            rule,
            attempts=2,
            on_failure=lambda table, _: failures.append(table),
        )
    assert (
        failures == [BRONZE_ACHIEVEMENTS] * 2
        and warehouse.read(BRONZE_ACHIEVEMENTS).count() == 1
    )

    update_layers(warehouse, "second", second_df, rule)
    history_df = warehouse.read(WEEKLY_SUMMARY)
    assert collect_sorted_rows(
        history_df.select("week_start", "avg_completion_percent")
    ) == [(at(0).date(), 0), (at(7).date(), 4)]
    assert set(first_week_files) < set(history_df.inputFiles())


def test_rejects_lossy_format_and_in_place_migration(spark, warehouse):
    df = make_df(spark, BRONZE_PLAYER_COUNTS, [(1, "A", 5, at(microseconds=1))])
    with pytest.raises(CopyMismatch):
        copy_table(
            Warehouse(spark, warehouse.root, warehouse.schema_prefix, "json"),
            BRONZE_PLAYER_COUNTS,
            df,
        )
    assert not warehouse.exists(BRONZE_PLAYER_COUNTS)
    copy_table(warehouse, BRONZE_PLAYER_COUNTS, df)
    with pytest.raises(ValueError, match="onto itself"):
        migrate_warehouse(spark, warehouse.root, warehouse)


def test_archiving_retains_latest_pulls_and_recovers_from_failure_between_writes(
    spark, warehouse
):
    pulls = [
        (1, at(28)),
        (1, at(0)),
        *[(1, at(microseconds=-1))] * 2,
        (2, at(-90)),
        (None, at(-1)),
        (None, at(1)),
    ]
    df = make_df(
        spark,
        BRONZE_PLAYER_COUNTS,
        [(appid, "A", 5, timestamp) for appid, timestamp in pulls],
    )
    warehouse.append_partition(BRONZE_PLAYER_COUNTS, "first", df)
    with patch.object(Warehouse, "overwrite", side_effect=OSError), pytest.raises(
        OSError
    ):
        archive_old_rows(warehouse, BRONZE_PLAYER_COUNTS)
    assert warehouse.read(BRONZE_PLAYER_COUNTS).count() == len(pulls)
    for _ in range(2):
        archive_old_rows(warehouse, BRONZE_PLAYER_COUNTS)
        row_counts = collect_sorted_rows(
            count_retained_and_archived_rows(warehouse, BRONZE_PLAYER_COUNTS).drop(
                "table_name"
            )
        )
        assert row_counts == [(None, 1, 1, at(1)), (1, 2, 2, at(0)), (2, 1, 0, at(-90))]


def test_malformed_catalog_values_become_null(spark, tmp_path):
    catalog = [
        make_catalog_row(
            1,
            " \tReef ",
            at(),
            developer=" ",
            owners="20,000 .. 50,000",
            price="099",
            positive=3,
            negative=1,
        ),
        make_catalog_row(
            2, "", at(), owners="1 .. 2\n", price="4.99", positive=0, negative=0
        ),
        make_catalog_row(
            3, "C", at(), price="1" * 10, positive=2**63 - 1, negative=2**63 - 1
        ),
    ]
    counts = [
        (1, "A", 9, at(0)),
        (1, "A", 3, at(1)),
        (1, "A", 4, at(1)),
        (2, "B", 8, at(0)),
        (2, "B", -1, at(1)),
    ]
    data_dir = write_tables(
        tmp_path, {BRONZE_CATALOG: catalog, BRONZE_PLAYER_COUNTS: counts}
    )
    assert collect_sorted_rows(build_silver_games(spark, data_dir)) == [
        (1, "\tReef", None, None, 20_000, 50_000, 99, 0.75, 4),
        (2, None, None, None, None, None, None, None, None),
        (3, "C", None, None, None, None, None, 0.5, None),
    ]

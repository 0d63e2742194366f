"""Streaming jobs must match the batch result regardless of interruptions or file arrival order."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    at,
    call,
    count_body,
    make_df,
    make_achievement_body,
    page,
    make_catalog_page_body,
    make_achievement_rows,
    collect_sorted_rows,
    session_settings,
)
from trophylake import SilverRule, Warehouse
from trophylake.cli import jobs
from trophylake.plans.compaction import compact_by_week
from trophylake.plans.incremental import IncrementalSilverFilter
from trophylake.sources.inputs import get_input_name
from trophylake.streaming.bronze import (
    FAILED_CALLS,
    PENDING_PAGES,
    stream_achievement_ingest,
    stream_catalog_ingest,
)
from trophylake.streaming.feed import Cadence, StreamingJobContext
from trophylake.streaming.gold import stream_hardest_top100
from trophylake.streaming.live_table import LiveTable
from trophylake.streaming.monitors import (
    stream_latest_player_counts,
    stream_silver_from_responses,
)
from trophylake.tables import (
    ACHIEVEMENT_RESPONSES,
    BRONZE_ACHIEVEMENTS,
    CATALOG_PAGES,
    PLAYER_RESPONSES,
    Table,
)

STREAMING_JOBS = {
    name: job for name, job in jobs().items() if name.startswith("stream_")
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@dataclass(frozen=True)
class FailBeforeCommitWarehouse(Warehouse):
    """Warehouse that fails right after a write in the second micro-batch, before Spark commits the batch."""

    def replace_partition(self, table, value, df):
        written_df = super().replace_partition(table, value, df)
        if value == 1:
            raise OSError("stopped by the test")
        return written_df


def append_input_file(data_dir: Path, table: Table, rows) -> None:
    """Add one Parquet file to an input table."""
    table_dir = data_dir / f"{get_input_name(table)}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = make_arrow_table(table, rows) if isinstance(rows, list) else rows
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize(
    ("chosen", "used"), [(None, "RocksDB"), ("HDFSBacked", "HDFSBacked")]
)
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, warehouse, tmp_path, chosen, used
):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    provider = "org.apache.spark.sql.execution.streaming.state.{}StateStoreProvider"
    settings = {conf_key: provider.format(chosen)} if chosen else {}
    append_input_file(tmp_path, PLAYER_RESPONSES, [call(1, 10, at(60), count_body(5))])

    with session_settings(spark, settings):
        assert stream_latest_player_counts(spark, str(tmp_path), warehouse).count() == 1
        assert spark.conf.get(conf_key, None) == settings.get(conf_key)

    (offset_file,) = Path(warehouse.root).glob("_checkpoints/*/offsets/0")
    assert provider.format(used) in offset_file.read_text()


def test_out_of_order_pages_are_buffered_until_earlier_pages_arrive(
    spark, warehouse, tmp_path
):
    def ingest_and_get_appids(*pages: tuple) -> list[int]:
        append_input_file(tmp_path, CATALOG_PAGES, list(pages))
        return [
            appid
            for (appid,) in collect_sorted_rows(
                stream_catalog_ingest(spark, str(tmp_path), warehouse).select("appid")
            )
        ]

    first, second, fourth = (
        page(1, number, make_catalog_page_body({number: "A"})) for number in (0, 1, 3)
    )
    assert ingest_and_get_appids(second, fourth) == []
    assert ingest_and_get_appids(first) == [0, 1]
    assert ingest_and_get_appids(first, page(1, 2, "{}")) == [0, 1]


def test_corrected_page_releases_pending_pages_buffered_only_once(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("trophylake.sources.journal.FOLD_EVERY", 3)

    def ingest_and_get_appids(*pages: tuple) -> list[int]:
        append_input_file(tmp_path, CATALOG_PAGES, list(pages))
        return [
            appid
            for (appid,) in collect_sorted_rows(
                stream_catalog_ingest(spark, str(tmp_path), warehouse).select("appid")
            )
        ]

    valid_pages = [
        page(1, number, make_catalog_page_body({number: "A"}), at(70))
        for number in range(6)
    ]
    assert ingest_and_get_appids(
        valid_pages[0],
        page(1, 1, "<html>"),
        valid_pages[2],
        page(1, 3, "[]"),
        valid_pages[4],
    ) == [0]
    assert ingest_and_get_appids(valid_pages[5]) == [0]
    assert ingest_and_get_appids(valid_pages[1]) == [0, 1, 2]
    assert collect_sorted_rows(
        warehouse.read(PENDING_PAGES).select("page", "batch_id")
    ) == [(2, 0), (4, 0), (5, 1)]
    assert ingest_and_get_appids(valid_pages[2], valid_pages[3]) == [0, 1, 2, 3, 4, 5]
    assert collect_sorted_rows(warehouse.read(PENDING_PAGES).select("page")) == [
        (4,),
        (5,),
    ]


def test_leaderboard_state_evicts_released_rows_and_keeps_pending_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("trophylake.sources.journal.FOLD_EVERY", 2)
    for rows in (
        make_achievement_rows(10, {"A": 1}) + make_achievement_rows(20, {"A": 2}),
        make_achievement_rows(10, {"B": 3}),
        make_achievement_rows(20, {"B": 4}),
    ):
        append_input_file(tmp_path, BRONZE_ACHIEVEMENTS, rows)
        leaderboard_df = stream_hardest_top100(
            spark, str(tmp_path), warehouse, SilverRule(1, 2)
        )
    assert collect_sorted_rows(leaderboard_df) == [
        (1, 10, "A", 1.0),
        (2, 20, "A", 2.0),
        (3, 10, "B", 3.0),
        (4, 20, "B", 4.0),
    ]
    assert collect_sorted_rows(
        IncrementalSilverFilter(warehouse, "board", SilverRule(1, 2))
        .waiting.before(3)
        .select("appid")
    ) == [(20,)]


def test_drops_late_duplicates_and_quarantines_failed_calls(spark, warehouse, tmp_path):
    # The last body is intentionally truncated.
    calls = [
        call(1, 10, at(), make_achievement_body({"A": 5})),
        call(2, 10, at(), "{}", 500),
        call(3, 10, at(), '{"a":'),
    ]
    append_input_file(tmp_path, ACHIEVEMENT_RESPONSES, calls)
    append_input_file(tmp_path, ACHIEVEMENT_RESPONSES, calls)
    assert collect_sorted_rows(
        stream_achievement_ingest(spark, str(tmp_path), warehouse)
    ) == [(1, 0, 10, "A", 5.0, at())]
    failed_df = warehouse.read(FAILED_CALLS).select("call_id", "outcome", "body")
    assert collect_sorted_rows(failed_df) == [
        (2, "http_error", "{}"),
        (3, "bad_body", '{"a":'),
    ]


def test_live_silver_inserts_updates_and_deletes_games(spark, warehouse, tmp_path):
    def ingest_and_get_silver_rows(table: Table, response: tuple) -> list[tuple]:
        append_input_file(tmp_path, table, [response])
        silver_df = stream_silver_from_responses(
            spark, str(tmp_path), warehouse, SilverRule(1, 1)
        )
        return collect_sorted_rows(silver_df.select("achievement_name", "player_count"))

    append_input_file(
        tmp_path,
        ACHIEVEMENT_RESPONSES,
        [call(1, 10, at(1), make_achievement_body({"A": 5, "B": 6}))],
    )
    assert ingest_and_get_silver_rows(
        PLAYER_RESPONSES, call(1, 10, at(1), count_body(9))
    ) == [("A", 9), ("B", 9)]
    assert ingest_and_get_silver_rows(
        ACHIEVEMENT_RESPONSES, call(2, 10, at(2), make_achievement_body({"C": 7}))
    ) == [("C", 9)]
    assert (
        ingest_and_get_silver_rows(PLAYER_RESPONSES, call(2, 10, at(2), count_body(1)))
        == []
    )


def test_running_stream_processes_new_files_until_stopped(spark, warehouse):
    first_call = call(1, 10, at(2), count_body(5))
    older_call = call(2, 10, at(1), count_body(9))
    warehouse.append(PLAYER_RESPONSES, make_df(spark, PLAYER_RESPONSES, [first_call]))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_latest_player_counts,
            spark,
            warehouse.root,
            warehouse,
            Cadence(every="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            warehouse.append(
                PLAYER_RESPONSES,
                make_df(spark, PLAYER_RESPONSES, [first_call, older_call]),
            )
            # Wait twice: the first wait may return based on a directory listing that started before the append.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result()) == [(10, 5, at(2), 9, at(1), 2)]


def test_running_stream_processes_backlog_in_one_batch(warehouse, tmp_path):
    append_input_file(tmp_path, PLAYER_RESPONSES, [call(0, 10, at(), "{}")])
    context = StreamingJobContext(
        "backlog", warehouse, str(tmp_path), Cadence(every="1 second")
    )
    stream_df = context.read(PLAYER_RESPONSES)
    for call_id in range(1, 9):
        append_input_file(tmp_path, PLAYER_RESPONSES, [call(call_id, 10, at(), "{}")])

    def fail_with_row_count(batch_df, _) -> None:
        raise OSError(f"the first batch has {batch_df.count()} rows")

    with pytest.raises(StreamingQueryException, match="the first batch has 9 rows"):
        context.run(stream_df, fail_with_row_count)


def test_restart_fails_after_rule_change_or_source_compaction(spark, warehouse):
    warehouse.append_partition(
        BRONZE_ACHIEVEMENTS,
        "first",
        make_df(spark, BRONZE_ACHIEVEMENTS, make_achievement_rows(10, {"A": 5})),
    )
    assert collect_sorted_rows(
        stream_hardest_top100(spark, warehouse.root, warehouse, SilverRule(1, 1))
    ) == [(1, 10, "A", 5.0)]
    with pytest.raises(ValueError, match="min_achievements=1"):
        stream_hardest_top100(spark, warehouse.root, warehouse, SilverRule(1, 2))
    compact_by_week(warehouse)
    with pytest.raises(ValueError, match="generation=0"):
        stream_hardest_top100(spark, warehouse.root, warehouse, SilverRule(1, 1))


def test_live_table_preserves_rows_across_compaction_and_batch_replay(spark, warehouse):
    table = Table("live", "scores", "appid bigint, score bigint")
    live_table = LiveTable(warehouse, table, ("appid",), fold_every=2)
    batches = [[(1, 10), (2, 20), (3, 30)], [(1, 11), (1, 12), (2, None)], [(4, 40)]]
    for batch_id in (0, 1, 2, 2):
        live_table.upsert(
            make_df(spark, table, batches[batch_id]).selectExpr(
                "*", "score IS NULL AS is_removed"
            ),
            batch_id,
        )
    expected = [(1, 11), (1, 12), (3, 30), (4, 40)]
    assert (
        collect_sorted_rows(live_table.read())
        == collect_sorted_rows(spark.table(warehouse.catalog_name(table)))
        == expected
    )

"""Incremental, exactly-once ingestion of landed catalog pages and API calls into bronze.

Each numbered run writes one segment of every bronze table and checkpoints crawl progress and loaded
call IDs in journals. A run is marked complete only at the end. A failed run is retried under the
same number, which overwrites any partial output.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, substring_index

from trophylake.operators.latest import get_max_row_per_key
from trophylake.operators.skew import (
    detect_hot_keys,
    materialize_and_join,
    salted_join,
    broadcast_or_salted_join,
)
from trophylake.plans.calls import (
    explode_achievement_lists,
    parse_achievement_responses,
    parse_player_responses,
)
from trophylake.plans.catalog import (
    LOADED_CATALOG,
    catalog_rows,
    find_first_page_gaps,
    get_pages_before_stop,
    with_page_state,
)
from trophylake.plans.lookups import filter_named_games
from trophylake.sources.inputs import read_input
from trophylake.sources.journal import Journal
from trophylake.sources.storage import glob_names, write_marker
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import (
    ACHIEVEMENT_RESPONSES,
    BRONZE_ACHIEVEMENTS,
    BRONZE_PLAYER_COUNTS,
    CATALOG_PAGES,
    PLAYER_RESPONSES,
    Table,
)

_RUN_PARTITION = "run_no int"
_SEGMENT_PREFIX = "run-"

LOADED_PAGES = Table(
    "ops", "loaded_pages", "crawl_id bigint, stop_page int", _RUN_PARTITION
)
LOADED_PLAYER_CALLS = Table(
    "ops", "loaded_player_calls", "call_id bigint, appid bigint", _RUN_PARTITION
)
LOADED_ACHIEVEMENT_CALLS = Table(
    "ops", "loaded_achievement_calls", "call_id bigint, appid bigint", _RUN_PARTITION
)

# Exclusive upper bounds on landed_at for the first three runs when stored responses are replayed.
CUTOFFS = tuple(datetime(2025, 3, day, tzinfo=timezone.utc) for day in (4, 6, 23))


def run_incremental_load(
    warehouse: Warehouse, data_dir: str, landed_before: datetime | None = None
) -> int:
    """Append the pages and calls that are ready and not yet loaded, and return the run number.

    A page is ready once all preceding pages are valid, a player count call once its game has a named
    catalog row, and an achievement call once its game has a count. The rest stay pending with no expiry.
    """
    progress_dir = warehouse.folder("_progress", "landings")
    run_no = len(glob_names(warehouse.spark, f"{progress_dir}/done-*")) + 1

    def read_landed(table: Table) -> DataFrame:
        df = read_input(warehouse.spark, data_dir, table)
        return df.filter(col("landed_at") < landed_before) if landed_before else df

    def write_segment(table: Table, df: DataFrame) -> DataFrame:
        warehouse.replace_partition(table, f"{_SEGMENT_PREFIX}{run_no}", df)
        return warehouse.read(table)

    catalog = write_segment(
        LOADED_CATALOG,
        _advance_crawls(
            Journal(warehouse, LOADED_PAGES), run_no, read_landed(CATALOG_PAGES)
        ),
    )

    games = filter_named_games(catalog).select("appid", "name", "pulled_at")
    calls, selected_ids = _select_unloaded_calls(
        Journal(warehouse, LOADED_PLAYER_CALLS),
        run_no,
        read_landed(PLAYER_RESPONSES),
        games,
    )
    responses = parse_player_responses(calls).withColumn(
        "player_count", coalesce("parsed_count", lit(0))
    )
    player_counts = write_segment(
        BRONZE_PLAYER_COUNTS, _join_latest_game(responses, selected_ids, games)
    )

    games = player_counts.select(
        "appid", col("name").alias("game_name"), "player_count", "pulled_at"
    )
    journal = Journal(warehouse, LOADED_ACHIEVEMENT_CALLS)
    calls, selected_ids = _select_unloaded_calls(
        journal, run_no, read_landed(ACHIEVEMENT_RESPONSES), games
    )
    write_segment(
        BRONZE_ACHIEVEMENTS,
        explode_achievement_lists(
            _join_latest_game(parse_achievement_responses(calls), selected_ids, games)
        ),
    )

    write_marker(warehouse.spark, f"{progress_dir}/done-{run_no}")
    return run_no


def summarize_rows_added_per_run(
    warehouse: Warehouse, run_numbers: Sequence[int]
) -> DataFrame:
    """Return the number of rows added to each bronze table and their peak player count, per run and game."""

    def read_added_rows(table: Table, *columns: str) -> DataFrame:
        df = warehouse.read(table).filter(
            col("segment").isin(
                [f"{_SEGMENT_PREFIX}{number}" for number in run_numbers]
            )
        )
        run_no = substring_index("segment", "-", -1).cast("int").alias("run_no")
        return df.select(run_no, "appid", lit(table.name).alias("table"), *columns)

    added_rows = read_added_rows(LOADED_CATALOG).union(
        read_added_rows(BRONZE_ACHIEVEMENTS)
    )
    added_rows = added_rows.unionByName(
        read_added_rows(BRONZE_PLAYER_COUNTS, "player_count"), allowMissingColumns=True
    )
    return added_rows.groupBy("run_no", "appid").agg(
        count_if(col("table") == LOADED_CATALOG.name).alias("catalog_rows"),
        count_if(col("table") == BRONZE_PLAYER_COUNTS.name).alias("count_rows"),
        count_if(col("table") == BRONZE_ACHIEVEMENTS.name).alias("achievement_rows"),
        F.max("player_count").alias("peak_players"),
    )


def load_new_landings(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Append only new pages and calls to bronze, and return a summary of the rows added per run.

    Runs once per cutoff for the data that landed before it, then once more with no cutoff.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return summarize_rows_added_per_run(
        warehouse,
        [
            run_incremental_load(warehouse, data_dir, cutoff)
            for cutoff in (*cutoffs, None)
        ],
    )


def _advance_crawls(journal: Journal, run_no: int, pages: DataFrame) -> DataFrame:
    """Advance each crawl's checkpoint and return the new catalog rows, without reparsing loaded pages."""
    checkpoints = (
        journal.before(run_no)
        .groupBy("crawl_id")
        .agg(F.max("stop_page").alias("first_page"))
    )
    unloaded_pages = (
        materialize_and_join(pages, checkpoints, ["crawl_id"], "left")
        .fillna({"first_page": 0})
        .filter("page >= first_page")
    )
    return catalog_rows(
        get_pages_before_stop(
            unloaded_pages,
            journal.write(
                run_no, find_first_page_gaps(with_page_state(unloaded_pages))
            ),
        )
    )


def _select_unloaded_calls(
    journal: Journal, run_no: int, calls: DataFrame, games: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return new calls for known games and their journaled IDs. Selection does not read response bodies."""
    unloaded_ids = (
        calls.select("call_id", "appid")
        .distinct()
        .join(journal.before(run_no), ["call_id", "appid"], "left_anti")
    )
    selected_ids = journal.write(
        run_no,
        materialize_and_join(
            unloaded_ids, games.select("appid").distinct(), ["appid"], "left_semi"
        ),
    )
    responses = calls.select("call_id", "appid", "fetched_at", "http_status", "body")
    return (
        broadcast_or_salted_join(
            responses, selected_ids.select("call_id"), ["call_id"], "left_semi"
        ),
        selected_ids,
    )


def _join_latest_game(
    responses: DataFrame, selected_ids: DataFrame, games: DataFrame
) -> DataFrame:
    """Deduplicate parsed calls and join each to its game's latest row, using the fetch time as ``pulled_at``."""
    latest_games = get_max_row_per_key(games, ["appid"], ["pulled_at"]).drop(
        "pulled_at"
    )
    calls = responses.dropDuplicates(["call_id"]).withColumnRenamed(
        "fetched_at", "pulled_at"
    )
    return salted_join(
        calls, latest_games, ["appid"], hot=detect_hot_keys(selected_ids, ["appid"])
    )

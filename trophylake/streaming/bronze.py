"""Streaming ingestion of catalog pages and achievement responses into bronze."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from trophylake.functions.json_text import unpack_struct
from trophylake.functions.payloads import (
    FAILED_OUTCOMES,
    GOOD_PAGE,
    parse_achievement_response,
)
from trophylake.operators.skew import broadcast_or_salted_join
from trophylake.plans.calls import explode_achievement_lists
from trophylake.plans.catalog import (
    LOADED_CATALOG,
    catalog_rows,
    deduplicate_pages,
    find_first_page_gaps,
    with_page_state,
)
from trophylake.session import run_concurrently
from trophylake.sources.journal import Journal
from trophylake.sources.storage import cached
from trophylake.sources.warehouse import Warehouse
from trophylake.streaming.feed import CATCH_UP_TRIGGER, Cadence, StreamingJobContext
from trophylake.tables import ACHIEVEMENT_RESPONSES, CALL_COLUMNS, CATALOG_PAGES, Table

_BATCH_PARTITION = "batch_id bigint"

STREAMED_CATALOG = Table(
    "bronze", "streamed_catalog", LOADED_CATALOG.columns, _BATCH_PARTITION
)
CRAWL_PROGRESS = Table(
    "ops", "released_pages", "crawl_id bigint, stop_page int", _BATCH_PARTITION
)
PENDING_PAGES = Table(
    "ops",
    "waiting_pages",
    "crawl_id bigint, page int, fetched_at timestamp, body string",
    _BATCH_PARTITION,
)

STREAMED_ACHIEVEMENTS = Table(
    "bronze",
    "streamed_achievements",
    "call_id bigint, list_index int, appid bigint, achievement_name string, percentage double, pulled_at timestamp",
    _BATCH_PARTITION,
)
FAILED_CALLS = Table(
    "quarantine",
    "achievement_calls",
    f"{CALL_COLUMNS}, outcome string",
    _BATCH_PARTITION,
)


def release_pages(warehouse: Warehouse, pages: DataFrame, batch_id: int) -> None:
    """Load each crawl's valid pages up to the first gap, and buffer the remaining valid pages.

    An invalid page is treated as missing, since it may be retried. Pending pages are buffered in a
    table because keyed state would put an entire crawl in one task. Each pending page is written
    once, and only crawls with new pages are processed.
    """
    progress = Journal(warehouse, CRAWL_PROGRESS)
    pending = Journal(warehouse, PENDING_PAGES)
    page = col("page")
    stop_page = col("stop_page")

    def get_max_offsets(offsets: DataFrame) -> DataFrame:
        return offsets.groupBy("crawl_id").agg(F.max(stop_page).alias("stop_page"))

    def filter_pending(df: DataFrame, offsets: DataFrame) -> DataFrame:
        return broadcast_or_salted_join(df, offsets, ["crawl_id"]).filter(
            page >= stop_page
        )

    progress.fold(batch_id, get_max_offsets)
    pending.fold(batch_id, lambda df: filter_pending(df, progress.before(batch_id)))

    with cached(
        with_page_state(pages)
        .filter(col("state") == GOOD_PAGE)
        .select(*PENDING_PAGES.names)
    ) as new_pages:
        crawl_ids = new_pages.select("crawl_id").distinct()
        saved_offsets = broadcast_or_salted_join(
            progress.before(batch_id), crawl_ids, ["crawl_id"], "left_semi"
        )
        with cached(
            get_max_offsets(
                saved_offsets.union(crawl_ids.withColumn("stop_page", lit(0)))
            )
        ) as start_offsets:
            candidates = filter_pending(
                new_pages.union(pending.before(batch_id)), start_offsets
            )
            gaps = find_first_page_gaps(
                candidates.withColumns(
                    {"first_page": stop_page, "state": lit(GOOD_PAGE)}
                )
            )
            end_offsets = progress.write(batch_id, gaps)
            ready_pages = broadcast_or_salted_join(
                candidates.drop("stop_page"), end_offsets, ["crawl_id"]
            ).filter(page < stop_page)
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.replace_partition(
                    STREAMED_CATALOG,
                    batch_id,
                    catalog_rows(deduplicate_pages(ready_pages)),
                ),
                lambda: pending.write(batch_id, filter_pending(new_pages, end_offsets)),
            )


def parse_achievement_calls(calls: DataFrame) -> DataFrame:
    """Parse achievement responses into ``outcome`` and ``elements``, retaining ``body`` only for failed calls."""
    parsed = calls.select(
        "*", unpack_struct(parse_achievement_response(col("http_status"), col("body")))
    )
    return parsed.withColumn(
        "body", when(col("outcome").isin(*FAILED_OUTCOMES), col("body"))
    )


def store_achievement_calls(
    warehouse: Warehouse, calls: DataFrame, batch_id: int
) -> None:
    """Flatten a deduplicated batch from ``parse_achievement_calls`` into bronze, and quarantine failed calls."""
    with cached(calls) as responses:
        achievement_lists = responses.select(
            "call_id", "appid", col("fetched_at").alias("pulled_at"), "elements"
        )
        warehouse.replace_partition(
            STREAMED_ACHIEVEMENTS,
            batch_id,
            explode_achievement_lists(achievement_lists),
        )
        warehouse.replace_partition(
            FAILED_CALLS,
            batch_id,
            responses.filter(col("outcome").isin(*FAILED_OUTCOMES)),
        )


def stream_catalog_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cadence: Cadence = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Ingest catalog pages arriving in any order, loading each once all earlier pages in its crawl are valid."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.create(STREAMED_CATALOG)
    context = StreamingJobContext("catalog_ingest", warehouse, data_dir, cadence)
    context.run(context.read(CATALOG_PAGES), partial(release_pages, warehouse))
    return warehouse.read(STREAMED_CATALOG).select(
        "crawl_id", "catalog_page", "appid", "name", "pulled_at"
    )


def stream_achievement_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cadence: Cadence = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Flatten streamed achievement responses into bronze exactly once per call, however late a duplicate arrives."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.create(STREAMED_ACHIEVEMENTS)
    context = StreamingJobContext("achievement_ingest", warehouse, data_dir, cadence)
    calls = context.drop_copies(
        parse_achievement_calls(context.read(ACHIEVEMENT_RESPONSES)),
        ["call_id"],
        ACHIEVEMENT_RESPONSES,
    )
    context.run(calls, partial(store_achievement_calls, warehouse))
    return warehouse.read(STREAMED_ACHIEVEMENTS).drop("batch_id")

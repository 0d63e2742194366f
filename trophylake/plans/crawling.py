"""Paginate through the catalogue service and land the raw pages."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, when

from trophylake.functions.payloads import LAST_PAGE, NO_BODY, is_error
from trophylake.operators.skew import broadcast_or_salted_join
from trophylake.plans.catalog import (
    CRAWL_STOPS,
    crawl_stops,
    find_first_page_gaps,
    with_page_state,
)
from trophylake.sources.services import ServiceResponse, call_service
from trophylake.sources.storage import materialize, delete_materialized
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import CATALOG_PAGES

# Delay between page requests, as requested by the catalogue service.
PAGE_PAUSE_SECONDS = 60.0


def crawl_catalog(
    warehouse: Warehouse,
    crawls: DataFrame,
    service: Callable[..., ServiceResponse],
    workers: int = 1,
    pause_seconds: float = PAGE_PAUSE_SECONDS,
) -> DataFrame:
    """Resume each ``crawl_id`` from its stop page (0 for a new crawl) and return the stop pages of all crawls.

    The service is called as ``service(endpoint="catalog", crawl_id=..., page=...)``. Each response
    determines whether there is a next page, so all crawls advance together one page at a time,
    landing each page before requesting the next. An empty object or empty body completes a crawl.
    Any other invalid page pauses it until the next run. Valid pages are never refetched.
    """
    warehouse.create(CATALOG_PAGES)
    page_states = materialize(_classify_pages(warehouse.read(CATALOG_PAGES)))

    def find_stops(start_pages: DataFrame, states: DataFrame) -> DataFrame:
        return find_first_page_gaps(
            broadcast_or_salted_join(states, start_pages, ["crawl_id"]).unionByName(
                start_pages, allowMissingColumns=True
            )
        )

    def get_next_pages(stops: DataFrame) -> DataFrame:
        unfinished = stops.filter(col("stop_reason") != LAST_PAGE)
        return materialize(
            unfinished.select("crawl_id", col("stop_page").alias("first_page"))
        )

    pending = get_next_pages(
        find_stops(
            crawls.select("crawl_id", lit(0).alias("first_page")).distinct(),
            page_states,
        )
    )
    # From here on, only landed pages after the stop page of an unfinished crawl are needed.
    later_pages = materialize(
        broadcast_or_salted_join(page_states, pending, ["crawl_id"])
        .filter("page > first_page")
        .drop("first_page")
    )
    while not pending.isEmpty():
        requests = pending.select(
            "crawl_id",
            col("first_page").alias("page"),
            lit("catalog").alias("endpoint"),
        )
        # Pages are stored without an HTTP status, so null out error bodies to avoid parsing them as pages.
        body = when(~is_error(col("http_status")), col("body"))
        pages = materialize(
            call_service(requests, service, workers, pause_seconds).withColumn(
                "body", body
            )
        )
        warehouse.append(
            CATALOG_PAGES, pages.withColumn("landed_at", current_timestamp())
        )
        stops = find_stops(pending, later_pages.unionByName(_classify_pages(pages)))
        requested = pending
        pending = get_next_pages(stops.filter(col("last_good_at").isNotNull()))
        delete_materialized(requested, pages)
    delete_materialized(page_states, later_pages, pending)
    return warehouse.overwrite(CRAWL_STOPS, crawl_stops(warehouse.read(CATALOG_PAGES)))


def _classify_pages(pages: DataFrame) -> DataFrame:
    """Classify pages, treating a blank body as the last page, like an empty object. A null body is a failed request."""
    is_blank = (col("state") == NO_BODY) & col("body").isNotNull()
    state = when(is_blank, LAST_PAGE).otherwise(col("state"))
    return with_page_state(pages).select(
        "crawl_id", "page", "fetched_at", state.alias("state")
    )

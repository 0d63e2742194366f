"""Load landed catalogue pages into the bronze catalogue."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from trophylake.functions.payloads import (
    CATALOG_INTEGER_FIELDS,
    CATALOG_TEXT_FIELDS,
    GOOD_PAGE,
    page_entries,
    page_state,
)
from trophylake.functions.text import to_integer
from trophylake.operators.skew import broadcast_or_salted_join
from trophylake.plans.loads import LoadResult, append_load
from trophylake.sources.inputs import read_input
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import BRONZE_CATALOG, CATALOG_PAGES, SEGMENT_PARTITION, Table

log = logging.getLogger(__name__)

CRAWL_STOPS = Table(
    "ops",
    "crawl_stops",
    "crawl_id bigint, stop_page int, stop_reason string, pages_ignored bigint, last_good_at timestamp",
)

# The bronze catalogue schema as written by loads, which add each row's source crawl_id.
LOADED_CATALOG = Table(
    BRONZE_CATALOG.layer,
    BRONZE_CATALOG.name,
    f"crawl_id bigint, {BRONZE_CATALOG.columns}",
    SEGMENT_PARTITION,
)

MISSING_PAGE = "missing"


def with_page_state(pages: DataFrame) -> DataFrame:
    """Add a ``state`` column that marks each page as valid or gives the reason it stops the crawl."""
    return pages.withColumn("state", page_state(col("body")))


def find_first_page_gaps(page_states: DataFrame) -> DataFrame:
    """Find each crawl's lowest page number, at or after ``first_page``, that has no valid page.

    ``page_states`` has ``crawl_id``, ``first_page`` and the nullable columns ``page``, ``fetched_at``
    and ``state``. The gap is either the first page or directly follows a valid one, so two
    aggregations find it and no task has to scan a whole crawl. For a refetched page, a valid
    response takes precedence; otherwise the latest response is used.
    """
    page = col("page").cast("bigint")
    is_valid = col("state") == GOOD_PAGE
    in_range = page >= col("first_page")
    candidate_numbers = array(
        "first_page", when(in_range, page), when(in_range & is_valid, page + 1)
    )
    matches_candidate = page == col("number")
    candidates = (
        page_states.select(
            "*", explode(array_compact(candidate_numbers)).alias("number")
        )
        .groupBy("crawl_id", "number")
        .agg(
            (count_if(matches_candidate & is_valid) > 0).alias("is_good"),
            max_by("state", when(matches_candidate, col("fetched_at"))).alias("state"),
            F.max(
                when(
                    in_range & is_valid & (page + 1 == col("number")), col("fetched_at")
                )
            ).alias("before_at"),
        )
    )
    gaps = candidates.groupBy("crawl_id").agg(
        F.min(when(~col("is_good"), struct("number", "state", "before_at"))).alias(
            "gap"
        ),
        F.min("number").alias("first_page"),
        count("state").alias("pages"),
    )
    pages_through_gap = (
        col("gap.number") - col("first_page") + col("gap.state").isNotNull().cast("int")
    )
    return gaps.select(
        "crawl_id",
        col("gap.number").cast("int").alias("stop_page"),
        coalesce("gap.state", lit(MISSING_PAGE)).alias("stop_reason"),
        (col("pages") - pages_through_gap).alias("pages_ignored"),
        col("gap.before_at").alias("last_good_at"),
    )


def crawl_stops(pages: DataFrame) -> DataFrame:
    """Return the first missing, invalid or empty page of each crawl."""
    return find_first_page_gaps(with_page_state(pages).withColumn("first_page", lit(0)))


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate by crawl and page, keeping the latest fetch and breaking ties arbitrarily."""
    return pages.groupBy("crawl_id", "page").agg(
        F.max("fetched_at").alias("fetched_at"),
        max_by("body", "fetched_at").alias("body"),
    )


def get_pages_before_stop(pages: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the deduplicated pages that precede each crawl's stop page."""
    pages_with_stop = broadcast_or_salted_join(
        pages.drop("landed_at"), stops.select("crawl_id", "stop_page"), ["crawl_id"]
    )
    return deduplicate_pages(
        pages_with_stop.filter((col("page") >= 0) & (col("page") < col("stop_page")))
    )


def catalog_rows(pages: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Parse valid, deduplicated pages into one row per page and game, keeping a repeated game's last entry.

    An entry is rejected unless its key is 1 to 18 digits and its value is an object. If given,
    ``observation`` collects the ``rejected_entries`` count.
    """
    entries = pages.select(
        "crawl_id",
        "page",
        "fetched_at",
        posexplode(page_entries(col("body"))).alias("place", "entry"),
    )
    key = col("entry.key")
    value = col("entry.value")
    is_valid = key.rlike(r"\A[0-9]{1,18}\z") & value.isNotNull()
    if observation is not None:
        entries = entries.observe(
            observation, count_if(~is_valid).alias("rejected_entries")
        )
    games = (
        entries.filter(is_valid)
        .groupBy(
            "crawl_id", "page", "fetched_at", key.try_cast("bigint").alias("appid")
        )
        .agg(max_by(value, "place").alias("game"))
    )
    return games.withColumns(
        {
            **{field: col("game")[field] for field in CATALOG_TEXT_FIELDS},
            **{
                field: to_integer(col("game")[field])
                for field in CATALOG_INTEGER_FIELDS
            },
            "catalog_page": col("page").cast("bigint"),
            "pulled_at": col("fetched_at"),
        }
    ).select(*LOADED_CATALOG.names)


def load_catalog(warehouse: Warehouse, pages: DataFrame) -> LoadResult:
    """Write each crawl's stop page to ``ops.crawl_stops`` and append the games on earlier pages to bronze."""
    stops = warehouse.overwrite(CRAWL_STOPS, crawl_stops(pages))
    log.info(
        "the page at which each crawl stopped is in %s",
        warehouse.catalog_name(CRAWL_STOPS),
    )
    observation = Observation()
    return append_load(
        warehouse,
        LOADED_CATALOG,
        catalog_rows(get_pages_before_stop(pages, stops), observation),
        observation,
    )


def ingest_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append landed catalogue pages to bronze, up to each crawl's stop page, and return the new rows."""
    return load_catalog(
        warehouse or Warehouse.scratch(spark),
        read_input(spark, data_dir, CATALOG_PAGES),
    ).rows


def resume_catalog_crawls(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Record where and why each crawl stopped, so that it can resume without restarting from page 0.

    ``stop_reason`` is ``missing``, ``no_body``, ``empty_object``, ``cut_off`` or ``not_object``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.overwrite(
        CRAWL_STOPS, crawl_stops(read_input(spark, data_dir, CATALOG_PAGES))
    )

"""Update bronze, silver and the weekly history, retrying failed writes.

Each of the three updates is atomic: a failure leaves its table unchanged, so the update is safe
to retry.
"""

import logging
from collections.abc import Callable
from datetime import date
from functools import cache
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trophylake.functions.utc import utc_week
from trophylake.plans.backfill import WEEKLY_SUMMARY, build_weekly_summaries
from trophylake.plans.run_metrics import record_metrics
from trophylake.plans.silver import build_silver, silver_rows
from trophylake.settings import DEFAULT_RULE, SilverRule
from trophylake.sources.storage import materialize, delete_materialized
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import BRONZE_ACHIEVEMENTS, SILVER_ACHIEVEMENTS, Table

log = logging.getLogger(__name__)

T = TypeVar("T")

MAX_ATTEMPTS = 3


def update_layers(
    warehouse: Warehouse,
    load_name: str,
    rows: DataFrame,
    rule: SilverRule = DEFAULT_RULE,
    first_week: date | None = None,
    attempts: int = MAX_ATTEMPTS,
    on_failure: Callable[[Table, Exception], None] | None = None,
) -> None:
    """Write a named load to bronze, overwrite silver, and replace the weekly history from ``first_week`` onward.

    ``first_week`` defaults to the week of the load's earliest row. The load replaces one bronze partition,
    so rerunning it is idempotent. Each failure is passed to ``on_failure`` and the write is retried;
    after ``attempts`` failures, the last error is raised. A retry reuses the silver games and the
    weekly summaries if an earlier attempt already computed them.
    """

    def write_with_retry(table: Table, write: Callable[[], T]) -> T:
        for attempt in range(1, attempts + 1):
            try:
                result = write()
                break
            except (PySparkException, Py4JJavaError) as error:
                log.warning(
                    "attempt %d to write %s.%s failed", attempt, table.layer, table.name
                )
                if on_failure:
                    on_failure(table, error)
                if attempt == attempts:
                    raise
        failure_counts[f"{table.layer}.{table.name}"] = attempt - 1
        return result

    def write_bronze_load() -> date | None:
        """Write the load and return the first week to replace, observing it during the write if not given."""
        observation = Observation()
        load_rows = (
            rows
            if first_week
            else rows.observe(observation, utc_week(F.min("pulled_at")).alias("week"))
        )
        warehouse.replace_partition(BRONZE_ACHIEVEMENTS, load_name, load_rows)
        return first_week or observation.get["week"]

    @cache
    def read_bronze() -> DataFrame:
        return warehouse.read(BRONZE_ACHIEVEMENTS)

    @cache
    def materialize_summaries_since(week: date | None) -> DataFrame:
        summaries = build_weekly_summaries(read_bronze(), rule).filter(
            col("week_start") >= lit(week)
        )
        return materialize(summaries.hint("rebalance", "week_start"))

    failure_counts: dict[str, int] = {}
    cached_silver_rows = cache(silver_rows)
    start_week = write_with_retry(BRONZE_ACHIEVEMENTS, write_bronze_load)
    write_with_retry(
        SILVER_ACHIEVEMENTS,
        lambda: build_silver(warehouse, read_bronze(), rule, cached_silver_rows),
    )
    write_with_retry(
        WEEKLY_SUMMARY,
        lambda: warehouse.replace_partitions(
            WEEKLY_SUMMARY, materialize_summaries_since(start_week)
        ),
    )
    delete_materialized(materialize_summaries_since(start_week))
    record_metrics(warehouse, "failed_writes", failure_counts)

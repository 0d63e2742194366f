"""Initial load of bronze from the services, spread over as many days as one credential's quota requires."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, current_timestamp, desc, lit

from trophylake.functions.payloads import is_successful_response
from trophylake.operators.latest import get_max_row_per_key
from trophylake.operators.ordered import position, scan_in_order
from trophylake.plans.achievements import load_achievements
from trophylake.plans.lookups import filter_named_games
from trophylake.plans.player_counts import load_player_counts
from trophylake.settings import DAILY_CALL_LIMIT
from trophylake.sources.services import ServiceResponse, call_service
from trophylake.sources.storage import materialize, delete_materialized
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import (
    BRONZE_ACHIEVEMENTS,
    BRONZE_PLAYER_COUNTS,
    RESPONSES_BY_ENDPOINT,
    Table,
)

log = logging.getLogger(__name__)

FIRST_PULL_CALLS = Table(
    "ops",
    "first_pull_calls",
    "endpoint string, appid bigint, call_no bigint, day_no int, succeeded boolean",
)

# Takes an appid and returns the response body, or raises on failure.
Lookup = Callable[[int], str]


@dataclass(frozen=True)
class DailyQuotaConfig:
    """Quota settings: ``budget`` calls per day, ``workers`` concurrent calls and ``wait_seconds`` between days."""

    budget: int = DAILY_CALL_LIMIT
    wait_seconds: float = 24 * 3600
    workers: int = 8

    def __post_init__(self):
        if self.budget < 1:
            raise ValueError("a day must allow at least one call")


def first_pull(
    warehouse: Warehouse,
    catalog: DataFrame,
    player_service: Lookup,
    achievement_service: Lookup,
    quota: DailyQuotaConfig | None = None,
) -> DataFrame:
    """Fetch player counts for all named games, then, starting the next day, their achievements, most played first.

    Every player count call consumes quota, but an achievement call only does so if it succeeds. Each
    batch is landed raw and appended to bronze before the next starts, so ``fetch_responses`` can finish
    an interrupted pull. Returns each game's player count and the number, day and results of its achievement call.
    """
    if any(
        map(
            warehouse.exists,
            (
                BRONZE_PLAYER_COUNTS,
                BRONZE_ACHIEVEMENTS,
                *RESPONSES_BY_ENDPOINT.values(),
            ),
        )
    ):
        raise ValueError(
            f"{warehouse.root} already has answers; fetch what is still owed instead"
        )
    for table in (BRONZE_PLAYER_COUNTS, BRONZE_ACHIEVEMENTS, FIRST_PULL_CALLS):
        warehouse.create(table)
    run = _FirstPullRun(warehouse, quota or DailyQuotaConfig())

    games = get_max_row_per_key(
        filter_named_games(catalog).select("appid", "name", "pulled_at"),
        ["appid"],
        ["pulled_at"],
    )
    run.ask(
        "players",
        player_service,
        games,
        ["appid"],
        load_player_counts,
        failures_cost=True,
    )
    player_counts = warehouse.read(BRONZE_PLAYER_COUNTS).select(
        "appid", "name", "player_count"
    )
    popularity_order = [desc("player_count"), "appid"]
    run.ask(
        "achievements",
        achievement_service,
        player_counts,
        popularity_order,
        load_achievements,
        failures_cost=False,
    )

    calls = (
        warehouse.read(FIRST_PULL_CALLS)
        .filter(col("endpoint") == "achievements")
        .drop("endpoint")
    )
    aggregates = [
        count("*").alias("achievements"),
        avg("percentage").alias("avg_completion_percent"),
    ]
    achievement_stats = (
        warehouse.read(BRONZE_ACHIEVEMENTS).groupBy("appid").agg(*aggregates)
    )
    return (
        player_counts.drop("name")
        .join(calls, "appid")
        .join(achievement_stats, "appid", "left")
        .fillna({"achievements": 0})
    )


@dataclass
class _FirstPullRun:
    warehouse: Warehouse
    days: DailyQuotaConfig
    day_no: int = 0

    def ask(
        self,
        endpoint: str,
        service: Lookup,
        games: DataFrame,
        order_by: list[Column | str],
        load_batch: Callable[[Warehouse, DataFrame, DataFrame], object],
        failures_cost: bool,
    ) -> None:
        """Fetch and load all games in order, starting on a new day. Each batch is capped at the day's remaining quota."""
        queue = materialize(scan_in_order(games, [], order_by, call_id=position()))
        queue_size = queue.count()
        offset = 0
        remaining_quota = 0
        while offset < queue_size:
            remaining_quota = remaining_quota or self._begin_day()
            batch = queue.filter(
                col("call_id").between(offset + 1, offset + remaining_quota)
            )
            requests = batch.select("call_id", "appid")
            workers = self.days.workers
            calls = materialize(
                call_service(
                    requests,
                    lambda appid, **_: ServiceResponse(200, service(appid)),
                    workers,
                )
            )
            success_count = self._land(endpoint, calls)
            load_batch(self.warehouse, batch, calls)
            delete_materialized(calls)
            offset = offset + remaining_quota
            remaining_quota = 0 if failures_cost else remaining_quota - success_count
        delete_materialized(queue)

    def _begin_day(self) -> int:
        if self.day_no:
            log.info(
                "day %d is spent; waiting %s seconds",
                self.day_no,
                self.days.wait_seconds,
            )
            time.sleep(self.days.wait_seconds)
        self.day_no += 1
        return self.days.budget

    def _land(self, endpoint: str, calls: DataFrame) -> int:
        """Append the raw responses and the call log, and return the number of successful calls."""
        metadata_columns = {"caller_id": lit(1), "landed_at": current_timestamp()}
        self.warehouse.append(
            RESPONSES_BY_ENDPOINT[endpoint], calls.withColumns(metadata_columns)
        )
        call_log = calls.withColumns(
            {
                "endpoint": lit(endpoint),
                "call_no": col("call_id"),
                "day_no": lit(self.day_no),
                "succeeded": is_successful_response(col("http_status"), col("body")),
            }
        )
        self.warehouse.append(FIRST_PULL_CALLS, call_log)
        return call_log.filter("succeeded").count()

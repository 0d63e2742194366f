"""Fetch player counts and achievements from the services, within each credential's rate limit."""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    current_timestamp,
    desc,
    desc_nulls_last,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from trophylake.functions.payloads import is_successful_response, is_down, is_throttled
from trophylake.operators.ordered import position, scan_in_order
from trophylake.operators.skew import salted_join
from trophylake.plans.calls import readings, parse_player_responses
from trophylake.plans.lookups import (
    filter_named_games,
    pending_lookups,
    get_peak_player_counts,
)
from trophylake.plans.run_metrics import record_metrics
from trophylake.session import run_concurrently
from trophylake.settings import DAILY_CALL_LIMIT
from trophylake.sources.inputs import union_calls_by_endpoint
from trophylake.sources.services import ServiceResponse, call_service
from trophylake.sources.storage import materialize, delete_materialized
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import PLAYER_RESPONSES, RESPONSES_BY_ENDPOINT

log = logging.getLogger(__name__)

# Maximum number of times a run assigns a lookup to a credential before deferring it to the next run.
_MAX_ASSIGNMENT_ROUNDS = 3


@dataclass(frozen=True)
class Pace:
    """Concurrency and rate limit settings for service calls.

    Responses are landed in batches of up to ``calls_per_wave`` calls per credential, which bounds
    data loss if a run is interrupted. Calls made by a lost task or an interrupted batch are not
    recorded, so ``reserve`` calls of each credential's quota are held back to cover them.
    """

    workers: int = 8
    pause_seconds: float = 0.0
    daily_limit: int = DAILY_CALL_LIMIT
    calls_per_wave: int = 4_000
    reserve: int = 4_000


def enrich_with_counts(
    catalog: DataFrame, lookup: Callable[[int], str], workers: int = 8
) -> DataFrame:
    """Enrich each named catalogue row with the player count parsed from ``lookup(appid)``.

    ``outcome`` is ``ok``, ``no_count``, or ``failed`` if the lookup raised or did not return a
    JSON object. The count is 0 unless the outcome is ``ok``. Each distinct game is looked up once.
    """
    games = filter_named_games(catalog).select("appid", "name")
    responses = call_service(
        games.select("appid").distinct(),
        lambda appid: ServiceResponse(200, lookup(appid)),
        workers,
    )
    outcome = col("outcome")
    player_counts = parse_player_responses(responses).select(
        "appid",
        when(outcome == "ok", "ok")
        .when(outcome.isin("no_count", "bad_count"), "no_count")
        .otherwise("failed")
        .alias("outcome"),
        coalesce("parsed_count", lit(0)).alias("player_count"),
    )
    return salted_join(games, materialize(player_counts), ["appid"])


def read_landed_calls(warehouse: Warehouse) -> DataFrame:
    """Read the calls from both response tables, creating the tables if they do not exist."""
    for table in RESPONSES_BY_ENDPOINT.values():
        warehouse.create(table)
    return union_calls_by_endpoint(
        {
            endpoint: warehouse.read(table)
            for endpoint, table in RESPONSES_BY_ENDPOINT.items()
        }
    )


def land_calls(warehouse: Warehouse, calls: DataFrame) -> None:
    """Append materialized calls to the response table for their ``endpoint``."""
    landed_calls = calls.withColumn("landed_at", current_timestamp())
    append_tasks = [
        partial(
            warehouse.append, table, landed_calls.filter(col("endpoint") == endpoint)
        )
        for endpoint, table in RESPONSES_BY_ENDPOINT.items()
    ]
    run_concurrently(warehouse.spark, *append_tasks)


def get_remaining_quota(
    calls: DataFrame, caller_ids: Sequence[int], rate_limit: Pace
) -> dict[int, int]:
    """Return each credential's remaining quota after deducting the reserve and its calls in the last 24 hours."""
    window_start = datetime.now(timezone.utc) - timedelta(hours=24)
    recent_calls = calls.filter(
        (col("fetched_at") > window_start) & col("caller_id").isin(list(caller_ids))
    )
    used_quota = dict(
        recent_calls.groupBy("caller_id")
        .agg(count_distinct("endpoint", "call_id"))
        .collect()
    )
    return {
        caller: max(
            0, rate_limit.daily_limit - rate_limit.reserve - used_quota.get(caller, 0)
        )
        for caller in caller_ids
    }


def build_call_queue(pending: DataFrame, player_calls: DataFrame) -> DataFrame:
    """Assign each pending lookup a 1-based queue position in ``place``.

    Lookups with the fewest attempts go first, so that games that always fail cannot exhaust the daily quota.
    Ties are ordered by endpoint (player counts before achievements), then by descending peak player count.
    """
    lookups = pending.select("attempts", "endpoint", "appid").join(
        get_peak_player_counts(readings(player_calls)), "appid", "left"
    )
    order_by = ["attempts", desc("endpoint"), desc_nulls_last("players"), "appid"]
    return scan_in_order(lookups, [], order_by, place=position()).select(
        "place", "endpoint", "appid"
    )


def allocate_calls_evenly(num_calls: int, limits: dict[int, int]) -> dict[int, int]:
    """Allocate up to ``num_calls`` calls across credentials as evenly as their limits allow."""
    allocations = {}
    for caller in sorted(limits, key=limits.get):
        allocations[caller] = min(
            limits[caller], math.ceil(num_calls / (len(limits) - len(allocations)))
        )
        num_calls -= allocations[caller]
    return {
        caller: allocation for caller, allocation in allocations.items() if allocation
    }


def fetch_responses(
    warehouse: Warehouse,
    catalog: DataFrame,
    service: Callable[..., ServiceResponse],
    caller_ids: Sequence[int],
    rate_limit: Pace | None = None,
    answered_since: datetime | None = None,
) -> DataFrame:
    """Run the pending lookups, land the raw responses and return the calls made by this run.

    The service is called as ``service(endpoint=..., appid=..., caller_id=...)``. A lookup is pending
    until it has a successful landed response, fetched at or after ``answered_since`` if given. Player
    counts are fetched first, so that achievement lookups are prioritized by the new counts. Remaining
    lookups are deferred to the next run and counted as ``lookups_owed`` in ``ops.run_metrics``.
    """
    if not caller_ids:
        raise ValueError("at least one credential is needed")
    rate_limit = rate_limit or Pace()
    landed_calls = read_landed_calls(warehouse)
    last_call_id = landed_calls.agg(F.max("call_id")).first()[0] or 0
    recent_calls = (
        landed_calls.filter(col("fetched_at") >= answered_since)
        if answered_since
        else landed_calls
    )
    pending = materialize(pending_lookups(catalog, recent_calls))

    run = _FetchRun(
        warehouse,
        service,
        rate_limit,
        get_remaining_quota(landed_calls, caller_ids, rate_limit),
        last_call_id,
    )
    is_first_player_lookup = (col("endpoint") == "players") & (col("attempts") == 0)
    disabled_callers = run.work_off(
        pending.filter(is_first_player_lookup)
    ) | run.work_off(pending.filter(~is_first_player_lookup))
    metrics = {
        "calls": run.last_call_id - last_call_id,
        "lookups_owed": pending.count() - run.answered,
    }
    record_metrics(
        warehouse, "fetch", {**metrics, "credentials_retired": len(disabled_callers)}
    )
    delete_materialized(pending)
    return read_landed_calls(warehouse).filter(col("call_id") > last_call_id)


@dataclass
class _FetchRun:
    """State of a single fetch run: its progress and each credential's remaining quota."""

    warehouse: Warehouse
    service: Callable[..., ServiceResponse]
    pace: Pace
    allowance: dict[int, int]
    last_call_id: int
    answered: int = 0

    def work_off(self, lookups: DataFrame) -> set[int]:
        """Process lookups in batches split across credentials, and return the credentials that were disabled.

        A credential is disabled when the service is unavailable for all of its calls in a batch. Its
        failed lookups, and any throttled lookups, are then retried with the remaining credentials.
        """
        disabled_callers: set[int] = set()
        for _ in range(_MAX_ASSIGNMENT_ROUNDS):
            queue = materialize(
                build_call_queue(lookups, self.warehouse.read(PLAYER_RESPONSES))
            )
            base_call_id = self.last_call_id
            queue_size = queue.count()
            needs_retry = False
            while allocations := allocate_calls_evenly(
                base_call_id + queue_size - self.last_call_id,
                self._limits(disabled_callers),
            ):
                healthy_callers, was_throttled = self._wave(
                    queue, self.last_call_id - base_call_id, allocations
                )
                disabled_callers |= allocations.keys() - healthy_callers
                needs_retry |= was_throttled or allocations.keys() != healthy_callers
            delete_materialized(queue)
            if not needs_retry or not any(self._limits(disabled_callers).values()):
                break
            status = col("http_status")
            calls = read_landed_calls(self.warehouse).filter(
                col("call_id") > base_call_id
            )
            retryable_calls = calls.filter(
                is_throttled(status)
                | (is_down(status) & col("caller_id").isin(list(disabled_callers)))
            )
            lookups = lookups.join(retryable_calls, ["endpoint", "appid"], "left_semi")
        if disabled_callers:
            log.warning(
                "the service was down for the credentials %s", sorted(disabled_callers)
            )
        return disabled_callers

    def _limits(self, disabled_callers: set[int]) -> dict[int, int]:
        active_quotas = {
            caller: quota
            for caller, quota in self.allowance.items()
            if caller not in disabled_callers
        }
        return {
            caller: min(quota, self.pace.calls_per_wave)
            for caller, quota in active_quotas.items()
        }

    def _wave(
        self, queue: DataFrame, offset: int, allocations: dict[int, int]
    ) -> tuple[set[int], bool]:
        """Execute and land one batch of calls, skipping the first ``offset`` queue entries.

        Returns the credentials for which the service was available, and whether any call was throttled.
        """
        service = self.service
        batch_size = sum(allocations.values())
        status = col("http_status")
        batch = queue.filter(
            col("place").between(offset + 1, offset + batch_size)
        ).withColumn("call_no", col("place") - offset)
        call_id = (col("call_no") + self.last_call_id).alias("call_id")
        requests = _assign_callers(batch, allocations).select(
            call_id, "endpoint", "appid", "caller_id"
        )
        responses = call_service(
            requests,
            lambda call_id, **request: service(**request),
            self.pace.workers,
            self.pace.pause_seconds,
        )
        observation = Observation()
        calls = materialize(
            responses.observe(
                observation,
                collect_set(when(~is_down(status), col("caller_id"))).alias("served"),
                count_if(is_throttled(status)).alias("throttled"),
                count_if(is_successful_response(status, col("body"))).alias("answered"),
            )
        )
        land_calls(self.warehouse, calls)
        delete_materialized(calls)
        self.allowance = {
            caller: quota - allocations.get(caller, 0)
            for caller, quota in self.allowance.items()
        }
        self.last_call_id += batch_size
        self.answered += observation.get["answered"]
        log.info("landed %d calls", batch_size)
        return set(observation.get["served"]), observation.get["throttled"] > 0


def _assign_callers(queue: DataFrame, allocations: dict[int, int]) -> DataFrame:
    """Assign a contiguous ``call_no`` range to each credential, dropping calls beyond the last range.

    The range join runs as an equi-join on bins sized to the largest range, so its cost does not grow
    with the number of credentials.
    """
    boundaries = list(accumulate(allocations.values(), initial=0))
    ranges = pa.table(
        {
            "caller_id": list(allocations),
            "after": boundaries[:-1],
            "through": boundaries[1:],
        }
    )
    call_no = col("call_no")
    lower_bound = col("after")
    upper_bound = col("through")
    bin_size = max(allocations.values())
    bins = explode(
        sequence(floor(lower_bound / bin_size), floor(upper_bound / bin_size))
    )
    return (
        queue.withColumn("block", floor(call_no / bin_size))
        .join(
            queue.sparkSession.createDataFrame(ranges).withColumn("block", bins),
            "block",
        )
        .filter((call_no > lower_bound) & (call_no <= upper_bound))
    )

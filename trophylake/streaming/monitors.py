"""Live tables built directly from the API response streams: player counts, call health and silver.

Responses can arrive weeks late and must still be included, so no watermark is set. The state store keeps
one small entry per distinct call and one per key; each micro-batch emits only the keys it updated.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from trophylake.functions.payloads import is_error, is_throttled
from trophylake.functions.utc import MICROS_PER_HOUR, micros_between, utc_hour
from trophylake.plans.calls import (
    CALL_ORDER,
    get_calls_with_lists,
    explode_achievement_lists,
    readings,
)
from trophylake.plans.silver import exceeds_min_players
from trophylake.settings import DEFAULT_RULE, SilverRule
from trophylake.sources.inputs import union_calls_by_endpoint
from trophylake.sources.warehouse import Warehouse
from trophylake.streaming.feed import CATCH_UP_TRIGGER, Cadence, StreamingJobContext
from trophylake.streaming.live_table import LiveTable
from trophylake.tables import (
    ACHIEVEMENT_RESPONSES,
    PLAYER_RESPONSES,
    RESPONSES_BY_ENDPOINT,
    Table,
)

LIVE_PLAYER_COUNTS = Table(
    "live",
    "player_counts",
    "appid bigint, player_count bigint, counted_at timestamp, peak_players bigint, peak_at timestamp, readings bigint",
)
LIVE_CALL_HEALTH = Table(
    "live",
    "call_health",
    "endpoint string, caller_id bigint, hour_start timestamp, calls bigint, no_reply bigint, throttled bigint, "
    "other_errors bigint, late_calls bigint",
)
LIVE_SILVER = Table(
    "live",
    "silver_achievements",
    "appid bigint, list_index int, achievement_name string, percentage double, player_count bigint",
)


def stream_latest_player_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cadence: Cadence = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each game's latest and peak player counts; a late-arriving reading never replaces a newer count."""
    context = StreamingJobContext(
        "latest_player_counts", warehouse or Warehouse.scratch(spark), data_dir, cadence
    )
    peak_order = struct("player_count", -unix_micros("fetched_at"))
    player_stats = (
        context.drop_copies(
            readings(context.read(PLAYER_RESPONSES)), ["call_id"], PLAYER_RESPONSES
        )
        .groupBy("appid")
        .agg(
            max_by("player_count", struct(*CALL_ORDER)).alias("player_count"),
            F.max("fetched_at").alias("counted_at"),
            F.max("player_count").alias("peak_players"),
            max_by("fetched_at", peak_order).alias("peak_at"),
            count("*").alias("readings"),
        )
    )
    live_table = LiveTable(context.warehouse, LIVE_PLAYER_COUNTS, ("appid",))
    context.run(player_stats, live_table.upsert, "update")
    return live_table.read()


def stream_hourly_call_health(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cadence: Cadence = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain counts of calls, failures, throttled calls and late responses per endpoint, caller and UTC hour.

    A response is late if it landed more than an hour after the call; it still counts toward the hour of the call.
    """
    context = StreamingJobContext(
        "hourly_call_health", warehouse or Warehouse.scratch(spark), data_dir, cadence
    )
    status = col("http_status")
    calls = union_calls_by_endpoint(
        {
            endpoint: context.read(table)
            for endpoint, table in RESPONSES_BY_ENDPOINT.items()
        }
    )
    hourly_stats = (
        context.drop_copies(
            calls.drop("appid", "body"),
            ["endpoint", "call_id"],
            *RESPONSES_BY_ENDPOINT.values()
        )
        .groupBy("endpoint", "caller_id", utc_hour("fetched_at").alias("hour_start"))
        .agg(
            count("*").alias("calls"),
            count_if(status.isNull()).alias("no_reply"),
            count_if(is_throttled(status)).alias("throttled"),
            count_if(is_error(status) & ~is_throttled(status)).alias("other_errors"),
            count_if(micros_between("fetched_at", "landed_at") > MICROS_PER_HOUR).alias(
                "late_calls"
            ),
        )
    )
    live_table = LiveTable(
        context.warehouse, LIVE_CALL_HEALTH, ("endpoint", "caller_id", "hour_start")
    )
    context.run(hourly_stats, live_table.upsert, "update")
    return live_table.read()


def stream_silver_from_responses(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rule: SilverRule = DEFAULT_RULE,
    cadence: Cadence = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain a live silver table from both response streams, upserting games that qualify and deleting the rest.

    A single aggregation over their union keeps each game's latest player count and achievement list.
    A stream-stream join would have to keep every response in state.
    """
    context = StreamingJobContext(
        "silver_from_responses",
        warehouse or Warehouse.scratch(spark),
        data_dir,
        cadence,
    )
    context.warehouse.pin(context.name, **asdict(rule))
    responses = readings(context.read(PLAYER_RESPONSES)).unionByName(
        get_calls_with_lists(context.read(ACHIEVEMENT_RESPONSES)),
        allowMissingColumns=True,
    )
    latest_exprs = [
        max_by(name, when(col(name).isNotNull(), struct(*CALL_ORDER))).alias(name)
        for name in ("player_count", "elements")
    ]
    qualifies = coalesce(
        exceeds_min_players(rule)
        & (array_size("elements") >= max(1, rule.min_achievements)),
        lit(False),
    )
    # A game that does not qualify gets a single null element, which explodes into its tombstone row.
    elements = when(qualifies, col("elements")).otherwise(array(lit(None)))
    latest_lists = (
        responses.groupBy("appid")
        .agg(*latest_exprs)
        .withColumns({"is_removed": ~qualifies, "elements": elements})
    )
    live_table = LiveTable(context.warehouse, LIVE_SILVER, ("appid",))
    context.run(explode_achievement_lists(latest_lists), live_table.upsert, "update")
    return live_table.read()

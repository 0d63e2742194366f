"""API call health reports: outcomes, quota usage and outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnull,
    lit,
    min_by,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from trophylake.functions.payloads import is_successful_response, is_down, is_throttled
from trophylake.functions.utc import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    micros_between,
    utc_date,
)
from trophylake.operators.ordered import running_sum, scan_in_order
from trophylake.operators.skew import salted_join
from trophylake.plans.achievements import unreadable_percents
from trophylake.plans.calls import (
    CALL_ORDER,
    parse_achievement_responses,
    parse_player_responses,
)
from trophylake.settings import DAILY_CALL_LIMIT
from trophylake.sources.inputs import read_all_calls, read_input
from trophylake.sources.storage import materialize
from trophylake.tables import ACHIEVEMENT_RESPONSES, PLAYER_RESPONSES

MIN_OUTAGE_CALLS = 3

_OUTAGE_RUN_KEYS = ["endpoint", "caller_id", "run"]


def player_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each player count call, distinguishing true zeros from failures that are stored as 0.

    ``outcome`` is ``no_reply``, ``http_error``, ``bad_body``, ``no_count``, ``bad_count`` or ``ok``.
    """
    calls = parse_player_responses(read_input(spark, data_dir, PLAYER_RESPONSES))
    outcomes = calls.select("call_id", "appid", "outcome", "parsed_count").distinct()
    return outcomes.withColumn("player_count", coalesce("parsed_count", lit(0)))


def achievement_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each achievement call and profile its list, distinguishing failures from games without achievements.

    ``outcome`` is ``no_reply``, ``http_error``, ``bad_body``, ``no_list``, ``empty_list`` or ``ok``.
    The counts are null when the response has no list.
    """
    elements = col("elements")
    calls = parse_achievement_responses(
        read_input(spark, data_dir, ACHIEVEMENT_RESPONSES)
    )
    metrics = {
        "list_length": array_size(elements),
        "unnamed": array_size(F.filter(elements["name"], isnull)),
        "missing_percents": array_size(F.filter(elements["percent"], isnull)),
        "bad_percents": unreadable_percents(elements),
    }
    metric_cols = [expr.cast("bigint").alias(name) for name, expr in metrics.items()]
    return calls.select("call_id", "appid", "outcome", *metric_cols).distinct()


def call_quota_usage(
    spark: SparkSession, data_dir: str, daily_limit: int = DAILY_CALL_LIMIT
) -> DataFrame:
    """Report usage of the rolling 24-hour call quota per credential and UTC date, across both services.

    Each call increments its caller's count when made and decrements it exactly 24 hours later. The
    sliding window count is therefore a running sum, so even a hot caller is split across tasks.
    """
    calls = (
        read_all_calls(spark, data_dir)
        .select("endpoint", "caller_id", *CALL_ORDER, "http_status")
        .distinct()
    )
    counts_by_timestamp = calls.groupBy(
        "caller_id", unix_micros("fetched_at").alias("instant")
    ).agg(
        count("*").alias("calls"),
        count_if(is_throttled(col("http_status"))).alias("throttled"),
    )
    call_and_expiry_events = stack(
        lit(2), "instant", "calls", col("instant") + MICROS_PER_DAY, -col("calls")
    )
    deltas = counts_by_timestamp.select(
        "caller_id", "throttled", call_and_expiry_events.alias("instant", "calls")
    )
    rolling_counts = scan_in_order(
        deltas, ["caller_id"], ["instant", "calls"], load=running_sum(col("calls"))
    )
    return (
        rolling_counts.filter(col("calls") > 0)
        .groupBy("caller_id", utc_date(timestamp_micros("instant")).alias("call_date"))
        .agg(
            F.sum("calls").alias("calls"),
            F.max("load").alias("peak_24h"),
            F.sum(when(col("load") > daily_limit, col("calls")).otherwise(0)).alias(
                "calls_over_limit"
            ),
            F.sum("throttled").alias("throttled"),
        )
    )


def call_outages(
    spark: SparkSession, data_dir: str, min_calls: int = MIN_OUTAGE_CALLS
) -> DataFrame:
    """Find runs of at least ``min_calls`` consecutive calls in which a service was down for a caller."""
    runs = (
        find_outage_runs(read_all_calls(spark, data_dir))
        .groupBy(*_OUTAGE_RUN_KEYS)
        .agg(
            min_by("call_id", struct(*CALL_ORDER)).alias("first_call_id"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("calls"),
            count_distinct("appid").alias("games"),
        )
    )
    outages = runs.filter(col("calls") >= min_calls)
    return outages.select(
        "endpoint",
        "first_call_id",
        "caller_id",
        "started_at",
        "ended_at",
        "calls",
        "games",
    )


def outage_retry_list(
    spark: SparkSession, data_dir: str, min_calls: int = MIN_OUTAGE_CALLS
) -> DataFrame:
    """List the lookups that failed during an outage and have not succeeded since.

    ``lost_calls`` counts a game's calls made during outages. A call succeeds only if it returns a
    JSON object without an error. ``last_served_at`` is the time of the last successful call, and
    ``age_hours`` is measured from then to the latest call overall; both are null if no call succeeded.
    """
    calls = read_all_calls(spark, data_dir)
    failed_calls = materialize(find_outage_runs(calls))
    outages = (
        failed_calls.groupBy(*_OUTAGE_RUN_KEYS)
        .count()
        .filter(col("count") >= min_calls)
    )
    failed_lookups = (
        salted_join(failed_calls, outages, _OUTAGE_RUN_KEYS, "left_semi")
        .groupBy("endpoint", "appid")
        .agg(count("*").alias("lost_calls"), F.max("fetched_at").alias("last_lost_at"))
    )
    successful_calls = calls.filter(
        is_successful_response(col("http_status"), col("body"))
    )
    latest_successes = successful_calls.groupBy("endpoint", "appid").agg(
        F.max("fetched_at").alias("last_served_at")
    )
    is_recovered = coalesce(col("last_served_at") >= col("last_lost_at"), lit(False))
    age_hours = floor(
        micros_between("last_served_at", calls.agg(F.max("fetched_at")).scalar())
        / MICROS_PER_HOUR
    )
    return (
        failed_lookups.join(latest_successes, ["endpoint", "appid"], "left")
        .filter(~is_recovered)
        .withColumn("age_hours", age_hours)
    )


def find_outage_runs(calls: DataFrame) -> DataFrame:
    """Return the distinct calls made while a service was down, with a ``run`` id for each caller's consecutive failures.

    The id is the number of preceding calls for which the service was up (gaps and islands).
    Duplicates change the ids but not the grouping, so only the failed calls are deduplicated.
    """
    is_down_col = is_down(col("http_status")).alias("is_down")
    flagged_calls = calls.select(
        "endpoint", "caller_id", *CALL_ORDER, "appid", is_down_col
    )
    is_up = (~col("is_down")).cast("int")
    runs = scan_in_order(
        flagged_calls, ["endpoint", "caller_id"], CALL_ORDER, run=running_sum(is_up)
    )
    return runs.filter("is_down").drop("is_down").distinct()

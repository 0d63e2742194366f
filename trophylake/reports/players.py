"""Reports on player counts over time, built from the raw API responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    floor,
    struct,
    unix_date,
)

from trophylake.functions.utc import MICROS_PER_SECOND, micros_between, utc_date
from trophylake.operators.ordered import (
    Scanner,
    last_non_null,
    apply_ordered_scans,
    with_rank,
)
from trophylake.operators.skew import detect_hot_keys, salted_join
from trophylake.plans.calls import CALL_ORDER, readings, parse_player_responses
from trophylake.settings import DEFAULT_RULE, SilverRule
from trophylake.sources.inputs import read_input
from trophylake.sources.storage import materialize
from trophylake.tables import ACHIEVEMENT_RESPONSES, PLAYER_RESPONSES


def false_zero_counts(
    spark: SparkSession, data_dir: str, rule: SilverRule = DEFAULT_RULE
) -> DataFrame:
    """Find games above the player threshold that silver would drop because their latest call failed and was stored as 0."""
    responses = parse_player_responses(read_input(spark, data_dir, PLAYER_RESPONSES))
    calls = materialize(responses.select("appid", *CALL_ORDER, "parsed_count"))
    is_failed = col("parsed_count").isNull()
    eligible_games = (
        calls.filter(~is_failed)
        .groupBy("appid")
        .agg(
            F.max(struct(struct(*CALL_ORDER).alias("call"), "parsed_count")).alias(
                "good"
            )
        )
        .filter(col("good.parsed_count") > rule.min_players)
    )
    return (
        salted_join(calls.filter(is_failed), eligible_games, ["appid"])
        .filter(struct(*CALL_ORDER) > col("good.call"))
        .groupBy(
            "appid",
            col("good.parsed_count").alias("last_good_count"),
            col("good.call.fetched_at").alias("last_good_at"),
        )
        .agg(
            count_distinct("call_id").alias("failed_calls"),
            F.max("fetched_at").alias("last_failed_at"),
        )
    )


def player_count_as_of_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each achievement call to the latest player count known at call time, and add that count's age.

    Readings and calls are unioned and ordered by time per game, with readings first on ties, and
    the last reading is forward-filled. This avoids comparing each call with every reading.
    """
    player_calls = read_input(spark, data_dir, PLAYER_RESPONSES)
    achievement_calls = read_input(spark, data_dir, ACHIEVEMENT_RESPONSES).select(
        "appid", *CALL_ORDER
    )
    reading = struct("player_count", col("fetched_at").alias("counted_at")).alias(
        "reading"
    )
    events = (
        readings(player_calls)
        .select("appid", *CALL_ORDER, reading)
        .unionByName(achievement_calls, allowMissingColumns=True)
        .withColumn("is_question", col("reading").isNull())
    )
    hot_keys = detect_hot_keys(
        player_calls.select("appid").union(achievement_calls.select("appid")), ["appid"]
    )
    matched = apply_ordered_scans(events, ["appid"], _lookup_readings_as_of, hot_keys)
    age_seconds = floor(
        micros_between("known.counted_at", "fetched_at") / MICROS_PER_SECOND
    )
    return matched.select(
        "call_id", "appid", "fetched_at", "known.*", age_seconds.alias("age_seconds")
    )


def daily_player_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's daily peak player count, its moving average over seven calendar days, and its daily rank.

    Failed calls and negative counts are excluded rather than treated as 0.
    """
    daily_stats = materialize(
        readings(read_input(spark, data_dir, PLAYER_RESPONSES))
        .filter(col("player_count") >= 0)
        .distinct()
        .groupBy("appid", utc_date("fetched_at").alias("reading_date"))
        .agg(
            count("*").alias("readings"),
            F.max("player_count").alias("peak_players"),
            avg("player_count").alias("avg_players"),
        )
    )
    hot_dates = detect_hot_keys(daily_stats, ["reading_date"])
    ranked = with_rank(
        daily_stats,
        "day_rank",
        ["reading_date"],
        "peak_players",
        descending=True,
        hot=hot_dates,
    )
    # Each game has one row per date, so the window partition size is bounded by the number of dates.
    date_window = Window.partitionBy("appid").orderBy(unix_date("reading_date"))
    return ranked.select(
        *daily_stats.columns,
        avg("peak_players").over(date_window.rangeBetween(-6, 0)).alias("avg_peak_7d"),
        (
            col("peak_players")
            - F.max("peak_players").over(date_window.rangeBetween(-1, -1))
        ).alias("peak_change"),
        "day_rank",
    )


def _lookup_readings_as_of(events: DataFrame, scan: Scanner) -> DataFrame:
    order_cols = ["fetched_at", "is_question", "call_id"]
    return scan(
        events.distinct(), ["appid"], order_cols, known=last_non_null(col("reading"))
    ).filter("is_question")

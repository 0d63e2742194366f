"""Selection and prioritization of per-game API lookups within the daily call limit."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    floor,
    lit,
    log2,
    max_by,
    posexplode,
    struct,
    unix_seconds,
)

from trophylake.functions.payloads import is_successful_response
from trophylake.functions.tiers import popularity_band
from trophylake.functions.utc import MICROS_PER_HOUR, micros_between, utc_hour
from trophylake.operators.ordered import (
    group_size,
    position,
    running_sum,
    scan_in_order,
)
from trophylake.operators.skew import materialize_and_join
from trophylake.plans.calls import CALL_ORDER, get_latest_call_per_game
from trophylake.settings import DAILY_CALL_LIMIT
from trophylake.sources.inputs import read_all_calls, read_input
from trophylake.sources.storage import materialize
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import (
    ACHIEVEMENT_RESPONSES,
    BRONZE_CATALOG,
    BRONZE_PLAYER_COUNTS,
    RESPONSES_BY_ENDPOINT,
    Table,
)

PENDING_LOOKUPS = Table(
    "ops",
    "pending_lookups",
    "endpoint string, appid bigint, attempts bigint, last_attempt_at timestamp, last_status int",
)


def filter_named_games(catalog: DataFrame) -> DataFrame:
    """Return catalog rows eligible for lookup: those with a non-null ID and name. Duplicates are kept."""
    return catalog.filter(col("appid").isNotNull() & col("name").isNotNull())


def filter_counts_with_appid(player_counts: DataFrame) -> DataFrame:
    """Return player count rows eligible for achievement lookup: those with a non-null ID. Duplicates are kept."""
    return player_counts.filter(col("appid").isNotNull()).select(
        "appid", "name", "player_count"
    )


def get_peak_player_counts(player_counts: DataFrame) -> DataFrame:
    """Return each game's maximum player count as ``players``."""
    return player_counts.groupBy("appid").agg(F.max("player_count").alias("players"))


def limit_to_player_budget(catalog: DataFrame, budget: int) -> DataFrame:
    """Return the first ``budget`` named catalog rows, numbered by ``call_no`` in the order they were pulled."""
    order_by = ["pulled_at", "catalog_page", "appid", "name"]
    hour_bucket = unix_seconds(utc_hour("pulled_at"))
    earliest_rows = _prune_queue_to_budget(
        filter_named_games(catalog).select(*order_by), hour_bucket, lit(1), budget
    )
    return scan_in_order(earliest_rows, [], order_by, call_no=position()).filter(
        col("call_no") <= budget
    )


def limit_to_achievement_budget(
    player_counts: DataFrame, achievement_calls: DataFrame, budget: int
) -> DataFrame:
    """Select player count rows, most played first, until ``budget`` calls have succeeded."""
    outcomes = get_latest_call_per_game(
        achievement_calls, "http_status", "body"
    ).select(
        "appid",
        is_successful_response(col("http_status"), col("body")).alias("succeeded"),
    )
    candidates = materialize_and_join(
        filter_counts_with_appid(player_counts), outcomes, ["appid"], "left"
    ).fillna({"succeeded": False})
    cost = col("succeeded").cast("int")
    most_played = _prune_queue_to_budget(
        candidates, _descending_log2_bucket("player_count"), cost, budget
    )
    order_by = [desc_nulls_last("player_count"), "appid", asc_nulls_last("name")]
    ranked = scan_in_order(
        most_played, [], order_by, call_no=position(), budget_used=running_sum(cost)
    )
    return ranked.filter(col("budget_used") - cost < budget)


def build_daily_schedule(
    catalog: DataFrame, player_counts: DataFrame, calls_per_day: int
) -> DataFrame:
    """Assign a day and slot to both lookups for every named game. See ``lookup_day_schedule``."""
    games = (
        filter_named_games(catalog)
        .select("appid")
        .distinct()
        .join(get_peak_player_counts(player_counts), "appid", "left")
    )
    queue = scan_in_order(
        games,
        [],
        [desc_nulls_last("players"), "appid"],
        place=position(),
        games=group_size(),
    )
    days_per_endpoint = ceil(col("games") / calls_per_day)
    return queue.select(
        "*", posexplode(lit(list(RESPONSES_BY_ENDPOINT))).alias("turn", "endpoint")
    ).select(
        "endpoint",
        "appid",
        (col("turn") * days_per_endpoint + ceil(col("place") / calls_per_day))
        .cast("int")
        .alias("day_no"),
        ((col("place") - 1) % calls_per_day + 1).cast("int").alias("slot_no"),
    )


def pending_lookups(catalog: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the (``endpoint``, ``appid``) lookups for named games that have no successful response yet."""
    games = filter_named_games(catalog).select("appid").distinct()
    required_lookups = games.select(
        explode(lit(list(RESPONSES_BY_ENDPOINT))).alias("endpoint"), "appid"
    )
    is_successful = is_successful_response(col("http_status"), col("body")).alias(
        "answered"
    )
    attempt_stats = (
        calls.select("endpoint", "appid", *CALL_ORDER, "http_status", is_successful)
        .distinct()
        .groupBy("endpoint", "appid")
        .agg(
            bool_or("answered").alias("answered"),
            count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            max_by("http_status", struct(*CALL_ORDER)).alias("last_status"),
        )
    )
    lookups = required_lookups.join(
        attempt_stats, ["endpoint", "appid"], "left"
    ).fillna({"answered": False, "attempts": 0})
    return lookups.filter(~col("answered")).select(*PENDING_LOOKUPS.names)


def player_lookup_budget(
    spark: SparkSession, data_dir: str, budget: int = DAILY_CALL_LIMIT
) -> DataFrame:
    """List the catalog rows that fit the daily budget for player count calls. Failed calls also consume budget."""
    return limit_to_player_budget(
        read_input(spark, data_dir, BRONZE_CATALOG), budget
    ).select("call_no", "appid", "name")


def achievement_lookup_budget(
    spark: SparkSession, data_dir: str, budget: int = DAILY_CALL_LIMIT
) -> DataFrame:
    """List the most played games that fit the daily budget for achievement calls. Failed calls consume no budget."""
    player_counts = read_input(spark, data_dir, BRONZE_PLAYER_COUNTS)
    within_budget = limit_to_achievement_budget(
        player_counts, read_input(spark, data_dir, ACHIEVEMENT_RESPONSES), budget
    )
    return within_budget.select(
        "call_no", "appid", "name", "player_count", "succeeded", "budget_used"
    )


def lookup_day_schedule(
    spark: SparkSession, data_dir: str, budget: int = DAILY_CALL_LIMIT
) -> DataFrame:
    """Schedule both lookups for the whole catalog across days, most popular games first.

    All player count lookups come first, and the achievement lookups start on a new day.
    """
    catalog = read_input(spark, data_dir, BRONZE_CATALOG)
    return build_daily_schedule(
        catalog, read_input(spark, data_dir, BRONZE_PLAYER_COUNTS), budget
    )


def resume_pending_lookups(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the pending lookups so that a restart does not repeat successful calls."""
    pending = pending_lookups(
        read_input(spark, data_dir, BRONZE_CATALOG), read_all_calls(spark, data_dir)
    )
    return (warehouse or Warehouse.scratch(spark)).overwrite(PENDING_LOOKUPS, pending)


def stale_lookup_queue(
    spark: SparkSession, data_dir: str, budget: int = DAILY_CALL_LIMIT
) -> DataFrame:
    """Select which previously successful lookups to refresh within the daily call budget.

    ``age_hours`` is the time from a lookup's last successful response to the latest call overall.
    ``urgency`` is that age times the lower bound of the game's popularity band, so popular games
    are refreshed most often without starving the others.
    """
    calls = read_all_calls(spark, data_dir)
    successful_calls = calls.filter(
        is_successful_response(col("http_status"), col("body"))
    )
    age_micros = micros_between("answered_at", calls.agg(F.max("fetched_at")).scalar())
    lookups = materialize(
        successful_calls.groupBy("endpoint", "appid")
        .agg(F.max("fetched_at").alias("answered_at"))
        .join(
            get_peak_player_counts(read_input(spark, data_dir, BRONZE_PLAYER_COUNTS)),
            "appid",
            "left",
        )
        .withColumn("age_hours", floor(age_micros / MICROS_PER_HOUR))
        .withColumn(
            "urgency",
            col("age_hours") * coalesce(popularity_band(col("players")), lit(1)),
        )
    )
    most_urgent = _prune_queue_to_budget(
        lookups, _descending_log2_bucket("urgency"), lit(1), budget
    )
    queue = scan_in_order(
        most_urgent, [], [desc("urgency"), "appid", "endpoint"], call_no=position()
    )
    within_budget = queue.filter(col("call_no") <= budget)
    return within_budget.select(
        "call_no", "endpoint", "appid", "answered_at", "age_hours", "urgency"
    )


def _descending_log2_bucket(col_name: str) -> Column:
    """Bucket values by power of two, largest first. Nulls and values below 1 sort last."""
    return coalesce(-floor(log2(col_name)), lit(1))


def _prune_queue_to_budget(
    queue: DataFrame, bucket: Column, cost: Column, budget: int
) -> DataFrame:
    """Keep rows up to and including the bucket that exhausts the budget, to avoid sorting the rest.

    ``bucket`` must be a low-cardinality expression consistent with the queue's sort order.
    """
    bucket_costs = queue.groupBy(bucket.alias("stage")).agg(F.sum(cost).alias("cost"))
    cumulative_costs = bucket_costs.withColumn(
        "spent", F.sum("cost").over(Window.orderBy("stage"))
    )
    cutoff_bucket = (
        cumulative_costs.filter(col("spent") >= budget).agg(F.min("stage")).first()[0]
    )
    return queue if cutoff_bucket is None else queue.filter(bucket <= cutoff_bucket)

"""Gold tables updated incrementally as achievement rows are appended to bronze."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from trophylake.operators.skew import salted_join
from trophylake.plans.current import clean_lists
from trophylake.plans.gold import rank_top_n, filter_unlocked
from trophylake.plans.incremental import IncrementalSilverFilter
from trophylake.plans.silver import filter_by_min_players
from trophylake.settings import DEFAULT_RULE, SilverRule
from trophylake.sources.storage import cached
from trophylake.sources.warehouse import Warehouse
from trophylake.streaming.feed import CATCH_UP_TRIGGER, Cadence, StreamingJobContext
from trophylake.streaming.live_table import LiveTable
from trophylake.tables import BRONZE_ACHIEVEMENTS, GOLD_SUMMARY, Table

# Per-title summary of rows passing the player count filter, whether or not the game qualifies for silver yet.
TITLE_TOTALS = Table("live", "title_totals", f"{GOLD_SUMMARY.columns}, played bigint")
LIVE_SUMMARY = Table("live", GOLD_SUMMARY.name, GOLD_SUMMARY.columns)
LIVE_LEADERBOARD = Table(
    "live",
    "hardest_board",
    "rank_no int, appid bigint, achievement_name string, percentage double",
)

_TITLE_KEYS = ("appid", "game_name")


def aggregate_running_title_totals(
    context: StreamingJobContext, rule: SilverRule
) -> DataFrame:
    """Summarize the bronze stream per game and title; ``played`` counts rows passing the player count filter.

    Streaming does not support exact distinct counts, so achievement names are deduplicated and then counted.
    """
    filtered_df = filter_by_min_players(context.read(BRONZE_ACHIEVEMENTS), rule)
    achievement_names = filtered_df.select(*_TITLE_KEYS, "achievement_name")
    distinct_names = context.drop_copies(
        achievement_names, achievement_names.columns, BRONZE_ACHIEVEMENTS
    )
    return (
        filtered_df.select(*_TITLE_KEYS, "percentage", "player_count")
        .unionByName(distinct_names, allowMissingColumns=True)
        .groupBy(*_TITLE_KEYS)
        .agg(
            count("achievement_name").alias("total_achievements"),
            avg("percentage").alias("avg_completion_percent"),
            F.min("percentage").alias("hardest_achievement_percent"),
            F.max("percentage").alias("easiest_achievement_percent"),
            F.max("player_count").alias("player_count"),
            count("player_count").alias("played"),
        )
    )


def stream_gold_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rule: SilverRule = DEFAULT_RULE,
    cadence: Cadence = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the gold summary from the bronze stream, including all of a game's rows once it qualifies for silver."""
    context = StreamingJobContext(
        "gold_summary", warehouse or Warehouse.scratch(spark), data_dir, cadence
    )
    context.warehouse.pin(context.name, **asdict(rule))
    totals_table = LiveTable(context.warehouse, TITLE_TOTALS, _TITLE_KEYS)
    summary_table = LiveTable(context.warehouse, LIVE_SUMMARY, _TITLE_KEYS)

    def process_batch(changed_titles: DataFrame, batch_id: int) -> None:
        changed_appids = (
            totals_table.upsert(changed_titles, batch_id).select("appid").distinct()
        )
        with cached(totals_table.read(changed_appids)) as title_totals:
            game_row_counts = title_totals.groupBy("appid").agg(
                F.sum("played").alias("rows")
            )
            qualifying_games = game_row_counts.filter(
                col("rows") >= rule.min_achievements
            )
            summary_table.upsert(
                salted_join(title_totals, qualifying_games, ["appid"], "left_semi"),
                batch_id,
            )

    context.run(aggregate_running_title_totals(context, rule), process_batch, "update")
    return summary_table.read()


def stream_hardest_top100(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rule: SilverRule = DEFAULT_RULE,
    cadence: Cadence = CATCH_UP_TRIGGER,
    size: int = 100,
) -> DataFrame:
    """Maintain a leaderboard of the ``size`` rarest distinct achievements in silver as bronze rows arrive.

    Silver is append-only, so rows that drop off the leaderboard can be discarded: each batch only
    ranks the previous leaderboard together with the rows that newly qualify for silver.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.create(LIVE_LEADERBOARD)
    silver_filter = IncrementalSilverFilter(warehouse, "board", rule)

    def update_leaderboard(new_silver_df: DataFrame) -> None:
        leaderboard = warehouse.read(LIVE_LEADERBOARD)
        cutoff = (
            leaderboard.filter(col("rank_no") == size).select("percentage").scalar()
        )
        new_candidates = filter_unlocked(new_silver_df).filter(
            col("percentage") <= coalesce(cutoff, lit(100.0))
        )
        candidates = clean_lists(
            leaderboard.unionByName(new_candidates, allowMissingColumns=True)
        )
        warehouse.overwrite(
            LIVE_LEADERBOARD,
            rank_top_n(candidates, ["percentage", "appid", "achievement_name"], size),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver_filter.fold(batch_id)
        silver_filter.admit(batch_id, batch_df, update_leaderboard)

    context = StreamingJobContext("hardest_board", warehouse, data_dir, cadence)
    warehouse.pin(context.name, **asdict(rule), size=size)
    context.run(
        filter_by_min_players(context.read(BRONZE_ACHIEVEMENTS), rule), process_batch
    )
    return warehouse.read(LIVE_LEADERBOARD)

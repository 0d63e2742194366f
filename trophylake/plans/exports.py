"""Dashboard extracts: a CSV export of the hardest achievements and a stratified sample of silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, xxhash64

from trophylake.functions.tiers import popularity_band, rarity
from trophylake.operators.ordered import group_size, position, scan_in_order
from trophylake.operators.skew import broadcast_or_salted_join
from trophylake.plans.gold import filter_unlocked
from trophylake.plans.silver import (
    filter_by_min_players,
    aggregate_silver_games,
    silver_rows,
)
from trophylake.settings import DEFAULT_RULE, SilverRule
from trophylake.sources.csv_files import read_csv, write_csv
from trophylake.sources.inputs import read_input
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import (
    ACHIEVEMENT_COLUMNS,
    BRONZE_ACHIEVEMENTS,
    GOLD_HARDEST,
    Table,
)

SAMPLED_GAMES = Table(
    "extracts",
    "sampled_games",
    "appid bigint, band_low int, silver_rows bigint, weight double",
)
SAMPLED_ACHIEVEMENTS = Table("extracts", "sampled_achievements", ACHIEVEMENT_COLUMNS)


def draw_games(
    achievements: DataFrame,
    rule: SilverRule = DEFAULT_RULE,
    seed: int = 0,
    downsample_factor: int = 10,
) -> DataFrame:
    """Sample one in ``downsample_factor`` silver games from each popularity band, rounding up.

    ``weight`` is the number of games that each sampled game represents. Games are ranked by a seeded
    hash of ``appid``, so the sample does not depend on input row order.
    """
    games = aggregate_silver_games(
        achievements, rule, popularity_band(F.max("player_count")).alias("band_low")
    )
    hashed = games.withColumn("lot", xxhash64(lit(seed), "appid"))
    ranked = scan_in_order(
        hashed, ["band_low"], ["lot", "appid"], place=position(), games=group_size()
    )
    sample_size = ceil(col("games") / downsample_factor)
    sampled = ranked.filter(col("place") <= sample_size).withColumn(
        "weight", col("games") / sample_size
    )
    return sampled.select(*SAMPLED_GAMES.names)


def sample_games_by_popularity(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rule: SilverRule = DEFAULT_RULE,
    seed: int = 0,
) -> DataFrame:
    """Write a reproducible 10% sample of silver games, stratified by popularity band, along with their silver rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    achievements = read_input(spark, data_dir, BRONZE_ACHIEVEMENTS)
    sampled_games = warehouse.overwrite(
        SAMPLED_GAMES, draw_games(achievements, rule, seed)
    )
    eligible_rows = filter_by_min_players(achievements, rule).select(
        *SAMPLED_ACHIEVEMENTS.names
    )
    warehouse.overwrite(
        SAMPLED_ACHIEVEMENTS,
        broadcast_or_salted_join(
            eligible_rows, sampled_games.select("appid"), ["appid"], "left_semi"
        ),
    )
    return sampled_games


def export_dashboard_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rule: SilverRule = DEFAULT_RULE,
) -> DataFrame:
    """Export all unlocked silver achievements as CSV, partitioned by rarity, and return the rows read back.

    Overwrites the files in ``<warehouse>/dashboard/hardest_achievements``.
    """
    output_dir = (warehouse or Warehouse.scratch(spark)).folder(
        "dashboard", GOLD_HARDEST.name
    )
    unlocked = filter_unlocked(
        silver_rows(read_input(spark, data_dir, BRONZE_ACHIEVEMENTS), rule)
    )
    write_csv(
        unlocked.withColumn("rarity", rarity(col("percentage"))), output_dir, "rarity"
    )
    return read_csv(spark, output_dir, f"{GOLD_HARDEST.columns}, rarity string")

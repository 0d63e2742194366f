"""Game and achievement difficulty reports, based on each game's current achievement list.

The current list comes from a game's latest pull, cleaned as in ``plans.current``. Unlike silver, it
is deduplicated and has no player threshold unless a report states otherwise.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    lit,
    log1p,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from trophylake.functions.text import normalize_studio_name
from trophylake.functions.tiers import RARITIES, price_band, rarity
from trophylake.operators.ordered import position, scan_in_order, with_rank
from trophylake.operators.skew import detect_hot_keys
from trophylake.plans.current import (
    current_catalog,
    get_current_player_counts,
    current_lists,
    summarize_current_lists,
)
from trophylake.plans.gold import filter_unlocked
from trophylake.plans.silver import exceeds_min_players
from trophylake.settings import DEFAULT_RULE, SilverRule
from trophylake.sources.inputs import read_input
from trophylake.sources.storage import materialize
from trophylake.tables import BRONZE_ACHIEVEMENTS, BRONZE_CATALOG, BRONZE_PLAYER_COUNTS


def hardest_per_game(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """List the ``size`` rarest unlocked achievements of each game.

    Spark applies the limit within each task before the shuffle, so very long lists do not cause skew.
    """
    rarity_window = Window.partitionBy("appid").orderBy(
        "percentage", "achievement_name"
    )
    return (
        filter_unlocked(current_lists(read_input(spark, data_dir, BRONZE_ACHIEVEMENTS)))
        .select(
            "appid",
            row_number().over(rarity_window).alias("rank_no"),
            "achievement_name",
            "percentage",
        )
        .filter(col("rank_no") <= size)
    )


def hardest_games(
    spark: SparkSession, data_dir: str, rule: SilverRule = DEFAULT_RULE
) -> DataFrame:
    """Rank games with enough achievements by the number unlocked by under 1 percent of players."""
    games = summarize_current_lists(
        read_input(spark, data_dir, BRONZE_ACHIEVEMENTS),
        _count_unlocked_in_tier("ultra_rare"),
        _hardest_percent(),
    ).filter(
        (col("achievements") >= rule.min_achievements)
        & col("hardest_percent").isNotNull()
    )
    return scan_in_order(
        games, [], [desc("ultra_rare"), "hardest_percent", "appid"], rank_no=position()
    )


def easiest_full_completion(
    spark: SparkSession, data_dir: str, rule: SilverRule = DEFAULT_RULE
) -> DataFrame:
    """Rank games that pass the silver thresholds by their rarest achievement, which caps the full completion rate."""
    achievements = read_input(spark, data_dir, BRONZE_ACHIEVEMENTS)
    games = (
        summarize_current_lists(
            achievements,
            F.min(struct("percentage", "achievement_name")).alias("rarest"),
        )
        .join(get_current_player_counts(achievements), "appid")
        .filter(
            (col("achievements") >= rule.min_achievements) & exceeds_min_players(rule)
        )
        .select(
            "appid",
            "player_count",
            "achievements",
            col("rarest.percentage").alias("completion_ceiling"),
            col("rarest.achievement_name").alias("blocking_achievement"),
        )
    )
    ranked = with_rank(
        materialize(games), "rank_no", [], "completion_ceiling", descending=True
    )
    return ranked.select(*games.columns, "rank_no")


def rarity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each game's achievements by rarity tier, with a separate tier for those never unlocked."""
    return summarize_current_lists(
        read_input(spark, data_dir, BRONZE_ACHIEVEMENTS),
        count_if(col("percentage") == 0).alias("never_unlocked"),
        *[_count_unlocked_in_tier(tier) for tier in RARITIES],
    )


def achievement_rarity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each unlocked achievement by rarity within its game and across all games; ties share a rank."""
    achievements = materialize(
        filter_unlocked(current_lists(read_input(spark, data_dir, BRONZE_ACHIEVEMENTS)))
    )
    globally_ranked = with_rank(achievements, "global_rank", [], "percentage")
    ranked = with_rank(
        globally_ranked,
        "game_rank",
        ["appid"],
        "percentage",
        hot=detect_hot_keys(achievements, ["appid"]),
    )
    rarer_share = (col("global_rank") - 1) / achievements.agg(count("*")).scalar()
    return ranked.select(
        *achievements.columns,
        "game_rank",
        "global_rank",
        rarer_share.alias("rarer_share"),
    )


def developer_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate difficulty by developer, weighting games equally, and identify each developer's hardest game."""
    games = compute_game_difficulty(read_input(spark, data_dir, BRONZE_ACHIEVEMENTS))
    catalog = current_catalog(read_input(spark, data_dir, BRONZE_CATALOG))
    developers = catalog.select(
        "appid", normalize_studio_name(col("developer")).alias("developer")
    ).dropna()
    return aggregate_difficulty_by(games.join(developers, "appid"), "developer")


def owners_price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completion by owner range and price band, with all subtotals; a null dimension means all values."""
    achievements = read_input(spark, data_dir, BRONZE_ACHIEVEMENTS)
    games = summarize_current_lists(achievements, F.sum("percentage").alias("total"))
    catalog = current_catalog(read_input(spark, data_dir, BRONZE_CATALOG))
    sum_exprs = [F.sum(name).alias(name) for name in ("games", "achievements", "total")]
    cube = (
        games.join(catalog, "appid", "left")
        .withColumns(
            {
                "owners": coalesce("owners", lit("unknown")),
                "price_band": price_band(col("price")),
            }
        )
        .withColumn("games", lit(1))
        .cube("owners", "price_band")
        .agg(*sum_exprs)
    )
    # A cube over empty input has no rows, but dashboards still need the grand total.
    zero_row = spark.range(0, 1, 1, 1).select(
        lit(0).alias("games"), lit(0).alias("achievements")
    )
    totals = (
        cube.unionByName(zero_row, allowMissingColumns=True)
        .groupBy("owners", "price_band")
        .agg(*sum_exprs)
    )
    return totals.withColumn(
        "avg_completion_percent", try_divide("total", "achievements")
    ).drop("total")


def completion_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate completion with achievement count, playtime, reviews and the official player count.

    ``correlation`` is the Pearson correlation across games between the mean percentage and ``log1p`` of
    the ``factor`` value. Games with a null or negative value are excluded for that factor.
    """
    factors = ["achievements", "playtime", "positive", "negative", "players"]
    catalog = current_catalog(read_input(spark, data_dir, BRONZE_CATALOG))
    player_counts = get_current_player_counts(
        read_input(spark, data_dir, BRONZE_PLAYER_COUNTS)
    )
    games = (
        compute_game_difficulty(read_input(spark, data_dir, BRONZE_ACHIEVEMENTS))
        .join(catalog, "appid", "left")
        .join(
            player_counts.select("appid", col("player_count").alias("players")),
            "appid",
            "left",
        )
    )
    log_value = log1p("value")
    # The built-in corr fails the job if either column is constant.
    correlation = try_divide(
        covar_pop(log_value, "ease"), stddev_pop(log_value) * stddev_pop("ease")
    )
    return (
        games.unpivot("ease", factors, "factor", "value")
        .filter(col("value") >= 0)
        .groupBy("factor")
        .agg(count("*").alias("games"), correlation.alias("correlation"))
    )


def compute_game_difficulty(achievements: DataFrame) -> DataFrame:
    """Compute each game's current achievement count, mean percentage (``ease``) and ``hardest_percent``."""
    return summarize_current_lists(
        achievements, avg("percentage").alias("ease"), _hardest_percent()
    )


def aggregate_difficulty_by(games: DataFrame, group_col: str) -> DataFrame:
    """Aggregate ``compute_game_difficulty`` rows by a column, breaking ties for hardest game by lowest ``appid``."""
    difficulty_key = when(
        col("hardest_percent").isNotNull(), struct("hardest_percent", "appid")
    )
    return games.groupBy(group_col).agg(
        count("*").alias("games"),
        F.sum("achievements").alias("achievements"),
        avg("ease").alias("avg_completion_percent"),
        F.min("hardest_percent").alias("hardest_percent"),
        F.min(difficulty_key)["appid"].alias("hardest_appid"),
    )


def _count_unlocked_in_tier(tier: str) -> Column:
    return count_if(
        (col("percentage") > 0) & (rarity(col("percentage")) == tier)
    ).alias(tier)


def _hardest_percent() -> Column:
    return F.min(when(col("percentage") > 0, col("percentage"))).alias(
        "hardest_percent"
    )

"""Adjusted ease scores that separate each game's effect from the effects of its achievements across all games."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_xor, col, count, lit, xxhash64

from trophylake.operators.skew import detect_hot_keys, salted_join
from trophylake.plans.current import current_lists
from trophylake.sources.inputs import read_input
from trophylake.sources.storage import materialize
from trophylake.tables import BRONZE_ACHIEVEMENTS

# Truncate lineage periodically: longer join chains cost more to plan and recompute than to materialize.
_ITERATIONS_PER_WRITE = 3
# A set of games is identified by its minimum id and a 64-bit checksum of its members.
_NAME_GROUP_KEYS = ["first_game", "checksum"]


def fit_game_ease(
    achievements: DataFrame, iterations: int = 10, shrinkage: float = 10.0
) -> DataFrame:
    """Fit ``percentage = game ease + name effect`` by backfitting (alternating means).

    Effects start at 0. Each iteration sets a game's ease to the mean of ``percentage - effect`` over
    its achievements, then a name's effect to ``sum(percentage - ease) / (count + shrinkage)`` over
    its games. ``raw_ease`` is the initial estimate and ``adjusted_ease`` is the final one.
    """
    edges = materialize(_build_name_group_edges(materialize(achievements)))
    hot_games = detect_hot_keys(edges, ["appid"])
    hot_name_groups = detect_hot_keys(edges, _NAME_GROUP_KEYS)

    def weighted_mean(value_col: str) -> Column:
        return F.sum(col("names") * col(value_col)) / F.sum("names")

    def estimate_ease(with_effects: DataFrame) -> DataFrame:
        return with_effects.groupBy("appid").agg(
            F.sum("names").alias("achievements"),
            weighted_mean("percentage").alias("raw_ease"),
            (weighted_mean("percentage") - weighted_mean("effect")).alias(
                "adjusted_ease"
            ),
        )

    games = estimate_ease(edges.withColumn("effect", lit(0.0)))
    for iteration in range(1, iterations):
        effects = (
            salted_join(
                edges, games.select("appid", "adjusted_ease"), ["appid"], hot=hot_games
            )
            .groupBy(*_NAME_GROUP_KEYS)
            .agg(
                (
                    F.sum(col("percentage") - col("adjusted_ease"))
                    / (count("*") + shrinkage)
                ).alias("effect")
            )
        )
        games = estimate_ease(
            salted_join(edges, effects, _NAME_GROUP_KEYS, hot=hot_name_groups)
        )
        if iteration % _ITERATIONS_PER_WRITE == 0:
            games = materialize(games)
    return games


def adjusted_game_ease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's mean completion, adjusted for how easy its achievements are in other games."""
    return fit_game_ease(
        current_lists(read_input(spark, data_dir, BRONZE_ACHIEVEMENTS))
    )


def _build_name_group_edges(achievements: DataFrame) -> DataFrame:
    """Group names used by exactly the same games. Return one row per game and group, with its size in ``names``.

    Effects are linear in the percentages, so using the group mean is equivalent to using each name.
    Most games have one group of their own and one per edition, which makes iterations cheap.
    """
    name_groups = achievements.groupBy("achievement_name").agg(
        F.min("appid").alias("first_game"), bit_xor(xxhash64("appid")).alias("checksum")
    )
    return (
        salted_join(achievements, name_groups, ["achievement_name"])
        .groupBy("appid", *_NAME_GROUP_KEYS)
        .agg(count("*").alias("names"), avg("percentage").alias("percentage"))
    )

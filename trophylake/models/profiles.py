"""K-means clustering of games by the rarity distribution of their achievements."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, avg, col, count

from trophylake.functions.tiers import RARITIES, rarity
from trophylake.plans.current import summarize_current_lists
from trophylake.plans.run_metrics import record_metrics
from trophylake.session import run_concurrently
from trophylake.settings import DEFAULT_RULE, SilverRule
from trophylake.sources.inputs import read_input
from trophylake.sources.storage import materialize
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import BRONZE_ACHIEVEMENTS

SHARE_COLUMNS = [f"{tier}_share" for tier in RARITIES]


def build_rarity_profiles(
    achievements_df: DataFrame, rule: SilverRule = DEFAULT_RULE
) -> DataFrame:
    """Return the share of current achievements in each rarity tier, for games with at least ``rule.min_achievements``."""
    tier = rarity(col("percentage"))
    shares = [
        avg((tier == name).cast("int")).alias(column)
        for name, column in zip(RARITIES, SHARE_COLUMNS)
    ]
    games_df = summarize_current_lists(achievements_df, *shares)
    return games_df.filter(col("achievements") >= rule.min_achievements).drop(
        "achievements"
    )


def fit_centres(
    profiles_df: DataFrame, num_clusters: int = 5, num_restarts: int = 4
) -> list[list[float]]:
    """Return the cluster centres of the lowest-cost k-means run, hardest profile first.

    Training uses the distinct profiles, weighted by game count. If there are at most ``num_clusters``
    of them, they are returned as the centres, which is already optimal.
    """
    distinct_df = profiles_df.groupBy(array(*SHARE_COLUMNS).alias("profile")).agg(
        count("*").alias("games")
    )
    points_df = materialize(distinct_df.sortWithinPartitions("profile"))
    first_points = points_df.take(num_clusters + 1)
    if len(first_points) <= num_clusters:
        return sorted((point.profile for point in first_points), reverse=True)
    features_df = points_df.withColumn("features", array_to_vector("profile"))

    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(k=num_clusters, seed=seed, weightCol="games").fit(features_df)
        return model.summary.trainingCost, [
            centre.tolist() for centre in model.clusterCenters()
        ]

    _, centres = min(
        run_concurrently(
            profiles_df.sparkSession,
            *[partial(fit_kmeans, seed) for seed in range(num_restarts)],
        )
    )
    return sorted(centres, reverse=True)


def nearest_centre(centres: list[list[float]]) -> Column:
    """Return the index of the cluster centre closest to each row's profile."""
    distances = array(
        *[
            sum(
                (col(column) - coord) ** 2
                for column, coord in zip(SHARE_COLUMNS, centre)
            )
            for centre in centres
        ]
    )
    distances = distances.cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def cluster_difficulty_profiles(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rule: SilverRule = DEFAULT_RULE,
) -> DataFrame:
    """Assign games to five clusters by rarity profile and record the cluster centres as metrics."""
    profiles_df = materialize(
        build_rarity_profiles(read_input(spark, data_dir, BRONZE_ACHIEVEMENTS), rule)
    )
    centres = fit_centres(profiles_df)
    metrics = {
        f"cluster_{cluster_id}_{column}": coord
        for cluster_id, centre in enumerate(centres)
        for column, coord in zip(SHARE_COLUMNS, centre)
    }
    record_metrics(warehouse or Warehouse.scratch(spark), "difficulty_centres", metrics)
    return profiles_df.withColumn("cluster_id", nearest_centre(centres))

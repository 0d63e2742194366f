"""Reports on games related by shared achievement names and on studio collaboration networks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from trophylake.functions.text import normalize_studio_name
from trophylake.operators.components import with_connected_component
from trophylake.operators.skew import detect_hot_keys, salted_join
from trophylake.reports.difficulty import (
    aggregate_difficulty_by,
    compute_game_difficulty,
)
from trophylake.sources.inputs import read_input
from trophylake.sources.storage import materialize
from trophylake.tables import BRONZE_ACHIEVEMENTS, BRONZE_CATALOG

# Names used by more games than this are placeholders (e.g. "ACH_1") and do not indicate related games.
MAX_GAMES_PER_NAME = 50
MIN_SHARED_NAMES = 5


def group_names_by_game_set(achievements: DataFrame) -> DataFrame:
    """Return each distinct set of ``games`` with the number of achievement ``names`` used by exactly that set.

    Placeholder names are excluded. Detecting one takes only 51 of its games, and Spark applies that
    limit in each task before the shuffle, so an unbounded list of games is never collected.
    """
    name_game_pairs = (
        achievements.select("achievement_name", "appid").dropna().distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("achievement_name").orderBy("appid")
    )
    return (
        name_game_pairs.withColumn("place", row_number)
        .filter(col("place") <= MAX_GAMES_PER_NAME + 1)
        .groupBy("achievement_name")
        .agg(sort_array(collect_list("appid")).alias("games"))
        .filter(size("games") <= MAX_GAMES_PER_NAME)
        .groupBy("games")
        .agg(count("*").alias("names"))
    )


def find_linked_game_pairs(game_sets: DataFrame) -> DataFrame:
    """Return all game pairs with at least five ``shared_names``, counted exactly from ``group_names_by_game_set``.

    Fan-out is bounded: a set has at most 50 games, and names shared by the same games collapse into one row.
    """
    exploded = game_sets.select(
        "games", "names", posexplode("games").alias("index", "appid_a")
    )
    remaining_games = F.slice("games", col("index") + 2, MAX_GAMES_PER_NAME)
    return (
        exploded.select("appid_a", explode(remaining_games).alias("appid_b"), "names")
        .groupBy("appid_a", "appid_b")
        .agg(F.sum("names").alias("shared_names"))
        .filter(col("shared_names") >= MIN_SHARED_NAMES)
    )


def similar_achievement_lists(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.7
) -> DataFrame:
    """Find all pairs of games with nearly the same achievement names, such as re-releases and demos.

    ``similarity`` is the Jaccard index (intersection over union) of the two sets of names.
    """
    game_sets = materialize(
        group_names_by_game_set(read_input(spark, data_dir, BRONZE_ACHIEVEMENTS))
    )
    members = game_sets.select(explode("games").alias("appid"), "names")
    name_counts = members.groupBy("appid").agg(F.sum("names"))
    hot_keys = detect_hot_keys(members, ["appid"], fan_out=MAX_GAMES_PER_NAME)
    pairs = find_linked_game_pairs(game_sets)
    for side in "ab":
        pairs = salted_join(
            pairs,
            name_counts.toDF(f"appid_{side}", f"names_{side}"),
            [f"appid_{side}"],
            hot=hot_keys,
        )
    similarity = col("shared_names") / (
        col("names_a") + col("names_b") - col("shared_names")
    )
    scored_pairs = pairs.select(
        "appid_a", "appid_b", "shared_names", similarity.alias("similarity")
    )
    return scored_pairs.filter(col("similarity") >= min_similarity)


def find_game_families(achievements: DataFrame) -> DataFrame:
    """Assign each game a ``family_id``: the lowest ID in its connected component of ``find_linked_game_pairs``.

    A game set with at least five names links all of its games, so a star with one edge per game gives
    the same components as all pairs would. Pairs are counted only for the remaining sets.
    """
    game_sets = materialize(
        group_names_by_game_set(achievements).filter(size("games") > 1)
    )
    has_min_shared_names = col("names") >= MIN_SHARED_NAMES
    star_edges = game_sets.filter(has_min_shared_names).select(
        array_min("games"), explode("games")
    )
    edges = (
        find_linked_game_pairs(game_sets.filter(~has_min_shared_names))
        .select("appid_a", "appid_b")
        .union(star_edges)
    )
    return materialize(
        with_connected_component(
            achievements.select("appid").dropna().distinct(),
            "appid",
            edges,
            "family_id",
        )
    )


def game_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group editions, sequels and demos into families, linked transitively by at least five shared achievement names."""
    games = find_game_families(read_input(spark, data_dir, BRONZE_ACHIEVEMENTS))
    family_sizes = games.groupBy("family_id").agg(count("*").alias("family_size"))
    return salted_join(games, family_sizes, ["family_id"]).select(
        "appid", "family_id", "family_size"
    )


def family_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate difficulty by game family, so that a game and its re-releases are reported once."""
    achievements = read_input(spark, data_dir, BRONZE_ACHIEVEMENTS)
    return aggregate_difficulty_by(
        find_game_families(achievements).join(
            compute_game_difficulty(achievements), "appid"
        ),
        "family_id",
    )


def find_studio_networks(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``studio`` to ``network_id`` mapping and the distinct (``network_id``, ``appid``) pairs."""
    studio_columns = [
        normalize_studio_name(col(role)).alias(role)
        for role in ("developer", "publisher")
    ]
    credits = catalog.select("appid", *studio_columns)
    studio_names = (
        credits.select(explode(array("developer", "publisher")).alias("studio"))
        .dropna()
        .distinct()
    )
    studios = materialize(
        with_connected_component(
            studio_names, "studio", credits.drop("appid"), "network_id"
        )
    )
    # A row's developer and publisher are in the same network, so either works as the join key.
    game_studios = credits.select(
        "appid", coalesce("developer", "publisher").alias("studio")
    ).dropna()
    return (
        studios,
        salted_join(game_studios, studios, ["studio"])
        .select("network_id", "appid")
        .distinct(),
    )


def studio_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group developers and publishers into networks of studios that collaborate directly or transitively."""
    studios, games = find_studio_networks(read_input(spark, data_dir, BRONZE_CATALOG))
    network_sizes = (
        studios.unionByName(games, allowMissingColumns=True)
        .groupBy("network_id")
        .agg(
            count("studio").alias("network_studios"),
            count("appid").alias("network_games"),
        )
    )
    return salted_join(studios, network_sizes, ["network_id"]).select(
        "studio", *network_sizes.columns
    )


def network_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate difficulty by studio network, weighting games equally, and report each network's hardest game."""
    catalog = read_input(spark, data_dir, BRONZE_CATALOG)
    _, games = find_studio_networks(catalog)
    difficulty = compute_game_difficulty(
        read_input(spark, data_dir, BRONZE_ACHIEVEMENTS)
    )
    return aggregate_difficulty_by(
        salted_join(
            games, difficulty, ["appid"], hot=detect_hot_keys(catalog, ["appid"])
        ),
        "network_id",
    )

"""Load the bronze achievements table from player counts and landed achievement responses."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count_if, lit

from trophylake.functions.payloads import FAILED_OUTCOMES
from trophylake.functions.text import to_number
from trophylake.operators.skew import salted_join
from trophylake.plans.calls import (
    explode_achievement_lists,
    get_latest_call_per_game,
    parse_achievement_responses,
)
from trophylake.plans.loads import LoadResult, append_load
from trophylake.plans.lookups import (
    filter_counts_with_appid,
    limit_to_achievement_budget,
)
from trophylake.sources.inputs import read_input
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import (
    ACHIEVEMENT_RESPONSES,
    BRONZE_ACHIEVEMENTS,
    BRONZE_PLAYER_COUNTS,
)

# Join fan-out: each player count row explodes into its game's full list, and long lists have about this many elements.
_LONG_LIST_THRESHOLD = 1_000


def unreadable_percents(elements: Column) -> Column:
    """Count the elements whose percent is non-null but cannot be parsed as a number."""
    return array_size(
        F.filter(
            elements["percent"],
            lambda text: text.isNotNull() & to_number(text).isNull(),
        )
    )


def achievement_rows(
    counts: DataFrame,
    calls: DataFrame,
    budget: int | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Return one row per player count row and achievement in the game's latest call; failed calls yield no rows.

    ``observation`` records the number of player count rows with ``missing_answers`` or
    ``failed_answers``, and the number of new rows with ``unreadable_percents``.
    """
    games_df = filter_counts_with_appid(
        counts if budget is None else limit_to_achievement_budget(counts, calls, budget)
    )
    # Parse only the latest call per game, and join the lists before exploding them.
    responses_df = parse_achievement_responses(
        get_latest_call_per_game(calls, "http_status", "body")
    )
    checked_df = responses_df.withColumn(
        "unreadable", unreadable_percents(col("elements"))
    )
    joined_df = salted_join(
        games_df, checked_df, ["appid"], "left", fan_out=_LONG_LIST_THRESHOLD
    )
    if observation is not None:
        joined_df = joined_df.observe(
            observation,
            count_if(col("outcome").isNull()).alias("missing_answers"),
            count_if(col("outcome").isin(*FAILED_OUTCOMES)).alias("failed_answers"),
            coalesce(F.sum("unreadable"), lit(0)).alias("unreadable_percents"),
        )
    exploded_df = explode_achievement_lists(joined_df).withColumnsRenamed(
        {"name": "game_name", "fetched_at": "pulled_at"}
    )
    return exploded_df.select(*BRONZE_ACHIEVEMENTS.names)


def load_achievements(
    warehouse: Warehouse, counts: DataFrame, calls: DataFrame, budget: int | None = None
) -> LoadResult:
    """Append ``achievement_rows`` to bronze."""
    observation = Observation()
    return append_load(
        warehouse,
        BRONZE_ACHIEVEMENTS,
        achievement_rows(counts, calls, budget, observation),
        observation,
    )


def ingest_achievements(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    budget: int | None = None,
) -> DataFrame:
    """Append each game's achievements to bronze with its name and player count, and return the new rows."""
    result = load_achievements(
        warehouse or Warehouse.scratch(spark),
        read_input(spark, data_dir, BRONZE_PLAYER_COUNTS),
        read_input(spark, data_dir, ACHIEVEMENT_RESPONSES),
        budget,
    )
    return result.rows.drop("pulled_at")

"""Build the bronze player counts from the catalogue and the raw player count responses."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from trophylake.operators.skew import salted_join
from trophylake.plans.calls import get_latest_call_per_game, parse_player_responses
from trophylake.plans.loads import LoadResult, append_load
from trophylake.plans.lookups import filter_named_games, limit_to_player_budget
from trophylake.sources.inputs import read_input
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import BRONZE_CATALOG, BRONZE_PLAYER_COUNTS, PLAYER_RESPONSES


def build_player_count_rows(
    catalog: DataFrame,
    calls: DataFrame,
    budget: int | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Join each named catalogue row to the player count from its game's latest call, defaulting to 0.

    ``pulled_at`` is the timestamp of that call, or of the catalogue row if the game has no calls.
    ``observation`` collects the ``defaulted_counts`` metric.
    """
    games = (
        filter_named_games(catalog)
        if budget is None
        else limit_to_player_budget(catalog, budget)
    )
    # Only the latest call of each game is parsed.
    responses = parse_player_responses(
        get_latest_call_per_game(calls, "http_status", "body")
    )
    joined = salted_join(
        games.select("appid", "name", "pulled_at"), responses, ["appid"], "left"
    )
    if observation is not None:
        joined = joined.observe(
            observation,
            count_if(col("parsed_count").isNull()).alias("defaulted_counts"),
        )
    return joined.select(
        "appid",
        "name",
        coalesce("parsed_count", lit(0)).alias("player_count"),
        coalesce("fetched_at", "pulled_at").alias("pulled_at"),
    )


def load_player_counts(
    warehouse: Warehouse,
    catalog: DataFrame,
    calls: DataFrame,
    budget: int | None = None,
) -> LoadResult:
    """Append the output of ``build_player_count_rows`` to bronze."""
    observation = Observation()
    return append_load(
        warehouse,
        BRONZE_PLAYER_COUNTS,
        build_player_count_rows(catalog, calls, budget, observation),
        observation,
    )


def ingest_player_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    budget: int | None = None,
) -> DataFrame:
    """Append a player count to bronze for each named catalogue row (0 for a failed call) and return the new rows."""
    load_result = load_player_counts(
        warehouse or Warehouse.scratch(spark),
        read_input(spark, data_dir, BRONZE_CATALOG),
        read_input(spark, data_dir, PLAYER_RESPONSES),
        budget,
    )
    return load_result.rows.drop("pulled_at")

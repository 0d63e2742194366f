"""Shared transformations for landed API calls.

Rows with the same ``call_id`` are duplicates. Jobs that need every call parse the response bodies
before deduplicating, so that only narrow rows are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from trophylake.functions.json_text import unpack_struct
from trophylake.functions.payloads import (
    SUCCESSFUL_LIST_OUTCOMES,
    parse_achievement_response,
    parse_player_response,
)
from trophylake.functions.text import to_number
from trophylake.operators.latest import get_max_row_per_key

CALL_ORDER = ["fetched_at", "call_id"]


def get_latest_call_per_game(calls: DataFrame, *columns: str) -> DataFrame:
    """Return ``fetched_at`` and the given columns of each game's latest call, breaking ties by highest ``call_id``."""
    return get_max_row_per_key(
        calls.select("appid", *CALL_ORDER, *columns), ["appid"], CALL_ORDER
    ).drop("call_id")


def parse_player_responses(calls: DataFrame) -> DataFrame:
    """Parse player count responses, replacing ``body`` with ``outcome`` and ``parsed_count``."""
    return calls.select(
        "*", unpack_struct(parse_player_response(col("http_status"), col("body")))
    ).drop("body")


def parse_achievement_responses(calls: DataFrame) -> DataFrame:
    """Parse achievement responses, replacing ``body`` with ``outcome`` and ``elements``."""
    return calls.select(
        "*", unpack_struct(parse_achievement_response(col("http_status"), col("body")))
    ).drop("body")


def readings(player_calls: DataFrame) -> DataFrame:
    """Return the calls with a valid ``player_count``, including duplicates."""
    successful_calls = parse_player_responses(player_calls).filter(
        col("outcome") == "ok"
    )
    return successful_calls.select(
        "appid", *CALL_ORDER, col("parsed_count").alias("player_count")
    )


def get_calls_with_lists(achievement_calls: DataFrame) -> DataFrame:
    """Return the calls with a (possibly empty) ``elements`` list, including duplicates."""
    successful_calls = parse_achievement_responses(achievement_calls).filter(
        col("outcome").isin(*SUCCESSFUL_LIST_OUTCOMES)
    )
    return successful_calls.select("appid", *CALL_ORDER, "elements")


def explode_achievement_lists(achievement_lists: DataFrame) -> DataFrame:
    """Explode ``elements`` into one row each, with ``list_index``, ``achievement_name`` and ``percentage``."""
    other_columns = [name for name in achievement_lists.columns if name != "elements"]
    return achievement_lists.select(
        *other_columns, posexplode("elements").alias("list_index", "element")
    ).select(
        *other_columns,
        "list_index",
        col("element.name").alias("achievement_name"),
        to_number(col("element.percent")).alias("percentage"),
    )

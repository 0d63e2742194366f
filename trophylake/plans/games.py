"""Build the silver games dimension table that dashboards join to gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    regexp_extract,
    translate,
    trim,
    try_divide,
    when,
)

from trophylake.plans.current import current_catalog, get_current_player_counts
from trophylake.sources.inputs import read_input
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import BRONZE_CATALOG, BRONZE_PLAYER_COUNTS, Table

SILVER_GAMES = Table(
    "silver",
    "games",
    "appid bigint, name string, developer string, publisher string, owners_low bigint, owners_high bigint, "
    "price_cents bigint, positive_share double, player_count bigint",
)

_OWNER_RANGE_PATTERN = r"\A([0-9]{1,18}) \.\. ([0-9]{1,18})\z"
_CENTS_PATTERN = r"\A[0-9]{1,9}\z"


def clean_games(catalog: DataFrame, player_counts: DataFrame) -> DataFrame:
    """Parse each game's latest catalogue row into typed columns and join its latest official player count.

    Blank, malformed and negative values become null.
    """
    owners = translate("owners", ",", "")
    positive, negative = (
        when(col(name) >= 0, col(name).cast("double"))
        for name in ("positive", "negative")
    )
    current_counts = (
        get_current_player_counts(player_counts)
        .filter(col("player_count") >= 0)
        .select("appid", "player_count")
    )
    games = current_catalog(catalog).select(
        "appid",
        *[
            nullif(trim(name), lit("")).alias(name)
            for name in ("name", "developer", "publisher")
        ],
        regexp_extract(owners, _OWNER_RANGE_PATTERN, 1)
        .try_cast("bigint")
        .alias("owners_low"),
        regexp_extract(owners, _OWNER_RANGE_PATTERN, 2)
        .try_cast("bigint")
        .alias("owners_high"),
        regexp_extract("price", _CENTS_PATTERN, 0)
        .try_cast("bigint")
        .alias("price_cents"),
        try_divide(positive, positive + negative).alias("positive_share"),
    )
    return games.join(current_counts, "appid", "left")


def build_silver_games(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild ``silver.games`` with each game's numeric owner range, price, positive review share and player count."""
    games = clean_games(
        read_input(spark, data_dir, BRONZE_CATALOG),
        read_input(spark, data_dir, BRONZE_PLAYER_COUNTS),
    )
    return (warehouse or Warehouse.scratch(spark)).overwrite(SILVER_GAMES, games)

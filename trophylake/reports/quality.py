"""Data quality reports on the loaded data and the effect of the silver rule."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    length,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from trophylake.functions.json_text import (
    is_json_object,
    json_type,
    parse_deduplicated_members,
    mark_strings,
)
from trophylake.functions.payloads import CATALOG_INTEGER_FIELDS, CATALOG_TEXT_FIELDS
from trophylake.functions.tiers import percentage_or_null
from trophylake.plans.catalog import deduplicate_pages
from trophylake.plans.current import (
    current_catalog,
    get_current_player_counts,
    is_valid_list_entry,
)
from trophylake.plans.layers import count_rows_per_game
from trophylake.plans.silver import (
    exceeds_min_players,
    filter_by_min_players,
    aggregate_silver_games,
)
from trophylake.settings import DEFAULT_RULE, SilverRule
from trophylake.sources.inputs import get_input_name, read_input
from trophylake.tables import (
    BRONZE_ACHIEVEMENTS,
    BRONZE_CATALOG,
    BRONZE_PLAYER_COUNTS,
    CATALOG_PAGES,
    Table,
)


def catalog_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in catalog responses, with first and last seen timestamps.

    Includes all valid pages, even those past a crawl's stopping point. ``is_declared`` flags the
    fields that the loader reads.
    """
    pages = deduplicate_pages(
        read_input(spark, data_dir, CATALOG_PAGES).filter(is_json_object(col("body")))
    )
    entries = pages.select(
        "fetched_at", inline(parse_deduplicated_members(mark_strings(col("body"))))
    )
    value = col("value")
    fields = entries.filter(json_type(value) == "object").select(
        "fetched_at", inline(parse_deduplicated_members(value))
    )
    return (
        fields.groupBy(
            col("key").alias("field_name"), json_type(value).alias("json_type")
        )
        .agg(
            F.count("*").alias("entries"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
        .withColumn(
            "is_declared",
            col("field_name").isin(
                "appid", *CATALOG_TEXT_FIELDS, *CATALOG_INTEGER_FIELDS
            ),
        )
    )


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Compute exact null, distinct and most-frequent-value counts for every column in a single scan."""
    # Unpivot into one struct field per data type, so values are compared without casting to string.
    column_types = table.types
    data_types = sorted({column_types[name] for name in table.names})
    column_structs = [
        struct(
            *[
                (col(name) if column_types[name] == dtype else lit(None))
                .cast(dtype)
                .alias(dtype)
                for dtype in data_types
            ]
        )
        for name in table.names
    ]
    unpivoted = df.select(
        posexplode(array(*column_structs)).alias("column_no", "cell")
    ).select("column_no", "cell.*")
    column_indexes = df.sparkSession.range(0, len(column_structs), 1, 1).select(
        col("id").cast("int").alias("column_no")
    )
    value_counts = (
        unpivoted.groupBy("column_no", *data_types)
        .count()
        .unionByName(column_indexes, allowMissingColumns=True)
    )

    count = coalesce("count", lit(0))
    is_not_null = reduce(
        lambda left, right: left | right,
        [col(dtype).isNotNull() for dtype in data_types],
    )
    profile = value_counts.groupBy("column_no").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(is_not_null, 0).otherwise(count)).alias("null_count"),
        count_if(is_not_null).alias("distinct_count"),
        F.max(when(is_not_null, count).otherwise(0)).alias("top_value_rows"),
        F.max(length("string")).alias("max_length"),
    )
    column_name = lit(table.names)[col("column_no")].alias("column_name")
    return profile.select(
        lit(get_input_name(table)).alias("table_name"), column_name, "*"
    ).drop("column_no")


def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three bronze tables for nulls, distinct values and maximum string length."""
    tables = (BRONZE_CATALOG, BRONZE_PLAYER_COUNTS, BRONZE_ACHIEVEMENTS)
    profiles = [
        profile_columns(read_input(spark, data_dir, table), table) for table in tables
    ]
    return reduce(DataFrame.unionByName, profiles)


def game_dropout_funnel(
    spark: SparkSession, data_dir: str, rule: SilverRule = DEFAULT_RULE
) -> DataFrame:
    """Report the stage each game reached between catalog and silver, and why it dropped out.

    A game is an orphan if it has rows in one table but none in the table directly upstream.
    """
    tables = {
        "catalog_rows": read_input(spark, data_dir, BRONZE_CATALOG).select(
            "appid", "name"
        ),
        "count_rows": read_input(spark, data_dir, BRONZE_PLAYER_COUNTS).select("appid"),
        "achievement_rows": read_input(spark, data_dir, BRONZE_ACHIEVEMENTS).select(
            "appid", "player_count"
        ),
    }
    games = count_rows_per_game(
        tables,
        F.count("name").alias("named"),
        count_if(exceeds_min_players(rule)).alias("played"),
    )
    in_catalog, has_player_counts, has_achievements = (col(name) > 0 for name in tables)
    silver_row_count = when(
        col("played") >= rule.min_achievements, col("played")
    ).otherwise(0)
    funnel_status = (
        when(silver_row_count > 0, "in_silver")
        .when(col("played") > 0, "too_few_achievements")
        .when(has_achievements, "too_few_players")
        .when(has_player_counts, "no_achievements")
        .when(col("named") > 0, "never_counted")
        .otherwise("unnamed")
    )
    is_orphan = (has_player_counts & ~in_catalog) | (
        has_achievements & ~has_player_counts
    )
    return games.withColumns(
        {"silver_rows": silver_row_count, "fate": funnel_status, "is_orphan": is_orphan}
    ).drop("named", "played")


def silver_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    player_minimums: Sequence[int] = (0, 1, 10, 100, 1_000),
    achievement_minimums: Sequence[int] = (1, 5, 10, 25, 50),
) -> DataFrame:
    """Report how much data silver would retain for each combination of thresholds, in a single scan.

    Rows are pre-aggregated by game and player count before they are evaluated against the
    thresholds.
    """
    thresholds = {
        "min_players": list(player_minimums),
        "min_achievements": list(achievement_minimums),
    }

    def explode_thresholds(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn(name, explode(lit(thresholds[name])))

    percentage = percentage_or_null(col("percentage"))
    sum_exprs = [F.sum(name).alias(name) for name in ("row_count", "total", "known")]
    preaggregated = (
        read_input(spark, data_dir, BRONZE_ACHIEVEMENTS)
        .filter(col("appid").isNotNull() & (col("player_count") > min(player_minimums)))
        .groupBy("appid", "player_count")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(percentage).alias("total"),
            F.count(percentage).alias("known"),
        )
    )
    above_min_players = explode_thresholds(preaggregated, "min_players").filter(
        col("player_count") > col("min_players")
    )
    games = explode_thresholds(
        above_min_players.groupBy("appid", "min_players").agg(*sum_exprs),
        "min_achievements",
    )
    threshold_grid = explode_thresholds(
        explode_thresholds(spark.range(0, 1, 1, 1), "min_players"), "min_achievements"
    )
    return (
        games.filter(col("row_count") >= col("min_achievements"))
        .unionByName(threshold_grid, allowMissingColumns=True)
        .groupBy("min_players", "min_achievements")
        .agg(F.count("appid").alias("games"), *sum_exprs)
        .fillna({"row_count": 0})
        .withColumn("avg_completion_percent", try_divide("total", "known"))
        .drop("total", "known")
    )


def rerun_inflation(
    spark: SparkSession, data_dir: str, rule: SilverRule = DEFAULT_RULE
) -> DataFrame:
    """Measure how reruns distort silver: games that qualify only because of duplicates, and biased averages."""
    achievements = read_input(spark, data_dir, BRONZE_ACHIEVEMENTS)
    percentage = when(is_valid_list_entry(), col("percentage"))
    game_stats = (
        filter_by_min_players(achievements, rule)
        .groupBy("appid", "achievement_name")
        .agg(F.sum(percentage).alias("total"), F.count(percentage).alias("known"))
        .groupBy("appid")
        .agg(
            F.count("achievement_name").alias("achievements"),
            (F.count("achievement_name") < rule.min_achievements).alias(
                "below_minimum"
            ),
            try_divide(F.sum("total"), F.sum("known")).alias("avg_by_row"),
            avg(try_divide("total", "known")).alias("avg_by_achievement"),
        )
    )
    return aggregate_silver_games(
        achievements, rule, count_distinct("pulled_at").alias("pulls")
    ).join(game_stats, "appid")


def catalog_count_reliability(
    spark: SparkSession, data_dir: str, rule: SilverRule = DEFAULT_RULE
) -> DataFrame:
    """Compare the catalog's player count with the official count, grouped by owner range.

    ``filter_disagreements`` counts games where only one of the two passes the silver rule's player threshold.
    """
    ccu = col("ccu")
    official_count = col("player_count")
    player_counts = get_current_player_counts(
        read_input(spark, data_dir, BRONZE_PLAYER_COUNTS)
    ).filter(official_count >= 0)
    games = current_catalog(read_input(spark, data_dir, BRONZE_CATALOG)).join(
        player_counts, "appid"
    )
    # Cast to decimal to avoid overflow on extreme counts.
    abs_error = F.abs(ccu.cast("decimal(20, 0)") - official_count)
    return games.groupBy("owners").agg(
        F.count("*").alias("games"),
        count_if(ccu.isNull()).alias("missing_ccu"),
        count_if(abs_error <= least(ccu, official_count)).alias("within_factor_two"),
        count_if((ccu > rule.min_players) != exceeds_min_players(rule)).alias(
            "filter_disagreements"
        ),
        avg(abs_error.cast("double")).alias("mean_abs_error"),
    )

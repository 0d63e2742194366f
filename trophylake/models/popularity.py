"""Models that predict a game's popularity from catalogue data alone, before any API call is made for it."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    regexp_extract,
    translate,
    when,
)

from trophylake.functions.text import to_integer
from trophylake.models.fitting import (
    EvaluationResult,
    fit_logistic_regression,
    fit_linear_regression,
    is_held_out,
    rmse,
)
from trophylake.plans.silver import aggregate_silver_games
from trophylake.settings import DEFAULT_RULE, SilverRule
from trophylake.sources.inputs import read_input
from trophylake.sources.storage import materialize
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import BRONZE_ACHIEVEMENTS, BRONZE_CATALOG, BRONZE_PLAYER_COUNTS

_MEASURES = ("positive", "negative", "playtime", "ccu", "owners", "price")
# Log values above this (about 500 million in raw units) get a separate coefficient, so outliers do not distort the fit.
_LARGE_LOG_THRESHOLD = 20.0
# Exponentiating a larger value would overflow.
_MAX_LOG_VALUE = 709.0


def aggregate_catalog_measures(catalog: DataFrame) -> DataFrame:
    """Return the mean log of each catalogue measure per game, with a ``held_out`` flag.

    ``owners`` is parsed as the upper bound of its range. Malformed and negative values are treated as null.
    """
    max_owners = translate(regexp_extract("owners", r"\.\. *([0-9,]+)", 1), ",", "")
    parsed_df = catalog.withColumns(
        {"owners": to_integer(max_owners), "price": to_integer(col("price"))}
    )
    log_means = [
        avg(when(col(name) >= 0, log1p(name))).alias(name) for name in _MEASURES
    ]
    games_df = (
        parsed_df.filter(col("appid").isNotNull()).groupBy("appid").agg(*log_means)
    )
    return games_df.withColumn("held_out", is_held_out(col("appid")))


def fit_silver_chance(
    catalog: DataFrame, achievements: DataFrame, rule: SilverRule = DEFAULT_RULE
) -> EvaluationResult:
    """Predict each catalogue game's probability of being in silver, training on the games not held out."""
    labelled_df = aggregate_catalog_measures(catalog).join(
        aggregate_silver_games(achievements, rule), "appid", "left"
    )
    games_df = materialize(
        labelled_df.withColumn("in_silver", col("silver_rows").isNotNull())
    )
    probability = fit_logistic_regression(
        games_df.filter(~col("held_out")), _build_features(), col("in_silver")
    )
    predictions_df = games_df.select(
        "appid", "in_silver", "held_out", probability.alias("score")
    )

    test_df = predictions_df.filter("held_out").select(
        "score", col("in_silver").cast("double").alias("label")
    )
    has_both_labels = test_df.agg(F.min("label") < F.max("label")).first()[0]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    roc_auc = evaluator.evaluate(test_df) if has_both_labels else None
    return EvaluationResult(predictions_df, "roc_auc", roc_auc, 0.5)


def fit_player_counts(catalog: DataFrame, counts: DataFrame) -> EvaluationResult:
    """Predict each catalogue game's peak player count, training on a log scale on the games not held out."""
    labels_df = (
        counts.filter(col("player_count") >= 0)
        .groupBy("appid")
        .agg(F.max("player_count").alias("known_count"))
    )
    games_df = materialize(
        aggregate_catalog_measures(catalog).join(labels_df, "appid", "left")
    )
    label = log1p("known_count")
    prediction, mean = fit_linear_regression(
        games_df.filter(~col("held_out") & label.isNotNull()), _build_features(), label
    )

    estimated_count = greatest(expm1(least(prediction, lit(_MAX_LOG_VALUE))), lit(0.0))
    predictions_df = games_df.select(
        "appid", "known_count", "held_out", estimated_count.alias("estimated_count")
    )
    rmse_df = predictions_df.filter("held_out").agg(
        rmse(label, log1p("estimated_count")), rmse(label, mean)
    )
    return EvaluationResult(predictions_df, "log_rmse", *rmse_df.first())


def predict_worthwhile_lookups(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rule: SilverRule = DEFAULT_RULE,
) -> DataFrame:
    """Predict which catalogue games will reach silver, so they can be prioritised within the API call budget."""
    catalog_df = read_input(spark, data_dir, BRONZE_CATALOG)
    result = fit_silver_chance(
        catalog_df, read_input(spark, data_dir, BRONZE_ACHIEVEMENTS), rule
    )
    return result.reported(warehouse or Warehouse.scratch(spark), "silver_chance_model")


def impute_player_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Impute player counts from the catalogue for games whose API calls failed or were never made."""
    catalog_df = read_input(spark, data_dir, BRONZE_CATALOG)
    result = fit_player_counts(
        catalog_df, read_input(spark, data_dir, BRONZE_PLAYER_COUNTS)
    )
    return result.reported(warehouse or Warehouse.scratch(spark), "player_count_model")


def _build_features() -> list[Column]:
    """Build features for each measure, with null and zero indicators because neither is just a small value."""
    return [
        feature.cast("double")
        for measure in map(col, _MEASURES)
        for feature in (
            when(measure <= _LARGE_LOG_THRESHOLD, measure).otherwise(0.0),
            when(measure > _LARGE_LOG_THRESHOLD, measure).otherwise(0.0),
            measure.isNull(),
            measure.eqNullSafe(0.0),
        )
    ]

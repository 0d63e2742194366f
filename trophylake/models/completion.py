"""Impute an achievement's completion percentage from its name and the game's other achievements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    greatest,
    least,
    lit,
    regexp_replace,
    try_divide,
    when,
    xxhash64,
)

from trophylake.models.fitting import (
    EvaluationResult,
    fit_linear_regression,
    is_held_out,
    rmse,
)
from trophylake.operators.skew import materialize_and_join
from trophylake.plans.current import current_lists
from trophylake.sources.inputs import read_input
from trophylake.sources.storage import materialize
from trophylake.sources.warehouse import Warehouse
from trophylake.tables import BRONZE_ACHIEVEMENTS

# Pseudo-count: a name pattern with this many observations has its effect shrunk by half.
_PATTERN_SHRINKAGE = 5


def build_completion_features(achievements: DataFrame) -> DataFrame:
    """Add leave-one-out target encodings, computed only from rows that are not ``held_out``.

    ``game_level`` is the mean percentage of the game's other achievements, or null if there are none.
    ``pattern_effect`` is the smoothed mean residual from ``game_level`` across names with the same
    punctuation and numbers (for example, ``KILL_RATS_1000`` and ``FIND_KEYS_1000``).
    """
    pattern = xxhash64(regexp_replace("achievement_name", r"\p{L}+", "a"))
    training_label = when(~col("held_out"), col("percentage"))
    labeled_df = materialize(achievements.withColumn("pattern", pattern)).withColumn(
        "known", training_label
    )
    with_game_level = _with_leave_one_out_mean(
        labeled_df, "game_level", "appid", "known"
    )
    with_residuals = with_game_level.withColumn("gap", col("known") - col("game_level"))
    features_df = _with_leave_one_out_mean(
        with_residuals, "pattern_effect", "pattern", "gap", _PATTERN_SHRINKAGE
    )
    return features_df.select(*achievements.columns, "game_level", "pattern_effect")


def fit_completion(achievements: DataFrame) -> EvaluationResult:
    """Fit the completion model and evaluate it on a 1/7 holdout, split by name checksum and game id."""
    held_out = is_held_out(crc32(col("achievement_name").cast("binary")), col("appid"))
    features_df = materialize(
        build_completion_features(achievements.withColumn("held_out", held_out))
    )
    level = coalesce("game_level", lit(0.0))
    effect = col("pattern_effect")
    # Add an interaction term: the name effect is strongest mid-range and negligible near 0 and 100.
    features = [
        level,
        col("game_level").isNull().cast("double"),
        effect,
        effect * level * (100 - level),
    ]
    estimate, label_mean = fit_linear_regression(
        features_df.filter(~col("held_out")), features, col("percentage")
    )

    predicted = least(greatest(estimate, lit(0.0)), lit(100.0)).alias(
        "predicted_percent"
    )
    predictions = features_df.filter("held_out").select(
        *achievements.columns, predicted
    )
    actual = col("percentage")
    model_rmse, baseline_rmse = predictions.agg(
        rmse(actual, col("predicted_percent")), rmse(actual, label_mean)
    ).first()
    return EvaluationResult(predictions, "rmse", model_rmse, baseline_rmse)


def predict_achievement_completion(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict percentages for held-out achievements and record the RMSE of the model and of a mean baseline."""
    evaluation = fit_completion(
        current_lists(read_input(spark, data_dir, BRONZE_ACHIEVEMENTS))
    )
    return evaluation.reported(
        warehouse or Warehouse.scratch(spark), "completion_model"
    )


def _with_leave_one_out_mean(
    df: DataFrame, output_col: str, key_col: str, value_col: str, shrinkage: int = 0
) -> DataFrame:
    row_value = coalesce(value_col, lit(0.0))
    has_value = col(value_col).isNotNull().cast("int")
    totals = df.groupBy(key_col).agg(
        F.sum(row_value).alias("_total"), F.sum(has_value).alias("_count")
    )
    mean = try_divide(col("_total") - row_value, col("_count") - has_value + shrinkage)
    return materialize_and_join(df, totals, [key_col]).select(
        *df.columns, mean.alias(output_col)
    )

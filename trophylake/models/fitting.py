"""Linear models that are fitted with MLlib and applied as plain column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, exp, lit, sqrt

from trophylake.plans.run_metrics import record_metrics
from trophylake.sources.warehouse import Warehouse

HOLDOUT_MODULUS = 7

# Light L2 regularization keeps the fit well defined when features are constant or collinear.
_L2_REG_PARAM = 1e-3


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions, with a holdout metric for both the model and a constant baseline."""

    predictions: DataFrame
    metric: str
    score: float | None
    baseline: float | None

    def reported(self, warehouse: Warehouse, model_name: str) -> DataFrame:
        """Record the model and baseline scores under ``model_name`` and return the predictions."""
        record_metrics(
            warehouse,
            model_name,
            {
                f"held_out_{self.metric}": self.score,
                f"baseline_{self.metric}": self.baseline,
            },
        )
        return self.predictions


def is_held_out(*columns: Column) -> Column:
    """Return whether the sum of the integer columns is divisible by ``HOLDOUT_MODULUS``, without risk of overflow."""
    return sum(column % HOLDOUT_MODULUS for column in columns) % HOLDOUT_MODULUS == 0


def rmse(actual: Column, predicted: Column | float) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg((actual - predicted) ** 2))


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> tuple[Column, float]:
    """Return a least-squares prediction column and the label mean. Predicts the mean if the label does not vary."""
    examples, label_mean, label_varies = _prepare_training_data(
        train_df, features, label
    )
    if not label_varies:
        return lit(label_mean), label_mean
    model = LinearRegression(regParam=_L2_REG_PARAM, solver="normal").fit(examples)
    return _linear_predictor(features, model.coefficients, model.intercept), label_mean


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the predicted probability that the label is true. Predicts the base rate if the label does not vary."""
    examples, label_mean, label_varies = _prepare_training_data(
        train_df, features, label
    )
    if not label_varies:
        return lit(label_mean)
    model = LogisticRegression(regParam=_L2_REG_PARAM, maxIter=30, tol=1e-4).fit(
        examples
    )
    return 1 / (
        1 + exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def _prepare_training_data(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> tuple[DataFrame, float, bool]:
    examples = train_df.select(
        array_to_vector(array(*features)), label.cast("double")
    ).toDF("features", "label")
    label_mean, label_varies = examples.agg(
        avg("label"), F.min("label") < F.max("label")
    ).first()
    return examples, label_mean or 0.0, bool(label_varies)


def _linear_predictor(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    return sum(
        (feature * float(weight) for feature, weight in zip(features, weights)),
        lit(intercept),
    )

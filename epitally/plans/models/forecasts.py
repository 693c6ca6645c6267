"""Global models trained across all series and evaluated with a time-based train/test split."""

from datetime import UTC, date, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import SERIES_KEYS
from epitally.functions.counts import clamp
from epitally.plans.models.examples import growth_features, build_weekly_examples
from epitally.sources.inputs import Inputs, read_input
from epitally.sources.warehouse import Warehouse

FIRST_TEST_WEEK = date(2021, 7, 5)

# A surge week has at least this many cases and at least this multiple of the prior week's cases.
SURGE_MIN_CASES = 20
SURGE_MIN_FACTOR = 1.5


def train_forecast(examples: DataFrame, model_path: str) -> None:
    """Fit a linear regression for next week's log growth and save the model.

    High-volume weeks get larger weights because error is measured in cases. A second fit divides
    each weight by the first fit's residual, shifting the loss from squared towards absolute error.
    """
    labelled = examples.select(
        "features",
        (F.log1p("cases") - F.log1p("previous_cases")).alias("label"),
        F.sqrt(F.col("usual_cases") + 1).alias("weight"),
    )
    train_df = _build_training_set(
        labelled, len(growth_features()), neutral_labels=[-0.01, 0.01]
    )
    regression = LinearRegression(weightCol="weight", regParam=1e-3, solver="normal")
    residual = F.greatest(F.abs(F.col("label") - F.col("prediction")), F.lit(0.1))
    first_fit = regression.fit(train_df).transform(train_df)
    reweighted = first_fit.select(
        "features", "label", (F.col("weight") / residual).alias("weight")
    )
    regression.fit(reweighted).save(model_path)


def predict_cases(examples: DataFrame, model_path: str) -> DataFrame:
    """Return ``predicted_cases`` for each example using the saved model."""
    scored = LinearRegressionModel.load(model_path).transform(
        _vectorise_features(examples)
    )
    predicted = F.expm1(F.log1p("previous_cases") + clamp(F.col("prediction"), 20.0))
    return scored.select(
        *SERIES_KEYS,
        "week_start",
        "cases",
        "previous_cases",
        F.greatest(predicted, F.lit(0.0)).alias("predicted_cases"),
    )


def forecast_weekly_cases(
    spark: SparkSession,
    inputs: Inputs,
    work_dir: str | None = None,
    first_test_week: date = FIRST_TEST_WEEK,
) -> DataFrame:
    """Train a global model to forecast next week's cases and evaluate it on later weeks."""
    train_df, test_df = _train_test_split(spark, inputs, first_test_week)
    warehouse = Warehouse(spark, work_dir)
    model_path = _new_model_path(warehouse.folder, "forecast")
    train_forecast(train_df, model_path)
    predictions = predict_cases(test_df, model_path)
    metrics = predictions.agg(
        F.avg(F.abs(F.col("predicted_cases") - F.col("cases"))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.col("previous_cases") - F.col("cases"))).alias(
            "error_of_repeating"
        ),
    )
    warehouse.report(
        "forecast_quality", {"model": model_path, **metrics.first().asDict()}
    )
    return predictions


def train_surge_warning(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression for surge probability and save the model."""
    labelled = _add_surge_features(examples).select(
        "features",
        _is_surge().cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    num_features = len(growth_features()) + len(_level_features())
    train_df = _build_training_set(labelled, num_features, neutral_labels=[0.0, 1.0])
    LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(train_df).save(
        model_path
    )


def score_surges(examples: DataFrame, model_path: str) -> DataFrame:
    """Return each example's ``surged`` label and its ``surge_score`` from the saved model."""
    model = LogisticRegressionModel.load(model_path)
    return model.transform(_vectorise_features(_add_surge_features(examples))).select(
        *SERIES_KEYS,
        "week_start",
        _is_surge().alias("surged"),
        vector_to_array(F.col("probability"))[1].alias("surge_score"),
    )


def surge_classifier(
    spark: SparkSession,
    inputs: Inputs,
    work_dir: str | None = None,
    first_test_week: date = FIRST_TEST_WEEK,
) -> DataFrame:
    """Train and evaluate a classifier for a rise of 50% or more in an area's cases next week."""
    train_df, test_df = _train_test_split(spark, inputs, first_test_week)
    warehouse = Warehouse(spark, work_dir)
    model_path = _new_model_path(warehouse.folder, "surge")
    train_surge_warning(train_df, model_path)
    scores = score_surges(test_df, model_path)
    labelled = scores.withColumn("label", F.col("surged").cast("double"))
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="surge_score").evaluate(
        labelled
    )
    warehouse.report("surge_quality", {"model": model_path, "area_under_roc": roc_auc})
    return scores


def next_week_outlook(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Train both models on all weeks and return next week's forecast and surge score per series."""
    examples = build_weekly_examples(read_input(spark, inputs, "daily_counts"))
    train_df = examples.dropna(subset="cases")
    inference_df = examples.where(F.col("cases").isNull())
    folder = Warehouse(spark, work_dir).folder
    forecast_path, surge_path = (
        _new_model_path(folder, name) for name in ("forecast", "surge")
    )
    train_forecast(train_df, forecast_path)
    train_surge_warning(train_df, surge_path)
    return (
        predict_cases(inference_df, forecast_path)
        .join(score_surges(inference_df, surge_path), [*SERIES_KEYS, "week_start"])
        .drop("cases", "surged")
    )


def _level_features() -> list[Column]:
    """Return features for log case volume and the log growth needed to hit the surge threshold."""
    return [
        F.log1p("usual_cases"),
        F.log(_surge_threshold()) - F.log1p("previous_cases"),
    ]


def _add_surge_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn(
        "features", F.concat("features", F.array(*_level_features()))
    )


def _surge_threshold() -> Column:
    return F.greatest(
        F.lit(SURGE_MIN_CASES), SURGE_MIN_FACTOR * F.col("previous_cases")
    )


def _is_surge() -> Column:
    return F.col("cases") >= _surge_threshold()


def _build_training_set(
    df: DataFrame, num_features: int, neutral_labels: list[float]
) -> DataFrame:
    """Add two neutral rows, so the fit is defined with little or no history, and vectorise."""
    neutral_rows = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit([0.0] * num_features).alias("features"),
        F.explode(F.lit(neutral_labels)).alias("label"),
        F.lit(1.0).alias("weight"),
    )
    return _vectorise_features(df.unionByName(neutral_rows))


def _vectorise_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("features")))


def _train_test_split(
    spark: SparkSession, inputs: Inputs, first_test_week: date
) -> tuple[DataFrame, DataFrame]:
    examples = build_weekly_examples(read_input(spark, inputs, "daily_counts")).dropna(
        subset="cases"
    )
    is_train = F.col("week_start") < first_test_week
    return examples.where(is_train), examples.where(~is_train)


def _new_model_path(folder: str, name: str) -> str:
    """Return a timestamped path so that earlier models are not overwritten."""
    return f"{folder}/{name}_models/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"

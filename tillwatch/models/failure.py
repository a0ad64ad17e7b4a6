"""Predict payment failure probability from features available at the time of the attempt."""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, lit, log1p, rint

from tillwatch.conventions import WINDOW
from tillwatch.functions.measures import is_failed_payment
from tillwatch.functions.times import timestamp_literal
from tillwatch.operators.ordered import with_trailing_totals
from tillwatch.sources.tables import materialize
from tillwatch.sources.versions import latest_version, save_version

_CATEGORICAL_FEATURES = ["gateway", "currency", "amount_band"]
_HISTORY_FEATURES = [
    "gateway_failures",
    "gateway_others",
    "order_failures",
    "order_others",
]

# Numeric features are log-scaled and quantised to this step, so many examples become identical.
_LOG_STEP = 0.25


def with_payment_features(payments: DataFrame) -> DataFrame:
    """Add the `is_failure` label and `amount_band`, a log-scale amount bucket per currency."""
    band = concat_ws(" ", "currency", floor(log1p(F.abs("amount"))))
    return payments.withColumns(
        {"is_failure": is_failed_payment(), "amount_band": band}
    )


def features(events: DataFrame, lookback: timedelta = WINDOW) -> DataFrame:
    """Build model features and the `is_failure` label from payments deduplicated by event.

    Features include gateway and order outcome counts over the `lookback` strictly before each
    payment. Outcomes at the same or a later timestamp are excluded to prevent label leakage.
    """
    columns = (
        "event_id",
        "event_timestamp",
        "order_id",
        "is_failure",
        *_CATEGORICAL_FEATURES,
    )
    df = base_df = materialize(with_payment_features(events).select(*columns))
    failure = col("is_failure").cast("int")
    for key, prefix in (("order_id", "order"), ("gateway", "gateway")):
        outcomes = {f"{prefix}_failures": failure, f"{prefix}_others": 1 - failure}
        df = with_trailing_totals(
            df, [key], "event_timestamp", outcomes, lookback, like=base_df
        )
    return df.withColumns(
        {name: rint(log1p(name) / _LOG_STEP) for name in _HISTORY_FEATURES}
    )


def train(examples: DataFrame, model_path: str) -> PipelineModel | None:
    """Fit a logistic regression and save it as a new version. Return None for empty input.

    Feature hashing handles unseen gateways and currencies. Identical examples are aggregated into
    one weighted row, so the history is scanned once and the optimiser iterates over a table whose
    size is largely independent of payment volume.
    """
    numeric_cols = [name for name in _HISTORY_FEATURES if name in examples.columns]
    label = col("is_failure").cast("double").alias("label")
    weighted = materialize(
        examples.groupBy(*_CATEGORICAL_FEATURES, *numeric_cols, label).count()
    )
    stages = [
        FeatureHasher(
            inputCols=[*_CATEGORICAL_FEATURES, *numeric_cols],
            outputCol="features",
            numFeatures=8192,
        ),
        LogisticRegression(weightCol="count", regParam=0.005, maxIter=20, tol=1e-4),
    ]
    if weighted.isEmpty():
        return None
    model = Pipeline(stages=stages).fit(weighted)
    save_version(examples.sparkSession, model_path, model.save)
    return model


def load(spark: SparkSession, model_path: str) -> PipelineModel | None:
    """Load the latest saved model version, or return None if there is none."""
    version_path = latest_version(spark, model_path)
    return PipelineModel.load(version_path) if version_path else None


def score(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Add `failure_probability`, defaulting to 0.5 when there is no model."""
    if model is None:
        return examples.withColumn("failure_probability", lit(0.5))
    probability = vector_to_array(col("probability"))[1].alias("failure_probability")
    return model.transform(examples).select(*examples.columns, probability)


def train_and_score(
    events: DataFrame, cutoff: datetime, model_path: str, reuse_model: bool = False
) -> DataFrame:
    """Train on payments before `cutoff`, save the model, and score the remaining payments.

    With `reuse_model`, skip training and use the latest saved version if one exists.
    """
    spark = events.sparkSession
    examples = materialize(features(events))
    is_train = col("event_timestamp") < timestamp_literal(cutoff)
    saved_model = load(spark, model_path) if reuse_model else None
    scored = score(
        saved_model or train(examples.filter(is_train), model_path),
        examples.filter(~is_train),
    )
    return scored.select("event_id", "is_failure", "failure_probability")

"""Jobs that model API behavior from the request log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.times import timestamp_literal
from pagetide.operators import models
from pagetide.operators.incidents import Sensitivity, find_incidents
from pagetide.operators.parents import get_pending_parents
from pagetide.session import checkpoint
from pagetide.settings import SNAPSHOT_TIME
from pagetide.sources.store import Store
from pagetide.sources.tables import Tables

FAILURE_MODEL = "failure_model"
FAILURE_MODEL_ERROR = "failure_model_error"
SIZE_MODEL = "size_model"
SIZE_MODEL_ERROR = "size_model_error"
PENDING_SIZES = "pending_sizes"

HOLDOUT_PERIOD = timedelta(days=2)


def predict_attempt_failure(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    hold_out: timedelta = HOLDOUT_PERIOD,
) -> DataFrame:
    """Train a call failure model for deprioritizing retries that are likely to fail, and score the holdout period.

    Saves the model and writes its mean squared error and that of a constant baseline to ``failure_model_error``.
    """
    is_holdout = F.col("begin_timestamp") >= timestamp_literal(now - hold_out)
    with Store(spark, source, output).step("failure-model") as step:
        features = checkpoint(models.build_failure_features(step.tables.log))
        train_df = features.filter(~is_holdout)
        model_path = step.notes[FAILURE_MODEL] = step.new_path(FAILURE_MODEL)
        models.fit_failure_model(train_df).save(model_path)
        scored_df = models.predict_failure_probabilities(
            features.filter(is_holdout), PipelineModel.load(model_path)
        )
        label = F.col("failed").cast("double")
        baseline = train_df.agg(F.avg(label)).scalar()
        step.replace(
            FAILURE_MODEL_ERROR,
            _compute_mean_squared_errors(
                scored_df, label, F.col("probability"), baseline
            ),
        )
    return scored_df.select("id", "failed", "probability")


def predict_thread_size(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    hold_out: timedelta = HOLDOUT_PERIOD,
) -> DataFrame:
    """Train a model to predict an issue's ln(1 + comments) from its repository, and score the holdout period.

    Saves the model along with its mean squared error and that of a constant baseline. Also writes a prediction
    for every pending parent to ``pending_sizes``, for estimating and prioritizing the backlog.
    """
    is_holdout = F.col("begin_timestamp") >= timestamp_literal(now - hold_out)
    with Store(spark, source, output).step("size-model") as step:
        examples = checkpoint(models.thread_sizes(step.tables.log))
        model = step.replace(
            SIZE_MODEL, models.fit_size_model(examples.filter(~is_holdout))
        )
        mean = models.get_global_mean_size(model)
        scored_df = models.predict_sizes(examples.filter(is_holdout), model, mean)
        pending_urls = get_pending_parents(step.tables.parents).toDF("url").distinct()
        step.write(
            replace={
                PENDING_SIZES: models.predict_sizes(pending_urls, model, mean),
                SIZE_MODEL_ERROR: _compute_mean_squared_errors(
                    scored_df, F.col("size"), F.col("predicted"), F.lit(mean)
                ),
            }
        )
    return scored_df.select("url", "records", "predicted")


def _compute_mean_squared_errors(
    scored_df: DataFrame, label: Column, prediction: Column, baseline: Column
) -> DataFrame:
    residuals = scored_df.select(
        (prediction - label).alias("model"), (baseline - label).alias("constant")
    )
    return residuals.selectExpr(
        "count(*) AS examples",
        "avg(model * model) AS model_error",
        "avg(constant * constant) AS constant_error",
    )


def fit_latency_model(spark: SparkSession, source: str) -> DataFrame:
    """Model latency as a function of body size and time of day, for timeout tuning and capacity planning."""
    return models.latency_fit(Tables.open(spark, source).log)


def detect_api_incidents(
    spark: SparkSession, source: str, *, sensitivity: Sensitivity = Sensitivity()
) -> DataFrame:
    """Detect periods of anomalous failure rates or latency, and report their scope: service, token or repository."""
    return find_incidents(Tables.open(spark, source).log, sensitivity)

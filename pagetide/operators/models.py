"""Small statistical models of the API's behaviour. Each aggregates the request log before fitting."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions import responses
from pagetide.functions.params import DEFAULT_PER_PAGE, FIRST_PAGE
from pagetide.functions.times import DAY_MICROS
from pagetide.functions.urls import repository
from pagetide.operators.keyed import first_per_key
from pagetide.operators.ordered import accumulate, previous_non_null, running_sum
from pagetide.operators.pages import get_valid_pages, filter_successful_attempts
from pagetide.session import checkpoint

_FAILURE_FEATURES = [
    "request_last",
    "request_failures",
    "token_last",
    "repository_rate",
]

# A token's last outcome is less predictive of its next call once it is older than this.
_RECENT_SECONDS = 60

# The variance below which a term is treated as constant or collinear with the other terms.
_SINGULARITY_TOLERANCE = 1e-12

_FIT_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "coefficient": pa.float64(),
        "attempts": pa.int64(),
        "rmse": pa.float64(),
    }
)


def build_failure_features(log: DataFrame) -> DataFrame:
    """Build the ``failed`` label and the request, token and repository features for each finished call.

    Each call emits a start event and an end event on each of the three timelines. Features are computed
    at the start event from earlier end events only, which prevents leakage of future outcomes.
    """
    outcome = (
        F.when(responses.is_ok(), "ok")
        .when(responses.is_fault(), "fault")
        .when(responses.is_throttled(), "throttled")
        .when(F.col("resp_status") == responses.UNAUTHORIZED, "unauthorized")
        .otherwise("refused")
    )
    calls = log.filter(responses.is_finished()).withColumns(
        {"kind": outcome, "repository": repository("url")}
    )
    events = calls.selectExpr(
        "id",
        "kind",
        "posexplode(array(request_id, token_id, xxhash64(repository))) AS (timeline, subject)",
        "posexplode(array(begin_timestamp, greatest(begin_timestamp, end_timestamp))) AS (is_news, at)",
    )
    start_events = accumulate(
        events,
        ["timeline", "subject"],
        ["at", "is_news", "id"],
        latest=previous_non_null(F.expr("IF(is_news = 1, struct(kind, at), NULL)")),
        seen=running_sum(F.col("is_news")),
        failures=running_sum(F.expr("IF(kind = 'ok', 0, is_news)")),
    ).filter("is_news = 0")
    recency = f"IF(at - latest.at <= INTERVAL {_RECENT_SECONDS} SECONDS, ' lately', ' earlier')"
    return start_events.groupBy(
        "id", F.expr("at AS begin_timestamp"), F.expr("kind != 'ok' AS failed")
    ).agg(
        F.expr(
            "max(IF(timeline = 0, coalesce(latest.kind, 'none'), NULL)) AS request_last"
        ),
        F.expr(
            "max(IF(timeline = 0, string(least(failures, 5)), NULL)) AS request_failures"
        ),
        F.expr(
            f"max(IF(timeline = 1, coalesce(concat(latest.kind, {recency}), 'none'), NULL)) AS token_last"
        ),
        F.expr(
            "max(IF(timeline = 2, string(10 * (failures + 1) DIV (seen + 4)), NULL)) AS repository_rate"
        ),
    )


def fit_failure_model(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts failure from the output of :func:`build_failure_features`.

    The features have low cardinality, so the calls aggregate to at most a few thousand weighted rows and training
    iterations never rescan the log. A prior of one call per label keeps the fit defined for any input.
    """
    weighted_rows = features.groupBy(
        *_FAILURE_FEATURES, F.expr("double(failed) AS label")
    ).agg(F.expr("count(*) AS weight"))
    prior = features.sparkSession.range(2, numPartitions=1).selectExpr(
        *(f"'none' AS {name}" for name in _FAILURE_FEATURES),
        "double(id) AS label",
        "1L AS weight",
    )
    hasher = FeatureHasher(
        inputCols=_FAILURE_FEATURES, outputCol="features", numFeatures=1 << 12
    )
    regression = LogisticRegression(
        weightCol="weight",
        probabilityCol="chances",
        regParam=0.01,
        tol=1e-3,
        maxIter=30,
    )
    return Pipeline(stages=[hasher, regression]).fit(
        checkpoint(weighted_rows.union(prior))
    )


def predict_failure_probabilities(
    features: DataFrame, model: PipelineModel
) -> DataFrame:
    """Add each call's predicted ``probability`` of failure."""
    probability = vector_to_array(F.col("chances"))[1]
    return model.transform(features).select(
        *features.columns, probability.alias("probability")
    )


def latency_fit(log: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log latency on log body size and time of day.

    The three slopes are solved from means and covariances computed in one pass. Returns no rows if the fit is not unique.
    """
    angle = (
        f"2 * pi() * pmod(unix_micros(begin_timestamp), {DAY_MICROS}) / {DAY_MICROS}"
    )
    variables = {
        "log_chars": "ln(1 + coalesce(length(resp_text), 0))",
        "day_sin": f"sin({angle})",
        "day_cos": f"cos({angle})",
        "target": "ln((unix_micros(end_timestamp) - unix_micros(begin_timestamp)) / 1000)",
    }
    names = list(variables)
    timed_attempts = filter_successful_attempts(log).filter(
        "end_timestamp > begin_timestamp"
    )
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    count, means, covariances = (
        timed_attempts.selectExpr(
            *(f"{expression} AS {name}" for name, expression in variables.items())
        )
        .agg(
            F.count("*"),
            F.array(*map(F.avg, names)),
            F.array(*(F.covar_pop(names[i], names[j]) for i, j in pairs)),
        )
        .first()
    )
    cov_matrix = np.zeros((len(names), len(names)))
    for (i, j), covariance in zip(pairs, covariances):
        cov_matrix[i, j] = cov_matrix[j, i] = covariance or 0.0

    rows = []
    if (
        count >= len(names)
        and np.linalg.eigvalsh(cov_matrix[:-1, :-1]).min() > _SINGULARITY_TOLERANCE
    ):
        slopes = np.linalg.solve(cov_matrix[:-1, :-1], cov_matrix[:-1, -1])
        coefficients = {
            "intercept": means[-1] - slopes @ means[:-1],
            **dict(zip(names, slopes)),
        }
        fit_stats = {
            "attempts": count,
            "rmse": math.sqrt(
                max(cov_matrix[-1, -1] - slopes @ cov_matrix[:-1, -1], 0.0)
            ),
        }
        rows = [
            {"term": term, "coefficient": value, **fit_stats}
            for term, value in coefficients.items()
        ]
    return log.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _FIT_SCHEMA))


def thread_sizes(log: DataFrame) -> DataFrame:
    """Return the ``records`` count and ``size``, ln(1 + records), of each URL's earliest default-size first page."""
    first_pages = get_valid_pages(log).filter(
        f"page = {FIRST_PAGE} AND per_page = {DEFAULT_PER_PAGE}"
    )
    examples = first_pages.selectExpr(
        "url", "begin_timestamp", "id", "record_count AS records"
    )
    return first_per_key(examples, ["url"], ["begin_timestamp", "id"]).selectExpr(
        "*", "ln(1 + records) AS size"
    )


def fit_size_model(examples: DataFrame) -> DataFrame:
    """Estimate the ``expected`` size per repository. The row with a null repository holds the global mean.

    Each repository's mean is shrunk towards the global mean, more strongly when it has fewer threads. The
    shrinkage depends on the ratio of within-repository to between-repository variance.
    """
    repository_stats = checkpoint(
        examples.groupBy(repository("url").alias("repository")).agg(
            F.expr("count(*) AS n"),
            F.expr("avg(size) AS own"),
            F.expr("var_pop(size) * count(*) AS scatter"),
        )
    )
    global_mean, within_var, between_var = repository_stats.selectExpr(
        "coalesce(sum(n * own) / sum(n), 0) AS overall",
        "coalesce(try_divide(sum(scatter), sum(n - 1)), 1) AS inside",
        "coalesce(sum(n * own * own) / sum(n) - overall * overall - inside * (count(*) - 1) / sum(n), 0) AS across",
    ).first()
    weight = (
        F.col("n") / (F.col("n") + within_var / between_var)
        if between_var > 0
        else F.lit(0.0)
    )
    estimates = repository_stats.select(
        "repository",
        ((1 - weight) * global_mean + weight * F.col("own")).alias("expected"),
    )
    return estimates.union(
        examples.sparkSession.range(1, numPartitions=1).select(
            F.lit(None), F.lit(global_mean)
        )
    )


def get_global_mean_size(model: DataFrame) -> float:
    """Return the global mean of a :func:`fit_size_model` model, the fallback for unseen repositories."""
    return model.filter("repository IS NULL").first()["expected"]


def predict_sizes(df: DataFrame, model: DataFrame, fallback: float) -> DataFrame:
    """Add the ``predicted`` size of each ``url``."""
    joined = df.withColumn("repository", repository("url")).join(
        model, "repository", "left"
    )
    return joined.select(
        *df.columns, F.coalesce("expected", F.lit(fallback)).alias("predicted")
    )

"""Detect periods of elevated API failure rate or latency and attribute them to the service, a token or a repository."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions import responses
from pagetide.functions.times import micros_between
from pagetide.functions.urls import repository
from pagetide.operators.keyed import lookup
from pagetide.session import checkpoint

SERVICE = "service"

_SUBJECT_KEY = ["scope", "subject"]


@dataclass(frozen=True)
class Sensitivity:
    """Anomaly thresholds. An hour is flagged only if its degradation is statistically and practically significant.

    Attributes:
        min_score: Minimum z-score, in standard errors above the expected value.
        min_extra_failures: Minimum absolute increase over the expected failure rate.
        min_slowdown: Minimum ratio of geometric mean latency to expected latency.
        min_requests: Minimum number of distinct requests for an hour to be evaluated.
    """

    min_score: float = 4.0
    min_extra_failures: float = 0.15
    min_slowdown: float = 2.0
    min_requests: int = 10


def find_incidents(log: DataFrame, sensitivity: Sensitivity) -> DataFrame:
    """Return one row per run of consecutive anomalous hours for the service, a token or a repository.

    A token or repository is flagged only if it performed worse than both its own baseline and all other traffic
    in that hour. The service is flagged only if no single token or repository explains the anomaly.
    """
    hourly = checkpoint(_hourly_metrics(log))
    baseline = _median_metrics(hourly.filter(F.col("scope") == SERVICE), []).first()
    metrics = lookup(
        _with_peer_metrics(hourly, sensitivity),
        _subject_baselines(hourly, baseline["rate"], baseline["latency"]),
        _SUBJECT_KEY,
    )

    min_rate_delta = sensitivity.min_extra_failures
    min_log_slowdown = math.log(sensitivity.min_slowdown)
    scored = metrics.selectExpr(
        "*",
        "least(greatest(normal_rate, rest_rate, 0.01), 0.99) AS expected_rate",
        "failures / requests - expected_rate AS extra_rate",
        "try_divide(latency_sum, timed) - greatest(normal_latency, rest_latency) AS extra_latency",
        "extra_rate / sqrt(expected_rate * (1 - expected_rate) / requests) AS failure_score",
        f"extra_latency * sqrt(timed) / {max(baseline['spread'], 0.1)} AS latency_score",
        f"""failure_score >= {sensitivity.min_score} AND extra_rate >= {min_rate_delta}
            AND (unexplained_rate < normal_rate + {min_rate_delta / 2}) IS NOT TRUE AS failing""",
        f"""(latency_score >= {sensitivity.min_score} AND extra_latency >= {min_log_slowdown}) IS TRUE
            AND (unexplained_latency < normal_latency + {min_log_slowdown / 2}) IS NOT TRUE AS slow""",
    )
    return _merge_consecutive_hours(
        scored.filter(f"requests >= {sensitivity.min_requests} AND (failing OR slow)")
    )


def _hourly_metrics(log: DataFrame) -> DataFrame:
    """Aggregate hourly metrics for the service, each token and each repository. Latency is in log milliseconds.

    URL-specific errors, such as a 404, do not count as API failures. Failures are correlated across retries,
    so each request counts once per hour, using the averages of its calls.
    """
    is_failure = (
        responses.is_fault()
        | responses.is_throttled()
        | (F.col("resp_status") == responses.UNAUTHORIZED)
    )
    log_latency = F.ln(micros_between("begin_timestamp", "end_timestamp") / 1000)
    subjects_expr = (
        f"map('{SERVICE}', 'all', 'token', string(token_id), 'repository', repository)"
    )
    return (
        log.filter(responses.is_finished())
        .withColumns(
            {
                "hour": F.date_trunc("hour", "begin_timestamp"),
                "repository": repository("url"),
            }
        )
        .groupBy("hour", "token_id", "repository", "request_id")
        .agg(
            F.avg(is_failure.cast("int")).alias("failed"),
            F.avg(log_latency).alias("latency"),
        )
        .selectExpr("*", f"explode({subjects_expr}) AS (scope, subject)")
        .groupBy(*_SUBJECT_KEY, "hour")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("sum(failed) AS failures"),
            F.expr("count(latency) AS timed"),
            F.expr("coalesce(sum(latency), 0) AS latency_sum"),
            F.expr("stddev_pop(latency) AS latency_spread"),
        )
    )


def _median_metrics(hourly: DataFrame, keys: list[str]) -> DataFrame:
    """Compute medians of the hourly metrics, which are robust to the outliers that incidents cause."""
    return hourly.groupBy(*keys).agg(
        F.expr("count(*) AS hours"),
        F.expr("coalesce(percentile_approx(failures / requests, 0.5), 0) AS rate"),
        F.expr(
            "coalesce(percentile_approx(try_divide(latency_sum, timed), 0.5), 0) AS latency"
        ),
        F.expr("coalesce(percentile_approx(latency_spread, 0.5), 0) AS spread"),
    )


def _subject_baselines(
    hourly: DataFrame, service_rate: float, service_latency: float
) -> DataFrame:
    """Compute each subject's baseline, shrinking it towards the service baseline when it has few hours of data."""
    return _median_metrics(hourly, _SUBJECT_KEY).selectExpr(
        *_SUBJECT_KEY,
        f"((hours - 1) * rate + {service_rate}) / hours AS normal_rate",
        f"((hours - 1) * latency + {service_latency}) / hours AS normal_latency",
    )


def _with_peer_metrics(hourly: DataFrame, sensitivity: Sensitivity) -> DataFrame:
    """Add hourly leave-one-out metrics to each subject's row, and their minimums to the service's row.

    A subject that made nearly all of an hour's calls is indistinguishable from the service, so its row is
    dropped and the service's row represents it.
    """
    service = hourly.filter(F.col("scope") == SERVICE)
    subjects = (
        hourly.join(
            service.selectExpr(
                "hour", "struct(requests, failures, timed, latency_sum) AS total"
            ),
            "hour",
        )
        .filter(f"total.requests - requests >= {max(sensitivity.min_requests, 1)}")
        .selectExpr(
            *hourly.columns,
            "(total.failures - failures) / (total.requests - requests) AS rest_rate",
            "try_divide(total.latency_sum - latency_sum, total.timed - timed) AS rest_latency",
        )
    )
    unexplained = subjects.groupBy("hour").agg(
        F.expr("min(rest_rate) AS unexplained_rate"),
        F.expr("min(rest_latency) AS unexplained_latency"),
    )
    return service.join(unexplained, "hour", "left").unionByName(
        subjects, allowMissingColumns=True
    )


def _merge_consecutive_hours(anomalies: DataFrame) -> DataFrame:
    symptom_expr = "concat_ws('+', IF(bool_or(failing), 'failures', NULL), IF(bool_or(slow), 'latency', NULL))"
    return (
        anomalies.groupBy(*_SUBJECT_KEY, F.session_window("hour", "1 hour"))
        .agg(
            F.expr("min(hour) AS started_at"),
            F.expr("max(hour) + INTERVAL 1 HOUR AS ended_at"),
            F.expr(f"{symptom_expr} AS symptom"),
            F.expr("sum(requests) AS requests"),
            F.expr("sum(failures) / sum(requests) AS failure_rate"),
            F.expr("max(normal_rate) AS normal_failure_rate"),
            F.expr("exp(try_divide(sum(latency_sum), sum(timed))) AS latency_ms"),
            F.expr("exp(max(normal_latency)) AS normal_latency_ms"),
            F.expr("max(greatest(failure_score, latency_score)) AS score"),
        )
        .drop("session_window")
    )

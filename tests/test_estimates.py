"""Tests that validate sketches against exact results and models against held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from pagetide import specifications
from pagetide.operators import models, sketches
from pagetide.plans import estimates, predictions
from pagetide.schemas import LOG
from tests.comparison import run_duckdb_query
from tests.rows import (
    NOW,
    at,
    to_multiset,
    call,
    listing,
    make_page_body,
    parent,
    records,
    stored,
    values,
)

HOUR_MS = 3_600_000


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def run_exact_query(source_dir, query):
    return [
        tuple(row.values())
        for row in run_duckdb_query(
            source_dir, specifications.prepend_term_definitions(query)
        ).to_pylist()
    ]


def test_percentile_rank_error_is_within_half_a_percent(spark, folder):
    durations = defaultdict(list)
    for day, outcome, duration in run_exact_query(
        folder,
        """SELECT begin_timestamp::DATE, outcome, epoch_us(end_timestamp) - epoch_us(begin_timestamp) AS duration
        FROM calls WHERE duration >= 0 ORDER BY duration""",
    ):
        durations[day, outcome].append(duration)
    report = records(estimates.approx_latency_percentiles(spark, folder))
    assert {(row["log_day"], row["outcome"]): row["attempts"] for row in report} == {
        k: len(v) for k, v in durations.items()
    }
    for row in report:
        group_durations = durations[row["log_day"], row["outcome"]]
        n = row["attempts"]
        for column, q in (("p50_us", 0.5), ("p95_us", 0.95), ("p99_us", 0.99)):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n) + 1, n)
            assert (
                group_durations[min_rank - 1]
                <= row[column]
                <= group_durations[max_rank - 1]
            )


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_distinct_counts_are_within_five_percent(request, session, folder):
    observations = run_exact_query(
        folder,
        "SELECT begin_timestamp::DATE AS day, comment_id, user_id FROM sightings",
    )
    report = records(
        estimates.approx_distinct_coverage(request.getfixturevalue(session), folder)
    )
    assert {row["log_day"]: row["sightings"] for row in report} == Counter(
        day for day, _, _ in observations
    )
    for row in report:
        for column, index in (("comments", 1), ("users", 2)):
            daily_ids = {
                observation[index]
                for observation in observations
                if observation[0] == row["log_day"]
            } - {None}
            cumulative_ids = {
                observation[index]
                for observation in observations
                if observation[0] <= row["log_day"]
            } - {None}
            assert row[column] == pytest.approx(len(daily_ids), rel=0.05, abs=2)
            assert row[f"{column}_so_far"] == pytest.approx(
                len(cumulative_ids), rel=0.05, abs=2
            )


def test_distinct_user_count_is_zero_for_day_without_users(spark, source):
    coverage_df = estimates.approx_distinct_coverage(
        spark, source(request_log=[call(1, body='[{"id": 1}, {"id": 1}]')])
    )
    assert values(
        coverage_df, "sightings", "comments", "users", "comments_so_far", "users_so_far"
    ) == [(2, 1, 0, 1, 0)]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    total = 400_000
    name_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 200 IN (1, 2, 4) THEN 'one'
        WHEN id % 200 = 5 THEN 'low' ELSE string(id) END"""
    log_df = spark.range(total).selectExpr(
        f"concat('/repos/o/', {name_expr}, '/') AS url"
    )
    actual = dict(
        values(
            sketches.find_heavy_hitter_repositories(log_df, 0.01),
            "repository",
            "attempts",
        )
    )
    assert actual == pytest.approx(
        {"o/hot": total / 3, "o/one": total / 100}, abs=0.005 * total
    )


def test_fetched_parent_filter_is_compact_with_no_false_negatives(
    spark, data_dir, output
):
    source_dir = str(data_dir / "sf0.1")
    loaded_urls = {
        url
        for (url,) in run_exact_query(
            source_dir, "SELECT url FROM calls WHERE record_count IS NOT NULL"
        )
    }
    actual = values(
        estimates.fetched_parent_filter(spark, source_dir, output),
        "url",
        "maybe_loaded",
    )
    assert [url for url, _ in actual] == sorted(
        url
        for (url,) in run_exact_query(
            source_dir, "SELECT DISTINCT url FROM issue_arrivals WHERE url <> ''"
        )
    )
    assert all(
        maybe_loaded for url, maybe_loaded in actual if f"{url}/comments" in loaded_urls
    )
    false_positive_flags = [
        maybe_loaded
        for url, maybe_loaded in actual
        if f"{url}/comments" not in loaded_urls
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags)
    assert sum(
        path.stat().st_size for path in Path(output).rglob("*.parquet")
    ) < 4 * len(loaded_urls)


def test_latency_model_matches_least_squares_solution(spark, folder):
    sample = run_exact_query(
        folder,
        """SELECT coalesce(length(resp_text), 0), epoch_us(begin_timestamp), epoch_us(end_timestamp)
        FROM calls WHERE outcome = 'ok' AND end_timestamp > begin_timestamp""",
    )
    response_lengths, start_us, end_us = np.array(sample).T
    angle = 2 * np.pi * (start_us % 86_400_000_000) / 86_400_000_000
    terms = {
        "intercept": np.ones(len(sample)),
        "log_chars": np.log1p(response_lengths),
        "day_sin": np.sin(angle),
        "day_cos": np.cos(angle),
    }
    coefficients, [residual_sum_squares], _, _ = np.linalg.lstsq(
        np.column_stack(list(terms.values())), np.log((end_us - start_us) / 1000)
    )
    model_df = predictions.fit_latency_model(spark, folder)
    assert dict(values(model_df, "term", "coefficient")) == pytest.approx(
        dict(zip(terms, coefficients)), abs=1e-10
    )
    assert values(model_df, "attempts", "rmse")[0] == (
        len(sample),
        pytest.approx(math.sqrt(residual_sum_squares / len(sample))),
    )


def test_latency_model_is_empty_when_a_feature_is_constant(spark, source):
    log_rows = [call(call_id, began=at(-call_id * HOUR_MS)) for call_id in range(20)]
    assert predictions.fit_latency_model(spark, source(request_log=log_rows)).isEmpty()


def test_failure_predictions_beat_constant_baseline_on_held_out_days(
    spark, folder, output
):
    labels = run_exact_query(
        folder,
        "SELECT id, outcome <> 'ok' AS failed, begin_timestamp >= '2024-01-30' FROM calls WHERE outcome <> 'open'",
    )
    scored = values(
        predictions.predict_attempt_failure(spark, folder, output),
        "id",
        "failed",
        "probability",
    )
    assert [row[:2] for row in scored] == sorted(
        (call_id, failed) for call_id, failed, is_holdout in labels if is_holdout
    )
    base_rate = np.mean([failed for _, failed, is_holdout in labels if not is_holdout])
    model_mse = np.mean(
        [(probability - failed) ** 2 for _, failed, probability in scored]
    )
    baseline_mse = np.mean([(base_rate - failed) ** 2 for _, failed, _ in scored])
    assert model_mse <= 0.75 * baseline_mse
    reported = values(
        stored(spark, output, predictions.FAILURE_MODEL_ERROR),
        "model_error",
        "constant_error",
    )
    assert reported == [pytest.approx((model_mse, baseline_mse))]


def test_failure_features_use_only_previously_completed_calls(spark, source):
    log_rows = [
        call(1, 404, began=at(0), end_timestamp=at(100), request_id=1),
        call(2, 500, began=at(100), end_timestamp=at(-500), request_id=1),
        call(3, 429, began=at(50), end_timestamp=at(900), request_id=1),
        call(4, 200, began=at(101), request_id=1),
    ]
    features_df = models.build_failure_features(
        stored(spark, source(request_log=log_rows), LOG)
    )
    assert values(features_df, "id", "request_last", "request_failures") == [
        (1, "none", "0"),
        (2, "none", "0"),
        (3, "none", "0"),
        (4, "fault", "2"),
    ]


def test_size_predictions_beat_constant_baseline_and_cover_backlog(
    spark, folder, output
):
    examples = run_exact_query(
        folder,
        """SELECT url, record_count, begin_timestamp >= '2024-01-30' FROM calls
        WHERE record_count IS NOT NULL AND page = 1 AND per_page = 100
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY begin_timestamp, id) = 1""",
    )
    scored = values(
        predictions.predict_thread_size(spark, folder, output),
        "url",
        "records",
        "predicted",
    )
    assert [row[:2] for row in scored] == sorted(
        (url, size) for url, size, is_holdout in examples if is_holdout
    )
    train_mean = np.mean(
        [math.log1p(size) for _, size, is_holdout in examples if not is_holdout]
    )
    model_mse = np.mean(
        [(predicted - math.log1p(size)) ** 2 for _, size, predicted in scored]
    )
    assert model_mse <= 0.95 * np.mean(
        [(train_mean - math.log1p(size)) ** 2 for _, size, _ in scored]
    )
    pending = run_exact_query(
        folder, "SELECT DISTINCT url FROM issue_loading WHERE comment_state = 'TO_DO'"
    )
    sizes_df = stored(spark, output, predictions.PENDING_SIZES)
    assert to_multiset(sizes_df.filter("predicted >= 0").select("url")) == Counter(
        pending
    )


def test_models_predict_defaults_without_training_data(spark, source):
    source_dir = source(
        request_log=[call(1, body=make_page_body(1))], issue_loading=[parent(1)]
    )
    assert values(
        predictions.predict_attempt_failure(spark, source_dir), "probability"
    ) == [pytest.approx(0.5)]
    assert values(predictions.predict_thread_size(spark, source_dir), "predicted") == [
        0.0
    ]


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_latency_percentiles,
        estimates.approx_distinct_coverage,
        estimates.approx_heavy_repositories,
        estimates.fetched_parent_filter,
        predictions.fit_latency_model,
        predictions.predict_attempt_failure,
        predictions.predict_thread_size,
        predictions.detect_api_incidents,
    ],
)
def test_empty_log_returns_no_rows(spark, source, job):
    assert records(job(spark, source())) == []


def test_detects_only_injected_incidents_with_correct_scope(spark, source):
    rng, log_rows = random.Random(3), []
    for call_id in range(48 * 200):
        hour = call_id // 200
        token_id = rng.randrange(4)
        repository = f"own/r{rng.randrange(5)}"
        is_outage = hour in (10, 11) or (hour == 20 and token_id == 3)
        # One repository has a high baseline failure rate, which must not be flagged as an incident.
        failed = rng.random() < (
            0.8 if is_outage else 0.3 if repository == "own/r0" else 0.03
        )
        latency_ms = rng.lognormvariate(5, 0.4) * (
            8 if hour == 30 and repository == "own/r2" else 1
        )
        start_time = at(hour * HOUR_MS + rng.randrange(HOUR_MS))
        end_time = start_time + timedelta(milliseconds=latency_ms)
        log_rows.append(
            call(
                call_id,
                503 if failed else 200,
                began=start_time,
                end_timestamp=end_time,
                token_id=token_id,
                url=listing(1, repository),
            )
        )

    # Repeated failures of a single request and 404s for deleted issues must not be flagged as incidents.
    log_rows += [
        call(
            20_000 + n,
            500,
            began=at(40 * HOUR_MS),
            request_id=-1,
            url=listing(2, "own/r9"),
        )
        for n in range(12)
    ]
    log_rows += [
        call(30_000 + n, 404, began=at(42 * HOUR_MS), url=listing(n, "own/r1"))
        for n in range(60)
    ]

    incidents_df = predictions.detect_api_incidents(spark, source(request_log=log_rows))
    assert values(
        incidents_df, "started_at", "ended_at", "scope", "subject", "symptom"
    ) == [
        (
            NOW + timedelta(hours=10),
            NOW + timedelta(hours=12),
            "service",
            "all",
            "failures",
        ),
        (
            NOW + timedelta(hours=20),
            NOW + timedelta(hours=21),
            "token",
            "3",
            "failures",
        ),
        (
            NOW + timedelta(hours=30),
            NOW + timedelta(hours=31),
            "repository",
            "own/r2",
            "latency",
        ),
    ]

"""Time-series analyses of API calls. None requires all calls for a token or an hour to fit in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions import responses
from pagetide.functions.times import HOUR_MICROS, micros_between
from pagetide.operators.keyed import last_per_key, lookup
from pagetide.operators.ordered import (
    SpanPartitioner,
    accumulate,
    next_non_null,
    previous_non_null,
    row_number,
    running_sum,
)
from pagetide.operators.pages import get_valid_pages
from pagetide.schemas import PROCESSED
from pagetide.session import CountedDataFrame
from pagetide.settings import Settings

CALL_ORDER = ["begin_timestamp", "id"]


def compute_pacing_stats(log: DataFrame, settings: Settings) -> DataFrame:
    """Compute each token's gaps between calls and peak call count over a one-hour sliding window.

    Each call emits +1 when it starts and -1 an hour later, so the running sum is the number of calls in the
    window. Gaps are checked against the configured spacing with a tolerance of one tick.
    """
    deltas_expr = f"""inline(array(
        struct(unix_micros(begin_timestamp) AS at, 1 AS began, 1 AS change),
        struct(unix_micros(begin_timestamp) + {HOUR_MICROS} AS at, 0 AS began, -1 AS change)))"""
    running_counts = accumulate(
        log.selectExpr("token_id", "id", deltas_expr),
        ["token_id"],
        ["at", "change", "id"],
        in_hour=running_sum(F.col("change")),
        previous_begin=previous_non_null(F.expr("IF(began = 1, at, NULL)")),
    )
    min_allowed_gap_us = (settings.spacing_ms - settings.tick_ms) * 1000
    return (
        running_counts.filter("began = 1")
        .groupBy("token_id")
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr(
                f"count_if(at - previous_begin < {min_allowed_gap_us}) AS too_close"
            ),
            F.expr("min(at - previous_begin) AS min_gap_us"),
            F.expr("max(in_hour) AS peak_hour_attempts"),
            F.expr(f"max(in_hour) > {settings.hourly_quota} AS over_quota"),
        )
    )


def find_throttle_runs(log: DataFrame, settings: Settings) -> DataFrame:
    """Find runs of consecutive throttled calls per token by grouping on the next unthrottled call."""
    calls = log.filter(responses.is_finished()).select(
        "token_id",
        *CALL_ORDER,
        responses.is_throttled().alias("throttled"),
        responses.is_ok().alias("ok"),
    )
    with_run_end = accumulate(
        calls,
        ["token_id"],
        CALL_ORDER,
        ended_by=next_non_null(F.expr("IF(throttled, NULL, id)")),
        recovered_at=next_non_null(F.expr("IF(ok, begin_timestamp, NULL)")),
    )
    return (
        with_run_end.filter("throttled")
        .groupBy("token_id", "ended_by")
        .agg(
            F.expr("min(struct(begin_timestamp, id)).id AS first_log_id"),
            F.expr("min(begin_timestamp) AS started_at"),
            F.expr("max(begin_timestamp) AS last_at"),
            F.expr("count(*) AS attempts"),
            F.expr(f"count(*) * {settings.backoff_ms} DIV 1000 AS backoff_seconds"),
            F.expr("min(recovered_at) AS recovered_at"),
        )
        .drop("ended_by")
    )


def compute_retry_success_rates(log: DataFrame) -> DataFrame:
    """Compute the success rate of finished attempts by attempt number and previous outcome."""
    calls = log.filter(responses.is_finished()).select(
        "request_id", *CALL_ORDER, responses.outcome().alias("outcome")
    )
    numbered = accumulate(
        calls,
        ["request_id"],
        CALL_ORDER,
        attempt_no=row_number(),
        before=previous_non_null(F.col("outcome")),
    )
    return (
        numbered.groupBy(
            "attempt_no", F.expr("coalesce(before, 'none') AS previous_outcome")
        )
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr(f"count_if(outcome = '{responses.OK}') AS successes"),
        )
        .selectExpr("*", "successes / attempts AS success_rate")
    )


def retry_decisions(attempts: CountedDataFrame, settings: Settings) -> DataFrame:
    """Add a running ``failures`` count and a ``decision`` (success, retry or dead letter) to each attempt.

    ``attempts`` must have ``request_id``, ``begin_timestamp``, ``id`` and ``ok``. The count resets after a
    success or a dead letter, so it is derived from the number of attempts since the request's last success.
    """
    spans = SpanPartitioner(attempts.rows, ["request_id"], CALL_ORDER, attempts.size)
    numbered = spans.accumulate(spans.rows, turn=row_number())
    limit = settings.max_failures
    return (
        spans.accumulate(
            numbered, last_success=previous_non_null(F.expr("IF(ok, turn, NULL)"))
        )
        .withColumn(
            "failures",
            F.expr(
                f"CAST((turn - 1 - coalesce(last_success, 0)) % {limit} + IF(ok, 0, 1) AS int)"
            ),
        )
        .selectExpr(
            *attempts.rows.columns,
            "failures",
            f"CASE WHEN ok THEN 'success' WHEN failures = {limit} THEN 'dead_letter' ELSE 'retry' END AS decision",
        )
    )


def compute_hourly_peak_concurrency(log: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent calls per clock hour and when it was first reached."""
    deltas_expr = "inline(array(struct(begin_timestamp AS at, 1 AS change), struct(end_timestamp AS at, -1 AS change)))"
    events = log.filter("end_timestamp > begin_timestamp").selectExpr("id", deltas_expr)
    running_counts = accumulate(
        events,
        [],
        ["at", "id"],
        after_change=running_sum(F.col("change")),
        since=previous_non_null(F.col("at")),
    )
    # Concurrency is constant between consecutive events, and one such interval may span several hours.
    hours_expr = "sequence(date_trunc('hour', since), at - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)"
    hourly_concurrency = (
        running_counts.filter("since < at AND after_change > change")
        .selectExpr(
            "since",
            "after_change - change AS peak",
            f"explode({hours_expr}) AS hour_start",
        )
        .groupBy("hour_start", "peak")
        .agg(F.expr("min(greatest(since, hour_start)) AS peak_at"))
    )
    return last_per_key(hourly_concurrency, ["hour_start"], ["peak"])


def find_refetched_pages(log: DataFrame) -> DataFrame:
    """Find pages fetched more than once and count how often the body matched the previous fetch."""
    page_key = ["url", "page", "per_page"]
    pages, row_count = CountedDataFrame.of(
        get_valid_pages(log).select(
            *page_key, *CALL_ORDER, responses.body_digest().alias("digest")
        )
    )
    return (
        accumulate(
            pages,
            page_key,
            CALL_ORDER,
            row_count,
            before=previous_non_null(F.col("digest")),
        )
        .groupBy(*page_key)
        .agg(
            F.expr("count(*) AS fetches"),
            F.expr("count_if(digest = before) AS unchanged"),
            F.expr("min(begin_timestamp) AS first_at"),
            F.expr("max(begin_timestamp) AS last_at"),
        )
        .filter("fetches > 1")
    )


def compute_queue_delay_percentiles(history: DataFrame) -> DataFrame:
    """Compute exact queue delay percentiles for closed requests per day and final outcome."""
    group_cols = ["closed_day", "ending"]
    delays, row_count = CountedDataFrame.of(
        history.filter("closed_at IS NOT NULL")
        .distinct()
        .groupBy(
            F.expr("to_date(closed_at) AS closed_day"),
            F.expr(f"IF(state = '{PROCESSED}', 'success', 'dead_letter') AS ending"),
            micros_between("created_at", "closed_at").alias("delay"),
        )
        .agg(F.expr("count(*) AS copies"), F.expr("sum(retry_count) AS attempts"))
    )
    ranked = accumulate(
        delays, group_cols, ["delay"], row_count, reached=running_sum(F.col("copies"))
    )
    totals = delays.groupBy(*group_cols).agg(F.expr("sum(copies) AS requests"))
    return (
        lookup(ranked, totals, group_cols)
        .groupBy(*group_cols, "requests")
        .agg(
            F.expr(
                "min(delay) FILTER (WHERE reached * 100 >= requests * 50) AS median_us"
            ),
            F.expr(
                "min(delay) FILTER (WHERE reached * 100 >= requests * 95) AS p95_us"
            ),
            F.expr("max(delay) AS max_us"),
            F.expr("sum(attempts) / sum(copies) AS mean_attempts"),
        )
    )

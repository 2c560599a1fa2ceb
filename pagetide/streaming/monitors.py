"""Streaming aggregations that keep monitoring metrics up to date, with partial aggregation before the shuffle.

By default there is no watermark, so window state is retained indefinitely. Pass a ``lateness`` such as
``"1 day"`` to close windows after that delay and drop any rows that arrive for them later.

Each batch appends only the rows it updates. If a job rewrites the source table, the metrics are rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions import responses
from pagetide.operators.queue import is_claimable
from pagetide.operators.tokens import extract_quota_readings
from pagetide.schemas import LOG, QUEUE
from pagetide.settings import DEFAULTS, Settings
from pagetide.sources.store import Store
from pagetide.streaming.runner import (
    FILES_PER_BATCH,
    run_streaming_aggregation,
    read_stream,
)

DUE_TICKS = "due_ticks"
FAILURE_WINDOWS = "failure_windows"
TOKEN_QUOTAS = "token_quotas"


def stream_due_windows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    lateness: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count scheduled and claimable requests in tumbling windows centered on each tick."""
    store = Store(spark, source, output)
    store.start_over_if_rewritten(DUE_TICKS, store.source.files(QUEUE))
    tick = f"{settings.tick_ms} milliseconds"
    half_tick = f"{settings.tick_ms * 500} microseconds"
    tick_counts = (
        _with_optional_watermark(
            read_stream(store, QUEUE, files_per_batch), "execute_at", lateness
        )
        .groupBy(F.window("execute_at", tick, startTime=half_tick))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_claimable()).alias("claimable"),
        )
        .selectExpr(
            f"window.start + INTERVAL {half_tick} AS tick", "requests", "claimable"
        )
    )
    return run_streaming_aggregation(store, DUE_TICKS, tick_counts, ["tick"])


def stream_failure_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    length: str = "10 minutes",
    every: str = "5 minutes",
    min_attempts: int = 20,
    fault_share: float = 0.25,
    lateness: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count faults and throttled calls in sliding windows, and set ``alert`` for suspected API outages."""
    store = Store(spark, source, output)
    store.start_over_if_rewritten(FAILURE_WINDOWS, store.source.files(LOG))
    alert = (F.col("attempts") >= min_attempts) & (
        F.col("faults") >= F.col("attempts") * fault_share
    )
    window_counts = (
        _with_optional_watermark(
            read_stream(store, LOG, files_per_batch), "end_timestamp", lateness
        )
        .groupBy(F.window("end_timestamp", length, every))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(responses.is_fault()).alias("faults"),
            F.count_if(responses.is_throttled()).alias("throttled"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "attempts",
            "faults",
            "throttled",
            alert.alias("alert"),
        )
    )
    return run_streaming_aggregation(
        store, FAILURE_WINDOWS, window_counts, ["window_start"]
    )


def stream_token_quota(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track the latest reported quota of each token. A late response never overwrites a newer one."""
    store = Store(spark, source, output)
    store.start_over_if_rewritten(TOKEN_QUOTAS, store.source.files(LOG))
    quotas = (
        extract_quota_readings(
            read_stream(store, LOG, files_per_batch).filter(responses.is_finished())
        )
        .filter("remaining IS NOT NULL")
        .groupBy("token_id")
        .agg(
            F.expr("max_by(remaining, struct(end_timestamp, id)) AS remaining"),
            F.expr("max(end_timestamp) AS read_at"),
            F.expr("count(*) AS readings"),
            F.expr("count_if(remaining <= 0) AS exhausted_readings"),
        )
        .selectExpr(
            "token_id",
            "remaining",
            "read_at",
            "remaining <= 0 AS exhausted",
            "readings",
            "exhausted_readings",
        )
    )
    return run_streaming_aggregation(store, TOKEN_QUOTAS, quotas, ["token_id"])


def _with_optional_watermark(
    df: DataFrame, event_time_column: str, lateness: str | None
) -> DataFrame:
    timestamped_df = df.filter(F.isnotnull(event_time_column))
    return (
        timestamped_df.withWatermark(event_time_column, lateness)
        if lateness
        else timestamped_df
    )

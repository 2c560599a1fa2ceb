"""Read-only jobs that report ingestion progress and audit the service's behavior."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators import leaks, tallies, timelines
from pagetide.settings import DEFAULTS, Settings
from pagetide.sources.tables import Tables


def daily_ingest_report(spark: SparkSession, source: str) -> DataFrame:
    """Report calls, URLs, tokens, records and bytes per day and outcome, with subtotals under ``all``."""
    return tallies.daily_totals(Tables.open(spark, source).log)


def repository_progress(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of queued, pending and completed issues, and the calls made, per repository."""
    tables = Tables.open(spark, source)
    return tallies.progress(tables.parents, tables.queue, tables.log)


def token_hourly_usage(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report quota usage and throttled call counts per token and clock hour."""
    return tallies.hourly_usage(Tables.open(spark, source).log, settings)


def error_signatures(spark: SparkSession, source: str) -> DataFrame:
    """Group logged errors by their first line, with URLs, secrets and numbers masked."""
    return tallies.error_groups(Tables.open(spark, source).log)


def reconcile_log_history(spark: SparkSession, source: str) -> DataFrame:
    """Find pages whose attempt or success counts differ between the log and history tables."""
    tables = Tables.open(spark, source)
    return tallies.discrepancies(tables.log, tables.history)


def audit_pacing(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each token against its minimum call interval and its quota over a sliding one-hour window."""
    return timelines.compute_pacing_stats(Tables.open(spark, source).log, settings)


def audit_credential_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Find tokens whose secret appears in plaintext anywhere in the log, so that they can be rotated."""
    tables = Tables.open(spark, source)
    return leaks.find_leaks(tables.log, tables.tokens)


def throttle_episodes(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find runs of consecutive throttled calls per token, with the backoff incurred and the time of recovery."""
    return timelines.find_throttle_runs(Tables.open(spark, source).log, settings)


def retry_success_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute success rates by attempt number and previous outcome, to tune the retry limit."""
    return timelines.compute_retry_success_rates(Tables.open(spark, source).log)


def peak_concurrency(spark: SparkSession, source: str) -> DataFrame:
    """Compute the peak number of concurrent calls per hour, to size the fetch worker pool."""
    return timelines.compute_hourly_peak_concurrency(Tables.open(spark, source).log)


def refetch_waste(spark: SparkSession, source: str) -> DataFrame:
    """Find pages that were fetched more than once and count the calls that returned no new data."""
    return timelines.find_refetched_pages(Tables.open(spark, source).log)


def settlement_delays(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily percentiles of the time requests spent queued before succeeding or failing permanently."""
    return timelines.compute_queue_delay_percentiles(Tables.open(spark, source).history)

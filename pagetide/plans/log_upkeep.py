"""Request log maintenance jobs. Each rewrites the log partitioned by day, with credential headers removed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.headers import strip_credential
from pagetide.functions.times import plus_ms
from pagetide.operators import leaks, request_log
from pagetide.operators.keyed import update
from pagetide.schemas import AMENDMENTS, LOG, RESULTS
from pagetide.session import checkpoint
from pagetide.settings import DEFAULTS, SNAPSHOT_TIME, Settings
from pagetide.sources.store import BY_DAY, Store
from pagetide.sources.tables import Tables

UNKNOWN_CALLS = "unknown_calls"
ARCHIVED_CALLS = "archived_calls"
ARCHIVED_BODIES = "archived_bodies"

ABANDONED = "abandoned"


class IncompleteArchiveError(RuntimeError):
    """Raised when the written archive does not match the log. The archive is not committed."""


def complete_request_log(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update logged calls with the status, headers, body, end time and error reported by workers.

    Results with no matching log row are written to ``unknown_calls``.
    """
    with Store(spark, source, output).step("complete-log") as step:
        log = step.tables.log
        results = step.tables.results
        reported_calls = results.select(
            "log_id", "request_id", "resp_status", "end_timestamp"
        ).distinct()
        unmatched_calls = reported_calls.join(
            log.selectExpr("id AS log_id"), "log_id", "left_anti"
        )
        tables = {
            LOG: request_log.complete(log, results),
            UNKNOWN_CALLS: unmatched_calls,
        }
        completed_log = step.write(replace=tables, keep=["completed"])[LOG]
    return completed_log.select(
        "id", "begin_timestamp", *request_log.RESPONSE_COLUMNS, "completed"
    )


def amend_request_log(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update each call's logged params and headers from its latest amendment.

    Headers are hashed in the returned report because they may contain a secret.
    """
    with Store(spark, source, output).step("amend-log") as step:
        amended_log = request_log.amend(step.tables.log, step.tables.read(AMENDMENTS))
        log_with_hashes = amended_log.withColumn(
            "headers_sha256", F.sha2("req_headers", 256)
        )
        stored_log = step.replace(
            LOG, log_with_hashes, keep=["headers_sha256", "amended"]
        )
    return stored_log.select("id", "req_params", "headers_sha256", "amended")


def redact_request_log(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the log with each call's own secret redacted from its headers, body and error."""
    with Store(spark, source, output).step("redact-log") as step:
        redacted_log = request_log.redact(step.tables.log, step.tables.tokens)
        stored_log = step.replace(
            LOG, redacted_log, keep=["header_names", "had_authorization"]
        )
    return stored_log.select(
        "id", "req_headers", "header_names", "had_authorization", "resp_text", "error"
    )


def scrub_leaked_secrets(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Mask all token secrets throughout the log, including those leaked into another token's calls.

    Writes the log and returns the rows that contained a secret outside their credential header.
    """
    with Store(spark, source, output).step("scrub-log") as step:
        log = step.tables.log
        stripped_log = log.withColumn("req_headers", strip_credential("req_headers"))
        masked_rows = checkpoint(leaks.masked_rows(stripped_log, step.tables.tokens))
        step.replace(LOG, update(log, masked_rows, "id"))
    return masked_rows.drop("req_headers")


def close_abandoned_calls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Mark logged calls with no worker result as exceptions so that they count toward failure rates.

    A call times out ``settings.ttl_ms`` after it starts. Writes the log and returns the closed calls.
    """
    with Store(spark, source, output).step("close-calls") as step:
        log = step.tables.log
        closed_calls = request_log.abandoned_calls(
            log, step.tables.get(RESULTS), now, settings
        ).withColumns(
            {
                "end_timestamp": plus_ms("begin_timestamp", settings.ttl_ms),
                "resp_status": F.lit(0),
                "error": F.lit(ABANDONED),
            }
        )
        closed_calls = checkpoint(
            closed_calls.select(
                "id", "token_id", "url", "end_timestamp", "resp_status", "error"
            )
        )
        step.replace(LOG, update(log, closed_calls, "id"))
    return closed_calls


def compact_request_log(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive the log partitioned by day, deduplicating response bodies. Use :func:`read_archive` to restore it.

    The new archive is validated against the log before it replaces the previous one.
    """
    with Store(spark, source, output).step("archive-log") as step:
        log = step.tables.log
        bodies = step.replace(ARCHIVED_BODIES, request_log.distinct_bodies(log))
        # Rebalance by date to avoid small files: after the join, every task has rows for every day.
        dated_calls = request_log.without_bodies(log, bodies).withColumn(
            "log_date", F.expr(BY_DAY["log_date"])
        )
        calls = step.replace(
            ARCHIVED_CALLS, dated_calls.hint("rebalance", "log_date"), BY_DAY
        )
        _validate_archive(log, calls, bodies)
    return calls.selectExpr(
        "id", f"{BY_DAY['log_date']} AS log_date", "body_id", "body_uses", "body_chars"
    )


def read_archive(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the archived log from a state directory and restore its response bodies."""
    tables = Tables.open(spark, state_dir)
    return request_log.restore_bodies(
        tables.read(ARCHIVED_CALLS), tables.read(ARCHIVED_BODIES)
    )


def _validate_archive(log: DataFrame, calls: DataFrame, bodies: DataFrame) -> None:
    """Check that the archive's row count, ID checksum and total body reference count match the log."""
    diff = (
        log.selectExpr("1 AS calls", "xxhash64(id) AS id_hash", "0 AS uses")
        .union(calls.selectExpr("-1", "xxhash64(id)", "IF(body_id IS NULL, 0, -1)"))
        .union(bodies.selectExpr("0", "0", "body_uses"))
        .selectExpr(
            "sum(calls) AS missing_calls",
            "bit_xor(id_hash) AS id_checksum",
            "sum(uses) AS missing_bodies",
        )
        .first()
    )
    if any(diff):
        raise IncompleteArchiveError(
            f"the archive differs from the log: {diff.asDict()}"
        )

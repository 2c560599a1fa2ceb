"""Maintenance jobs that keep the queue, parent states and token flags consistent."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators import parents, repair
from pagetide.operators.keyed import update
from pagetide.operators.queue import mark_waiting, assign_next_slots, enqueue
from pagetide.operators.settlement import SETTLEMENT, unapplied
from pagetide.operators.tokens import count_trailing_auth_failures
from pagetide.plans.intake import MERGED_ARRIVALS, REJECTED_ARRIVALS
from pagetide.plans.settlement import RECEIPTS
from pagetide.schemas import ARRIVALS, PARENTS, QUEUE, RESULTS, TO_DO, TOKENS
from pagetide.session import CountedDataFrame, checkpoint
from pagetide.settings import DEFAULTS, SNAPSHOT_TIME, Settings
from pagetide.sources.store import Step, Store
from pagetide.sources.tables import TOKEN_FLAGS, Tables


def repace_queue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fix conflicting and missing time slots to restore the minimum interval between each token's pending requests.

    Preserves request order and never moves a request earlier. Writes the queue and returns the old and new slots.
    """
    with Store(spark, source, output).step("repace") as step:
        queue = step.tables.queue
        slots = checkpoint(repair.repace(queue, now, settings))
        step.replace(
            QUEUE,
            update(queue, slots.selectExpr("id", "new_execute_at AS execute_at"), "id"),
        )
    return slots.selectExpr(
        "*", "old_execute_at IS DISTINCT FROM new_execute_at AS moved"
    )


def reassign_stranded_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reassign pending requests from disabled or deleted tokens to the end of the enabled tokens' queues.

    Writes the queue and returns the reassignments. If no token is enabled, the requests are left unchanged.
    """
    with Store(spark, source, output).step("reassign") as step:
        queue = step.tables.queue
        reassignments = checkpoint(
            repair.reassign_orphaned_requests(queue, step.tables.tokens, now, settings)
        )
        updates = reassignments.filter("new_token_id IS NOT NULL").selectExpr(
            "id", "new_token_id AS token_id", "execute_at"
        )
        step.replace(QUEUE, update(queue, updates, "id"))
    return reassignments


def release_stale_claims(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    settings: Settings = DEFAULTS,
    lease_ms: int = 30_000,
) -> DataFrame:
    """Release requests claimed by failed workers and reschedule them at the end of their token's queue.

    Otherwise they would expire and their comment threads would restart from page 1. The page and retry count
    are preserved. Writes the queue and returns the released requests.
    """
    with Store(spark, source, output).step("release-claims") as step:
        queue, results = step.tables.queue, step.tables.get(RESULTS)
        if results is not None:
            results = unapplied(
                results.drop("resp_headers", "resp_text"),
                step.tables.get(RECEIPTS),
                SETTLEMENT,
            )
        stale_requests = repair.find_stale_claims(queue, results, now, lease_ms)
        claims = CountedDataFrame.of(
            stale_requests.selectExpr(
                "id", "token_id", "uuid AS batch", "updated_at AS claimed_at"
            )
        )
        released_requests = assign_next_slots(
            claims, queue, ["claimed_at", "id"], now, settings
        )
        step.replace(
            QUEUE,
            update(
                queue, mark_waiting(released_requests.select("id", "execute_at")), "id"
            ),
        )
        step.report(released=claims.size)
    return released_requests.select(
        "id", "token_id", "batch", "claimed_at", "execute_at"
    )


def drop_duplicate_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Remove pending requests that duplicate another request's call, such as those from duplicate parent rows.

    Writes the queue and returns the removed requests, each paired with the request that was retained.
    """
    with Store(spark, source, output).step("drop-duplicates") as step:
        queue = step.tables.queue
        duplicates = checkpoint(
            repair.find_duplicate_requests(queue, step.tables.tokens, now, settings)
        )
        step.replace(QUEUE, queue.join(duplicates.select("id"), "id", "left_anti"))
    return duplicates


def defer_over_quota_requests(
    spark: SparkSession, source: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """List pending requests that exceed their token's remaining quota, with the quota reset time."""
    tables = Tables.open(spark, source)
    return repair.over_quota(tables.queue, tables.log, now)


def recover_lost_pages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Enqueue next-page requests lost in a crash after a full page, so pagination resumes instead of restarting."""
    with Store(spark, source, output).step("recover-pages") as step:
        tables = step.tables
        missing_pages = CountedDataFrame.of(
            repair.find_missing_next_pages(tables.log, tables.queue, tables.history)
        )
        _add_requests(step, missing_pages, ["url"], now, settings)
    return missing_pages.rows.selectExpr(
        "url",
        "base_object_url AS parent_url",
        "log_id",
        "token_id",
        "per_page",
        "next_page",
    )


def replay_dead_letters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Enqueue a new request for every dead-lettered page that has not since been loaded."""
    with Store(spark, source, output).step("replay-dead-letters") as step:
        pages = CountedDataFrame.of(
            repair.find_dead_letter_pages(step.tables.history, step.tables.queue)
        )
        _add_requests(step, pages, ["url", "per_page", "page"], now, settings)
    return pages.rows.select(
        "url", "page", "per_page", "dead_letters", "first_closed_at", "last_closed_at"
    )


def _add_requests(
    step: Step,
    requests: CountedDataFrame,
    order_by: Sequence[str],
    now: datetime,
    settings: Settings,
) -> None:
    last_id = step.last_id(QUEUE, now)
    step.replace(
        QUEUE, enqueue(step.tables.queue, requests, order_by, last_id, now, settings)
    )
    step.use_ids(QUEUE, last_id + requests.size)
    step.report(requeued=requests.size)


def reopen_incomplete_parents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate completed parents against the log and reset those with missing pages to pending."""
    with Store(spark, source, output).step("reopen-parents") as step:
        parents_df = step.tables.parents
        completeness = checkpoint(
            parents.check_completeness(parents_df, step.tables.log)
        )
        step.replace(
            PARENTS,
            parents.update_parent_states(
                parents_df, completeness.filter(F.col("new_state") == TO_DO)
            ),
        )
    return completeness


def merge_issue_arrivals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the upstream feed into the parents table: insert new issues and update existing ones to the latest state.

    Records with a missing URL or an unknown state are written to ``rejected_arrivals`` with the rejection reason.
    """
    with Store(spark, source, output).step("merge-arrivals") as step:
        arrivals = step.tables.read(ARRIVALS)
        output_tables = {
            PARENTS: parents.merge_arrivals(step.tables.parents, arrivals),
            MERGED_ARRIVALS: parents.get_latest_arrivals(arrivals),
            REJECTED_ARRIVALS: parents.rejected_arrivals(arrivals),
        }
        return step.write(replace=output_tables, keep=["action"])[PARENTS]


def disable_revoked_tokens(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_auth_failures: int = 10,
) -> DataFrame:
    """Disable tokens whose last ``max_auth_failures`` or more responses were all HTTP 401.

    Writes only the flags to ``token_flags``, never the secrets. Later jobs on the same state directory apply them.
    """
    with Store(spark, source, output).step("disable-tokens") as step:
        auth_failures = count_trailing_auth_failures(step.tables.log).withColumnRenamed(
            "token_id", "id"
        )
        flags = (
            step.tables.read(TOKENS)
            .join(auth_failures, "id", "left")
            .fillna(0, ["refusals"])
            .withColumn(
                "revoked",
                F.expr(f"is_enable IS TRUE AND refusals >= {max_auth_failures}"),
            )
            .selectExpr(
                "id",
                "refusals",
                "refused_since",
                "is_enable AND NOT revoked AS is_enable",
                "revoked",
            )
        )
        stored_flags = step.replace(TOKEN_FLAGS, flags)
    return stored_flags.withColumnsRenamed({"id": "token_id", "revoked": "changed"})

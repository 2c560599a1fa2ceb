"""Jobs that build comment and discussion tables from logged pages."""

from __future__ import annotations

import math
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators import comments
from pagetide.operators.pages import filter_successful_attempts
from pagetide.schemas import LOG
from pagetide.sources.store import Store
from pagetide.sources.tables import Tables

CURRENT_COMMENTS = "current_comments"
COMMENT_VERSIONS = "comment_versions"


def upsert_comments(
    spark: SparkSession, source: str, output: str | None = None, *, increments: int = 2
) -> DataFrame:
    """Incrementally upsert logged comments into ``current_comments`` and return the latest row per comment.

    Only days whose successful calls changed since the last run are read, so late-arriving rows are picked up and
    reruns are idempotent. The days are merged in up to ``increments`` commits, each appending a new revision of
    only the changed comments. If the log has been rewritten (e.g. to mask secrets), the table is rebuilt.
    """
    store = Store(spark, source, output)
    store.start_over_if_rewritten(CURRENT_COMMENTS, store.tables.files(LOG))
    merged_days = (
        store.tables.version.notes["merged_days"]
        if store.tables.has(CURRENT_COMMENTS)
        else {}
    )
    changed_days = sorted(
        _compute_daily_checksums(store.tables.log).items() - merged_days.items()
    )
    for batch_days in map(
        dict, batched(changed_days, math.ceil(len(changed_days) / increments) or 1)
    ):
        _merge_comments(
            store,
            store.tables.log_on(batch_days),
            merged_days := merged_days | batch_days,
        )
    if not store.tables.has(CURRENT_COMMENTS):
        _merge_comments(store, store.tables.log.limit(0), {})
    return store.tables.latest(CURRENT_COMMENTS, comments.COMMENT_KEY).select(
        *comments.COMMENT_KEY,
        "user_id",
        "created_at",
        "updated_at",
        "body",
        "first_seen",
        "last_seen",
    )


def _merge_comments(store: Store, log: DataFrame, merged_days: dict[str, int]) -> None:
    with store.step("merge-comments") as step:
        step.revise(
            CURRENT_COMMENTS,
            comments.changed_comments(step.tables.get(CURRENT_COMMENTS), log),
        )
        step.notes["merged_days"] = merged_days


def _compute_daily_checksums(log: DataFrame) -> dict[str, int]:
    """Compute a checksum per day without reading response bodies.

    The checksum changes when a successful call is added or its end timestamp is updated.
    """
    calls_by_day = filter_successful_attempts(log).groupBy(
        F.expr("CAST(to_date(begin_timestamp) AS string)")
    )
    return dict(
        calls_by_day.agg(F.expr("bit_xor(xxhash64(id, end_timestamp))")).collect()
    )


def comment_versions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the comment edit history: each version of the text and the period in which it was observed."""
    with Store(spark, source, output).step("comment-versions") as step:
        return step.replace(COMMENT_VERSIONS, comments.versions(step.tables.log))


def deleted_comments(spark: SparkSession, source: str) -> DataFrame:
    """Find previously fetched comments that are missing from a later full fetch of their thread."""
    return comments.find_deleted_comments(Tables.open(spark, source).log)


def thread_activity(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each fetched thread: comments, participants, duration and time to first reply."""
    return comments.thread_summaries(Tables.open(spark, source).log)


def top_commenters(spark: SparkSession, source: str, *, count: int = 10) -> DataFrame:
    """Rank the most active commenters in each repository."""
    return comments.leading_commenters(Tables.open(spark, source).log, count)


def linked_issue_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group issues into connected components based on ``#N`` references in their comments."""
    tables = Tables.open(spark, source)
    return comments.issue_groups(comments.issue_links(tables.log, tables.parents))

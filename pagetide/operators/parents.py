"""Operators on the parent table: find pending parents and update their states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.urls import request_url
from pagetide.operators.keyed import anti_join, last_per_key, salted_lookup
from pagetide.operators.ordered import accumulate, row_number
from pagetide.operators.pages import get_valid_pages
from pagetide.schemas import DONE, TO_DO
from pagetide.session import CountedDataFrame


def get_pending_parents(parents: DataFrame) -> DataFrame:
    """Return the ``base_object_url`` of every parent that still needs loading, including duplicates."""
    return parents.filter(f"comment_state = '{TO_DO}'").selectExpr(
        "url AS base_object_url"
    )


def get_unqueued_parents(parents: DataFrame, queue: DataFrame) -> DataFrame:
    """Return pending parents that have no request in the queue."""
    queued_urls = queue.select("base_object_url").distinct()
    return salted_lookup(
        get_pending_parents(parents), queued_urls, ["base_object_url"], "left_anti"
    )


def update_parent_states(parents: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply one ``new_state`` per ``url`` to all matching rows, and flag the modified rows as ``changed``."""
    return salted_lookup(
        parents, updates.select("url", "new_state"), ["url"]
    ).selectExpr(
        "url",
        "coalesce(new_state, comment_state) AS comment_state",
        "new_state IS NOT NULL AND new_state IS DISTINCT FROM comment_state AS changed",
    )


def mark_done(parents: DataFrame, finished: DataFrame) -> DataFrame:
    """Mark parents as done if their URL matches a ``base_object_url`` in ``finished``."""
    return update_parent_states(
        parents,
        finished.selectExpr(
            "base_object_url AS url", f"'{DONE}' AS new_state"
        ).distinct(),
    )


def arrival_rejection_reason() -> Column:
    """Return the reason an upstream feed row fails validation, or null if it is valid."""
    return F.expr(
        f"""CASE
        WHEN coalesce(url, '') = '' THEN 'no_url'
        WHEN coalesce(comment_state, '') NOT IN ('{TO_DO}', '{DONE}') THEN 'bad_state' END"""
    )


def get_latest_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the latest valid arrival for each URL.

    Timestamp ties go to the pending arrival, because reloading an issue is cheaper than missing it.
    """
    valid_arrivals = arrivals.filter(arrival_rejection_reason().isNull()).withColumn(
        "pending", F.col("comment_state") == TO_DO
    )
    return last_per_key(valid_arrivals, ["url"], ["sent_at", "pending"]).drop("pending")


def rejected_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the invalid arrivals with their rejection ``reason``."""
    return arrivals.withColumn("reason", arrival_rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def merge_arrivals(parents: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Upsert the output of :func:`get_latest_arrivals` into the parent table, recording each row's ``action``."""
    latest = get_latest_arrivals(arrivals).selectExpr(
        "url", "comment_state AS new_state"
    )
    existing_parents = update_parent_states(parents, latest).selectExpr(
        "url", "comment_state", "IF(changed, 'updated', 'unchanged') AS action"
    )
    inserts = anti_join(latest, parents, ["url"])
    return existing_parents.unionByName(
        inserts.selectExpr("url", "new_state AS comment_state", "'inserted' AS action")
    )


def check_completeness(parents: DataFrame, log: DataFrame) -> DataFrame:
    """Check each done parent against its valid pages in the log, and propose its ``new_state``.

    A thread is ``complete`` if, at one page size, pages 1 to k were all loaded and page k was not full.
    Otherwise it has a ``gap`` before a partial page or was ``cut_off`` after a full one; both are reopened.
    A parent that was ``never_loaded`` stays done: it may have been dead-lettered, or may predate the log.
    """
    pages, page_count = CountedDataFrame.of(
        get_valid_pages(log)
        .groupBy("url", "per_page", "page")
        .agg(F.expr("bool_or(record_count < per_page) AS short"))
    )
    thread_stats = (
        accumulate(
            pages, ["url", "per_page"], ["page"], page_count, pages_so_far=row_number()
        )
        .groupBy(F.col("url").alias("listing"))
        .agg(
            F.expr("count(*) AS pages"),
            F.expr("bool_or(short AND page = pages_so_far) AS complete"),
            F.expr("bool_or(short) AS has_end"),
        )
    )
    done_parents = parents.filter(f"comment_state = '{DONE}'").select("url").distinct()
    return (
        done_parents.withColumn("listing", request_url("url"))
        .join(thread_stats, "listing", "left")
        .selectExpr(
            "url",
            """CASE WHEN pages IS NULL THEN 'never_loaded' WHEN complete THEN 'complete'
                    WHEN has_end THEN 'gap' ELSE 'cut_off' END AS verdict""",
            "coalesce(pages, 0) AS pages_loaded",
            f"IF(NOT complete, '{TO_DO}', '{DONE}') AS new_state",
        )
    )

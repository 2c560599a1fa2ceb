"""Jobs that parse and classify individual logged calls."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions import responses
from pagetide.functions.headers import QUOTA_REMAINING, parse_integer_headers
from pagetide.functions.params import parse_paging
from pagetide.functions.records import COMMENT_SCHEMA, RecordField
from pagetide.functions.urls import full_url
from pagetide.operators import pages
from pagetide.session import spread
from pagetide.sources.store import Store
from pagetide.sources.tables import Tables

RECORDS = "records"
UNREADABLE_PAGES = "unreadable_pages"


def classify_responses(spark: SparkSession, source: str) -> DataFrame:
    """Classify each logged call as ok, throttled, HTTP error, exception or still open."""
    log = Tables.open(spark, source).log
    classified = log.select(
        "id", "token_id", "resp_status", responses.outcome().alias("outcome")
    )
    return classified.selectExpr(
        "*", f"outcome NOT IN ('{responses.OK}', '{responses.OPEN}') AS is_failure"
    )


def advance_pages(
    spark: SparkSession, source: str, *, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Return the pagination state of each finished call: last-page flag, next page and next params."""
    cursors = pages.advance_cursors(Tables.open(spark, source).log, defaults)
    return cursors.select(
        "id", "page", "per_page", "record_count", "is_last", "next_page", "next_params"
    )


def extract_quota(spark: SparkSession, source: str) -> DataFrame:
    """Extract the remaining quota from each response. An unreported quota is null, not exhausted."""
    log = Tables.open(spark, source).log
    quota = spread(log).select(
        "id",
        "token_id",
        parse_integer_headers("resp_headers", remaining=QUOTA_REMAINING),
    )
    return quota.selectExpr("*", "remaining <= 0 AS exhausted")


def attempt_report(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per finished call with its token, object type, status, page, record count, quota and full URL."""
    tables = Tables.open(spark, source)
    calls = spread(tables.log.filter(responses.is_finished())).select(
        "id",
        "request_id",
        "token_id",
        "resp_status",
        parse_paging("req_params"),
        responses.record_count(),
        parse_integer_headers("resp_headers", remaining=QUOTA_REMAINING),
        F.coalesce(full_url("url", "req_params"), "url").alias("full_url"),
    )
    return (
        calls.join(
            tables.queue.selectExpr("id AS request_id", "object_type"),
            "request_id",
            "left",
        )
        .fillna(0, ["record_count"])
        .select(
            "id",
            "token_id",
            "object_type",
            "resp_status",
            "page",
            "record_count",
            "remaining",
            "full_url",
        )
    )


def extract_records(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    schema: Sequence[RecordField] = COMMENT_SCHEMA,
) -> DataFrame:
    """Parse logged response bodies into the typed ``records`` table, one row per array element.

    Otherwise successful calls whose body is not a JSON array are written to ``unreadable_pages``.
    """
    store = Store(spark, source, output)
    with store.step("extract-records") as step:
        parsed = pages.extract_records_and_unreadable_pages(step.tables.log, schema)
        step.split(
            parsed,
            "unreadable_body IS NOT NULL",
            RECORDS,
            UNREADABLE_PAGES,
            evidence=["unreadable_body"],
        )
    return store.tables.read(RECORDS)


def profile_record_fields(spark: SparkSession, source: str) -> DataFrame:
    """Profile record fields, their JSON types and when they first appeared, to detect API schema drift."""
    return pages.profile_fields(Tables.open(spark, source).log)

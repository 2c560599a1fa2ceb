"""Jobs that claim, look up, delay and expire queued requests, and prepare their API calls."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions import responses
from pagetide.functions.headers import build_request_headers
from pagetide.functions.urls import full_url
from pagetide.operators.keyed import semi_join
from pagetide.operators.queue import (
    back_off,
    claim,
    is_due,
    is_expired,
    get_latest_batch,
)
from pagetide.operators.settlement import BACK_OFF, unapplied
from pagetide.operators.tokens import attach_credentials
from pagetide.plans.settlement import RECEIPTS
from pagetide.schemas import QUEUE
from pagetide.session import run_in_parallel
from pagetide.settings import DEFAULTS, SNAPSHOT_TIME, Settings
from pagetide.sources.store import Step, Store
from pagetide.sources.tables import Tables

_HAS_CREDENTIAL = "secret IS NOT NULL AS has_credential"


def claim_due_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    settings: Settings = DEFAULTS,
    include_overdue: bool = False,
) -> DataFrame:
    """Claim due requests under a single batch ID so that other workers do not pick them up.

    Writes the full queue and returns the claimed requests that have a known token. A request is due if scheduled
    within ``settings.due_ms`` before or after ``now``; ``include_overdue`` removes the lower bound.
    """
    store = Store(spark, source, output)
    batch_id = str(uuid.uuid4())
    with store.step("claim") as step:
        queue = step.replace(
            QUEUE,
            claim(
                step.tables.queue, is_due(now, settings, include_overdue), batch_id, now
            ),
        )
    return attach_credentials(
        queue.filter(F.col("uuid") == batch_id), store.tables.tokens
    ).selectExpr(
        "id",
        "token_id",
        "url",
        "execute_at",
        "retry_count",
        "state",
        "updated_at",
        "uuid",
        _HAS_CREDENTIAL,
    )


def expire_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Drop requests that are overdue by more than ``settings.ttl_ms`` and return the remaining ones.

    Expired requests are not recorded in history. Their parents stay pending, so a later queue fill reschedules them.
    """
    store = Store(spark, source, output)
    with store.step("expire") as step:
        expire(step, now, settings)
    return store.tables.queue.select(
        "id",
        "token_id",
        "base_object_url",
        "execute_at",
        "retry_count",
        "state",
        "uuid",
    )


def expire(step: Step, now: datetime, settings: Settings) -> None:
    """Rewrite the queue without expired requests and report the number removed."""
    queue = step.tables.queue
    expiry_condition = is_expired(now, settings)
    _, expired_count = run_in_parallel(
        queue.sparkSession,
        lambda: step.replace(QUEUE, queue.filter(~expiry_condition)),
        queue.filter(expiry_condition).count,
    )
    step.report(expired=expired_count)


def shift_throttled(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Delay all of a token's requests by ``settings.backoff_ms`` for each of its throttled fetch results.

    Backoff is applied once per call, even if the result is duplicated or another job handles it first. Writes and
    returns the full queue.
    """
    with Store(spark, source, output).step("back-off") as step:
        queue = step.tables.queue
        calls = (
            step.tables.results.filter(responses.is_throttled())
            .select("log_id", "request_id")
            .distinct()
        )
        calls = unapplied(calls, step.tables.get(RECEIPTS), BACK_OFF)
        throttled_calls = calls.join(
            queue.selectExpr("id AS request_id", "token_id"), "request_id"
        )
        receipts = throttled_calls.select(
            "log_id", "request_id", F.lit("taken").alias("handling")
        )
        stored_tables = step.write(
            replace={QUEUE: back_off(queue, throttled_calls, settings)},
            append={RECEIPTS: receipts.withColumn("effects", F.lit([BACK_OFF]))},
            keep=["throttles"],
        )
    return stored_tables[QUEUE].select("id", "token_id", "throttles", "execute_at")


def lookup_requests(spark: SparkSession, source: str) -> DataFrame:
    """Look up the requests referenced by fetch results and those in the most recently claimed batch."""
    tables = Tables.open(spark, source)
    queue = tables.queue
    id_matches = semi_join(queue, tables.results.selectExpr("request_id AS id"), ["id"])
    matches = id_matches.withColumn("found_by", F.lit("id")).unionByName(
        get_latest_batch(queue).withColumn("found_by", F.lit("uuid"))
    )
    return attach_credentials(matches, tables.tokens).selectExpr(
        "found_by",
        "id",
        "token_id",
        "url",
        "state",
        "uuid",
        "execute_at",
        "retry_count",
        _HAS_CREDENTIAL,
    )


def render_request_urls(spark: SparkSession, source: str) -> DataFrame:
    """Return each queued request's full URL with its encoded query string, or null if its params are invalid."""
    return Tables.open(spark, source).queue.select(
        "id", full_url("url", "params").alias("full_url")
    )


def authorize_requests(spark: SparkSession, source: str) -> DataFrame:
    """List the headers that each queued request would send. Values are hashed to avoid exposing secrets."""
    tables = Tables.open(spark, source)
    requests = attach_credentials(tables.queue, tables.tokens).filter(
        "secret IS NOT NULL"
    )
    headers = requests.select(
        "id", F.explode(build_request_headers("headers", "secret"))
    )
    return headers.selectExpr(
        "id AS request_id", "key AS header_name", "sha2(value, 256) AS value_sha256"
    )

"""Streaming jobs that plan and expire requests."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.params import parse_paging
from pagetide.functions.times import timestamp_literal, plus_ms
from pagetide.operators import planning
from pagetide.operators.keyed import anti_join, filter_by_batch_keys, upsert
from pagetide.operators.parents import get_pending_parents
from pagetide.operators.tokens import (
    rank_tokens,
    find_underfilled_tokens,
    with_queue_load,
)
from pagetide.schemas import PARENTS, QUEUE, RESULTS
from pagetide.session import checkpoint
from pagetide.settings import DEFAULTS, SNAPSHOT_TIME, Settings
from pagetide.sources.store import Step, Store
from pagetide.sources.tables import Tables
from pagetide.streaming.runner import (
    FILES_PER_BATCH,
    run_streaming_aggregation,
    read_stream,
    run_stream,
)

STREAMED_REQUESTS = "streamed_requests"
WAITING_PARENTS = "waiting_parents"
TOKEN_TAILS = "token_tails"

# Requests that have changed since the last expiration check, or whose deadline had not passed at that time.
UNDECIDED_REQUESTS = "undecided_requests"
EXPIRED_REQUESTS = "expired_requests"
# Expired requests for which a result that met the deadline has since arrived.
REVOKED_EXPIRIES = "revoked_expiries"


def stream_plan_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    settings: Settings = DEFAULTS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Enqueue one rate-limited request for each incoming pending parent, and return all planned requests.

    Requests go to the tokens that are underfilled when the stream first starts. A batch assigns each token at most
    one block; remaining parents are deferred to a later batch, or assigned once the input is exhausted.
    """
    store = Store(spark, source, output)
    plan_batch = partial(_plan_batch, now=now, settings=settings)
    run_stream(
        store,
        STREAMED_REQUESTS,
        get_pending_parents(read_stream(store, PARENTS, files_per_batch)),
        plan_batch,
    )
    if not (waiting_parents := store.tables.read(WAITING_PARENTS)).isEmpty():
        with store.step("plan-waiting-parents") as step:
            _assign_backlog_to_tokens(
                step, waiting_parents, now, settings, whole_backlog=True
            )
    planned_requests = store.tables.read(STREAMED_REQUESTS).select(
        "*", parse_paging("params")
    )
    return planned_requests.select(
        "base_object_url", "url", "page", "state", "token_id", "execute_at"
    )


def _plan_batch(
    step: Step, arrived: DataFrame, now: datetime, settings: Settings
) -> None:
    waiting_parents = step.tables.get(WAITING_PARENTS)
    candidates = (
        arrived if waiting_parents is None else arrived.union(waiting_parents)
    ).distinct()
    backlog = checkpoint(anti_join(candidates, step.tables.queue, ["base_object_url"]))
    _assign_backlog_to_tokens(step, backlog, now, settings, whole_backlog=False)


def _get_token_tails(tables: Tables, now: datetime, settings: Settings) -> DataFrame:
    """Return the stream's tokens with the time to schedule from, following the slots queued by this or other jobs."""
    if (token_tails := tables.get(TOKEN_TAILS)) is None:
        return find_underfilled_tokens(tables.tokens, tables.queue, now, settings)
    return with_queue_load(token_tails, tables.queue).select(
        "token_id", F.greatest("base", "tail", timestamp_literal(now)).alias("base")
    )


def _assign_backlog_to_tokens(
    step: Step,
    backlog: DataFrame,
    now: datetime,
    settings: Settings,
    whole_backlog: bool,
) -> None:
    token_tails = _get_token_tails(step.tables, now, settings)
    plan = planning.plan_requests(
        backlog, rank_tokens(token_tails), settings, whole_backlog
    )

    last_id = step.last_id(QUEUE, now)
    planned_requests = step.append(
        QUEUE, planning.seed_requests(plan.rows, last_id, now, settings)
    )
    step.share(QUEUE, into=STREAMED_REQUESTS)
    step.use_ids(QUEUE, last_id + plan.size)
    step.report(planned=plan.size)
    updated_tails = planned_requests.groupBy("token_id").agg(
        F.expr("max(execute_at) AS base")
    )
    step.write(
        replace={
            WAITING_PARENTS: backlog.join(
                planned_requests.select("base_object_url"),
                "base_object_url",
                "left_anti",
            ),
            TOKEN_TAILS: upsert(token_tails, updated_tails, ["token_id"]),
        }
    )


def stream_expire_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: datetime | None = None,
    settings: Settings = DEFAULTS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match the request and result streams, and return the requests that had no result by their deadline.

    The deadline is ``settings.ttl_ms`` after the scheduled time. A result may arrive long after its call ended, so
    nothing expires while input is pending. Once both streams have caught up, the requests that changed since the
    last check are evaluated, and each is appended to ``expired_requests`` at most once. Only deadlines before ``now``
    count, or all of them if ``now`` is omitted. A late-arriving result that met the deadline revokes the expiration.
    """
    store = Store(spark, source, output)
    requests = read_stream(store, QUEUE, files_per_batch).filter(
        "execute_at IS NOT NULL"
    )
    results = read_stream(store, RESULTS, files_per_batch).selectExpr(
        "request_id AS id", "end_timestamp"
    )
    request_states = (
        requests.selectExpr(
            "id", "struct(token_id, base_object_url, execute_at) AS request"
        )
        .unionByName(results, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.expr("max(request) AS request"),
            F.expr("min(end_timestamp) AS answered_at"),
        )
    )
    updates = run_streaming_aggregation(
        store, UNDECIDED_REQUESTS, request_states.filter("request IS NOT NULL"), ["id"]
    )
    with store.step("declare-expiries") as step:
        _record_expirations(step, updates, now, settings)
    return store.tables.read(EXPIRED_REQUESTS).join(
        store.tables.read(REVOKED_EXPIRIES), "id", "left_anti"
    )


def _record_expirations(
    step: Step, updates: DataFrame, now: datetime | None, settings: Settings
) -> None:
    deadline = plus_ms("request.execute_at", settings.ttl_ms)
    met_deadline = F.isnotnull("answered_at") & (F.col("answered_at") <= deadline)
    is_past_deadline = F.lit(True) if now is None else deadline < timestamp_literal(now)
    expired = updates.filter(~met_deadline & is_past_deadline).select(
        "id", "request.*", deadline.alias("expired_at")
    )
    recorded = step.tables.get(EXPIRED_REQUESTS)
    recorded = (
        expired.limit(0)
        if recorded is None
        else filter_by_batch_keys(recorded, updates, "id")
    ).select("id")
    step.forget(UNDECIDED_REQUESTS)
    step.revise(UNDECIDED_REQUESTS, updates.filter(~met_deadline & ~is_past_deadline))
    step.write(
        append={
            EXPIRED_REQUESTS: expired.join(recorded, "id", "left_anti"),
            REVOKED_EXPIRIES: recorded.join(
                updates.filter(met_deadline), "id", "left_semi"
            ),
        }
    )

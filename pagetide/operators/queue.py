"""Operators on the request queue: enqueue, find, claim, delay and expire requests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.times import timestamp_literal, micros_between, plus_ms
from pagetide.operators.keyed import lookup
from pagetide.operators.ordered import accumulate, row_number
from pagetide.operators.tokens import nth_free_slot, compute_queue_load
from pagetide.schemas import QUEUE, TO_PROCESS, UNPROCESSED, columns_of
from pagetide.session import CountedDataFrame
from pagetide.settings import Settings


def is_waiting() -> Column:
    """Whether the request has yet to be claimed by a worker."""
    return F.expr(f"state = '{UNPROCESSED}'")


def is_claimable() -> Column:
    """Whether the request is waiting and has no batch ID."""
    return F.expr(f"state = '{UNPROCESSED}' AND uuid IS NULL")


def is_due(now: datetime, settings: Settings, include_overdue: bool = False) -> Column:
    """Whether the request is claimable and scheduled within the half-open window around ``now``.

    Without ``include_overdue``, a request that missed its window is left to expire. Never null.
    """
    due = is_claimable() & (
        F.col("execute_at") < timestamp_literal(now, settings.due_ms)
    )
    if not include_overdue:
        due &= F.col("execute_at") >= timestamp_literal(now, -settings.due_ms)
    return F.isnotnull("execute_at") & due


def is_expired(now: datetime, settings: Settings) -> Column:
    """Whether the request is overdue by more than the TTL, regardless of its state. Never null."""
    return F.isnotnull("execute_at") & (
        F.col("execute_at") < timestamp_literal(now, -settings.ttl_ms)
    )


def claim(
    queue: DataFrame, condition: Column, batch_id: str, now: datetime
) -> DataFrame:
    """Return the full queue with the requests matching ``condition`` marked as claimed by ``batch_id``."""
    updates = {
        "state": F.lit(TO_PROCESS),
        "uuid": F.lit(batch_id),
        "updated_at": timestamp_literal(now),
    }
    return queue.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def get_latest_batch(queue: DataFrame) -> DataFrame:
    """Return all requests in the most recently updated batch."""
    latest_batch_id = queue.filter("uuid IS NOT NULL").selectExpr(
        "max(struct(updated_at, uuid)).uuid"
    )
    return queue.filter(F.col("uuid") == latest_batch_id.scalar())


def back_off(queue: DataFrame, throttled: DataFrame, settings: Settings) -> DataFrame:
    """Delay each token's requests by one backoff interval per row in ``throttled``, adding the count as ``throttles``."""
    throttle_counts = throttled.groupBy("token_id").agg(F.expr("count(*) AS throttles"))
    return (
        lookup(queue, throttle_counts, ["token_id"])
        .fillna(0, ["throttles"])
        .withColumn(
            "execute_at",
            plus_ms("execute_at", F.col("throttles") * settings.backoff_ms),
        )
    )


def delay_blocked_requests(
    queue: DataFrame, token_blocks: DataFrame, eligible: Column
) -> DataFrame:
    """Shift each token's ``eligible`` requests by the same delay so that none is scheduled before ``blocked_until``."""
    earliest_slots = (
        queue.filter(eligible)
        .groupBy("token_id")
        .agg(F.min("execute_at").alias("head"))
    )
    blocked_tokens = earliest_slots.join(token_blocks, "token_id").filter(
        "head < blocked_until"
    )
    delays = blocked_tokens.select(
        "token_id", micros_between("head", "blocked_until").alias("delay")
    )
    new_execute_at = F.timestamp_micros(
        F.unix_micros("execute_at")
        + F.when(eligible, F.zeroifnull("delay")).otherwise(0)
    )
    return (
        lookup(queue, delays, ["token_id"])
        .withColumn("execute_at", new_execute_at)
        .drop("delay")
    )


def assign_next_slots(
    requests: CountedDataFrame,
    queue: DataFrame,
    order_by: Sequence[str],
    now: datetime,
    settings: Settings,
) -> DataFrame:
    """Schedule ``requests``, sorted by ``order_by``, into their tokens' next free slots in ``queue``."""
    numbered = accumulate(
        requests.rows, ["token_id"], order_by, requests.size, turn=row_number()
    )
    with_tail = lookup(
        numbered, compute_queue_load(queue).select("token_id", "tail"), ["token_id"]
    )
    return with_tail.withColumn(
        "execute_at", nth_free_slot(F.col("turn"), now, settings)
    ).drop("turn", "tail")


def with_sequential_ids(
    requests: CountedDataFrame, order_by: Sequence[str], last_id: int
) -> DataFrame:
    """Assign sequential ``id`` values starting at ``last_id + 1``, ordered by ``order_by``."""
    numbered = accumulate(
        requests.rows, [], order_by, requests.size, serial=row_number()
    )
    return numbered.withColumn("id", F.col("serial") + last_id).drop("serial")


def mark_waiting(requests: DataFrame) -> DataFrame:
    """Make requests claimable by resetting their state and clearing their batch ID."""
    return requests.withColumns(
        {"state": F.lit(UNPROCESSED), "uuid": F.expr("CAST(NULL AS string)")}
    )


def initialize_requests(requests: DataFrame, now: datetime) -> DataFrame:
    """Set the initial state, timestamps and retry count of new requests."""
    timestamps = {
        "created_at": timestamp_literal(now),
        "updated_at": timestamp_literal(now),
        "closed_at": F.expr("CAST(NULL AS timestamp)"),
    }
    return mark_waiting(requests).withColumns({**timestamps, "retry_count": F.lit(0)})


def append_requests(queue: DataFrame, requests: DataFrame) -> DataFrame:
    """Append ``requests`` to the queue, keeping only the columns in the queue schema."""
    return queue.selectExpr(*columns_of(QUEUE)).union(
        requests.selectExpr(*columns_of(QUEUE))
    )


def enqueue(
    queue: DataFrame,
    requests: CountedDataFrame,
    order_by: Sequence[str],
    last_id: int,
    now: datetime,
    settings: Settings,
) -> DataFrame:
    """Add ``requests`` to the queue, scheduling each after its token's last queued request.

    ``requests`` must provide each request's token, URLs, object type, headers and params.
    """
    with_ids = CountedDataFrame(
        with_sequential_ids(requests, order_by, last_id), requests.size
    )
    return append_requests(
        queue,
        initialize_requests(
            assign_next_slots(with_ids, queue, ["id"], now, settings), now
        ),
    )

"""Execute API calls on the executors with per-token rate limiting.

This module is pickled by value, so its executor-side code uses only constants from the rest of the library.
"""

from __future__ import annotations

import heapq
import json
import math
import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from itertools import batched, islice
from queue import SimpleQueue
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.functions.headers import QUOTA_REMAINING, QUOTA_RESET
from pagetide.functions.responses import THROTTLING_STATUSES
from pagetide.functions.times import HOUR_MICROS, to_micros
from pagetide.session import register_module_by_value
from pagetide.settings import Settings

register_module_by_value(__name__)

# Responses are emitted in chunks of this size to bound the number of bodies a task holds in memory.
RESPONSES_PER_CHUNK = 256
# How many calls a task prefetches, and how often it polls for responses while waiting for another token's slot.
_LOOK_AHEAD_CALLS = 50_000
_POLL_MICROS = 20_000

Call = dict[str, Any]

# An attempt makes one call, and returns at least ``resp_status`` and ``resp_headers``. It never raises.
Attempt = Callable[[Call], Call]

# A clock blocks until the given time and returns the current time, both in epoch microseconds.
Clock = Callable[[int], int]


def wall_clock(not_before: int) -> int:
    """Sleep until ``not_before`` and return the current time. This is the default :data:`Clock`."""
    time.sleep(max(0, not_before - time.time_ns() // 1000) / 1e6)
    return max(not_before, time.time_ns() // 1000)


def jumping_clock(not_before: int) -> int:
    """Simulate a :data:`Clock` by returning ``not_before`` without sleeping."""
    return not_before


@dataclass(frozen=True, kw_only=True)
class RateLimiter:
    """Per-token rate limiter that spaces out calls, backs off when throttled, and pauses when the quota is exhausted.

    The API requires each token's calls to be sequential, so they all run in one task and parallelism comes from using
    many tokens. A waiting token does not block the others. A retried task repeats its calls, but only one task
    attempt's output is stored.

    Attributes:
        clock: Blocks until a given time and returns the current time.
        tasks: Number of tasks to partition the tokens across; defaults to one per cluster core.
        threads: Maximum number of in-flight calls per task.
        patience_ms: Per-token delay budget for a batch. Once backoff and quota waits would exceed it, the token's
            remaining calls are deferred to a later batch. Each unthrottled call reduces the accumulated delay by one
            request interval, so long batches tolerate occasional backoffs. ``None`` waits indefinitely.
    """

    clock: Clock = wall_clock
    tasks: int | None = None
    threads: int = 32
    patience_ms: int | None = 30_000

    def run(
        self,
        calls_df: DataFrame,
        attempt: Attempt,
        schema: StructType,
        now: datetime,
        settings: Settings,
    ) -> DataFrame:
        """Apply ``attempt`` to each call at its scheduled time. Return the ``schema`` columns and ``blocked_until``."""
        spark = calls_df.sparkSession
        if spark.conf.get("spark.speculation", "false").lower() == "true":
            raise ValueError(
                "turn spark.speculation off: two copies of a task would call twice as fast as allowed"
            )
        schema = StructType(
            [*schema, *StructType.fromDDL("blocked_until timestamp")]
        ).toNullable()
        interval_us = max(
            settings.spacing_ms * 1000, math.ceil(HOUR_MICROS / settings.hourly_quota)
        )
        max_delay_us = math.inf if self.patience_ms is None else self.patience_ms * 1000
        # Wait one interval before starting, since an interrupted batch may have just made a call.
        limits = _RateLimits(
            to_micros(now) + interval_us,
            interval_us,
            settings.backoff_ms * 1000,
            max_delay_us,
        )
        clock = self.clock
        threads = self.threads
        arrow_schema = to_arrow_schema(schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending_calls = (call for batch in batches for call in batch.to_pylist())
            for rows in batched(
                _execute_calls(pending_calls, attempt, limits, clock, threads),
                RESPONSES_PER_CHUNK,
            ):
                yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

        return (
            calls_df.selectExpr(
                "*",
                "unix_micros(execute_at) AS slot_us",
                "unix_micros(blocked_until) AS blocked_us",
            )
            .repartition(
                self.tasks or spark.sparkContext.defaultParallelism, "token_id"
            )
            .sortWithinPartitions("slot_us", "request_id")
            .mapInArrow(process_partition, schema)
        )


@dataclass(frozen=True)
class _RateLimits:
    """Rate limit parameters applied to every token in a batch, in microseconds."""

    start: int
    spacing: int
    backoff: int
    patience: float


@dataclass
class _TokenCallQueue:
    """FIFO queue of one token's calls. The head is either scheduled or in flight."""

    limits: _RateLimits
    blocked_until: int
    free_at: int = 0
    lost: int = 0
    calls: deque[Call] = field(default_factory=deque)

    @property
    def has_given_up(self) -> bool:
        return self.lost > self.limits.patience

    def line_up(self) -> int:
        """Record any delay to the next call and return its start time, or 0 to defer it without waiting."""
        earliest_start = max(
            self.limits.start, self.free_at, self.calls[0]["slot_us"] or 0
        )
        self.lost += max(0, self.blocked_until - earliest_start)
        return 0 if self.has_given_up else max(earliest_start, self.blocked_until)

    def call(self, attempt: Attempt, clock: Clock, not_before: int) -> Call:
        begin = clock(not_before)
        response = self.calls[0] | attempt(self.calls[0])
        end = clock(begin)
        self.free_at = max(begin + self.limits.spacing, end)
        backoff_until = (
            end + self.limits.backoff
            if response["resp_status"] in THROTTLING_STATUSES
            else 0
        )
        if not backoff_until:
            self.lost = max(0, self.lost - self.limits.spacing)
        self.blocked_until = max(
            self.free_at,
            backoff_until,
            min(_parse_quota_reset(response["resp_headers"]), end + HOUR_MICROS),
        )
        return response | {
            "begin_timestamp": begin,
            "end_timestamp": end,
            "blocked_until": self.blocked_until,
        }


def _execute_calls(
    calls: Iterator[Call],
    attempt: Attempt,
    limits: _RateLimits,
    clock: Clock,
    threads: int,
) -> Iterator[Call]:
    """Execute calls presorted by scheduled time. Only this thread sleeps; workers receive calls once they are due."""
    token_queues: dict[int, _TokenCallQueue] = {}
    schedule_heap: list[tuple[int, int]] = []
    completed_futures: SimpleQueue = SimpleQueue()
    num_buffered = num_in_flight = now_us = 0

    def advance_queue(token_id: int) -> None:
        nonlocal num_buffered
        num_buffered -= 1
        token_queues[token_id].calls.popleft()
        if token_queues[token_id].calls:
            heapq.heappush(schedule_heap, (token_queues[token_id].line_up(), token_id))

    with ThreadPoolExecutor(threads) as pool:
        while True:
            for call in islice(calls, _LOOK_AHEAD_CALLS - num_buffered):
                queue = token_queues.setdefault(
                    call["token_id"], _TokenCallQueue(limits, call["blocked_us"] or 0)
                )
                queue.calls.append(call)
                num_buffered += 1
                if len(queue.calls) == 1:
                    heapq.heappush(schedule_heap, (queue.line_up(), call["token_id"]))
            if not num_buffered:
                return
            if (
                not completed_futures.empty()
                or not schedule_heap
                or num_in_flight == threads
            ):
                response = completed_futures.get().result()
                num_in_flight -= 1
                advance_queue(response["token_id"])
                yield response
                continue
            start_us, token_id = schedule_heap[0]
            now_us = max(
                now_us,
                clock(
                    min(start_us, now_us + _POLL_MICROS) if num_in_flight else start_us
                ),
            )
            if now_us >= start_us:
                heapq.heappop(schedule_heap)
                if token_queues[token_id].has_given_up:
                    advance_queue(token_id)
                else:
                    num_in_flight += 1
                    pool.submit(
                        token_queues[token_id].call, attempt, clock, start_us
                    ).add_done_callback(completed_futures.put)


def _parse_quota_reset(headers_json: str | None) -> int:
    """Return the quota reset time in epoch microseconds if the headers report an exhausted quota, otherwise 0."""
    headers = {
        name.lower(): value for name, value in json.loads(headers_json or "{}").items()
    }
    try:
        return (
            0
            if int(headers[QUOTA_REMAINING.lower()]) > 0
            else int(headers[QUOTA_RESET.lower()]) * 1_000_000
        )
    except (KeyError, TypeError, ValueError):
        return 0

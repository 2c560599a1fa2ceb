"""Jobs that run requests to completion, including retries and pagination.

A crawl runs in batches called waves. Each wave makes the previous wave's follow-up calls and starts up to one hour's
quota of new requests per token. A wave only appends to the log, so its cost depends only on its own calls. History
and parents are written once, at the end. If the state folder contains an unfinished crawl, the job resumes it
without repeating finished calls. A request keeps the same ID across pages.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.records import BODY, CREATED_AT, USER_ID
from pagetide.functions.times import timestamp_literal
from pagetide.functions.urls import parent_url, request_url
from pagetide.operators import planning, settlement
from pagetide.operators.comments import COMMENT_KEY, sightings
from pagetide.operators.exchange import (
    as_calls,
    end_of_first_hold,
    follow_ups,
    in_slots,
    next_calls,
)
from pagetide.operators.keyed import last_per_key, upsert
from pagetide.operators.ordered import accumulate, row_number
from pagetide.operators.parents import get_pending_parents
from pagetide.operators.settlement import COMPLETE, DEAD_LETTER
from pagetide.operators.tokens import get_enabled_tokens, rank_tokens
from pagetide.plans.calls import (
    DEFERRED_CALLS,
    TOKEN_HOLDS,
    after_last_call,
    open_calls,
    opened_calls,
    send_calls,
)
from pagetide.plans.fetching import transport_or_replies
from pagetide.plans.settlement import write_parents
from pagetide.schemas import HISTORY, LOG, QUEUE, columns_of
from pagetide.session import CountedDataFrame, run_in_parallel
from pagetide.settings import DEFAULTS, SNAPSHOT_TIME, Settings
from pagetide.sources.store import Step, Store
from pagetide.sources.tables import Tables
from pagetide.sources.transport import Transport

COMMENTS = "comments"
DRAIN_REPORT = "drain_report"


def ingest_comments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    settings: Settings = DEFAULTS,
    transport: Transport | None = None,
) -> DataFrame:
    """Run end-to-end ingestion, loading every page of every pending parent into the ``comments`` table.

    Parents are distributed across enabled tokens. Every call is rate-limited, logged and recorded in the history.
    Parents are marked done once complete or dead-lettered. The stored queue is neither consumed nor modified.
    """
    store = Store(spark, source, output)
    crawl = PageCrawl(
        store, "ingest", settings, transport_or_replies(transport, store.tables)
    )
    if not crawl.has_begun:
        with store.step("ingest-plan") as step:
            crawl.begin(step, _build_seed_requests(step, now, settings))
    calls = crawl.run(now)
    # Normalise URLs to the default suffix, which sightings() relies on to identify the parent.
    normalised = calls.withColumn(
        "url", parent_url("url", settings.url_suffix)
    ).withColumn("url", request_url("url"))
    observations = sightings(
        normalised, USER_ID, CREATED_AT, BODY, carried=["page"]
    ).drop("begin_timestamp", "log_id")
    deduplicated = last_per_key(
        observations, COMMENT_KEY, ["page", "record_index"]
    ).drop("record_index")
    with store.step("ingest-finish") as step:
        return crawl.settle(
            step, COMMENTS, upsert(step.tables.get(COMMENTS), deduplicated, COMMENT_KEY)
        )


def _build_seed_requests(step: Step, now: datetime, settings: Settings) -> DataFrame:
    tables = step.tables
    tokens, backlog, last_id = run_in_parallel(
        tables.spark,
        lambda: rank_tokens(get_enabled_tokens(tables.tokens)),
        lambda: planning.rank_backlog(
            planning.pin_backlog(get_pending_parents(tables.parents).distinct())
        ),
        lambda: step.last_id(QUEUE, now),
    )
    step.use_ids(QUEUE, last_id + backlog.size)
    plan = planning.deal_in_turn(backlog.rows, "backlog_rank", tokens).withColumn(
        "execute_at", timestamp_literal(now)
    )
    return planning.seed_requests(plan, last_id, now, settings).selectExpr(
        *columns_of(QUEUE), "pass_no AS turn"
    )


def drain_queue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    settings: Settings = DEFAULTS,
    transport: Transport | None = None,
) -> DataFrame:
    """Process the queue until it is empty, resuming each request from its current page and attempt.

    Requests run regardless of their state, their scheduled slot or whether their token is disabled.
    Returns the call, page and record counts and the final result of each request.
    """
    store = Store(spark, source, output)
    crawl = PageCrawl(
        store, "drain", settings, transport_or_replies(transport, store.tables)
    )
    if not crawl.has_begun:
        with store.step("drain-plan") as step:
            crawl.begin(step, number_requests_by_slot(step.tables.queue))
    report = crawl.run(now).groupBy("request_id")
    report = report.agg(
        F.expr("count(*) AS calls"),
        F.expr("count(record_count) AS pages"),
        F.expr("coalesce(sum(record_count), 0) AS records"),
        F.expr("max(page) AS last_page"),
        F.expr(
            f"IF(bool_or(record_count < per_page), '{COMPLETE}', '{DEAD_LETTER}') AS result"
        ),
    )
    with store.step("drain-finish") as step:
        step.replace(
            QUEUE,
            settlement.remove_settled(
                step.tables.queue, step.tables.read(crawl.requests)
            ),
        )
        return crawl.settle(step, DRAIN_REPORT, report)


def number_requests_by_slot(requests: DataFrame) -> DataFrame:
    """Add ``turn``, each request's row number within its token, ordered by scheduled slot."""
    return accumulate(requests, ["token_id"], ["execute_at", "id"], turn=row_number())


class Crawl(ABC):
    """Base class for crawls persisted in a state folder. Subclasses define the calls and their follow-ups.

    Attributes:
        requests: Name of the staging table that holds the crawl's seed requests.
        calls: Name of the staging table that references the crawl's log entries.
    """

    def __init__(self, store: Store, name: str, settings: Settings):
        self._store = store
        self._name = name
        self._settings = settings
        self.requests = f"{name}_requests"
        self.calls = f"{name}_calls"
        self._deferred = f"{name}_deferred"

    @property
    def has_begun(self) -> bool:
        """Whether the state folder contains an unfinished crawl with this name."""
        return self._store.tables.has(self.requests)

    def begin(self, step: Step, requests: DataFrame) -> None:
        """Persist the seed requests, which must be numbered from 1 per token in the ``turn`` column."""
        with_wave = requests.withColumn("wave", self._starting_wave()).drop("turn")
        stored = step.replace(self.requests, with_wave.sortWithinPartitions("wave"))
        step.notes[self.requests] = {
            "last_wave": stored.selectExpr("coalesce(max(wave), 0)").first()[0],
            "carried": 0,
        }

    def run(self, now: datetime) -> DataFrame:
        """Run waves until no calls are pending, then return all of the crawl's logged calls."""
        store = self._store
        while pending := self._wanted_calls(store.tables):
            now = after_last_call(store.tables, now)
            with store.step(f"{self._name}-open") as step:
                numbered = accumulate(
                    pending.rows,
                    ["token_id"],
                    ["request_id"],
                    pending.size,
                    turn=row_number(),
                )
                open_calls(step, in_slots(numbered, now, self._settings), now)
            with store.step(f"{self._name}-call") as step:
                executed = self._make_calls(step, now)
                self._note_wave(step, executed)
            if (
                not executed.size
                and (deferred := store.tables.get(self._deferred)) is not None
            ):
                now = end_of_first_hold(deferred, store.tables.get(TOKEN_HOLDS), now)
        return store.tables.read(self.calls)

    def _starting_wave(self) -> Column:
        """Return the zero-based wave in which a request starts, derived from its ``turn``."""
        return F.expr(f"(turn - 1) DIV {self._settings.hourly_quota}")

    def _wanted_calls(self, tables: Tables) -> CountedDataFrame | None:
        """Return the next wave's calls with an approximate count, or ``None`` if the crawl is complete."""
        wave = len(tables.paths(self.calls))
        progress = tables.version.notes[self.requests]
        pending, call_count = [], progress["carried"]
        if call_count:
            pending.append(self._follow_ups(as_calls(tables.last_appended(self.calls))))
        if tables.has(self._deferred):
            pending.append(opened_calls(tables, self._deferred).drop("log_id"))
        if wave <= progress["last_wave"]:
            new_requests = (
                tables.read(self.requests).filter(f"wave = {wave}").drop("wave")
            )
            pending.append(self._first_calls(new_requests))
            call_count += new_requests.count()
        return (
            CountedDataFrame(reduce(DataFrame.unionByName, pending), call_count)
            if pending
            else None
        )

    def _note_wave(self, step: Step, executed: CountedDataFrame) -> None:
        step.share(LOG, into=self.calls)
        step.forget(self._deferred)
        if deferred_count := step.notes["counts"]["deferred"]:
            step.share(DEFERRED_CALLS, into=self._deferred)
        step.notes[self.requests]["carried"] = (
            deferred_count + self._follow_ups(as_calls(executed.rows)).count()
        )

    @abstractmethod
    def _first_calls(self, requests: DataFrame) -> DataFrame:
        """Return the initial calls for the given seed requests."""

    @abstractmethod
    def _make_calls(self, step: Step, now: datetime) -> CountedDataFrame:
        """Execute and log the opened calls."""

    @abstractmethod
    def _follow_ups(self, executed: DataFrame) -> DataFrame:
        """Return the follow-up calls for the ``executed`` calls."""


class PageCrawl(Crawl):
    """A crawl that sends calls through a transport, retries failures and paginates while pages are full."""

    def __init__(
        self, store: Store, name: str, settings: Settings, transport: Transport
    ):
        super().__init__(store, name, settings)
        self._transport = transport

    def settle(self, step: Step, table: str, report: DataFrame) -> DataFrame:
        """Finalise the crawl by writing its history, finished parents and report. Return the stored report."""
        attempts = settlement.grade(step.tables.read(self.calls)).selectExpr(
            "request_id AS id",
            "attempt - 1 AS retry_count",
            "req_params AS params",
            *("end_timestamp", "per_page", "record_count", "outcome", "error"),
        )
        results = attempts.join(
            step.tables.read(self.requests).drop("retry_count", "params"), "id"
        )
        results = results.withColumn(
            "fate", settlement.fate("retry_count + 1", self._settings)
        )
        step.forget(self.requests, self.calls)
        return run_in_parallel(
            step.tables.spark,
            partial(step.replace, table, report),
            partial(
                step.append,
                HISTORY,
                settlement.history_rows(results, F.col("end_timestamp")),
            ),
            partial(write_parents, step, results),
        )[0]

    def _first_calls(self, requests: DataFrame) -> DataFrame:
        return next_calls(requests)

    def _make_calls(self, step: Step, now: datetime) -> CountedDataFrame:
        return send_calls(step, self._transport, now, self._settings)

    def _follow_ups(self, executed: DataFrame) -> DataFrame:
        return follow_ups(executed, self._settings)

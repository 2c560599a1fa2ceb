"""Streaming job that settles queued requests from their fetch results."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.params import parse_paging
from pagetide.functions.times import timestamp_literal, plus_ms
from pagetide.operators import settlement
from pagetide.operators.keyed import (
    anti_join,
    latest_revisions,
    lookup,
    semi_join,
    filter_by_batch_keys,
)
from pagetide.operators.queue import append_requests
from pagetide.operators.settlement import (
    BACK_OFF,
    ENDINGS,
    HISTORY_ROW,
    KEPT,
    SETTLEMENT,
    has_fate,
    unapplied,
)
from pagetide.plans.settlement import RECEIPTS, write_queue
from pagetide.schemas import DONE, RESULTS, TO_DO
from pagetide.session import CountedDataFrame, checkpoint, run_in_parallel
from pagetide.settings import DEFAULTS, SNAPSHOT_TIME, Settings
from pagetide.sources.store import Step, Store
from pagetide.sources.tables import PARENT_STATES, STREAMED_HISTORY, Tables
from pagetide.streaming.runner import FILES_PER_BATCH, read_stream, run_stream

# For each settled request: its original queue row, the applied result, its outcome and its queued successor.
TAKEN_RESULTS = "taken_results"


def stream_apply_responses(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    settings: Settings = DEFAULTS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the queue, parents and history from a stream of fetch results, and return each request's outcome.

    Each request is settled once, by its earliest result, even if other jobs run in between. Results may arrive
    out of order: if the earliest one arrives late, it replaces its request's settlement, including the history row.
    Each micro-batch rewrites the queue, but otherwise reads and writes only the rows for its own requests.
    """
    store = Store(spark, source, output)
    results = settlement.grade(read_stream(store, RESULTS, files_per_batch))
    run_stream(
        store,
        TAKEN_RESULTS,
        results,
        partial(_settle_batch, now=now, settings=settings),
    )
    return _get_request_outcomes(store.tables).select(
        "source_id", "token_id", "fate", "page", "retry_count", "execute_at"
    )


def _get_request_outcomes(tables: Tables) -> DataFrame:
    settled = tables.latest(TAKEN_RESULTS, ["id"]).selectExpr(
        "id AS source_id", "token_id", "fate", "successor_id AS id"
    )
    queued = tables.queue.select(
        "id", "token_id", parse_paging("params"), "retry_count", "execute_at"
    )
    with_successor = settled.filter("id IS NOT NULL")
    without_successor = settled.filter("id IS NULL")
    unsettled = queued.join(with_successor, "id", "left_anti").selectExpr(
        "*", "id AS source_id", f"'{KEPT}' AS fate"
    )
    requeued = with_successor.join(queued.drop("token_id"), "id", "left")
    return unsettled.unionByName(requeued).unionByName(
        without_successor, allowMissingColumns=True
    )


def _settle_batch(
    step: Step, batch: DataFrame, now: datetime, settings: Settings
) -> None:
    tables = step.tables
    deduplicated = checkpoint(batch.distinct())
    prior_receipts = (
        checkpoint(filter_by_batch_keys(tables.read(RECEIPTS), deduplicated, "log_id"))
        if tables.has(RECEIPTS)
        else None
    )
    results = unapplied(deduplicated, prior_receipts, SETTLEMENT)
    queue, earliest = tables.queue, settlement.earliest_results(results)
    already_settled = results.selectExpr("request_id AS id", "log_id").limit(0)
    if tables.has(TAKEN_RESULTS):
        prior_settlements = checkpoint(_get_prior_settlements(tables, earliest))
        already_settled = prior_settlements.filter("NOT is_overtaken").select(
            "id", "log_id"
        )
        if not (superseded := prior_settlements.filter("is_overtaken")).isEmpty():
            queue = checkpoint(
                _revert_superseded_settlements(step, superseded, now, settings)
            )

    results_to_apply = earliest.join(
        already_settled.selectExpr("id AS request_id"), "request_id", "left_anti"
    )
    settled = CountedDataFrame.of(settlement.route(queue, results_to_apply, settings))
    applied = already_settled.unionByName(settled.rows.select("id", "log_id"))
    receipts = settlement.receipts(
        results, queue, applied, SETTLEMENT, HISTORY_ROW, BACK_OFF
    )
    history = settlement.history_rows(
        unapplied(settled.rows, prior_receipts, HISTORY_ROW),
        timestamp_literal(now),
        "id",
    )
    finished_parents = (
        _get_finished_parents(settled.rows)
        .distinct()
        .withColumn("new_state", F.lit(DONE))
    )

    def write_requests() -> None:
        requeued = write_queue(
            step, queue, settled, now, settings, prior_receipts
        ).filter(f"origin != '{KEPT}'")
        successors = requeued.selectExpr("source_id AS id", "id AS successor_id")
        step.revise(
            TAKEN_RESULTS,
            settled.rows.join(successors, "id", "left").sortWithinPartitions("id"),
        )

    run_in_parallel(
        tables.spark,
        write_requests,
        partial(step.append, RECEIPTS, receipts.sortWithinPartitions("log_id")),
        partial(step.revise, STREAMED_HISTORY, history),
        partial(step.revise, PARENT_STATES, finished_parents),
    )


def _get_prior_settlements(tables: Tables, earliest: DataFrame) -> DataFrame:
    """Return the existing settlements for the requests in ``earliest``, flagging those the new results supersede."""
    candidates = checkpoint(
        earliest.selectExpr(
            "request_id AS id", "struct(end_timestamp, log_id) AS rival"
        )
    )
    prior_settlements = latest_revisions(
        filter_by_batch_keys(tables.read(TAKEN_RESULTS), candidates, "id"), ["id"]
    ).join(candidates, "id")
    return prior_settlements.withColumn(
        "is_overtaken", F.expr("rival < struct(end_timestamp, log_id)")
    ).drop("rival")


def _revert_superseded_settlements(
    step: Step, superseded: DataFrame, now: datetime, settings: Settings
) -> DataFrame:
    """Reopen parents finished only by the ``superseded`` settlements, and return the queue with those rolled back."""
    other_settlements = step.tables.latest(TAKEN_RESULTS, ["id"]).join(
        superseded.select("id"), "id", "left_anti"
    )
    if not (reopened := _get_finished_parents(superseded).distinct()).isEmpty():
        reopened = anti_join(
            reopened, _get_finished_parents(other_settlements), ["url"]
        )
        states = reopened.withColumn("new_state", F.lit(TO_DO))
        if (overrides := step.tables.get(PARENT_STATES)) is not None:
            # Until the parent table is rewritten, a null override restores the stored state.
            restored = semi_join(reopened, overrides, ["url"])
            states = anti_join(states, overrides, ["url"]).unionByName(
                restored, allowMissingColumns=True
            )
        step.revise(PARENT_STATES, states)

    queue = settlement.remove_settled(
        step.tables.queue, superseded.selectExpr("successor_id AS id")
    )
    if not (throttled := settlement.throttled(superseded)).isEmpty():
        queue = _revert_backoffs(queue, throttled, other_settlements, now, settings)
    return append_requests(queue, superseded)


def _revert_backoffs(
    queue: DataFrame,
    throttled: DataFrame,
    settlements: DataFrame,
    now: datetime,
    settings: Settings,
) -> DataFrame:
    """Undo each token's backoff without moving a retry or next page earlier than ``now`` plus ``spacing_ms``."""
    successors_by_token = queue.join(
        settlements.selectExpr("successor_id AS id"), "id", "left_semi"
    ).groupBy("token_id")
    max_shift_ms = F.unix_millis(F.min("execute_at")) - F.unix_millis(
        timestamp_literal(now, settings.spacing_ms)
    )
    shifts = (
        throttled.groupBy("token_id")
        .count()
        .join(successors_by_token.agg(max_shift_ms.alias("most")), "token_id", "left")
    )
    shifts = shifts.selectExpr(
        "token_id", f"greatest(least(count * {settings.backoff_ms}, most), 0) AS gain"
    )
    return lookup(queue, shifts, ["token_id"]).withColumn(
        "execute_at", plus_ms("execute_at", -F.zeroifnull("gain"))
    )


def _get_finished_parents(settled: DataFrame) -> DataFrame:
    return settled.filter(has_fate(*ENDINGS)).selectExpr("base_object_url AS url")

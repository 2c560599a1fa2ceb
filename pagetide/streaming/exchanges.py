"""Streaming jobs over API calls. Their results do not depend on the order in which rows arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions import responses
from pagetide.functions.headers import strip_credential
from pagetide.functions.records import BODY, UPDATED_AT
from pagetide.functions.times import micros_between
from pagetide.operators.comments import COMMENT_KEY, sightings
from pagetide.operators.keyed import latest_revisions, filter_by_batch_keys
from pagetide.operators.repeats import thin_out_repeats
from pagetide.operators.request_log import RESPONSE_COLUMNS
from pagetide.operators.timelines import retry_decisions
from pagetide.schemas import LOG, RESULTS, columns_of
from pagetide.session import CountedDataFrame, checkpoint, run_in_parallel, spread
from pagetide.settings import DEFAULTS, Settings
from pagetide.sources.store import BY_DAY, Step, Store
from pagetide.streaming.runner import FILES_PER_BATCH, read_stream, run_stream

FINISHED_CALLS = "finished_calls"
UNPAIRED_HALVES = "unpaired_halves"
COMMENT_FEED = "comment_feed"
RETRY_DECISIONS = "retry_decisions"


def stream_complete_log(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match call start events with their results, and append each completed call to ``finished_calls``.

    Either event may arrive first, with unbounded delay. A stream-stream join would have to keep every body in
    its state to allow that, so unmatched events are appended to a table instead. Each batch looks up only its own ids.
    """
    store = Store(spark, source, output)
    start_columns = [
        name for name in columns_of(LOG) if name not in ("id", *RESPONSE_COLUMNS)
    ]
    starts = (
        read_stream(store, LOG, files_per_batch)
        .filter(~responses.is_finished())
        .withColumn("req_headers", strip_credential("req_headers"))
        .select("id", F.struct(*start_columns).alias("start"))
    )
    results = (
        read_stream(store, RESULTS, files_per_batch)
        .withColumns(responses.normalize_response())
        .select(
            F.col("log_id").alias("id"), F.struct(*RESPONSE_COLUMNS).alias("result")
        )
    )
    run_stream(
        store,
        FINISHED_CALLS,
        starts.unionByName(results, allowMissingColumns=True),
        _pair_call_events,
    )
    duration = micros_between("begin_timestamp", "end_timestamp").alias("duration_us")
    return store.tables.read(FINISHED_CALLS).select(
        "id", "token_id", "url", "resp_status", duration, "error"
    )


def _pair_call_events(step: Step, batch: DataFrame) -> None:
    unmatched_events = step.tables.get(UNPAIRED_HALVES)
    finished_calls = step.tables.get(FINISHED_CALLS)
    events = batch.withColumn("is_stored", F.lit(False))
    if unmatched_events is not None:
        events = checkpoint(events)
        events = events.unionByName(
            filter_by_batch_keys(unmatched_events, events, "id").withColumn(
                "is_stored", F.lit(True)
            )
        ).join(
            filter_by_batch_keys(finished_calls.select("id"), events, "id"),
            "id",
            "left_anti",
        )
    agg_exprs = (
        "any_value(start, true) AS start",
        "any_value(result, true) AS result",
        "bool_or(is_stored) AS is_stored",
    )
    calls = checkpoint(events.groupBy("id").agg(*map(F.expr, agg_exprs)))
    is_matched = F.expr("start IS NOT NULL AND result IS NOT NULL")
    matched_calls = (
        calls.filter(is_matched)
        .select("id", "start.*", "result.*")
        .select(*columns_of(LOG))
    )
    run_in_parallel(
        step.tables.spark,
        partial(step.append, FINISHED_CALLS, matched_calls, BY_DAY),
        partial(
            step.append,
            UNPAIRED_HALVES,
            calls.filter(~is_matched & ~F.col("is_stored")).drop("is_stored"),
        ),
    )


def stream_new_comments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append new and edited comments to ``comment_feed``, deduplicating across repeated fetches of a page.

    The streaming state holds only a digest of each emitted comment version, not its text.
    """
    store = Store(spark, source, output)
    columns = [*COMMENT_KEY, "updated_at", "body"]
    log = spread(read_stream(store, LOG, files_per_batch), stored=store.source.log)
    new_comments = (
        sightings(log, UPDATED_AT, BODY)
        .selectExpr(
            *columns,
            f"unhex(sha2(to_json(struct({', '.join(columns)})), 256)) AS digest",
        )
        .transform(thin_out_repeats, "digest")
        .dropDuplicates(["digest"])
        .select(*columns)
    )
    run_stream(
        store,
        COMMENT_FEED,
        new_comments,
        lambda step, batch: step.append(COMMENT_FEED, batch),
    )
    return store.tables.read(COMMENT_FEED)


def stream_retry_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep a running failure count per request, and classify each attempt as success, retry or dead letter.

    A late-arriving attempt changes the count of subsequent attempts, so ``retry_decisions`` is a change log:
    each batch recomputes the affected requests and appends the changed rows, and the highest ``revision`` of
    an attempt is current. Unlike per-key streaming state, this does not require a request to fit in one task.
    The table is sorted by request, so a batch reads only the affected key ranges.
    """
    store = Store(spark, source, output)
    store.start_over_if_rewritten(RETRY_DECISIONS, store.source.files(LOG))
    attempts = (
        read_stream(store, LOG, files_per_batch)
        .filter(responses.is_finished())
        .select("id", "request_id", "begin_timestamp", responses.is_ok().alias("ok"))
    )
    run_stream(
        store,
        RETRY_DECISIONS,
        attempts,
        partial(_update_retry_decisions, settings=settings),
    )
    return store.tables.latest(RETRY_DECISIONS, ["id"]).selectExpr(
        "id AS log_id", "request_id", "failures", "decision"
    )


def _update_retry_decisions(step: Step, batch: DataFrame, settings: Settings) -> None:
    attempts = CountedDataFrame.of(
        batch.selectExpr("*", "CAST(NULL AS int) AS old_failures")
    )
    if (existing_decisions := step.tables.get(RETRY_DECISIONS)) is not None:
        affected = latest_revisions(
            filter_by_batch_keys(existing_decisions, attempts.rows, "request_id"),
            ["id"],
        )
        previous_attempts = affected.withColumnRenamed("failures", "old_failures").drop(
            "decision"
        )
        attempts = CountedDataFrame.of(attempts.rows.unionByName(previous_attempts))
    updates = retry_decisions(attempts, settings).filter(
        "failures IS DISTINCT FROM old_failures"
    )
    step.revise(
        RETRY_DECISIONS, updates.drop("old_failures").sortWithinPartitions("request_id")
    )

"""Detect and repair queue inconsistencies caused by race conditions, crashes and disabled or deleted tokens."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions import responses
from pagetide.functions.headers import inherited_headers, build_request_headers
from pagetide.functions.params import next_page_number, parse_paging, with_paging
from pagetide.functions.times import timestamp_literal, plus_ms, to_micros
from pagetide.functions.urls import full_url, parent_url
from pagetide.operators.exchange import with_usable_token
from pagetide.operators.keyed import anti_join, first_per_key, last_per_key, lookup
from pagetide.operators.ordered import (
    SpanPartitioner,
    accumulate,
    row_number,
    running_max,
)
from pagetide.operators.pages import get_valid_pages
from pagetide.operators.planning import deal_in_turn
from pagetide.operators.queue import is_claimable, is_expired, is_waiting
from pagetide.operators.tokens import (
    get_enabled_tokens,
    nth_free_slot,
    extract_quota_readings,
    rank_tokens,
    with_queue_load,
)
from pagetide.schemas import OBJECT_TYPE, PROCESSED, TO_PROCESS, UNPROCESSED
from pagetide.session import CountedDataFrame, checkpoint, run_in_parallel
from pagetide.settings import Settings

_QUOTA_PERIOD_SECONDS = 3600


def is_dead_letter() -> Column:
    """Whether a history row records the final failure that dead-lettered its request."""
    return F.expr(f"state = '{UNPROCESSED}' AND closed_at IS NOT NULL")


def repace(queue: DataFrame, now: datetime, settings: Settings) -> DataFrame:
    """Compute each waiting request's earliest ``new_execute_at`` that respects its token's order and spacing.

    Unscheduled requests sort last and default to ``now``. One conflict can delay many requests, but no loop is
    needed: slot n is n * spacing plus the maximum of (requested slot k - k * spacing) over all k <= n.
    """
    waiting = queue.filter(is_waiting()).selectExpr(
        "id", "token_id", "execute_at", "execute_at IS NULL AS unplaced"
    )
    partitioner = SpanPartitioner(
        waiting, ["token_id"], ["unplaced", "execute_at", "id"]
    )
    offset_ms = F.col("turn") * settings.spacing_ms
    requested_slot = F.coalesce("execute_at", timestamp_literal(now))
    numbered = partitioner.accumulate(partitioner.rows, turn=row_number())
    with_anchor = partitioner.accumulate(
        numbered, anchor=running_max(plus_ms(requested_slot, -offset_ms))
    )
    return with_anchor.select(
        "id",
        "token_id",
        F.col("execute_at").alias("old_execute_at"),
        plus_ms("anchor", offset_ms).alias("new_execute_at"),
    )


def reassign_orphaned_requests(
    queue: DataFrame, tokens: DataFrame, now: datetime, settings: Settings
) -> DataFrame:
    """Reassign waiting requests of disabled or deleted tokens round-robin to the end of the enabled tokens' queues.

    If no token is enabled, ``new_token_id`` and ``execute_at`` are null.
    """
    enabled_tokens = get_enabled_tokens(tokens)
    orphans = queue.filter(is_waiting()).join(enabled_tokens, "token_id", "left_anti")
    ranked_tokens, counted_orphans = run_in_parallel(
        queue.sparkSession,
        lambda: rank_tokens(with_queue_load(enabled_tokens, queue)),
        lambda: CountedDataFrame.of(
            orphans.selectExpr("id", "token_id AS old_token_id")
        ),
    )
    numbered = accumulate(
        counted_orphans.rows, [], ["id"], counted_orphans.size, turn=row_number()
    )
    return deal_in_turn(numbered, "turn", ranked_tokens, "left").select(
        "id",
        "old_token_id",
        F.col("token_id").alias("new_token_id"),
        F.when(
            F.isnotnull("token_id"), nth_free_slot(F.col("pass_no"), now, settings)
        ).alias("execute_at"),
    )


def find_stale_claims(
    queue: DataFrame, pending_results: DataFrame | None, now: datetime, lease_ms: int
) -> DataFrame:
    """Return requests that were claimed or given a batch ID more than ``lease_ms`` ago and have no result.

    A row in ``pending_results`` that ended before the claim belongs to an earlier attempt and is ignored.
    """
    is_claimed = F.expr(
        f"state = '{TO_PROCESS}' OR (state = '{UNPROCESSED}' AND uuid IS NOT NULL)"
    )
    stale = queue.filter(
        is_claimed & (F.col("updated_at") < timestamp_literal(now, -lease_ms))
    )
    if pending_results is None:
        return stale
    latest_results = pending_results.groupBy(F.col("request_id").alias("id")).agg(
        F.max("end_timestamp").alias("answered")
    )
    return (
        stale.join(latest_results, "id", "left")
        .filter("answered IS NULL OR answered < updated_at")
        .drop("answered")
    )


def find_duplicate_requests(
    queue: DataFrame, tokens: DataFrame, now: datetime, settings: Settings
) -> DataFrame:
    """Return claimable requests that duplicate another request, identified by ``kept_id``.

    The deduplication key is the URL, query and headers, excluding the credential. The request to keep is chosen
    by preferring those that can still get a response, then those already claimed, then the earliest slot.
    """
    is_within_ttl = F.isnotnull("execute_at") & ~is_expired(now, settings)
    is_executable = (
        (is_claimable() | (F.col("state") == TO_PROCESS))
        & is_within_ttl
        & F.col("has_secret")
    )
    entries = F.map_entries(build_request_headers("headers", "CAST(NULL AS string)"))
    headers = F.transform(
        entries, lambda entry: F.struct(F.lower(entry["key"]), entry["value"])
    )
    dedup_keys = ["full_url", "sent_headers"]
    requests = with_usable_token(queue, tokens).select(
        "id",
        "token_id",
        "execute_at",
        (~is_executable).alias("hopeless"),
        F.isnull("execute_at").alias("unplaced"),
        is_claimable().alias("claimable"),
        full_url("url", "params").alias("full_url"),
        F.to_json(F.sort_array(headers)).alias("sent_headers"),
    )
    requests = checkpoint(requests).dropna(subset=dedup_keys)
    deduplicated = first_per_key(
        requests,
        dedup_keys,
        ["hopeless", "claimable", "unplaced", "execute_at", "id"],
        copies=F.count("*"),
    )
    return (
        lookup(
            requests.filter("claimable"),
            deduplicated.filter("copies > 1").selectExpr(*dedup_keys, "id AS kept_id"),
            dedup_keys,
        )
        .filter("id != kept_id")
        .select("id", "token_id", "full_url", "kept_id")
    )


def over_quota(queue: DataFrame, log: DataFrame, now: datetime) -> DataFrame:
    """Return waiting requests that would exceed their token's last known quota before it resets."""
    now_seconds = to_micros(now) // 1_000_000
    readings = extract_quota_readings(log.filter(responses.is_finished())).dropna(
        subset=["remaining", "reset"]
    )
    current_quotas = (
        last_per_key(readings, ["token_id"], ["end_timestamp", "id"])
        .filter(
            f"reset > {now_seconds} AND reset <= {now_seconds + _QUOTA_PERIOD_SECONDS}"
        )
        .select("token_id", "remaining", "reset")
    )
    waiting = queue.filter(is_waiting() & F.isnotnull("execute_at")).select(
        "id", "token_id", "execute_at"
    )
    numbered = accumulate(
        waiting, ["token_id"], ["execute_at", "id"], queue_position=row_number()
    )
    return (
        lookup(numbered, current_quotas, ["token_id"], "inner")
        .filter("unix_seconds(execute_at) < reset AND queue_position > remaining")
        .selectExpr(
            "id",
            "token_id",
            "queue_position",
            "remaining",
            "timestamp_seconds(reset) AS not_before",
        )
    )


def find_missing_next_pages(
    log: DataFrame, queue: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the missing next-page request for each URL whose latest valid page was full.

    URLs that are already queued, or were dead-lettered since that page, are excluded.
    """
    request_cols = ("url", "token_id", "page", "per_page", "req_params", "req_headers")
    pages = get_valid_pages(log).selectExpr(
        *request_cols, "id AS log_id", "begin_timestamp", "record_count"
    )
    full_pages = last_per_key(pages, ["url"], ["begin_timestamp", "log_id"]).filter(
        "record_count >= per_page"
    )
    dead_letter_urls = (
        history.filter(is_dead_letter())
        .groupBy(F.col("object_url").alias("url"))
        .agg(F.expr("max(closed_at) AS given_up_at"))
    )
    missing = (
        anti_join(full_pages, queue, ["url"])
        .join(dead_letter_urls, "url", "left")
        .filter("given_up_at IS NULL OR given_up_at < begin_timestamp")
        .withColumn("next_page", next_page_number("page"))
    )
    return missing.select(
        "url",
        "log_id",
        "token_id",
        "per_page",
        "next_page",
        parent_url("url").alias("base_object_url"),
        F.lit(OBJECT_TYPE).alias("object_type"),
        inherited_headers("req_headers").alias("headers"),
        with_paging("req_params", "next_page", "per_page").alias("params"),
    )


def find_dead_letter_pages(history: DataFrame, queue: DataFrame) -> DataFrame:
    """Return a replay request for each dead-lettered page that has not been loaded or queued since.

    The request takes its token, parent and other params from the page's latest dead letter.
    """
    page_key = ["url", "page", "per_page"]
    attempts = history.withColumnRenamed("object_url", "url").select(
        "*", parse_paging("params")
    )
    request_cols = ["token_id", "base_object_url", "object_type", "headers", "params"]
    dead_letters = attempts.filter(is_dead_letter()).select(
        *page_key, "closed_at", *request_cols
    )
    latest_dead_letters = last_per_key(
        last_per_key(dead_letters, [*page_key, "closed_at"], request_cols),
        page_key,
        ["closed_at"],
        dead_letters=F.count("*"),
        first_closed_at=F.min("closed_at"),
    ).withColumnRenamed("closed_at", "last_closed_at")
    loaded = (
        attempts.filter(f"state = '{PROCESSED}'")
        .groupBy(*page_key)
        .agg(F.expr("max(updated_at) AS loaded_at"))
    )
    missing = latest_dead_letters.join(loaded, page_key, "left").filter(
        "loaded_at IS NULL OR loaded_at <= last_closed_at"
    )
    return anti_join(missing, queue, ["url"]).withColumns(
        {
            "headers": inherited_headers("headers"),
            "params": with_paging("params", "page", "per_page"),
        }
    )

"""Operators for API tokens: availability, queue load, reported quota and authentication failures."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions import responses
from pagetide.functions.headers import (
    QUOTA_REMAINING,
    QUOTA_RESET,
    parse_integer_headers,
)
from pagetide.functions.times import timestamp_literal, plus_ms
from pagetide.operators.keyed import lookup
from pagetide.operators.ordered import accumulate, row_number
from pagetide.session import CountedDataFrame, spread
from pagetide.settings import Settings

_MAX_LISTED_TOKENS = 1_000


def get_enabled_tokens(tokens: DataFrame) -> DataFrame:
    """Return the ``token_id`` of every enabled token. A null flag counts as disabled."""
    return tokens.filter("is_enable").selectExpr("id AS token_id")


def get_tokens_with_secrets(tokens: DataFrame) -> DataFrame:
    """Return tokens with a non-null secret, whether or not they are enabled."""
    return tokens.filter("value IS NOT NULL")


def get_tokens_for_batch(
    batch: DataFrame, tokens: DataFrame, token_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the tokens to join to a stored ``batch``, avoiding a full broadcast on every loop iteration.

    If the batch references few tokens, only those are read and broadcast. Otherwise a shuffle join is used.
    To skip reading the batch, pass a short list of ``token_ids`` that covers every token it references.
    """
    return prepare_tokens_for_join(
        tokens, collect_token_ids_if_small(batch) if token_ids is None else token_ids
    )


def collect_token_ids_if_small(batch: DataFrame) -> list[int] | None:
    """Collect the batch's distinct token IDs, or return ``None`` if there are more than ``_MAX_LISTED_TOKENS``."""
    rows = batch.select("token_id").dropna().distinct().take(_MAX_LISTED_TOKENS + 1)
    return (
        None if len(rows) > _MAX_LISTED_TOKENS else [token_id for (token_id,) in rows]
    )


def prepare_tokens_for_join(
    tokens: DataFrame, token_ids: Sequence[int] | None
) -> DataFrame:
    """Filter to ``token_ids`` and broadcast, or return all tokens with a shuffle hash hint if it is ``None``."""
    if token_ids is None:
        return tokens.hint("shuffle_hash")
    return F.broadcast(
        tokens.filter(f"id IN ({', '.join(map(str, token_ids)) or 'NULL'})")
    )


def with_blocked_until(df: DataFrame, cooldowns: DataFrame | None) -> DataFrame:
    """Add ``blocked_until``, the earliest time each row's token may be used again, or null if unknown."""
    if cooldowns is None:
        return df.selectExpr("*", "CAST(NULL AS timestamp) AS blocked_until")
    return lookup(df, cooldowns, ["token_id"])


def get_latest_blocked_until(
    cooldowns: DataFrame | None, calls: DataFrame
) -> DataFrame:
    """Return the latest ``blocked_until`` per token across existing ``cooldowns`` and new ``calls``."""
    reported = calls.select("token_id", "blocked_until")
    combined = reported if cooldowns is None else reported.unionByName(cooldowns)
    return combined.groupBy("token_id").agg(
        F.max("blocked_until").alias("blocked_until")
    )


def attach_credentials(
    df: DataFrame, tokens: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``secret`` of each row's token, enabled or not. Rows with unknown tokens are dropped by default."""
    return df.join(
        tokens.selectExpr("id AS token_id", "value AS secret"), "token_id", how
    )


def compute_queue_load(queue: DataFrame) -> DataFrame:
    """Compute the request count (``depth``) and latest scheduled slot (``tail``) per token in the queue."""
    return queue.groupBy("token_id").agg(
        F.expr("count(*) AS depth"), F.expr("max(execute_at) AS tail")
    )


def with_queue_load(tokens: DataFrame, queue: DataFrame) -> DataFrame:
    """Join :func:`compute_queue_load` to one row per ``token_id``. Idle tokens get depth 0 and a null tail."""
    return tokens.join(compute_queue_load(queue), "token_id", "left").fillna(
        0, ["depth"]
    )


def nth_free_slot(n: Column | int, now: datetime, settings: Settings) -> Column:
    """Return the n-th slot after the ``tail`` column, or after ``now`` if ``tail`` is null or in the past."""
    return plus_ms(F.greatest("tail", timestamp_literal(now)), n * settings.spacing_ms)


def find_underfilled_tokens(
    tokens: DataFrame, queue: DataFrame, now: datetime, settings: Settings
) -> DataFrame:
    """Find enabled tokens at or below the queue depth threshold, with the ``base`` time for their new slots."""
    base = F.when(F.isnull("tail"), timestamp_literal(now, settings.lead_ms)).otherwise(
        F.greatest("tail", timestamp_literal(now))
    )
    token_load = with_queue_load(get_enabled_tokens(tokens), queue)
    return token_load.filter(f"depth <= {settings.threshold}").select(
        "token_id", base.alias("base")
    )


def rank_tokens(tokens: DataFrame) -> CountedDataFrame:
    """Add ``token_rank``, the row number ordered by ``token_id``."""
    df, row_count = CountedDataFrame.of(tokens)
    return CountedDataFrame(
        accumulate(df, [], ["token_id"], row_count, token_rank=row_number()), row_count
    )


def fill_budget(underfilled: CountedDataFrame, settings: Settings) -> int:
    """Return the maximum number of requests that one queue fill may add."""
    return underfilled.size * settings.block_size


def compute_token_capacity(
    tokens: DataFrame, queue: DataFrame, now: datetime, settings: Settings
) -> DataFrame:
    """Compute each token's queue load, next free slot and rank in the next queue fill."""
    token_load = with_queue_load(tokens.selectExpr("id AS token_id"), queue)
    ranked = rank_tokens(find_underfilled_tokens(tokens, queue, now, settings))
    return token_load.join(ranked.rows, "token_id", "left").select(
        "token_id",
        "depth",
        "tail",
        nth_free_slot(1, now, settings).alias("next_free_slot"),
        F.isnotnull("token_rank").alias("underfilled"),
        F.col("token_rank").alias("fill_rank"),
        F.lit(fill_budget(ranked, settings)).cast("bigint").alias("fill_budget"),
    )


def extract_quota_readings(log: DataFrame) -> DataFrame:
    """Extract each call's ``remaining`` quota and ``reset`` time in epoch seconds, or null if not reported."""
    quota = parse_integer_headers(
        "resp_headers", remaining=QUOTA_REMAINING, reset=QUOTA_RESET
    )
    return spread(log).select("id", "token_id", "end_timestamp", quota)


def count_trailing_auth_failures(log: DataFrame) -> DataFrame:
    """Return the count (``refusals``) and start time of trailing consecutive 401s for tokens that have any."""
    token_responses = log.filter("resp_status >= 1").selectExpr(
        "token_id",
        f"resp_status = {responses.UNAUTHORIZED} AS refused",
        "struct(begin_timestamp, id) AS place",
    )
    last_accepted = (
        token_responses.filter("NOT refused")
        .groupBy("token_id")
        .agg(F.max("place").alias("last_accepted"))
    )
    return (
        lookup(token_responses.filter("refused"), last_accepted, ["token_id"])
        .filter("last_accepted IS NULL OR place > last_accepted")
        .groupBy("token_id")
        .agg(
            F.expr("count(*) AS refusals"),
            F.expr("min(place.begin_timestamp) AS refused_since"),
        )
    )

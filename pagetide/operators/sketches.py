"""Bounded-size sketches that approximate queries which would otherwise require a full log scan."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions import responses
from pagetide.functions.records import USER_ID
from pagetide.functions.times import micros_between
from pagetide.functions.urls import repository
from pagetide.operators.comments import sightings
from pagetide.operators.ordered import CumulativeAggregate, accumulate
from pagetide.session import CountedDataFrame

# 2**14 registers give distinct counts a standard error of about 0.8% in at most 16 kB.
_HLL_BITS = 14

# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 1_000

# With this many counters, a frequent-items sketch has an error below 0.1% of the total row count.
_TRACKED_ITEMS = 4_096

# Per-task sketches are first merged into this many groups, so no single task has to read them all.
_MERGE_FAN_IN = 512

# Four keys per 64-bit word and six bits per key give a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def latency_quantiles(log: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 call latency in microseconds per day and outcome."""
    return (
        log.filter("end_timestamp >= begin_timestamp")
        .withColumn("duration", micros_between("begin_timestamp", "end_timestamp"))
        .groupBy(
            F.expr("to_date(begin_timestamp) AS log_day"),
            responses.outcome().alias("outcome"),
        )
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr(
                f"percentile_approx(duration, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY}) AS q"
            ),
        )
        .selectExpr(
            "log_day",
            "outcome",
            "attempts",
            "q[0] AS p50_us",
            "q[1] AS p95_us",
            "q[2] AS p99_us",
        )
    )


def daily_sketches(log: DataFrame) -> DataFrame:
    """Count comment observations and build HyperLogLog sketches of comment and user IDs per day."""
    return (
        sightings(log, USER_ID)
        .groupBy(F.expr("to_date(begin_timestamp) AS log_day"))
        .agg(
            F.expr("count(*) AS sightings"),
            F.expr(f"hll_sketch_agg(comment_id, {_HLL_BITS}) AS comment_sketch"),
            F.expr(f"hll_sketch_agg(user_id, {_HLL_BITS}) AS user_sketch"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct comments and users from the output of :func:`daily_sketches`."""
    unions = {
        "all_comments": _running_hll_union("comment_sketch"),
        "all_users": _running_hll_union("user_sketch"),
    }
    return accumulate(sketches, [], ["log_day"], **unions).selectExpr(
        "log_day",
        "sightings",
        "hll_sketch_estimate(comment_sketch) AS comments",
        "hll_sketch_estimate(user_sketch) AS users",
        "hll_sketch_estimate(all_comments) AS comments_so_far",
        "hll_sketch_estimate(all_users) AS users_so_far",
    )


def _running_hll_union(sketch_col: str) -> CumulativeAggregate:
    return CumulativeAggregate(
        F.col(sketch_col),
        accumulate=lambda value: F.hll_union_agg(value, True),
        summarise=lambda value, _: F.hll_union_agg(value, True),
        # A union of zero sketches is an empty low-precision sketch; merging it would lower the result's precision.
        combine=lambda current, prefix: F.when(
            F.hll_sketch_estimate(prefix) > 0, F.hll_union(current, prefix)
        ).otherwise(current),
    )


def find_heavy_hitter_repositories(log: DataFrame, share: float) -> DataFrame:
    """Find repositories with at least ``share`` of all calls. Those above ``share / 2`` may also be returned.

    The cutoff is ``0.75 * share``, and the sketch is sized to keep its error below ``0.25 * share``.
    """
    top_k = math.ceil(2 / share)
    max_items = max(_TRACKED_ITEMS, math.ceil(16 / share))
    return (
        log.select(
            repository("url").alias("repository"),
            (F.spark_partition_id() % _MERGE_FAN_IN).alias("branch"),
        )
        .groupBy("branch")
        .agg(
            F.expr("count(*) AS calls"),
            F.expr(f"approx_top_k_accumulate(repository, {max_items}) AS sketch"),
        )
        # Spark cannot combine zero sketches. Grouping by a constant avoids this, as empty input yields no group.
        .groupBy(F.lit(True))
        .agg(
            F.expr("sum(calls) AS total_attempts"),
            F.expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (repository, attempts)",
            "total_attempts",
        )
        .filter(F.col("attempts") >= F.col("total_attempts") * (0.75 * share))
    )


def build_bloom_filter(df: DataFrame, key_col: str) -> DataFrame:
    """Build a blocked Bloom filter over a column, represented as a table of 64-bit words.

    All bits for a key fall in one word, so the filter can be built with an aggregation and probed with an
    equi-join. It never has to fit on a single machine.
    """
    hashes, hash_count = CountedDataFrame.of(
        df.selectExpr(f"xxhash64({key_col}) AS hash").distinct()
    )
    num_words = hash_count // _KEYS_PER_WORD + 1
    return (
        hashes.selectExpr(*_bloom_probe_exprs("hash", num_words))
        .groupBy("word_no")
        .agg(F.expr("bit_or(mask) AS bits"), F.expr(f"{num_words}L AS words"))
        .sortWithinPartitions("word_no")
    )


def probe_bloom_filter(
    df: DataFrame, key_col: str, bloom: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is false if the key is definitely not in the filter and true otherwise."""
    metadata = bloom.select("words").first()
    probes = df.selectExpr(
        "*",
        *_bloom_probe_exprs(
            f"xxhash64({key_col})", metadata["words"] if metadata else 1
        ),
    )
    return probes.join(bloom.drop("words"), "word_no", "left").selectExpr(
        *df.columns, f"(coalesce(bits, 0) & mask) = mask AS {output_col}"
    )


def _bloom_probe_exprs(key_hash: str, num_words: int) -> tuple[str, str]:
    bits = (
        f"shiftleft(1L, int(shiftright(xxhash64({key_hash}), {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    return f"pmod({key_hash}, {num_words}L) AS word_no", f"{' | '.join(bits)} AS mask"

"""Skew-tolerant joins, upserts and per-key row selection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.session import estimate_size_bytes

# Broadcast limit for narrow rows (a few numbers or timestamps), which caps the broadcast at roughly 100 MB.
MAX_BROADCAST_ROWS = 2_000_000

MIN_SALTED_BYTES_SETTING = "spark.pagetide.minSaltedBytes"

_MIN_SALTED_BYTES = 500_000

# Salt keys that account for at least this fraction of the rows. There can be at most 100 such keys.
_HOT_KEY_FRACTION = 0.01

# Up to this rank, Spark applies a window group limit within each task before the shuffle.
_MAX_TRIMMED_RANK = 1_000

_KEY_RANGES = 32


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with one or a few rows per key.

    Lookup tables grow with the data, so no join hint is used: Spark broadcasts ``lookup_df`` if it is small
    enough, and otherwise splits the skewed partitions of ``df``. Adaptive query execution (AQE) only splits a
    join if both sides come directly from a shuffle, which is not true of a table just grouped by ``keys``.
    Wrapping its keys in an identity expression that the optimizer does not remove forces that shuffle.
    """
    columns = [
        f"greatest({name}, {name}) AS {name}" if name in keys else name
        for name in lookup_df.columns
    ]
    return df.join(lookup_df.selectExpr(*columns), list(keys), how)


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Run a salted :func:`lookup` for a narrow ``df`` that is read directly from storage and may have many duplicates.

    AQE detects skew from compressed partition sizes, so it misses duplicates, which compress very well. An
    extra pass finds the hot keys instead. Their rows are salted by input partition id and any ``salt_by``
    columns, and the matching ``lookup_df`` rows are replicated for every salt. Small inputs are not salted.
    """
    conf = df.sparkSession.conf
    if estimate_size_bytes(df) < int(
        conf.get(MIN_SALTED_BYTES_SETTING, str(_MIN_SALTED_BYTES))
    ):
        return lookup(df, lookup_df, keys, how)
    key_hash = F.xxhash64(*keys)
    num_salts = int(conf.get("spark.sql.shuffle.partitions"))
    is_hot = key_hash.isin(
        df.select(key_hash.alias("hash"))
        .freqItems(["hash"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    salt = (
        F.xxhash64(F.spark_partition_id(), *salt_by)
        if salt_by
        else F.spark_partition_id()
    )
    salted = df.withColumn(
        "_salt", F.when(is_hot, F.pmod(salt, num_salts).cast("int")).otherwise(0)
    )
    replicated = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other``. Tolerates key skew on both sides."""
    return lookup(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other``. Tolerates key skew on both sides."""
    return lookup(df, other.select(*keys).distinct(), keys, "left_anti")


def key_set(df: DataFrame, key: str) -> DataFrame:
    """Select the numeric ``key`` column for filtering a wide table, with a broadcast hint if the row count allows."""
    keys = df.select(key)
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


def update(
    target: DataFrame, changes: DataFrame, key: str, flag_col: str = "updated"
) -> DataFrame:
    """Apply the non-key columns of ``changes``, including nulls, to ``target`` and flag the updated rows.

    ``key`` must be numeric and unique on both sides. If the changed keys are few enough to broadcast, only the
    matching rows are joined to ``changes``. The rest of ``target`` is not shuffled, regardless of how wide
    either side is.
    """
    keys = key_set(changes, key)
    matched = target.drop(*(name for name in changes.columns if name != key)).join(
        keys, key, "left_semi"
    )
    unchanged = target.join(keys, key, "left_anti").selectExpr(
        *target.columns, f"false AS {flag_col}"
    )
    return unchanged.unionByName(
        matched.join(changes, key).selectExpr("*", f"true AS {flag_col}")
    )


def upsert(
    stored: DataFrame | None, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``stored`` by unique key. Return ``changes`` if there is no stored table yet."""
    if stored is None:
        return changes
    return changes.unionByName(stored.join(changes, list(keys), "left_anti"))


def latest_revisions(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``revision`` for each key, dropping that column."""
    return last_per_key(changes, keys, ["revision"]).drop("revision")


def filter_by_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the ``stored`` rows whose numeric ``key`` occurs in a much smaller ``batch``, which is read several times.

    A few range predicates covering the batch's keys are pushed down so that the scan can skip files and row groups.
    Ids increase over time and tables are appended to, so most of the data is skipped.
    """
    min_key, max_key = batch.selectExpr(
        f"double(min({key}))", f"double(max({key}))"
    ).first()
    if min_key is None:
        return stored.limit(0)
    ranges = batch.groupBy(
        F.floor((F.col(key) - min_key) / (max_key - min_key + 1) * _KEY_RANGES)
    ).agg(F.min(key), F.max(key))
    in_key_ranges = reduce(
        or_, (F.col(key).between(lower, upper) for _, lower, upper in ranges.collect())
    )
    return semi_join(stored.filter(in_key_ranges), batch, [key])


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with any ``aggs`` computed over all of the key's rows.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    return _select_row_per_key(df, "min_by", keys, order_by, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``. See :func:`first_per_key`."""
    return _select_row_per_key(df, "max_by", keys, order_by, aggs)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    top_n: int,
    rank: str,
) -> DataFrame:
    """Return the ``top_n`` rows per key, numbered in column ``rank``. A hot key shuffles ``top_n`` rows per task."""
    if top_n > _MAX_TRIMMED_RANK:
        raise ValueError(
            f"count must be at most {_MAX_TRIMMED_RANK}; Spans.first has no such limit"
        )
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank} <= {top_n}")


def _select_row_per_key(
    df: DataFrame,
    agg_func: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: dict[str, Column],
) -> DataFrame:
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    selected_row = F.expr(
        f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)})) AS picked"
    )
    grouped = df.groupBy(*keys).agg(
        selected_row, *(agg.alias(name) for name, agg in aggs.items())
    )
    return grouped.select(*keys, "picked.*", *aggs)

"""Skew-resistant row numbers, running aggregates and previous/next values for groups of any size.

A window partitioned by token sends all rows of a hot token through one task, and an unpartitioned window
does so for the whole table. This module first range-partitions each large group into *spans*, using
boundaries taken from a sample. The window runs per span. The contribution of earlier spans is aggregated
into one carry row per span and joined back.

Sampling affects only how balanced the spans are, never the result. The boundaries are literals in the
query plan, so a retried task assigns every row to the same span.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from pagetide.functions import evaluate_once

MIN_SPAN_ROWS_SETTING = "spark.pagetide.minSpanRows"

_MIN_SPAN_ROWS = 20_000
_MAX_SPAN_ROWS = 2_000_000
# Spans are hash-partitioned across tasks, so the load is only balanced if each task gets several.
_SPANS_PER_TASK = 8
# These two bound the sample, the collected boundaries and the broadcast span totals at any input size.
_MAX_SPANS = 20_000
_SAMPLES_PER_SPAN = 20


@dataclass(frozen=True)
class CumulativeAggregate:
    """A cumulative aggregate that can be computed per span and combined across spans."""

    value: Column
    accumulate: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_own_row: bool = True
    runs_backwards: bool = False

    def over(
        self,
        value: Column,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        own_row: bool,
    ) -> Column:
        """Aggregate ``value`` over a cumulative window, including the current row if ``own_row`` is true."""
        direction = F.desc if self.runs_backwards else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return self.accumulate(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0 if own_row else -1)
        )


def running_sum(value: Column) -> CumulativeAggregate:
    """The sum of a non-null ``value`` up to and including each row."""
    return CumulativeAggregate(
        value,
        F.sum,
        lambda v, _: F.sum(v),
        lambda span_sum, carry: span_sum + F.zeroifnull(carry),
    )


def row_number() -> CumulativeAggregate:
    """The 1-based row number, as a ``bigint``."""
    return running_sum(F.lit(1))


def remaining_row_count() -> CumulativeAggregate:
    """The number of rows from each row to the end of its group, inclusive."""
    return replace(row_number(), runs_backwards=True)


def running_max(value: Column) -> CumulativeAggregate:
    """The maximum ``value`` up to and including each row."""
    return CumulativeAggregate(value, F.max, lambda v, _: F.max(v), F.greatest)


def previous_non_null(value: Column) -> CumulativeAggregate:
    """The nearest non-null ``value`` before each row."""
    return _nearest_non_null(value, F.max_by, runs_backwards=False)


def next_non_null(value: Column) -> CumulativeAggregate:
    """The nearest non-null ``value`` after each row."""
    return _nearest_non_null(value, F.min_by, runs_backwards=True)


def _nearest_non_null(
    value: Column, agg_fn: Callable[[Column, Column], Column], runs_backwards: bool
) -> CumulativeAggregate:
    return CumulativeAggregate(
        value,
        accumulate=lambda v: F.last(v, ignorenulls=True),
        summarise=lambda v, sort_key: agg_fn(v, F.when(v.isNotNull(), sort_key)),
        combine=F.coalesce,
        includes_own_row=False,
        runs_backwards=runs_backwards,
    )


class SpanPartitioner:
    """Partition ``df`` into spans so that several cumulative aggregates can share a single shuffle.

    Args:
        df: The input. It is read more than once, so checkpoint it first if it is expensive to compute.
        keys: Grouping columns; empty for a global ordering.
        order_by: Columns that sort each group ascending, nulls first. There must be no ties.
        size: Approximate row count, if known. Providing it avoids a count.
        min_rows: Lower bound on the target span size. The session's ``spark.pagetide.minSpanRows`` overrides it.

    Attributes:
        rows: The input with an additional span ID column.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        size: int | None = None,
        min_rows: int = _MIN_SPAN_ROWS,
    ):
        self._keys = keys
        self._order = order_by
        self._cuts = None
        sort_key = _position(df, [*keys, *order_by])
        if boundaries := _sample_span_boundaries(
            df, keys, sort_key, df.count() if size is None else size, min_rows
        ):
            boundary_type = df.select(sort_key).schema[0].dataType.toNullable()
            self._cuts = F.sort_array(
                F.from_json(
                    F.lit(f"[{','.join(boundaries)}]"), ArrayType(boundary_type)
                )
            )
            with_boundaries = df.withColumns(
                {"_cuts": self._cuts, "_position": sort_key.cast(boundary_type)}
            )
            assigned = _assign_span(with_boundaries, keys, len(boundaries))
        else:
            assigned = df.withColumn("_found", F.lit(0))
        self.rows = assigned.withColumn(
            "_span", evaluate_once(F.col("_found"))
        ).selectExpr(*df.columns, "_span")

    def accumulate(self, df: DataFrame, **aggregates: CumulativeAggregate) -> DataFrame:
        """Add one column per aggregate to ``df``, which must be :attr:`rows`, optionally filtered or with extra columns."""
        return self._within_spans(
            self._with_carries(df, aggregates), aggregates
        ).selectExpr(*df.columns, *aggregates)

    def first(self, limit: int, output_col: str) -> DataFrame:
        """Return the first ``limit`` rows of each group, with their row numbers in ``output_col``.

        Spans that begin beyond the limit are pruned before the shuffle, so they are never sorted.
        """
        aggregates = {output_col: row_number()}
        pruned = self._with_carries(self.rows, aggregates).filter(
            f"coalesce({_carry_column_name(output_col)}, 0) < {limit}"
        )
        numbered = self._within_spans(pruned, aggregates).filter(
            f"{output_col} <= {limit}"
        )
        return numbered.selectExpr(*self.rows.columns, output_col).drop("_span")

    def _within_spans(
        self, df: DataFrame, aggregates: dict[str, CumulativeAggregate]
    ) -> DataFrame:
        columns = {}
        for name, agg in aggregates.items():
            span_value = agg.over(
                agg.value, [*self._keys, "_span"], self._order, agg.includes_own_row
            )
            columns[name] = agg.combine(span_value, F.col(_carry_column_name(name)))
        return df.withColumns(columns)

    def _with_carries(
        self, df: DataFrame, aggregates: dict[str, CumulativeAggregate]
    ) -> DataFrame:
        """Add one carry column per aggregate, holding the value accumulated in the group before each row's span."""
        if self._cuts is None:
            return df.selectExpr(
                "*", *(f"NULL AS {_carry_column_name(name)}" for name in aggregates)
            )
        partial_aggs, carry_cols = [], []
        for name, agg in aggregates.items():
            partial_aggs.append(
                agg.summarise(agg.value, F.struct(*self._order)).alias(name)
            )
            carry_cols.append(
                agg.over(F.col(name), ["_group"], ["_span"], own_row=False).alias(
                    _carry_column_name(name)
                )
            )
        # Small enough to broadcast: at most two rows per boundary.
        span_carries = (
            df.filter("_span > 0")
            .groupBy("_span")
            .agg(*partial_aggs)
            .withColumn("_cut", F.get(self._cuts, F.expr("int((_span - 1) DIV 2)")))
            .withColumn(
                "_group",
                F.struct(F.isnotnull("_cut"), *(f"_cut.{key}" for key in self._keys)),
            )
            .select("_span", *carry_cols)
        )
        return df.join(F.broadcast(span_carries), "_span", "left")


def accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size: int | None = None,
    **aggregates: CumulativeAggregate,
) -> DataFrame:
    """Add one column per cumulative aggregate, grouped by ``keys`` and sorted by ``order_by``; see :class:`SpanPartitioner`."""
    partitioner = SpanPartitioner(df, keys, order_by, size)
    return partitioner.accumulate(partitioner.rows, **aggregates).drop("_span")


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _position(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a struct sort key. Timestamps are converted to integers so that they round-trip through JSON."""
    timestamp_cols = {
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    }
    fields = (
        f"unix_micros({name}) AS {name}" if name in timestamp_cols else name
        for name in columns
    )
    return F.expr(f"struct({', '.join(fields)})")


def _sample_span_boundaries(
    df: DataFrame, keys: Sequence[str], sort_key: Column, size: int, min_rows: int
) -> list[str]:
    """Return JSON-encoded boundaries that split each large group into balanced spans. Small groups get none."""
    conf = df.sparkSession.conf
    balanced_size = min(
        size / (_SPANS_PER_TASK * int(conf.get("spark.sql.shuffle.partitions"))),
        _MAX_SPAN_ROWS,
    )
    rows_per_span = max(
        balanced_size,
        size / _MAX_SPANS,
        int(conf.get(MIN_SPAN_ROWS_SETTING, str(min_rows))),
    )
    if size <= rows_per_span:
        return []
    stride = min(_SAMPLES_PER_SPAN, math.floor(rows_per_span))
    every_nth = f"filter(sort_array(collect_list(_position)), (_cut, _n) -> (_n + 1) % {stride} = 0) AS cuts"
    sample = df.select(*keys, sort_key.alias("_position")).sample(
        stride / rows_per_span, seed=0
    )
    boundaries = (
        sample.groupBy(*keys).agg(F.expr(every_nth)).selectExpr("explode(cuts) AS cut")
    )
    return [boundary for (boundary,) in boundaries.selectExpr("to_json(cut)").collect()]


def _assign_span(df: DataFrame, keys: Sequence[str], boundary_count: int) -> DataFrame:
    """Add the span ID as ``_found``, using a binary search for ``_position`` in the ``_cuts`` boundaries.

    A group's rows up to boundary i get span 2i + 1, and those after its last boundary i get span 2i + 2.
    Groups without a boundary get span 0. Each search step is a projection, which keeps it in generated code.
    """

    def is_same_group(boundary: str) -> str:
        return " AND ".join(
            [
                f"{boundary} IS NOT NULL",
                *(f"{boundary}.{key} <=> _position.{key}" for key in keys),
            ]
        )

    df = df.withColumn("_below", F.lit(0))
    for stride in (1 << bit for bit in reversed(range(boundary_count.bit_length()))):
        is_after_boundary = f"get(_cuts, _below + {stride - 1}) < _position"
        df = df.withColumn(
            "_below", F.expr(f"_below + IF({is_after_boundary}, {stride}, 0)")
        )
    span_expr = f"""CASE
        WHEN {is_same_group("get(_cuts, _below)")} THEN 2 * _below + 1
        WHEN {is_same_group("get(_cuts, _below - 1)")} THEN 2 * _below
        ELSE 0 END"""
    return df.withColumn("_found", F.expr(span_expr))

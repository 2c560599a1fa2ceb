"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

A document's sampling *rate* is its expected number of copies. Among all rates that meet every source's target word
count, entropy balancing selects those with the lowest relative entropy to one copy per document. They have the form
``min(max_repeats, exp(tilt * size))``, with one exponential tilt per source. The tilts minimise the convex dual, whose
gradient is a source's expected word count minus its target. Newton's method solves for them, with Spark aggregating
the gradient and curvature in each iteration. Per-source state stays in DataFrames, so any number of sources works.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.corpus import (
    ROW_KEY,
    partition_by_row_count,
    repeat_rows,
    row_key,
    stored,
    select_texts,
)
from pagetide.operators.keyed import lookup
from pagetide.operators.ordered import (
    SpanPartitioner,
    accumulate,
    row_number,
    running_sum,
)
from pagetide.session import CountedDataFrame, checkpoint

Weights = Sequence[float] | Mapping[str | None, float]
_Join = Callable[[DataFrame, DataFrame], DataFrame]

_MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_SOURCE = 100
_ROWS_PER_TASK = 1_000_000
# Minimum number of documents in a source before its running sum is split across tasks.
_MIN_SPAN_ROWS = 100
# Newton's method stops when every source is within this relative tolerance of its target.
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 200
# Fixed-point scale for rates: summing them as integers is exact in any order.
_UNIT = 1 << 24


def word_count(text: Column) -> Column:
    """Count the words, delimited by ASCII whitespace, in a non-null text."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: Weights = (5, 2, 1),
    budget: float = 1.0,
    max_repeats: int = 3,
    size_power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample. ``docs`` needs a ``source`` column as well as the text.

    Returns, for each row, ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, ``rate``,
    ``copies``, the sampled word count ``taken`` and the row key. ``copies`` is the rate rounded down or up so that a
    source misses its target by at most half its largest document plus a ten-millionth of its size. The result is
    deterministic given the rows and the ``seed``.

    Null is treated as a separate source. Documents with no words are never sampled. Duplicate rows count as separate
    documents, and ties between documents of equal size are broken by a hash.

    Args:
        weights: A mapping from source to weight, where missing sources get zero; or a sequence of weights assigned
            round-robin to the sources in code point order, nulls last.
        budget: Total word count of the mix, as a fraction of the word count of ``docs``.
        max_repeats: Maximum copies per document. A source that cannot meet its target under this cap contributes
            its maximum, and the shortfall is redistributed to the other sources by weight.
        size_power: Exponent applied to the size when tilting rates. With 0, rates are uniform within a source.
    """
    # Encode the source as a non-null join key that preserves its sort order, nulls last.
    source_key = F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit(">")
    ).alias("source")
    rows = select_texts(docs, source_key, *row_key("text", "source")).withColumn(
        "size", word_count(F.col("text"))
    )
    rows = stored(rows.drop("text"))
    cells = partition_by_row_count(
        CountedDataFrame.of(rows.groupBy("source", "size").count()), _ROWS_PER_TASK
    )
    sources = CountedDataFrame.of(
        cells.groupBy("source").agg(F.expr("sum(size * count) AS source_size"))
    )
    sources = CountedDataFrame(
        partition_by_row_count(sources, _ROWS_PER_TASK), sources.size
    )
    join = _choose_source_join(sources.rows)

    feature = F.pow("size", size_power)
    rate = F.when(
        F.col("size") > 0, F.least(F.exp(F.col("tilt") * feature), F.lit(max_repeats))
    ).otherwise(0.0)
    targets = _with_targets(_with_weights(sources, weights), budget, max_repeats)
    tilts = _solve_tilts(
        cells, CountedDataFrame(targets, sources.size), join, rate, feature, max_repeats
    )
    rates = join(
        rows, tilts.select("source", "source_size", "target", "tilt")
    ).withColumn("rate", rate)
    plan = _correct_rounding(stored(_round_rates(rates, seed)), join).withColumn(
        "taken", F.expr("size * copies")
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "rate", "copies", "taken", *ROW_KEY
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """Resample ``docs``, with all columns, using the copy counts from :func:`plan_mix` for the given ``options``."""
    copies = (
        plan_mix(docs, **options).groupBy(*ROW_KEY).agg(F.sum("copies").alias("copies"))
    )
    return repeat_rows(docs, row_key("text", "source"), copies)


def _choose_source_join(sources: DataFrame) -> _Join:
    """Choose the join for per-source tables: a broadcast join if they are small, else one that splits hot keys."""
    size_bytes = sources.selectExpr(
        f"coalesce(sum(octet_length(source) + {_BYTES_PER_SOURCE}), 0)"
    ).first()[0]
    if size_bytes <= _MAX_BROADCAST_BYTES:
        return lambda df, lookup_df: df.join(F.broadcast(lookup_df), "source", "left")
    return lambda df, lookup_df: lookup(df, lookup_df, ["source"])


def _with_weights(sources: CountedDataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = [">" if name is None else f"={name}" for name in weights]
        weight_map = F.map_from_arrays(
            F.lit(source_keys), F.lit([float(weight) for weight in weights.values()])
        )
        return sources.rows.withColumn(
            "weight", F.zeroifnull(F.try_element_at(weight_map, "source"))
        )
    ranked = accumulate(sources.rows, [], ["source"], sources.size, rank=row_number())
    weight_array = F.lit([float(weight) for weight in weights])
    return checkpoint(
        ranked.withColumn(
            "weight", weight_array[((F.col("rank") - 1) % len(weights)).cast("int")]
        )
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Set targets by water-filling: raise the words per unit weight until uncapped sources exhaust the budget."""
    max_words = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * level
        remaining = F.sum(
            F.col("source_size") * float(budget)
            - F.when(is_capped, max_words).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "source",
                "source_size",
                F.least(max_words, F.col("weight") * level).alias("target"),
            )
        level = next_level


def _solve_tilts(
    cells: DataFrame,
    targets: CountedDataFrame,
    join: _Join,
    rate: Column,
    feature: Column,
    max_repeats: int,
) -> DataFrame:
    """Solve the dual with Newton's method, for all sources at once.

    Steps use the log of the expected word count, which is nearly linear in the tilt. Capped rates break that
    linearity, so each source brackets its solution and falls back to bisection if a step would leave the bracket.
    """
    initial_tilt = f"""CASE WHEN target = 0 THEN double('-inf')
        WHEN target >= source_size * {max_repeats} THEN double('inf') ELSE 0D END AS tilt"""
    low = "least(ln(try_divide(target, source_size)), 0D) - 1 AS low"
    high = f"ln({max_repeats}) + 1 AS high"
    state = targets.rows.selectExpr("*", initial_tilt, low, high)
    words = F.col("size") * F.col("count") * rate
    is_uncapped = F.col("tilt") * feature <= math.log(max_repeats)
    for _ in range(_MAX_ITERATIONS):
        sums = join(cells, state).groupBy(*state.columns)
        sums = sums.agg(
            F.sum(words).alias("words"),
            F.sum(F.when(is_uncapped, words * feature)).alias("curvature"),
        )
        sums = sums.withColumn(
            "is_solved", F.expr(f"abs(words - target) <= {_TOLERANCE} * target")
        )
        sums = partition_by_row_count(
            CountedDataFrame(checkpoint(sums), targets.size), _ROWS_PER_TASK
        )
        if sums.filter("NOT is_solved").isEmpty():
            return sums
        state = sums.withColumns(
            {
                "low": F.expr("IF(words < target, tilt, low)"),
                "high": F.expr("IF(words > target, tilt, high)"),
                "step": F.expr(
                    "tilt + ln(try_divide(target, words)) * try_divide(words, curvature)"
                ),
            }
        )
        next_tilt = "CASE WHEN is_solved THEN tilt WHEN step > low AND step < high THEN step ELSE (low + high) / 2 END"
        state = state.selectExpr(
            "source", "source_size", "target", f"{next_tilt} AS tilt", "low", "high"
        )
    raise ArithmeticError(f"the tilts did not converge in {_MAX_ITERATIONS} iterations")


def _round_rates(rates: DataFrame, seed: int) -> DataFrame:
    """Apply systematic rounding: add a copy whenever the running sum of a source's rates crosses a half-integer.

    Documents are ordered by descending size, so rounding errors cancel between documents of similar size.
    """
    rows = rates.selectExpr(
        "*", "-size AS smallness", f"xxhash64({seed}, row_id, row_hash) AS lot"
    )
    rows = rows.withColumn("units", F.expr(f"bigint(round(rate * {_UNIT}))"))
    spans = SpanPartitioner(
        rows, ["source"], ["smallness", "lot"], min_rows=_MIN_SPAN_ROWS
    )
    rows = spans.accumulate(spans.rows, reached=running_sum(F.col("units"))).select(
        *rows.columns, "reached"
    )
    copies_expr = f"(reached + {_UNIT // 2}) DIV {_UNIT} - (reached - units + {_UNIT // 2}) DIV {_UNIT}"
    return rows.withColumn("copies", F.expr(copies_expr)).drop(
        "smallness", "lot", "tilt"
    )


def _correct_rounding(rounded: DataFrame, join: _Join) -> DataFrame:
    """For each source, flip the rounding of the one document, if any, that most reduces the gap to the target."""
    gaps = rounded.groupBy("source").agg(
        F.expr("max(target) - sum(size * copies) AS gap")
    )
    delta = F.expr(f"bigint(sign(units - copies * {_UNIT}))")
    candidates = join(rounded, gaps).withColumn(
        "new_gap", F.abs(F.col("gap") - delta * F.col("size"))
    )
    best = candidates.filter("new_gap < abs(gap)").groupBy("source")
    best = best.agg(F.expr("min((new_gap, reached)).reached AS mended"))
    corrected_copies = F.col("copies") + F.when(
        F.col("reached") == F.col("mended"), delta
    ).otherwise(0)
    return join(rounded, best).withColumn("copies", corrected_copies)

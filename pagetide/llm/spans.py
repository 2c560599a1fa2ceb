"""Column expressions for arrays of ``(kind, start, end, ...)`` spans. Offsets are in code points; ``end`` is exclusive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort ``spans`` by start, then by the position of their kind in ``kinds``, then by end."""

    def with_sort_key(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(kinds)), span["kind"])
        return F.struct(span["start"], kind_rank, span["end"], span.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def listing(spans: Column) -> Column:
    """Format ``spans`` as a comma-separated string of ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def count_spans(spans: Column, kind: str) -> Column:
    """Return the number of spans of the given kind as a ``bigint``."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted ``spans`` in ``text`` with ``[kind]``. Overlapping spans merge and use the first kind."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = text.substr(acc["end"] + 1, span["start"] - acc["end"])
        segment = F.when(
            span["start"] >= acc["end"],
            F.format_string("%s[%s]", preceding_text, span["kind"]),
        ).otherwise("")
        return F.struct(
            F.concat(acc["text"], segment).alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], text.substr(acc["end"] + 1, F.length(text)))

    return F.aggregate(
        spans,
        F.expr("CAST(struct('', 0) AS struct<text: string, end: int>)"),
        redact_span,
        append_remainder,
    )

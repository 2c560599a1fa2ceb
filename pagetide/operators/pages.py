"""Extract pages and their records from the request log."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions import evaluate_once, responses, strict_json
from pagetide.functions.params import next_page_number, parse_paging, with_paging
from pagetide.functions.records import RecordField
from pagetide.functions.urls import parent_url
from pagetide.session import spread


def filter_successful_attempts(log: DataFrame) -> DataFrame:
    """Return finished calls with no exception and a status below 400, regardless of the response body."""
    return log.filter(responses.is_finished() & responses.is_ok())


def with_record_count(df: DataFrame) -> DataFrame:
    """Add ``record_count`` to the responses unless it is already present, to avoid parsing bodies again."""
    return (
        df if "record_count" in df.columns else df.select("*", responses.record_count())
    )


def get_valid_pages(log: DataFrame) -> DataFrame:
    """Return successful attempts whose body is a JSON array, with ``record_count``, ``page`` and ``per_page``."""
    attempts = with_record_count(spread(filter_successful_attempts(log)))
    return attempts.filter("record_count IS NOT NULL").select(
        "*", parse_paging("req_params")
    )


def parse_pages(log: DataFrame) -> DataFrame:
    """Return successful attempts with ``parent_url`` and ``records`` (null if the body is not a JSON array)."""
    records = evaluate_once(responses.records()).alias("records")
    return spread(filter_successful_attempts(log)).select(
        "*", parent_url("url").alias("parent_url"), records
    )


def advance_cursors(
    log: DataFrame, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Add the pagination columns ``is_last``, ``next_page`` and ``next_params`` to each finished attempt.

    A full page is never the last, so a thread that fills its pages exactly ends with an empty one.
    ``defaults`` supplies values for params that the attempt does not set.
    """
    attempts = spread(log.filter(responses.is_finished())).select(
        "*", responses.record_count(), parse_paging("req_params")
    )
    is_last = f"coalesce(record_count < per_page OR resp_status = {responses.NOT_FOUND}, false)"
    next_page = F.when(F.isnull("record_count"), F.col("page")).otherwise(
        next_page_number("page")
    )
    cursors = attempts.withColumns({"is_last": F.expr(is_last), "next_page": next_page})
    cursors = cursors.withColumn(
        "next_params", with_paging("req_params", "next_page", "per_page")
    )
    if not defaults:
        return cursors
    # The last value of a duplicate JSON key takes precedence, so existing params override prepended defaults.
    prefixed = F.concat(
        F.lit(f"{json.dumps(dict(defaults))[:-1]}, "),
        F.expr("substring(next_params, 2)"),
    )
    normalized = with_paging("next_params", "next_page", "per_page")
    return cursors.withColumn("next_params", prefixed).withColumn(
        "next_params", normalized
    )


def extract_raw_records(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode the output of :func:`parse_pages` into one variant ``record`` per row, with its source and timestamp."""
    return pages.selectExpr(
        "parent_url",
        "begin_timestamp",
        "id AS log_id",
        *extra_cols,
        "posexplode(records) AS (record_index, record)",
    )


def extract_typed_records(
    pages: DataFrame, schema: Sequence[RecordField], *extra_cols: str
) -> DataFrame:
    """Like :func:`extract_raw_records`, but replace ``record`` with one column per field of ``schema``."""
    return (
        extract_raw_records(pages, *extra_cols)
        .select("*", *(field.read("record") for field in schema))
        .drop("record")
    )


def extract_records_and_unreadable_pages(
    log: DataFrame, schema: Sequence[RecordField]
) -> DataFrame:
    """Return the typed records of valid pages, plus one ``unreadable_body`` row for each remaining successful attempt."""
    pages = parse_pages(log).withColumns(
        {
            "unreadable_body": F.expr(
                "IF(records IS NULL, coalesce(resp_text, ''), NULL)"
            ),
            "records": F.expr("coalesce(records, array(CAST(NULL AS variant)))"),
        }
    )
    records = extract_typed_records(pages, schema, "unreadable_body")
    return records.select(
        "log_id",
        "record_index",
        "parent_url",
        *(field.name for field in schema),
        "unreadable_body",
    )


def profile_fields(log: DataFrame) -> DataFrame:
    """Count field occurrences across all records by path and JSON type, including one level of nested fields.

    There are few distinct schemas, so records are grouped by schema first and only one per schema is flattened.
    """

    def cast_to_map(value: str) -> str:
        return f"try_variant_get({value}, '$', 'map<string, variant>')"

    def describe_field(path: str, value: str) -> str:
        return (
            f"struct({path} AS field_path, {strict_json.type_name(value)} AS json_type)"
        )

    nested_field = describe_field("concat(name, '.', _inner.key)", "_inner.value")
    nested_fields = f"coalesce(transform(map_entries({cast_to_map('member')}), _inner -> {nested_field}), array())"
    return (
        extract_raw_records(parse_pages(log))
        .groupBy(F.schema_of_variant("record").alias("shape"))
        .agg(
            F.expr("any_value(record) AS specimen"),
            F.expr("count(*) AS records"),
            F.expr("min(begin_timestamp) AS first_seen"),
            F.expr("max(begin_timestamp) AS last_seen"),
        )
        .selectExpr("*", f"explode({cast_to_map('specimen')}) AS (name, member)")
        .selectExpr(
            "*",
            f"inline(concat(array({describe_field('name', 'member')}), {nested_fields}))",
        )
        .groupBy("field_path", "json_type")
        .agg(
            F.expr("sum(records) AS occurrences"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
    )

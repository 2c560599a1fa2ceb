"""Row validation for the five state tables. Each check adds ``verdict``: the first failed rule, or ``valid``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.params import is_object
from pagetide.operators.keyed import lookup, salted_lookup
from pagetide.schemas import DONE, PROCESSED, TO_DO, TO_PROCESS, UNPROCESSED

VALID = "valid"


def check_tokens(tokens: DataFrame) -> DataFrame:
    """Validate that each token has a non-empty secret."""
    return _apply_validation_rules(
        tokens, tokens.columns, no_value=F.expr("coalesce(value, '') = ''")
    )


def check_parents(parents: DataFrame) -> DataFrame:
    """Validate that each parent has a known state and a unique URL."""
    duplicate_urls = parents.groupBy("url").count().filter("count > 1")
    return _apply_validation_rules(
        salted_lookup(parents, duplicate_urls, ["url"]),
        parents.columns,
        bad_state=_is_null_or_not_in("comment_state", TO_DO, DONE),
        repeated_url=F.isnotnull("count"),
    )


def check_queue(queue: DataFrame, tokens: DataFrame, parents: DataFrame) -> DataFrame:
    """Validate each request's state, JSON headers and params, token and parent references, and scheduled slot."""
    known_tokens = tokens.selectExpr("id AS token_id", "true AS has_token")
    known_parents = parents.selectExpr(
        "url AS base_object_url", "true AS has_parent"
    ).distinct()
    return _apply_validation_rules(
        lookup(
            lookup(queue, known_tokens, ["token_id"]),
            known_parents,
            ["base_object_url"],
        ),
        queue.columns,
        **_request_error_conditions(),
        unknown_token=F.isnull("has_token"),
        unknown_parent=F.isnull("has_parent"),
        no_slot=F.isnull("execute_at"),
    )


def check_history(history: DataFrame) -> DataFrame:
    """Validate that each history row has a known state and that its headers and params are JSON objects."""
    return _apply_validation_rules(
        history, history.columns, **_request_error_conditions()
    )


def check_log(log: DataFrame) -> DataFrame:
    """Validate that params and headers are null or JSON objects, and that no call ends before it begins."""
    bad_params, bad_headers = (
        F.isnotnull(name) & ~is_object(name) for name in ("req_params", "req_headers")
    )
    return _apply_validation_rules(
        log,
        log.columns,
        bad_json=bad_params | bad_headers,
        ends_before_begin=F.expr("end_timestamp < begin_timestamp"),
    )


def _request_error_conditions() -> dict[str, Column]:
    return {
        "bad_state": _is_null_or_not_in("state", UNPROCESSED, TO_PROCESS, PROCESSED),
        "bad_json": ~(is_object("headers") & is_object("params")),
    }


def _is_null_or_not_in(column: str, *values: str) -> Column:
    return F.isnull(column) | ~F.col(column).isin(*values)


def _apply_validation_rules(
    df: DataFrame, columns: list[str], **error_conditions: Column
) -> DataFrame:
    result = F.coalesce(
        *(F.when(condition, name) for name, condition in error_conditions.items()),
        F.lit(VALID),
    )
    return df.select(*columns, result.alias("verdict"))

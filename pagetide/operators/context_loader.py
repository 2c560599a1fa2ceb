"""Run a crawl with a user-defined loader that executes each call and returns the context for the next one."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from itertools import batched
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.functions import responses
from pagetide.functions.headers import AUTHORIZATION, CREDENTIAL_SCHEME
from pagetide.functions.params import parse_paging
from pagetide.operators.loader import Loader, Row, run_loader
from pagetide.operators.tokens import attach_credentials, with_blocked_until
from pagetide.session import register_module_by_value
from pagetide.settings import Settings
from pagetide.sources.pacing import RESPONSES_PER_CHUNK, Call, RateLimiter
from pagetide.sources.transport import ANSWER_SCHEMA, CALL_COLUMNS

register_module_by_value(__name__)

# Columns retained for a completed call in addition to the standard log columns.
LOADER_COLUMNS = ("page", "attempt", "execute_at", "credential_sha256", "next")

# Schema of a serialized context. ``refusal`` holds the error message if the context could not be built.
_CONTEXT_SCHEMA = (
    "url string, params string, headers string, cursor string, refusal string"
)


@dataclass(frozen=True)
class Context:
    """The inputs to one call. All fields except ``row`` are persisted between calls and must be JSON-serializable.

    Attributes:
        headers: Request headers. The token's credential is added before a call's hooks run and is never persisted.
        cursor: Arbitrary loader state carried over to this call.
        row: The call's columns, including ``page``, ``per_page`` and any added by ``enrich``.
    """

    url: str
    params: Mapping[str, Any]
    headers: Mapping[str, Any]
    cursor: Any = None
    row: Row = field(default_factory=dict)

    @classmethod
    def of(cls, request: Row) -> Context:
        """Build a context from a queued request."""
        return cls(
            request["url"],
            json.loads(request["params"]),
            json.loads(request["headers"]),
        )


class CallResult(NamedTuple):
    """The response to a call, and the context for the ``next`` call, if any."""

    status: int
    text: str | None = None
    headers: Mapping[str, str] | None = None
    next: Context | None = None


@dataclass(frozen=True)
class ContextLoader:
    """Hooks that define a crawl. If one raises, the call is logged with the error and its request is terminated.

    Attributes:
        first: Builds the initial context from a queued request's columns. Returning ``None`` skips the request.
        before: Transforms the context before the call.
        load: Executes the call.
        after: Validates or transforms the response and returns it.
        enrich: Adds columns to a wave's DataFrame of calls, for hooks that need data from other tables.
    """

    load: Callable[[Context], CallResult]
    first: Callable[[Row], Context | None] = Context.of
    before: Callable[[Context], Context] | None = None
    after: Callable[[Context, CallResult], CallResult] | None = None
    enrich: Callable[[DataFrame], DataFrame] | None = None


def build_initial_calls(requests: DataFrame, loader: ContextLoader) -> DataFrame:
    """Build the first call for each queued request. Here ``attempt`` numbers all of a request's calls from 1."""
    first_hook = loader.first

    def build_seed_rows(request: Row, context: Mapping[str, Any]) -> list[Row]:
        return [{**request, "request_id": request["id"], "attempt": 0, "next": context}]

    seed_loader = Loader(
        schema=f"request_id long, token_id long, attempt int, execute_at timestamp, next struct<{_CONTEXT_SCHEMA}>",
        load=lambda request: build_seed_rows(
            request, _serialize_context(first_hook(request))
        ),
        on_error=lambda request, exc: build_seed_rows(
            request, {**request, "refusal": _format_error(exc)}
        ),
    )
    return build_next_calls(run_loader(requests, seed_loader))


def build_next_calls(completed_calls: DataFrame) -> DataFrame:
    """Build a follow-up call for each completed call that returned a ``next`` context."""
    with_next = completed_calls.where("next IS NOT NULL")
    calls = with_next.selectExpr(
        "request_id", "token_id", "attempt + 1 AS attempt", "execute_at", "next.*"
    )
    return calls.select("*", parse_paging("params"))


def load_calls(
    calls: DataFrame,
    tokens: DataFrame,
    holds: DataFrame | None,
    loader: ContextLoader,
    pacer: RateLimiter | None,
    now: datetime,
    settings: Settings,
) -> DataFrame:
    """Run the hooks for each call with its token's credential. If ``pacer`` is None, calls are not rate limited."""
    result_fields = StructType.fromDDL(
        f"{ANSWER_SCHEMA}, credential_sha256 string, next struct<{_CONTEXT_SCHEMA}>"
    )
    schema = StructType(
        [*calls.select(*CALL_COLUMNS).schema, *result_fields]
    ).toNullable()
    with_credentials = attach_credentials(
        loader.enrich(calls) if loader.enrich else calls, tokens, "left"
    )
    execute = partial(_execute_call, loader.before, loader.load, loader.after)
    arrow_schema = to_arrow_schema(schema)

    def run_unthrottled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            (call for batch in batches for call in batch.to_pylist()),
            RESPONSES_PER_CHUNK,
        ):
            timestamped = (
                call
                | dict.fromkeys(
                    ("begin_timestamp", "end_timestamp"), call["execute_at"]
                )
                for call in chunk
            )
            yield pa.RecordBatch.from_pylist(
                [call | execute(call) for call in timestamped], arrow_schema
            )

    if pacer is None:
        return with_credentials.mapInArrow(run_unthrottled, schema).withColumns(
            responses.normalize_response()
        )
    return pacer.run(
        with_blocked_until(with_credentials, holds), execute, schema, now, settings
    ).withColumns(responses.normalize_response())


def _execute_call(
    before: Callable | None, load: Callable, after: Callable | None, call: Call
) -> Call:
    result = {
        "resp_status": 0,
        "resp_headers": None,
        "resp_text": None,
        "error": call["refusal"],
    }
    if call["refusal"]:
        return result
    try:
        base = Context.of(call)
        auth_header = (
            {}
            if call["secret"] is None
            else {AUTHORIZATION: f"{CREDENTIAL_SCHEME} {call['secret']}"}
        )
        context = Context(
            base.url,
            base.params,
            {**base.headers, **auth_header},
            json.loads(call["cursor"]),
            call,
        )
        context = before(context) if before else context
        result |= {
            name: _serialize_context(context)[name] for name in ("params", "headers")
        }
        if AUTHORIZATION in context.headers:
            result["credential_sha256"] = hashlib.sha256(
                context.headers[AUTHORIZATION].encode()
            ).hexdigest()
        result |= _serialize_response(response := load(context))
        result |= _serialize_response(
            response := after(context, response) if after else response
        )
        result["next"] = _serialize_context(response.next)
    except Exception as exc:
        result["error"] = _format_error(exc)
    return result


def _serialize_response(response: CallResult) -> Call:
    text = None if response.text is None else _sanitize_utf8(response.text)
    headers = json.dumps(dict(response.headers or {}))
    return {
        "resp_status": int(response.status),
        "resp_headers": headers,
        "resp_text": text,
    }


def _serialize_context(context: Context | None) -> dict[str, str] | None:
    if context is None:
        return None
    headers = {
        name: value
        for name, value in context.headers.items()
        if name.lower() != AUTHORIZATION.lower()
    }
    json_fields = {
        "params": dict(context.params),
        "headers": headers,
        "cursor": context.cursor,
    }
    return {"url": _sanitize_utf8(context.url)} | {
        name: json.dumps(value) for name, value in json_fields.items()
    }


def _format_error(exc: Exception) -> str:
    return _sanitize_utf8(str(exc) or type(exc).__name__)


def _sanitize_utf8(text: str) -> str:
    return text.encode(errors="replace").decode()

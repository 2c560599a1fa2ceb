"""Jobs that run user-defined Python loaders over the queue, plus built-in loaders to use as templates.

A :class:`~pagetide.operators.loader.Loader` maps each request to output rows. Each request includes its page and
page size and, if the source has recorded replies, the reply for its next attempt, so a loader can be tested
against real traffic without calling the API. A :class:`~pagetide.operators.context_loader.ContextLoader` makes
logged calls with the request's credential.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.params import is_object, parse_paging
from pagetide.operators import context_loader
from pagetide.operators.context_loader import CallResult, Context, ContextLoader
from pagetide.operators.exchange import BAD_BODY, with_usable_token
from pagetide.operators.loader import Loader, Row, run_loader
from pagetide.operators.tokens import get_tokens_for_batch
from pagetide.plans.calls import TOKEN_HOLDS, finish_calls, opened_calls
from pagetide.plans.crawling import Crawl, number_requests_by_slot
from pagetide.schemas import MAX_ERROR_CHARS, REPLIES, UNPROCESSED
from pagetide.session import CountedDataFrame, checkpoint, register_module_by_value
from pagetide.settings import DEFAULTS, SNAPSHOT_TIME, Settings
from pagetide.sources.pacing import RateLimiter
from pagetide.sources.recorded import Recording, with_replies
from pagetide.sources.store import Step, Store
from pagetide.sources.tables import Tables

register_module_by_value(__name__)

LOADED_REQUESTS = "loaded_requests"
FAILED_REQUESTS = "failed_requests"


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _try_parse_json(text: str | None, expected_type: type) -> Any:
    """Parse strict JSON. Return ``None`` if it is invalid or not of the expected type (``dict`` or ``list``)."""
    try:
        value = json.loads(text or "", parse_constant=_reject_json_constant)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def _parse_waiting_request(request: Row) -> Row | None:
    params = _try_parse_json(request["params"], dict)
    return (
        {**request, "params": params}
        if request["state"] == UNPROCESSED and params is not None
        else None
    )


def _fill_default_params(context: Row) -> Row:
    """Fill in the default page and page size where the stored values are missing or invalid."""
    return {
        **context,
        "params": {
            **context["params"],
            "page": context["page"],
            "per_page": context["per_page"],
        },
    }


def _page_elements(context: Row) -> list[Any]:
    is_ok = not context["error"] and 1 <= context["resp_status"] < 400
    return (is_ok and _try_parse_json(context["resp_text"], list)) or []


def _extract_comments(context: Row, elements: Iterable[Any]) -> Iterator[Row]:
    page = {
        "request_id": context["id"],
        "page": context["params"]["page"],
        "per_page": context["params"]["per_page"],
    }
    for index, element in enumerate(elements):
        match element:
            case {"id": int(comment_id)} if (
                not isinstance(comment_id, bool) and -(2**63) <= comment_id < 2**63
            ):
                yield {
                    **page,
                    "record_index": index,
                    "comment_id": comment_id,
                    "login": _get_login(element),
                }


def _get_login(comment: Row) -> str | None:
    match comment:
        case {"user": {"login": str(login)}}:
            return login.encode(errors="replace").decode()
    return None


# Extracts comments and their authors from each pending request's page.
COMMENT_LOADER = Loader(
    schema="request_id bigint, record_index int, page int, per_page int, comment_id bigint, login string",
    context=_parse_waiting_request,
    before=_fill_default_params,
    load=_page_elements,
    after=_extract_comments,
)


class LoaderStageError(Exception):
    """A loader error that records which stage failed."""

    def __init__(self, stage: str, message: str):
        super().__init__(message)
        self.stage = stage


def _validate_request(request: Row) -> Row:
    for column in ("params", "headers"):
        if _try_parse_json(request[column], dict) is None:
            raise LoaderStageError("request", f"{column} is no JSON object")
    return request


def _count_records(request: Row) -> Iterator[Row]:
    status = request["resp_status"]
    if request["error"] or status < 1:
        raise LoaderStageError("transport", request["error"] or "no status")
    records = _try_parse_json(request["resp_text"], list) if status < 400 else []
    if records is None:
        raise LoaderStageError("body", "the body is no JSON array")
    yield {
        "request_id": request["id"],
        "resp_status": status,
        "record_count": len(records),
    }


def _build_failure_row(request: Row, failure: Exception) -> Iterator[Row]:
    """Error hook that converts any exception into a single row with status 0."""
    yield {
        "request_id": request["id"],
        "failed_stage": (
            failure.stage if isinstance(failure, LoaderStageError) else "loader"
        ),
        "resp_status": 0,
        "error": (str(failure) or type(failure).__name__)[:MAX_ERROR_CHARS],
    }


# Counts the records on each request's page. Raises on invalid requests, transport errors and malformed bodies.
STRICT_LOADER = Loader(
    schema="request_id bigint, failed_stage string, resp_status int, record_count int, error string",
    before=_validate_request,
    load=_count_records,
)


def apply_loader(
    spark: SparkSession, source: str, *, loader: Loader = COMMENT_LOADER
) -> DataFrame:
    """Run a loader over every queued request and return its output rows."""
    return run_loader(_requests_with_replies(Tables.open(spark, source)), loader)


def capture_load_errors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    loader: Loader = STRICT_LOADER,
) -> DataFrame:
    """Run a loader once over every queued request, writing failed and successful rows to separate tables.

    The loader's schema must include an ``error`` column. Exceptions are recorded there unless the loader defines its
    own error hook. Rows with an error go to ``failed_requests`` and the rest to ``loaded_requests``. Returns both.
    """
    with Store(spark, source, output).step("run-loader") as step:
        safe_loader = replace(loader, on_error=loader.on_error or _build_failure_row)
        result_df = run_loader(_requests_with_replies(step.tables), safe_loader)
        return step.split(
            result_df,
            "error IS NOT NULL",
            accepted=LOADED_REQUESTS,
            rejected=FAILED_REQUESTS,
        )


def _requests_with_replies(tables: Tables) -> DataFrame:
    calls = tables.queue.select(
        "*", parse_paging("params"), F.expr("retry_count + 1 AS attempt")
    )
    return with_replies(calls, tables.replies) if tables.has(REPLIES) else calls


def build_replay_loader(replies: DataFrame) -> ContextLoader:
    """Build a loader that replays recorded replies while pages are full. Its cursor is the page's attempt number."""
    recording = Recording(replies)

    def enrich(calls: DataFrame) -> DataFrame:
        page_attempts = calls.withColumns(
            {"calls_so_far": F.col("attempt"), "attempt": F.col("cursor").cast("int")}
        )
        return recording.answer(page_attempts).withColumn(
            "attempt", F.col("calls_so_far")
        )

    return ContextLoader(
        first=_resume_context,
        load=_get_recorded_response,
        after=_follow_full_page,
        enrich=enrich,
    )


def _resume_context(request: Row) -> Context:
    return replace(Context.of(request), cursor=request["retry_count"] + 1)


def _get_recorded_response(context: Context) -> CallResult:
    if context.row["error"]:
        raise ConnectionError(context.row["error"])
    return CallResult(
        context.row["resp_status"],
        context.row["resp_text"],
        _try_parse_json(context.row["resp_headers"], dict),
    )


def _follow_full_page(context: Context, answer: CallResult) -> CallResult:
    records = _try_parse_json(answer.text, list) if 1 <= answer.status < 400 else []
    if records is None:
        raise ValueError(BAD_BODY)
    if len(records) < context.row["per_page"]:
        return answer
    return answer._replace(
        next=replace(
            context,
            params={**context.params, "page": context.row["page"] + 1},
            cursor=1,
        )
    )


def crawl_with_loader(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    settings: Settings = DEFAULTS,
    loader: ContextLoader | None = None,
    pacer: RateLimiter | None = None,
    name: str = "loader",
) -> DataFrame:
    """Crawl from each queued request with a custom loader until the loader returns no next context.

    Requests in any state are included if their params and headers are JSON objects and their token has a secret.
    Each call's log row is opened before the call starts and completed even if a hook raises. Calls are not retried,
    and the queue is not modified. Returns the calls.

    The default ``loader`` replays the recorded replies page by page. Pass a ``pacer`` if the loader calls a real
    API. A state directory holds one crawl per ``name``; rerunning it only executes the unfinished calls.
    """
    store = Store(spark, source, output)
    crawl = _LoaderCrawl(
        store,
        name,
        settings,
        loader or build_replay_loader(store.tables.replies),
        pacer,
    )
    if not crawl.has_begun:
        with store.step(f"{name}-plan") as step:
            valid_requests = step.tables.queue.filter(
                is_object("params") & is_object("headers")
            )
            requests = (
                with_usable_token(valid_requests, step.tables.tokens)
                .filter("has_secret")
                .drop("has_secret")
            )
            crawl.begin(step, number_requests_by_slot(requests))
    result_columns = ("resp_status", "resp_text", "error", "credential_sha256")
    return crawl.run(now).select(
        "request_id", "page", "token_id", "url", *result_columns
    )


class _LoaderCrawl(Crawl):
    def __init__(
        self,
        store: Store,
        name: str,
        settings: Settings,
        loader: ContextLoader,
        pacer: RateLimiter | None,
    ):
        super().__init__(store, name, settings)
        self._loader, self._pacer = loader, pacer

    def _starting_wave(self) -> Column:
        """Use hourly waves when rate limited. Otherwise calls finish quickly, so double the new requests each wave."""
        hour = super()._starting_wave()
        return hour if self._pacer else F.floor(F.log2(hour + 1))

    def _first_calls(self, requests: DataFrame) -> DataFrame:
        return checkpoint(context_loader.build_initial_calls(requests, self._loader))

    def _make_calls(self, step: Step, now: datetime) -> CountedDataFrame:
        calls = opened_calls(step.tables)
        token_holds = step.tables.get(TOKEN_HOLDS)
        tokens = get_tokens_for_batch(calls, step.tables.tokens)
        results = context_loader.load_calls(
            calls, tokens, token_holds, self._loader, self._pacer, now, self._settings
        )
        return finish_calls(step, results, context_loader.LOADER_COLUMNS)

    def _follow_ups(self, completed_calls: DataFrame) -> DataFrame:
        return context_loader.build_next_calls(completed_calls)

"""Tests for API calls. The live transport uses stub clients, so no test opens a connection."""

import email.message
import io
import json
import shutil
import time
import urllib.error
import urllib.request
from dataclasses import replace
from itertools import pairwise

import pytest

from pagetide import Settings
from pagetide.operators.context_loader import CallResult, Context, ContextLoader
from pagetide.operators.loader import Loader, run_loader
from pagetide.plans import loaders
from pagetide.schemas import LOG, REPLIES
from pagetide.session import register_module_by_value
from pagetide.sources import http_calls
from pagetide.sources.http_calls import Response
from pagetide.sources.live import LiveTransport
from pagetide.sources.pacing import RateLimiter, jumping_clock
from pagetide.sources.paged_api import PagedApi
from tests.rows import (
    NOW,
    at,
    call,
    make_df,
    issue_url,
    listing,
    params,
    parent,
    make_reply,
    request,
    stored,
    read_parquet_as_text,
    token,
    values,
)

register_module_by_value(__name__)


def make_offline_transport(client, **options):
    return LiveTransport(client=client, clock=jumping_clock, tasks=2, **options)


def test_scan_runs_calls_deferred_by_exhausted_quota(spark):
    exhausted_headers = {
        "X-RateLimit-Remaining": "0",
        "X-RateLimit-Reset": str(int(NOW.timestamp()) + 600),
    }
    api = PagedApi(
        make_offline_transport(lambda *_: Response(200, exhausted_headers, "[]")),
        anonymous_lanes=1,
    )
    parents_df = make_df(
        spark, "base_object_url string", [(issue_url(1),), (issue_url(2),)]
    )
    assert values(api.read(parents_df), "verdict") == ["last", "last"]


def test_live_scan_makes_extra_call_when_last_page_is_full(spark):
    def client(url, headers):
        size = int(url.split("/")[-2])
        page = int(url.split("?page=")[1][0])
        return Response(200, {}, json.dumps(list(range(size))[3 * page - 3 : 3 * page]))

    parents_df = make_df(
        spark, "base_object_url string", [(issue_url(size),) for size in (0, 3, 4)]
    )
    pages_df = PagedApi(make_offline_transport(client), Settings(per_page=3)).read(
        parents_df
    )
    assert pages_df.schema.toNullable() == PagedApi.schema
    assert values(pages_df, "parent_url", "page", "resp_text", "verdict") == [
        (issue_url(0), 1, "[]", "last"),
        (issue_url(3), 1, "[0, 1, 2]", "more"),
        (issue_url(3), 2, "[]", "last"),
        (issue_url(4), 1, "[0, 1, 2]", "more"),
        (issue_url(4), 2, "[3]", "last"),
    ]


def test_http_get_returns_http_errors_as_responses(monkeypatch):
    def raise_http_error(opener, http_request, timeout):
        assert (http_request.full_url, http_request.get_header("Accept")) == (
            "https://api.example/%C3%BC%20x?q=a+b%26",
            "*/*",
        )
        headers = email.message.Message()
        headers["Retry-After"] = "7"
        raise urllib.error.HTTPError(
            http_request.full_url, 429, "", headers, io.BytesIO("später".encode())
        )

    monkeypatch.setattr(urllib.request.OpenerDirector, "open", raise_http_error)
    assert http_calls.http_get(
        "https://api.example/ü x?q=a+b%26", {"Accept": "*/*"}
    ) == (
        429,
        {"Retry-After": "7"},
        "später",
    )
    with pytest.raises(ValueError, match="not a web address"):
        http_calls.http_get("file:///somewhere", {})


@pytest.mark.parametrize(
    ("target", "keeps"),
    [
        ("https://api.example/b", True),
        ("https://other.example/b", False),
        ("http://api.example/b", False),
    ],
)
def test_redirect_forwards_credential_only_to_same_origin(target, keeps):
    # Dummy credential for testing.
    http_request = urllib.request.Request(
        "https://api.example/a", headers={"Authorization": "token made-up"}
    )
    redirected = http_calls.SameOriginRedirectHandler().redirect_request(
        http_request, None, 301, "", {}, target
    )
    assert redirected.has_header("Authorization") == keeps


def test_loader_runs_hooks_in_order_and_isolates_failures_per_request(spark):
    def load(trace):
        if trace.startswith("2"):
            raise KeyError("made to fail")
        return [f"{trace} load"] * 2

    def on_error(row, error):
        return [
            {
                "trace": f"{row['id']} {type(error).__name__}",
                "size": 1 // (row["id"] - 4),
            }
        ]

    loader = Loader(
        schema="trace string, size int",
        context=lambda row: f"{row['id']} context" if row["id"] else None,
        before=lambda trace: f"{trace} before",
        load=load,
        after=lambda trace, rows: [
            {"trace": f"{row} after", "size": 1 if trace < "3" else "no number"}
            for row in rows
        ],
        on_error=on_error,
    )
    traces = values(run_loader(spark.range(5, numPartitions=1), loader), "trace")
    assert traces == [
        "1 context before load after",
        "1 context before load after",
        "2 KeyError",
        "3 ArrowInvalid",
    ]


def test_failed_loads_are_written_to_separate_table(spark, source, output):
    replies = [
        make_reply(1),
        make_reply(2, body="{}"),
        make_reply(3, error="e" * 5_000),
    ]
    loaders.capture_load_errors(
        spark,
        source(object_queue=[request(n) for n in (1, 2, 3)], api_replies=replies),
        output,
    )
    assert values(
        stored(spark, output, loaders.LOADED_REQUESTS), "request_id", "error"
    ) == [(1, None)]
    failed_df = stored(spark, output, loaders.FAILED_REQUESTS)
    assert values(failed_df, "failed_stage", "length(error) BETWEEN 1 AND 4096") == [
        ("body", True),
        ("transport", True),
    ]


@pytest.mark.parametrize("pacer", [None, RateLimiter(clock=jumping_clock, tasks=2)])
def test_custom_loader_paginates_by_cursor_with_auth_and_logging(
    spark, source, output, tmp_path, stopping_at, pacer
):
    def make_initial_context(row):
        return (
            None
            if row["id"] == 4
            else replace(Context.of(row), cursor={"left": 2 // (row["id"] != 5)})
        )

    def load(context):
        assert context.headers == {
            "Authorization": "token made-up-secret-001",
            "Accept": "*/*",
        }
        if context.url == listing(2):
            raise TimeoutError
        remaining = context.cursor["left"]
        return CallResult(
            200,
            f"{remaining} left",
            next=(
                replace(context, cursor={"left": remaining - 1}) if remaining else None
            ),
        )

    def after(context, call_result):
        if context.url == listing(3):
            raise ValueError("unwelcome")
        return call_result

    def before(context):
        return replace(context, headers={**context.headers, "Accept": "*/*"})

    full_source_dir = source(
        api_tokens=[token(1)],
        object_queue=[request(request_id) for request_id in range(1, 6)],
    )
    source_dir = shutil.copytree(
        full_source_dir,
        str(tmp_path / "without_replies"),
        ignore=shutil.ignore_patterns(f"{REPLIES}*"),
    )
    options = {
        "loader": ContextLoader(load, make_initial_context, before, after),
        "pacer": pacer,
    }
    with stopping_at(5):
        loaders.crawl_with_loader(spark, source_dir, output, **options)
    assert values(
        stored(spark, output, LOG).filter("end_timestamp IS NULL"), "url"
    ) == [listing(1)]
    calls_df = loaders.crawl_with_loader(spark, source_dir, output, **options)
    assert values(
        calls_df, "request_id", "resp_status", "resp_text", "left(error, 16)"
    ) == [
        (1, 200, "0 left", None),
        (1, 200, "1 left", None),
        (1, 200, "2 left", None),
        (2, 0, None, "TimeoutError"),
        (3, 200, "2 left", "unwelcome"),
        (5, 0, None, "integer division"),
    ]
    assert (
        len(set(values(stored(spark, output, LOG), "guid")))
        == stored(spark, output, LOG).count()
        == 6
    )
    assert "made-up-secret" not in read_parquet_as_text(output)

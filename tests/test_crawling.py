"""Tests for multi-request jobs (crawls and the service), including resuming after interruptions."""

import random
from dataclasses import replace
from datetime import timedelta
from itertools import groupby, pairwise
from pathlib import Path

import pytest

from pagetide import Settings
from pagetide.functions.times import to_micros
from pagetide.plans import crawling
from pagetide.schemas import HISTORY, LOG, PARENTS, QUEUE, REPLIES
from pagetide.session import register_module_by_value
from pagetide.sources.http_calls import Response
from pagetide.sources.live import LiveTransport
from pagetide.sources.pacing import jumping_clock
from tests.rows import (
    at,
    to_multiset,
    make_comment,
    issue_url,
    make_page_body,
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

QUOTA_RESET_TIME = at(3_000_000)
SMALL_SETTINGS = Settings(per_page=2, max_failures=2)


@pytest.fixture
def folder(source):
    """Issue 1 has two pages and one transient error, issue 2 fails after a full page, and issue 3 has no comments."""
    replies = [
        make_reply(1, 1, make_page_body(1, make_comment(2, "old")), per_page=2),
        make_reply(1, 2, status=502, per_page=2),
        make_reply(
            1, 2, make_page_body(make_comment(2, "moved")), call_no=2, per_page=2
        ),
        make_reply(2, 1, make_page_body(3, 4), per_page=2),
        make_reply(3, per_page=2),
    ]
    return source(
        api_tokens=[token(1), token(2), token(3, is_enable=False)],
        issue_loading=[parent(1), parent(1), parent(2), parent(3), parent(4, "DONE")],
        object_queue=[
            request(1, params=params(1, 2)),
            request(2, params=params(1, 2)),
            request(9, execute_at=at(-200_000)),
        ],
        api_replies=replies,
    )


def attempts(spark, output):
    return values(
        stored(spark, output, HISTORY),
        "base_object_url",
        "get_json_object(params, '$.page')",
        "retry_count",
        "state",
    )


def count_table_writes(output, table_name):
    return len(list(Path(output).glob(f"{table_name}/*")))


def test_ingest_rate_limits_logs_and_records_every_call(spark, folder, output):
    comments_df = crawling.ingest_comments(
        spark, folder, output, settings=SMALL_SETTINGS
    )
    assert values(comments_df, "comment_id", "page", "body") == [
        (1, 1, "text"),
        (2, 2, "moved"),
        (3, 1, "text"),
        (4, 1, "text"),
    ]
    assert attempts(spark, output) == [
        (issue_url(1), "1", 1, "processed"),
        (issue_url(1), "2", 1, "unprocessed"),
        (issue_url(1), "2", 2, "processed"),
        (issue_url(2), "1", 1, "processed"),
        (issue_url(2), "2", 1, "unprocessed"),
        (issue_url(2), "2", 2, "unprocessed"),
        (issue_url(3), "1", 1, "processed"),
    ]
    calls = values(stored(spark, output, LOG), "token_id", "begin_timestamp")
    assert len(calls) == 7 and {token_id for token_id, _ in calls} == {1, 2}
    for _, token_calls in groupby(calls, key=lambda pair: pair[0]):
        assert all(
            later - earlier >= timedelta(milliseconds=720)
            for (_, earlier), (_, later) in pairwise(token_calls)
        )
    assert set(values(stored(spark, output, PARENTS), "comment_state")) == {"DONE"}
    assert "made-up-secret" not in read_parquet_as_text(output)
    assert count_table_writes(output, PARENTS) == 1

    assert to_multiset(
        crawling.ingest_comments(spark, folder, output, settings=SMALL_SETTINGS)
    ) == to_multiset(comments_df)
    assert stored(spark, output, LOG).count() == 7


def test_ingest_loads_nothing_without_enabled_token(spark, source, output):
    source_dir = source(
        issue_loading=[parent(1)], api_replies=[make_reply(1, body=make_page_body(1))]
    )
    assert crawling.ingest_comments(spark, source_dir, output).isEmpty()
    assert values(stored(spark, output, PARENTS), "comment_state") == ["TO_DO"]


def test_ingest_uses_configured_url_suffix_and_object_type(spark, source, output):
    replies = [make_reply(1, body=make_page_body(7), url=f"{issue_url(1)}/events")]
    source_dir = source(
        api_tokens=[token(1)], issue_loading=[parent(1)], api_replies=replies
    )
    event_settings = Settings(url_suffix="/events", object_type="events")
    events_df = crawling.ingest_comments(
        spark, source_dir, output, settings=event_settings
    )
    assert values(events_df, "parent_url", "comment_id") == [(issue_url(1), 7)]
    assert values(stored(spark, output, HISTORY), "object_type") == ["events"]


@pytest.mark.parametrize("job", [crawling.ingest_comments, crawling.drain_queue])
def test_resumed_small_batch_crawl_matches_uninterrupted_run(
    spark, folder, output, tmp_path, stopping_at, job
):
    expected = to_multiset(
        job(spark, folder, str(tmp_path / "at_once"), settings=SMALL_SETTINGS)
    )
    small_batch_settings = replace(SMALL_SETTINGS, hourly_quota=1)
    for commit_no in (2, 2, 3, 4):
        with stopping_at(commit_no):
            job(spark, folder, output, settings=small_batch_settings)
    assert (
        to_multiset(
            job(spark, folder, output, now=at(60_000), settings=small_batch_settings)
        )
        == expected
    )
    assert attempts(spark, output) == attempts(spark, str(tmp_path / "at_once"))
    log_columns = ("guid", "req_params", "resp_status", "resp_text", "error")
    assert values(stored(spark, output, LOG), *log_columns) == values(
        stored(spark, str(tmp_path / "at_once"), LOG), *log_columns
    )
    assert stored(spark, output, QUEUE).isEmpty() == (job is crawling.drain_queue)


SERVED_ISSUE_CASES = [
    (issue_url(1), 3, 2, 3, 0, False, False),
    (issue_url(2), 3, 1, 2, 0, True, False),
    (issue_url(3), 1, 1, 0, 0, False, False),
    (issue_url(4), 0, 0, 0, 0, False, False),
    (issue_url(9), 0, 0, 0, 0, False, False),
]


def delayed_clock(not_before):
    """Delay every iteration after the first by four minutes."""
    return not_before + 240_000_000 * (not_before > to_micros(at(0)))


def exhausting_client(url, headers):
    """Return a stub response that reports an exhausted token quota for issue 1."""
    rate_limit_headers = {
        "X-RateLimit-Remaining": "0",
        "X-RateLimit-Reset": str(int(QUOTA_RESET_TIME.timestamp())),
    }
    return Response(
        200,
        rate_limit_headers if "/issues/1/" in url else {},
        "[1, 2]" if "/3/comments?page=1" in url else "[]",
    )


@pytest.fixture
def nearly_exhausted(source):
    queue = [
        request(1),
        request(2, execute_at=at(1), retry_count=7),
        request(3, token_id=2, params=params(1, 2)),
    ]
    source_dir = source(api_tokens=[token(1), token(2)], object_queue=queue)
    return {
        "source": source_dir,
        "transport": LiveTransport(exhausting_client, clock=jumping_clock, tasks=1),
    }


@pytest.mark.parametrize("job", [crawling.drain_queue])
def test_exhausted_token_waits_for_reset_without_blocking_others(
    spark, nearly_exhausted, output, job
):
    job(spark, output=output, **nearly_exhausted)
    calls = values(stored(spark, output, LOG), "token_id", "begin_timestamp")
    assert [
        (token_id, start_time >= QUOTA_RESET_TIME) for token_id, start_time in calls
    ] == [(1, False), (1, True), (2, False), (2, False)]
    assert (issue_url(2), "1", 8, "processed") in attempts(spark, output)

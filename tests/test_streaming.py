"""Tests that streaming output matches the specification regardless of batching, input order and interruptions."""

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pagetide import Settings, specifications
from pagetide.catalog import all_jobs
from pagetide.plans import log_upkeep, queueing, upkeep
from pagetide.schemas import HISTORY, LOG, PARENTS, QUEUE
from pagetide.sources.files import Folder
from pagetide.streaming import exchanges, monitors, requests, results, runner
from tests.awkward_tables import generate_edge_case_tables
from tests.comparison import assert_matches_specification
from tests.rows import (
    NOW,
    at,
    to_multiset,
    call,
    make_page_body,
    params,
    parent,
    request,
    result,
    settled,
    stored,
    token,
    values,
)

STREAMED_TABLES = {
    "stream_plan_requests": ["issue_loading"],
    "stream_apply_responses": ["fetch_results"],
    "stream_expire_requests": ["object_queue", "fetch_results"],
    "stream_complete_log": ["request_log", "fetch_results"],
    "stream_new_comments": ["request_log"],
    "stream_retry_state": ["request_log"],
    "stream_due_windows": ["object_queue"],
    "stream_failure_alerts": ["request_log"],
    "stream_token_quota": ["request_log"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_late_rows_and_replayed_batch_do_not_affect_results(
    spark, source, output, monkeypatch, name
):
    job = all_jobs()[name]
    tables = generate_edge_case_tables(seed=2)
    shuffled_tables = {
        table: random.Random(0).sample(rows := tables.pop(table), len(rows))
        for table in STREAMED_TABLES[name]
    }
    source_dir = source(
        **tables, **{table: rows[0::3] for table, rows in shuffled_tables.items()}
    )

    original_publish_text = Folder.publish_text

    def fail_after_first_batch(folder, step_file, text):
        original_publish_text(folder, step_file, text)
        if any(not table.endswith("_files") for table in json.loads(text)["parts"]):
            raise InterruptedError("stopped before Spark has noted the batch")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="before Spark has noted"
    ):
        patch.setattr(Folder, "publish_text", fail_after_first_batch)
        job(spark, source_dir, output)

    for offset in (1, 2):
        source(**{table: rows[offset::3] for table, rows in shuffled_tables.items()})
    assert_matches_specification(
        job(spark, source_dir, output, files_per_batch=1).toArrow(),
        source_dir,
        specifications.load_specifications()[name],
    )


def test_defers_parents_over_budget_and_keeps_slots_contiguous(
    spark, source, output, stopping_at
):
    queue = [request(99, token_id=2, execute_at=at(10_000))]
    source_dir = source(
        api_tokens=[token(1), token(2)],
        issue_loading=[parent(n) for n in range(7)],
        object_queue=queue,
    )
    settings = Settings(block_size=2)
    with stopping_at(2):
        requests.stream_plan_requests(spark, source_dir, output, settings=settings)
    assert (
        stored(spark, output, QUEUE).count(),
        stored(spark, output, requests.WAITING_PARENTS).count(),
    ) == (5, 3)

    source(issue_loading=[parent(n) for n in (0, 6, 7, 8, 9, 99)])
    slots_by_token = defaultdict(list)
    for token_id, slot in values(
        requests.stream_plan_requests(spark, source_dir, output, settings=settings),
        "token_id",
        "execute_at",
    ):
        slots_by_token[token_id].append(slot)
    assert (
        slots_by_token[1][0],
        slots_by_token[2][0],
        len(slots_by_token[1] + slots_by_token[2]),
    ) == (at(3_720), at(10_720), 10)
    assert {
        later - earlier
        for slots in slots_by_token.values()
        for earlier, later in pairwise(slots)
    } == {timedelta(milliseconds=720)}
    assert len(set(values(stored(spark, output, QUEUE), "id"))) == 11


def test_late_arriving_result_with_earlier_timestamp_takes_precedence(
    spark, source, output
):
    queue = [request(1), request(2, execute_at=at(1_000))]
    source_dir = source(
        object_queue=queue,
        issue_loading=[parent(1)],
        fetch_results=[result(1, end_timestamp=NOW)],
    )
    results.stream_apply_responses(spark, source_dir, output)
    assert values(stored(spark, output, PARENTS), "comment_state") == ["DONE"]

    source(fetch_results=[result(1, 429, log_id=7, end_timestamp=at(-1))])
    transitions_df = results.stream_apply_responses(spark, source_dir, output)
    assert values(transitions_df, "fate", "execute_at") == [
        ("kept", at(8_000)),
        ("retry", at(8_720)),
    ]
    assert values(stored(spark, output, QUEUE), "id", "execute_at") == [
        (1, at(8_720)),
        (2, at(8_000)),
    ]
    assert values(stored(spark, output, PARENTS), "comment_state") == ["TO_DO"]
    assert values(stored(spark, output, HISTORY), "outcome") == ["throttled"]


def test_results_stream_preserves_writes_from_other_jobs_between_runs(
    spark, source, output
):
    queue = [request(1), request(2), request(3, execute_at=at(-500_000))]
    source_dir = source(object_queue=queue, fetch_results=[result(1, 500)])
    results.stream_apply_responses(spark, source_dir, output)
    queueing.expire_requests(spark, source_dir, output)
    source(fetch_results=[result(1, 500), result(2)])
    results.stream_apply_responses(spark, source_dir, output)
    assert values(stored(spark, output, QUEUE), "id", "retry_count") == [(1, 1)]
    assert stored(spark, output, HISTORY).count() == 2


def test_applies_one_result_per_request_despite_interleaved_commits(
    spark, source, output
):
    tables = {
        "object_queue": [request(1, params=params(1, 1))],
        "issue_loading": [parent(1)],
    }
    source_dir = source(
        **tables, object_history=[settled(5)], fetch_results=[result(1, 429)]
    )

    def apply_results(*late_results):
        upkeep.disable_revoked_tokens(spark, source_dir, output)
        transitions_df = results.stream_apply_responses(
            spark, source(fetch_results=late_results), output
        )
        assert stored(spark, output, QUEUE).count() == 1
        outcomes = values(stored(spark, output, HISTORY), "outcome")
        return (
            *values(transitions_df, "fate", "page", "retry_count", "execute_at"),
            outcomes,
        )

    later_result = result(1, 500, log_id=2, end_timestamp=NOW)
    assert (
        apply_results()
        == apply_results(later_result)
        == (("retry", 1, 1, at(7_720)), [None, "throttled"])
    )
    earlier_result = result(
        1, body=make_page_body(1), log_id=3, end_timestamp=at(-5_000)
    )
    assert apply_results(earlier_result) == (("next_page", 2, 0, at(720)), [None, "ok"])
    earliest_result = result(1, 500, log_id=4, end_timestamp=at(-9_000))
    assert apply_results(earliest_result) == (
        ("retry", 1, 1, at(720)),
        [None, "http_error"],
    )


@pytest.mark.parametrize(
    "name",
    [name for name, tables in STREAMED_TABLES.items() if {QUEUE, LOG} & {*tables}],
)
def test_rewritten_source_produces_no_duplicates(spark, source, output, tmp_path, name):
    log_rows = [
        call(
            n,
            body=make_page_body(n),
            request_id=1,
            resp_headers='{"X-RateLimit-Remaining": 5}',
        )
        for n in range(2, 6)
    ]
    tables = {
        "request_log": [*log_rows, call(1, end_timestamp=None)],
        "fetch_results": [result(1)],
    }
    source_dir = source(
        object_queue=[request(request_id) for request_id in range(5)], **tables
    )
    job = all_jobs()[name]
    run_outputs = []
    for _ in range(2):
        queueing.expire_requests(spark, source_dir, output)
        log_upkeep.amend_request_log(spark, source_dir, output)
        run_outputs.append(to_multiset(job(spark, output, str(tmp_path / "stream"))))
    assert run_outputs[0] == run_outputs[1] and run_outputs[0]


@pytest.mark.parametrize(
    "name", [name for name in STREAMED_TABLES if name != "stream_plan_requests"]
)
def test_rows_written_per_batch_stay_constant(spark, source, output, name):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    num_batches = (
        6
        if name
        in ("stream_apply_responses", "stream_complete_log", "stream_retry_state")
        else 20
    )
    for first_id in range(0, 4 * num_batches, 4):
        ids, quota_headers = (
            range(first_id, first_id + 4),
            '{"X-RateLimit-Remaining": 5}',
        )
        completed_calls = [
            call(
                n,
                body=make_page_body(n),
                began=at(n * 10**6),
                token_id=n,
                resp_headers=quota_headers,
            )
            for n in ids[2:]
        ]
        source_dir = source(
            object_queue=[request(n, execute_at=at(n * 1_000)) for n in ids],
            request_log=[
                *completed_calls,
                *(call(n, end_timestamp=None) for n in ids[:2]),
            ],
            fetch_results=[result(n, 500) for n in ids[1:3]],
        )
    all_jobs()[name](session, source_dir, output, files_per_batch=1)
    row_counts_by_step = Counter()
    for path in Path(output).rglob("part-*.parquet"):
        row_counts_by_step[
            path.relative_to(output).parts[1].partition("-")[0]
        ] += pq.read_metadata(path).num_rows
    assert Counter(row_counts_by_step.values()).most_common(1)[0][1] >= num_batches


def test_stream_deletes_old_snapshots_and_can_resume(
    spark, source, output, monkeypatch
):
    monkeypatch.setattr(runner, "_KEPT_BATCHES", 1)
    source_dir = source(
        object_queue=[request(request_id) for request_id in range(1, 5)],
        fetch_results=[result(1)],
    )
    source(fetch_results=[result(2)])
    results.stream_apply_responses(spark, source_dir, output, files_per_batch=1)
    assert len(list(Path(output, QUEUE).iterdir())) == 1

    source(fetch_results=[result(3)])
    results.stream_apply_responses(spark, source_dir, output)
    assert values(stored(spark, output, QUEUE), "id") == [4]
    assert stored(spark, output, HISTORY).count() == 3


def test_requests_expire_only_after_their_deadline(spark, source, output):
    source_dir = source(object_queue=[request(1), request(2, execute_at=at(1))])
    assert values(
        requests.stream_expire_requests(spark, source_dir, output, now=at(120_001)),
        "id",
    ) == [1]
    source(fetch_results=[result(1, end_timestamp=at(500_000))])
    assert values(requests.stream_expire_requests(spark, source_dir, output), "id") == [
        1,
        2,
    ]
    source(fetch_results=[result(2)])
    assert values(requests.stream_expire_requests(spark, source_dir, output), "id") == [
        1
    ]
    assert values(stored(spark, output, requests.EXPIRED_REQUESTS), "id") == [1, 2]


def test_buffers_only_unmatched_records_and_ignores_duplicates(spark, source, output):
    source_dir = source(
        request_log=[call(1, end_timestamp=None), call(2, end_timestamp=None)],
        fetch_results=[result(1)],
    )
    exchanges.stream_complete_log(spark, source_dir, output)
    source(fetch_results=[result(1)])
    assert values(exchanges.stream_complete_log(spark, source_dir, output), "id") == [1]
    assert values(stored(spark, output, exchanges.UNPAIRED_HALVES), "id") == [2]


def test_lateness_threshold_closes_old_windows(spark, source, output):
    source_dir = source(request_log=[call(1, began=NOW)])
    monitors.stream_failure_alerts(spark, source_dir, output, lateness="1 hour")
    source(request_log=[call(2, began=at(-86_400_000)), call(3, began=NOW)])
    assert values(
        monitors.stream_failure_alerts(spark, source_dir, output, lateness="1 hour"),
        "attempts",
    ) == [2, 2]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path, output):
    (tmp_path / "request_log.parquet").mkdir()
    assert monitors.stream_token_quota(spark, str(tmp_path), output).isEmpty()

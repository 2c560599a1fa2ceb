"""Tests for repair, validation and log rewrite jobs, checked against the stored tables."""

import json
import re

import pytest

from pagetide.functions.records import RecordField
from pagetide.operators.comments import versions
from pagetide.plans import attempts, comments, log_upkeep, reports, upkeep
from pagetide.schemas import LOG, PARENTS, QUEUE
from pagetide.sources.tables import Tables
from tests.rows import (
    NOW,
    at,
    to_multiset,
    call,
    make_comment,
    issue_url,
    listing,
    make_page_body,
    params,
    parent,
    request,
    result,
    settled,
    stored,
    read_parquet_as_text,
    token,
    values,
)

DAY_MS = 86_400_000

# Fake credentials, used only in tests.
AUTH_HEADERS_JSON = json.dumps({"Authorization": f"token {token(1)['value']}"})


def test_repace_cascades_slot_collisions_and_is_idempotent(spark, source, output):
    slots = [NOW, NOW, at(800), at(9_000), None]
    queue = [
        *(request(n, execute_at=slot) for n, slot in enumerate(slots)),
        request(9, state="to_process"),
    ]
    upkeep.repace_queue(spark, source(object_queue=queue), output)
    assert values(stored(spark, output, QUEUE), "execute_at") == [
        NOW,
        NOW,
        at(720),
        at(1_440),
        at(9_000),
        at(9_720),
    ]
    assert not any(values(upkeep.repace_queue(spark, output), "moved"))


def test_reassigning_stranded_requests_preserves_progress(spark, source, output):
    queue = [
        request(1, token_id=7, retry_count=3, params=params(4)),
        request(2, execute_at=at(1_000)),
    ]
    upkeep.reassign_stranded_requests(
        spark, source(api_tokens=[token(1)], object_queue=queue), output
    )
    reassigned_df = stored(spark, output, QUEUE).filter("id = 1")
    assert values(reassigned_df, "token_id", "execute_at", "retry_count", "params") == [
        (1, at(1_720), 3, params(4))
    ]


def test_stranded_requests_are_unchanged_without_an_enabled_token(
    spark, source, output
):
    reassignments_df = upkeep.reassign_stranded_requests(
        spark, source(object_queue=[request(1)]), output
    )
    assert values(reassignments_df, "new_token_id", "execute_at") == [(None, None)]
    assert values(stored(spark, output, QUEUE), "token_id", "execute_at") == [(1, NOW)]


def test_releasing_stale_claim_requeues_request_and_preserves_progress(
    spark, source, output
):
    claim_fields = {
        "state": "to_process",
        "uuid": "batch",
        "retry_count": 2,
        "params": params(7),
    }
    queue = [
        request(1, **claim_fields),
        request(2, **claim_fields),
        request(3, **claim_fields, updated_at=at(-1_000)),
    ]
    upkeep.release_stale_claims(
        spark, source(object_queue=queue, fetch_results=[result(2)]), output
    )
    pending_df = stored(spark, output, QUEUE).filter("state = 'unprocessed'")
    assert values(pending_df, "id", "uuid", "execute_at", "retry_count", "params") == [
        (1, None, at(720), 2, params(7))
    ]


def test_deduplication_keeps_sendable_request_and_includes_headers_in_key(
    spark, source, output
):
    queue = [
        request(1, token_id=9),
        request(2, url=listing(1), execute_at=at(-500_000)),
        request(
            3,
            url=listing(1),
            execute_at=at(500),
            headers=AUTH_HEADERS_JSON.replace("{", '{"Accept": "text/html", '),
        ),
        request(4, url=listing(1), execute_at=at(9_000)),
        request(
            5, url=listing(1), execute_at=at(9_000), headers='{"accept": "text/html"}'
        ),
    ]
    dropped_df = upkeep.drop_duplicate_requests(
        spark, source(api_tokens=[token(1)], object_queue=queue), output
    )
    assert values(dropped_df, "id", "kept_id") == [(1, 4), (2, 4), (5, 3)]


def test_deduplication_prefers_claimed_request(spark, source, output):
    duplicate_fields = {"url": listing(1), "params": '{"page": "1", "per_page": 100}'}
    queue = [
        request(1),
        request(2, **duplicate_fields, state="to_process"),
        request(3, url=listing(1), params=params(2)),
    ]
    upkeep.drop_duplicate_requests(spark, source(object_queue=queue), output)
    assert values(stored(spark, output, QUEUE), "id") == [2, 3]


def test_lost_page_is_enqueued_once_at_end_of_queue(spark, source, output):
    log = [
        call(
            1,
            body=make_page_body(1, 2),
            req_params=params(2, 2, sort="asc"),
            req_headers=AUTH_HEADERS_JSON,
        )
    ]
    upkeep.recover_lost_pages(
        spark,
        source(request_log=log, object_queue=[request(5, execute_at=at(1_000))]),
        output,
    )
    [(url, slot, params_json, headers)] = values(
        stored(spark, output, QUEUE).filter("id > 5"),
        "url",
        "execute_at",
        "params",
        "headers",
    )
    assert (url, slot, json.loads(params_json), headers) == (
        listing(1),
        at(1_720),
        {"page": 3, "per_page": 2, "sort": "asc"},
        "{}",
    )
    assert upkeep.recover_lost_pages(spark, output).isEmpty()


def test_dead_letter_is_replayed_once_with_retry_count_reset(spark, source, output):
    history = [settled(1, state="unprocessed", retry_count=10, params=params(3))] * 2
    upkeep.replay_dead_letters(spark, source(object_history=history), output)
    replayed = values(
        stored(spark, output, QUEUE),
        "url",
        "state",
        "retry_count",
        "get_json_object(params, '$.page')",
    )
    assert replayed == [(listing(1), "unprocessed", 0, "3")]
    assert upkeep.replay_dead_letters(spark, output).isEmpty()


def test_only_incomplete_parents_are_reopened(spark, source, output):
    log = [call(1, url=listing(1)), call(2, url=listing(2), req_params=params(2))]
    parents = [parent(1, "DONE"), parent(2, "DONE"), parent(3, "DONE"), parent(4, None)]
    upkeep.reopen_incomplete_parents(
        spark, source(request_log=log, issue_loading=parents), output
    )
    states = [
        state
        for _, state in values(stored(spark, output, PARENTS), "url", "comment_state")
    ]
    assert states == ["DONE", "TO_DO", "DONE", None]


def test_merge_rejects_invalid_arrivals_and_is_idempotent(spark, source, output):
    arrivals = [
        {**row, "sent_at": NOW}
        for row in (parent(1), parent(2), parent(3, "done"), {"url": ""})
    ]
    upkeep.merge_issue_arrivals(
        spark,
        source(issue_loading=[parent(1, "DONE")], issue_arrivals=arrivals),
        output,
    )
    assert values(stored(spark, output, PARENTS), "url", "comment_state") == [
        (issue_url(1), "TO_DO"),
        (issue_url(2), "TO_DO"),
    ]
    assert values(stored(spark, output, upkeep.REJECTED_ARRIVALS), "reason") == [
        "bad_state",
        "no_url",
    ]
    assert set(values(upkeep.merge_issue_arrivals(spark, output), "action")) == {
        "unchanged"
    }


@pytest.mark.parametrize(
    "job",
    [
        log_upkeep.complete_request_log,
        log_upkeep.amend_request_log,
        log_upkeep.redact_request_log,
    ],
)
def test_log_rewrite_preserves_rows_removes_credentials_and_is_idempotent(
    spark, source, output, job
):
    source_dir = source(
        api_tokens=[token(1)],
        request_log=[
            call(1, req_headers=AUTH_HEADERS_JSON, end_timestamp=None),
            call(2, req_headers=AUTH_HEADERS_JSON),
        ],
        fetch_results=[result(1, 500)],
        log_amendments=[
            {
                "seq": 1,
                "log_id": 1,
                "req_params": "{}",
                "req_headers": AUTH_HEADERS_JSON,
            }
        ],
    )
    job(spark, source_dir, output)
    first_run_rows = to_multiset(stored(spark, output, LOG))
    job(spark, source_dir, output)
    assert (
        to_multiset(stored(spark, output, LOG)) == first_run_rows
        and first_run_rows.total() == 2
    )
    assert token(1)["value"] not in read_parquet_as_text(output)


def test_scrubbed_log_passes_leak_audit(spark, data_dir, output):
    source_dir = str(data_dir / "sf0.001")
    assert not reports.audit_credential_leaks(spark, source_dir).isEmpty()
    log_upkeep.scrub_leaked_secrets(spark, source_dir, output)
    assert reports.audit_credential_leaks(spark, output).isEmpty()
    assert stored(spark, output, LOG).count() == stored(spark, source_dir, LOG).count()


def test_scrub_masks_secrets_in_urls_and_derived_comments(spark, source, output):
    secret = token(1)["value"]
    log = [
        call(1, url=f"{listing(1)}?access_token={secret}"),
        call(2, body=make_page_body(make_comment(1, f"see {secret}"))),
    ]
    source_dir = source(api_tokens=[token(1)], request_log=log)
    comments.upsert_comments(spark, source_dir, output)
    log_upkeep.scrub_leaked_secrets(spark, source_dir, output)
    assert values(stored(spark, output, LOG), "url") == [
        listing(1),
        f"{listing(1)}?access_token=***",
    ]
    assert values(comments.upsert_comments(spark, source_dir, output), "body") == [
        "see ***"
    ]


def test_abandoned_calls_count_as_exceptions(spark, source, output):
    log = [
        call(1, end_timestamp=None),
        call(2, end_timestamp=None),
        call(3, began=NOW, end_timestamp=None),
        call(4),
    ]
    log_upkeep.close_abandoned_calls(
        spark, source(request_log=log, fetch_results=[result(2)]), output
    )
    outcomes = values(attempts.classify_responses(spark, output), "id", "outcome")
    assert outcomes == [(1, "exception"), (2, "open"), (3, "open"), (4, "ok")]


def test_results_for_unknown_calls_are_reported(spark, source, output):
    log_upkeep.complete_request_log(
        spark,
        source(request_log=[call(1)], fetch_results=[result(1), result(8), result(8)]),
        output,
    )
    assert values(stored(spark, output, log_upkeep.UNKNOWN_CALLS), "log_id") == [8]


def test_archive_round_trips_log_after_repeated_compaction(spark, data_dir, output):
    source_dir = str(data_dir / "sf0.001")
    for _ in range(2):
        log_upkeep.compact_request_log(spark, source_dir, output)
    assert to_multiset(
        log_upkeep.read_archive(spark, output).drop("req_headers")
    ) == to_multiset(stored(spark, source_dir, LOG).drop("req_headers"))
    bodies = values(stored(spark, output, log_upkeep.ARCHIVED_BODIES), "resp_text")
    assert len(bodies) == len(set(bodies))


@pytest.mark.parametrize("defaults", [{}, {"state": "all", "sort": "id", "page": 9}])
def test_next_params_prefer_request_params_over_defaults(spark, source, defaults):
    log = [call(1, req_params=params(2, 5, sort="asc")), call(2, 500, req_params=None)]
    cursors = values(
        attempts.advance_pages(spark, source(request_log=log), defaults=defaults),
        "id",
        "next_params",
    )
    assert [json.loads(params_json) for _, params_json in cursors] == [
        {**defaults, "page": 3, "per_page": 5, "sort": "asc"},
        {**defaults, "page": 1, "per_page": 100},
    ]


def test_header_redaction_preserves_other_fields(spark, source):
    log = [
        call(
            1,
            req_headers=f'{AUTH_HEADERS_JSON[:-1]}, "N": null, "Deep": {{"a": [1]}}}}',
        ),
        call(2, req_headers="[]"),
    ]
    [(_, redacted_headers), (_, invalid_headers)] = values(
        log_upkeep.redact_request_log(spark, source(request_log=log)),
        "id",
        "req_headers",
    )
    assert (json.loads(redacted_headers), invalid_headers) == (
        {"N": None, "Deep": {"a": [1]}},
        None,
    )


def test_records_are_extracted_with_custom_schema(spark, source, output):
    body = '[{"score": 1.5, "meta": {"pinned": true}, "tags": ["a"]}, {"score": "2", "meta": {"pinned": 1}}]'
    schema = [
        RecordField("score", "score", "double"),
        RecordField("pinned", "meta.pinned", "boolean"),
        RecordField("tags", "tags", "array<string>"),
    ]
    source_dir = source(
        request_log=[call(1, body=body), call(2, body="<p>"), call(3, 500, "<p>")]
    )
    extracted_df = attempts.extract_records(spark, source_dir, output, schema=schema)
    assert values(extracted_df, "record_index", "score", "pinned", "tags") == [
        (0, 1.5, True, ["a"]),
        (1, None, None, None),
    ]
    assert values(
        stored(spark, output, attempts.UNREADABLE_PAGES), "log_id", "unreadable_body"
    ) == [(2, "<p>")]


def test_incremental_upsert_keeps_latest_comment_when_pages_arrive_late(
    spark, source, output, stopping_at
):
    def make_log_row(log_id, days_ago, text):
        return call(
            log_id,
            began=at(-days_ago * DAY_MS),
            body=make_page_body(make_comment(1, text)),
        )

    source_dir = source(
        request_log=[make_log_row(1, 2, "old"), make_log_row(2, 1, "new")]
    )
    with stopping_at(3):
        comments.upsert_comments(spark, source_dir, output)
    assert values(stored(spark, output, comments.CURRENT_COMMENTS), "body") == ["old"]
    comments.upsert_comments(spark, source_dir, output)

    source(request_log=[make_log_row(3, 3, "older")])
    current_df = comments.upsert_comments(spark, source_dir, output)
    assert values(current_df, "body", "first_seen", "last_seen") == [
        ("new", at(-3 * DAY_MS), at(-DAY_MS))
    ]
    assert (
        comments.upsert_comments(spark, source_dir, output).inputFiles()
        == current_df.inputFiles()
    )


def test_incremental_upsert_writes_only_changed_comments(spark, source, output):
    comments.upsert_comments(
        spark, source(request_log=[call(1, body=make_page_body(*range(50)))]), output
    )
    source_dir = source(
        request_log=[call(2, body=make_page_body(make_comment(7, "new"), 50))]
    )
    current_df = comments.upsert_comments(spark, source_dir, output)
    assert values(
        Tables.open(spark, output).last_appended(comments.CURRENT_COMMENTS),
        "comment_id",
    ) == [7, 50]
    assert current_df.count() == 51 and values(
        current_df.filter("comment_id = 7"), "body"
    ) == ["new"]


def test_comment_versioning_does_not_broadcast_bodies(splitting_spark, source):
    log_df = stored(
        splitting_spark,
        source(request_log=[call(n, body=make_page_body(1)) for n in range(300)]),
        LOG,
    )
    plan = versions(log_df)._jdf.queryExecution().optimizedPlan().toString()
    aggregates = re.findall(r"m(?:ax|in)_by\(struct\(\w+", plan)
    assert aggregates and not any("body" in aggregate for aggregate in aggregates)

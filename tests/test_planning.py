"""Tests for planning, claiming, delaying and expiring requests, checked against the persisted queue."""

from pagetide import Settings
from pagetide.plans import queueing
from pagetide.schemas import HISTORY, QUEUE
from tests.rows import (
    NOW,
    at,
    parent,
    records,
    request,
    result,
    stored,
    read_parquet_as_text,
    token,
    values,
)


def test_claims_requests_in_half_open_window_once(spark, source, output):
    offsets_ms = {1: -101, 2: -100, 3: 99, 4: 100}
    queue = [
        *(
            request(request_id, execute_at=at(ms))
            for request_id, ms in offsets_ms.items()
        ),
        request(5, token_id=99),
    ]
    source_dir = source(api_tokens=[token(1)], object_queue=queue)

    claimed = records(queueing.claim_due_requests(spark, source_dir, output))
    assert sorted(row["id"] for row in claimed) == [2, 3]
    to_process_df = stored(spark, output, QUEUE).filter("state = 'to_process'")
    assert values(to_process_df, "id", "uuid") == [
        (request_id, claimed[0]["uuid"]) for request_id in (2, 3, 5)
    ]
    assert queueing.claim_due_requests(spark, source_dir, output).isEmpty()
    assert values(
        queueing.claim_due_requests(spark, source_dir, output, include_overdue=True),
        "id",
    ) == [1]
    assert token(1)["value"] not in read_parquet_as_text(output)


def test_expiry_logs_removed_count_and_writes_no_history(spark, source, output, caplog):
    queue = [
        request(1, execute_at=at(-1001)),
        request(2, execute_at=at(-1000)),
        request(3, execute_at=None),
    ]
    with caplog.at_level("INFO", "pagetide"):
        queueing.expire_requests(
            spark, source(object_queue=queue), output, settings=Settings(ttl_ms=1000)
        )
    assert values(stored(spark, output, QUEUE), "id") == [2, 3]
    assert stored(spark, output, HISTORY).isEmpty()
    assert "expired: 1" in caplog.text


def test_backoff_accumulates_per_call_and_ignores_duplicate_deliveries(
    spark, source, output
):
    results = [
        result(1, 403),
        result(1, 403),
        result(1, 429, log_id=50),
        result(3, 500),
    ]
    source_dir = source(
        object_queue=[request(1), request(2), request(3, token_id=2)],
        fetch_results=results,
    )
    for _ in range(2):
        queueing.shift_throttled(
            spark, source_dir, output, settings=Settings(backoff_ms=60_000)
        )
        assert values(stored(spark, output, QUEUE), "id", "execute_at") == [
            (1, at(120_000)),
            (2, at(120_000)),
            (3, NOW),
        ]

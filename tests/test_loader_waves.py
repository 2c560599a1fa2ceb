"""Tests for the per-wave broadcast cost of a loader-based crawl."""

from pagetide.operators import context_loader
from pagetide.plans import loaders
from tests.rows import make_page_body, params, make_reply, request, token, values


def test_wave_broadcasts_only_required_tokens_and_no_response_bodies(
    spark, source, monkeypatch
):
    original_load_calls = context_loader.load_calls
    token_ids_per_wave = []

    def spy_load_calls(calls, tokens, holds, loader, *args):
        assert (
            "Broadcast"
            not in loader.enrich(calls)._jdf.queryExecution().sparkPlan().toString()
        )
        token_ids_per_wave.append(values(tokens, "id"))
        return original_load_calls(calls, tokens, holds, loader, *args)

    monkeypatch.setattr(context_loader, "load_calls", spy_load_calls)
    source_dir = source(
        api_tokens=[token(token_id) for token_id in range(1, 10)],
        object_queue=[request(1), request(2, token_id=2, params=params(1, 1))],
        api_replies=[
            make_reply(1),
            make_reply(2, body=make_page_body(1), per_page=1),
            make_reply(2, 2, per_page=1),
        ],
    )
    calls_df = loaders.crawl_with_loader(spark, source_dir)
    assert values(calls_df, "request_id", "page", "resp_text") == [
        (1, 1, "[]"),
        (2, 1, make_page_body(1)),
        (2, 2, "[]"),
    ]
    assert token_ids_per_wave == [[1, 2], [2]]

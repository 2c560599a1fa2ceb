"""Tests for settings and the CLI."""

import pytest

from pagetide import Settings, cli
from pagetide.schemas import QUEUE
from tests.rows import at, parent, request, stored, values


def test_cli_exposes_kwargs_as_options_and_defaults_to_current_time(
    spark, source, output
):
    cli.main(
        [
            "claim_due_requests",
            source(object_queue=[request(1)]),
            "--output",
            output,
            "--include-overdue",
            "--show",
            "0",
        ]
    )
    queue_df = stored(spark, output, QUEUE)
    assert values(queue_df, "state", "updated_at > now() - INTERVAL 5 MINUTES") == [
        ("to_process", True)
    ]


@pytest.mark.parametrize("block_size", [0, None])
def test_unset_block_size_uses_default(block_size):
    assert Settings(block_size=block_size).block_size == 150


@pytest.mark.parametrize(
    "changes", [{"spacing_ms": 0}, {"spacing_ms": 0.72}, {"threshold": -1}]
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError, match=next(iter(changes))):
        Settings(**changes)

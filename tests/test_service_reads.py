"""Tests that a service iteration avoids redundant reads."""

from collections import Counter
from functools import partial

import pytest

from pagetide import session
from pagetide.schemas import LOG, QUEUE, RESULTS
from pagetide.session import set_aside, write_with_metrics
from tests.rows import at, make_df, params, parent, request, result, stored, values


def count_reads_by_table(reads, state_dir):
    """Count how many of the ``reads`` accessed each table in the state directory."""
    paths_per_read = (
        [file.partition(f"{state_dir}/")[2] for file in files if state_dir in file]
        for files in reads
    )
    return Counter(
        name
        for files in paths_per_read
        for name in {file.partition("/")[0] for file in files}
    )


@pytest.mark.parametrize("event_is_lost", [False, True])
@pytest.mark.parametrize(
    "ids, totals", [([], (0, None)), ([None], (1, None)), ([3, None, 3, -1], (4, 3))]
)
def test_write_metrics_match_written_rows(
    spark, output, monkeypatch, ids, totals, event_is_lost
):
    if event_is_lost:
        monkeypatch.setattr(session, "_MAX_TOTALS_WAIT_S", 0)
        monkeypatch.setattr(session, "_has_arrived", lambda _: False)
    df = make_df(spark, "id long", [(row_id,) for row_id in ids])
    written_df, *metrics = write_with_metrics(
        df, partial(set_aside, path=output), "count(*)", "max(id)"
    )
    assert [tuple(metrics)] == values(written_df, "count(*)", "max(id)") == [totals]

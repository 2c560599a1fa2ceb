import math
import random
from collections import Counter, defaultdict

import pytest

from pagetide.llm import mixing
from pagetide.llm.mixing import mix_documents, plan_mix
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_df,
    sorted_rows,
    make_edge_case_documents,
    split_words,
)


def make_corpus():
    """Build a skewed corpus with small sources that hit the cap, an empty source, and names that test code point order."""
    rng = random.Random(0)
    sources = (
        ["hot"] * 300
        + ["B"] * 8
        + ["a"] * 90
        + ["é"] * 50
        + ["￿"] * 70
        + ["𝔘"] * 25
        + [None] * 60
    )
    return [
        (n, "w " * rng.randint(0, 200), source) for n, source in enumerate(sources)
    ] + [(-1, "", "void")]


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source, weight in weights.items()
                if weight * words_per_weight > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_sampling_rates_are_exponentially_tilted_and_meet_targets(
    splitting_spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(mixing, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = make_corpus()
    plan_by_source = defaultdict(list)
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    for row in plan_mix(make_df(splitting_spark, rows)).collect():
        plan_by_source[source_by_doc_id[row.doc_id]].append(row)
    assert sum(map(len, plan_by_source.values())) == len(rows)
    for source, target in reference_targets(rows).items():
        source_rows = plan_by_source[source]
        assert all(
            row.target == pytest.approx(target)
            and row.source_size == sum(r.size for r in source_rows)
            for row in source_rows
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-4
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        tilts = [
            math.log(row.rate) / row.size for row in source_rows if 0 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_plan_is_independent_of_row_order_and_partitioning(spark, splitting_spark):
    plans = (
        plan_mix(make_df(spark, make_corpus())),
        plan_mix(make_df(splitting_spark, make_corpus()[::-1]).repartition(7)),
    )
    assert (
        len({tuple(sorted(plan.select("doc_id", "taken").collect())) for plan in plans})
        == 1
    )


def test_custom_weights_and_budget_with_uniform_rates(spark):
    rows = [(n, "w " * (1 + n % 7), "abc"[n % 3]) for n in range(210)]
    plan = plan_mix(
        make_df(spark, rows), weights={"a": 3, "b": 1}, budget=0.5, size_power=0
    ).collect()
    assert {(row.doc_id % 3, round(row.rate, 3)) for row in plan} == {
        (0, 1.125),
        (1, 0.375),
        (2, 0.0),
    }


def test_edge_case_rows_are_replicated_as_planned(spark):
    docs = make_edge_case_documents(spark)
    plan = plan_mix(docs).collect()
    mixed_df = mix_documents(docs)
    targets = reference_targets(EDGE_CASE_ROWS)
    assert sorted_rows(
        (row.doc_id, row.size, round(row.target, 6)) for row in plan
    ) == sorted_rows(
        (doc_id, len(split_words(text)), round(float(targets[source]), 6))
        for doc_id, text, source in EDGE_CASE_ROWS
    )
    assert mixed_df.columns == docs.columns
    expected = [(row.doc_id, row.size) for row in plan for _ in range(row.copies)]
    assert sorted_rows(
        (row.doc_id, len(split_words(row.text))) for row in mixed_df.collect()
    ) == sorted_rows(expected)

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pagetide.llm import exact_dedup
from pagetide.llm.exact_dedup import (
    StreamingDeduplicator,
    drop_exact_duplicates,
    normalize_whitespace,
    sha256,
)
from pagetide.sources.store import Step
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_df,
    sorted_rows,
    make_edge_case_documents,
)

FIRST_BATCH = [
    (10, "a b"),
    (11, "a\t\n b"),
    (12, " a b"),
    (13, "c d"),
    (14, None),
    (15, "A b"),
]
SECOND_BATCH = [(1, "a\x0bb"), (16, ""), (17, "e f"), (18, "c  d"), (19, "\r\na b")]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for ids in groups.values()
        for doc_id in ids
    )


def collect_decisions(stream):
    return sorted(tuple(row[:4]) for row in stream.decisions().collect())


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends documents to a folder and returns its path. The folder name needs escaping."""

    def append_documents(rows):
        make_df(spark, rows).write.mode("append").parquet(str(tmp_path / "new docs"))
        return str(tmp_path / "new docs")

    return append_documents


def length_as_digest(text):
    return F.length(text).cast("string")


@pytest.mark.parametrize("digest", [sha256, length_as_digest])
def test_groups_late_duplicates_despite_digest_collisions(
    spark, arrive, output, digest
):
    stream = StreamingDeduplicator(
        spark, arrive(FIRST_BATCH), output, digest=digest
    ).ingest(files_per_batch=2)
    assert collect_decisions(stream) == expected(FIRST_BATCH)
    stream = StreamingDeduplicator(
        spark, arrive(SECOND_BATCH), output, digest=digest
    ).ingest()
    assert (
        collect_decisions(stream)
        == collect_decisions(stream.ingest())
        == expected(FIRST_BATCH + SECOND_BATCH)
    )


def test_detects_digest_collision_across_runs(spark, arrive, output):
    for row in [(2, "one"), (1, "two")]:
        stream = StreamingDeduplicator(
            spark, arrive([row]), output, digest=length_as_digest
        ).ingest()
    assert collect_decisions(stream) == [(1, 1, 1, True), (2, 2, 1, True)]


def test_resumes_after_crash(spark, arrive, output, stopping_at):
    with stopping_at(2):
        StreamingDeduplicator(spark, arrive(FIRST_BATCH), output).ingest()
    assert collect_decisions(
        StreamingDeduplicator(spark, arrive(SECOND_BATCH), output).ingest()
    ) == expected(FIRST_BATCH + SECOND_BATCH)


def test_filters_texts_before_shuffle(splitting_spark, arrive, output, monkeypatch):
    plans, original_append = {}, Step.append

    def append_spy(step, name, df):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return original_append(step, name, df)

    monkeypatch.setattr(Step, "append", append_spy)
    stream = StreamingDeduplicator(
        splitting_spark, arrive(FIRST_BATCH), output
    ).ingest()
    assert collect_decisions(stream) == expected(FIRST_BATCH)
    assert re.findall(r"\w+Join", plans["digest_collisions"]) == ["BroadcastHashJoin"]
    assert re.search(
        r"group_size#\d+L > 1",
        stream.decisions()._jdf.queryExecution().optimizedPlan().toString(),
    )


def test_broadcasts_locators_in_bounded_chunks(spark, tmp_path, output, monkeypatch):
    broadcast_sizes = []
    original_broadcast = F.broadcast
    source_dir = str(tmp_path / "docs")

    def broadcast_spy(df):
        broadcast_sizes.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    monkeypatch.setattr(exact_dedup, "_MAX_BROADCAST_LOCATORS", 40)
    rows = [(doc_id, "one" if doc_id else "two") for doc_id in range(71)]
    make_df(spark, rows[:30]).write.option("maxRecordsPerFile", 1).parquet(source_dir)
    make_df(spark, rows[30:]).coalesce(1).write.mode("append").parquet(source_dir)
    assert collect_decisions(
        StreamingDeduplicator(
            spark, source_dir, output, digest=length_as_digest
        ).ingest()
    ) == expected(rows)
    assert 0 < max(broadcast_sizes) <= 40


def test_handles_null_and_duplicate_ids_and_texts(spark, arrive, output):
    rows = [
        (None, "alone"),
        (None, "a"),
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (2, "c"),
        (3, None),
        (4, ""),
    ]
    decisions = StreamingDeduplicator(spark, arrive(rows), output).ingest().decisions()
    assert sorted_rows(row[:4] for row in decisions.collect()) == sorted_rows(
        [(None, None, 1, True), (None, 1, 2, False), (1, 1, 2, True), (1, 1, 1, True)]
        + [(2, 2, 2, True), (2, 2, 2, False), (3, 3, 2, True), (4, 3, 2, False)]
    )


def test_normalizes_only_ascii_whitespace(spark):
    texts = ["a b", " a  b ", "a \t\n\x0b\x0c\rb", "\na \x1c\x85b\n", ""]
    actual = (
        make_df(spark, enumerate(texts))
        .select(normalize_whitespace(F.col("text")))
        .collect()
    )
    assert [text for (text,) in actual] == [
        re.sub(r"[\x20\x09-\x0D]+", " ", text) for text in texts
    ]


def test_keeps_one_full_row_per_text_without_python_udfs(spark):
    docs = make_edge_case_documents(spark)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_indices = (0, 2, 3, 6, 7, 9, 10, 11)
    assert sorted_rows(row[:3] for row in deduplicated.collect()) == sorted_rows(
        EDGE_CASE_ROWS[n] for n in expected_indices
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        deduplicated._jdf.queryExecution().executedPlan().toString(),
    )

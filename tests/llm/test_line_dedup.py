import math
import random
from collections import Counter, defaultdict

import pytest

from pagetide.llm.line_dedup import drop_recurring_lines
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_df,
    sorted_rows,
    make_edge_case_documents,
    random_text,
    split_words,
)


def reference_dropped_lines(texts):
    """Compute in plain Python the ``(doc_id, line_no)`` pairs that the default settings should drop."""
    lines = {}
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate(text.split("\n")):
            if tokens := split_words(line):
                masked = [
                    None if any(map(str.isdigit, token)) else token for token in tokens
                ]
                tokens = masked if len(masked) - masked.count(None) >= 2 else tokens
                lines[doc_id, line_no] = [
                    (len(tokens), *tokens[:2], *indexed_token)
                    for indexed_token in enumerate(tokens)
                ]
    support = Counter(token for tokens in lines.values() for token in tokens)
    locations_by_template = defaultdict(list)
    for location, tokens in lines.items():
        min_support = sorted((support[token] for token in tokens), reverse=True)[
            : max(4, math.ceil(0.7 * len(tokens)))
        ][-1]
        constant_tokens = tuple(
            token
            for token in tokens
            if support[token] >= min_support and token[-1] is not None
        )
        locations_by_template[tokens[0][:-2], constant_tokens].append(location)
    return sorted(
        location
        for locations in locations_by_template.values()
        for location in locations
        if location[0] != min(locations)[0]
    )


def test_drops_templated_lines_and_keeps_prose(spark):
    posts = [
        f"Posted by {random_text(n, 1)} in the general forum on 2024-01-{n + 10}"
        for n in range(6)
    ]
    texts = [
        f"{random_text(n, 12)}\n{post}\n\nPage {n} of 6\n{n} {n + 1}\necho{n}\necho{n}"
        for n, post in enumerate(posts)
    ]
    result = drop_recurring_lines(
        make_df(spark, enumerate(texts)), min_docs=3, keep_first=False
    )
    assert sorted(map(tuple, result.documents.collect())) == [
        (n, f"{random_text(n, 12)}\n\n{n} {n + 1}\necho{n}\necho{n}", 7, [1, 3])
        for n in range(6)
    ]
    assert sorted((row.template, row.n_docs) for row in result.templates.collect()) == [
        ("Page <*> of <*>", 6),
        ("Posted by <*> in the general forum on <*>", 6),
    ]


@pytest.mark.parametrize("max_leaf_tokens", [0, 60, 500_000])
def test_oversized_and_regular_leaves_match_reference(splitting_spark, max_leaf_tokens):
    rng = random.Random(3)

    def make_line():
        return " ".join(
            rng.choices(
                ["a", "b", "c", "d", "7", "x9"],
                [12, 3, 2, 1, 1, 1],
                k=rng.randint(0, 8),
            )
        )

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 9))) for _ in range(150)
    ]
    actual = drop_recurring_lines(
        make_df(splitting_spark, enumerate(texts)), max_leaf_tokens=max_leaf_tokens
    ).documents
    dropped = actual.selectExpr("doc_id", "explode(dropped_lines)").collect()
    assert sorted(map(tuple, dropped)) == reference_dropped_lines(texts)


def test_handles_edge_case_rows(spark):
    actual = (
        drop_recurring_lines(make_edge_case_documents(spark))
        .documents.select("doc_id", "text")
        .collect()
    )
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS
    )


def test_drops_all_lines_from_duplicates_and_preserves_original(spark):
    text = f"{random_text(1, 60)}\n{random_text(2, 3)}"
    actual = drop_recurring_lines(
        make_df(spark, [(None, text), (2, text), (1, text)])
    ).documents.collect()
    assert {row.doc_id: row.text for row in actual} == {1: text, 2: "", None: ""}

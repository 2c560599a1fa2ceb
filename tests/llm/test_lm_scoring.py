import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.llm import lattice
from pagetide.llm.corpus import tokenizer_path
from pagetide.llm.lattice import Vocabulary
from pagetide.llm.lm_scoring import score_documents
from pagetide.llm.queries import SCORING_VOCABULARY
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_df,
    requires_vocabularies,
    make_edge_case_documents,
    random_text,
    split_words,
)

pytestmark = requires_vocabularies

TINY_VOCABULARY = Vocabulary(
    {
        b" ": -2.0,
        b"a": -1.0,
        b"b": -1.5,
        b"ab": -2.5,
        b" a": -3.0,
        b"aba": -2.0,
        "é".encode(): -6.0,
    }
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_path(SCORING_VOCABULARY))


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(TINY_VOCABULARY.pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def probability(text):
    return sum(
        math.exp(TINY_VOCABULARY.log_probs[pieces].sum())
        for pieces in enumerate_segmentations(text.encode())
    )


def reference_base_scores(rows, is_held_out):
    tokenized_docs = [[*split_words(text, lower=True), None] for _, text, *_ in rows]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs)
        if not is_held_out(row[0])
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for (doc_id, *_), tokens in zip(rows, tokenized_docs):
        base_score = round(
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
            4,
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), base_score


def extract_base_columns(scored):
    return Counter((*row[:5], round(row.base_score, 4)) for row in scored)


@pytest.mark.parametrize("lattice_bytes", [1, 2, 5, 1_000])
def test_forward_backward_matches_sum_over_all_segmentations(
    monkeypatch, lattice_bytes
):
    monkeypatch.setattr(lattice, "_LATTICE_BYTES", lattice_bytes)
    texts = [" ababa", "b", "aé?b", "abab"]
    frequencies = np.array([2, 1, 5, 3])
    encoded = [text.encode() for text in texts]
    expected_counts = np.zeros(len(TINY_VOCABULARY.pieces))
    for text, count in zip(texts, frequencies):
        for pieces in enumerate_segmentations(text.encode()):
            np.add.at(
                expected_counts,
                pieces,
                count
                * math.exp(TINY_VOCABULARY.log_probs[pieces].sum())
                / probability(text),
            )
    assert np.allclose(
        lattice.log_likelihoods(TINY_VOCABULARY, TINY_VOCABULARY.log_probs, encoded),
        np.log(list(map(probability, texts))),
    )
    assert np.allclose(
        lattice.expected_counts(
            TINY_VOCABULARY, TINY_VOCABULARY.log_probs, encoded, frequencies
        ),
        expected_counts,
    )


def test_score_is_marginal_log_probability_of_full_text(spark):
    docs = make_df(spark, [(1, "AB\n aba"), (2, None), (3, "é b")])
    actual = score_documents(docs, TINY_VOCABULARY, iterations=0).orderBy("doc_id")
    expected = [math.log10(probability(text)) for text in (" ab aba\n", "\n", " é b\n")]
    assert [row.score for row in actual.collect()] == pytest.approx(expected)


@pytest.mark.parametrize("max_broadcast_tokens", [1, 30, 2_000_000])
def test_base_scores_are_independent_of_broadcast_limit(
    splitting_spark, max_broadcast_tokens
):
    rng = random.Random(0)
    words = [*random_text(0, 200).split(), "The", "the", "É", "é", "x" * 40]
    rows = [
        (n, " ".join(rng.choices(words, [1] * 200 + [40] * 5, k=n))) for n in range(40)
    ]
    docs = make_df(splitting_spark, rows)
    held_out = F.col("doc_id") % 4 == 1
    actual = score_documents(
        docs,
        TINY_VOCABULARY,
        held_out,
        iterations=0,
        max_broadcast_tokens=max_broadcast_tokens,
    ).collect()
    assert extract_base_columns(actual) == Counter(
        reference_base_scores(rows, lambda doc_id: doc_id % 4 == 1)
    )


def test_adaptation_improves_held_out_score_without_data_leakage(spark, vocabulary):
    rng = random.Random(1)
    words = random_text(1, 50).split()
    rows = [(n, " ".join(rng.choices(words, k=100))) for n in range(40)]

    def score_held_out(rows, iterations):
        scored = score_documents(
            make_df(spark, rows), vocabulary, F.col("doc_id") < 1, iterations
        )
        return scored.filter("doc_id = 0").first().score

    adapted_score = score_held_out(rows, 2)
    assert adapted_score > score_held_out(rows, 0) + 100
    assert adapted_score == pytest.approx(
        score_held_out([*rows, (-1, random_text(2, 500))], 2)
    )


def test_handles_edge_case_rows(spark, vocabulary):
    actual = score_documents(
        make_edge_case_documents(spark), vocabulary, F.col("doc_id") == 5
    ).collect()
    assert extract_base_columns(actual) == Counter(
        reference_base_scores(EDGE_CASE_ROWS, lambda doc_id: doc_id == 5)
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_handles_empty_training_set(spark):
    (row,) = score_documents(
        make_df(spark, [(1, "ab")]), TINY_VOCABULARY, F.lit(True)
    ).collect()
    assert row[2:] == (2, 0, 0, 0.0, pytest.approx(math.log10(probability(" ab\n"))))

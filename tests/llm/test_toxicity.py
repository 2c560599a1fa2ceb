"""Tests for the toxicity classifier. All toxic examples are synthetic."""

import math
import random

import pytest

from pagetide.llm.toxicity import Features, drop_toxic, score_documents, train
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_df,
    sorted_rows,
    make_edge_case_documents,
    random_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["Nitwit!", "“dolt”", "BUFFOON,", "oaf"]
FILLER = random_text(0, 300).split()


def make_corpus(toxic_phrases, benign_phrases=("",)):
    """Build a corpus in which every fourth document is toxic."""
    rng = random.Random(0)

    def make_text(phrases):
        return " ".join(
            [
                *rng.choices(FILLER, k=25),
                rng.choice(phrases).replace("_", rng.choice(FILLER)),
                "end",
            ]
        )

    return [
        (n, make_text(benign_phrases if n % 4 else toxic_phrases)) for n in range(1_200)
    ]


def evaluate_holdout_accuracy(spark, rows, **options):
    docs = make_df(spark, rows)
    model = train(
        docs,
        make_df(spark, [(n, int(n % 4 == 0)) for n in range(900)], LABELS_SCHEMA),
        **options,
    )
    holdout_rows = score_documents(docs.filter("doc_id >= 900"), model).collect()
    return (
        sum(row.predicted == (row.doc_id % 4 == 0) for row in holdout_rows)
        / len(holdout_rows),
        model,
    )


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 50_000}, {"max_examples": 400}]
)
def test_sparse_model_generalises(spark, options):
    accuracy, model = evaluate_holdout_accuracy(spark, make_corpus(INSULTS), **options)
    assert accuracy >= 0.99
    assert len(model.weights) < 300


@pytest.mark.parametrize(
    ("toxic", "harmless"), [("get lost", "lost get"), ("you _ fool", "fool _ you")]
)
def test_bigrams_and_skip_grams_capture_word_order(spark, toxic, harmless):
    assert (
        evaluate_holdout_accuracy(
            spark, make_corpus([toxic], [harmless]), features=Features(pair_value=1)
        )[0]
        >= 0.99
    )


def test_learns_rare_insults_among_many_benign_words(spark):
    rng = random.Random(1)
    benign_words = random_text(1, 3_000).split()
    insults = random_text(2, 30).split()
    rows = [
        (
            n,
            " ".join(
                rng.choices(benign_words, k=200) + rng.choices(insults, k=n % 4 == 0)
            ),
        )
        for n in range(1_200)
    ]
    assert evaluate_holdout_accuracy(spark, rows)[0] >= 0.9


def test_weights_are_finite_when_all_labels_are_toxic(spark):
    model = train(
        make_df(spark, make_corpus(INSULTS)),
        make_df(spark, [(n, 1) for n in range(0, 1_200, 4)], LABELS_SCHEMA),
    )
    assert all(map(math.isfinite, model.weights))


def test_handles_edge_case_rows_and_labels(spark):
    toxic_rows = [
        (100, "You NITWIT."),
        (None, f"{' '.join(FILLER[:20] * 5_000)} dolt, oaf"),
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(1_200)),
        (0, 0),
        (1, None),
        (None, 1),
        (5_000, 1),
    ]
    model = train(
        make_df(spark, make_corpus(INSULTS)), make_df(spark, labels, LABELS_SCHEMA)
    )
    docs = make_edge_case_documents(spark).unionByName(
        make_df(spark, toxic_rows), allowMissingColumns=True
    )
    scores = [row.score for row in score_documents(docs, model).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= score <= 1 for score in scores
    )
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns
    assert sorted_rows(row[:3] for row in non_toxic_df.collect()) == sorted_rows(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("labels", [[], [(4, 0)], [(1, 0), (2, None), (6, 0)]])
def test_drops_no_rows_without_toxic_labels(spark, labels):
    docs = make_edge_case_documents(spark)
    assert drop_toxic(
        docs, train(docs, make_df(spark, labels, LABELS_SCHEMA))
    ).count() == len(EDGE_CASE_ROWS)


def test_texts_without_known_features_use_base_rate_with_few_labels(spark):
    docs = make_df(spark, [(n, random_text(n, 6)) for n in range(10)] + [(10, None)])
    model = train(docs, make_df(spark, [(0, 1), (1, 0), (2, 0), (3, 0)], LABELS_SCHEMA))
    assert sorted(row.doc_id for row in drop_toxic(docs, model).collect()) == list(
        range(1, 11)
    )

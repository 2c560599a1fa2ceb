"""Tests for PII detection. All names, numbers and addresses are synthetic."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from pagetide.llm.pii import find_personal_data, fit_label_model
from pagetide.llm.spans import redact_spans
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_df,
    sorted_rows,
    make_edge_case_documents,
    random_text,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        sum(extract_digits(str(digit * (1 + index % 2))))
        for index, digit in enumerate(extract_digits(text)[::-1])
    )
    return 12 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
]


def reference_base_spans(text):
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes_on_random_fragments(spark):
    rng = random.Random(0)
    fragments = [
        *"a@..+ -(_\n𝔘0٣",
        "b.c",
        "@x.y",
        "1.2.3.4",
        ".256",
        "007",
        "4111 1111 1111 1111",
        "+1 555 010 9999",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(3_000)]
    actual = find_personal_data(make_df(spark, enumerate(texts))).documents.collect()
    assert {
        row.doc_id: [span[:3] for span in row.spans if span.is_base] for row in actual
    } == {doc_id: reference_base_spans(text) for doc_id, text in enumerate(texts)}


def test_classifier_adds_only_spans_supported_by_labeling_functions(spark):
    cases = {
        "My name is John Smith and I call Dr. Okafor daily.": "My name is [name] and I call [name] daily.",
        "Dear Maria Quintero, call (415) 555-0134.": "Dear [name], call [local_phone].",
        "Her SSN is 219-09-9999.": "Her SSN is [national_id].",
        "Account DE89 3704 0044 0532 0130 00 is mine.": "Account [iban] is mine.",
        "She lives at 42 Maple Grove Avenue now.": "She lives at [street_address] now.",
        "Write to jo [at] example [dot] org or é jo@example.org!": "Write to [spelled_email] or é [email]!",
    }
    clean_texts = [
        "We met in New York.",
        "Order 4111111111111112 has shipped.",
        "The Apache License applies.",
        "v1.2.300.4",
    ]
    clean_texts += [
        "Invoice 123 456 7890 is paid.",
        "Top 10 Great Ideas",
        *(random_text(seed, 8).title() for seed in range(200)),
    ]
    cases |= {text: text for text in clean_texts}
    docs = make_df(spark, enumerate(cases))
    spans_df = find_personal_data(docs).documents.join(docs, "doc_id")
    assert (
        dict(
            spans_df.select(
                "text", redact_spans(F.col("text"), F.col("spans"))
            ).collect()
        )
        == cases
    )


def test_label_model_recovers_reliabilities_without_ground_truth():
    reliability = np.array([0.75, 0.95, 0.85])
    coverage = 0.7
    prevalence = 0.4
    counts = []
    for votes in map(np.array, itertools.product((-1, 0, 1), repeat=3)):
        likelihoods = [
            np.where(
                votes == 0,
                1 - coverage,
                coverage * np.where(votes == y, reliability, 1 - reliability),
            )
            for y in (1, -1)
        ]
        counts.append(
            1e6
            * (
                prevalence * likelihoods[0].prod()
                + (1 - prevalence) * likelihoods[1].prod()
            )
        )
    assert np.allclose(
        fit_label_model(np.array([counts])).reliability, reliability, atol=0.01
    )


def test_handles_edge_case_rows_and_long_character_runs(spark):
    actual = find_personal_data(make_edge_case_documents(spark)).documents.collect()
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, []) for doc_id, *_ in EDGE_CASE_ROWS
    )
    long_text = " ".join(
        ["a" * 300_000, "1" * 300_000, "9" * 5_000 + ".1.1.1", "x@example.org"]
    )
    (row,) = find_personal_data(make_df(spark, [(1, long_text)])).documents.collect()
    assert [span[:3] for span in row.spans] == [
        ("email", len(long_text) - 13, len(long_text))
    ]

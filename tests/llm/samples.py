"""Small synthetic corpora for testing the corpus operators."""

import os
import random
import re

import pytest

requires_vocabularies = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder"
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Covers nulls in every column, empty, blank and very long texts, a very long word, and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n", "a"),
    (4, "One text that is stored twice", "b"),
    (4, "One text that is stored twice", "b"),
    (5, "One  text that\nis stored twice", "b"),
    (5, "Another text under a used id", ""),
    (None, "A text without any id", "é"),
    (None, None, None),
    (6, " ".join(f"Wörd{n % 977}{'x' * (n % 5)}" for n in range(60_000)), "a"),
    (7, "a" * 50_000, "b"),
    (8, "ÀB 𝔘nicode and other\x1cspaces \x00 <|endoftext|>", "b"),
]

# Column names that the operators use internally or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "id row row_id row_hash row_no nth copies score size digest file document kept length ids leaf blob rules "
    "spans toxic held_out sequence_id offset _metadata a.b"
).split()


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a three-partition DataFrame, adding a default source to ``(doc_id, text)`` pairs."""
    rows = [
        (*row, "web") if schema == DOCUMENTS_SCHEMA and len(row) == 2 else row
        for row in rows
    ]
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'noise' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_documents(spark):
    return with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))


def random_text(seed, num_words):
    """Generate words of random letters, so that different seeds produce dissimilar texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def split_words(text, lower=False):
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in nodes}

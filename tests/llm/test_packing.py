import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagetide.llm import tokenizing
from pagetide.llm.corpus import tokenizer_path
from pagetide.llm.packing import Capacity, pack, pack_documents
from pagetide.llm.queries import PACKING_TOKENIZER
from pagetide.llm.tokenizing import tokenize_and_split
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_df,
    sorted_rows,
    requires_vocabularies,
    random_text,
    with_conflicting_columns,
)

pytestmark = requires_vocabularies

EDGE_CASE_TEXTS = [
    "It's  don't 'll",
    "e ́ é",
    "ΟΔΟΣ Σ İ",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "  \x85",
    "a " * 2_047,
]


def reference_chunks(rows, tokenizer_file, size=2048):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), size):
            yield doc_id, start // size, start, len(ids[start : start + size]), ids[
                start : start + size
            ].tobytes()


@pytest.mark.parametrize("file_name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_chunks_match_reference_tokenizer(spark, monkeypatch, file_name):
    monkeypatch.setattr(tokenizing, "_CHUNK_BYTES", 500)
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 3_000)
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a " * 2_048,
                *(random_text(n % 7, 10 * n) for n in range(30)),
            ],
            100,
        ),
    ]
    actual = tokenize_and_split(
        with_conflicting_columns(make_df(spark, rows)), tokenizer_path(file_name)
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        reference_chunks(rows, tokenizer_path(file_name))
    )


@given(
    st.lists(st.integers(1, 20), min_size=1, max_size=60),
    st.integers(1, 6),
    st.integers(400, 1_100),
)
def test_best_fit_respects_capacity_limits(lengths, max_documents, max_attention):
    lengths = np.array(sorted(lengths, reverse=True))
    sequence_ids, offsets = Capacity(32, max_documents, max_attention).best_fit(lengths)
    for sequence_id in set(sequence_ids):
        chunk_lengths = lengths[sequence_ids == sequence_id]
        assert (
            chunk_lengths.sum() <= 32
            and len(chunk_lengths) <= max_documents
            and (chunk_lengths**2).sum() <= max_attention
        )
        assert (
            offsets[sequence_ids == sequence_id].tolist()
            == (chunk_lengths.cumsum() - chunk_lengths).tolist()
        )


def test_best_fit_uses_weights_when_multiple_sequences_fit():
    lengths = np.array([16, 7, 7, 2])
    assert Capacity(20, 3, weights=(1, 0, 0)).best_fit(lengths)[0].tolist() == [
        0,
        1,
        1,
        0,
    ]
    assert Capacity(20, 3, weights=(0, 1, 0)).best_fit(lengths)[0].tolist() == [
        0,
        1,
        1,
        1,
    ]


def test_sharded_packing_preserves_rows_and_is_near_optimal(spark):
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 6_000).astype(int) % 2_048 + 1
    rows = [(n, 0, int(length), "stale") for n, length in enumerate(lengths)] + [
        (7, 0, 100, "stale")
    ] * 3_000
    chunks_df = make_df(
        spark, rows, "doc_id long, piece int, length long, offset string"
    )
    packed = pack(chunks_df, shard_pieces=2_500).collect()
    assert sorted(row[:3] for row in packed) == sorted(row[:3] for row in rows)
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2_048
    assert len(sequence_lengths) <= 1.005 * math.ceil(
        sum(sequence_lengths.values()) / 2_048
    )


def test_packed_sequences_preserve_chunk_token_ids(spark):
    rows = [(n, random_text(n, 3 * n)) for n in range(25)]
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER)
    actual = []
    for sequence in pack_documents(
        make_df(spark, rows), tokenizer_file, Capacity(tokens=64, attention=50**2)
    ).collect():
        chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        actual += [
            (doc_id, chunk.tobytes()) for doc_id, chunk in zip(sequence.doc_ids, chunks)
        ]
    assert sorted(actual) == sorted(
        (doc_id, ids)
        for doc_id, *_, ids in reference_chunks(rows, tokenizer_file, size=50)
    )

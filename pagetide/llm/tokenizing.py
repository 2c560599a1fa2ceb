"""Tokenize documents with the ``tokenizers`` library and split the token ids into pieces of bounded length."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pagetide.llm.corpus import select_texts
from pagetide.llm.words import (
    Words,
    counts_to_offsets,
    text_chunks,
    text_slices,
    expand_group_indices,
)
from pagetide.session import estimate_size_bytes, register_module_by_value

register_module_by_value(__name__)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_BYTES = 8 << 20
_CALL_BYTES = 8 << 10
# Each task caches the token ids of the first words it sees, up to this size.
_MEMO_BYTES = 32 << 20
# The cache only pays off on enough text, so coalesce small partitions up to this size, keeping at least one per core.
_TASK_BYTES = 128 << 20
_MAX_TASKS = 2**31 - 1
_PROBE_TEXT = " One\ttext,  with\nall: kinds\r\nof 's 12 white space. "


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split the result into pieces of at most ``max_tokens``.

    Returns one row per piece with ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document,
    its ``length`` and its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text produces one piece
    containing only ``end_id``. Duplicate rows each produce their own pieces. Only the driver needs the tokenizer file.
    """
    sc = docs.sparkSession.sparkContext
    definition = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    tokenize = partial(_cut, definition, max_tokens, end_id)
    tasks = min(
        max(sc.defaultParallelism, estimate_size_bytes(docs) // _TASK_BYTES), _MAX_TASKS
    )
    return (
        select_texts(docs)
        .coalesce(tasks)
        .mapInArrow(
            tokenize, "doc_id long, piece int, start long, length long, ids binary"
        )
    )


def _cut(
    definition: Broadcast,
    max_tokens: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        encoder = encoder or _Encoder(Tokenizer.from_str(definition.value))
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        doc_idx, piece_idx = expand_group_indices(-(-token_counts // max_tokens))
        lengths = np.minimum(token_counts[doc_idx] - piece_idx * max_tokens, max_tokens)
        byte_offsets = (counts_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        packed_ids = pa.Array.from_buffers(
            pa.binary(),
            len(piece_idx),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
        )
        key_columns = {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
        }
        yield pa.record_batch(
            key_columns
            | {"start": piece_idx * max_tokens, "length": lengths, "ids": packed_ids}
        )


class _Encoder:
    """Encodes texts as token ids. If the tokenizer drops whitespace, each distinct word is tokenized only once."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        full_text_ids, per_word_ids = (
            self._encode_each(pa.array(parts)).flatten()
            for parts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._drops_white_space = full_text_ids.equals(per_word_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the ``len(texts) + 1`` offsets that delimit each text."""
        if not self._drops_white_space:
            encoded = self._encode_each(texts)
            return np.asarray(
                encoded.values, _TOKEN_ID_DTYPE
            ), encoded.offsets.to_numpy().astype(np.int64)
        words = Words.of(texts)
        # Look up cached words in the batch vocabulary rather than the reverse, which keeps the hash table smaller.
        vocab_indices = pc.index_in(self._words, words.vocabulary)
        cache_indices = np.full(len(words.vocabulary), -1, np.int32)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        uncached_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        lookup_table = pa.concat_arrays([self._ids, self._encode_each(uncached_words)])
        if (
            self._words.nbytes + uncached_words.nbytes + lookup_table.nbytes
            <= _MEMO_BYTES
        ):
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                lookup_table,
            )
        encoded = lookup_table.take(cache_indices[words.codes])
        return np.asarray(encoded.values, _TOKEN_ID_DTYPE), encoded.offsets.to_numpy()[
            words.offsets
        ].astype(np.int64)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        ids = [np.zeros(0, np.uint32)]
        counts = [np.zeros(0, np.int64)]
        for chunk in text_slices(texts, _CALL_BYTES):
            encoding = self._tokenizer.encode(
                texts[chunk].to_pylist(), is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            counts.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64),
                    minlength=chunk.stop - chunk.start,
                )
            )
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.concatenate(counts)), np.concatenate(ids)
        )

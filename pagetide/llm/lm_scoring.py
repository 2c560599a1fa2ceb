"""Score documents by their marginal probability under a unigram subword model; see :mod:`.lattice`.

A text's *tokens* are its words, ASCII-lowercased, followed by an end token. Pieces never cross word boundaries, so a
document's lattice is the concatenation of its tokens' lattices, and each distinct token is scored once for the whole
corpus. Scores of frequent tokens are broadcast and the rest are joined, which keeps hot keys out of the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.corpus import stored, select_texts
from pagetide.llm.lattice import Vocabulary, expected_counts, log_likelihoods
from pagetide.llm.words import Words, counts_to_offsets, text_chunks
from pagetide.operators.keyed import lookup
from pagetide.session import register_module_by_value

register_module_by_value(__name__)

# The end token is a line feed, which cannot appear inside a word.
_END_TOKEN = "\n"
_SUM_COLUMNS = ("n_known", "base_score", "score")

_COUNTING_CHUNK_BYTES = 8 << 20
_MAX_BROADCAST_TOKEN_BYTES = 32


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    iterations: int = 2,
    prior_pieces: float = 1_000.0,
    max_broadcast_tokens: int = 2_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``n_tokens`` and ``score`` (the text's log10 probability) for each row.

    Also returns ``base_score``, from a whole-token baseline model with add-0.5 smoothing; ``n_known``, the number of
    the text's tokens seen in training; and ``train_tokens``, the total token count of the training documents.

    A null or empty text consists of just the end token. Duplicate rows each count in training and each get a result.
    If there are no training documents, the vocabulary's scores are used unchanged.

    Args:
        held_out: Whether to exclude a row of ``docs`` from training; null is treated as false.
        iterations: Number of expectation-maximisation (EM) steps that fit the piece probabilities to the training
            documents. The set of pieces never changes. With 0, the vocabulary's own scores are used.
        prior_pieces: Weight of the vocabulary's scores as a prior during EM, as a total pseudo-count of pieces.
        max_broadcast_tokens: Maximum number of tokens to broadcast. A short token is broadcast if its relative
            frequency is at least ``1 / max_broadcast_tokens``. Does not affect the result.
    """
    texts = select_texts(
        docs,
        F.coalesce(F.lit(False) if held_out is None else held_out, F.lit(False)).alias(
            "held_out"
        ),
    )
    grouped_counts = texts.mapInArrow(
        _count_tokens, "token string, times long, train_times long"
    ).groupBy("token")
    token_counts = stored(
        grouped_counts.agg(
            F.sum("times").alias("times"), F.sum("train_times").alias("train_times")
        )
    )
    total_exprs = (
        "coalesce(sum(times), 0)",
        "coalesce(sum(train_times), 0)",
        "count_if(train_times > 0)",
    )
    total_tokens, train_tokens, train_vocab_size = token_counts.selectExpr(
        *total_exprs
    ).first()

    log_probs = vocabulary.log_probs
    for _ in range(iterations):
        piece_counts = _expected_piece_counts(
            token_counts.filter("train_times > 0"), vocabulary, log_probs
        )
        smoothed = piece_counts + prior_pieces * np.exp(vocabulary.log_probs)
        log_probs = np.log(smoothed / smoothed.sum())

    token_scores = stored(
        token_counts.select(
            "token",
            "times",
            F.expr("double(train_times > 0) AS n_known"),
            F.log10(
                (F.col("train_times") + 0.5)
                / (train_tokens + 0.5 * (train_vocab_size + 1))
            ).alias("base_score"),
            _log10_likelihood(vocabulary, log_probs, F.col("token")).alias("score"),
        )
    )
    is_frequent = F.col("times") >= total_tokens / max_broadcast_tokens
    frequent = token_scores.filter(
        is_frequent & (F.octet_length("token") <= _MAX_BROADCAST_TOKEN_BYTES)
    ).drop("times")
    score_batches = partial(
        _score_frequent_tokens,
        docs.sparkSession.sparkContext.broadcast(frequent.toArrow().combine_chunks()),
    )
    schema = f"doc_id long, held_out boolean, n_tokens long, rare string, {', '.join(f'{n} double' for n in _SUM_COLUMNS)}"
    partial_scores = stored(
        texts.mapInArrow(score_batches, schema).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )

    rare_tokens = partial_scores.filter("rare != ''").selectExpr(
        "row_no", "explode(split(rare, ' ')) AS token"
    )
    rare_scores = (
        lookup(rare_tokens, token_scores, ["token"], "inner")
        .groupBy("row_no")
        .agg(*(F.sum(n).alias(f"rare_{n}") for n in _SUM_COLUMNS))
    )
    n_known, base_score, score = (
        F.col(name) + F.zeroifnull(f"rare_{name}") for name in _SUM_COLUMNS
    )
    return partial_scores.join(rare_scores, "row_no", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        n_known.cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
    )


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return Words(vocabulary, codes, words.offsets + np.arange(len(words.offsets)))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, _COUNTING_CHUNK_BYTES):
        tokens = _tokenize(chunk["text"])
        train_mask = np.repeat(
            ~chunk["held_out"].to_numpy(zero_copy_only=False), tokens.counts
        )
        counts = np.bincount(tokens.codes)
        train_counts = np.bincount(tokens.codes[train_mask], minlength=len(counts))
        yield pa.record_batch(
            {"token": tokens.vocabulary, "times": counts, "train_times": train_counts}
        )


def _token_bytes(tokens: pa.Array) -> list[bytes]:
    """Encode each token as bytes, prefixing words with a space as the word-start marker."""
    prefixed = pc.if_else(
        pc.equal(tokens, _END_TOKEN), tokens, pc.utf8_replace_slice(tokens, 0, 0, " ")
    )
    return prefixed.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def _expected_piece_counts(
    token_counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Return each piece's expected count over all segmentations of the training tokens (the E-step)."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probs))
        for batch in batches:
            piece_counts += expected_counts(
                vocabulary,
                log_probs,
                _token_bytes(batch["token"]),
                batch["train_times"].to_numpy(),
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    totals = (
        token_counts.mapInArrow(count_pieces, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(log_probs))


def _log10_likelihood(
    vocabulary: Vocabulary, log_probs: np.ndarray, token: Column
) -> Column:
    def score_tokens(tokens: pa.Array) -> pa.Array:
        return pa.array(
            log_likelihoods(vocabulary, log_probs, _token_bytes(tokens)) / math.log(10)
        )

    return F.arrow_udf(score_tokens, "double")(token)


def _score_frequent_tokens(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each document's frequent-token scores, and emit its remaining tokens as a space-separated string."""
    score_table = frequent.value
    values = {
        name: np.append(score_table[name].to_numpy(), 0.0) for name in _SUM_COLUMNS
    }
    for chunk in text_chunks(batches, _COUNTING_CHUNK_BYTES):
        tokens = _tokenize(chunk["text"])
        indices = (
            pc.index_in(tokens.vocabulary, score_table["token"])
            .fill_null(len(score_table))
            .to_numpy()[tokens.codes]
        )
        is_rare = indices == len(score_table)
        rare_tokens = tokens.vocabulary.take(tokens.codes[is_rare])
        rare_tokens = pa.ListArray.from_arrays(
            counts_to_offsets(is_rare)[tokens.offsets], rare_tokens
        )
        sums = {
            name: np.add.reduceat(values[name][indices], tokens.offsets[:-1])
            for name in _SUM_COLUMNS
        }
        columns = {
            "doc_id": chunk["doc_id"],
            "held_out": chunk["held_out"],
            "n_tokens": tokens.counts,
        }
        yield pa.record_batch(
            columns | {"rare": pc.binary_join(rare_tokens, " ")} | sums
        )

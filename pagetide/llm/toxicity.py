"""Toxicity classifier: logistic regression on hashed word features, trained with FTRL-Proximal (McMahan et al., 2013).

Features are unigrams, bigrams and skip-grams (word pairs with a gap between them). Per-feature learning rates let
the model learn a rare insult from a few examples, and L1 regularization holds each weight at exactly zero until
enough evidence accumulates. The model stores only the non-zero weights.

During training, each feature is scaled by its log-count ratio between the classes (Wang and Manning, 2012). This
concentrates weight on the few discriminative words in a toxic text instead of hundreds of harmless ones.

Tasks train in parallel, each on one shard of the examples, and their weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.corpus import doc_id, stored, select_texts, text_or_empty
from pagetide.llm.words import Words, mix64, text_slices
from pagetide.operators.keyed import MAX_BROADCAST_ROWS
from pagetide.session import CountedDataFrame, register_module_by_value, spread

register_module_by_value(__name__)

# Feature values are scaled down in texts with more features than this, so length alone cannot produce a high score.
_TYPICAL_FEATURE_COUNT = 300
# Lower bound on each class's share of all feature occurrences, even in a shard with no examples of that class.
_MIN_SHARE = 1e-4
# No shrinkage is applied to a feature's scale once its absolute log-odds ratio reaches this threshold.
_INFORMATIVE_LOG_ODDS = 2
_BLOCK_BUCKETS = 1 << 16


@dataclass(frozen=True)
class Features:
    """Extracts hashed features from text, ignoring case and punctuation.

    Attributes:
        bits: Use ``2 ** bits`` hash buckets, which bounds the model size. Bucket 0 is the intercept.
        max_skip: Maximum number of words skipped in a skip-gram.
        pair_value: Feature value of a word pair, relative to 1 for a unigram. Pairs are numerous and mostly noise.
    """

    bits: int = 22
    max_skip: int = 1
    pair_value: float = 0.25

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse vector for each non-null text: its distinct bucket indices and their values."""
        for chunk in text_slices(texts):
            words = Words.of(
                pc.replace_substring_regex(
                    pc.utf8_lower(texts[chunk]), r"[^\pL\pM\pN ]+", " "
                )
            )
            keys = np.sort(np.concatenate(list(self._keys(words))))
            keys = keys[np.diff(keys >> 1, prepend=-1) > 0]
            buckets = ((keys >> 1) & ((1 << self.bits) - 1)).astype(np.int32)
            starts = np.flatnonzero(buckets == 0)
            counts = np.diff(starts, append=len(keys))
            length_norm = (
                _TYPICAL_FEATURE_COUNT / np.maximum(counts, _TYPICAL_FEATURE_COUNT / 10)
            ) ** 0.25
            values = (
                np.array([1, self.pair_value])[keys & 1]
                * np.repeat(length_norm, counts)
            ).astype(np.float32)
            values[starts] = 1
            yield from zip(np.split(buckets, starts[1:]), np.split(values, starts[1:]))

    def _keys(self, words: Words) -> Iterator[np.ndarray]:
        """Yield features packed into integer keys that sort by text, then by bucket, with unigrams before pairs."""

        def pack_keys(
            text_indices: np.ndarray, hashes: np.ndarray, is_pair: int
        ) -> np.ndarray:
            buckets = np.maximum(hashes >> (64 - self.bits), 1).view(np.int64)
            return (((text_indices << self.bits) | buckets) << 1) | is_pair

        text_indices = words.owners()
        hashes = words.hashes()
        yield np.arange(len(words.counts)) << (self.bits + 1)
        yield pack_keys(text_indices, hashes, 0)
        for gap in range(1, self.max_skip + 2):
            pair_hashes = mix64(hashes[:-gap] + np.uint64(gap)) ^ hashes[gap:]
            yield pack_keys(text_indices[gap:], pair_hashes, 1)[
                text_indices[gap:] == text_indices[:-gap]
            ]


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    Attributes:
        prior_examples: Pseudo-count of average examples used to smooth each feature's scale. Capped at the square
            root of the number of real examples so that the prior does not dominate them.
    """

    alpha: float = 2.0
    beta: float = 0.4
    l1: float = 1.0
    l2: float = 0.05
    epochs: int = 4
    prior_examples: float = 10.0

    def fit(
        self,
        examples: list[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        num_buckets: int,
    ) -> np.ndarray:
        """Train on one task's examples for ``epochs`` passes and return ``num_buckets`` weights.

        The intercept is initialized to the log-odds of the labels, so a text with no evidence scores the base rate.
        """
        base_log_odds = np.float32(
            math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
        )
        scales = self._scales(examples, labels, num_buckets)
        z_acc = np.zeros(num_buckets, np.float32)
        n_acc = np.zeros(num_buckets, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                buckets, values = examples[i]
                values = values * scales[buckets]
                z = z_acc[buckets]
                n = n_acc[buckets]
                weights = self._weights(z, n)
                gradient = (
                    _sigmoid(base_log_odds + weights @ values) - labels[i]
                ) * values
                n_acc[buckets] = new_n = n + gradient**2
                z_acc[buckets] = (
                    z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
                )
        weights = np.zeros(num_buckets, np.float32)
        active = np.flatnonzero((z_acc > self.l1) | (z_acc < -self.l1))
        weights[active] = self._weights(z_acc[active], n_acc[active]) * scales[active]
        weights[0] += base_log_odds
        return weights

    def _scales(
        self,
        examples: list[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        num_buckets: int,
    ) -> np.ndarray:
        """Compute each feature's scale: its absolute smoothed log-odds ratio of toxicity relative to all features.

        Small values are mostly noise, so they are shrunk quadratically toward zero.
        """
        counts = np.zeros((2, num_buckets), np.float32)
        for (buckets, _), label in zip(examples, labels):
            counts[int(label)][buckets] += 1
        toxic_share = ((counts[1].sum() + 1) / (counts.sum() + 2)).clip(
            _MIN_SHARE, 1 - _MIN_SHARE
        )
        scales = np.empty(num_buckets, np.float32)
        prior = min(self.prior_examples, math.sqrt(len(labels)))
        for start in range(0, num_buckets, _BLOCK_BUCKETS):
            clean_counts, toxic_counts = counts[:, start : start + _BLOCK_BUCKETS]
            log_ratios = np.abs(
                np.log(
                    (toxic_counts / toxic_share + prior)
                    / (clean_counts / (1 - toxic_share) + prior)
                )
            )
            scales[start : start + _BLOCK_BUCKETS] = log_ratios * np.minimum(
                log_ratios / _INFORMATIVE_LOG_ODDS, 1
            )
        scales[0] = 1
        return scales

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model that stores the non-zero weights and their bucket indices."""

    features: Features
    buckets: np.ndarray
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a non-null text is toxic. An empty text is scored by the intercept alone."""
        features = self.features
        broadcast_weights = spark.sparkContext.broadcast((self.buckets, self.weights))

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(1 << features.bits, np.float32)
            weights.put(*broadcast_weights.value)
            for texts in batches:
                margins = [
                    np.sum(weights[buckets] * values, dtype=float)
                    for buckets, values in features.of(texts)
                ]
                yield pa.array(_sigmoid(np.array(margins)))

        return F.arrow_udf(score_batches, "double")(text)


def train(
    docs: DataFrame,
    labels: DataFrame,
    features: Features = Features(),
    learner: FtrlConfig = FtrlConfig(),
    max_examples: int = 50_000,
    shard_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` that ``labels`` marks as ``toxic`` (1) or non-toxic (0).

    Null labels and labels with no matching document are ignored. Conflicting labels resolve to toxic. With no
    training examples, the model predicts non-toxic for every text.

    Args:
        max_examples: If more documents are labelled, downsample to roughly this many using a hash of the id.
        shard_bytes: Target size of the training text per task, in bytes.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy(doc_id())
        .agg(F.expr("max(int(int(toxic) > 0)) AS toxic"))
    )
    doc_labels = CountedDataFrame.of(
        doc_labels.join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
    )
    sampled = doc_labels.rows.filter(
        f"pmod(xxhash64(doc_id), {max(doc_labels.size, 1)}) < {max_examples}"
    )
    can_broadcast = min(doc_labels.size, max_examples) <= MAX_BROADCAST_ROWS
    examples = docs.select(doc_id(), text_or_empty()).join(
        F.broadcast(sampled) if can_broadcast else sampled, "doc_id"
    )
    examples = stored(
        examples.distinct().withColumn("bytes", F.octet_length("text") + 1)
    )
    num_shards = math.ceil(
        examples.selectExpr("coalesce(sum(bytes), 0)").first()[0] / shard_bytes
    )
    if num_shards == 0:
        return ToxicityModel(features, np.array([0]), np.array([-np.inf]))

    def fit_shard(shard: pa.Table) -> pa.Table:
        vectors = [
            vector for texts in shard["text"].chunks for vector in features.of(texts)
        ]
        order = pc.sort_indices(
            shard, [("doc_id", "ascending"), ("text", "ascending")]
        ).to_numpy()
        is_toxic = shard["toxic"].to_numpy().astype(np.float32)
        weights = learner.fit(
            [vectors[row] for row in order], is_toxic[order], 1 << features.bits
        )
        buckets = np.flatnonzero(weights)
        return pa.table(
            {"bucket": buckets, "weight": weights[buckets].astype(float) * len(shard)}
        )

    sharded = examples.withColumn(
        "shard", F.expr(f"pmod(xxhash64(1, doc_id), {num_shards})")
    )
    sharded = sharded.repartitionById(num_shards, F.col("shard").cast("int")).groupBy(
        "shard"
    )
    weight_sums = (
        sharded.applyInArrow(fit_shard, "bucket long, weight double")
        .groupBy("bucket")
        .sum("weight")
        .toArrow()
    )
    return ToxicityModel(
        features,
        weight_sums[0].to_numpy(),
        weight_sums[1].to_numpy() / examples.count(),
    )


def score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row on its text alone. Returns ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= threshold)."""
    scored = select_texts(docs).select(
        "doc_id", model.score(docs.sparkSession, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return spread(docs).filter(
        model.score(docs.sparkSession, text_or_empty()) < threshold
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))

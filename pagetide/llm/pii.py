"""Detect personal data (PII) in text using weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

1. A single pass over the texts finds candidate spans, and the :mod:`~pagetide.llm.pii_labelers` vote on each.
2. Spark counts each vote combination across the corpus. From the agreement between labelers,
   expectation-maximisation estimates each labeler's reliability and each combination's probability of being PII.
3. Those probabilities are the soft labels for a logistic classifier, which also uses a span's shape and context
   as features, so it can decide cases where the labelers abstain or disagree.
"""

from __future__ import annotations

import itertools
import json
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pagetide.llm.corpus import stored, select_texts
from pagetide.llm.pii_labelers import PII_KINDS, LABELERS, PiiKind
from pagetide.llm.spans import sort_spans
from pagetide.llm.words import counts_to_offsets, text_slices
from pagetide.session import register_module_by_value

register_module_by_value(__name__)

# All vote combinations. A *ballot* is the integer id of a (PII kind, vote combination) pair.
_VOTE_COMBINATIONS = list(itertools.product((-1, 0, 1), repeat=len(LABELERS)))

# Prior reliability of each labeler, and the prior's strength as a pseudo-count of candidates.
_PRIOR_RELIABILITY = (0.9, 0.8, 0.75)
_PRIOR_WEIGHT = 20
# Labelers are assumed to be better than chance but never perfect.
_RELIABILITY_RANGE = (0.65, 0.99)
# Class prior for a candidate with no votes. Fixed: learnt on a clean corpus, it would be too low for votes to overcome.
_PREVALENCE = 0.4

_FEATURE_BUCKETS = 1 << 14
_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "is_base": pa.bool_(),
            "ballot": pa.int32(),
            "features": pa.list_(pa.int32()),
        }
    )
)


class LabelModel(NamedTuple):
    """Parameters estimated by expectation-maximisation, per PII kind.

    Attributes:
        reliability: For each labeler, the fraction of its votes that are correct.
        posterior: For each vote combination, the probability that the candidate is PII.
    """

    reliability: np.ndarray
    posterior: np.ndarray


class PersonalData(NamedTuple):
    """The result of :func:`find_personal_data`.

    Attributes:
        documents: Each row's ``doc_id`` and ``spans`` ``(kind, start, end, is_base, probability)``, sorted by start.
        reliability: Estimated reliability by PII kind and labeler.
    """

    documents: DataFrame
    reliability: dict[str, dict[str, float]]


def find_personal_data(
    docs: DataFrame, threshold: float = 0.5, examples_per_ballot: int = 1_000
) -> PersonalData:
    """Find the PII spans in each text. Use :func:`pagetide.llm.spans.redact_spans` to redact them.

    Well-formed email addresses, IP addresses, card numbers and international phone numbers are *base* spans, which
    are always reported. The classifier adds other candidates whose probability exceeds ``threshold``. Spans of
    different kinds may overlap. Null and empty texts have no spans, and duplicate rows get identical spans.

    Args:
        examples_per_ballot: Approximate cap on the classifier's training examples per PII kind and vote
            combination. The label model uses all candidates.
    """
    candidates_udf = F.arrow_udf(_find_candidates, from_arrow_type(_CANDIDATES_TYPE))
    scanned = stored(
        select_texts(docs).select("doc_id", candidates_udf("text").alias("candidates"))
    )
    candidates = scanned.selectExpr("doc_id", "inline(candidates)")

    counts = np.zeros((len(PII_KINDS), len(_VOTE_COMBINATIONS)))
    for ballot, count in candidates.groupBy("ballot").count().collect():
        counts.flat[ballot] = count
    model = fit_label_model(counts)

    sample_key = F.pmod(
        F.xxhash64("doc_id", "start", "features"),
        _array_literal(counts)[F.col("ballot")].cast("long"),
    )
    examples = (
        candidates.where(sample_key < examples_per_ballot)
        .select("ballot", "features")
        .distinct()
        .toArrow()
    )
    weights = _array_literal(_fit_classifier(examples, model.posterior.ravel()))

    def score_span(candidate: Column) -> Column:
        margin = F.aggregate(
            candidate["features"], F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return candidate.dropFields("ballot", "features").withField(
            "probability", 1 / (1 + F.exp(-margin))
        )

    spans = F.filter(
        F.transform("candidates", score_span),
        lambda span: span.is_base | (span.probability > threshold),
    )
    documents = scanned.select(
        "doc_id", sort_spans(spans, [kind.name for kind in PII_KINDS]).alias("spans")
    )
    by_kind = zip(PII_KINDS, model.reliability.tolist())
    return PersonalData(
        documents, {kind.name: dict(zip(LABELERS, values)) for kind, values in by_kind}
    )


def fit_label_model(counts: np.ndarray, iterations: int = 200) -> LabelModel:
    """Fit the label model by expectation-maximisation on vote combination ``counts``, with one row per PII kind.

    Assumes that labeler errors are independent and that abstentions carry no information.
    """
    votes = np.array(_VOTE_COMBINATIONS)
    prior = np.array(_PRIOR_RELIABILITY)
    reliability = np.tile(prior, (len(counts), 1))
    for _ in range(iterations):
        posterior = _sigmoid(_logit(_PREVALENCE) + _logit(reliability) @ votes.T)
        positives = counts * posterior
        correct_votes = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        reliability = (correct_votes + _PRIOR_WEIGHT * prior) / (
            counts @ (votes != 0) + _PRIOR_WEIGHT
        )
        reliability = reliability.clip(*_RELIABILITY_RANGE)
    return LabelModel(reliability, posterior)


def _fit_classifier(
    examples: pa.Table, posterior: np.ndarray, l2: float = 2.0, iterations: int = 30
) -> np.ndarray:
    """Fit a logistic regression on soft labels, taking Newton steps on one feature column at a time.

    L2 regularisation shrinks each ballot's weight towards the label model's log-odds, and all others towards zero.
    """
    prior_weights = np.concatenate([_logit(posterior), np.zeros(_FEATURE_BUCKETS)])
    weights = prior_weights.copy()
    if len(examples):
        features = (
            pc.list_flatten(examples["features"]).to_numpy().reshape(len(examples), -1)
        )
        labels = posterior[examples["ballot"].to_numpy()]
        for _, column in itertools.product(range(iterations), features.T):
            gradient = np.bincount(
                column, _sigmoid(weights[features].sum(axis=1)) - labels, len(weights)
            )
            counts = np.bincount(column, minlength=len(weights))
            weights -= (
                (counts > 0)
                * (gradient + l2 * (weights - prior_weights))
                / (counts / 4 + l2)
            )
    return weights


def _find_candidates(texts: pa.Array) -> pa.Array:
    """Find each text's candidates. They never span lines, so only lines matching the ``sign`` prefilter are scanned."""
    results = []
    for batch_slice in text_slices(texts):
        split = pc.split_pattern(texts[batch_slice], "\n")
        lines = split.values
        parents = pc.list_parent_indices(split).to_numpy()
        first_lines = split.offsets.to_numpy()
        line_starts = counts_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
        matched = pc.indices_nonzero(
            pc.match_substring_regex(
                lines, "|".join(f"(?:{kind.sign})" for kind in PII_KINDS)
            )
        )
        candidates = [[] for _ in range(len(split))]
        for kind_idx, kind in enumerate(PII_KINDS):
            for line_idx in matched.filter(
                pc.match_substring_regex(lines.take(matched), kind.sign)
            ).to_pylist():
                line_offset = int(
                    line_starts[line_idx] - line_starts[first_lines[parents[line_idx]]]
                )
                candidates[parents[line_idx]] += _line_candidates(
                    kind_idx, kind, lines[line_idx].as_py(), line_offset
                )
        results.append(pa.array(candidates, _CANDIDATES_TYPE))
    return pa.concat_arrays(results)


def _line_candidates(
    kind_idx: int, kind: PiiKind, line: str, line_offset: int
) -> Iterator[tuple]:
    for match in regex.finditer(kind.candidates, line):
        start, end = match.span()
        words_before = re.findall(
            r"\w+", line[max(start - _CONTEXT_CHARS, 0) : start].lower()
        )[-_CONTEXT_WORDS:]
        words_after = re.findall(r"\w+", line[end : end + _CONTEXT_CHARS].lower())[:1]
        votes = kind.votes(match[0], words_before)
        ballot = kind_idx * len(_VOTE_COMBINATIONS) + _VOTE_COMBINATIONS.index(votes)
        shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", match[0]))
        raw_features = (
            shape,
            match[0][:3],
            match[0][-3:],
            words_before[-1:],
            words_before[-2:-1],
            words_after,
        )
        buckets = (
            zlib.crc32(repr((kind.name, *item)).encode()) % _FEATURE_BUCKETS
            for item in enumerate(raw_features)
        )
        features = [
            ballot,
            *(len(PII_KINDS) * len(_VOTE_COMBINATIONS) + bucket for bucket in buckets),
        ]
        yield kind.name, line_offset + start, line_offset + end, kind.is_base and votes[
            0
        ] > 0, ballot, features


def _array_literal(values: np.ndarray) -> Column:
    """Build an ``array<double>`` literal. Passing it as JSON takes one JVM call rather than one per value."""
    return F.from_json(F.lit(json.dumps(values.ravel().tolist())), "array<double>")


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))

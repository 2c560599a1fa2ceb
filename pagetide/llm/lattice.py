"""Segmentation lattices over the pieces of a subword vocabulary (Kudo, 2018).

Pieces are drawn independently, so a string's probability is the sum over its segmentations of the product of their
pieces' probabilities. The forward algorithm computes that sum in log space, vectorised across many strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import sentencepiece

from pagetide.llm.words import bounded_slices, counts_to_offsets, expand_group_indices
from pagetide.session import register_module_by_value

register_module_by_value(__name__)

# Zipf-Mandelbrot shift parameter, for vocabularies that store ranks instead of probabilities.
_RANK_SHIFT = 10
# Input bytes per lattice. A lattice uses on the order of a hundred times its input size in memory.
_LATTICE_BYTES = 128 << 10
_MAX_CHUNK_BYTES = 4 << 10


class Vocabulary:
    """Subword pieces in a trie over their UTF-8 bytes, with byte fallback so that any string can be segmented.

    Attributes:
        pieces: The pieces, with the word-start marker replaced by a space.
        log_probs: Their natural log-probabilities. Bytes without a score get the minimum score.
    """

    def __init__(self, scores: dict[bytes, float]):
        scores = (
            dict.fromkeys((bytes([byte]) for byte in range(256)), min(scores.values()))
            | scores
        )
        self.pieces = list(scores)
        self.longest_piece = max(map(len, scores))
        self.log_probs = np.array(list(scores.values()))
        self.log_probs -= np.logaddexp.reduce(self.log_probs)
        # Edge i leads to node i + 1. Edges are keyed by parent node and byte.
        prefixes = dict.fromkeys(
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
        )
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load the vocabulary from a SentencePiece model file.

        Unigram model scores are log-probabilities. BPE model scores are negated ranks, which are converted to
        probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            id_
            for id_ in range(len(model))
            if not any(is_special(id_) for is_special in special_checks)
        ]
        scores = np.array(model.get_score(ids), float)
        if (scores == scores.round()).all():
            scores = -np.log(np.minimum(-scores, len(model)) + _RANK_SHIFT)
        return cls(
            {
                piece.replace("▁", " ").encode(): score
                for piece, score in zip(model.id_to_piece(ids), scores)
            }
        )

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of every piece in ``data`` that is at most ``max_lengths[start]`` long."""
        results = []
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = self._edges.get_indexer(nodes * 256 + data[starts + length]) + 1
            length = length + 1
            piece_ids = self._piece_at[nodes]
            is_terminal = piece_ids >= 0
            results.append(
                (
                    starts[is_terminal],
                    np.full(is_terminal.sum(), length, np.int32),
                    piece_ids[is_terminal],
                )
            )
            can_extend = (nodes > 0) & (max_lengths[starts] > length)
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return tuple(map(np.concatenate, zip(*results)))


def log_likelihoods(
    vocabulary: Vocabulary, log_probs: np.ndarray, strings: Sequence[bytes]
) -> np.ndarray:
    """Return the natural log-likelihood of each non-empty string, marginalised over all its segmentations."""
    scores = np.zeros(len(strings))
    lengths = _lengths(strings)
    for batch_slice in bounded_slices(lengths, _LATTICE_BYTES):
        if lengths[batch_slice.start] > _LATTICE_BYTES:
            scores[batch_slice] = _windowed_log_likelihood(
                vocabulary, log_probs, strings[batch_slice.start]
            )
        else:
            lattice = _Lattice(vocabulary, strings[batch_slice])
            scores[batch_slice] = lattice.forward(log_probs[lattice.pieces])[
                lattice.last_nodes
            ]
    return scores


def _windowed_log_likelihood(
    vocabulary: Vocabulary, log_probs: np.ndarray, string: bytes
) -> float:
    """Compute a very long string's log-likelihood in windows, carrying scores past each boundary into the next."""
    carry_over = np.zeros(1)
    for start in range(0, len(string), _LATTICE_BYTES):
        lattice = _Lattice(
            vocabulary,
            [string[start : start + _LATTICE_BYTES + vocabulary.longest_piece]],
        )
        weights = np.where(
            lattice.places < _LATTICE_BYTES, log_probs[lattice.pieces], -np.inf
        )
        forward_scores = lattice.forward(weights, carry_over)
        carry_over = forward_scores[_LATTICE_BYTES:]
    return forward_scores[-1]


def expected_counts(
    vocabulary: Vocabulary,
    log_probs: np.ndarray,
    strings: Sequence[bytes],
    times: np.ndarray,
) -> np.ndarray:
    """Return the expected count of each piece, weighting each string by its frequency in ``times``.

    Strings longer than a few thousand bytes are split into independent chunks so the work can be vectorised.
    """
    chunks = [
        string[start : start + _MAX_CHUNK_BYTES]
        for string in strings
        for start in range(0, len(string), _MAX_CHUNK_BYTES)
    ]
    times = np.repeat(times, -(-_lengths(strings) // _MAX_CHUNK_BYTES))
    piece_counts = np.zeros(len(log_probs))
    for batch_slice in bounded_slices(_lengths(chunks), _LATTICE_BYTES):
        lattice = _Lattice(vocabulary, chunks[batch_slice])
        posteriors = lattice.arc_shares(log_probs[lattice.pieces])
        piece_counts += np.bincount(
            lattice.pieces,
            posteriors * times[batch_slice][lattice.owners],
            len(piece_counts),
        )
    return piece_counts


def _lengths(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, strings), np.int64, len(strings))


class _Lattice:
    """Lattice for a batch of non-empty strings, with a node per byte boundary and an arc per matching piece.

    Attributes:
        owners, places, pieces: For each arc, its string index, its start offset in that string, and its piece id.
        last_nodes: The final node of each string.
    """

    def __init__(self, vocabulary: Vocabulary, strings: Sequence[bytes]):
        lengths = _lengths(strings)
        string_indices, positions = expand_group_indices(lengths)
        data = np.frombuffer(b"".join(strings), np.uint8)
        starts, piece_lengths, self.pieces = vocabulary.matches(
            data, lengths[string_indices] - positions
        )
        self.owners = string_indices[starts]
        self.places = positions[starts]
        self._tails = starts + self.owners
        self._heads = self._tails + piece_lengths
        node_offsets = counts_to_offsets(lengths + 1)
        self._first_nodes = node_offsets[:-1]
        self.last_nodes = node_offsets[1:] - 1

    def forward(
        self, weights: np.ndarray, carried: Sequence[float] = (0.0,)
    ) -> np.ndarray:
        """Return the log of the total weight of all paths to each node. ``carried`` initialises the leading nodes."""
        scores = self._only(self._first_nodes)
        scores[: len(carried)] = carried
        return _propagate_scores(scores, self._tails, self._heads, weights, self.places)

    def arc_shares(self, weights: np.ndarray) -> np.ndarray:
        """Return each arc's posterior probability given its string, using the forward-backward algorithm."""
        forward = self.forward(weights)
        end_nodes = self.last_nodes[self.owners]
        backward = _propagate_scores(
            self._only(self.last_nodes),
            self._heads,
            self._tails,
            weights,
            end_nodes - self._heads,
        )
        return np.exp(
            forward[self._tails] + weights + backward[self._heads] - forward[end_nodes]
        )

    def _only(self, nodes: np.ndarray) -> np.ndarray:
        scores = np.full(self.last_nodes[-1] + 1, -np.inf)
        scores[nodes] = 0.0
        return scores


def _propagate_scores(
    reached: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    distances: np.ndarray,
) -> np.ndarray:
    """Propagate log scores along arcs in order of source distance. Arcs at the same distance never share a target."""
    order = np.argsort(
        distances.astype(np.min_scalar_type(distances.max())), kind="stable"
    )
    for start, stop in pairwise(counts_to_offsets(np.bincount(distances)).tolist()):
        arcs = order[start:stop]
        nodes = targets[arcs]
        reached[nodes] = np.logaddexp(
            reached[nodes], reached[sources[arcs]] + weights[arcs]
        )
    return reached

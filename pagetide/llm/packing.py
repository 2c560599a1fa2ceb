"""Pack document pieces into training sequences with best-fit vector bin packing (Panigrahy et al., 2011).

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its squared piece
lengths. Pieces are placed in descending order of length. Each goes into the open sequence that satisfies all three
limits and is left with the smallest weighted norm of residual capacities.

Pieces are hash-partitioned into shards, which are packed in parallel. Each shard therefore has the corpus's length
distribution, and wastes little more than one partially filled sequence.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.corpus import shuffle_partitions, stored
from pagetide.llm.tokenizing import tokenize_and_split
from pagetide.session import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class Capacity:
    """Capacity limits for one sequence.

    Attributes:
        attention: Maximum sum of squared piece lengths. Defaults to the cost of one full-length piece.
        weights: Weights of the residual token, document and attention capacities when comparing sequences.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    @property
    def limits(self) -> tuple[int, int, int]:
        """The token, document and attention limits."""
        return self.tokens, self.documents, self.attention or self.tokens**2

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens."""
        return min(self.tokens, math.isqrt(self.limits[2]))

    def best_fit(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence index and offset. ``lengths`` must be sorted in descending order."""
        if lengths[0] > self.longest_piece:
            raise ValueError(
                f"a piece of {lengths[0]} tokens fits no sequence; cut at {self.longest_piece}"
            )
        limits = np.array(self.limits)
        scale = np.array(self.weights) / limits.astype(float) ** 2
        remaining = np.repeat(limits[:, None], len(lengths), axis=1)
        num_open = 0
        sequences, offsets = np.zeros((2, len(lengths)), np.int64)
        for piece_idx, length in enumerate(lengths.tolist()):
            demand = np.array([length, 1, length**2])
            candidates = np.flatnonzero(remaining[0, :num_open] >= length)
            residuals = remaining[:, candidates] - demand[:, None]
            fits = (residuals >= 0).all(axis=0)
            norms = scale @ np.square(residuals, dtype=float)
            best = candidates[fits][norms[fits].argmin()] if fits.any() else num_open
            sequences[piece_idx], offsets[piece_idx] = (
                best,
                self.tokens - remaining[0, best],
            )
            remaining[:, best] -= demand
            num_open = max(num_open, best + 1)
        return sequences, offsets


def pack(
    pieces: DataFrame, capacity: Capacity = Capacity(), shard_pieces: int = 8_192
) -> DataFrame:
    """Assign each piece ``(doc_id, piece, length, ...)`` a ``sequence_id`` and a contiguous ``offset`` within it.

    Every row, including duplicates, is packed exactly once. Existing columns with those two names are replaced.

    Args:
        shard_pieces: Approximate number of pieces packed together in one task.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = stored(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_no")
        )
    )
    num_shards = max(1, math.ceil(numbered.count() / shard_pieces))
    shard_expr = f"int(pmod(xxhash64(row_no), {num_shards})) AS shard"
    sharded = numbered.selectExpr(
        shard_expr, "row.length", "row.doc_id", "row.piece", "row"
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequences, offsets = capacity.best_fit(shard["length"].to_numpy())
        sequence_ids = sequences * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = sharded.selectExpr(
        "row", "bigint(shard) AS sequence_id", "bigint(shard) AS offset"
    ).schema
    shards = sharded.repartitionById(
        min(num_shards, shuffle_partitions(pieces.sparkSession)), "shard"
    ).groupBy("shard")
    return shards.applyInArrow(pack_shard, schema).select(
        "row.*", "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: Capacity = Capacity()
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, concatenated ``ids``, and its pieces' ``doc_ids`` and ``lengths``.

    See :func:`~pagetide.llm.tokenizing.tokenize_and_split` for how texts, including null and empty ones, are split.
    """
    packed = pack(
        tokenize_and_split(docs, tokenizer_file, capacity.longest_piece), capacity
    )
    sorted_pieces = F.expr(
        "sort_array(collect_list((offset, doc_id, length, ids))) AS pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    ids_expr = (
        "aggregate(pieces.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids"
    )
    return sequences.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.length AS lengths"
    )

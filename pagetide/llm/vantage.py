"""Find all pairs of 64-bit fingerprints within a Hamming distance using a vantage-point tree (Yianilos, 1993).

Each node splits its fingerprints at their median distance from a vantage point. By the triangle inequality, a query
at distance ``k`` from the other side of that boundary differs from every point there in at least ``k`` bits.

Over 64 bits this bound alone prunes little, since most distances are close to 32. Each level therefore measures
distance on a separate block of bits. Bounds on disjoint blocks are additive: a query starts with the maximum distance
as its budget (*slack*), each boundary crossing reduces the slack, and a branch is pruned when it goes negative. This
caps the number of crossings, so the number of visited nodes grows polynomially with depth rather than exponentially.

The top levels are built from a sample and partition the fingerprints into shards. Each fingerprint queries every
shard within its slack. Each shard's task builds the lower levels, where queries continue with their remaining slack.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagetide.llm.neighbours import search_cells, spanning_forest
from pagetide.llm.words import bounded_slices, counts_to_offsets, expand_group_indices
from pagetide.session import CountedDataFrame, register_module_by_value

register_module_by_value(__name__)

_LEAF_POINTS = 32
_MIN_SHARD_POINTS = 2_000
# Together, these two limit the sample used to build the top levels to about a million fingerprints.
_MAX_SHARD_LEVELS = 14
_SAMPLES_PER_SHARD = 64
# Batch sizes within a task: queries traversing the tree, and leaves being compared with a query.
_QUERY_BLOCK = 1_024
_LEAF_BLOCK = 32_768


class VantageTree:
    """A vantage-point tree built from ``points``. Each level measures distance on the bits of one of the ``masks``."""

    def __init__(self, points: np.ndarray, masks: Sequence[int]):
        self._levels = []
        node = np.zeros(len(points), np.int64)
        for level, mask in enumerate(masks):
            vantage = np.zeros(1 << level, np.uint64)
            vantage[node] = points
            distance = np.bitwise_count((points ^ vantage[node]) & np.uint64(mask))
            bins = mask.bit_count() + 1
            cum_counts = (
                np.bincount(node * bins + distance, minlength=bins << level)
                .reshape(-1, bins)
                .cumsum(axis=1)
            )
            radius = (
                np.abs(2 * cum_counts - cum_counts[:, -1:])
                .argmin(axis=1)
                .astype(np.int8)
            )
            self._levels.append((np.uint64(mask), vantage, radius))
            node = 2 * node + (distance > radius[node])

    def descend(
        self, points: np.ndarray, slack: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the point index, leaf index and remaining slack for every leaf within each point's slack."""
        query_idx = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        slack = np.broadcast_to(slack, len(points)).astype(np.int8)
        for mask, vantage, radius in self._levels:
            margin = (
                np.bitwise_count((points[query_idx] ^ vantage[node]) & mask).view(
                    np.int8
                )
                - radius[node]
            )
            remaining_slack = np.column_stack(
                [slack - np.maximum(margin, 0), slack - np.maximum(1 - margin, 0)]
            ).ravel()
            branch = np.flatnonzero(remaining_slack >= 0)
            query_idx = query_idx[branch >> 1]
            node = 2 * node[branch >> 1] + (branch & 1)
            slack = remaining_slack[branch]
        return query_idx, node, slack


def hamming_links(
    points: CountedDataFrame,
    max_distance: int,
    shard_points: int = 1_000_000,
    spanning: bool = True,
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct fingerprints in ``id`` that differ in at most ``max_distance`` bits.

    Args:
        shard_points: Target number of fingerprints per task. Does not affect the result.
        spanning: Return only enough edges to preserve the connected components. Otherwise return each close pair once.
    """
    min_shards = min(
        points.rows.sparkSession.sparkContext.defaultParallelism,
        points.size / _MIN_SHARD_POINTS,
    )
    shard_levels = min(
        _tree_depth(max(points.size / shard_points, min_shards)), _MAX_SHARD_LEVELS
    )
    masks = _disjoint_bit_masks(
        max(shard_levels, _tree_depth(points.size / _LEAF_POINTS))
    )

    sample_fraction = min(
        1.0, (_SAMPLES_PER_SHARD << shard_levels) / max(points.size, 1)
    )
    sample = (
        points.rows.filter(
            f"pmod(xxhash64(id), {1 << 40}) < {sample_fraction * (1 << 40)}"
        )
        .select("id")
        .toArrow()
    )
    top = VantageTree(np.sort(_fingerprints(sample)), masks[:shard_levels])

    ids = points.rows.select("id")
    route_schema = "cell long, id long, slack byte, at_home boolean"
    members, queries = (
        ids.mapInArrow(partial(_route_to_shards, top, slack), route_schema)
        for slack in (0, max_distance)
    )
    search = partial(_search_shard, masks[shard_levels:], max_distance, spanning)
    return search_cells(members, queries, search, "a long, b long", 2 * shard_points)


def _tree_depth(num_leaves: float) -> int:
    return math.ceil(math.log2(max(num_leaves, 1)))


def _disjoint_bit_masks(levels: int) -> list[int]:
    """Build one disjoint bit mask per level, widest first. Widths are odd so a median can split random points evenly."""
    width = (64 // max(levels, 1) - 1) | 1
    widths = [
        width + 2 * (level < (64 - width * levels) // 2) for level in range(levels)
    ]
    return [
        ((1 << width) - 1) << sum(widths[:level]) for level, width in enumerate(widths)
    ]


def _fingerprints(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["id"].to_numpy().view(np.uint64)


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + _QUERY_BLOCK]
        for batch in batches
        for start in range(0, len(batch), _QUERY_BLOCK)
    )


def _route_to_shards(
    top: VantageTree, slack: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to the shards within its slack."""
    for block in _query_blocks(batches):
        points = _fingerprints(block)
        query_idx, shard, remaining_slack = top.descend(points, slack)
        home_shard = top.descend(points, 0)[1][query_idx]
        # Either of two shards would find all edges between them, so pick one by parity to balance the load.
        should_route = (shard == home_shard) | (
            (shard > home_shard) == ((shard + home_shard) % 2 == 1)
        )
        routes = {
            "cell": shard,
            "id": points[query_idx].view(np.int64),
            "slack": remaining_slack,
            "at_home": shard == home_shard,
        }
        yield pa.record_batch(routes).filter(should_route)


def _search_shard(
    masks: Sequence[int],
    max_distance: int,
    spanning: bool,
    members: pa.RecordBatch,
    visitors: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pairs = _close_pairs(masks, max_distance, _fingerprints(members), visitors)
    return (
        pa.record_batch({"a": a, "b": b})
        for a, b in (spanning_forest(pairs) if spanning else pairs)
    )


def _close_pairs(
    masks: Sequence[int],
    max_distance: int,
    points: np.ndarray,
    visitors: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    tree = VantageTree(points, masks)
    leaf_ids = tree.descend(points, 0)[1]
    points = points[np.argsort(leaf_ids)]
    leaf_offsets = counts_to_offsets(np.bincount(leaf_ids, minlength=1 << len(masks)))
    # Read leaves in fixed-width windows so that a whole block can be compared in one vectorized operation.
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(points, (0, _LEAF_POINTS)), _LEAF_POINTS
    )
    windows_per_leaf = -(-np.diff(leaf_offsets) // _LEAF_POINTS)

    for block in _query_blocks(visitors):
        queries = _fingerprints(block)
        is_home_shard = block["at_home"].to_numpy(zero_copy_only=False)
        candidate_queries, candidate_leaves, _ = tree.descend(
            queries, block["slack"].to_numpy()
        )
        for chunk in bounded_slices(windows_per_leaf[candidate_leaves], _LEAF_BLOCK):
            candidate_idx, window_idx = expand_group_indices(
                windows_per_leaf[candidate_leaves[chunk]]
            )
            query_idx = candidate_queries[chunk][candidate_idx]
            leaf_idx = candidate_leaves[chunk][candidate_idx]
            starts = leaf_offsets[leaf_idx] + window_idx * _LEAF_POINTS
            hits = np.flatnonzero(
                np.bitwise_count(windows[starts] ^ queries[query_idx, None])
                <= max_distance
            )
            row, column = np.divmod(hits, _LEAF_POINTS)
            a = queries[query_idx[row]].view(np.int64)
            b = windows[starts[row], column].view(np.int64)
            is_new_pair = (starts[row] + column < leaf_offsets[leaf_idx[row] + 1]) & (
                ~is_home_shard[query_idx[row]] | (a < b)
            )
            if is_new_pair.any():
                yield np.stack([a[is_new_pair], b[is_new_pair]])

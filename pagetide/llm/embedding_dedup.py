"""Near-duplicate detection for embeddings within spherical k-means cells (based on Abbas et al., "SemDeDup", 2023).

Each vector is a *member* of the cell of its nearest centroid, its *home* cell. To find pairs that straddle a cell
boundary, it also probes every cell with a nearby boundary as a query (a *visitor*): if two vectors in different cells
are a chord distance ``c`` apart, one of them is within ``c / 2`` of the hyperplane between the two centroids.

The vectors within half the threshold angle of their centroid form the cell's *core*. By the triangle inequality any
two of them are linked, so they are counted instead of compared. Large near-duplicate groups thus take linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.corpus import partition_by_row_count
from pagetide.llm.neighbours import MAX_CELLS, search_cells, with_groups
from pagetide.llm.words import counts_to_offsets, expand_group_indices
from pagetide.operators.components import lowest_reachable
from pagetide.operators.keyed import salted_lookup
from pagetide.session import CountedDataFrame, checkpoint, register_module_by_value

register_module_by_value(__name__)

# The centroids are broadcast; this keeps them within 64 MB.
_MAX_CENTROID_VALUES = 1 << 23
# Per-task limits on member vector values held in memory and dot products computed per block.
_MAX_MEMBER_VALUES = 1 << 22
_BLOCK_PRODUCTS = 1 << 20
_SAMPLE_ROWS_PER_TASK = 20_000
# Safety margin that keeps bounds conservative under floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9

_DIGEST_COLUMNS = ["digest_low", "digest_high"]
_ASSIGNMENT_SCHEMA = "home int, in_core boolean, visits array<int>"


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.9,
    cells: int | None = None,
    sigmas: float = 4.0,
    sample_per_cell: int = 64,
    iterations: int = 4,
    max_cell_rows: int = 50_000,
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose cosine similarity, in double precision, is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (smallest id in the connected component) and ``kept`` (whether the row has that id).

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never linked; nor are vectors
    of different dimensions. Duplicate rows link to each other. A row with a null id is kept only if all ids in its
    group are null. Identical vectors are deduplicated before comparison. Other columns are ignored, and empty input
    produces empty output.

    Args:
        cells: Number of centroids to fit. Defaults to a quarter of the square root of the number of vectors.
        sigmas: Search margin beyond a cell boundary. In ``d`` dimensions a chord extends across a hyperplane by
            about ``1 / sqrt(d)`` of its length, and the search covers ``sigmas`` times that. Values of ``sqrt(d)``
            or more, such as ``math.inf``, guarantee full recall. No value produces a link below the threshold.
        sample_per_cell: Approximate number of training vectors per centroid. All vectors are still indexed.
        iterations: Number of k-means iterations over the sample.
        max_cell_rows: Larger cells are split across several tasks, without affecting the result.
    """
    prepared = _prepare_vectors(vectors)
    num_vectors, dim = prepared.selectExpr(
        "count(vector)", "coalesce(max(array_size(vector)), 1)"
    ).first()
    cells = max(
        1,
        min(
            cells or math.ceil(math.sqrt(num_vectors) / 4),
            MAX_CELLS,
            _MAX_CENTROID_VALUES // dim,
        ),
    )
    distinct = prepared.filter("vector IS NOT NULL").groupBy(*_DIGEST_COLUMNS)
    distinct = distinct.agg(
        *map(
            F.expr,
            ("first(vector) AS vector", "count(*) AS copies", "min(vec_id) AS first"),
        )
    )
    sample_fraction = min(1.0, cells * sample_per_cell / max(num_vectors, 1))
    sample = distinct.filter(
        f"pmod(digest_low, {1 << 40}) < {sample_fraction * (1 << 40)}"
    )
    centroids = vectors.sparkSession.sparkContext.broadcast(
        _fit_centroids(sample, cells, dim, threshold, iterations)
    )

    margin = (
        math.sqrt(max(2 - 2 * threshold, 0)) / 2 * min(1.0, sigmas / math.sqrt(dim))
    )
    core_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    assign_udf = F.arrow_udf(
        lambda batch: _assign_cells(centroids.value, margin, core_cosine, batch),
        _ASSIGNMENT_SCHEMA,
    )
    points = distinct.select(
        "*",
        F.monotonically_increasing_id().alias("id"),
        assign_udf("vector").alias("place"),
    )
    points = checkpoint(points.select("*", "place.*").drop("place"))
    edges = _find_links(
        points, threshold, max(1, min(max_cell_rows, _MAX_MEMBER_VALUES // dim))
    )
    return _build_group_report(prepared.drop("vector"), points, checkpoint(edges))


def _find_links(points: DataFrame, threshold: float, max_members: int) -> DataFrame:
    """Return edges from a point ``a`` to a point ``b`` in its group, with a partial count of ``a``'s ``links``."""
    payload = [
        "id",
        "copies",
        "vector",
        "size(vector) AS length",
        "home",
        "in_core",
        "visits",
    ]
    members = points.selectExpr("home AS cell", *payload)
    visitors = points.selectExpr("explode(visits) AS cell", *payload).withColumn(
        "visits", F.array().cast("array<int>")
    )
    edges = search_cells(
        members,
        visitors,
        partial(_find_cell_links, threshold),
        "a long, b long, links long",
        max_members,
    )

    core_points = points.filter("in_core")
    cores = F.broadcast(
        core_points.groupBy("home").agg(
            F.min("id").alias("b"), F.sum("copies").alias("core_rows")
        )
    )
    return edges.unionByName(
        core_points.join(cores, "home").selectExpr(
            "id AS a", "b", "core_rows - copies AS links"
        )
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Select each row's id, its vector (null if invalid) and a 128-bit digest for exact deduplication."""
    vector_type = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(embedding AS {vector_type}) AS values"
    )
    is_valid = (
        "forall(values, x -> abs(x) < double('inf')) AND exists(values, x -> x != 0)"
    )
    df = df.selectExpr("vec_id", f"IF({is_valid}, values, NULL) AS vector")
    return df.selectExpr(
        "*", "xxhash64(0, vector) AS digest_low", "xxhash64(1, vector) AS digest_high"
    )


def _build_group_report(
    df: DataFrame, points: DataFrame, edges: DataFrame
) -> DataFrame:
    degrees = edges.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    grouped = with_groups(
        points.select("id", *_DIGEST_COLUMNS, "copies", "first"),
        CountedDataFrame.stored(edges.filter("a != b")),
    )
    grouped = checkpoint(
        grouped.join(degrees, "id", "left").filter("copies > 1 OR links > 0")
    )
    component_ids = grouped.groupBy("group_id").agg(F.min("first").alias("leader"))
    report = salted_lookup(
        df, salted_lookup(grouped, component_ids, ["group_id"]), _DIGEST_COLUMNS
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
    )
    return report.selectExpr("*", "vec_id <=> component_id AS kept")


def _fit_centroids(
    sample: DataFrame, cells: int, dim: int, threshold: float, iterations: int
) -> np.ndarray:
    """Fit spherical k-means: tasks sum the unit vectors per cell, and the normalized totals become the centroids."""
    sample = partition_by_row_count(
        CountedDataFrame.of(sample.select("digest_high", "vector")),
        _SAMPLE_ROWS_PER_TASK,
    )
    seeds = (
        sample.orderBy("digest_high").limit(cells).toArrow()["vector"].combine_chunks()
    )
    centroids = (
        _deduplicate_seeds(_unit_vectors(seeds, dim), threshold)
        if len(seeds)
        else np.zeros((1, dim))
    )
    for _ in range(iterations):
        broadcast_centroids = sample.sparkSession.sparkContext.broadcast(centroids)
        partial_sums = sample.mapInArrow(
            partial(_sum_by_cell, broadcast_centroids), "place long, value double"
        )
        totals = (
            partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        )
        broadcast_centroids.destroy()
        sums = np.zeros(centroids.shape)
        sums.flat[totals["place"].to_numpy()] = totals["value"].to_numpy()
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _deduplicate_seeds(seeds: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near-duplicates of earlier seeds, so that a large near-duplicate group is not split across many cells."""
    first_links = [
        (block @ seeds.T >= threshold - _ROUNDING_TOLERANCE).argmax(axis=1)
        for block in _iter_blocks(seeds, len(seeds))
    ]
    return seeds[np.concatenate(first_links) == np.arange(len(seeds))]


def _sum_by_cell(
    centroids: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(centroids.value.shape)
    for batch in batches:
        for block in _iter_blocks(batch["vector"], max(sums.shape)):
            normalized = _unit_vectors(block, sums.shape[1])
            np.add.at(sums, (normalized @ centroids.value.T).argmax(axis=1), normalized)
    flat_indices = np.flatnonzero(sums)
    yield pa.record_batch({"place": flat_indices, "value": sums.flat[flat_indices]})


def _assign_cells(
    centroids: np.ndarray, margin: float, core_cosine: float, vectors: pa.Array
) -> pa.Array:
    """Assign each vector a home cell and the cells to probe within ``margin``. Core vectors skip their home cell."""
    assignments = []
    for block in _iter_blocks(vectors, max(centroids.shape)):
        cosines = _unit_vectors(block, centroids.shape[1]) @ centroids.T
        home = cosines.argmax(axis=1)
        max_cosine = cosines.max(axis=1)
        centroid_dists = np.sqrt(np.maximum(2 - 2 * centroids[home] @ centroids.T, 0))
        probe_mask = (
            max_cosine[:, None] - cosines
            <= margin * centroid_dists + _ROUNDING_TOLERANCE
        )
        in_core = max_cosine >= core_cosine
        probe_mask[in_core, home[in_core]] = False
        probes = pa.ListArray.from_arrays(
            counts_to_offsets(probe_mask.sum(axis=1)),
            probe_mask.nonzero()[1].astype(np.int32),
        )
        assignments.append(
            pa.record_batch(
                {"home": home.astype(np.int32), "in_core": in_core, "visits": probes}
            )
        )
    return pa.concat_batches(assignments).to_struct_array()


class _PointMetadata(NamedTuple):
    """Per-point metadata for a batch of vectors, as NumPy arrays."""

    id: np.ndarray
    copies: np.ndarray
    home: np.ndarray
    in_core: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _PointMetadata:
        return cls(
            *(batch[name].to_numpy(zero_copy_only=False) for name in cls._fields)
        )


def _find_cell_links(
    threshold: float, members: pa.RecordBatch, visitors: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare a cell's visitors to its members by blocked matrix multiplication. Yields one row per linked point.

    Each visitor gets an edge to its first matching member, and all members it matches are merged into one component.
    """
    member_meta = _PointMetadata.of(members)
    member_vectors = _unit_vectors(members["vector"], member_meta.length.max())
    members = members.drop_columns("vector")
    member_links = np.zeros(len(members), np.int64)
    root = np.arange(len(members))
    for batch in visitors:
        for block in _iter_blocks(
            batch.filter(np.isin(_PointMetadata.of(batch).length, member_meta.length)),
            max(member_vectors.shape),
        ):
            is_similar = (
                _unit_vectors(block["vector"], member_vectors.shape[1])
                @ member_vectors.T
                >= threshold
            )
            row_mask = is_similar.any(axis=1)
            columns = np.flatnonzero(is_similar.any(axis=0))
            if not row_mask.any():
                continue
            is_linked = is_similar[row_mask][:, columns] & _unique_pair_mask(
                block.filter(row_mask), members.take(columns)
            )
            visitor_meta = _PointMetadata.of(block.filter(row_mask))
            first_match = columns[is_linked.argmax(axis=1)]
            visitor_idx, member_idx = np.nonzero(
                is_linked & (root[first_match, None] != root[columns])
            )
            root = lowest_reachable(
                root[first_match[visitor_idx]], root[columns[member_idx]], len(root)
            )[root]
            member_links[columns] += visitor_meta.copies @ is_linked
            visitor_links = is_linked @ member_meta.copies[columns]
            yield pa.record_batch(
                {
                    "a": visitor_meta.id,
                    "b": member_meta.id[first_match],
                    "links": visitor_links,
                }
            ).filter(visitor_links > 0)
    yield pa.record_batch(
        {"a": member_meta.id, "b": member_meta.id[root], "links": member_links}
    ).filter(member_links > 0)


def _unique_pair_mask(visitors: pa.RecordBatch, members: pa.RecordBatch) -> np.ndarray:
    """Return a mask that deduplicates visitor-member pairs, since a pair can appear twice with its roles swapped."""
    visitor_meta = _PointMetadata.of(visitors)
    member_meta = _PointMetadata.of(members)
    cell = members["cell"][0].as_py()
    home_cells, home_idx = np.unique(visitor_meta.home, return_inverse=True)
    member_idx, probed_cells = (
        f(members["visits"]).to_numpy()
        for f in (pc.list_parent_indices, pc.list_flatten)
    )
    # A pair compared in both cells is counted in the cell with the higher index.
    is_reverse_probe = np.isin(probed_cells, home_cells) & (probed_cells > cell)
    counted_elsewhere = np.zeros((len(home_cells), len(members)), bool)
    counted_elsewhere[
        np.searchsorted(home_cells, probed_cells[is_reverse_probe]),
        member_idx[is_reverse_probe],
    ] = True
    is_canonical = (
        (visitor_meta.home[:, None] != cell)
        | member_meta.in_core
        | (visitor_meta.id[:, None] < member_meta.id)
    )
    return (
        is_canonical
        & ~counted_elsewhere[home_idx]
        & (visitor_meta.length[:, None] == member_meta.length)
    )


def _iter_blocks[Rows](rows: Rows, products_per_row: int) -> Iterator[Rows]:
    block_size = max(16, _BLOCK_PRODUCTS // products_per_row)
    return (
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    )


def _unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Zero-pad and L2-normalize vectors as doubles. They are rescaled first to avoid overflow and underflow."""
    matrix = np.zeros((len(vectors), dim))
    matrix[expand_group_indices(pc.list_value_length(vectors).to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

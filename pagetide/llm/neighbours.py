"""Shared helpers for near-duplicate search: route queries to index cells and group matches into connected components.

An index assigns each point to one cell as a *member* and lists the cells it must probe as a *query* (``is_visitor``).
A task holds one cell's members in memory and streams the queries against them. It emits a spanning forest of the
edges it finds, so a dense cluster costs one row per point rather than one row per pair.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.corpus import partition_by_row_count, shuffle_partitions
from pagetide.operators.components import connected_components, lowest_reachable
from pagetide.session import CountedDataFrame, register_module_by_value

register_module_by_value(__name__)

# Maximum number of cells per index, which bounds the broadcast table of oversized cells.
MAX_CELLS = 1 << 17

_LINKS_PER_TASK = 400_000
_HELD_LINKS = 1_000_000

CellSearch = Callable[
    [pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def search_cells(
    members: DataFrame,
    queries: DataFrame,
    search: CellSearch,
    schema: str,
    max_members: int,
) -> DataFrame:
    """Call ``search`` with the members and queries of each cell, and return the rows it yields.

    Both inputs have the same columns, including ``cell`` and ``id``. A cell with more than ``max_members`` is salted
    into slices by id hash, with its queries replicated to every slice, so each query-member pair occurs exactly once.
    """
    slice_counts = members.groupBy("cell").agg(
        F.ceil(F.count("*") / max_members).cast("int").alias("slices")
    )
    rows = members.withColumn("is_visitor", F.lit(False)).unionByName(
        queries.withColumn("is_visitor", F.lit(True))
    )
    rows = rows.join(
        F.broadcast(slice_counts.where("slices > 1")), "cell", "left"
    ).fillna(1, ["slices"])
    slices_expr = "IF(is_visitor, sequence(0, slices - 1), array(int(pmod(xxhash64(id), slices))))"
    salted = rows.selectExpr(
        *members.columns, "is_visitor", f"explode({slices_expr}) AS slice"
    )
    salted = salted.repartition(shuffle_partitions(rows.sparkSession), "cell", "slice")
    return salted.sortWithinPartitions("cell", "slice", "is_visitor").mapInArrow(
        partial(_search_slices, search), schema
    )


def _search_slices(
    search: CellSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members_key, members = None, None
    for (*slice_key, is_query), group in itertools.groupby(
        _split_by_group(batches), key=lambda item: item[0]
    ):
        group_batches = (batch for _, batch in group)
        if not is_query:
            members_key = slice_key
            members = pa.concat_batches(list(group_batches))
        elif slice_key == members_key:
            yield from search(members, group_batches)


def _split_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split sorted batches wherever the key ``(cell, slice, is_visitor)`` changes."""
    for batch in batches:
        keys = np.column_stack(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("cell", "slice", "is_visitor")
            ]
        )
        boundaries = 1 + np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))
        for start, stop in itertools.pairwise([0, *boundaries, len(batch)]):
            yield keys[start].tolist(), batch[start:stop]


def spanning_forest(links: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Reduce edge arrays of shape ``(2, n)`` to about one edge per id, preserving the connected components.

    Edges are buffered and compacted repeatedly. The buffer is flushed early only when the forest itself gets too large.
    """
    buffer, num_edges = [], 0
    for edges in links:
        buffer.append(edges)
        num_edges += edges.shape[1]
        if num_edges >= _HELD_LINKS:
            buffer = [_reduce_to_forest(buffer)]
            num_edges = buffer[0].shape[1]
            if num_edges >= _HELD_LINKS / 2:
                num_edges = 0
                yield buffer.pop()
    if num_edges:
        yield _reduce_to_forest(buffer)


def _reduce_to_forest(links: list[np.ndarray]) -> np.ndarray:
    codes, ids = pd.factorize(np.hstack(links).ravel())
    roots = ids[lowest_reachable(*codes.reshape(2, -1), len(ids))]
    return np.stack([ids, roots])[:, ids != roots]


def with_groups(points: DataFrame, links: CountedDataFrame) -> DataFrame:
    """Add ``group_id`` to ``points``: the representative ``id`` of each connected component of the edges ``(a, b)``."""
    components = connected_components(
        partition_by_row_count(links, _LINKS_PER_TASK)
    ).withColumnRenamed("node", "id")
    return points.join(components, "id", "left").selectExpr(
        *points.columns, "coalesce(component, id) AS group_id"
    )

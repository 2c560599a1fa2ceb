"""Near-duplicate detection with SimHash (Charikar, 2002), using :mod:`pagetide.llm.vantage` for the Hamming search."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.corpus import ROW_KEY, repeat_rows, row_key, stored, select_texts
from pagetide.llm.neighbours import with_groups
from pagetide.llm.vantage import hamming_links
from pagetide.operators.keyed import salted_lookup
from pagetide.session import CountedDataFrame, checkpoint, register_module_by_value

register_module_by_value(__name__)

_SEED = 42
_SHINGLE_BLOCK = 65_535


def simhash(text: Column, shingle_size: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text as a ``bigint``.

    A-Z are lowercased and the text is split on ASCII whitespace into space-joined shingles of ``shingle_size`` words,
    including duplicates. A shorter text forms a single shingle. A bit is set if it is set in the XXH64 hash of more
    than half of the shingles, so a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = (_fingerprint(text.as_py(), shingle_size) for text in texts)
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    return F.arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def _fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_size, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(block := np.fromiter(islice(hashes, _SHINGLE_BLOCK), np.uint64)):
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(block)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0]


def simhash_groups(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    shard_points: int = 1_000_000,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ in at most ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id), ``kept`` and the row key for each
    row. The search is exact, and fingerprints are deduplicated before it runs.

    Null and empty texts have fingerprint 0 and are linked like any other. ``kept`` flags the row with the group's
    smallest id and its exact duplicates. Null ids sort last, and ties on id are broken by a hash of the text.
    """
    fingerprints = select_texts(docs, *row_key("text")).withColumn(
        "id", simhash(F.col("text"), shingle_size)
    )
    fingerprints = stored(fingerprints.drop("text"))
    points = CountedDataFrame.of(
        fingerprints.groupBy("id").agg(
            F.min(F.struct(*ROW_KEY, "doc_id")).alias("first")
        )
    )
    components = checkpoint(
        with_groups(
            points.rows,
            CountedDataFrame.of(hamming_links(points, max_distance, shard_points)),
        )
    )
    representatives = components.groupBy("group_id").agg(F.min("first").alias("leader"))
    assignments = salted_lookup(
        components.select("id", "group_id"), representatives, ["group_id"]
    )
    return salted_lookup(fingerprints, assignments, ["id"]).selectExpr(
        "doc_id",
        "id AS fingerprint",
        "leader.doc_id AS component_id",
        "row_id = leader.row_id AND row_hash = leader.row_hash AS kept",
        *ROW_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per :func:`simhash_groups` group, preserving all columns."""
    retained_keys = (
        simhash_groups(docs, shingle_size, max_distance)
        .filter("kept")
        .select(*ROW_KEY)
        .distinct()
    )
    return repeat_rows(
        docs, row_key("text"), retained_keys.withColumn("copies", F.lit(1))
    )

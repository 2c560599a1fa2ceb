from itertools import combinations

import numpy as np
import pytest
import xxhash

from pagetide.llm import neighbours
from pagetide.llm.simhash import drop_near_duplicates, simhash_groups
from pagetide.llm.vantage import VantageTree, hamming_links
from pagetide.session import CountedDataFrame
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_df,
    sorted_rows,
    make_edge_case_documents,
    random_text,
    connected_components,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def make_clustered_fingerprints(seed):
    """Generate random fingerprints, neighbours of some at Hamming distances 1 to 7, and one dense cluster."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(0, 2**64, 1_500, np.uint64)
    base_points = np.concatenate([centres[:700], np.repeat(centres[-1], 1_000)])
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, rng.integers(1, 8), replace=False))
        for _ in base_points
    ]
    return np.unique(
        np.concatenate([centres, base_points ^ np.array(flip_masks, np.uint64)])
    )


@pytest.mark.parametrize(
    ("max_distance", "shard_points"), [(4, 50), (4, 100_000), (7, 300), (0, 300)]
)
def test_hamming_links_returns_each_pair_within_max_distance_once(
    spark, max_distance, shard_points
):
    points = make_clustered_fingerprints(max_distance)
    ids = points.view(np.int64).tolist()
    within_distance = np.triu(
        np.bitwise_count(points[:, None] ^ points) <= max_distance, 1
    )
    counted_df = CountedDataFrame.of(make_df(spark, [(id_,) for id_ in ids], "id long"))
    actual = hamming_links(
        counted_df, max_distance, shard_points, spanning=False
    ).collect()
    assert sorted(map(sorted, actual)) == sorted(
        sorted((ids[a], ids[b])) for a, b in zip(*np.nonzero(within_distance))
    )


@pytest.mark.parametrize(("held_links", "most_links"), [(50, 30_000), (5_000, 1_023)])
def test_spanning_forest_preserves_components_of_dense_graph(
    monkeypatch, held_links, most_links
):
    monkeypatch.setattr(neighbours, "_HELD_LINKS", held_links)
    edges = [
        (a, b) for a, b in combinations(range(1_024), 2) if (a ^ b).bit_count() == 2
    ]
    forest = np.hstack(
        list(
            neighbours.spanning_forest(
                iter(np.array_split(np.array(edges).T, 300, axis=1))
            )
        )
    )
    assert connected_components(range(1_024), forest.T) == connected_components(
        range(1_024), edges
    )
    assert forest.shape[1] <= most_links


def test_additive_distance_bounds_prune_most_leaves_of_deep_tree():
    points = np.random.default_rng(0).integers(0, 2**64, 500_000, np.uint64)
    tree = VantageTree(points, [0b111 << 3 * level for level in range(16)])
    assert len(tree.descend(points[:100], 4)[0]) / 100 < 0.025 * 2**16


def test_simhash_groups_match_brute_force(splitting_spark):
    texts = [
        random_text(seed, length)
        for seed, length in enumerate([1, 2, 3, 4, 5, 30, *[600] * 20])
    ]
    texts += [f"{texts[10]} {random_text(seed, seed % 12)}" for seed in range(60)]
    texts += [
        texts[11].upper(),
        texts[12].replace(" ", "\t\n"),
        "",
        " ",
        *[texts[13]] * 40,
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = connected_components(range(len(texts)), edges)
    actual = simhash_groups(
        make_df(splitting_spark, enumerate(texts)), shard_points=8
    ).collect()
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id, row.kept)
        for row in actual
    ) == [
        (
            doc_id,
            fingerprints[doc_id],
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in range(len(texts))
    ]


def test_handles_edge_case_rows(spark):
    actual = simhash_groups(make_edge_case_documents(spark)).collect()
    component_ids = [1, 1, 1, 4, 4, 4, 5, None, 1, 6, 7, 8]
    assert sorted_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == sorted_rows(
        (doc_id, reference_fingerprint(text), component_id)
        for (doc_id, text, _), component_id in zip(EDGE_CASE_ROWS, component_ids)
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    docs = make_edge_case_documents(spark)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_rows(row[:3] for row in deduped_df.collect()) == sorted_rows(
        EDGE_CASE_ROWS[n] for n in (0, 3, 6, 7, 9, 10, 11)
    )

import math

import numpy as np
import pytest

from pagetide.llm.embedding_dedup import embedding_groups
from tests.llm.samples import (
    make_df,
    sorted_rows,
    connected_components,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    return [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def collect_groups(spark, vectors, **options):
    return sorted(
        map(
            tuple,
            embedding_groups(
                make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), **options
            ).collect(),
        )
    )


def test_exact_search_matches_brute_force_with_skewed_group_split_across_tasks(
    splitting_spark,
):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(300, 8)))
    near_duplicates = [
        make_vectors_at_cosine(rng, np.tile(base[0], (70, 1)), cosine)
        for cosine in (0.93, 0.97, 0.99)
    ]
    vectors = np.concatenate(
        [base, *near_duplicates, np.tile(base[1], (100, 1)), 3 * base[:20]]
    )
    assert collect_groups(
        splitting_spark, vectors, cells=12, sigmas=math.inf, max_cell_rows=25
    ) == brute_force_groups(vectors)


def test_default_search_finds_pairs_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(2_000, 64)))
    vectors = np.concatenate(
        [
            base,
            make_vectors_at_cosine(rng, base[:1_000], 0.9001),
            make_vectors_at_cosine(rng, base[1_000:], 0.8999),
        ]
    )
    actual, expected = (
        np.array(rows)[:, 1]
        for rows in (
            collect_groups(spark, vectors, cells=100),
            brute_force_groups(vectors),
        )
    )
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.995


def test_counts_large_near_duplicate_group_without_pairwise_comparison(spark):
    embedding_expr = "transform(sequence(1, 16), n -> n + xxhash64(id, n) % 1000 / 5000D) AS embedding"
    actual = embedding_groups(
        spark.range(300_000).selectExpr("id AS vec_id", embedding_expr)
    )
    assert actual.groupBy("n_links", "component_id").count().collect() == [
        (299_999, 0, 300_000)
    ]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (None, [-1.0, 1.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, None]]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    actual = embedding_groups(
        with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA))
    )
    assert sorted_rows(actual.collect()) == sorted_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert embedding_groups(make_df(spark, rows, VECTORS_SCHEMA)).count() == len(rows)

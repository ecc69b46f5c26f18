"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from civitome.llm.collisions import CollisionIndex, LshConfig
from civitome.llm.neighbours import find_nearest_neighbours, compute_recall
from civitome.llm.queries import neighbour_report
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, collect_tuples


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    rows = []
    for query in query_ids:
        scored = sorted(
            (-math.fsum(vectors[query] * vectors[other]), other)
            for other in vectors
            if other != query
        )
        rows += [
            (query, rank, other, -score)
            for rank, (score, other) in enumerate(scored[:k], start=1)
        ]
    return rows


def test_report_has_exact_scores_and_high_recall(spark, sample_tables):
    rows = pq.read_table(f"{sample_tables.dir}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = sorted(collect_tuples(neighbour_report(spark, sample_tables.dir)))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in actual], rel=1e-12
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)


def test_multi_block_search_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(600, 12)) * rng.lognormal(size=(600, 1))
    matrix[::3] = 3 * matrix[0]
    vectors = make_embeddings_df(spark, list(enumerate(matrix.tolist())))
    queries = vectors.filter("vec_id < 210")
    exact_df = find_nearest_neighbours(
        queries, vectors, 5, hashing=None, block_rows=200
    )
    assert_same_rows(
        collect_tuples(exact_df),
        brute_force_knn(dict(enumerate(matrix)), range(210), 5),
    )
    assert (
        compute_recall(
            find_nearest_neighbours(queries, vectors, 5, block_rows=200), exact_df
        )
        >= 0.95
    )


def test_collision_threshold_prunes_candidates_with_high_recall():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(vectors, LshConfig())
    queries = rng.normal(size=(30, 64))
    hits = [
        np.isin(np.argsort(-vectors @ query)[:10], index.search(query, 10))
        for query in queries
    ]
    assert index.n_verified / len(queries) < 0.1 * len(vectors)
    assert np.mean(hits) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
        (5, [9.0, 9.0, 9.0]),
    ]
    vectors = make_embeddings_df(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)]
    )
    vectors = with_clashing_columns(vectors, "id", "vector", "score")
    neighbours_df = find_nearest_neighbours(
        vectors.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)"), vectors, 20
    )
    assert sorted(collect_tuples(neighbours_df)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    assert find_nearest_neighbours(vectors, vectors.limit(0), 20).collect() == []

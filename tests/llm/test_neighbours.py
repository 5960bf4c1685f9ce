import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_rows, create_df
from tillhouse.llm import queries
from tillhouse.llm.neighbours import build_index, search
from tillhouse.llm.pruned_graph import robust_prune

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall_at_k(rows, ids, vectors, k=10):
    vectors = np.array(vectors, np.float32).astype(np.float64)
    hits = []
    for query_id in {row[0] for row in rows}:
        distances = dict(
            zip(
                ids,
                np.sqrt(((vectors - vectors[ids.index(query_id)]) ** 2).sum(axis=1)),
            )
        )
        true_neighbours = sorted(
            set(ids) - {query_id}, key=lambda vec_id: (distances[vec_id], vec_id)
        )[:k]
        retrieved = [
            (score, vec_id)
            for row_query_id, _, vec_id, score in rows
            if row_query_id == query_id
        ]
        assert len(retrieved) == k and retrieved == sorted(
            (distances[vec_id], vec_id) for _, vec_id in retrieved
        )
        hits += [vec_id in true_neighbours for _, vec_id in retrieved]
    return np.mean(hits)


def test_pruning_prefers_diverse_directions_over_closer_points():
    points = np.array([[0.0, 0], [1, 0], [1.1, 0], [0, 3], [12, 0]])
    node = np.array([0])
    candidates = np.array([[4, 3, -1, 2, 1]])
    assert robust_prune(points, node, candidates, 3, alpha=1.0).tolist() == [[1, 3, -1]]
    assert robust_prune(points, node, candidates, 3, alpha=1.2).tolist() == [[1, 3, 4]]


def test_recall_with_tight_clusters_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = 20 * rng.normal(size=(12, 24))[rng.integers(0, 12, 4500)] + rng.normal(
        size=(4500, 24)
    )
    vectors[::3] = vectors[0]
    df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(df, shard_rows=1600, degree=16, beam=32)
    assert collect_rows(index.nodes.selectExpr("explode(ids)")) == [
        (vec_id,) for vec_id in range(4500)
    ]
    neighbours = collect_rows(
        search(index, df.filter("vec_id % 50 = 0"), beam=32, block_rows=40)
    )
    assert (
        len(neighbours) == 900
        and recall_at_k(neighbours, list(range(4500)), vectors) > 0.97
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = [
        (0, [1, 0]),
        (4, [1, 0]),
        (3, [1, 2]),
        (2, [1, -2]),
        (2, [1, -2]),
        (3, [9, 9]),
        (20, [1, 0, 0]),
    ]
    invalid = [
        (5, None),
        (6, []),
        (7, [0, -0.0]),
        (8, [1, None]),
        (9, [1, math.nan]),
        (10, [math.inf, 0]),
        (None, [1, 0]),
    ]
    df = with_conflicting_columns(create_df(spark, VECTORS_SCHEMA, valid + invalid))
    neighbours = search(build_index(df), df.filter("vec_id = 0 OR vec_id > 4"))
    assert collect_rows(neighbours) == [(0, 1, 4, 0.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    vectors = create_df(spark, VECTORS_SCHEMA, rows)
    assert search(build_index(vectors), vectors).isEmpty()


def test_query_has_high_recall(spark, medium_data):
    ids, vectors = zip(
        *queries.read_table(spark, medium_data, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    neighbours = collect_rows(queries.nearest_neighbours(spark, medium_data))
    assert {row[0] for row in neighbours} == {
        vec_id for vec_id in ids if vec_id % 100 == 0
    }
    assert recall_at_k(neighbours, ids, vectors) >= 0.95

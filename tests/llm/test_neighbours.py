import math

import numpy as np
import pytest

from tests.support import assert_rows_equal, read_parquet_rows, to_sorted_tuples
from wardflow.llm import neighbour_graph, queries
from wardflow.llm.graph_search import search
from wardflow.llm.neighbour_graph import build_graph
from wardflow.llm.recall import measure_recall
from wardflow.llm.vector_blocks import SLOT_BITS, deserialize_packets


@pytest.fixture(scope="module")
def vectors(table):
    schema = "vec_id long, embedding array<float>, node string, score string"
    return lambda rows: table(schema, (dict(vec_id=i, embedding=v) for i, v in rows))


def brute_force_knn(rows, query_ids, k):
    ids = np.array([i for i, _ in rows])
    values = np.array([v for _, v in rows], np.float64)
    for query_id in query_ids:
        scores = (values * values[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort([ids, -scores])[: k + 1] if ids[i] != query_id][
            :k
        ]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        )


def recall(result, exact_neighbours):
    actual_scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in to_sorted_tuples(result)
    }
    return np.mean(
        [
            math.isclose(actual_scores.get((q, i), math.inf), score)
            for q, _, i, score in exact_neighbours
        ]
    )


def test_small_input_returns_all_candidates_and_excludes_invalid_vectors(vectors):
    valid_rows = [(0, [1, 0]), (1, [2, 1]), (2, [2, 1]), (3, [2, -4]), (4, [-1, 0.5])]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    vectors_df = vectors(
        [
            *valid_rows,
            valid_rows[1],
            (5, [3]),
            (None, [9, 9]),
            *enumerate(invalid_vectors, 10),
        ]
    )
    expected = brute_force_knn([*valid_rows, (5, [3, 0])], range(6), 20)
    assert_rows_equal(search(build_graph(vectors_df), vectors_df), list(expected))


def test_returns_no_rows_without_valid_vectors(vectors):
    result = search(build_graph(vectors([(1, None)])), vectors([(2, [1.0])]))
    assert (result.columns, to_sorted_tuples(result)) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_recall_stays_high_across_blocks_with_varying_norms_and_duplicates(vectors):
    rng = np.random.default_rng(7)
    values = (rng.normal(size=(3_000, 16)) * rng.lognormal(0, 0.4, (3_000, 1))).astype(
        np.float32
    )
    values[::3] = values[0]
    rows = list(enumerate(values.tolist()))
    vectors_df = vectors(rows)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    graph = build_graph(vectors_df, degree=12, block_rows=400, max_task_bytes=30_000)
    result = search(graph, queries_df, k=10, beam=40, max_task_bytes=30_000)
    recall_at_k = recall(result, list(brute_force_knn(rows, range(0, 3_000, 10), 10)))
    assert recall_at_k > 0.95
    assert measure_recall(result, vectors_df, queries_df, k=10) == pytest.approx(
        recall_at_k
    )
    assert (
        0.45
        < measure_recall(result.filter("rank <= 5"), vectors_df, queries_df, k=10)
        <= 0.5
    )


def test_similar_vectors_share_a_block_and_descent_stops_on_convergence(
    vectors, monkeypatch
):
    def record_update_rate(blocks, original_fn=neighbour_graph._fresh_share):
        update_rates.append(original_fn(blocks))
        return update_rates[-1]

    rng, update_rates = np.random.default_rng(3), []
    monkeypatch.setattr(neighbour_graph, "_fresh_share", record_update_rate)
    values = rng.normal(size=(40, 16)).repeat(26, axis=0) + rng.normal(
        0, 0.05, (1_040, 16)
    )
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    graph = build_graph(vectors(enumerate(values.tolist())), degree=10, block_rows=130)
    assert update_rates[-1] <= 0.05 < min(update_rates[:-1])
    blocks = deserialize_packets(graph.blocks.toArrow())
    assert [len(block["links"]) for _, block in blocks] == [130] * 8
    assert (
        np.mean(
            [
                block["links"][:, :10] >> SLOT_BITS == block_id
                for block_id, block in blocks
            ]
        )
        > 0.7
    )


def test_nearest_neighbours_query_has_high_recall_and_exact_scores(spark, data_root):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_parquet_rows(data_root / "sf0.1", "embeddings")
    ]
    exact_neighbours = list(
        brute_force_knn(rows, [i for i, _ in rows if i % 20 == 0], 20)
    )
    result = queries.nearest_neighbours(spark, str(data_root / "sf0.1"))
    assert result.count() == len(exact_neighbours)
    assert recall(result, exact_neighbours) > 0.97

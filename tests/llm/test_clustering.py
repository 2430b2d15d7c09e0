import math

import numpy as np
import pytest

from tests.brute_force import sha256
from tests.support import assert_rows_equal, read_parquet_rows, to_sorted_tuples
from wardflow.llm import queries
from wardflow.llm.clustering import VectorPage, cluster_vectors


@pytest.fixture(scope="module")
def vectors(table):
    schema = "vec_id long, embedding array<double>, cluster string, page string"
    return lambda rows: table(schema, (dict(vec_id=i, embedding=v) for i, v in rows))


def reference_kmeans(rows, k, rounds=10, seed=0):
    """Run k-means with exact Python integers. Return (id, cluster, distance) rows and centroids."""
    points = [(i, [math.floor(1024 * x) for x in vector]) for i, vector in rows]
    shuffled_points = sorted(
        points, key=lambda p: (p[0] is None, sha256(f"{seed}:{p[0]}"), p[1])
    )
    centroids = [vector for _, vector in shuffled_points[:k]]

    def find_nearest_centroid(vector):
        distances = [sum((a - b) ** 2 for a, b in zip(vector, c)) for c in centroids]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        labels = [find_nearest_centroid(vector)[0] for _, vector in points]
        for cluster in set(labels):
            members = [
                vector for (_, vector), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return [(i, *find_nearest_centroid(vector)) for i, vector in points], centroids


@pytest.mark.parametrize("largest", [2, 128, 40_000])
def test_vector_page_round_trips_and_deduplicates_subvectors(largest):
    values = np.random.default_rng(0).choice([-largest, 0, largest], (500, 6))
    page = VectorPage.from_bytes(VectorPage.of(values, 2).to_bytes())
    assert len(page.entries) == 3 * 9
    assert np.array_equal(
        np.hstack(page.entries[page.offsets[:-1, None] + page.codes]), values
    )


@pytest.mark.parametrize(("block_dims", "n_partitions"), [(1, 1), (3, 5)])
def test_clusters_match_reference_with_ties_and_invalid_vectors(
    vectors, block_dims, n_partitions
):
    values = np.random.default_rng(1).integers(-3, 4, (300, 5)) / 1000
    values[::3] = values[0]
    valid_rows = [
        *enumerate(values.tolist()),
        (7, values[7].tolist()),
        (7, [0] * 5),
        (None, [0.5] * 5),
    ]
    invalid_vectors = [
        None,
        [],
        [1] * 4,
        [1] * 6,
        *([1, 1, 1, 1, x] for x in (None, math.nan, -math.inf)),
    ]
    vectors_df = vectors([*valid_rows, *enumerate(invalid_vectors, 1_000)]).repartition(
        n_partitions
    )
    result = cluster_vectors(vectors_df, k=6, width=5, rounds=4, block_dims=block_dims)
    expected, centroids = reference_kmeans(valid_rows, 6, rounds=4)
    assert_rows_equal(result.assignments, expected)
    distances_by_cluster = [
        [distance for _, label, distance in expected if label == i] for i in range(6)
    ]
    expected_centroids = [
        (i, centroids[i], len(distances), sum(distances))
        for i, distances in enumerate(distances_by_cluster)
    ]
    assert_rows_equal(result.centroids, expected_centroids)
    assert result.inertia == sum(map(sum, distances_by_cluster))


def test_handles_fewer_vectors_than_k_and_empty_cluster(vectors):
    result = cluster_vectors(vectors([(1, [1.0]), (2, [1.0])]), k=8, width=1)
    assert to_sorted_tuples(result.assignments) == [(1, 0, 0), (2, 0, 0)]
    assert to_sorted_tuples(result.centroids) == [(0, [1024], 2, 0), (1, [1024], 0, 0)]


def test_large_components_stay_exact_and_overflow_returns_null(vectors):
    rows = [
        (i, [x, 0.5 * i]) for i, x in enumerate([1e8, 1e8 + 1, -1e8, -1e8 - 3, 1e8 + 2])
    ]
    assert_rows_equal(
        cluster_vectors(vectors(rows), k=2, width=2).assignments,
        reference_kmeans(rows, 2)[0],
    )
    single_cluster = cluster_vectors(vectors(rows), k=1, width=2)
    assert (
        set(to_sorted_tuples(single_cluster.assignments, "distance")),
        single_cluster.inertia,
    ) == ({(None,)}, None)
    with pytest.raises(ValueError, match="smaller scale"):
        cluster_vectors(vectors([(1, [1e30])]), k=1, width=1)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_no_rows_without_valid_vectors(spark, root, vectors, rows):
    (root / "embeddings.parquet").write(vectors(rows))
    assert to_sorted_tuples(queries.centroid_clusters(spark, root.path)) == []


def test_centroid_clusters_query_matches_reference(spark, data_root):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_parquet_rows(data_root / "sf0.01", "embeddings")
    ]
    assignments, centroids = reference_kmeans(rows, 8, seed=3)
    inertias = [
        sum(distance for _, label, distance in assignments if label == i)
        for i in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (i, c, d, inertias[c], sum(inertias), digests[c]) for i, c, d in assignments
    ]
    result = queries.centroid_clusters(spark, str(data_root / "sf0.01"))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
    assert_rows_equal(result, expected)

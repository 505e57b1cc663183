import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.llm import jobs
from martwright.llm.centroids import CentroidGraph, fit_balanced_centroids
from martwright.llm.neighbours import IndexSettings, build_index, search
from tests.support import assert_rows_close, values


def embeddings(spark, rows):
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
        "embedding": pa.array([vector for _, vector in rows], pa.list_(pa.float64())),
    }
    extra_columns = dict.fromkeys(
        ["vector", "lists", "score", "rank"], pa.nulls(len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def brute_force(rows, is_query):
    for query_id, query in (row for row in rows if is_query(row[0])):
        neighbours = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        for rank, (score, vec_id) in enumerate(neighbours[:10], 1):
            yield query_id, rank, vec_id, score


def recall(results, ground_truth):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in ground_truth}
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in results}) / len(
        expected_pairs
    )


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(40, 12)) * 5
    return centers[rng.integers(40, size=count)] + rng.normal(size=(count, 12))


def test_posting_lists_stay_balanced_on_skewed_data():
    points = generate_clustered_vectors(6_000)
    points[:2_000] = points[0] + points[:2_000] / 100
    graph = CentroidGraph(fit_balanced_centroids(points, 60, seed=0))
    sizes = np.bincount(
        [list_ids[0] for list_ids in graph.lists_to_join(points, 1, 1.0)]
    )
    assert sizes.max() < 3 * 100


def test_only_boundary_vectors_are_replicated():
    graph = CentroidGraph(np.array([[0.0], [10.0], [30.0]]))
    assignments = graph.lists_to_join(np.array([[1.0], [5.1]]), replicas=3, ratio=1.1)
    assert [list_ids.tolist() for list_ids in assignments] == [[0], [1, 0]]


@pytest.mark.parametrize("ratio", [1.5, 2.5, math.inf])
def test_graph_search_finds_centroids_within_distance_ratio(ratio):
    centroids, query = np.split(np.random.default_rng(1).normal(size=(901, 8)), [900])
    distances = np.linalg.norm(centroids - query, axis=1)
    in_range = distances <= max(ratio * distances.min(), np.sort(distances)[7])
    probed = CentroidGraph(centroids).lists_to_probe(query[0], ratio)
    assert sorted(probed) == np.flatnonzero(in_range).tolist()


def test_graph_search_reaches_every_isolated_cluster():
    rng = np.random.default_rng(2)
    outliers = (
        np.repeat(rng.normal(size=(12, 64)), 3, axis=0) + rng.normal(size=(36, 64)) / 99
    )
    main_cluster = rng.normal(size=(400, 64)) / 4
    graph = CentroidGraph(rng.permutation(np.vstack([outliers, main_cluster])))
    for query in outliers + rng.normal(size=outliers.shape) / 20:
        nearest = np.linalg.norm(graph.centroids - query, axis=1).argmin()
        assert nearest in graph.lists_to_probe(query, 1.0)


def test_sharded_index_has_high_recall_with_few_probes_on_clustered_vectors(spark):
    rows = list(enumerate(generate_clustered_vectors(4_000).tolist()))
    df = embeddings(spark, rows)
    index = build_index(df, IndexSettings(shard_vectors=40, sample_values=12_000))
    results = search(index, df.filter("vec_id % 20 = 0")).collect()
    assert recall(results, brute_force(rows, lambda vec_id: vec_id % 20 == 0)) >= 0.95
    assert (
        sorted(values(index.postings, "vec_id")) == list(range(4_000))
        and index.recall >= 0.98
    )
    probe_counts = [
        index.graph.lists_to_probe(np.array(vector), index.ratio).size
        for _, vector in rows[:50]
    ]
    assert np.mean(probe_counts) < len(index.graph.centroids) / 4


def test_search_breaks_ties_by_lowest_id_and_ignores_invalid_rows(spark):
    valid_rows = list(enumerate([[1.0, 1.0]] * 40 + [[1.0, 2.0], [1.0, 1 + 1e-9]]))
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    df = embeddings(
        spark,
        [
            *valid_rows,
            *valid_rows[:3],
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 50),
        ],
    )
    expected = list(brute_force(valid_rows, lambda vec_id: True))
    assert_rows_close(search(build_index(df), df).collect(), expected)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_returns_all_candidates_for_small_input(spark, count):
    rows = [(i, [1.0, 2.0**i]) for i in range(count)]
    df = embeddings(spark, rows)
    expected = list(brute_force(rows, lambda vec_id: True))
    assert_rows_close(search(build_index(df), df).collect(), expected)


@pytest.mark.parametrize("data_set", ["sf0.01", "sf0.1"])
def test_job_meets_recall_target_on_unclustered_vectors(spark, data_sets, data_set):
    columns = pq.read_table(f"{data_sets[data_set]}/embeddings.parquet").to_pydict()
    rows = list(zip(columns["vec_id"], columns["embedding"]))
    ground_truth = list(brute_force(rows, lambda vec_id: vec_id % 100 == 0))
    results = jobs.nearest_neighbours(spark, data_sets[data_set]).collect()
    assert len(results) == len(ground_truth) and recall(results, ground_truth) >= 0.9

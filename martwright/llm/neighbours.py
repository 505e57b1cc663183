"""Approximate nearest neighbour search with balanced posting lists (Chen et al., NeurIPS 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are
replicated to several lists. A query traverses an in-memory centroid graph and probes only the lists
whose centroid distance is within a given ratio of the nearest centroid's. The ratio is tuned to the
smallest value at which sample queries reach the target recall against brute-force search. Oversized
lists are split into shards, all of which are probed.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from martwright.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from martwright.llm.tables import materialize_and_cleanup
from martwright.llm.tasks import map_values
from martwright.storage.scratch import temporary_tables

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_MATRIX_CELLS = 2**21

# Distance ratios to try when tuning; the last one probes every list.
_CANDIDATE_RATIOS = (*(1 + 0.002 * 1.1**step for step in range(90)), math.inf)


class IndexSettings(NamedTuple):
    """Configuration for building a vector index.

    Centroids are fitted on a sample of at most ``sample_values`` scalars (by default, 65,536
    vectors of 64 dimensions). ``trial_queries`` of the sampled vectors are used to tune the ratio
    for ``target_recall``. Each vector is assigned to up to ``replicas`` lists within
    ``boundary_ratio``. Each task compares about ``shard_vectors`` postings with as many queries.
    """

    neighbours: int = 10
    target_recall: float = 0.98
    replicas: int = 4
    boundary_ratio: float = 1.1
    shard_vectors: int = 8192
    sample_values: int = 2**22
    trial_queries: int = 256
    seed: int = 0


class VectorIndex(NamedTuple):
    """Materialized ``postings`` and search parameters. ``recall`` is measured on trial queries."""

    postings: DataFrame
    graph: CentroidGraph | None
    ratio: float
    recall: float
    settings: IndexSettings


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index all valid rows of a DataFrame with ``vec_id`` and ``embedding`` columns.

    A row is invalid if its id is null, or if its vector is null, is all zeros, contains a null or
    non-finite value, or differs from the most common length. Duplicate rows count once, and other
    columns are ignored. With no valid rows, the index is empty and searches return no results.
    """
    with temporary_tables():
        vectors = materialize_and_cleanup(
            _drop_excess_duplicates(_filter_valid_vectors(embeddings), settings),
            "vectors",
        )
        length_counts = vectors.groupBy(size("vector").alias("length")).count()
        most_common = length_counts.orderBy(desc("count"), "length").first()
        if most_common is None:
            return VectorIndex(vectors.limit(0), None, math.inf, 1.0, settings)
        dimensions, n_vectors = most_common
        vectors = vectors.filter(size("vector") == dimensions)

        shuffled = vectors.orderBy(xxhash64(lit(settings.seed), "vec_id", "vector"))
        sample = shuffled.limit(max(1, settings.sample_values // dimensions)).toArrow()
        n_lists = max(1, min(math.isqrt(n_vectors), sample.num_rows // 4))
        graph = CentroidGraph(
            fit_balanced_centroids(_to_matrix(sample), n_lists, settings.seed)
        )
        postings = materialize_and_cleanup(
            _assign_posting_lists(vectors, graph, settings),
            "postings",
            outlive_block=True,
        )
    ratio, recall = _tune_ratio(
        postings, graph, sample[: settings.trial_queries], settings
    )
    return VectorIndex(postings, graph, ratio, recall, settings)


def search(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision Euclidean distance, with ties broken by the smaller id.
    Vectors with the query's own id are excluded, and invalid queries return no rows. If several
    queries share an id, only the lexicographically smallest vector is used.
    """
    if index.graph is None:
        return _top_k_per_query(
            queries.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA),
            index.settings.neighbours,
        )
    graph = index.graph
    ratio = index.ratio
    settings = index.settings
    valid_queries = _filter_valid_vectors(queries).filter(
        size("vector") == graph.centroids.shape[1]
    )
    valid_queries = valid_queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    list_ids = map_values(
        [col("vector")],
        lambda query: graph.lists_to_probe(np.array(query), ratio),
        "array<long>",
    )
    probes = materialize_and_cleanup(
        valid_queries.withColumn("lists", list_ids), "probes"
    )
    postings = index.postings
    shard_counts, batch_counts = (
        _count_partitions_per_list(df, index) for df in (postings, probes)
    )

    def search_cell(cell_postings: pa.Table, cell_probes: pa.Table) -> pa.Table:
        return _nearest(cell_probes, cell_postings, settings.neighbours)

    cell_keys = ["list", "shard", "batch"]
    grouped_postings = _replicate_to_join_cells(
        postings, "shard", shard_counts, "batch", batch_counts
    ).groupBy(cell_keys)
    grouped_probes = _replicate_to_join_cells(
        probes, "batch", batch_counts, "shard", shard_counts
    ).groupBy(cell_keys)
    return _top_k_per_query(
        grouped_postings.cogroup(grouped_probes).applyInArrow(
            search_cell, _CANDIDATE_SCHEMA
        ),
        settings.neighbours,
    )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )
    is_finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_nonzero = exists("vector", lambda value: value != 0)
    return vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _drop_excess_duplicates(vectors: DataFrame, settings: IndexSettings) -> DataFrame:
    """Keep only the ``neighbours + 1`` smallest ids for each distinct vector.

    Ties are broken by the smaller id, so further duplicates can never appear in a result. Spark
    drops most of them before the shuffle.
    """
    duplicate_rank = dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    ranked = vectors.withColumn("copy", duplicate_rank)
    return ranked.filter(col("copy") <= settings.neighbours + 1).drop("copy").distinct()


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.chunked_array(table["vector"]).combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(table.num_rows, -1)


def _assign_posting_lists(
    vectors: DataFrame, graph: CentroidGraph, settings: IndexSettings
) -> DataFrame:
    """Add a ``lists`` column with the posting list ids assigned to each vector."""
    batch_size = max(1, _MATRIX_CELLS // len(graph.centroids))

    def assign(column: pa.Array) -> pa.Array:
        matrix = _to_matrix(pa.table({"vector": column}))
        list_ids = []
        for batch in np.split(matrix, range(batch_size, len(matrix), batch_size)):
            list_ids += graph.lists_to_join(
                batch, settings.replicas, settings.boundary_ratio
            )
        return pa.array(list_ids, pa.list_(pa.int64()))

    return vectors.withColumn("lists", arrow_udf(assign, "array<long>")("vector"))


def _tune_ratio(
    postings: DataFrame,
    graph: CentroidGraph,
    trial_queries: pa.Table,
    settings: IndexSettings,
) -> tuple[float, float]:
    """Return the smallest ratio that meets the target recall on trial queries, and its recall."""
    trial_queries = trial_queries.take(np.arange(trial_queries.num_rows))

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _nearest(trial_queries, batch, settings.neighbours).to_batches()

    exact_neighbours = _top_k_per_query(
        postings.drop("lists").mapInArrow(search_brute_force, _CANDIDATE_SCHEMA),
        settings.neighbours,
    )
    ground_truth = postings.join(broadcast(exact_neighbours), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    ground_truth = ground_truth.agg(F.min("lists").alias("lists")).collect()
    queries_by_id = dict(
        zip(trial_queries["vec_id"].to_pylist(), _to_matrix(trial_queries))
    )

    def compute_recall(ratio: float) -> float:
        probed_lists = {
            query_id: set(graph.lists_to_probe(vector, ratio))
            for query_id, vector in queries_by_id.items()
        }
        hits = [
            not probed_lists[row.query_id].isdisjoint(row.lists) for row in ground_truth
        ]
        return sum(hits) / len(hits) if hits else 1.0

    ratio = _CANDIDATE_RATIOS[
        bisect_left(
            _CANDIDATE_RATIOS,
            settings.target_recall,
            hi=len(_CANDIDATE_RATIOS) - 1,
            key=compute_recall,
        )
    ]
    return ratio, compute_recall(ratio)


def _count_partitions_per_list(df: DataFrame, index: VectorIndex) -> np.ndarray:
    """Return the number of bounded-size partitions needed for each posting list's rows."""
    partition_counts = np.ones(len(index.graph.centroids), np.int32)
    for list_id, n_rows in df.select(explode("lists")).groupBy("col").count().collect():
        partition_counts[list_id] = math.ceil(n_rows / index.settings.shard_vectors)
    return partition_counts


def _replicate_to_join_cells(
    df: DataFrame,
    partition_col: str,
    partition_counts: np.ndarray,
    other_col: str,
    other_counts: np.ndarray,
) -> DataFrame:
    """Hash-partition each list's rows and replicate them to every partition of the other join side."""
    list_id = col("list").cast("int")
    return (
        df.select("vec_id", "vector", explode("lists").alias("list"))
        .withColumn(
            partition_col,
            pmod(F.hash("vec_id", "vector"), lit(partition_counts)[list_id]),
        )
        .withColumn(
            other_col, explode(sequence(lit(0), lit(other_counts)[list_id] - 1))
        )
    )


def _nearest(queries: pa.Table, vectors: pa.Table | pa.RecordBatch, k: int) -> pa.Table:
    """Return each query's exact ``k`` nearest neighbours among ``vectors``.

    Candidates are selected by matrix multiplication, with a tolerance for rounding error, and then
    rescored from element-wise differences.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and vectors.num_rows:
        ids = vectors["vec_id"].to_numpy()
        matrix = _to_matrix(vectors)
        query_ids = queries["vec_id"].to_numpy()
        query_matrix = _to_matrix(queries)
        tolerance = 1e-12 * (
            (matrix**2).sum(axis=1).max() + (query_matrix**2).sum(axis=1).max()
        )
        kth = min(k, ids.size) - 1
        batch_size = max(1, _MATRIX_CELLS // ids.size)
        batches = np.split(
            query_matrix, range(batch_size, len(query_matrix), batch_size)
        )
        distance_rows = (
            row for batch in batches for row in squared_distances(batch, matrix)
        )
        for query_id, query, approx_distances in zip(
            query_ids, query_matrix, distance_rows
        ):
            approx_distances[ids == query_id] = np.inf
            cutoff = np.partition(approx_distances, kth)[kth] + tolerance
            candidates = np.flatnonzero(
                (approx_distances <= cutoff) & (ids != query_id)
            )
            scores = np.sqrt(((matrix[candidates] - query) ** 2).sum(axis=1))
            top_k = np.lexsort((ids[candidates], scores))[:k]
            results.append(
                (np.full(top_k.size, query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates per query, deduplicating those found in multiple lists."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()

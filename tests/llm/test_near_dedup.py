import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import least, lit

from martwright.llm import crosscheck_sql, jobs
from martwright.llm.components import connected_components
from martwright.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from martwright.llm.sketches import Similarity, overlap_counts, union_sketch_counts
from martwright.llm.tables import skew_join_aggregate
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_matches_sql, collect_multiset, get_executed_plan


def brute_force(rows, shingle_size=5, threshold_pct=80):
    """Compute the expected clusters from the pairwise Jaccard similarity of word shingles."""
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
            if words
        }
        for words in tokenized
    ]
    clusters = [{index} for index in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    for (doc_id, _), shingles, cluster in zip(rows, shingle_sets, clusters):
        keep_id = min({rows[member][0] for member in cluster} - {None}, default=None)
        yield doc_id, len(shingles), keep_id, doc_id == keep_id


def test_matches_brute_force_near_threshold_with_small_chunks(spark):
    rng = random.Random(0)
    texts = [generate_text(120, "original")]
    for seed in range(150):
        texts.append(
            replace_random_words(rng.choice(texts[:12]), rng.randint(0, 4), seed)
        )
    texts += [
        f"{generate_text(40, 'boilerplate')} {generate_text(seed % 12, seed)}"
        for seed in range(60)
    ]
    rows = list(zip(rng.sample(range(1_000), len(texts)), texts))
    expected = collect_multiset(brute_force(rows))
    assert 20 < sum(row[3] for row in expected) < 150
    assert (
        collect_multiset(find_near_duplicates(documents(spark, rows), chunk_docs=16))
        == expected
    )


def test_matches_brute_force_on_edge_cases_and_threshold_boundary(spark):
    words = generate_text(104, "edge").split()
    rows = [
        *make_edge_case_rows(),
        (8, replace_random_words(generate_text(30_000, "long"), 50, 0)),
        *enumerate(map(" ".join, (words, words[:84], words[21:])), 10),
    ]
    result = collect_multiset(find_near_duplicates(documents(spark, rows)))
    assert result == collect_multiset(brute_force(rows))
    assert {(11, 80, 10, False), (12, 79, 12, True)} <= set(result)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    docs = documents(spark, make_edge_case_rows())
    deduplicated = drop_near_duplicates(docs)
    expected_dropped = collect_multiset(
        [(1, "Plain words, twice."), (None, "PLAIN words, twice."), (2**63 - 1, "A")]
    )
    assert deduplicated.columns == docs.columns
    assert (
        collect_multiset(deduplicated.select("doc_id", "text"))
        == collect_multiset(make_edge_case_rows()) - expected_dropped
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, data_sets):
    data_dir = data_sets["sf0.01"]
    assert_matches_sql(
        jobs.near_duplicates(spark, data_dir), crosscheck_sql.NEAR_DUPLICATES, data_dir
    )


def test_overlap_and_union_sketch_counts_match_set_operations():
    rng = random.Random(1)
    sets = [set(rng.sample(range(-40, 40), rng.randint(30, 70))) for _ in range(6)]
    arrays = [np.array(sorted(values)) for values in sets]
    overlaps = overlap_counts(arrays)
    for i, j in combinations(range(6), 2):
        common_values = sets[i] & sets[j]
        union_sketch = sorted(sets[i] | sets[j])[:16]
        assert overlaps[i, j] == len(common_values)
        shared_counts, sample_sizes = union_sketch_counts(
            arrays[i][:16], arrays[j][None, :16]
        )
        assert (shared_counts[0], sample_sizes[0]) == (
            len(common_values.intersection(union_sketch)),
            16,
        )


def test_rejects_sketch_too_small_to_prune_candidates():
    with pytest.raises(ValueError, match="too small"):
        Similarity(threshold=0.3, sketch_size=16)


def test_connected_components_maps_path_and_star_graphs_to_min_node(spark):
    path = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((9_999, leaf) for leaf in range(1_000, 1_200)),
        (500, 500),
    ]
    components = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    star_component = dict.fromkeys([*range(1_001, 1_200), 9_999], 1_000)
    assert components == dict.fromkeys(range(1, 300), 0) | star_component


def test_join_with_aggregate_splits_skewed_partition(spark, settings, as_on_a_cluster):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(20_000).withColumn("key", least("id", lit(100)))
    assert "skew=true" in get_executed_plan(
        skew_join_aggregate(df, df.groupBy("key").count(), "key")
    )

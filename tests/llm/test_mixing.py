from collections import Counter, defaultdict

import numpy as np
import pytest

from martwright.llm import jobs
from martwright.llm.hashing import permute
from martwright.llm.mixing import (
    ShardLayout,
    allocate_capped_shares,
    sample_slots,
    build_mixed_blocks,
    build_mixed_documents,
    plan_mix,
    cyclic_weights,
    count_sampled_words,
)
from tests.llm.corpora import make_edge_case_rows, documents
from tests.support import collect_multiset, get_executed_plan

LAYOUT = ShardLayout(block_words=16, shard_blocks=5)

# Each word encodes its document id and position. Source "a" has 10 words, "b" 855 and null 120.
ROWS = [
    (doc_id, "\n".join(f"{doc_id}:{position}" for position in range(size)), source)
    for doc_id, (source, size) in enumerate(
        [("a", 10), *(("b", size) for size in range(0, 95, 5)), (None, 50), (None, 70)]
    )
]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(documents(spark, ROWS), cyclic_weights(5, 2, 1), layout=LAYOUT)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1_000])
def test_permutation_contains_every_index_once(size):
    assert sorted(permute(np.arange(size), size, (1, 2))) == list(range(size))


def test_different_seeds_produce_different_permutations():
    first, second = (permute(np.arange(1_000), 1_000, (seed,)) for seed in (1, 2))
    assert (first == second).sum() < 10 and abs(
        np.corrcoef(first, np.arange(1_000))[0, 1]
    ) < 0.1


def test_redistributes_excess_until_no_share_exceeds_its_cap():
    assert allocate_capped_shares(100, [5, 2, 1, 1, 0], [10, 30, 99, 99, 99]) == [
        10,
        30,
        30,
        30,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [0, 40]) == [0, 40]


def test_shards_are_full_with_multinomial_source_counts(spark):
    slots = sample_slots(
        spark, [9_000, 40_000], [20_000, 20_000], ShardLayout(1, 200)
    ).toArrow()
    shard, slot, source, _, block, _ = (column.to_numpy() for column in slots.columns)
    assert sorted(shard * 200 + slot) == list(range(40_000))
    counts = np.bincount(shard[source == 0])
    assert counts.mean() == 100 and counts.var() == pytest.approx(200 / 4, rel=0.3)
    assert set(np.bincount(block[source == 0])) == {2, 3}
    assert np.bincount(block[source == 1]).max() == 1


def test_sources_reach_targets_within_epoch_cap(mix):
    words_per_source = Counter()
    for row in count_sampled_words(mix).collect():
        assert row.taken <= 3 * row.size
        words_per_source[row.source, row.source_size, round(row.target, 2)] += row.taken
    assert words_per_source == {
        ("a", 10, 30): 30,
        ("b", 855, 636.67): 637,
        (None, 120, 318.33): 318,
    }


def test_blocks_and_documents_contain_exactly_the_sampled_words(spark, mix):
    docs = documents(spark, ROWS)
    blocks = build_mixed_blocks(docs, mix).collect()
    assert all(len(block.text.split()) == block.n_words <= 16 for block in blocks)
    assert sum(block.n_words < 16 for block in blocks if block.source == "b") == 1

    word_counts = Counter(word for block in blocks for word in block.text.split())
    mixed_docs = build_mixed_documents(docs, mix)
    assert mixed_docs.columns == docs.columns
    assert (
        Counter(word for row in mixed_docs.collect() for word in row.text.split())
        == word_counts
    )
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(
        {row.doc_id: row.taken for row in count_sampled_words(mix).collect()}
    )


def test_slots_are_not_broadcast(mix):
    assert "Broadcast" not in get_executed_plan(mix.pieces)


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, settings):
    expected = collect_multiset(mix.pieces)
    settings({"spark.sql.shuffle.partitions": "3"})
    reordered_mix = plan_mix(
        documents(spark, ROWS[::-1], 1), cyclic_weights(5, 2, 1), layout=LAYOUT
    )
    assert collect_multiset(reordered_mix.pieces) == expected


def test_two_epochs_emit_each_nonblank_edge_case_row_twice(spark):
    docs = documents(spark, [*make_edge_case_rows(), (8, "left out", "unlisted")])
    nonblank_rows = [
        row for row in make_edge_case_rows() if (row[1] or "").encode().split()
    ]
    num_words = sum(len(text.encode().split()) for _, text in nonblank_rows)
    mix = plan_mix(docs, {None: 1}, total_words=2 * num_words)
    assert count_sampled_words(mix).count() == docs.count()
    assert collect_multiset(
        build_mixed_documents(docs, mix).select("doc_id", "text")
    ) == collect_multiset(nonblank_rows * 2)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    mix = plan_mix(docs, cyclic_weights(1))
    assert collect_multiset(count_sampled_words(mix)) == collect_multiset(
        (doc_id, 0, 0, 0.0, 0, None) for doc_id, _ in rows
    )
    assert build_mixed_documents(docs, mix).isEmpty()


def test_job_assigns_source_weights_in_code_point_order(spark, data_sets):
    targets, words_per_source = {}, defaultdict(int)
    for row in jobs.source_mix(spark, data_sets["sf0.01"]).collect():
        targets[row.source] = row.target
        words_per_source[row.source] += row.taken
    assert words_per_source == {
        source: round(target) for source, target in targets.items()
    }
    ratios = [
        targets[source] / targets["src10"] for source in ("src0", "src1", "src11")
    ]
    assert ratios == pytest.approx([5, 2, 5])

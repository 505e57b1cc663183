from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import crosscheck_sql, jobs
from martwright.llm.exact_dedup import find_exact_duplicates
from martwright.llm.radix_trie import RadixTrie
from tests.llm.corpora import make_edge_case_rows, documents, generate_text
from tests.support import assert_matches_sql, collect_multiset


def brute_force(rows, normalize, choose):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalize((text or "").encode())].append(doc_id)
    for ids in groups.values():
        keep_id = choose(set(ids) - {None}, default=None)
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("ab\x00", max_size=5).map(str.encode) | st.none(), max_size=40))
def test_key_is_either_in_trie_or_permanently_spilled(operations):
    trie, in_memory, spilled = RadixTrie(), {}, set()
    for index, key in enumerate(operations):
        if key is None:
            for spilled_key, value in trie.spill() if len(trie) > 1 else ():
                assert in_memory.pop(spilled_key) == value and in_memory
                spilled.add(spilled_key)
        elif (value := trie.setdefault(key, index)) is None:
            spilled.add(key)
        else:
            assert value == in_memory.setdefault(key, index)
        assert (
            dict(trie.items()) == in_memory
            and len(trie) == len(in_memory)
            and not spilled & set(in_memory)
        )


@pytest.mark.parametrize(
    "normalize, keep, choose", [(bytes, "smallest", min), (bytes.lower, "largest", max)]
)
def test_matches_brute_force_on_edge_cases_and_skewed_text(
    spark, normalize, keep, choose
):
    rows = (
        make_edge_case_rows()
        + [(8, "É"), (9, "é")]
        + [(100 + n, "hot") for n in range(2_000)]
    )
    result = find_exact_duplicates(documents(spark, rows), normalize, keep)
    assert collect_multiset(result.drop("content_hash")) == collect_multiset(
        brute_force(rows, normalize, choose)
    )


def test_hash_collisions_and_spills_do_not_affect_results(spark):
    rows = [(doc_id, generate_text(40, doc_id % 150)[:100]) for doc_id in range(400)]
    result = find_exact_duplicates(
        documents(spark, rows), content_hash=lambda text: b"same", task_bytes=10_000
    )
    assert collect_multiset(result.drop("content_hash")) == collect_multiset(
        brute_force(rows, bytes, min)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, data_sets):
    data_dir = data_sets["sf0.01"]
    result = jobs.exact_duplicates(spark, data_dir)
    assert_matches_sql(result, crosscheck_sql.EXACT_DUPLICATES, data_dir)

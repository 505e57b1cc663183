from hashlib import sha256

import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import jobs
from martwright.llm.byte_bpe import decode, encode, load_vocabulary, merge_word
from tests.llm.corpora import make_edge_case_rows, documents, generate_text
from tests.support import collect_multiset, get_executed_plan, values


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    reference_encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.text("aeints' \n\t\x1c\x85  .1²éß漢🙂́", max_size=40))
def test_pretokenization_and_merges_match_tiktoken(vocabulary, expected_ids, text):
    words = regex.findall(vocabulary.pattern, text)
    ids = [
        token for word in words for token in merge_word(word.encode(), vocabulary.ranks)
    ]
    assert ids == expected_ids(text)


@pytest.mark.parametrize("block_bytes", [1, 10_000])
def test_encode_decode_round_trips_every_row(
    spark, vocabulary, expected_ids, block_bytes
):
    rows = make_edge_case_rows() + [
        (100 + seed, generate_text(200, seed)) for seed in range(20)
    ]
    result = decode(encode(documents(spark, rows), vocabulary, block_bytes), vocabulary)
    assert collect_multiset(
        (row.doc_id, tuple(row.ids), bytes(row.decoded)) for row in result.collect()
    ) == collect_multiset(
        (doc_id, tuple(expected_ids(text)), (text or "").encode())
        for doc_id, text in rows
    )


def test_encode_shuffles_only_words_and_token_ids(spark, vocabulary, as_on_a_cluster):
    plan = get_executed_plan(encode(documents(spark, [(1, "some words")]), vocabulary))
    assert plan.count("Exchange hashpartitioning") == 2 and "Bucketed: true" in plan


def test_out_of_vocabulary_ids_decode_to_null(spark, vocabulary):
    valid_id = vocabulary.ranks[b"a"]
    id_lists = [
        [valid_id, valid_id],
        None,
        [valid_id, None],
        [valid_id, 10**6],
        [-1],
        [],
    ]
    encoded = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    assert values(decode(encoded, vocabulary), "decoded") == [
        b"aa",
        None,
        None,
        None,
        None,
        b"",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every byte"):
        load_vocabulary(str(tmp_path / "ranks"))


def test_round_trip_job_hashes_ids_and_decoded_bytes(spark, data_sets, expected_ids):
    expected = []
    for doc in pq.read_table(f"{data_sets['sf0.001']}/documents.parquet").to_pylist():
        ids = expected_ids(doc["text"])
        joined_ids = ",".join(map(str, ids))
        digests = (
            sha256(text.encode()).hexdigest() for text in (joined_ids, doc["text"])
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_multiset(
        jobs.bpe_round_trip(spark, data_sets["sf0.001"])
    ) == collect_multiset(expected)

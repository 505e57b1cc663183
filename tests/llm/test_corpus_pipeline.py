"""Tests for the corpus pipeline. All documents, including the toxic ones, are synthetic."""

from hashlib import sha256

import pytest

import corpus_pipeline
from martwright.llm.documents import DOCUMENT_COLUMNS
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import collect_multiset, values

PASSAGE = generate_text(60, "passage")
CLEAN = [
    (doc_id, generate_text(100, doc_id), f"source {doc_id % 4}")
    for doc_id in range(100, 220)
]
TOXIC = [
    (doc_id, f"nitwit {generate_text(50, doc_id)} dunce", "source 0")
    for doc_id in range(300, 330)
]
DUPLICATE_PASSAGE_ROWS = [
    (400, f"{PASSAGE}\n{generate_text(40, 400)}", "source 1"),
    (401, f"{generate_text(40, 401)}\n{PASSAGE}", "source 1"),
    (402, CLEAN[0][1], "source 2"),
    (403, replace_random_words(CLEAN[1][1], 1, 0), "source 2"),
]


def write_inputs(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run each pipeline stage and return the outputs keyed by stage name."""
    labels = [(row[0], 0) for row in CLEAN] + [(row[0], 1) for row in TOXIC[:20]]
    rows = make_edge_case_rows() + CLEAN + TOXIC + DUPLICATE_PASSAGE_ROWS
    data_dir = write_inputs(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = stage_outputs[name] = spark.read.parquet(f"{data_dir}/{name}")
    return stage_outputs


def test_intermediate_stages_return_document_columns(outputs):
    *intermediate_outputs, _ = outputs.values()
    assert {tuple(docs.columns) for docs in intermediate_outputs} == {DOCUMENT_COLUMNS}


def test_each_filter_drops_only_expected_documents(outputs):
    ids = {name: set(values(docs, "doc_id")) for name, docs in outputs.items()}
    assert ids["toxicity"] == {
        row[0] for row in make_edge_case_rows() + CLEAN + DUPLICATE_PASSAGE_ROWS
    }
    assert ids["toxicity"] - ids["line_dedup"] == {402}
    assert ids["line_dedup"] - ids["near_dedup"] == {403, 2**63 - 1}
    trimmed_doc = outputs["near_dedup"].filter("doc_id = 401").first()
    assert (trimmed_doc.text, trimmed_doc.n_chars) == (
        generate_text(40, 401),
        len(generate_text(40, 401)),
    )


def test_mix_preserves_word_count_and_is_fully_encoded(outputs):
    before, after = (
        values(outputs[name], "text") for name in ("near_dedup", "source_mix")
    )
    words_before, words_after = (
        " ".join(filter(None, texts)).split() for texts in (before, after)
    )
    assert len(words_after) == pytest.approx(len(words_before), abs=4)
    assert after.count(CLEAN[0][1]) == 3
    assert collect_multiset(
        outputs["byte_bpe"].select("decoded_sha256")
    ) == collect_multiset((sha256(text.encode()).hexdigest(),) for text in after)


def test_filters_new_batch_with_model_trained_on_labelled_documents(spark, tmp_path):
    labels = [(row[0], 0) for row in CLEAN] + [(row[0], 1) for row in TOXIC]
    data_dir = write_inputs(spark, tmp_path, CLEAN + TOXIC, labels)
    batch = documents(
        spark,
        [
            (900, generate_text(50, 900)),
            (901, f"nitwit {generate_text(50, 901)} dunce"),
        ],
    )
    assert values(
        corpus_pipeline.filter_toxicity(spark, batch, data_dir), "doc_id"
    ) == [900]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], []))
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and result.isEmpty()
    )

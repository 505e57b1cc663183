"""The insults and their misspellings in this module are synthetic test data."""

import pickle
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, when

from martwright.llm import jobs
from martwright.llm.lexicon import FuzzyLexicon, max_edit_distance
from martwright.llm.toxicity import ToxicityModel, drop_toxic_docs, score_toxicity
from martwright.llm.toxicity_training import fit_toxicity
from tests.llm.corpora import make_edge_case_rows, documents, generate_text
from tests.support import collect_multiset, get_executed_plan, values

INSULTS = ["nitwit", "blockhead", "dunce"]
MODEL = ToxicityModel(dict.fromkeys([*INSULTS, "dolt"], 1.0), harmless=["dance"])


@cache
def edit_distance(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=10), max_size=12),
    st.lists(st.text("abc", max_size=11), max_size=20),
)
def test_lexicon_matches_term_with_minimum_edit_distance(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in words + [f"c{term[2:]}" for term in terms]:
        candidates = [(edit_distance(word, term), term) for term in terms]
        matches = [
            (edits, term)
            for edits, term in candidates
            if edits <= max_edit_distance(term)
        ]
        assert lexicon.match(word) == min(matches, default=None)


@pytest.mark.parametrize(
    "text, toxic",
    [
        ("What a NITWIT!!", True),
        ("You are a n1twit.", True),
        ("you blokhed", True),
        ("Such a bl*ckhead, such a dunze.", True),
        ("Such a d*lt.", True),
        ("Do you bolt the door for your colt?", False),
        ("Shall we dance? You dance well.", False),
        ('The review had "what a nitwit" in its title.', False),
        ("> you nitwit\nPlease stay polite.", False),
        ("A caller was called a blockhead on air.", False),
        ('"Nice," you nitwit, "very nice."', True),
    ],
)
def test_flags_misspelled_insults_but_not_quotations(text, toxic):
    assert (MODEL.score(text) >= 0.5) == toxic


def test_only_misspellings_that_could_be_ordinary_words_are_ambiguous():
    hits = MODEL.hits("dunce dunze d*nce nitwid")
    assert [hit.doubtful for hit in hits] == [False, True, False, False]


def test_model_size_stays_bounded_on_text_without_spaces():
    model = ToxicityModel({"nitwit": 1.0})
    texts = [generate_text(2_000, seed).replace(" ", "，") for seed in range(50)]
    assert max(map(model.score, texts)) < 0.5 <= model.score(f"{texts[0]}，nitwit")
    assert len(pickle.dumps(model)) < len(texts[0])


def test_scores_edge_case_rows_without_truncation_or_shuffle(spark):
    docs = documents(
        spark, [*make_edge_case_rows(), (99, generate_text(30_000, 1) + " nitwit")]
    )
    scored = score_toxicity(docs, MODEL)
    expected = [(doc_id, 0) for doc_id, _ in make_edge_case_rows()] + [(99, 1)]
    assert collect_multiset(
        scored.filter("score between 0 and 1").drop("score")
    ) == collect_multiset(expected)
    assert "Exchange" not in get_executed_plan(scored)
    assert collect_multiset(drop_toxic_docs(docs, MODEL)) == collect_multiset(
        documents(spark, make_edge_case_rows())
    )


def test_learns_toxic_terms_and_harmless_near_matches_despite_duplicates(spark):
    rng = random.Random(0)
    toxic_texts = [
        f"{generate_text(20, n)} {' '.join(rng.sample(INSULTS, 2))}" for n in range(40)
    ]
    toxic_texts += [f"{generate_text(20, 'copied')} bystander nitwit dunce"] * 30
    clean_texts = [f"{generate_text(20, n)} dance" for n in range(100, 400)]
    labels = [(n, int(n < len(toxic_texts))) for n in range(370)] + [
        (0, 0),
        (None, 1),
        (100, None),
    ]
    docs = documents(
        spark, list(enumerate(toxic_texts + clean_texts)) + [(None, "x"), (101, None)]
    )
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert (set(model.terms), model.harmless) == (set(INSULTS), {"dance"})
    assert (
        model.score("you n1twit, you blokhead, you dunze")
        > 0.5
        > model.score("you dance")
    )


def test_learns_word_forms_seen_once_from_shared_stem(spark):
    word_forms = [
        f"grobz{suffix}" for suffix in ("a", "en", "ling", "ish", "ard", "ette")
    ]
    texts = [
        f"{generate_text(20, n)} {word}"
        for n, word in enumerate(word_forms + ["fine"] * 100)
    ]
    docs = documents(spark, list(enumerate(texts)))
    model = fit_toxicity(
        docs, docs.select("doc_id", (col("doc_id") < 6).alias("toxic"))
    )
    assert set(model.terms) == set(word_forms)


def test_uses_only_seed_terms_without_labels(spark):
    empty_docs = documents(spark, [])
    model = fit_toxicity(
        empty_docs, spark.createDataFrame([], "doc_id long, toxic int"), ["Nitwit"]
    )
    assert model.score("nitwit") > 0.5 > model.score("")
    assert score_toxicity(empty_docs, model).collect() == []


def test_meets_recall_and_false_positive_targets_on_held_out_documents(
    spark, data_sets
):
    labels = spark.read.parquet(f"{data_sets['sf0.1']}/labels.parquet")
    held_out = jobs.toxicity_scores(spark, data_sets["sf0.1"]).filter("held_out")
    scored = held_out.join(labels, "doc_id")
    confusion_matrix = collect_multiset(scored.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]


def test_flags_misspelled_insults_not_seen_in_training(spark, data_sets):
    data_dir = data_sets["sf0.1"]
    model = jobs.train_toxicity_model(spark, data_dir)
    toxic_labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter("toxic = 1")
    english_docs = spark.read.parquet(f"{data_dir}/documents.parquet").filter(
        "lang = 'en'"
    )
    texts = values(
        english_docs.join(toxic_labels, "doc_id").filter(jobs.is_held_out()), "text"
    )
    term_pattern = re.compile(rf"\b(?:{'|'.join(model.terms)})\b", re.IGNORECASE)
    for replacement in "*x":
        misspelled = [
            term_pattern.sub(lambda match: match[0][0] + replacement + match[0][2:], t)
            for t in texts
        ]
        assert (
            sum(model.score(text) >= 0.5 for text in misspelled) >= 0.8 * len(texts) > 0
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = documents(
        spark, [(doc_id, generate_text(10, doc_id)) for doc_id in range(200)]
    )
    docs_with_insults = docs.withColumn(
        "text", concat_ws(" ", "text", when(jobs.is_held_out(), "nitwit"))
    )
    labels = docs.select("doc_id", jobs.is_held_out().cast("int").alias("toxic"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs_with_insults.write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.train_toxicity_model(spark, str(tmp_path)).terms == {}

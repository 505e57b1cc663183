"""Train a toxicity model and its lexicon from labelled documents."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    tanh,
    xxhash64,
)

from martwright.llm.documents import doc_id, sanitize_text
from martwright.llm.lexicon import FuzzyLexicon
from martwright.llm.sketches import Similarity
from martwright.llm.tables import materialize_and_cleanup
from martwright.llm.tasks import Rows, map_partitions, map_values
from martwright.llm.toxicity import (
    PRIOR_COEFFICIENTS,
    STEM_LETTERS,
    ToxicityModel,
    tokenize,
)
from martwright.storage.scratch import temporary_tables

MAX_EXAMPLES = 50_000

_MAX_TERM_LENGTH = 40

# Priors: 1 in 1,000 words is a toxic term, and 1 in 50 uses of a toxic term is harmless.
_TERM_ODDS, _HARMLESS_USE = 0.001, 0.02

# Minimum posterior probability and precision (toxic share of examples containing it) for a term.
_LEAST_WEIGHT, _LEAST_PRECISION = 0.2, 0.8

# Words that differ only by a suffix of up to five letters are treated as sharing a stem.
_STEMS_SQL = f"""filter(transform(sequence(1, 5), ending -> left(word, length(word) - ending)),
    stem -> length(stem) >= {STEM_LETTERS})"""

# A toxic example supports only its top-scoring words; the rest are incidental co-occurrences.
_TERMS_PER_EXAMPLE = 4

_CALIBRATION_FOLDS = 3
_PRIOR_PRECISION = 0.25
_MAX_NEWTON_ITERATIONS = 200


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on a hash-based sample of up to ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` columns. ``known_terms`` are added to the learned terms.
    The coefficients are fitted on a one-third holdout using a lexicon learned from the rest, so
    they reflect lexicon performance on unseen text. The final lexicon is learned from all examples.

    Null ids and labels are ignored, and conflicting labels resolve to toxic. Unless both classes
    are present, the model contains only the known terms and the prior coefficients.
    """
    known_weights = {term.lower(): 1.0 for term in known_terms}
    with temporary_tables():
        examples = materialize_and_cleanup(
            _build_training_examples(docs, labels, max_examples), "examples"
        )
        is_holdout = pmod("family", lit(_CALIBRATION_FOLDS)) == 0
        calibration_model = ToxicityModel(
            *_learn_lexicon(examples.filter(~is_holdout), known_weights)
        )
        features = map_values(
            [col("text")], calibration_model.features, "array<double>"
        )
        holdout = examples.filter(is_holdout).select(features, "toxic").collect()
        return ToxicityModel(
            *_learn_lexicon(examples, known_weights), _fit_coefficients(sorted(holdout))
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return deduplicated labelled texts with their distinct words.

    Exact duplicates and most near-duplicates share a minimum shingle hash (``family``). Keeping one
    example per family and label stops rare words in a heavily duplicated toxic text from being
    learned as terms.
    """
    doc_labels = labels.select(doc_id(), col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
    matched_labels = doc_labels.join(docs.select(doc_id()).distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = docs.select(doc_id(), sanitize_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    similarity = Similarity(shingle_words=3)

    def compute_min_hashes(rows: Rows) -> Rows:
        for _, toxic, text in rows:
            min_hash = similarity.shingles(text.encode())[:1].sum()
            yield min_hash, toxic, text

    unique_docs = labelled.groupBy("doc_id", "toxic").agg(F.min("text"))
    hashed = map_partitions(
        unique_docs, compute_min_hashes, "family long, toxic boolean, text string"
    )
    examples = hashed.groupBy("family", "toxic").agg(F.min("text").alias("text"))
    words = map_values([col("text")], _extract_candidate_terms, "array<string>")
    return examples.withColumn("words", words)


def _extract_candidate_terms(text: str) -> list[str]:
    return [word for word in set(tokenize(text)) if len(word) <= _MAX_TERM_LENGTH]


def _learn_lexicon(
    examples: DataFrame, known_weights: Mapping[str, float]
) -> tuple[dict, list[str]]:
    """Return term weights and the words from clean examples that falsely fuzzy-match a term."""
    occurrences = examples.select("family", "toxic", explode("words").alias("word"))
    toxic_count = count_if("toxic")
    clean_count = count_if(~col("toxic"))
    counts = occurrences.groupBy("word").agg(
        toxic_count.alias("in_toxic"), clean_count.alias("in_clean")
    )
    counts = materialize_and_cleanup(counts, "word-counts")
    meets_precision = col("in_toxic") >= _LEAST_PRECISION * (
        col("in_toxic") + col("in_clean")
    )

    toxic_total, clean_total = counts.agg(F.sum("in_toxic"), F.sum("in_clean")).first()
    terms = dict(known_weights)
    if toxic_total and clean_total:
        candidates = _compute_term_weights(
            counts, meets_precision, toxic_total / (toxic_total + clean_total)
        )
        terms = _select_supported_terms(candidates, occurrences.filter("toxic")) | terms

    lexicon = FuzzyLexicon(terms)
    false_positives = map_partitions(
        counts.filter(~meets_precision).select("word"),
        lambda rows: (
            row for row in rows if row[0] not in terms and lexicon.match(row[0])
        ),
        "word string",
    )
    return terms, [row.word for row in false_positives.collect()]


def _compute_term_weights(
    counts: DataFrame, is_eligible: Column, toxic_share: float
) -> DataFrame:
    """Return candidate terms, with the posterior probability of being a toxic term as ``weight``.

    A word too rare to qualify on its own can use the aggregated counts of one of its stems.
    """
    log_odds = (
        math.log(_TERM_ODDS)
        + col("in_toxic") * math.log((1 - _HARMLESS_USE) / toxic_share)
        + col("in_clean") * math.log(_HARMLESS_USE / (1 - toxic_share))
    )
    meets_min_weight = log_odds >= math.log(_LEAST_WEIGHT / (1 - _LEAST_WEIGHT))
    word_stems = counts.withColumn("stem", explode(expr(_STEMS_SQL)))
    stems = word_stems.groupBy("stem").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    stems = stems.filter(meets_min_weight & (col("in_toxic") >= col("in_clean")))
    stem_matches = (
        word_stems.filter(is_eligible)
        .select("word", "stem")
        .join(stems, "stem")
        .drop("stem")
    )
    by_word = (
        counts.filter(is_eligible & meets_min_weight)
        .unionByName(stem_matches)
        .groupBy("word")
    )
    word_scores = by_word.agg(F.max(log_odds).alias("evidence"))
    return word_scores.withColumn("weight", (1 + tanh(col("evidence") / 2)) / 2)


def _select_supported_terms(
    candidates: DataFrame, toxic_occurrences: DataFrame
) -> dict[str, float]:
    rank = row_number().over(
        Window.partitionBy("family").orderBy(desc("evidence"), "word")
    )
    ranked = toxic_occurrences.join(candidates, "word").withColumn("place", rank)
    terms = (
        ranked.filter(col("place") <= _TERMS_PER_EXAMPLE)
        .select("word", "weight")
        .distinct()
    )
    return dict(sorted(map(tuple, terms.collect())))


def _fit_coefficients(examples: list[tuple[list[float], bool]]) -> list[float]:
    """Fit a logistic regression regularized towards the prior.

    Feature coefficients are kept non-negative, so a match never lowers the toxicity score.
    """
    prior = np.array(PRIOR_COEFFICIENTS)
    if len({label for _, label in examples}) < 2:
        return prior.tolist()
    features, labels = (np.array(column, float) for column in zip(*examples))
    while (coefficients := _fit_newton(features, labels, prior))[1:].min() < 0:
        drop_index = 1 + coefficients[1:].argmin()
        features[:, drop_index] = prior[drop_index] = 0
    return coefficients.tolist()


def _fit_newton(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    coefficients = prior.copy()
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (labels - probabilities) - _PRIOR_PRECISION * (
            coefficients - prior
        )
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(prior.size), gradient
        )
        coefficients += step / (1 + np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            return coefficients
    raise RuntimeError("the toxicity coefficients did not converge")

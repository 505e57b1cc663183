"""Secret scanning: high-recall regexes find candidates and a random forest drops false positives.

The scan uses only DataFrame functions and shuffles candidates, never full document text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline_outer,
    left,
    length,
    lit,
    sha2,
    struct,
    xxhash64,
)

from martwright.llm.forest import Forest, fit_forest
from martwright.llm.secret_features import candidate_features, find_candidates
from martwright.llm.tables import materialize_and_cleanup
from martwright.storage.scratch import temporary_tables

MAX_FINDINGS = 20_000
THRESHOLD = 0.5

_FINDING_COLUMNS = ["path", "before", "value", "after", "is_secret"]
_TREES, _DEPTH = 30, 8
_PREVIEW_CHARS = 3


class SecretModel(NamedTuple):
    """A random forest and the dictionary used to compute its coverage feature."""

    forest: Forest
    dictionary: Sequence[str]


def fit_secret_model(
    findings_df: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = MAX_FINDINGS,
    seed: int = 0,
) -> SecretModel:
    """Train on up to ``max_findings`` distinct labelled findings, sampled by hash.

    ``findings_df`` is the output of ``find_candidates`` plus a boolean ``is_secret`` label. Rows
    with a null label are ignored. If either class is missing, no classifier can be trained, so the
    returned model flags every candidate.
    """
    labelled_df = (
        findings_df.select(_FINDING_COLUMNS).dropna(subset="is_secret").distinct()
    )
    sample_df = labelled_df.orderBy(xxhash64(*_FINDING_COLUMNS)).limit(max_findings)
    with temporary_tables():
        train_df = materialize_and_cleanup(
            _with_features(sample_df, dictionary).drop(*_FINDING_COLUMNS[:-1]),
            "findings",
        )
        if train_df.select("is_secret").distinct().count() < 2:
            return SecretModel(Forest(("1D",)), dictionary)
        feature_cols = train_df.drop("is_secret").columns
        forest = fit_forest(train_df, feature_cols, "is_secret", _TREES, _DEPTH, seed)
    return SecretModel(forest, dictionary)


def score_candidates(candidates_df: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``score``, the probability of being a secret, to each ``find_candidates`` row."""
    features_df = _with_features(candidates_df, model.dictionary)
    return features_df.select(
        *candidates_df.columns, model.forest.probability().alias("score")
    )


def scan_secrets(
    docs_df: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Scan documents and return one row per detected secret.

    Output columns are ``doc_id``, ``path``, ``start``, ``length``, ``score``, ``preview`` (the
    secret's first characters) and ``sha256`` (its hash). The full secret is not included.
    ``path_col`` names the column holding each document's source path.

    Null or empty text produces no findings, and a null path contributes no signal. Rows with the
    same id, path and text are deduplicated. Other columns are ignored.
    """
    scored_df = score_candidates(find_candidates(docs_df, path_col), model)
    return scored_df.filter(col("score") >= threshold).select(
        *("doc_id", "path", "start"),
        length("value").alias("length"),
        "score",
        left("value", lit(_PREVIEW_CHARS)).alias("preview"),
        sha2("value", 256).alias("sha256"),
    )


def _with_features(candidates_df: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Add features via a generator so the optimizer does not inline them into every tree node."""
    features = [
        expr.alias(name) for name, expr in candidate_features(dictionary).items()
    ]
    return candidates_df.select("*", inline_outer(array(struct(*features))))

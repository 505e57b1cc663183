"""Toxicity scoring based on exact and fuzzy lexicon matches and their context.

Each match is weighted by its context window: down if it is quoted or reported speech, and up if it
is directed at the reader. A logistic model converts a document's match scores into a probability.
Scoring takes a single pass over the documents, with no shuffle.

Fuzzy matches share the exact-match coefficient, so misspellings are detected even if absent from
the labelled data. The exception is when harmless words resemble some form of the matched term: the
match could then be an ordinary word, so it is ambiguous (``doubtful``) and has its own coefficient.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martwright.llm.documents import doc_id, sanitize_text
from martwright.llm.lexicon import FuzzyLexicon
from martwright.llm.tasks import map_values

THRESHOLD = 0.5

# Minimum prefix length shared by forms of the same word.
STEM_LETTERS = 4

# Priors for the intercept, confident matches, ambiguous matches and per-word match rate.
PRIOR_COEFFICIENTS = (-3.0, 5.0, 4.0, 0.0)

# Symbols inside a word are part of the token, since they often substitute for letters.
_WORD = re.compile(r"\w++(?:[*@$!]++\w++)*+")

# Ordinary words do not have a digit or symbol between letters.
_OBFUSCATION_PATTERN = re.compile(r"[^\W\d_][\d*@$!]++[^\W\d_]")

# Shorter terms resemble too many harmless words, so their fuzzy matches count only if obfuscated.
_MIN_FUZZY_MATCH_LENGTH = 5

_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]{0,400}"|[“„«][^“”«»\n]{0,400}[“”»]|^>.*', re.MULTILINE
)

# Reported-speech and second-person markers in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called quote quoted word term slur sagte schrieb nannte wort "
    "dit écrit traité mot dijo escribió llamó palabra".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dein bist tu toi vous tú eres usted".split()
)

_WINDOW_WORDS, _WINDOW_CHARS = 4, 80
_QUOTED, _REPORTED, _AIMED = 0.25, 0.4, 1.5

# Added to the word count so that one match in a very short text does not inflate the match rate.
_SMOOTHING_WORDS = 100

# Limits for the per-task cache of non-matching words. The first words seen cover the common ones.
# Longer words are looked up each time; otherwise text without spaces would be cached in full.
_REMEMBERED_WORDS, _REMEMBERED_CHARS = 200_000, 40


class TermMatch(NamedTuple):
    """A word, the lexicon term it matches, and the term's weight scaled by spelling and context."""

    word: str
    term: str
    score: float
    doubtful: bool


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words for lexicon training and matching."""
    return _WORD.findall(text.lower())


class ToxicityModel:
    """A logistic model over weighted ``terms``, with an allowlist of similar ``harmless`` words."""

    def __init__(
        self,
        terms: Mapping[str, float],
        harmless: Collection[str] = (),
        coefficients: Sequence[float] = PRIOR_COEFFICIENTS,
    ) -> None:
        self.terms = dict(terms)
        self.harmless = frozenset(harmless)
        self.coefficients = tuple(coefficients)
        self._lexicon = FuzzyLexicon(self.terms)
        false_positives = filter(None, map(self._lexicon.match, self.harmless))
        self._confusable_stems = {
            match.term[:STEM_LETTERS] for match in false_positives
        }
        self._without_hits: set[str] = set()

    def hits(self, text: str) -> list[TermMatch]:
        """Return all exact and fuzzy term matches in order of occurrence."""
        lower_text = text.lower()
        return self._hits(lower_text, lower_text.split())

    def features(self, text: str) -> list[float]:
        """Return the feature vector for the text, in the same order as the coefficients."""
        lower_text = text.lower()
        tokens = lower_text.split()
        matches = self._hits(lower_text, tokens)
        confident_score = sum(match.score for match in matches if not match.doubtful)
        ambiguous_score = sum(match.score for match in matches if match.doubtful)
        match_rate = (
            100 * (confident_score + ambiguous_score) / (len(tokens) + _SMOOTHING_WORDS)
        )
        return [
            1.0,
            math.log1p(confident_score),
            math.log1p(ambiguous_score),
            math.log1p(match_rate),
        ]

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic."""
        return (
            1 + math.tanh(math.sumprod(self.coefficients, self.features(text)) / 2)
        ) / 2

    def _hits(self, lower_text: str, tokens: list[str]) -> list[TermMatch]:
        uncached = set(tokens) - self._without_hits
        candidates = (
            set(filter(self._lexicon.match, _WORD.findall(" ".join(uncached))))
            - self.harmless
        )
        match_by_word = {
            match.word: match
            for match in map(self._out_of_context, candidates)
            if match
        }
        if not match_by_word:
            if len(self._without_hits) < _REMEMBERED_WORDS:
                self._without_hits |= {
                    word for word in uncached if len(word) <= _REMEMBERED_CHARS
                }
            return []
        quote_bounds = [
            pos
            for quote in _QUOTATION_PATTERN.finditer(lower_text)
            for pos in quote.span()
        ]
        matches = []
        for word in _WORD.finditer(lower_text):
            if match := match_by_word.get(word[0]):
                context_weight = _context_score(
                    word, quoted=bisect(quote_bounds, word.start()) % 2 == 1
                )
                matches.append(match._replace(score=match.score * context_weight))
        return matches

    def _out_of_context(self, word: str) -> TermMatch | None:
        """Score a candidate word by spelling alone. Obfuscated words keep the full term weight."""
        edit_distance, term = self._lexicon.match(word)
        if not edit_distance or _OBFUSCATION_PATTERN.search(word):
            return TermMatch(word, term, self.terms[term], doubtful=False)
        if len(term) < _MIN_FUZZY_MATCH_LENGTH:
            return None
        similarity = 1 - edit_distance / len(term)
        is_ambiguous = term[:STEM_LETTERS] in self._confusable_stems
        return TermMatch(word, term, self.terms[term] * similarity, is_ambiguous)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for each row, based only on its full text.

    Returns one row per input row, including duplicates and rows without an id. Null or empty text
    gets the same score as text with no matches. Other columns are ignored.
    """
    scored_df = docs_df.select(doc_id(), _score(model).alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic_docs(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows with a toxicity score below ``threshold``, preserving all columns."""
    return docs_df.filter(_score(model) < threshold)


def _score(model: ToxicityModel) -> Column:
    return map_values([sanitize_text()], model.score, "double")


def _context_score(word_match: re.Match, quoted: bool) -> float:
    """Return the score multiplier for a match, based on quoting and its context window."""
    text, (start, end) = word_match.string, word_match.span()
    words_before = _WORD.findall(text, max(0, start - _WINDOW_CHARS), start)[
        -_WINDOW_WORDS:
    ]
    words_after = _WORD.findall(text, end, end + _WINDOW_CHARS)[:_WINDOW_WORDS]
    is_reported_speech = not _REPORTED_SPEECH_WORDS.isdisjoint(words_before)
    if quoted or is_reported_speech:
        return (_QUOTED if quoted else 1.0) * (_REPORTED if is_reported_speech else 1.0)
    return (
        1.0 if _SECOND_PERSON_WORDS.isdisjoint(words_before + words_after) else _AIMED
    )

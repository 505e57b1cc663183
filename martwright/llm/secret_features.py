"""Candidate detection and feature extraction for secret scanning, implemented in Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    right,
    split,
    struct,
)

from martwright.llm.documents import document_key

CONTEXT_CHARS = 60
DICTIONARY_WORDS = 5000

_SHORTEST_WORD, _LONGEST_WORD = 4, 12

# These patterns favour recall, since the random forest filters out false positives.
_CANDIDATE_PATTERN = "|".join(
    (
        # A private key block.
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++(?:-----END [A-Z ]{0,32}-----)?",
        r"(?<![\w+/-])(?:"
        # A long key-like token containing a digit or a lowercase-to-uppercase transition.
        r"(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]))[\w+/-]++(?:\.[\w-]{10,}+){0,2}+={0,2}"
        # A quoted value in an assignment.
        r"""|(?<=["'])(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])"""
        # An unquoted value assigned to a credential-like name.
        r"""|(?<=[=:] ?)(?<=(?i:password|passwd|secret|token|key) ?[=:] ?)[^\s"',;&]{8,}+"""
        # The password in a URL.
        r"|(?<=:)(?<=://[\w.-]{1,40}:)[^\s@/:]++(?=@))",
    )
)

# Every candidate pattern requires one of these, and checking for them first is much cheaper.
_PREFILTER_PATTERN = "[0-9=:]|[a-z][A-Z]|-----"

# Words common in identifiers and placeholders, regardless of the corpus language.
_CODE_WORDS = """
    abstract access account admin application array auth base buffer build cache change class client
    code config connection controller create data database default delete dummy element enter error
    event example factory file format handler here index insert item list local login manager model
    module name number object password path placeholder private production provider public read
    replace request response sample secret server service session string stream table test text
    token type update user util value version view write your
""".split()

# Keywords matched against a candidate's context and path, grouped by category.
_CREDENTIAL_PATTERN = (
    "auth(orization)?|bearer|credentials?|[a-z]*key|passw(or)?d|pwd|secret|[a-z]*token"
)
_IDENTIFIER_PATTERN = (
    "build|checksum|commit|digest|etag|hash|id|integrity|md|revision|sha|uuid|version"
)
_PLACEHOLDER_PATTERN = "dummy|example|fake|placeholder|replace|sample|your"
_SAMPLE_PATH_PATTERN = "docs?|examples?|fixtures?|md|mocks?|readme|samples?|spec|tests?"
_SETTINGS_PATH_PATTERN = (
    "cfg|conf|config|credentials|env|ini|pem|properties|secrets?|settings|ya?ml"
)
_GENERATED_PATH_PATTERN = "changelog|dist|lock|log|min|sum|vendor"


def find_candidates(docs_df: DataFrame, path_col: str) -> DataFrame:
    """Return one row per candidate secret, with its surrounding context.

    Output columns are ``doc_id``, ``path``, ``start``, ``before``, ``value`` and ``after``.
    ``start`` is a zero-based code point offset. Splitting on the pattern yields the gaps between
    candidates, so context and offsets take a single pass regardless of the number of candidates.
    """
    matches = regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
    texts_df = docs_df.select(
        document_key(), col(path_col).cast("string").alias("path"), "text"
    )
    split_df = texts_df.filter(col("text").rlike(_PREFILTER_PATTERN)).select(
        "doc",
        "path",
        matches.alias("value"),
        split("text", _CANDIDATE_PATTERN).alias("gap"),
    )
    next_gaps = F.slice("gap", 2, F.size("gap")).alias("next_gap")
    exploded_df = split_df.select(
        "doc", "path", posexplode(arrays_zip("gap", "value", next_gaps))
    )
    candidates_df = exploded_df.filter(col("col.value").isNotNull()).select(
        *("doc", "path", "pos", "col.value"),
        (F.length("col.gap") + F.length("col.value")).alias("step"),
        right("col.gap", lit(CONTEXT_CHARS)).alias("before"),
        left("col.next_gap", lit(CONTEXT_CHARS)).alias("after"),
    )
    end_offset = F.sum("step").over(Window.partitionBy("doc", "path").orderBy("pos"))
    return candidates_df.distinct().select(
        "doc.doc_id",
        "path",
        (end_offset - F.length("value")).alias("start"),
        "before",
        "value",
        "after",
    )


def build_dictionary(docs_df: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """Return common code words plus the top ``size`` a-z words by document frequency."""
    word_pattern = (
        rf"(?<![\p{{L}}\d])[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![\p{{L}}\d])"
    )
    distinct_words = array_distinct(regexp_extract_all("text", lit(word_pattern), 0))
    doc_freq_df = (
        docs_df.select(explode(distinct_words).alias("word")).groupBy("word").count()
    )
    top_rows = doc_freq_df.orderBy(desc("count"), "word").limit(size).collect()
    return sorted({*_CODE_WORDS, *(row.word for row in top_rows)})


def candidate_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build non-null numeric features from ``path``, ``before``, ``value`` and ``after``."""
    path, before, value, after = (
        coalesce(name, lit("")) for name in ("path", "before", "value", "after")
    )
    length = greatest(F.length(value), lit(1))
    preceding_words = regexp_extract(before, r"((?:[A-Za-z]+[^A-Za-z\n]*){1,2})\z", 1)
    context = concat_ws(" ", before, after)

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = {
        "length": length,
        "letter_digit_changes": match_ratio(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        "case_changes": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "sign_changes": match_ratio(
            "[A-Za-z0-9](?=[^A-Za-z0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
        ),
        "digit_pairs": match_ratio(r"\d(?=\d)"),
        "repeated_characters": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": _count_dictionary_chars(dictionary) / length,
        "sample_path": _contains_keyword(path, _SAMPLE_PATH_PATTERN),
        "settings_path": _contains_keyword(path, _SETTINGS_PATH_PATTERN),
        "generated_path": _contains_keyword(path, _GENERATED_PATH_PATTERN),
        "assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "named_credential": _contains_keyword(preceding_words, _CREDENTIAL_PATTERN),
        "named_identifier": _contains_keyword(preceding_words, _IDENTIFIER_PATTERN),
        "near_credential": _contains_keyword(context, _CREDENTIAL_PATTERN),
        "near_placeholder": _contains_keyword(context, _PLACEHOLDER_PATTERN),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _contains_keyword(text: Column, keyword_pattern: str) -> Column:
    return lower(text).rlike(rf"(?<!\p{{L}})(?:{keyword_pattern})(?!\p{{L}})")


def _count_dictionary_chars(dictionary: Sequence[str]) -> Column:
    """Count the characters of ``value`` covered by at least one dictionary word."""
    # A SQL string sends thousands of words to Spark in a single call instead of one call per word.
    words_sql = (
        ", ".join(f"'{word.lower()}'" for word in dictionary if word.isalpha()) or "''"
    )
    word_lengths = expr(f"""transform(
            regexp_extract_all(lower(coalesce(value, '')), '(?s)(?=([a-z]{{0,{_LONGEST_WORD}}})).'),
            ahead -> coalesce(array_max(filter(
                sequence({_SHORTEST_WORD}, {_LONGEST_WORD}),
                n -> n <= length(ahead) AND left(ahead, n) IN ({words_sql}))), 0))""")

    def update_coverage(acc: Column, word_length: Column) -> Column:
        remaining = greatest(acc["ahead"] - 1, word_length)
        covered = acc["covered"] + (remaining > 0).cast("int")
        return struct(remaining.alias("ahead"), covered.alias("covered"))

    initial_state = struct(lit(0).alias("ahead"), lit(0).alias("covered"))
    return aggregate(word_lengths, initial_state, update_coverage)["covered"]

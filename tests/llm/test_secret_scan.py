"""All credentials in this module are fake test data and grant no access."""

import random
import re
import string
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from martwright.llm.secret_features import (
    candidate_features,
    find_candidates,
    build_dictionary,
)
from martwright.llm.secret_scan import fit_secret_model, scan_secrets
from tests.llm.corpora import make_edge_case_rows, documents, generate_text
from tests.support import collect_multiset, get_executed_plan, values

DICTIONARY = [
    "here",
    "your",
    "token",
    "request",
    "handler",
    "stream",
    "buffer",
    "factory",
]
KEY = "Zq8Lw3Xv9Rk2Tb7Nc5Hd1Jf6"


def case(number):
    """Build a document row with one candidate. The first two of the six variants are secrets."""
    rng = random.Random(number)
    random_key = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    line, path = [
        (f'api_key = "{random_key}"', "deploy/config.yaml"),
        (f"token: {rng.randbytes(20).hex()}", "src/app.py"),
        (f'api_key = "{random_key}"', "tests/fixtures.py"),
        (f"commit: {rng.randbytes(20).hex()}", "src/app.py"),
        (f'api_key = "{"_".join(rng.sample(DICTIONARY, 4))}"', "deploy/config.yaml"),
        (f"paid with {rng.randrange(10**15, 10**16)}", "src/app.py"),
    ][number % 6]
    return (
        number,
        f"{generate_text(8, number)} {line} {generate_text(5, -number)}",
        path,
    )


@pytest.fixture(scope="module")
def model(spark):
    candidates = find_candidates(
        documents(spark, list(map(case, range(600)))), "source"
    )
    return fit_secret_model(
        candidates.withColumn("is_secret", col("doc_id") % 6 < 2), DICTIONARY
    )


def test_filters_held_out_false_positives_without_python_udfs(spark, model):
    findings = scan_secrets(documents(spark, list(map(case, range(600, 900)))), model)
    secret_doc_ids = {doc_id for doc_id in range(600, 900) if doc_id % 6 < 2}
    assert len(set(values(findings, "doc_id")) ^ secret_doc_ids) <= 3
    assert not re.search("Python|Pandas|Arrow|UDF", get_executed_plan(findings))


def test_finds_all_candidate_formats_with_correct_offsets(spark):
    pem_block = f"-----BEGIN RSA PRIVATE KEY-----\n{KEY}\n{KEY}==\n-----END RSA PRIVATE KEY-----"
    text = (
        f"🙂 {KEY} é {KEY}\npw: 'c0rrect!horse' PASSWORD=tr0ub4dor#3; ftp://me:s3cret@host.example\n"
        f"{pem_block} but not incomprehensibilities, x = 'short' or 12:30"
    )
    candidates = (
        find_candidates(documents(spark, [(1, text)]), "source")
        .orderBy("start")
        .collect()
    )
    passwords = ["c0rrect!horse", "tr0ub4dor#3", "s3cret"]
    assert [row.value for row in candidates] == [KEY, KEY, *passwords, pem_block]
    for row in candidates:
        assert text[: row.start].endswith(row.before)
        assert text[row.start :].startswith(row.value + row.after)


def test_candidate_features_match_hand_computed_values(spark):
    rows = [
        ("a/.env", "my secret = '", "YourToken77z", "' sample"),
        (None, None, None, None),
    ]
    findings = spark.createDataFrame(
        rows, "path string, before string, value string, after string"
    )
    features = [
        column.alias(name) for name, column in candidate_features(DICTIONARY).items()
    ]
    example_features, null_row_features = (
        row.asDict() for row in findings.select(features).collect()
    )
    assert {name: value for name, value in example_features.items() if value} == {
        "length": 12,
        "letter_digit_changes": 2 / 12,
        "case_changes": 3 / 12,
        "digit_pairs": 1 / 12,
        "repeated_characters": 1 / 12,
        "dictionary_coverage": 9 / 12,
        **dict.fromkeys(
            "settings_path assigned named_credential near_credential near_placeholder".split(),
            1,
        ),
    }
    assert None not in null_row_features.values()


def test_scans_edge_case_rows_without_truncation(spark, model):
    long_text = f'{generate_text(30_000, 1)} api_key = "{KEY}"'
    rows = [
        *make_edge_case_rows(),
        *[(None, long_text, "config.yaml")] * 2,
        (8, "0123456789" * 3_000),
    ]
    assert collect_multiset(
        scan_secrets(documents(spark, rows), model).drop("score")
    ) == collect_multiset(
        [
            (
                None,
                "config.yaml",
                long_text.index(KEY),
                24,
                "Zq8",
                sha256(KEY.encode()).hexdigest(),
            )
        ]
    )


def test_reports_every_candidate_without_training_data(spark):
    empty_docs = documents(spark, [])
    empty_findings = find_candidates(empty_docs, "source").withColumn(
        "is_secret", lit(True)
    )
    model = fit_secret_model(empty_findings, build_dictionary(empty_docs))
    assert scan_secrets(empty_docs, model).collect() == []
    assert values(scan_secrets(documents(spark, [case(5)]), model), "score") == [1.0]


def test_dictionary_selects_words_by_document_frequency(spark):
    docs = documents(
        spark, [(1, "zebra zebra zebra otter"), (2, "otter a1heron"), (3, None)]
    )
    assert set(build_dictionary(docs, 1)) - set(build_dictionary(docs, 0)) == {"otter"}

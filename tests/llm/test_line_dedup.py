import random
from itertools import combinations, pairwise

import pytest

from martwright.llm.line_dedup import Winnower, remove_repeated_runs
from tests.llm.corpora import make_edge_case_rows, documents, generate_text
from tests.support import collect_multiset


def brute_force(rows, min_lines, min_words):
    """Compute the expected output by comparing every run of lines with every earlier run."""
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start, end in combinations(range(len(nonblank_indices) + 1), 2):
            run = tuple(lines[index].strip() for index in nonblank_indices[start:end])
            if run in seen and (
                len(run) >= min_lines or len(" ".join(run).split()) >= min_words
            ):
                removed_indices.update(nonblank_indices[start:end])
            seen.add(run)
        for prev_index, next_index in pairwise(nonblank_indices):
            if {prev_index, next_index} <= removed_indices:
                removed_indices.update(range(prev_index, next_index))
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        yield doc_id, "\n".join(remaining_lines), len(removed_indices)


@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (5, 12), (1, 50)])
def test_removes_repeated_runs_and_keeps_first_occurrence(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        "a",
        " a\r",
        "b",
        "c c c",
        generate_text(7, 1),
        generate_text(30, 2),
        generate_text(55, 3),
    ]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 12)))) for n in range(150)
    ]
    result = remove_repeated_runs(documents(spark, rows), min_lines, min_words)
    expected = brute_force(rows, min_lines, min_words)
    assert collect_multiset(
        result.select("doc_id", "text", "removed_lines")
    ) == collect_multiset(expected)


def test_records_source_of_removed_runs_and_keeps_short_repeats(spark):
    passage = generate_text(60, "passage")
    rows = [
        (7, "Home\none\ntwo\nthree\nfour\nend of seven"),
        (8, f"{passage}\nend of eight"),
        (9, f"Home\nnew\none\ntwo\n\nthree\nfour\nown\n{passage}"),
        (None, "two\nthree\nfour"),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_runs(documents(spark, rows)).collect()
    }
    assert [(doc_id, result[doc_id].text) for doc_id in (7, 8)] == rows[:2]
    assert (result[9].text, result[None].text) == ("Home\nnew\nown", "")
    assert result[9].removed_runs == [(2, 6, 7), (8, 8, 8)]


def test_winnowing_has_expected_fingerprint_density():
    hashes = random.Random(0).randbytes(16 * 3_000)
    selected = Winnower(min_lines=9, min_words=99).select(hashes, [1] * 3_000)
    assert len(selected) / 3_000 == pytest.approx(2 / (9 + 1), abs=0.02)


def test_edge_case_rows_are_unchanged(spark):
    docs = documents(spark, [*make_edge_case_rows(), (8, "x\ny\nz"), (8, "x\ny\nz")])
    assert collect_multiset(
        remove_repeated_runs(docs).select(docs.columns)
    ) == collect_multiset(docs)


def test_long_run_of_identical_lines_deduplicates_to_one_line(spark):
    (row,) = remove_repeated_runs(
        documents(spark, [(1, "\n".join(["spam"] * 20_000))])
    ).collect()
    assert (row.text, row.removed_runs) == ("spam", [(1, 19_999, 1)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(documents(spark, [])).collect() == []

"""Line-level deduplication that uses winnowing to remove runs of lines seen earlier in the corpus.

A window is a minimal run of lines that meets the removal threshold. The minimum line hash of each
window is a fingerprint, so two copies of such a run are guaranteed to share one. The join uses only
fingerprints. Each match is then extended in both directions to its surrounding windows, and each
extension is compared with the first occurrence of the same lines. Overlapping extensions are merged
into complete runs. A very frequent line therefore costs one row per occurrence, not one per pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from martwright.llm.documents import (
    KEY_TYPE,
    document_key,
    pack_rows,
    text_bytes,
    unpack_rows,
)
from martwright.llm.tables import skew_join_aggregate, materialize_and_cleanup
from martwright.llm.tasks import Rows, map_partitions, map_values
from martwright.storage.scratch import temporary_tables

MIN_LINES = 3
MIN_WORDS = 50

_HASH_BYTES = 16
_RUNS_TYPE = "array<struct<first_line: int, last_line: int, first_seen_in: bigint>>"


class Winnower(NamedTuple):
    """Selects fingerprints for all runs of at least ``min_lines`` lines or ``min_words`` words."""

    min_lines: int
    min_words: int

    def windows(self, word_counts: Sequence[int]) -> set[tuple[int, int]]:
        """Return the bounds of the shortest qualifying run that starts or ends at each line."""
        prefix_sums = np.concatenate([[0], np.cumsum(word_counts)])
        starts = np.arange(len(word_counts))
        ends = starts + 1
        ends_by_words = np.searchsorted(
            prefix_sums, prefix_sums[starts] + self.min_words
        )
        starts_by_words = (
            np.searchsorted(prefix_sums, prefix_sums[ends] - self.min_words, "right")
            - 1
        )
        forward = zip(
            starts.tolist(), np.minimum(starts + self.min_lines, ends_by_words).tolist()
        )
        backward = zip(
            np.maximum(ends - self.min_lines, starts_by_words).tolist(), ends.tolist()
        )
        runs = {*forward, *backward}
        return {
            (start, end)
            for start, end in runs
            if start >= 0 and end <= len(word_counts)
        }

    def select(
        self, line_hashes: bytes, word_counts: Sequence[int]
    ) -> dict[int, list[tuple]]:
        """Group windows by the position of their minimum hash, taking the leftmost on ties."""
        values = _fingerprint_values(line_hashes)
        windows_by_position: dict[int, list[tuple]] = {}
        for start, end in self.windows(word_counts):
            position = values.index(min(values[start:end]), start)
            windows_by_position.setdefault(position, []).append((start, end))
        return windows_by_position


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove runs of at least ``min_lines`` lines or ``min_words`` words that occurred earlier.

    Earlier means in a document with a smaller id, or earlier in the same text. Lines are stripped
    before comparison. Blank lines are ignored, but are removed if the surrounding lines are.

    Every input row is returned with all its columns, the deduplicated ``text``, and two columns
    that overwrite any of the same name: ``removed_lines`` and ``removed_runs``. The latter holds
    each run's first and last line (zero-based) and the document where its start was first seen.
    Null text stays null. Rows with the same id and text count as one document, and null ids sort
    last.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    winnower = Winnower(min_lines, min_words)
    with temporary_tables():
        fingerprints = materialize_and_cleanup(
            _fingerprint_documents(docs, winnower).dropDuplicates(["doc"]),
            "line-hashes",
        )
        extensions = _extend_matches(
            fingerprints.join(_find_matching_positions(fingerprints), "doc"), winnower
        )
        repeats = _find_repeated_extensions(
            materialize_and_cleanup(extensions, "extensions")
        )
        repeats = materialize_and_cleanup(repeats, "repeated-runs", outlive_block=True)

    text = col("row.text")
    text_with_repeats = when(col("repeats").isNotNull(), text.cast("binary"))
    dedup_result = map_values(
        [text_with_repeats, col("repeats")],
        _remove_repeats,
        f"struct<text: binary, lines: long, runs: {_RUNS_TYPE}>",
    )
    # Force a sort-merge join. The repeats grow with the corpus and are far smaller on disk than in
    # memory, so Spark's size estimate could trigger an unsafe broadcast.
    return unpack_rows(
        pack_rows(docs)
        .join(repeats.hint("merge"), "doc", "left")
        .withColumn("cut", dedup_result),
        {
            "text": coalesce(col("cut.text").cast("string"), text),
            "removed_lines": coalesce("cut.lines", lit(0)),
            "removed_runs": coalesce("cut.runs", array().cast(_RUNS_TYPE)),
        },
    )


def _fingerprint_values(line_hashes: bytes) -> list[int]:
    """Truncate each line hash to 64 bits. A collision only costs an unnecessary extension."""
    return np.frombuffer(line_hashes, "<i8")[::2].tolist()


def _fingerprint_documents(docs: DataFrame, winnower: Winnower) -> DataFrame:
    """Return each document's fingerprints and its non-blank line numbers, hashes and word counts."""

    def fingerprint_partition(rows: Rows) -> Rows:
        for doc, text in rows:
            stripped = enumerate(map(bytes.strip, text.split(b"\n")))
            lines = {line_number: line for line_number, line in stripped if line}
            hashes = b"".join(map(xxhash.xxh3_128_digest, lines.values()))
            word_counts = [len(line.split()) for line in lines.values()]
            if positions := sorted(winnower.select(hashes, word_counts)):
                values = _fingerprint_values(hashes)
                fingerprints = [(position, values[position]) for position in positions]
                yield doc, list(lines), hashes, word_counts, fingerprints

    return map_partitions(
        docs.select(document_key(), text_bytes()),
        fingerprint_partition,
        f"doc {KEY_TYPE}, line_numbers array<int>, line_hashes binary, word_counts array<int>, "
        "fingerprints array<struct<position: int, fingerprint: bigint>>",
    )


def _find_matching_positions(fingerprints: DataFrame) -> DataFrame:
    """Return, per document, the positions of fingerprints that occur more than once in the corpus."""
    occurrences = fingerprints.select("doc", inline("fingerprints"))
    duplicates = (
        occurrences.groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    matched = skew_join_aggregate(occurrences, duplicates, "fingerprint")
    return matched.groupBy("doc").agg(collect_list("position").alias("matched"))


def _extend_matches(matches: DataFrame, winnower: Winnower) -> DataFrame:
    """Extend each match to every window in which it is the minimum, and hash each window."""

    def extend_partition(rows: Rows) -> Rows:
        for doc, line_numbers, hashes, word_counts, matched_positions in rows:
            windows_by_position = winnower.select(hashes, word_counts)
            for position in matched_positions:
                for start, end in windows_by_position[position]:
                    window_hashes = hashes[start * _HASH_BYTES : end * _HASH_BYTES]
                    yield doc, line_numbers[start], line_numbers[
                        end - 1
                    ], xxhash.xxh3_128_digest(window_hashes)

    return map_partitions(
        matches.select("doc", "line_numbers", "line_hashes", "word_counts", "matched"),
        extend_partition,
        f"doc {KEY_TYPE}, first_line int, last_line int, lines binary",
    )


def _find_repeated_extensions(extensions: DataFrame) -> DataFrame:
    """Return, per document, the extensions that duplicate an earlier occurrence, in line order."""
    location = struct("doc", "first_line")
    first_occurrences = extensions.groupBy("lines").agg(
        F.min(location).alias("first"), count("*").alias("n")
    )
    repeated = skew_join_aggregate(
        extensions, first_occurrences.filter(col("n") > 1), "lines"
    )
    repeat = struct(
        "first_line", "last_line", col("first.doc.doc_id").alias("first_seen_in")
    )
    duplicates = repeated.filter(location != col("first"))
    return duplicates.groupBy("doc").agg(
        sort_array(collect_list(repeat)).alias("repeats")
    )


def _remove_repeats(text: bytes | None, repeats: list[dict] | None) -> tuple | None:
    """Merge repeats that overlap or are separated only by blank lines, then remove them."""
    if not repeats:
        return None
    lines, runs = text.split(b"\n"), repeats[:1]
    for repeat in repeats[1:]:
        if any(
            map(bytes.strip, lines[runs[-1]["last_line"] + 1 : repeat["first_line"]])
        ):
            runs.append(repeat)
        else:
            runs[-1]["last_line"] = max(runs[-1]["last_line"], repeat["last_line"])
    retained_lines, next_start = [], 0
    for run in runs:
        retained_lines += lines[next_start : run["first_line"]]
        next_start = run["last_line"] + 1
    retained_lines += lines[next_start:]
    return b"\n".join(retained_lines), len(lines) - len(retained_lines), runs

"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa

SYLLABLES = "ka lo mi ne su ta ri po ve gu an el or im".split()

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "doc row key block bytes score kept size start ids cut repeats node".split()
)


def generate_text(num_words, seed):
    """Generate random pseudo-words. Texts with different seeds share almost no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def replace_random_words(text, num_edits, seed):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows():
    """Return ``(doc_id, text)`` rows: nulls, duplicate rows and ids, blank, Unicode and long text."""
    return [
        (1, "Plain words, twice."),
        (1, "Plain words, twice."),
        (1, "Another text under the same id"),
        (2, None),
        (3, ""),
        (4, " \t\r\n\x0b\x0c "),
        (None, "PLAIN words, twice."),
        (None, "A text that has no id"),
        (None, None),
        (5, "Ünï çödé İß 漢字かな 🙂 x\x00y  it's we'll\n\n  12,345 <|endoftext|>  "),
        (6, generate_text(30_000, "long")),
        (7, "ab" * 20_000),
        (-(2**63), "a"),
        (2**63 - 1, "A"),
    ]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding many extra columns."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
        "n_chars": pa.nulls(len(rows), pa.int64()),
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, pa.array(["extra"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(partitions)

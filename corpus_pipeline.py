"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last
return exactly the columns of ``documents``, so any extra ones are dropped. Every stage tolerates
nulls, duplicate rows and empty input; see each stage's docstring for how they are handled.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from martwright.llm import byte_bpe
from martwright.llm.documents import DOCUMENT_COLUMNS, WORD_PATTERN
from martwright.llm.jobs import (
    SOURCE_WEIGHTS,
    load_multilingual_vocabulary,
    train_toxicity_model,
)
from martwright.llm.line_dedup import remove_repeated_runs
from martwright.llm.mixing import build_mixed_documents, plan_mix
from martwright.llm.near_dedup import drop_near_duplicates
from martwright.llm.tables import materialize_and_cleanup
from martwright.llm.toxicity import drop_toxic_docs
from martwright.session import build_session
from martwright.sources.tables import table_path
from martwright.storage.scratch import temporary_tables


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Training does not use ``docs``, so it can be a new, unlabelled batch. Rows without text are kept.
    """
    return drop_toxic_docs(
        docs.select(*DOCUMENT_COLUMNS), train_toxicity_model(spark, sf_dir)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences, and drop documents that this leaves without any words."""
    deduped = remove_repeated_runs(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_n_chars(
        deduped.filter((col("removed_lines") == 0) | col("text").rlike(WORD_PATTERN))
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first row per near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, repeating or truncating them while preserving ids."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return _recompute_n_chars(
        build_mixed_documents(docs, plan_mix(docs, SOURCE_WEIGHTS))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count and the SHA-256 hash of the decoded bytes."""
    return byte_bpe.round_trip(docs, load_multilingual_vocabulary()).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        with temporary_tables():
            docs = materialize_and_cleanup(
                stage(spark, docs, sf_dir), name, outlive_block=True
            )
    return docs


def main() -> None:
    """Run the pipeline with the input and output paths given on the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data).write.parquet(options.output)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    main()

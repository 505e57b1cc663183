"""Predefined corpus jobs over a data directory of documents, labels, pages and embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    sha2,
    size,
)

from martwright.llm import byte_bpe
from martwright.llm.exact_dedup import find_exact_duplicates
from martwright.llm.line_dedup import remove_repeated_runs
from martwright.llm.mixing import plan_mix, cyclic_weights, count_sampled_words
from martwright.llm.near_dedup import find_near_duplicates
from martwright.llm.neighbours import build_index, search
from martwright.llm.pretokens import tokenizer_file
from martwright.llm.sketches import Similarity
from martwright.llm.style_tree import extract_main_text
from martwright.llm.token_counts import count_tokens, load_unigram_model
from martwright.llm.toxicity import ToxicityModel, score_toxicity
from martwright.llm.toxicity_training import fit_toxicity
from martwright.sources.tables import table_path

PIECES_FILE = "piece_bpe_32k.model"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)


def is_held_out() -> Column:
    """Flag the 20% of documents that are held out from training as a test set."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out set."""
    labels = _read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(_read_table(spark, data_dir, "documents"), labels)


def load_multilingual_vocabulary() -> byte_bpe.Vocabulary:
    """Load the byte-level BPE ranks from ``TOKENIZER_DIR``."""
    return byte_bpe.load_vocabulary(tokenizer_file(RANKS_FILE))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model."""
    model = load_unigram_model(tokenizer_file(PIECES_FILE))
    return count_tokens(_read_table(spark, data_dir, "documents"), model)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occurred earlier in the corpus."""
    return remove_repeated_runs(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content from every web page."""
    return extract_main_text(_read_table(spark, data_dir, "pages"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id that is a multiple of 100."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter(col("vec_id") % 100 == 0))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    docs = _read_table(spark, data_dir, "documents")
    return byte_bpe.round_trip(docs, load_multilingual_vocabulary()).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights 5, 2 and 1, and count the words sampled per document."""
    return count_sampled_words(
        plan_mix(_read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    docs = _read_table(spark, data_dir, "documents")
    groups = find_exact_duplicates(docs, normalize=bytes.lower, keep="largest")
    return groups.withColumn("text_sha256", lower(F.hex("content_hash"))).drop(
        "content_hash"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on three-word shingles."""
    similarity = Similarity(shingle_words=3, threshold=0.85)
    return find_near_duplicates(_read_table(spark, data_dir, "documents"), similarity)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    scored = score_toxicity(
        _read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))

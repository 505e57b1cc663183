"""Weighted mixing of data sources in fixed-length blocks.

Each source's documents are concatenated in a seeded order, and the resulting word stream is split
into numbered blocks. For each output shard, the number of slots per source is sampled from a
multinomial. A per-epoch pseudorandom permutation maps a source's n-th slot to a block, so blocks
are sampled without replacement within an epoch. Slots and blocks are joined on that block index.
Only sizes and keys are shuffled until the text is requested.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martwright.llm.documents import (
    KEY_TYPE,
    WORD_PATTERN,
    document_key,
    deduplicate_by_key,
    pack_rows,
    unpack_rows,
)
from martwright.llm.hashing import permute
from martwright.llm.tables import materialize_and_cleanup
from martwright.llm.tasks import Rows, map_partitions, map_values
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import temporary_tables

# Weights are configured per source, so a source column with higher cardinality is rejected.
MAX_SOURCES = 100_000

# Slots are first allocated to runs of this many shards; each run is then sampled independently.
_SHARDS_PER_RUN = 64

Weights = Mapping[str | None, float]


class ShardLayout(NamedTuple):
    """Words per block, blocks per shard, and the random seed used for all sampling."""

    block_words: int = 2048
    shard_blocks: int = 8192
    seed: int = 0


class MixPlan(NamedTuple):
    """A sampling plan for a mix, without the document text.

    ``placed`` has one row per input row, with its ``start`` offset in the source's word stream.
    ``pieces`` has one row per document span assigned to a slot: ``shard``, ``slot``, ``epoch``,
    ``first_word`` and ``n_words``.
    """

    placed: DataFrame
    pieces: DataFrame


def cyclic_weights(*pattern: float) -> Callable[[Sequence[str | None]], Weights]:
    """Return a function that assigns weights to sources by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    total_words: int | None = None,
    max_epochs: int = 3,
    layout: ShardLayout = ShardLayout(),
) -> MixPlan:
    """Allocate ``total_words`` (default: the corpus word count) across sources by weight.

    ``weights`` is either a mapping, where missing sources default to 0, or a function that builds
    one from the sources sorted by code point, nulls last. Each source is capped at ``max_epochs``
    passes, and the excess is redistributed to the others. A source's last block is truncated to
    meet its target to the nearest word. The plan is independent of the input partitioning.

    Null is treated as a regular source, and null text counts as zero words. Every row counts as a
    document, including duplicates and rows with a null id. Other columns are ignored.
    """
    with temporary_tables():
        word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast(
            "long"
        )
        doc_sizes = materialize_and_cleanup(
            docs.select(document_key(), "source", word_count.alias("size")), "sizes"
        )
        source_sizes = _count_words_by_source(doc_sizes)
        source_weights = weights(list(source_sizes)) if callable(weights) else weights
        targets = allocate_capped_shares(
            sum(source_sizes.values()) if total_words is None else total_words,
            [source_weights.get(source, 0) for source in source_sizes],
            [max_epochs * n_words for n_words in source_sizes.values()],
        )
        doc_offsets = materialize_and_cleanup(
            _assign_stream_offsets(doc_sizes, source_sizes, targets, layout.seed),
            "placed",
            outlive_block=True,
        )
    slots = sample_slots(
        docs.sparkSession,
        list(source_sizes.values()),
        list(map(round, targets)),
        layout,
    )
    return MixPlan(
        doc_offsets, _join_blocks_to_slots(doc_offsets, slots, layout.block_words)
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return each row's ``size``, its source's size and ``target``, and sampled words (``taken``)."""
    join_keys = ["source_number", "start", "size"]
    sampled_counts = plan.pieces.groupBy(join_keys).agg(F.sum("n_words").alias("taken"))
    return plan.placed.join(sampled_counts, join_keys, "left").select(
        col("doc.doc_id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "source",
    )


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per sampled document and epoch, preserving all input columns.

    The text of a partially sampled document is trimmed to the sampled words.
    """
    return unpack_rows(_extract_pieces(docs, plan), {"text": array_join("texts", "")})


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Build one training block per ``shard`` and ``slot``, with newline-separated documents."""
    pieces = _extract_pieces(docs, plan).select(
        "row.source", "doc.doc_id", "start", inline(arrays_zip("pieces", "texts"))
    )
    sorted_pieces = sort_array(collect_list(struct("start", "doc_id", "texts")))
    return pieces.groupBy("pieces.shard", "pieces.slot", "source").agg(
        F.sum("pieces.n_words").alias("n_words"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        array_join(sorted_pieces["texts"], "\n").alias("text"),
    )


def allocate_capped_shares(
    total: int, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other entries."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights cannot be negative")
    exact_weights = {
        idx: Fraction(weight) for idx, weight in enumerate(weights) if weight
    }
    shares = [Fraction(0)] * len(caps)
    remaining = Fraction(total)
    remaining_weight = sum(exact_weights.values())
    for idx in sorted(exact_weights, key=lambda idx: caps[idx] / exact_weights[idx]):
        shares[idx] = min(
            Fraction(caps[idx]), remaining * exact_weights[idx] / remaining_weight
        )
        remaining = remaining - shares[idx]
        remaining_weight = remaining_weight - exact_weights[idx]
    return shares


def sample_slots(
    spark: SparkSession,
    sizes: Sequence[int],
    quotas: Sequence[int],
    layout: ShardLayout,
) -> DataFrame:
    """Assign a ``block`` to every shard slot, given each source's size and quota in words."""
    sizes, quotas = np.array(sizes, np.int64), np.array(quotas, np.int64)
    full_epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
    block_quotas = full_epochs * _count_blocks(sizes, layout) + _count_blocks(
        remainder, layout
    )
    blocks_per_run = layout.shard_blocks * _SHARDS_PER_RUN
    n_runs = math.ceil(int(block_quotas.sum()) / blocks_per_run)

    def sample_partition(rows: Rows) -> Rows:
        for (run,) in rows:
            run_offsets, run_counts = next(
                islice(
                    _sample_source_counts(
                        block_quotas, blocks_per_run, (layout.seed, 0)
                    ),
                    run,
                    None,
                )
            )
            shards = _sample_source_counts(
                run_counts, layout.shard_blocks, (layout.seed, 1, run)
            )
            for shard, (shard_offsets, shard_counts) in enumerate(
                shards, run * _SHARDS_PER_RUN
            ):
                slot_order = np.random.default_rng((layout.seed, 2, shard)).permutation(
                    shard_counts.sum()
                )
                slots = iter(slot_order.tolist())
                for source in np.flatnonzero(shard_counts).tolist():
                    sample_indices = (
                        run_offsets[source]
                        + shard_offsets[source]
                        + np.arange(shard_counts[source])
                    )
                    for block in _select_source_blocks(
                        sample_indices, source, sizes[source], quotas[source], layout
                    ):
                        yield shard, next(slots), source, *block

    return map_partitions(
        spark.range(0, n_runs, numPartitions=max(n_runs, 1)),
        sample_partition,
        "shard long, slot int, source_number int, epoch int, block long, length long",
    )


def _count_blocks(word_counts: np.ndarray, layout: ShardLayout) -> np.ndarray:
    return -(-word_counts // layout.block_words)


def _sample_source_counts(
    block_quotas: np.ndarray, batch_size: int, seed: tuple
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each source's starting offset and sampled slot count for every batch of slots.

    The multinomial probabilities are proportional to the remaining quotas, so the totals are exact.
    """
    rng = np.random.default_rng(seed)
    remaining = block_quotas.copy()
    while remaining.any():
        offsets = block_quotas - remaining
        free_slots = min(batch_size, remaining.sum())
        while free_slots:
            sampled = np.minimum(
                rng.multinomial(free_slots, remaining / remaining.sum()), remaining
            )
            remaining = remaining - sampled
            free_slots = free_slots - sampled.sum()
        yield offsets, block_quotas - remaining - offsets


def _select_source_blocks(
    sample_indices: np.ndarray, source: int, size: int, quota: int, layout: ShardLayout
) -> Rows:
    """Map sample indices to (epoch, block, word count). A partial block comes last in its epoch."""
    epochs, positions = np.divmod(sample_indices, _count_blocks(size, layout))
    blocks = positions.copy()
    n_full_blocks = int(size // layout.block_words)
    for epoch in np.unique(epochs).tolist():
        permute_mask = (epochs == epoch) & (positions < n_full_blocks)
        blocks[permute_mask] = permute(
            positions[permute_mask], n_full_blocks, (layout.seed, 3, source, epoch)
        )
    remaining_in_epoch = (
        np.minimum(size, quota - epochs * size) - positions * layout.block_words
    )
    lengths = np.minimum(remaining_in_epoch, layout.block_words)
    return zip(epochs.tolist(), blocks.tolist(), lengths.tolist())


def _count_words_by_source(doc_sizes: DataFrame) -> dict[str | None, int]:
    """Return the word count per source, with sources sorted by code point, nulls last."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size"))
    rows = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    return dict(map(tuple, rows))


def _assign_stream_offsets(
    doc_sizes: DataFrame, source_sizes: dict, targets: Sequence[Fraction], seed: int
) -> DataFrame:
    """Add each document's ``start`` offset in its source's word stream, ordered by a seeded hash.

    To avoid skew from large sources, rows are bucketed by the leading bits of the hash and the
    cumulative sum is computed per bucket.
    """
    spark = doc_sizes.sparkSession
    sources = pa.table(
        {
            "name": pa.array(source_sizes.keys(), pa.string()),
            "source_number": pa.array(range(len(source_sizes)), pa.int32()),
            "source_size": pa.array(source_sizes.values(), pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
        }
    )
    join_condition = col("source").eqNullSafe(col("name"))
    bucket_bits = (8 * get_shuffle_partitions(spark)).bit_length()
    bucketed_docs = (
        doc_sizes.join(broadcast(spark.createDataFrame(sources)), join_condition)
        .withColumn("ticket", xxhash64(lit(seed), "doc"))
        .withColumn("lane", shiftright("ticket", 64 - bucket_bits))
    )
    bucket_keys = ["source_number", "lane"]
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source_number").orderBy("lane")
    )
    buckets = bucketed_docs.groupBy(bucket_keys).agg(F.sum("size").alias("words"))
    buckets = buckets.select(
        *bucket_keys, (cumulative_words - col("words")).alias("lane_start")
    )
    running_window = Window.partitionBy(bucket_keys).orderBy("ticket", "doc")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start = col("lane_start") + F.sum("size").over(running_window) - col("size")
    return bucketed_docs.join(buckets, bucket_keys).select(
        "doc",
        "source",
        "source_number",
        "source_size",
        "target",
        "size",
        start.alias("start"),
    )


def _join_blocks_to_slots(
    doc_offsets: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    """Join the blocks that each document spans to their assigned slots."""
    start = col("start")
    end = col("start") + col("size")
    spanned_blocks = expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    doc_blocks = doc_offsets.filter(col("size") > 0).withColumn(
        "block", explode(spanned_blocks)
    )
    block_start = col("block") * block_words
    piece_start = greatest(start, block_start)
    # Force a sort-merge join: Spark estimates the size of slots from the few run ids that
    # generate it, and would otherwise broadcast it.
    pieces = doc_blocks.join(slots.hint("merge"), ["source_number", "block"]).select(
        *("doc", "source", "source_number", "start", "size", "shard", "slot", "epoch"),
        (piece_start - start).alias("first_word"),
        (least(end, block_start + col("length")) - piece_start).alias("n_words"),
    )
    return pieces.filter(col("n_words") > 0)


def _extract_pieces(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the packed ``row``, sorted ``pieces`` and their ``texts`` per document and epoch."""
    piece = struct("first_word", "n_words", "shard", "slot")
    doc_pieces = plan.pieces.groupBy(
        struct("doc", "source").alias("key"), "start", "size", "epoch"
    )
    doc_pieces = doc_pieces.agg(sort_array(collect_list(piece)).alias("pieces"))
    join_key = struct("doc", "row.source").cast(
        f"struct<doc: {KEY_TYPE}, source: string>"
    )
    unique_docs = deduplicate_by_key(pack_rows(docs).withColumn("key", join_key), "key")
    text = col("row.text")
    is_full_doc = col("pieces")[0]["n_words"] == col("size")
    text_to_slice = when(~is_full_doc, make_valid_utf8(text))
    texts = map_values([text_to_slice, col("pieces")], _slice_text, "array<string>")
    return doc_pieces.join(unique_docs, "key").select(
        "key.doc", "row", "start", "pieces", coalesce(texts, array(text)).alias("texts")
    )


def _slice_text(text: str | None, pieces: list[dict]) -> list[str] | None:
    """Return the text of each piece, keeping trailing whitespace so concatenation is lossless."""
    if text is None:
        return None
    word_offsets = [
        0,
        *(word.start() for word in islice(re.finditer(WORD_PATTERN, text), 1, None)),
        len(text),
    ]
    spans = (
        (piece["first_word"], piece["first_word"] + piece["n_words"])
        for piece in pieces
    )
    return [text[word_offsets[start] : word_offsets[end]] for start, end in spans]

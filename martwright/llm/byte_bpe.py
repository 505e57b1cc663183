"""Byte-level BPE tokenization that encodes each distinct word in the corpus once.

1. Split each block of documents into pre-tokens and store their positions in a table bucketed by
   block. Only a block's distinct words are shuffled, so frequent words do not become hot keys.
2. Shuffle the requests by word hash, so that each word is encoded once by its owner partition.
3. Join the token ids back to the blocks and order them by position.

A block's request to an owner partition is packed into one compressed row, as is the reply.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    length,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from martwright.llm.documents import doc_id, sanitize_text
from martwright.llm.pretokens import PretokenBlock, split_block
from martwright.llm.tasks import (
    Rows,
    rows_to_batches,
    chunk_by_size,
    map_groups,
    map_partitions,
    row_bytes,
    batches_to_rows,
)
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import materialize_bucketed

# Standard byte-level pre-tokenization: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 8 * 2**20

# LRU cache size per owner; evicted words may be encoded again. There is one owner per shuffle
# partition, so increase the partition count to avoid evictions.
_WORDS_PER_PARTITION = 500_000

_ENCODED_SCHEMA = "doc_id long, ids array<int>"

# Separates the words of a request; UTF-8 never contains this byte.
_SEPARATOR = b"\xff"


class Vocabulary(NamedTuple):
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN


def load_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} does not have a token for every byte")
    return Vocabulary(ranks, pattern)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per document, without truncation or special tokens.

    Each input row produces one output row, including duplicates and rows without an id. Null or
    empty text produces an empty list, and other columns are ignored. A block holds about
    ``block_bytes`` of text, or a single larger document.
    """
    return _encode_blocks(docs, vocabulary, block_bytes).mapInArrow(
        _blocks_to_document_batches, _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` to bytes, adding or replacing the ``decoded`` column.

    The id-to-bytes lookup table has only one row per token, so it is broadcast and joined within
    each task to avoid a shuffle. A list that is null, or contains a null or unknown id, decodes to
    null.
    """
    decode_udf = arrow_udf(
        _make_byte_decoder(encoded.sparkSession, vocabulary), "binary"
    )
    return encoded.withColumn("decoded", decode_udf(col("ids").cast("array<int>")))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Encode and then decode documents, using one Python worker per task instead of two."""
    decode_ids = _make_byte_decoder(docs.sparkSession, vocabulary)

    def decode_blocks(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks_to_document_batches(blocks):
            yield batch.append_column("decoded", decode_ids(batch["ids"]))

    encoded_blocks = _encode_blocks(docs, vocabulary, block_bytes)
    return encoded_blocks.mapInArrow(
        decode_blocks, f"{_ENCODED_SCHEMA}, decoded binary"
    )


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a pre-token by repeatedly merging the lowest-rank adjacent pair, leftmost first.

    A heap keeps this O(n log n), even for a word of a million bytes.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # ends[i] is the end offset of the token at byte i, or 0 once merged into the previous token.
    ends = list(range(1, size + 1))
    previous = list(range(-1, size))
    pairs = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := ranks.get(word[start : start + 2])) is not None
    ]
    heapq.heapify(pairs)
    while pairs:
        _, start, middle, end = heapq.heappop(pairs)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (rank := ranks.get(word[previous[start] : end])) is not None:
            heapq.heappush(pairs, (rank, previous[start], start, end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heapq.heappush(pairs, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _make_byte_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that decodes id lists to bytes, in order, via a broadcast lookup table."""
    ranks = vocabulary.ranks
    columns = pa.array(ranks.values(), pa.int32()), pa.array(ranks.keys(), pa.binary())
    broadcast_lookup = spark.sparkContext.broadcast(columns)

    def decode_ids(ids: pa.Array) -> pa.Array:
        vocab_ids, vocab_bytes = broadcast_lookup.value
        tokens = vocab_bytes.take(pc.index_in(ids.values, vocab_ids))
        tokens_by_row = pa.ListArray.from_arrays(
            ids.offsets, tokens, mask=ids.is_null()
        )
        return pc.binary_join(tokens_by_row, b"")

    return decode_ids


def _encode_blocks(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int
) -> DataFrame:
    """Return each block's word positions joined with the ``replies`` from the owner partitions."""
    blocks = _build_pretoken_blocks(docs, vocabulary.pattern, block_bytes)
    requests = blocks.select(posexplode("requests").alias("owner", "words"), "block")
    replies = _encode_words(requests.filter(length("words") > 0), vocabulary.ranks)
    by_owner = sort_array(collect_list(struct("owner", "lengths", "ids")))
    joined = blocks.join(
        replies.groupBy("block").agg(by_owner.alias("replies")), "block", "left"
    )
    return joined.select("doc_ids", "bounds", "positions", "owners", "replies")


def _build_pretoken_blocks(
    docs: DataFrame, pattern: str, block_bytes: int
) -> DataFrame:
    """Materialize one row per block with its word positions and a request per owner partition."""
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    split_regex = regex.compile(pattern)

    def pretokenize(rows: Rows) -> Rows:
        for chunk in chunk_by_size(rows, row_bytes, block_bytes):
            yield _partition_words(
                split_block(chunk, split_regex.findall), num_partitions
            )

    blocks = map_partitions(
        docs.select(doc_id(), sanitize_text()),
        pretokenize,
        "doc_ids array<long>, bounds binary, positions binary, owners int, requests array<binary>",
    )
    blocks_with_ids = blocks.withColumn("block", monotonically_increasing_id())
    return materialize_bucketed(blocks_with_ids, "pretokens", "block")


def _partition_words(block: PretokenBlock, num_partitions: int) -> tuple:
    """Hash-partition a block's words into requests and return the block's row.

    A word's address is ``offset in its request * num_partitions + partition_id``.
    """
    requests: list[list[bytes]] = [[] for _ in range(num_partitions)]
    addresses = np.empty(len(block.words), np.int32)
    for index, word in enumerate(map(str.encode, block.words)):
        partition_id = xxhash.xxh3_64_intdigest(word) % num_partitions
        addresses[index] = len(requests[partition_id]) * num_partitions + partition_id
        requests[partition_id].append(word)
    payloads = [
        zstandard.compress(_SEPARATOR.join(words)) if words else b""
        for words in requests
    ]
    return (
        block.doc_ids,
        _compress_ints(block.bounds),
        _compress_ints(addresses[block.positions]),
        num_partitions,
        payloads,
    )


def _encode_words(requests: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Encode each request's words, returning their token ``ids`` and per-word token counts."""
    broadcast_ranks = requests.sparkSession.sparkContext.broadcast(ranks)

    def encode_requests(rows: Rows) -> Rows:
        tokenize = lru_cache(_WORDS_PER_PARTITION)(
            partial(merge_word, ranks=broadcast_ranks.value)
        )
        for partition_id, request, block_id in rows:
            words = zstandard.decompress(request).split(_SEPARATOR)
            ids = pa.array(list(map(tokenize, words)), pa.list_(pa.int32()))
            yield block_id, partition_id, _compress_ints(
                ids.value_lengths().to_numpy()
            ), _compress_ints(ids.values.to_numpy())

    return map_groups(
        requests, encode_requests, "block long, owner int, lengths binary, ids binary"
    )


def _blocks_to_document_batches(
    blocks: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
    return rows_to_batches(
        (
            doc
            for block in batches_to_rows(blocks)
            for doc in _reassemble_documents(*block)
        ),
        schema,
    )


def _reassemble_documents(
    doc_ids: list,
    bounds: bytes,
    positions: bytes,
    num_partitions: int,
    replies: list[dict] | None,
) -> Iterator[tuple]:
    """Yield ``(doc_id, ids)`` for each document in a block, with ids in the original word order."""
    if not replies:
        yield from ((doc, []) for doc in doc_ids)
        return
    lengths = [_decompress_ints(reply["lengths"]) for reply in replies]
    partition_sizes = np.zeros(num_partitions, np.int64)
    partition_sizes[[reply["owner"] for reply in replies]] = list(map(len, lengths))
    partition_starts = np.cumsum(partition_sizes) - partition_sizes
    ids_by_word = pa.LargeListArray.from_arrays(
        np.cumsum(np.concatenate([[0], *lengths])),
        np.concatenate([_decompress_ints(reply["ids"]) for reply in replies]),
    )
    for doc, addresses in zip(
        doc_ids, np.split(_decompress_ints(positions), _decompress_ints(bounds)[1:-1])
    ):
        offsets, partition_ids = np.divmod(addresses, num_partitions)
        yield doc, np.array(
            ids_by_word.take(partition_starts[partition_ids] + offsets).values
        )


def _compress_ints(values: np.ndarray) -> bytes:
    """Split 32-bit integers into byte planes (grouped by byte position) and compress them."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), "<i4")

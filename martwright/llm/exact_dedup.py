"""Exact deduplication that compares full byte strings rather than their hashes.

Each task first pre-aggregates its duplicates into partial groups ("bundles"). This limits skew: a
very frequent text is shuffled once per task instead of once per row. Partial groups are partitioned
by length and content hash, and each reducer inserts the bytes into a Patricia trie. A terminal node
stores the smallest id, the row count and the ids of the contributing bundles. A reducer that
exceeds its memory limit spills whole subtrees to shared storage, and those are repartitioned across
more reducers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bitwise_not,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    size,
    transform,
    xxhash64,
)

from martwright.llm.documents import doc_id, text_bytes
from martwright.llm.radix_trie import RadixTrie
from martwright.llm.tables import materialize_and_cleanup
from martwright.llm.tasks import Rows, map_partitions
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import temporary_tables

TASK_BYTES = 96 * 2**20

# Reducer input and output schema. ``bytes`` is null once the group is fully merged.
_PARTIAL_GROUP_SCHEMA = "bytes binary, smallest long, copies long, bundles array<long>"

# Approximate Python memory overhead per bundle (excluding its text) and per id in a bundle.
_BUNDLE_BYTES, _ID_BYTES = 200, 40


@dataclass
class _DuplicateGroup:
    smallest: int | None = None
    copies: int = 0
    bundles: list[int] = field(default_factory=list)

    def add(self, min_id: int | None, row_count: int, bundle_ids: list[int]) -> None:
        self.smallest = min({self.smallest, min_id} - {None}, default=None)
        self.copies += row_count
        self.bundles += bundle_ids

    def claim(self, text: bytes | None) -> tuple:
        return text, self.smallest, self.copies, self.bundles


def sha256(text: bytes) -> bytes:
    """Return the SHA-256 digest of ``text``. This is the default content hash."""
    return hashlib.sha256(text).digest()


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[bytes], bytes] = bytes,
    keep: str = "smallest",
    content_hash: Callable[[bytes], bytes] = sha256,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``content_hash`` for every row.

    Texts are duplicates if ``normalize`` returns the same bytes; ``content_hash`` only affects
    partitioning. ``keep`` selects whether the "smallest" or "largest" id of each group is kept. A
    task buffers about ``task_bytes`` of text, or a single text if it is larger than that.

    Null text is treated as empty. Identical rows are all counted and get the same result. A row
    with a null id is kept only if every id in its group is null. Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    # Bitwise NOT reverses the sort order of the ids, and applying it again restores them.
    sort_key = bitwise_not if keep == "largest" else lambda identifier: identifier

    with temporary_tables():
        bundles = map_partitions(
            docs.select(doc_id(), text_bytes()),
            partial(
                _group_within_partition,
                normalize=normalize,
                content_hash=content_hash,
                limit=task_bytes,
            ),
            "bytes binary, content_hash binary, doc_ids array<long>",
        )
        bundles = materialize_and_cleanup(
            bundles.withColumn("bundle", monotonically_increasing_id()), "bundles"
        )
        partial_groups = bundles.repartition(length("bytes"), "content_hash").select(
            "bytes",
            array_min(transform("doc_ids", lambda identifier: sort_key(identifier))),
            size("doc_ids").cast("long"),
            array("bundle"),
        )
        resolved_groups = _resolve_duplicate_groups(partial_groups, task_bytes).select(
            explode("bundles").alias("bundle"),
            sort_key(col("smallest")).alias("keep_id"),
            col("copies").alias("group_size"),
        )
        rows = bundles.join(resolved_groups, "bundle").withColumn(
            "doc_id", explode("doc_ids")
        )
        is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        result = rows.select("doc_id", "keep_id", "group_size", is_kept, "content_hash")
        return materialize_and_cleanup(result, "exact-duplicates", outlive_block=True)


def _group_within_partition(
    rows: Rows, normalize: Callable, content_hash: Callable, limit: int
) -> Rows:
    """Group a partition's ids by normalized text, flushing the buffer at ``limit`` bytes."""
    ids_by_text: dict[bytes, list] = {}
    buffered_bytes = 0

    def flush() -> Rows:
        yield from (
            (text, content_hash(text), ids) for text, ids in ids_by_text.items()
        )
        ids_by_text.clear()

    for identifier, raw_text in rows:
        ids = ids_by_text.setdefault(normalize(raw_text), [])
        buffered_bytes += _ID_BYTES if ids else _BUNDLE_BYTES + len(raw_text)
        ids.append(identifier)
        if buffered_bytes >= limit:
            yield from flush()
            buffered_bytes = 0
    yield from flush()


def _resolve_duplicate_groups(claims: DataFrame, task_bytes: int) -> DataFrame:
    """Merge the partial groups in ``claims`` into one row per distinct text.

    Every reducer resolves at least one text per pass, which guarantees termination.
    """
    resolved_batches = []
    while True:
        merged = materialize_and_cleanup(
            map_partitions(
                claims,
                partial(_merge_partial_groups, limit=task_bytes),
                _PARTIAL_GROUP_SCHEMA,
            ),
            "owned",
        )
        resolved_batches.append(merged.filter(col("bytes").isNull()))
        spilled = merged.filter(col("bytes").isNotNull())
        spilled_bytes = spilled.agg(F.sum(length("bytes") + 2 * _BUNDLE_BYTES)).first()[
            0
        ]
        if spilled_bytes is None:
            return reduce(DataFrame.union, resolved_batches)
        num_partitions = max(
            get_shuffle_partitions(claims.sparkSession),
            math.ceil(2 * spilled_bytes / task_bytes),
        )
        salted_hash = xxhash64("bytes", lit(len(resolved_batches)))
        claims = spilled.repartition(num_partitions, length("bytes"), salted_hash)


def _merge_partial_groups(claims: Rows, limit: int) -> Rows:
    """Merge partial groups by text. Only groups in spilled subtrees are emitted with their bytes."""
    trie = RadixTrie()
    for text, *partial_group in claims:
        group = trie.setdefault(text, _DuplicateGroup())
        if group is None:
            yield text, *partial_group
            continue
        group.add(*partial_group)
        while trie.weight > limit and len(trie) > 1:
            yield from (spilled_group.claim(key) for key, spilled_group in trie.spill())
    yield from (group.claim(None) for _, group in trie.items())

"""Near-duplicate detection using bottom-k MinHash, with matches verified on full shingle sets.

1. Hash shingles with a single hash function and keep each document's k smallest values as its
   sketch. Documents with identical shingle sets collapse into one node.
2. Apply prefix filtering: matching nodes share many sketch values, so indexing each under only its
   rarest values still finds every match. This keeps boilerplate from creating long posting lists.
3. Group posting lists into buckets by their leader (the most representative member). Split
   oversized buckets into tiles of bounded size, replicating the leader to each.
4. Within each tile, find candidate clusters by sketch overlap, then by the union-sketch estimate.
   Verify them against the full shingle sets and emit only a star graph per connected group.
5. This merges a large group of near duplicates in linear time. Compare any members outside the
   leader's component with the rest of their bucket, again in tiles, so that no match is missed.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martwright.llm.components import connected_components
from martwright.llm.documents import (
    KEY_TYPE,
    document_key,
    deduplicate_by_key,
    pack_rows,
    text_bytes,
)
from martwright.llm.sketches import Similarity
from martwright.llm.tables import skew_join_aggregate, materialize_and_cleanup
from martwright.llm.tasks import Rows, map_groups, map_partitions
from martwright.operators.joins import join_dimension
from martwright.storage.scratch import temporary_tables

CHUNK_DOCS = 512

# When sizing chunks, a long document counts as one document per this many shingles.
_SHINGLES_PER_PLACE = 2048


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None, chunk_docs: int = CHUNK_DOCS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the row's connected component, and the row with that id
    is kept. By default, documents match at a Jaccard similarity of at least 0.8 on five-word
    shingles. Each task compares two chunks of about ``chunk_docs`` documents at a time; the chunk
    size does not affect the result.

    Text that is null or has no words matches nothing. Duplicate rows get the same result, and
    different texts with the same id are evaluated separately. A row with a null id is kept only if
    every id in its component is null. Other columns are ignored.
    """
    doc_id = col("doc.doc_id")
    component_id = col("keeper.doc_id")
    return _assign_representatives(docs, similarity or Similarity(), chunk_docs).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None, chunk_docs: int = CHUNK_DOCS
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, preserving all columns."""
    assignments = _assign_representatives(docs, similarity or Similarity(), chunk_docs)
    representatives = (
        assignments.filter(col("doc") == col("keeper")).select("doc").distinct()
    )
    return (
        deduplicate_by_key(pack_rows(docs), "doc")
        .join(representatives, "doc")
        .select("row.*")
    )


def _assign_representatives(
    docs: DataFrame, similarity: Similarity, chunk_docs: int
) -> DataFrame:
    """Return each row's key, its shingle count, and the key of its component's representative."""
    with temporary_tables():
        sketches = materialize_and_cleanup(
            _compute_sketches(docs, similarity), "sketches"
        )
        nodes = materialize_and_cleanup(_deduplicate_shingle_sets(sketches), "nodes")
        components = _find_components(docs, nodes, similarity, chunk_docs)
        node_components = materialize_and_cleanup(
            _with_components(nodes.drop("sketch", "n_shingles"), components), "placed"
        )
        representatives = node_components.groupBy("component").agg(
            F.min("doc").alias("keeper")
        )
        assignments = skew_join_aggregate(
            node_components, representatives, "component"
        ).select("digest", "keeper")
        joined = join_dimension(
            sketches.drop("sketch"),
            materialize_and_cleanup(assignments, "verdicts"),
            "digest",
        )
        result = joined.select(
            "doc", "n_shingles", coalesce("keeper", "doc").alias("keeper")
        )
        return materialize_and_cleanup(result, "near-duplicates", outlive_block=True)


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity, chunk_docs: int
) -> DataFrame:
    """Find connected components, first within each bucket's chunks and then across them."""
    members = materialize_and_cleanup(_assign_buckets(nodes, similarity), "members")
    chunk_counts = members.groupBy("leader").agg(
        _chunk_count(lit(True), chunk_docs).alias("chunks")
    )
    members = materialize_and_cleanup(
        skew_join_aggregate(members, chunk_counts, "leader"), "sized-members"
    )
    large_bucket_members = members.filter(col("chunks") > 1)

    clusters = _find_candidate_clusters(
        _tiles_within_chunks(members), nodes, similarity
    )
    candidate_nodes = nodes.join(
        clusters.select("node").union(large_bucket_members.select("node")),
        "node",
        "semi",
    )
    shingle_sets = materialize_and_cleanup(
        _compute_shingle_sets(docs, candidate_nodes, similarity), "full-sets"
    )
    components = connected_components(
        _verify_candidates(clusters, shingle_sets, similarity)
    )
    if large_bucket_members.isEmpty():
        return components

    large_bucket_members = materialize_and_cleanup(
        _with_components(large_bucket_members, components), "crowded"
    )
    clusters = _find_candidate_clusters(
        _tiles_across_chunks(large_bucket_members, chunk_docs), nodes, similarity
    )
    return connected_components(
        components.union(_verify_candidates(clusters, shingle_sets, similarity))
    )


def _compute_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_partition(rows: Rows) -> Rows:
        for doc, text in rows:
            hashes = similarity.shingles(text)
            sketch = hashes[: similarity.sketch_size].copy()
            yield doc, hashes.size, xxhash.xxh3_128_digest(hashes.tobytes()), sketch

    return map_partitions(
        docs.select(document_key(), text_bytes()),
        sketch_partition,
        f"doc {KEY_TYPE}, n_shingles long, digest binary, sketch array<long>",
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a node id to each distinct non-empty shingle set, keeping its smallest document key."""
    groups = sketches.filter(col("n_shingles") > 0).groupBy("digest", "n_shingles")
    distinct_sets = groups.agg(
        F.min("doc").alias("doc"), first("sketch").alias("sketch")
    )
    return distinct_sets.withColumn("node", monotonically_increasing_id())


def _assign_buckets(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each node to the ``leader`` of every posting list it shares with another node."""
    postings = materialize_and_cleanup(
        _build_inverted_index(nodes, similarity), "list-entries"
    )
    leaders = postings.groupBy("value").agg(
        max_by("node", "typicality").alias("leader"), count("*").alias("length")
    )
    postings_with_leader = skew_join_aggregate(
        postings.drop("typicality"), leaders.filter(col("length") > 1), "value"
    )
    return postings_with_leader.select("leader", "node", "n_shingles").distinct()


def _build_inverted_index(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Index each node by its rarest sketch values (prefix filtering).

    Matching nodes share at least ``min_overlap`` values. If both drop their ``min_overlap - 1``
    most frequent values, both still keep the rarest value they share.
    """
    postings = nodes.select("node", "n_shingles", explode("sketch").alias("value"))
    frequencies = postings.groupBy("value").count().filter(col("count") > 1)
    shared_values = (
        skew_join_aggregate(postings, frequencies, "value")
        .groupBy("node", "n_shingles")
        .agg(sort_array(collect_list(struct("count", "value"))).alias("shared"))
    )
    sketch_size = least("n_shingles", lit(similarity.sketch_size))
    threshold = similarity.threshold
    full_set_overlap = ceil(sketch_size * threshold.numerator / threshold.denominator)
    min_overlap = least(full_set_overlap, lit(similarity.least_shared))
    prefix_length = greatest(size("shared") - min_overlap + 1, lit(0)).cast("int")
    # The original in a group of near duplicates has no unique values, and even its rarest is common.
    leader_score = array(
        size("shared") - sketch_size, col("shared")[0]["count"], col("node")
    )
    return shared_values.select(
        "node",
        "n_shingles",
        leader_score.alias("typicality"),
        explode(F.slice("shared.value", 1, prefix_length)).alias("value"),
    )


def _chunk_count(condition: Column, chunk_docs: int) -> Column:
    """Return an aggregate counting the chunks needed for members that match ``condition``."""
    doc_weight = when(
        condition, ceil(col("n_shingles") / _SHINGLES_PER_PLACE)
    ).otherwise(0)
    return ceil(F.sum(doc_weight) / chunk_docs)


def _assign_chunk(chunk_count_col: str) -> Column:
    return pmod(xxhash64("leader", "node"), chunk_count_col)


def _index_sequence(end: Column) -> Column:
    return sequence(lit(0).cast("long"), end - 1)


def _tiles_within_chunks(members: DataFrame) -> DataFrame:
    """Build one tile per bucket chunk, replicating the bucket's leader to each."""
    is_leader = col("node") == col("leader")
    chunks = when(is_leader, _index_sequence(col("chunks"))).otherwise(
        array(_assign_chunk("chunks"))
    )
    return members.withColumn("chunk", explode(chunks)).select(
        array("leader", "chunk").alias("tile"), "node", col("node").alias("component")
    )


def _tiles_across_chunks(members: DataFrame, chunk_docs: int) -> DataFrame:
    """Build tiles that pair each chunk of unmerged members with every other chunk in the bucket.

    Members already merged into the leader's component need not be compared with each other.
    """
    leaders = members.filter(col("node") == col("leader"))
    leader_components = leaders.select("leader", col("component").alias("home"))
    is_unmerged = col("component") != col("home")
    members = materialize_and_cleanup(
        members.join(leader_components, "leader"), "sides"
    )
    chunk_counts = members.groupBy("leader").agg(
        _chunk_count(is_unmerged, chunk_docs).alias("outer"),
        _chunk_count(~is_unmerged, chunk_docs).alias("inner"),
    )
    n_unmerged_chunks = col("outer")
    chunk = col("chunk")
    other_chunk = col("partner")
    chunked = skew_join_aggregate(
        members, chunk_counts.filter(n_unmerged_chunks > 0), "leader"
    ).withColumn(
        "chunk",
        when(is_unmerged, _assign_chunk("outer")).otherwise(
            n_unmerged_chunks + _assign_chunk("inner")
        ),
    )
    chunks_to_compare = _index_sequence(
        when(is_unmerged, n_unmerged_chunks + col("inner")).otherwise(n_unmerged_chunks)
    )
    paired = chunked.withColumn("partner", explode(chunks_to_compare)).filter(
        other_chunk != chunk
    )
    tile = array("leader", least(chunk, other_chunk), greatest(chunk, other_chunk))
    return paired.select(tile.alias("tile"), "node", "component")


def _find_candidate_clusters(
    tiles: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a (``cluster``, ``node``) row for each member of each distinct candidate cluster."""

    def cluster_tile(rows: Rows) -> Rows:
        _, members, components, sketches = zip(*rows)
        sketches = [np.array(sketch) for sketch in sketches]
        for cluster in similarity.plausible_clusters(sketches, np.array(components)):
            yield (sorted(members[idx] for idx in cluster),)

    tile_sketches = tiles.join(nodes, "node").select(
        "tile", "node", "component", "sketch"
    )
    clusters = map_groups(tile_sketches, cluster_tile, "members array<long>").distinct()
    clusters_with_id = materialize_and_cleanup(
        clusters.withColumn("cluster", monotonically_increasing_id()), "clusters"
    )
    return clusters_with_id.select("cluster", explode("members").alias("node"))


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    texts = docs.select(document_key(), text_bytes()).join(
        nodes.select("doc", "node"), "doc"
    )
    return map_partitions(
        texts.select("node", "bytes").dropDuplicates(["node"]),
        lambda rows: (
            (node, similarity.shingles(text).tobytes()) for node, text in rows
        ),
        "node long, shingles binary",
    )


def _verify_candidates(
    clusters: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Verify clusters on full shingle sets and return edges spanning each group of true matches."""

    def verify_cluster(rows: Rows) -> Rows:
        _, members, shingles = zip(*sorted(rows))
        hashes = [np.frombuffer(packed_set, np.int64) for packed_set in shingles]
        for root, *others in similarity.linked_groups(hashes):
            yield from ((members[other], members[root]) for other in others)

    members = clusters.join(shingle_sets, "node").select("cluster", "node", "shingles")
    return map_groups(members, verify_cluster, "node long, component long")


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))

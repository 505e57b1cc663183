"""Main text extraction from web pages using site style trees (Yi, Liu and Li, KDD 2003).

Each host's DOM trees are merged by path: elements with the same path of tags and classes map to one
style node. A node's importance depends on how much its layout and text vary across pages. Both are
measured as entropy, and low-entropy branches are treated as the site's template. The merge runs as
two aggregations, so no task has to hold an entire site in memory.

Entropy cannot distinguish rotating ads or user comments from an article, and gives no signal for
single-page hosts. Markup hints such as ``<nav>`` or ``class="comments"`` help in those cases.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    count,
    explode,
    inline,
    log,
    log1p,
    make_valid_utf8,
)

from martwright.llm.documents import sanitize_text
from martwright.llm.html_outline import Element, TextBlock, parse_page_outline
from martwright.llm.page_pruning import NodeImportance, extract_main_blocks
from martwright.llm.tables import skew_join_aggregate
from martwright.llm.tasks import (
    Rows,
    ddl_to_arrow_schema,
    rows_to_batches,
    map_partitions,
    row_bytes,
    batches_to_rows,
)
from martwright.storage.scratch import materialize_bucketed

THRESHOLD = 0.4
BLOCK_BYTES = 16 * 2**20

# Siblings with these tags get one node per position; paragraphs and list items share a node.
_POSITIONAL_TAGS = frozenset("div section table td tr".split())

_DIGITS = b"0123456789"
_HOST = re.compile(
    r"\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", re.IGNORECASE
)

_OUTLINE_SCHEMA = """
    block long, page_id long, url string,
    parents array<int>, tags array<string>, names array<string>, hints array<int>,
    nodes array<long>, layouts array<long>,
    holders array<int>, texts array<string>, link_chars array<int>,
    features array<struct<node: bigint, feature: bigint, chars: bigint, plain_chars: bigint>>
"""
_MAIN_TEXT_SCHEMA = (
    "page_id long, url string, text string, n_chars long, removed_blocks long"
)


def extract_main_text(
    pages_df: DataFrame, threshold: float = THRESHOLD, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove boilerplate from each page and return its main text.

    Output columns are ``page_id``, ``url``, ``text`` (the retained text blocks, one per line),
    ``n_chars`` and the ``removed_blocks`` count. Branches with less than ``threshold`` times the
    importance of the page's highest-weighted text are pruned. Each task processes about
    ``block_bytes`` of pages at a time, or a single larger page.

    Returns one row per input row; duplicates count as separate pages of their site. Null or empty
    HTML produces empty text. A page without a host is treated as its own site. Other columns are
    ignored.
    """
    page_id = col("page_id").cast("long")
    html_df = pages_df.select(page_id, make_valid_utf8("url"), sanitize_text("html"))
    outlines_df = map_partitions(
        html_df, partial(_parse_pages, block_bytes=block_bytes), _OUTLINE_SCHEMA
    )
    outlines_df = materialize_bucketed(outlines_df, "page-outlines", "block")

    # Deduplicate nodes per block of pages so that large sites do not create hot join keys.
    block_nodes_df = (
        outlines_df.select("block", explode("nodes")).toDF("asker", "node").distinct()
    )
    importance_df = skew_join_aggregate(
        block_nodes_df, _build_style_nodes(outlines_df), "node"
    )
    arrow_schema = ddl_to_arrow_schema(_MAIN_TEXT_SCHEMA)

    def prune_block(block: pa.Table, style_nodes: pa.Table) -> pa.Table:
        importance_rows = batches_to_rows(
            style_nodes.select(["node", *NodeImportance._fields]).to_batches()
        )
        importance_by_node = {
            node: NodeImportance(*values) for node, *values in importance_rows
        }
        rows = batches_to_rows(block.drop_columns("block").to_batches())
        pruned_rows = (_prune_page(row, importance_by_node, threshold) for row in rows)
        return pa.Table.from_batches(
            rows_to_batches(pruned_rows, arrow_schema), arrow_schema
        )

    trees_df = outlines_df.drop("layouts", "features")
    # Re-alias the columns to avoid ambiguous references, as importance_df has the same lineage.
    trees_by_block = trees_df.toDF(*trees_df.columns).groupBy("block")
    return trees_by_block.cogroup(importance_df.groupBy("asker")).applyInArrow(
        prune_block, _MAIN_TEXT_SCHEMA
    )


def _build_style_nodes(outlines_df: DataFrame) -> DataFrame:
    """Build the style trees for all sites, with one row of ``NodeImportance`` fields per node.

    Entropies use the node's page count plus one as the log base, which avoids overconfidence on
    sites with few pages. Text that appears on every page has entropy near 1 and no importance,
    text that appears once has full importance, and link text has none.
    """
    node_layouts = array_distinct(arrays_zip(col("nodes").alias("node"), "layouts"))
    layout_counts_df = (
        outlines_df.select(inline(node_layouts)).groupBy("node", "layouts").count()
    )
    presentation_df = layout_counts_df.groupBy("node").agg(
        count("*").alias("layouts"),
        F.sum("count").alias("pages"),
        _exact_sum(col("count") * log("count")).alias("layout_repetition"),
    )
    features = outlines_df.select(inline("features")).groupBy("node", "feature")
    features = features.agg(
        count("*").alias("pages"),
        F.sum("chars").alias("chars"),
        F.sum("plain_chars").alias("plain"),
    )
    content_df = features.groupBy("node").agg(
        F.sum("chars").alias("chars"),
        F.sum("plain").alias("plain"),
        _exact_sum(col("plain") * log("pages")).alias("text_repetition"),
    )
    n_pages = col("pages")
    normalizer = log1p("pages")
    informative_chars = col("plain") - col("text_repetition") / normalizer
    nodes_df = presentation_df.join(content_df, "node", "left").select(
        "node",
        (informative_chars / col("chars")).alias("content"),
        ((log(n_pages) - col("layout_repetition") / n_pages) / normalizer).alias(
            "presentation"
        ),
        "layouts",
        (col("chars") / n_pages).alias("chars_per_page"),
    )
    return nodes_df.fillna(0.0)


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so the result does not depend on row order."""
    return F.sum(value.cast("decimal(28,6)")).cast("double")


def _parse_pages(rows: Rows, block_bytes: int) -> Rows:
    """Parse each page once and yield its outline with style nodes, layouts and text features."""
    first_block_id = TaskContext.get().partitionId() << 32
    bytes_read = 0
    for row in rows:
        page_id, url, html = row
        elements, text_blocks = parse_page_outline(html)
        host_match = _HOST.match(url or "")
        nodes, layouts = _hash_paths_and_layouts(
            elements, host_match[1].lower() if host_match else html
        )
        text_columns = zip(*text_blocks) if text_blocks else ((), (), ())
        yield (
            *(first_block_id + bytes_read // block_bytes, page_id, url),
            *(*zip(*elements), nodes, layouts),
            *(*text_columns, _extract_text_features(elements, text_blocks, nodes)),
        )
        bytes_read += row_bytes(row)


def _hash(value: bytes, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(value, seed) >> 1


def _hash_paths_and_layouts(
    elements: Sequence[Element], site: str
) -> tuple[list[int], list[int]]:
    """Hash each element's path from the site root and its sequence of children."""
    nodes = [_hash(site.encode())]
    layouts = [0] * len(elements)
    sibling_counts = Counter()
    for parent, tag, names, _ in elements[1:]:
        node = _hash(f"{tag} {names}".encode(), nodes[parent])
        layouts[parent] = _hash(node.to_bytes(8), layouts[parent])
        if tag in _POSITIONAL_TAGS:
            sibling_counts[parent, node] += 1
            node = _hash(node.to_bytes(8), sibling_counts[parent, node])
        nodes.append(node)
    return nodes, layouts


def _extract_text_features(
    elements: Sequence[Element], text_blocks: Sequence[TextBlock], nodes: Sequence[int]
) -> list[tuple]:
    """Return total and non-link character counts for each distinct (node, text hash) pair.

    Digits are stripped before hashing so dates and counters match, except in numeric table cells.
    """
    char_counts: dict[tuple[int, int], tuple[int, int]] = {}
    for element_idx, text, link_chars in text_blocks:
        is_numeric_cell = elements[element_idx].tag == "td" and not any(
            map(str.isalpha, text)
        )
        key = nodes[element_idx], _hash(
            text.encode().translate(None, b"" if is_numeric_cell else _DIGITS)
        )
        chars, plain_chars = char_counts.get(key, (0, 0))
        char_counts[key] = chars + len(text), plain_chars + len(text) - link_chars
    return [(*key, *counts) for key, counts in char_counts.items()]


def _prune_page(
    outline: tuple, importance_by_node: dict[int, NodeImportance], threshold: float
) -> tuple:
    (
        page_id,
        url,
        parents,
        tags,
        names,
        hints,
        nodes,
        element_indices,
        texts,
        link_chars,
    ) = outline
    elements = list(map(Element, parents, tags, names, hints))
    text_blocks = list(map(TextBlock, element_indices, texts, link_chars))
    main_blocks = extract_main_blocks(
        elements, text_blocks, nodes, importance_by_node, threshold
    )
    text = "\n".join(main_blocks)
    return page_id, url, text, len(text), len(text_blocks) - len(main_blocks)

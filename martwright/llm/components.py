"""Scalable connected components, implemented with DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from martwright.llm.tables import materialize_and_cleanup
from martwright.storage.scratch import temporary_tables

# Paths shrink by a constant factor per iteration, so real graphs converge well before this limit.
_MAX_ITERATIONS = 200


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node reachable from it.

    ``edge_list`` has one column per edge endpoint. The smallest node of each component is omitted
    from the result. Each iteration attaches every node to its smallest neighbour, moves its other
    edges to that parent, and applies pointer jumping. The algorithm converges when each component
    is a star centred on its smallest node.
    """
    with temporary_tables():
        edges = _canonicalize_edges(
            edge_list.toDF("one", "other").withColumn("moved", lit(True))
        )
        for _ in range(_MAX_ITERATIONS):
            if not edges.agg(bool_or("moved")).first()[0]:
                components = edges.select("node", col("parent").alias("component"))
                return materialize_and_cleanup(
                    components, "components", outlive_block=True
                )
            edges = _canonicalize_edges(_shortcut_edges(edges))
    raise RuntimeError(f"the components did not settle in {_MAX_ITERATIONS} rounds")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates, orienting edges from larger ``node`` to smaller ``parent``."""
    grouped_edges = edges.filter(col("one") != col("other")).groupBy(
        greatest("one", "other").alias("node"), least("one", "other").alias("parent")
    )
    return materialize_and_cleanup(
        grouped_edges.agg(bool_or("moved").alias("moved")), "edges"
    )


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    min_parents = materialize_and_cleanup(
        edges.groupBy("node").agg(F.min("parent").alias("lowest")), "lowest"
    )
    joined = edges.join(min_parents, "node").join(
        min_parents.toDF("parent", "grandparent"), "parent", "left"
    )
    is_min_parent = col("parent") == col("lowest")
    return joined.select(
        when(is_min_parent, col("node")).otherwise(col("lowest")).alias("one"),
        coalesce("grandparent", "parent").alias("other"),
        (~is_min_parent | col("grandparent").isNotNull()).alias("moved"),
    )

"""A random forest trained with Spark ML and evaluated as a single SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import aggregate, array, col, expr, lit

from martwright.storage.scratch import allocate_scratch_folder


class Forest(NamedTuple):
    """One SQL expression per tree, mapping the feature columns to a positive-class probability."""

    trees: tuple[str, ...]

    def probability(self) -> Column:
        """Average the tree probabilities. Aggregating an array keeps the trees out of codegen."""
        tree_probabilities = array(*map(expr, self.trees))
        return aggregate(tree_probabilities, lit(0.0), lambda acc, x: acc + x) / len(
            self.trees
        )


def fit_forest(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> Forest:
    """Train a forest on non-null numeric features and a boolean label with both classes present."""
    spark = examples.sparkSession
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(examples)
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=seed
    )
    model = classifier.fit(
        vectors.select("features", col(label_col).cast("double").alias("label"))
    )

    # Reading the saved model's node table exposes the tree structure without using private APIs.
    model_dir = allocate_scratch_folder(spark, "forest")
    model.save(model_dir.path)
    rows = (
        spark.read.parquet((model_dir / "data").path)
        .select("treeID", "nodeData.*")
        .collect()
    )
    model_dir.remove()
    nodes = {(row.treeID, row.id): row for row in rows}
    return Forest(
        tuple(
            _tree_to_sql(nodes[tree_id, 0], nodes, feature_cols)
            for tree_id in range(num_trees)
        )
    )


def _tree_to_sql(
    node: Row, nodes: dict[tuple[int, int], Row], feature_cols: Sequence[str]
) -> str:
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / (sum(node.impurityStats) or 1)!r}D"
    threshold = node.split.leftCategoriesOrThreshold[0]
    left, right = (
        _tree_to_sql(nodes[node.treeID, child_id], nodes, feature_cols)
        for child_id in (node.leftChild, node.rightChild)
    )
    return f"if({feature_cols[node.split.featureIndex]} <= {threshold!r}D, {left}, {right})"

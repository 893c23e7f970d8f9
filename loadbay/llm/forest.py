"""Random forest trained with Spark ML and evaluated as plain SQL expressions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import aggregate, array, col, expr, lit

from loadbay.storage import scratch_folder

BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Forest:
    """Decision trees stored as SQL expressions that map feature columns to a leaf probability."""

    trees: tuple[str, ...]

    def probability(self) -> Column:
        # Sum with aggregate() to bypass codegen, where the trees would exceed the method size limit.
        tree_scores = array(*map(expr, self.trees))
        return aggregate(tree_scores, lit(0.0), lambda acc, x: acc + x) / len(
            self.trees
        )


def fit_forest(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> Forest:
    """Fit a random forest on numeric features and a boolean label. The input must not be empty."""
    spark = examples.sparkSession
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    label = col(label_col).cast("double").alias("label", metadata=BINARY_LABEL_METADATA)
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    model_dir = scratch_folder(spark, "forest")
    classifier.fit(vectors.select("features", label)).save(model_dir.uri)
    nodes = defaultdict(dict)
    for tree_id, node in spark.read.parquet((model_dir / "data").uri).collect():
        nodes[tree_id][node["id"]] = node
    return Forest(
        tuple(_tree_to_sql(nodes[tree_id], 0, features) for tree_id in sorted(nodes))
    )


def _tree_to_sql(
    nodes: Mapping[int, Row], node_id: int, features: Sequence[str]
) -> str:
    node = nodes[node_id]
    if node["leftChild"] < 0:
        negatives, positives = node["impurityStats"]
        probability = (
            positives / (negatives + positives) if negatives + positives else 0.5
        )
        return f"{probability!r}D"
    feature = features[node["split"]["featureIndex"]]
    threshold = node["split"]["leftCategoriesOrThreshold"][0]
    left_sql, right_sql = (
        _tree_to_sql(nodes, node[child], features)
        for child in ("leftChild", "rightChild")
    )
    return f"if({feature} <= {threshold!r}D, {left_sql}, {right_sql})"

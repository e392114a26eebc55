"""A random forest that MLlib trains and plain SQL expressions apply."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, expr, lit

from tillwatch.sources.folders import Scratch


@dataclass(frozen=True)
class Forest:
    """Each tree as SQL over the feature columns, giving the share of positive examples in its leaf."""

    trees: tuple[str, ...]

    def score(self) -> Column:
        """The mean over all trees, from 0 to 1."""
        return aggregate(
            array(*map(expr, self.trees)), lit(0.0), lambda a, b: a + b
        ) / len(self.trees)


def fit(
    examples: DataFrame, features: Sequence[str], label: str, trees: int, depth: int
) -> Forest:
    """Train on numeric features and a boolean label. With one class it always answers that; with none, true."""
    with Scratch(examples.sparkSession) as scratch:
        rows = scratch.table(examples.select(*features, col(label).cast("double")))
        lowest, highest = rows.agg(F.min(label), F.max(label)).first()
        if lowest == highest:
            return Forest(("0D" if lowest == 0 else "1D",))
        learner = RandomForestClassifier(
            labelCol=label,
            numTrees=trees,
            maxDepth=depth,
            minInstancesPerNode=2,
            seed=1,
        )
        model = learner.fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                rows
            )
        )
        saved = scratch.new_folder()
        model.save(saved.path)
        stored = examples.sparkSession.read.parquet((saved / "data").path).collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in stored}
    return Forest(
        tuple(_tree_to_sql(nodes, tree, 0, features) for tree in range(trees))
    )


def _tree_to_sql(
    nodes: dict[tuple[int, int], Row], tree: int, number: int, features: Sequence[str]
) -> str:
    node = nodes[tree, number]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / (sum(node.impurityStats) or 1)!r}D"
    left, right = (
        _tree_to_sql(nodes, tree, child, features)
        for child in (node.leftChild, node.rightChild)
    )
    return f"if({features[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D, {left}, {right})"

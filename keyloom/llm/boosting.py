"""Gradient-boosted trees, trained with Spark ML and compiled to a single SQL expression.

As an expression, a model can score the elements of an array in place, needs no model object on the
executors, and can be stored as text.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


class BoostedTrees(NamedTuple):
    """A compiled model. `template` is the SQL for the log-odds of label 1, where `{0}` is the features struct."""

    template: str

    def log_odds(self, features_expr: str) -> str:
        return self.template.format(features_expr)


def fit_boosted_trees(
    train_df: DataFrame, num_trees: int, max_depth: int
) -> BoostedTrees:
    """Train on a DataFrame of bounded size with a numeric `features` struct and a `label` of 0 or 1.

    Empty input produces a model whose log-odds are always 0.
    """
    feature_names = train_df.schema["features"].dataType.names
    if train_df.isEmpty():
        return BoostedTrees("0D")
    # Boosting runs one job per level of every tree, so a small sample trains fastest in a single partition.
    assembled_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(train_df.select("features.*", "label"))
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        maxBins=64,
        checkpointInterval=-1,
        seed=0,
    )
    model = classifier.fit(assembled_df.select("features", "label").coalesce(1))
    terms = [
        f"{2 * weight!r}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)}"
        for weight, tree in zip(model.treeWeights, model.trees, strict=True)
    ]
    return BoostedTrees(f"({' + '.join(terms)})")


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Recursively convert the next node of a tree's debug string to SQL.

    A node is either a leaf prediction, or a split condition, a left subtree, an `Else` line and a right subtree.
    """
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{line.split()[1]}D"
    feature_idx, threshold = _SPLIT_PATTERN.fullmatch(line).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"if({{0}}.`{feature_names[int(feature_idx)]}` <= {threshold}D, {left_sql}, {_tree_to_sql(lines, feature_names)})"

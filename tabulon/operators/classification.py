"""Decision tree classification and its evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tree_fit(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    max_depth: int = 2,
    max_bins: int = 32,
    seed: int = 1,
) -> DecisionTreeClassificationModel:
    """A multiclass tree: Gini impurity, at most ``max_bins`` candidate
    thresholds per feature, leaves predicting their majority label.

    MLlib grows the tree one level per pass over binned rows, aggregating
    class histograms per node on the executors.
    """
    return DecisionTreeClassifier(
        featuresCol=features,
        labelCol=label,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        seed=seed,
    ).fit(train)


def tree_size(model: DecisionTreeClassificationModel) -> tuple[int, int]:
    """``(number of nodes, depth)`` of a fitted tree."""
    return int(model.numNodes), int(model.depth)


def tree_predict(model: DecisionTreeClassificationModel, df: DataFrame) -> DataFrame:
    """Adds each row's leaf class counts, class shares and majority class."""
    return model.transform(df)


def predictions_by_depth(model: DecisionTreeClassificationModel, cols: Sequence[str], depths: int) -> Column:
    """What the tree predicts when it is cut off at depth 1, 2, ... ``depths``,
    as an array of label indices. ``cols`` are the features in order.

    A tree is grown from the top, and how a node splits doesn't depend on the
    depth limit. So the upper levels of a deep tree are the shallower trees.
    """

    def below(node, depth: int) -> Column:
        own = F.lit(float(node.prediction()))
        if depth == depths or node.numDescendants() == 0:
            return F.array(*[own] * (depths - depth + (depth > 0)))
        split = node.split()
        sides = [below(child, depth + 1) for child in (node.leftChild(), node.rightChild())]
        deeper = F.when(F.col(cols[split.featureIndex()]) <= F.lit(split.threshold()), sides[0]).otherwise(sides[1])
        return F.concat(F.array(own), deeper) if depth else deeper

    return below(model._java_obj.rootNode(), 0)


def classification_accuracy(
    scored: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """One row: the share of rows whose prediction equals the label, compared
    exactly; NULL for no rows."""
    hit = F.when(F.col(label) == F.col(prediction), 1.0).otherwise(0.0)
    return scored.agg(F.avg(hit).alias("accuracy"))


def confusion_matrix(
    scored: DataFrame, actual: str, predicted: str, name: str = "n"
) -> DataFrame:
    """Rows per occurring (actual, predicted) pair, in long form."""
    return scored.groupBy(actual, predicted).agg(F.count(F.lit(1)).alias(name))

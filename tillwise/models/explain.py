"""Per-row feature contributions that explain the predictions of gradient-boosted trees.

Each tree node's value is the mean over the training rows that reached it. Along a row's decision path from root to
leaf, each split changes that value, and the change is attributed to the split's feature. Summed over the trees,
these path contributions and the root values add up exactly to the row's log-odds, so interaction effects are
shared among the features involved.
"""

from collections import defaultdict

from py4j.java_gateway import JavaObject
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.models.boosting import model_features

# MLlib's margin, the weighted sum of its tree predictions, is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2


def base_log_odds(model: PipelineModel) -> float:
    """Return the model's baseline log-odds, before any feature contributions."""
    return sum(weight * root.prediction() for weight, root in _weighted_roots(model))


def with_contributions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``contributions``, a struct of each feature's contribution to the row's log-odds. Requires no shuffle."""
    scaler, assembler, _ = model.stages
    terms = defaultdict(list)
    for weight, root in _weighted_roots(model):
        for index, sql_expr in _subtree_contributions(
            root, weight, assembler.getInputCols()
        ).items():
            terms[index].append(sql_expr)
    sums = [
        F.expr(_balanced_sum_sql(terms[index])).alias(name)
        for index, name in enumerate(model_features(model))
    ]
    return scaler.transform(df).select(
        *df.columns, F.struct(*sums).alias("contributions")
    )


def _weighted_roots(model: PipelineModel) -> list[tuple[float, JavaObject]]:
    ensemble = model.stages[-1]
    weights = [_LOG_ODDS_PER_MARGIN * weight for weight in ensemble.treeWeights]
    return [
        (weight, tree._java_obj.rootNode())
        for weight, tree in zip(weights, ensemble.trees, strict=True)
    ]


def _subtree_contributions(
    node: JavaObject, weight: float, input_columns: list[str]
) -> dict[int, str]:
    """Return a SQL expression for each feature's contribution within this subtree, keyed by feature index."""
    if not node.numDescendants():
        return {}
    split, branches = node.split(), []
    index = split.featureIndex()
    for child in (node.leftChild(), node.rightChild()):
        child_terms = _subtree_contributions(child, weight, input_columns)
        delta = weight * (child.prediction() - node.prediction())
        branches.append(
            child_terms | {index: f"({delta!r}D + {child_terms.get(index, '0D')})"}
        )
    (left, right), goes_left = (
        branches,
        f"`{input_columns[index]}` <= {split.threshold()!r}D",
    )
    return {
        i: f"if({goes_left}, {left.get(i, '0D')}, {right.get(i, '0D')})"
        for i in left | right
    }


def _balanced_sum_sql(terms: list[str]) -> str:
    """Build a SQL sum as a balanced expression tree, so nesting stays shallow even with hundreds of terms."""
    if len(terms) < 2:
        return terms[0] if terms else "0D"
    return f"({_balanced_sum_sql(terms[::2])} + {_balanced_sum_sql(terms[1::2])})"

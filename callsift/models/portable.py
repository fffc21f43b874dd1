"""Scoring with ensembles that were trained elsewhere and are stored as rows of trees and weights.

Written as nested ``CASE`` expressions, the thousands of nodes would not fit generated code, so the trees
are walked with numpy on Arrow batches. Scoring needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.models.model import vote_column, with_soft_vote

Tree = Sequence[Mapping[str, Any]]

# The logistic learner sums at this scale, which is exact and keeps huge features from overflowing.
_OVERFLOW_SCALE = 2.0**64
_FLOAT_MAX = float(np.finfo(np.float64).max)


def _tree_to_arrays(
    tree: Tree, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Each node's feature, cut, children (high, then low) and leaf, and the depth. A leaf leads to itself."""
    splits = {
        index: node for index, node in enumerate(tree) if node["feature"] is not None
    }
    feature = np.zeros(len(tree), np.intp)
    cut = np.zeros(len(tree))
    children = np.arange(len(tree)).repeat(2)
    for index, node in splits.items():
        feature[index], cut[index] = features.index(node["feature"]), node["cut"]
        children[2 * index : 2 * index + 2] = node["hi"], node["lo"]

    level, depth = {0}, 0
    while level := {
        splits[index][side] for index in level & splits.keys() for side in ("lo", "hi")
    }:
        depth += 1
        if depth > len(tree):
            raise ValueError("a stored tree has a path that never ends in a leaf")
    return (
        feature,
        cut,
        children,
        np.array([node["leaf"] or 0.0 for node in tree]),
        depth,
    )


def _leaf_sum(trees: Sequence[Tree], features: Sequence[str]) -> Column:
    """The sum of the leaves that a row reaches."""
    arrays = [_tree_to_arrays(tree, features) for tree in trees]

    @F.arrow_udf("double")
    def walk_trees(*columns: pa.Array) -> pa.Array:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        ).ravel()
        row_starts = np.arange(0, len(values), len(columns))
        leaves = np.zeros(len(row_starts))
        for feature, cut, children, leaf, depth in arrays:
            node = 0
            for _ in range(depth):
                goes_low = values.take(row_starts + feature.take(node)) <= cut.take(
                    node
                )
                node = children.take(2 * node + goes_low)
            leaves += leaf.take(node)
        return pa.array(leaves)

    return walk_trees(*features)


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _weighted_sum(weights: Sequence[float], features: Sequence[str]) -> Column:
    values = (F.least(name, F.lit(_FLOAT_MAX)) for name in features)
    return (
        sum(
            value * (weight / _OVERFLOW_SCALE)
            for value, weight in zip(values, weights, strict=True)
        )
        * _OVERFLOW_SCALE
    )


def score_with_artifact(artifact: Mapping[str, Any], rows: DataFrame) -> DataFrame:
    """Add each learner's probability and their mean, for one row of the ``model_artifacts`` table."""
    features = artifact["feature_cols"]
    forest = artifact["forest"]
    votes = {
        "forest": _leaf_sum(forest, features) / len(forest),
        "boosted": _sigmoid(
            artifact["boost_start"] + _leaf_sum(artifact["boosted"], features)
        ),
        "logistic": _sigmoid(
            artifact["intercept"] + _weighted_sum(artifact["weights"], features)
        ),
    }
    return with_soft_vote(
        rows.withColumns(
            {vote_column(learner): vote for learner, vote in votes.items()}
        )
    )

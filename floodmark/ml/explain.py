"""Human-readable rules and summaries for fitted decision trees."""

import re

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.ml.bins import upper_bound
from floodmark.ml.classifiers import get_feature_columns, predict

_BRANCH_PATTERN = re.compile(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")
_ROOT_INDENT = 2


def extract_leaf_rules(model: PipelineModel) -> list[str]:
    """Return a SQL predicate for each leaf of a `build_decision_tree` model, left to right."""
    features = get_feature_columns(model)
    rules, path = [], []
    # Spark ML exposes the tree to Python only as text, indented by one space per level.
    for line in model.stages[-1].toDebugString.splitlines()[1:]:
        node = line.lstrip()
        del path[len(line) - len(node) - _ROOT_INDENT :]
        if branch := _BRANCH_PATTERN.fullmatch(node):
            index, comparison, threshold = branch.groups()
            if isinstance(model.stages[0], Bucketizer):
                threshold = upper_bound(
                    model.stages[0], int(index), int(float(threshold))
                )
            formatted_threshold = np.format_float_positional(float(threshold), trim="0")
            path.append(f"{features[int(index)]} {comparison} {formatted_threshold}")
        else:
            rules.append(" AND ".join(path))
    return rules


def describe_leaves(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return each leaf's `rule`, `prediction`, and row and attack counts for train and test."""
    leaf_counts = (
        predict(model, df)
        .groupBy(F.expr("int(leaf) + 1 AS leaf"))
        .agg(
            F.expr("count_if(side = 'train') AS n_train"),
            F.expr("count_if(side = 'train' AND label = 1) AS n_train_attack"),
            F.expr("count_if(side = 'test') AS n_test"),
            F.expr("count_if(side = 'test' AND label = 1) AS n_test_attack"),
        )
    )
    return leaf_counts.select(
        "leaf",
        F.element_at(F.lit(extract_leaf_rules(model)), F.col("leaf")).alias("rule"),
        F.expr("double(2 * n_train_attack > n_train) AS prediction"),
        *leaf_counts.columns[1:],
    )

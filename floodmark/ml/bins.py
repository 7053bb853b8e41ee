"""Train tree models on large tables from exact per-bin counts.

Tree splits depend only on each feature's bin, so rows with the same bins and label can be aggregated
into one weighted row. Every row is counted, and training then scans the counts instead of the full
table. The bucketizer becomes the model's first stage, so scoring uses the same bins as training.

A random forest bootstraps weighted groups of such rows (bundles) rather than individual rows. The
sample therefore differs from row-level training, but every row has the same expected weight.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.ml.training_set import (
    BINARY_LABEL_METADATA,
    systematic_sample,
    repartition_deterministically,
)
from floodmark.storage.scratch import cached, materialize

# Up to this many rows, training without pre-binning is cheap.
MAX_SINGLE_ROWS = 1_000_000

# Approximate minimum number of weighted rows for the bootstrap to sample from.
BUNDLES = 100_000

# Cut points are chosen between this many evenly spaced quantiles of a feature.
RANKS = 10_000


def should_prebin(n_rows: int, max_training_rows: int | None = None) -> bool:
    """Return whether training uses all `n_rows` and there are enough to justify pre-binning."""
    return MAX_SINGLE_ROWS < n_rows and (
        max_training_rows is None or n_rows <= max_training_rows
    )


def bin_columns(features: Sequence[str]) -> list[str]:
    """Return the bin column name for each feature."""
    return [f"_bin_{feature}" for feature in features]


def upper_bound(bucketizer: Bucketizer, feature_index: int, bin_index: int) -> float:
    """Return the inclusive upper bound of a feature's bin."""
    return math.nextafter(
        bucketizer.getSplitsArray()[feature_index][bin_index + 1], -math.inf
    )


@dataclass(frozen=True)
class BinCounts:
    """The row `count` per label and combination of bins. Cut points are inclusive upper bounds."""

    cuts: Mapping[str, list[float]]
    cells: DataFrame
    n_rows: int

    @classmethod
    def of(
        cls, rows: DataFrame, features: Sequence[str], n_rows: int, n_bins: int
    ) -> "BinCounts":
        """Compute the bin counts over all `n_rows` of `rows`, in two passes."""
        cuts = _compute_cut_points(rows, features, n_rows, n_bins)
        binned = _build_bucketizer(cuts, features).transform(rows)
        # The cast also drops the metadata that would make trees treat bins as unordered categories.
        bins = (F.col(name).cast("int").alias(name) for name in bin_columns(features))
        return cls(cuts, materialize(binned.groupBy(*bins, "label").count()), n_rows)

    def bundles(self, features: Sequence[str]) -> DataFrame:
        """Split the counts into rows of bins, `label` and `weight`, partitioned deterministically."""
        columns = [*bin_columns(features), "label"]
        max_weight = math.ceil(self.n_rows / BUNDLES)
        counts = self.cells.groupBy(columns).agg(F.sum("count").alias("count"))
        n_weighted_rows = counts.agg(
            F.sum(F.ceil(F.col("count") / max_weight))
        ).first()[0]
        exploded = counts.selectExpr(
            "*", f"explode(sequence(0, count - 1, {max_weight})) AS start"
        )
        weight = f"double(least(count - start, {max_weight})) AS weight"
        weighted_df = repartition_deterministically(exploded, n_weighted_rows).select(
            *columns, F.expr(weight)
        )
        return weighted_df.withMetadata("label", BINARY_LABEL_METADATA)

    def fit(self, pipeline: Pipeline) -> PipelineModel:
        """Fit an assembler and a tree or forest on any subset of the binned features."""
        assembler, classifier = pipeline.getStages()
        features = assembler.getInputCols()
        stages = [
            assembler.copy().setInputCols(bin_columns(features)),
            classifier.copy().setWeightCol("weight"),
        ]
        with cached(self.bundles(features)) as weighted_df:
            model = Pipeline(stages=stages).fit(weighted_df)
        return PipelineModel([_build_bucketizer(self.cuts, features), *model.stages])


def _build_bucketizer(
    cuts: Mapping[str, list[float]], features: Sequence[str]
) -> Bucketizer:
    # Bucketizer upper bounds are exclusive, whereas the cut points are inclusive.
    splits = [
        [-math.inf, *(math.nextafter(cut, math.inf) for cut in cuts[feature]), math.inf]
        for feature in features
    ]
    column_params = {"inputCols": list(features), "outputCols": bin_columns(features)}
    return Bucketizer(splitsArray=splits, handleInvalid="keep", **column_params)


def _compute_cut_points(
    rows: DataFrame, features: Sequence[str], n_rows: int, n_bins: int
) -> dict[str, list[float]]:
    values = F.array(*(F.col(feature).cast("double") for feature in features))
    unpivoted = rows.select(F.posexplode(values).alias("feature", "value"))
    value_counts = unpivoted.groupBy("feature", "value").count()
    sampled = systematic_sample(value_counts, ["value"], n_rows, RANKS, by=["feature"])
    quantiles = sorted(sampled.select("feature", "value", "count").collect())
    return {
        feature: _cut_points_from_counts(
            [(value, count) for i, value, count in quantiles if i == index], n_bins
        )
        for index, feature in enumerate(features)
    }


def _cut_points_from_counts(
    counts: Sequence[tuple[float, int]], n_bins: int
) -> list[float]:
    """Return midpoints of sorted values: all if they fit `n_bins`, else equal-frequency cuts."""
    cuts, cumulative = [], 0
    for (value, count), (next_value, next_count) in itertools.pairwise(counts):
        cumulative += count
        if (
            len(counts) <= n_bins
            or cumulative + next_count / 2 > (len(cuts) + 1) * RANKS / n_bins
        ):
            cuts.append((value + next_value) / 2)
    return sorted(set(cuts)) or [counts[0][0]]

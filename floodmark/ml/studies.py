"""Random forest experiments: time-based holdout, depth cross-validation and feature ablation.

Each takes the usable rows of a feature table. If `max_training_rows` is set, training uses a sample
of that size; errors are always counted on the full test set.
"""

import itertools
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.ml.bins import BinCounts, should_prebin
from floodmark.ml.classifiers import FOREST_SETTINGS, fit, forest, predict
from floodmark.ml.training_set import get_fit_parallelism, training_set
from floodmark.operators.evaluation import compute_confusion_counts
from floodmark.operators.features import FEATURES, ZONE_FEATURES
from floodmark.operators.ordering import with_row_index
from floodmark.operators.split import TRAIN_PERCENT, split_train_test
from floodmark.parallel import MAX_CONCURRENT_JOBS, run_concurrently
from floodmark.sources.literals import create_literal_df
from floodmark.storage.scratch import materialize

FEATURE_SETS = {
    "f7": FEATURES,
    "f8": ZONE_FEATURES,
    **{
        f"without_{excluded}": tuple(f for f in FEATURES if f != excluded)
        for excluded in FEATURES
    },
}

_BINS = FOREST_SETTINGS["maxBins"]
_ERRORS_BY_CLASS = ("tp + fn AS n_attack", "tn + fp AS n_benign", "fn", "fp")
_TRIALS_SCHEMA = "max_depth int, fold int, n_train bigint, n_test bigint, n_wrong bigint, chosen boolean"


def evaluate_time_holdout(
    df: DataFrame,
    train_percent: int = TRAIN_PERCENT,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Train a forest on the earlier minutes and return its errors for each later minute.

    A row-level split leaks per-minute rates between train and test, which inflates test results.
    """
    minutes = with_row_index(df.select("min").distinct(), ["min"], "rank")
    n_training_minutes = minutes.count() * train_percent // 100
    if n_training_minutes == 0:
        predictions = df.limit(0).withColumn("prediction", F.lit(0.0))
    else:
        test_start = minutes.where(F.col("rank") == n_training_minutes).first()["min"]
        is_test = F.col("min") >= test_start
        model = fit(forest(), df.where(~is_test), max_training_rows)
        predictions = predict(model, df.where(is_test))
    counts_by_minute = compute_confusion_counts(predictions, ["min"])
    return counts_by_minute.selectExpr("bigint(min) AS minute", *_ERRORS_BY_CLASS)


def cross_validate_depth(
    df: DataFrame,
    depths: Sequence[int] = (3, 5, 8),
    n_folds: int = 3,
    max_training_rows: int | None = None,
) -> tuple[DataFrame, int]:
    """Return the errors per depth and fold, and the lowest depth with the fewest total errors.

    Folds consist of whole minutes. If a fold has no training data, all its rows count as errors.
    """
    with_folds = df.withColumn("fold", F.pmod("min", n_folds).cast("int"))
    row_counts = materialize(with_folds.groupBy("fold", *FEATURES, "label").count())
    fold_sizes = Counter(dict(row_counts.groupBy("fold").sum("count").collect()))
    trials = list(itertools.product(depths, range(n_folds)))
    if len(fold_sizes) > 1:
        error_counts = _count_fold_errors(
            with_folds, row_counts, fold_sizes, trials, max_training_rows
        )
        errors = dict(zip(trials, error_counts))
    else:
        errors = {(depth, fold): fold_sizes[fold] for depth, fold in trials}

    best_depth = min(
        sorted(depths), key=lambda depth: sum(errors[depth, f] for f in range(n_folds))
    )
    report = [
        (
            depth,
            fold,
            fold_sizes.total() - fold_sizes[fold],
            fold_sizes[fold],
            n_errors,
            depth == best_depth,
        )
        for (depth, fold), n_errors in errors.items()
    ]
    return create_literal_df(df.sparkSession, report, _TRIALS_SCHEMA), best_depth


def _count_fold_errors(
    df: DataFrame,
    row_counts: DataFrame,
    fold_sizes: Counter[int],
    trials: Sequence[tuple[int, int]],
    max_training_rows: int | None,
) -> list[int]:
    """For each depth and fold, train on the other folds and count the errors on the held-out one."""
    spark = df.sparkSession
    n_rows = fold_sizes.total()

    def count_errors(model: PipelineModel, fold: int) -> int:
        predictions = predict(model, row_counts.where(f"fold = {fold}"))
        confusion = compute_confusion_counts(predictions, weight="count").first()
        return confusion.fp + confusion.fn

    if should_prebin(n_rows, max_training_rows):

        def bin_training_folds(fold: int) -> BinCounts:
            n_train = n_rows - fold_sizes[fold] - fold_sizes[None]
            return BinCounts.of(df.where(f"fold != {fold}"), FEATURES, n_train, _BINS)

        folds = sorted({fold for _, fold in trials})
        train_bin_counts = dict(
            zip(folds, run_concurrently(spark, bin_training_folds, folds))
        )

        def run_binned_trial(trial: tuple[int, int]) -> int:
            depth, fold = trial
            return count_errors(
                train_bin_counts[fold].fit(forest(maxDepth=depth)), fold
            )

        return run_concurrently(
            spark, run_binned_trial, trials, min(len(folds), MAX_CONCURRENT_JOBS)
        )

    with training_set(df, [*FEATURES, "fold"], max_training_rows, n_rows) as prepared:

        def run_trial(trial: tuple[int, int]) -> int:
            depth, fold = trial
            return count_errors(
                forest(maxDepth=depth).fit(prepared.where(f"fold != {fold}")), fold
            )

        return run_concurrently(
            spark, run_trial, trials, get_fit_parallelism(spark, prepared.count())
        )


def run_feature_ablation(
    df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Train one forest per feature set on the same split and return their test errors."""
    train, test = split_train_test(df)
    columns = sorted(set().union(*feature_sets.values()))
    test = materialize(test.groupBy(*columns, "label").count())

    def run_trials(
        fit_fn: Callable[[Pipeline], PipelineModel], parallelism: int
    ) -> DataFrame:
        def evaluate_feature_set(name: str) -> DataFrame:
            model = fit_fn(forest(feature_sets[name]))
            counts = compute_confusion_counts(predict(model, test), weight="count")
            return counts.select(
                F.lit(name).alias("feature_set"), *map(F.expr, _ERRORS_BY_CLASS)
            )

        results = run_concurrently(
            df.sparkSession, evaluate_feature_set, feature_sets, parallelism
        )
        return reduce(DataFrame.unionByName, results)

    n_rows = train.count()
    if should_prebin(n_rows, max_training_rows):
        return run_trials(
            BinCounts.of(train, columns, n_rows, _BINS).fit, MAX_CONCURRENT_JOBS
        )
    with training_set(train, columns, max_training_rows, n_rows) as prepared:
        parallelism = get_fit_parallelism(df.sparkSession, prepared.count())
        return run_trials(lambda pipeline: pipeline.fit(prepared), parallelism)

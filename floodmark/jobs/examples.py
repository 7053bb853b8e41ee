"""Store synthetic training sets, export them as CSV and train models on them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from floodmark.jobs import features, names, training
from floodmark.ml import classifiers
from floodmark.parallel import run_concurrently
from floodmark.sources.text import ExtraFields, read_labelled_csv, write_labelled_csv
from floodmark.storage.warehouse import Warehouse

TRAINING_MIX = "training_mix"
TEST_MIX = "test_mix"

_PROVENANCE_COLUMNS = {"base_id": "bigint", "kind": "string"}


def write_training_mix(
    warehouse: Warehouse,
    mix: DataFrame,
    csv_path: str | None = None,
    name: str = TRAINING_MIX,
    extra: ExtraFields = None,
    gzip: bool = False,
) -> DataFrame:
    """Overwrite the table `name` and export its labelled columns to the new directory `csv_path`.

    By default, the CSV files are written alongside the table data. The location is always recorded
    in the table's `csv_path` note. `extra` and `gzip` are passed to `write_labelled_csv`.
    """
    table = warehouse.table(name)
    stored_df = table.replace(mix)
    csv_path = csv_path or table.folder / table.folder.new_name("csv")
    write_labelled_csv(stored_df, csv_path, extra, gzip)
    _, folder, notes = table.version()
    table.publish(folder, **notes, csv_path=csv_path)
    return stored_df


def train_on_mix(
    warehouse: Warehouse,
    training_mix: DataFrame,
    test_mix: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    max_training_rows: int | None = None,
) -> DataFrame:
    """Train a random forest per feature set on `training_mix` and evaluate on all of `test_mix`.

    Each model is saved as `mix_forest_<set>`, with metrics grouped by `kind`. Returns the test mix
    with its features and a `prediction_<set>` column per model. The bigram model must already
    exist in the warehouse.
    """
    mixes = {TRAINING_MIX: training_mix, TEST_MIX: test_mix}
    train_df, test_df = run_concurrently(
        warehouse.spark, lambda n: _features(warehouse, mixes[n], n), mixes
    )
    for name, feature_cols in feature_sets.items():
        model_name = f"mix_forest_{name}"
        training.train(
            warehouse,
            train_df,
            classifiers.forest(feature_cols),
            model_name,
            max_training_rows,
        )
        predictions = classifiers.predict(warehouse.model(model_name).load(), test_df)
        test_df = predictions.withColumnRenamed("prediction", f"prediction_{name}")
    test_df = warehouse.table(f"{TEST_MIX}_scored").replace(test_df)
    for name in feature_sets:
        model_predictions = test_df.withColumnRenamed(
            f"prediction_{name}", "prediction"
        )
        training.report(warehouse, model_predictions, f"mix_forest_{name}", by=["kind"])
    return test_df


def _features(warehouse: Warehouse, mix: DataFrame, name: str) -> DataFrame:
    """Round-trip a mix through CSV to simulate external input, then store its feature table.

    The test mix retains its provenance columns and source IP to avoid joining them back later.
    """
    extra_fields, passthrough_cols = (
        (_PROVENANCE_COLUMNS, [*_PROVENANCE_COLUMNS, "src_ip"])
        if name == TEST_MIX
        else (None, [])
    )
    write_training_mix(warehouse, mix, name=name, extra=extra_fields, gzip=True)
    csv_path = warehouse.table(name).version().notes["csv_path"]
    labelled_df = read_labelled_csv(warehouse.spark, csv_path, extra_fields)
    scores_table = f"{name}_name_scores"
    names.score_names(warehouse, labelled_df, scores_table)
    return features.build_features(
        warehouse, labelled_df, scores_table, f"{name}_features", passthrough_cols
    )

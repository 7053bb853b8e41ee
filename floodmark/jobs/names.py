"""Build and update the character bigram model and the name score tables."""

from pyspark.sql import DataFrame

from floodmark.operators import bigrams
from floodmark.operators.names import rank_names_by_hash
from floodmark.storage.scratch import cached
from floodmark.storage.warehouse import Warehouse

BIGRAM_MODEL = "bigram_model"
NAME_SCORES = "name_scores"
LOG_NAME_SCORES = "log_name_scores"


def train_bigram_model(
    warehouse: Warehouse, names: DataFrame, max_names: int | None = None
) -> DataFrame:
    """Fit a bigram model on all `names`, or a sample of `max_names`, overwriting the stored one."""
    if max_names is not None:
        names = rank_names_by_hash(names, max_names)
    return warehouse.table(BIGRAM_MODEL).replace(bigrams.fit_bigram_model(names))


def update_bigram_model(
    warehouse: Warehouse, names: DataFrame, batch_id: str
) -> DataFrame:
    """Merge the bigram counts of `names` into the stored model. Idempotent per `batch_id`."""
    model_table = warehouse.table(BIGRAM_MODEL)
    processed_batches = model_table.version().notes.get("added", [])
    if batch_id not in processed_batches:
        counts = (
            model_table.read()
            .drop("possibility")
            .unionByName(bigrams.count_bigrams(names))
        )
        model_table.replace(
            bigrams.compute_bigram_weights(counts), added=[*processed_batches, batch_id]
        )
    return model_table.read()


def score_names(
    warehouse: Warehouse, queries: DataFrame, table_name: str = NAME_SCORES
) -> DataFrame:
    """Score the names in `queries` with the stored bigram model and overwrite the score table."""
    model = warehouse.table(BIGRAM_MODEL).read()
    return warehouse.table(table_name).replace(bigrams.score_names(queries, model))


def update_name_scores(
    warehouse: Warehouse,
    queries: DataFrame,
    batch_id: str,
    table_name: str = NAME_SCORES,
) -> DataFrame:
    """Add the name counts of `queries` and upsert their scores. Idempotent per `batch_id`.

    Only names in `queries` are rescored. The bigram model must be the one used to build the table.
    """
    scores_table = warehouse.table(table_name)
    processed_batches = scores_table.version().notes.get("added", [])
    if batch_id not in processed_batches:
        existing_counts = scores_table.read().selectExpr("name", "n_rows AS n_earlier")
        total_counts = (
            bigrams.count_names(queries)
            .join(existing_counts, "name", "left")
            .selectExpr("name", "n_rows + nvl(n_earlier, 0) AS n_rows")
        )
        model = warehouse.table(BIGRAM_MODEL).read()
        with cached(bigrams.score_counted_names(total_counts, model)) as updated_scores:
            unchanged_scores = scores_table.read().join(
                updated_scores, "name", "left_anti"
            )
            scores_table.replace(
                unchanged_scores.unionByName(updated_scores),
                added=[*processed_batches, batch_id],
            )
    return scores_table.read()

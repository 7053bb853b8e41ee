"""Synthetic labelled examples generated on the timeline of the labelled dataset."""

from pyspark.sql import DataFrame, SparkSession

from floodmark.jobs.examples import write_training_mix
from floodmark.operators import examples
from floodmark.operators.examples import NamePool, build_timeline
from floodmark.sources.dataset import Dataset
from floodmark.storage.warehouse import Warehouse


def subdomain_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one random-subdomain flood example per id."""
    return examples.generate_subdomain_examples(
        build_timeline(Dataset(spark, data_dir).labelled_queries())
    )


def amplification_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one amplification example per id: a query for a common name from a victim's IP."""
    dataset = Dataset(spark, data_dir)
    timeline_df = build_timeline(dataset.labelled_queries())
    name_pool = NamePool.of(dataset.common_names())
    return examples.generate_amplification_examples(timeline_df, name_pool)


def benign_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one benign example per id: a query for a common name from a random IP."""
    dataset = Dataset(spark, data_dir)
    timeline_df = build_timeline(dataset.labelled_queries())
    name_pool = NamePool.of(dataset.common_names())
    return examples.generate_benign_examples(
        timeline_df, name_pool, dataset.attacked_zones()
    )


def training_mix(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    amplification_rate: float = 0.5,
    subdomain_rate: float = 0.5,
    csv_path: str | None = None,
) -> DataFrame:
    """Write a mix of benign, amplification and subdomain examples at the given attack rates."""
    dataset = Dataset(spark, data_dir)
    timeline_df = build_timeline(dataset.labelled_queries())
    name_pool = NamePool.of(dataset.common_names())
    mix_df = examples.training_mix(
        timeline_df,
        name_pool,
        dataset.attacked_zones(),
        amplification_rate,
        subdomain_rate,
    )
    return write_training_mix(Warehouse(spark, warehouse_dir), mix_df, csv_path)

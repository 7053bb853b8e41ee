"""Graph analysis of zones connected by shared source IPs."""

from pyspark.sql import DataFrame, SparkSession

from floodmark.operators import graphs, similarity
from floodmark.operators.logs import parse_log
from floodmark.sources.dataset import Dataset


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attacked zones into campaigns: connected components over shared source IPs."""
    return graphs.find_attack_campaigns(Dataset(spark, data_dir).labelled_queries())


def attack_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dense core of the attack graph: source IPs and zones that recur across attacks."""
    return graphs.attack_core(Dataset(spark, data_dir).labelled_queries())


def similar_attacked_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of zones that share at least half of their attack sources."""
    edges_df = graphs.build_attack_edges(Dataset(spark, data_dir).labelled_queries())
    return similarity.find_similar_zones(edges_df)


def zone_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from known attacked zones through shared clients to find unlisted victims."""
    dataset = Dataset(spark, data_dir)
    return graphs.propagate_risk(
        parse_log(dataset.log_lines()), dataset.attacked_zones()
    )

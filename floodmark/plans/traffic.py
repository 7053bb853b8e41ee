"""Query rate and behaviour analysis for zones and clients."""

from pyspark.sql import DataFrame, SparkSession

from floodmark.ml import clusters
from floodmark.operators import anomalies, clients, limits, rates, zones
from floodmark.operators.logs import parse_log
from floodmark.plans.stages import Stages
from floodmark.sources.dataset import Dataset
from floodmark.storage.scratch import materialize


def zone_minute_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled queries, distinct names and distinct source IPs per zone and minute."""
    return rates.compute_zone_stats(_load_labelled_queries(spark, data_dir))


def client_minute_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the query rate per source IP and minute, an indicator of amplification attacks."""
    return rates.compute_client_stats(_load_labelled_queries(spark, data_dir))


def level_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct names and source IPs in the logs at each domain level, per minute."""
    return rates.count_distinct_by_level(_load_log_queries(spark, data_dir))


def zone_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where a zone's rate exceeds five times its mean over the prior five minutes."""
    return zones.detect_rate_spikes(_load_labelled_queries(spark, data_dir))


def top_zones_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest zones per minute and their share of the traffic."""
    return zones.get_top_zones(_load_labelled_queries(spark, data_dir))


def zone_name_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count previously unseen names per zone and minute, an indicator of a flood."""
    return zones.compute_name_novelty(_load_labelled_queries(spark, data_dir))


def robust_zone_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's baseline rate by iteratively excluding outlier minutes."""
    return zones.compute_robust_baseline(_load_labelled_queries(spark, data_dir))


def zone_anomaly_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank each zone-minute in the logs by how anomalous it is for that zone."""
    bigram_model = Stages(spark, data_dir, warehouse_dir).pair_model().read()
    queries = _load_log_queries(spark, data_dir).select(
        "minute", "sld", "name", "src_ip", "qtype"
    )
    return anomalies.rank_anomalies(
        anomalies.compute_zone_minute_signals(materialize(queries), bigram_model)
    )


def rate_limit_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the attack and benign traffic that per-minute zone or client limits would drop."""
    return limits.simulate_rate_limits(_load_labelled_queries(spark, data_dir))


def rate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates at every possible per-minute rate threshold for zones and clients."""
    return limits.sweep_rate_thresholds(_load_labelled_queries(spark, data_dir))


def amplification_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spoofed source IPs whose queries request large responses at a high rate."""
    return clients.find_amplification_victims(_load_log_queries(spark, data_dir))


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source IP's behaviour to distinguish resolvers, bots and victims."""
    queries = _load_log_queries(spark, data_dir).select(
        "minute", "sld", "name", "src_ip", "src_port"
    )
    return clients.client_profiles(materialize(queries))


def cluster_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the source IPs in the logs into five clusters by behaviour."""
    clustered_df = clusters.cluster_clients(
        clients.aggregate_client_activity(_load_log_queries(spark, data_dir))
    )
    return clustered_df.select("src_ip", "n_queries", "cluster")


def _load_labelled_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.with_minute(Dataset(spark, data_dir).labelled_queries())


def _load_log_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_log(Dataset(spark, data_dir).log_lines())

"""Unsupervised clustering of client behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.ml.training_set import repartition_deterministically
from floodmark.parallel import run_concurrently
from floodmark.storage.scratch import cached, materialize

BEHAVIOUR_FEATURES = ("n_queries", "n_names", "n_zones", "n_minutes", "n_ports")


def cluster_clients(
    clients: DataFrame, n_clusters: int = 5, n_restarts: int = 4
) -> DataFrame:
    """Assign each address a k-means `cluster` from its log-transformed `BEHAVIOUR_FEATURES`.

    Most addresses are spoofed and used once, so training runs on distinct points weighted by their
    address count. The restart with the lowest training cost is kept. Clusters are numbered from
    least to most active.
    """
    clients = materialize(clients)
    features = array_to_vector(
        F.array(*(F.log(name) for name in BEHAVIOUR_FEATURES))
    ).alias("features")
    with cached(clients.groupBy(*BEHAVIOUR_FEATURES).count()) as counts:
        n_points = counts.count()
        if n_points < 2:
            return clients.withColumn("cluster", F.lit(0))
        with cached(
            repartition_deterministically(counts, n_points).select(features, "count")
        ) as points:

            def fit_kmeans(seed: int) -> KMeansModel:
                # Spark fails if initialisation finds fewer than k centres; each step finds another.
                k = min(n_clusters, n_points)
                return KMeans(k=k, initSteps=k - 1, weightCol="count", seed=seed).fit(
                    points
                )

            models = run_concurrently(
                clients.sparkSession, fit_kmeans, range(n_restarts)
            )

    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres = [tuple(centre) for centre in best_model.clusterCenters()]
    cluster_ids = [sorted(centres).index(centre) for centre in centres]
    assigned = best_model.transform(clients.select("*", features))
    return assigned.select(
        *clients.columns, F.get(F.lit(cluster_ids), "prediction").alias("cluster")
    )

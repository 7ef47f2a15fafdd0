"""Cluster customers by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tillhouse.functions.money import SALES, total
from tillhouse.operators.latest import has_conflicting_values
from tillhouse.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "order_count", "total_sales")

# Retry with another seed if the within-cluster share of total variance exceeds this threshold.
ACCEPTABLE_SPREAD = 0.35
MAX_STARTS = 5


def cluster_customers(
    sales: DataFrame, as_of: date, num_clusters: int = 5
) -> DataFrame:
    """Return the RFM features and k-means `cluster_id` of each customer with purchases.

    Features are log-transformed and standardised so that neither a few very large accounts nor the
    currency unit dominates the clustering.
    """
    customers = materialize(compute_rfm_features(sales, as_of))
    log_features = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0))) for name in RFM_FEATURES
    ]
    stat_exprs = [
        struct(avg(col), when(has_conflicting_values(col), stddev_pop(col)))
        for col in log_features
    ]
    count, *stats = customers.agg(F.count("*"), *stat_exprs).first()
    scaled_features = [
        (col - mean) / std for col, (mean, std) in zip(log_features, stats) if std
    ]
    if not scaled_features:
        return customers.withColumn("cluster_id", lit(0))
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = _fit_best_kmeans(
        features_df, num_clusters, total_variance=count * len(scaled_features)
    )
    return model.transform(features_df).drop("features")


def compute_rfm_features(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency in days, distinct orders and sales, ignoring undated lines."""
    orders = (
        sales.dropna(subset=["cust_key", "order_date"])
        .groupBy("cust_key", "order_id")
        .agg(F.max("order_date").alias("ordered"), SALES.total().alias("sales"))
    )
    return orders.groupBy("cust_key").agg(
        datediff(lit(as_of), F.max("ordered")).alias("recency_days"),
        F.count("order_id").alias("order_count"),
        total("sales").alias("total_sales"),
    )


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, total_variance: float
) -> KMeansModel:
    def compute_loss(model: KMeansModel) -> tuple[int, float]:
        empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return empty_clusters, model.summary.trainingCost / total_variance

    models = []
    for seed in range(MAX_STARTS):
        k_means = KMeans(
            k=num_clusters, seed=seed, initSteps=2 + seed, tol=0.02, maxIter=100
        )
        models.append(k_means.setPredictionCol("cluster_id").fit(features_df))
        if compute_loss(models[-1]) <= (0, ACCEPTABLE_SPREAD):
            break
    return min(models, key=compute_loss)

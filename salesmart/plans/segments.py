"""Customer segments by recency, frequency and monetary value (k-means on standardised features)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import money


def rfm_features(fact: DataFrame) -> DataFrame:
    """Per customer: days since the last order (relative to the latest order date), orders and profit.

    The per-customer aggregate is checkpointed; the latest order date is one
    scalar taken from it.
    """
    per_customer = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date_clean").alias("last_order_date"),
            F.count_distinct("order_id").alias("frequency"),
            F.coalesce(money.total_cents("profit"), F.lit(0.0)).alias("monetary"),
        )
        .where(F.col("last_order_date").isNotNull())
        .checkpoint()
    )
    latest = per_customer.agg(F.max("last_order_date")).first()[0]
    return per_customer.select(
        "customer_id",
        F.datediff(F.lit(latest), "last_order_date").alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_segments(fact: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign each customer with a dated order to one of ``k`` RFM segments.

    Features are standardised so that no unit dominates; Spark ML's k-means
    (k-means|| initialisation) trains on the executors. Segment ids are
    renumbered by mean monetary value, 0 being the most valuable.
    """
    features = rfm_features(fact)
    assembled = VectorAssembler(inputCols=["recency_days", "frequency", "monetary"], outputCol="raw").transform(
        features.withColumn("frequency", F.col("frequency").cast("double")).withColumn(
            "recency_days", F.col("recency_days").cast("double")
        )
    )
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
        .fit(assembled)
        .transform(assembled)
        .select("customer_id", "features")
        .cache()
    )
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled).select("customer_id", "cluster").checkpoint()
    scaled.unpersist()
    ranks = (
        clustered.join(features, "customer_id")
        .groupBy("cluster")
        .agg(F.avg("monetary").alias("_m"))
        .select("cluster", F.row_number().over(Window.orderBy(F.col("_m").desc(), "cluster")).alias("_r"))
    )
    return (
        features.join(clustered, "customer_id")
        .join(F.broadcast(ranks), "cluster")
        .select(
            "customer_id",
            F.col("recency_days").cast("int"),
            F.col("frequency").cast("long"),
            "monetary",
            (F.col("_r") - 1).cast("int").alias("segment"),
        )
    )


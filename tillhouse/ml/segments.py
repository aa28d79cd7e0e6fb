"""Segment customers by k-means clustering on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.analytics.customers import compute_rfm_metrics, read_customer_orders
from tillhouse.ml.training import log_scale, save_model
from tillhouse.operators.frames import materialize
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schedule import LATEST_RUN
from tillhouse.session import run_concurrently

MODEL_NAME = "customer_segments"

_RFM_COLUMNS = ("recency_days", "order_count", "spend")
# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def customer_behaviour_segments(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = LATEST_RUN.day,
    segments: int = 5,
) -> DataFrame:
    """Assign every buyer to a segment, and save the fitted scaling and clustering pipeline."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    rfm_df = materialize(compute_rfm_metrics(read_customer_orders(warehouse), as_of))
    if rfm_df.isEmpty():
        return rfm_df.withColumn("segment", lit(0))
    log_features = {f"log_{metric}": log_scale(metric) for metric in _RFM_COLUMNS}
    features_df = rfm_df.withColumns(log_features)
    assembler = VectorAssembler(inputCols=list(log_features), outputCol="point")
    assembled = assembler.transform(features_df)
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        assembled
    )
    scaled = scaler.transform(assembled)

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment").fit(
            scaled
        )

    best = min(
        run_concurrently(spark, fit_kmeans, _SEEDS),
        key=lambda m: m.summary.trainingCost,
    )
    model = PipelineModel([assembler, scaler, best])
    save_model(warehouse, MODEL_NAME, model)
    return model.transform(features_df).select(*rfm_df.columns, "segment")

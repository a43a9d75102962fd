"""Cluster accounts into segments by posting behaviour."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log1p

from tallybook.functions.money import log_magnitude

FEATURES = ["activity", "credit_share", "amount_level"]

# Extra initialization steps prevent a few outlier accounts from supplying all the initial centroids.
_KMEANS_PARAMS = {"initSteps": 4, "maxIter": 50, "tol": 0.005}


def build_segment_features(journal: DataFrame) -> DataFrame:
    """Compute each account's log line count, share of credits and mean log amount."""
    # Decimal sums are order-independent, so identical histories produce identical features.
    log_amount_sum = F.sum(log_magnitude().cast("decimal(18, 15)")).cast("double")
    return journal.groupBy("account_id").agg(
        log1p(count("*")).alias("activity"),
        (count_if(col("amount_cents") > 0) / count("*")).alias("credit_share"),
        (log_amount_sum / count("*")).alias("amount_level"),
    )


def fit(features: DataFrame, num_segments: int, seed: int = 1) -> PipelineModel:
    """Fit k-means on the standardized output of :func:`build_segment_features` for all accounts."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
        KMeans(
            featuresCol="scaled",
            predictionCol="segment",
            k=num_segments,
            seed=seed,
            **_KMEANS_PARAMS,
        ),
    ]
    return Pipeline(stages=stages).fit(features)


def assign(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add each account's ``segment``, including for accounts not seen during training."""
    return model.transform(features).select(*features.columns, "segment")

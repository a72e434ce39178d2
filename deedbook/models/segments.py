"""Segment buyers by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.concurrency import run_concurrently
from deedbook.functions.labels import code_ids, decode
from deedbook.functions.money import total
from deedbook.reports.deals import get_closed_deals
from deedbook.sources.books import Source, Tables, open_books
from deedbook.sources.scratch import materialize


def buyer_segments(
    spark: SparkSession, source: Source, segments: int = 4, attempts: int = 3
) -> DataFrame:
    """Cluster the buyers of closed deals with k-means. Segment 1 has the highest mean volume.

    Deal count and volume are log-transformed so that a few investors don't dominate the scale.
    ``recency_days`` counts the days from a buyer's latest closing to the firm's. K-means can converge to
    a poor local optimum, so it runs ``attempts`` times with fixed seeds and the lowest-cost model is used.
    """
    buyers = materialize(_aggregate_buyers(open_books(spark, source)))
    features = [
        F.log1p("deal_count"),
        F.log1p(F.greatest("volume", F.lit(0))),
        F.col("recency_days"),
    ]
    scaled_features = _standardize_features(buyers, features)
    if not scaled_features:
        return buyers.withColumn("segment", F.lit(1))

    features_df = buyers.withColumn(
        "features", array_to_vector(F.array(scaled_features))
    )
    fit_tasks = [
        partial(KMeans(k=segments, seed=seed, maxIter=100, tol=1e-3).fit, features_df)
        for seed in range(attempts)
    ]
    clustered_df = min(
        run_concurrently(spark, fit_tasks), key=lambda model: model.summary.trainingCost
    ).transform(features_df)
    mean_volumes = dict(clustered_df.groupBy("prediction").avg("volume").collect())
    segment_ids = code_ids(
        sorted(mean_volumes, key=lambda cluster: (-mean_volumes[cluster], cluster))
    )
    return clustered_df.select(
        *buyers.columns, decode("prediction", segment_ids).alias("segment")
    )


def _aggregate_buyers(books: Tables) -> DataFrame:
    deals = get_closed_deals(books)
    return (
        deals.groupBy(F.col("buyer_client_id").alias("client_id"))
        .agg(
            F.count("*").alias("deal_count"),
            total("agreed_price").alias("volume"),
            F.max("closing_date").alias("last"),
        )
        .join(books["brokerage_clients"], "client_id", "left_semi")
        .withColumn(
            "recency_days",
            F.datediff(deals.agg(F.max("closing_date")).scalar(), "last"),
        )
        .drop("last")
    )


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant ones."""
    stats = df.select(
        [
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        ]
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, stats)
        if has_variance
    ]

"""Economic regimes: agency months clustered by inflation, unemployment and policy rate."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.plans.features import AGENCY_KEY, macro_feature_table
from econpulse.session import materialize

FEATURE_COLUMNS = ("inflation_yoy", "unemployment_rate", "fed_funds_rate")

# K-means has converged when no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01
MAX_ITERATIONS = 200
SEEDS = range(5)


def _fit_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if any cluster is empty.

    Empty clusters are unavoidable with fewer than `k` distinct points. If every attempt has one,
    return the model with the most non-empty clusters.
    """
    attempts = []
    for seed in SEEDS:
        kmeans = KMeans(
            k=k,
            tol=CONVERGENCE_TOLERANCE,
            maxIter=MAX_ITERATIONS,
            initSteps=2 + seed,
            seed=seed,
        )
        model = kmeans.fit(points)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_non_empty == k:
            return model
        attempts.append((num_non_empty, model))
    return max(attempts, key=lambda attempt: attempt[0])[1]


def assign_regimes(
    df: DataFrame, feature_cols: Sequence[str] = FEATURE_COLUMNS, num_regimes: int = 4
) -> DataFrame:
    """Add a `regime` from 1 to `num_regimes`, ordered by each cluster's mean of the first feature.

    The features are standardised first, so that their units do not matter.
    """
    df = materialize(df)
    row_count, means, stddevs = df.agg(
        F.count("*"),
        F.array(*map(F.avg, feature_cols)),
        F.array(*map(F.stddev_pop, feature_cols)),
    ).first()
    if row_count == 0:
        return df.withColumn("regime", F.lit(1))
    standardised = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(feature_cols, means, stddevs)
    ]
    points = df.withColumn("features", array_to_vector(F.array(*standardised)))
    clustered_df = _fit_kmeans(points, num_regimes).transform(points)
    cluster_means = (
        clustered_df.groupBy("prediction").agg(F.avg(feature_cols[0])).collect()
    )
    sorted_ids = [
        cluster_id for cluster_id, _ in sorted(cluster_means, key=lambda row: row[::-1])
    ]
    regime = F.array_position(F.lit(sorted_ids), F.col("prediction")).cast("int")
    return clustered_df.select(*df.columns, regime.alias("regime"))


def macro_regime_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regime for each agency and month, from 1 (lowest inflation) to 4 (highest)."""
    features = macro_feature_table(spark, folder)
    return assign_regimes(features.select(*AGENCY_KEY, "month_date", *FEATURE_COLUMNS))

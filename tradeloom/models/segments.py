"""Portfolio segmentation by average trade size and tenor."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators.reports import TENOR_FIELDS, tenor_in_years
from tradeloom.sources.workspace import materialize

PROFILE_FIELDS = ("party1", "notional", *TENOR_FIELDS)
FEATURES = ("mean_log_notional", "mean_years")

# A standard deviation this small is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def build_portfolio_profiles(trades: DataFrame, min_trades: int = 3) -> DataFrame:
    """Compute each portfolio's trade count, mean log10 notional and mean tenor in years."""
    valid_trades = trades.dropna(subset="party1").where(
        (F.col("notional") > 0) & (tenor_in_years() > 0)
    )
    profiles = valid_trades.groupBy("party1").agg(
        F.count("*").alias("trade_count"),
        F.avg(F.log10("notional")).alias("mean_log_notional"),
        F.avg(tenor_in_years()).alias("mean_years"),
    )
    return profiles.where(F.col("trade_count") >= min_trades)


def _standardize_features(means: list[float], scales: list[float]) -> Column:
    scaled = [
        (F.col(name) - mean) * scale
        for name, mean, scale in zip(FEATURES, means, scales)
    ]
    return F.array(*map(F.zeroifnull, scaled))


@dataclass(frozen=True)
class SegmentationModel:
    """Standardization parameters, applied as ``(value - mean) * scale``, and segment centroids."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add each portfolio's ``segment``: the index of the nearest centroid."""
        point = _standardize_features(self.means, self.scales)
        distances = F.array(
            *[F.hypot(point[0] - x, point[1] - y) for x, y in self.centres]
        )
        distances = distances.cast("array<double>")
        nearest_idx = F.array_position(distances, F.array_min(distances)) - 1
        return profiles.withColumn("segment", nearest_idx.cast("int"))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        return spark.range(1, numPartitions=1).select(
            F.lit(self.means).alias("means"),
            F.lit(self.scales).alias("scales"),
            F.lit(self.centres).cast("array<array<double>>").alias("centres"),
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> SegmentationModel:
        """Load a model serialized by ``to_table``."""
        return cls(**table.first().asDict())


def _fit_best_centroids(
    points: DataFrame, num_segments: int, num_restarts: int
) -> list[list[float]]:
    distinct_points = [
        row.features for row in points.distinct().limit(num_segments + 1).collect()
    ]
    if len(distinct_points) <= num_segments:
        return sorted(distinct_points)

    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.02).fit(points)

    # A single k-means run can converge to a poor local optimum, so fit several seeds in parallel.
    with ThreadPoolExecutor(num_restarts) as pool:
        models = list(pool.map(fit, range(num_restarts)))
    models_by_cost = sorted(models, key=lambda model: model.summary.trainingCost)
    best_model = next(
        (model for model in models_by_cost if all(model.summary.clusterSizes)),
        models_by_cost[0],
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def fit_segmentation(
    profiles: DataFrame, num_segments: int = 4, num_restarts: int = 12
) -> SegmentationModel:
    """Standardize the profiles and cluster them with k-means."""
    means, stddevs = profiles.agg(
        F.array(*[F.zeroifnull(F.avg(name)) for name in FEATURES]),
        F.array(*[F.zeroifnull(F.stddev_pop(name)) for name in FEATURES]),
    ).first()
    scales = [1 / stddev if stddev > _MIN_STDDEV else 0.0 for stddev in stddevs]
    points = materialize(
        profiles.select(_standardize_features(means, scales).alias("features"))
    )
    return SegmentationModel(
        means, scales, _fit_best_centroids(points, num_segments, num_restarts)
    )

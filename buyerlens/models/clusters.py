"""K-means clustering of customers by recency, frequency and spend."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from buyerlens.models.evaluation import ConvergenceError
from buyerlens.models.store import load_parameters, save_parameters

FEATURES = ("z_recency", "z_frequency", "z_spend")

_CUSTOMERS_PER_PARTITION = 2_000_000
_MIN_PARTITIONS = 8

Point = Mapping[str, float]


def _unscaled_features() -> dict[str, Column]:
    """Return the feature expressions, log-transforming the long-tailed frequency and spend."""
    return {
        "z_recency": col("recency").cast("double"),
        "z_frequency": log1p("frequency"),
        "z_spend": log1p(greatest("spend", lit(0))),
    }


@dataclass(frozen=True)
class Clustering:
    """Feature scaling parameters and the cluster centroids in the scaled feature space."""

    mean: Point
    deviation: Point
    centres: Sequence[Point]

    def scale(self, metrics: DataFrame) -> DataFrame:
        """Add the ``FEATURES`` as z-scores, using 0 for features with zero variance."""

        def standardize(name: str, value: Column) -> Column:
            stddev = self.deviation[name]
            return (value - self.mean[name]) / stddev if stddev else lit(0.0)

        return metrics.withColumns(
            {n: standardize(n, v) for n, v in _unscaled_features().items()}
        )

    def assign(self, metrics: DataFrame) -> DataFrame:
        """Add the scaled features and the ``cluster_id`` of the nearest centroid."""

        def squared_distance(centroid: Point) -> Column:
            return sum((col(name) - centroid[name]) ** 2 for name in FEATURES)

        distances = array(*map(squared_distance, self.centres))
        nearest = array_position(distances, array_min(distances)) - 1
        return self.scale(metrics).withColumn("cluster_id", nearest.cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        points = {
            "mean": self.mean,
            "deviation": self.deviation,
            **dict(enumerate(self.centres)),
        }
        params = {
            f"{key}.{n}": point[n] for key, point in points.items() for n in FEATURES
        }
        save_parameters(spark, path, params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Clustering":
        params = load_parameters(spark, path)
        keys = ("mean", "deviation", *range(len(params) // len(FEATURES) - 2))
        mean, stddev, *centroids = (
            {n: params[f"{key}.{n}"] for n in FEATURES} for key in keys
        )
        return cls(mean, stddev, centroids)


def fit_clusters(
    metrics: DataFrame, k: int, seed: int, max_passes: int = 1000
) -> Clustering:
    """Fit up to ``k`` clusters, numbered in descending order of spend.

    Random initialization depends on the data layout, so rows are partitioned and sorted by id,
    and the partition count depends only on the row count. Results are therefore reproducible on
    any Spark cluster and for any input order. Raises ``ConvergenceError`` if the centroids have
    not converged within ``max_passes``.
    """

    def compute_moments(value: Column) -> Column:
        stddev = when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)
        return struct(avg(value).alias("mean"), stddev.alias("deviation"))

    stats = metrics.agg(
        count("*").alias("size"),
        *(compute_moments(v).alias(name) for name, v in _unscaled_features().items()),
    ).first()
    scaler = Clustering(
        mean={name: stats[name].mean or 0.0 for name in FEATURES},
        deviation={name: stats[name].deviation for name in FEATURES},
        centres=[dict.fromkeys(FEATURES, 0.0)],
    )
    if not any(scaler.deviation.values()):
        return scaler
    num_partitions = max(
        math.ceil(stats.size / _CUSTOMERS_PER_PARTITION), _MIN_PARTITIONS
    )
    partitioned = (
        scaler.scale(metrics)
        .select("customer_id", *FEATURES)
        .repartition(num_partitions, "customer_id")
        .sortWithinPartitions("customer_id")
    )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        partitioned
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    model = KMeans(k=k, seed=seed, maxIter=max_passes, tol=0.01, solver="row").fit(
        vectors
    )
    if model.summary.numIter >= max_passes:
        raise ConvergenceError(max_passes)
    centroids = [
        dict(zip(FEATURES, c.tolist(), strict=True)) for c in model.clusterCenters()
    ]
    centroids.sort(key=lambda centroid: -centroid["z_spend"])
    return replace(scaler, centres=centroids)

"""K-means clustering with reproducible cluster numbers.

``pyspark.ml``'s K-means numbers clusters arbitrarily.  Here the model is
run until its centres stop moving (``tol=0``), so every point sits in its
nearest centre and every centre is the mean of its points, and the clusters
are then renumbered by an order of the centres: by default ascending sum of
coordinates, then the coordinates themselves.  Centres are only k small
vectors, so the renumbering table is a literal built on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType


def order_by_sum(center: Sequence[float]):
    """Cluster order key: sum of the centre's coordinates, then the centre."""
    return (sum(center), tuple(center))


def order_by_peak(center: Sequence[float]):
    """Cluster order key: slot of the centre's maximum, then the centre."""
    peak = max(range(len(center)), key=lambda i: (center[i], -i))
    return (peak, tuple(center))


@dataclass
class Clustering:
    """Fitted model plus the renumbering from model index to cluster number."""

    model: KMeansModel
    features_col: str
    mapping: dict[int, int]
    centers: list[list[float]]
    sizes: list[int]

    def assign(self, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        """Adds the cluster number of each row's nearest centre."""
        vec = df.withColumn("_vec", array_to_vector(F.col(self.features_col)))
        scored = self.model.setFeaturesCol("_vec").setPredictionCol("_raw").transform(vec)
        table = F.create_map(*[x for kv in self.mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
        return scored.withColumn(prediction_col, F.element_at(table, F.col("_raw")).cast("int")).drop("_vec", "_raw")

    def centers_frame(self, spark) -> DataFrame:
        """``prediction, size, center`` for each cluster (k rows)."""
        schema = StructType(
            [
                StructField("prediction", IntegerType(), False),
                StructField("size", LongType(), False),
                StructField("center", ArrayType(DoubleType()), False),
            ]
        )
        rows = [(i, self.sizes[i], self.centers[i]) for i in range(len(self.centers))]
        return spark.createDataFrame(rows, schema)


def kmeans_fit(
    df: DataFrame,
    features_col: str = "features",
    k: int = 3,
    seed: int = 42,
    max_iter: int = 1_000_000,
    order: Callable[[Sequence[float]], tuple] = order_by_sum,
) -> Clustering:
    """Euclidean K-means on unscaled ``array<double>`` features.

    Lloyd iterations run until no centre moves.  Clusters that end up empty
    are dropped, so with fewer than k distinct points fewer clusters result.
    """
    vec = df.select(array_to_vector(F.col(features_col)).alias("_vec"))
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_vec", predictionCol="_raw")
    model = km.fit(vec)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"centres still move after {max_iter} iterations")
    raw_centers = [list(map(float, c)) for c in model.clusterCenters()]
    raw_sizes = list(model.summary.clusterSizes)
    used = [i for i in range(len(raw_centers)) if raw_sizes[i] > 0]
    ordered = sorted(used, key=lambda i: order(raw_centers[i]))
    mapping = {old: new for new, old in enumerate(ordered)}
    centers = [raw_centers[i] for i in ordered]
    sizes = [int(raw_sizes[i]) for i in ordered]
    return Clustering(model, features_col, mapping, centers, sizes)


def kmeans_assign(model: Clustering, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Nearest-centre cluster number of each row."""
    return model.assign(df, prediction_col)


def kmeans_centers(model: Clustering, spark) -> DataFrame:
    """``prediction, size, center``: one row per cluster."""
    return model.centers_frame(spark)


def cluster_rows(df: DataFrame, features_col: str = "features", k: int = 3, seed: int = 42, order=order_by_sum):
    """``(assignments, centres)`` of a table of feature arrays.

    The rows are persisted (memory, spilling to disk) before fitting, so the
    pipeline that produced them runs once for the fit and the assignment; a
    lost partition is recomputed from its lineage.
    """
    points = df.persist(StorageLevel.MEMORY_AND_DISK)
    fit = kmeans_fit(points, features_col, k, seed, order=order)
    return fit.assign(points), fit.centers_frame(df.sparkSession)


def kmeans_on_counts(counts: DataFrame, key: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Cluster the rows of a count table on their single feature ``n``.

    Returns ``<key>, n, prediction``; clusters are numbered by ascending
    centre, so in one dimension each cluster covers an interval of ``n``.
    """
    rows = counts.where(F.col(key).isNotNull()).select(key, "n", F.array(F.col("n").cast("double")).alias("_f"))
    assigned, _ = cluster_rows(rows, "_f", k, seed)
    return assigned.select(key, "n", "prediction")


def load_shapes(canonical: DataFrame) -> DataFrame:
    """``id, shape``: each meter's mean daily curve divided by its total.

    Meters whose total is zero have no shape.  Slot sums are partial
    aggregates, so the shuffle carries one row per meter and task.
    """
    from meterflow.operators.usage import slot_sums

    sums = canonical.groupBy("id").agg(slot_sums().alias("_s"))
    total = F.aggregate("_s", F.lit(0).cast("decimal(37,10)"), lambda a, x: (a + x).cast("decimal(37,10)"))
    with_total = sums.select("id", "_s", total.alias("_t")).where(F.col("_t") > 0)
    shape = F.transform("_s", lambda x: x.cast("double") / F.col("_t").cast("double"))
    return with_total.select("id", shape.alias("shape"))


def customer_shape_clusters(canonical: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """``id, prediction``: meters clustered by the shape of their load.

    Scaling a meter's usage leaves its shape, and so its cluster, unchanged.
    Clusters are numbered by the slot of the centre's peak.
    """
    shapes = load_shapes(canonical)
    assigned, _ = cluster_rows(shapes, "shape", k, seed, order=order_by_peak)
    return assigned.select("id", "prediction")

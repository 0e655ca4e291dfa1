"""Deterministic k-means clustering."""

import math
import warnings
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.config import SEED
from tillwise.models import ConvergenceWarning
from tillwise.session import map_concurrently, get_shared_folder

ROWS_PER_TASK = 200_000
RESTARTS = 3
MAX_STEPS = 200

Centres = list[list[float]]


def with_clusters(
    rows: DataFrame, columns: Sequence[str], id_column: str, k: int, seed: int = SEED
) -> DataFrame:
    """Add ``cluster_id``, numbered from 1 by descending cluster size, with ties broken by the lowest member id.

    K-means can converge to a poor local optimum, so the lowest-cost of several restarts is used. ``rows`` is read
    several times.
    """
    row_count = rows.count()
    if not row_count:
        return rows.withColumn("cluster_id", F.lit(1))
    # Initial centres are sampled per partition, so partitioning and row order must depend only on the data.
    partitioned_df = rows.repartition(
        math.ceil(row_count / ROWS_PER_TASK), id_column
    ).sortWithinPartitions(id_column)
    get_shared_folder(rows.sparkSession)
    features_df = partitioned_df.select(
        array_to_vector(F.array(*columns)).alias("features")
    ).checkpoint()
    runs = map_concurrently(
        rows.sparkSession,
        lambda i: _fit_kmeans(features_df, k, seed + i),
        range(RESTARTS),
    )
    _, centres, iterations = min(runs, key=lambda run: float(f"{run[0]:.9g}"))
    if iterations >= MAX_STEPS:
        warnings.warn(
            f"K-means had not settled after {MAX_STEPS} steps",
            ConvergenceWarning,
            stacklevel=2,
        )

    assigned_df = rows.withColumn("cluster_id", _nearest_centre_index(columns, centres))
    clusters = (
        assigned_df.groupBy("cluster_id").agg(-F.count("*"), F.min(id_column)).collect()
    )
    ids_by_size = [
        cluster[0] for cluster in sorted(clusters, key=lambda cluster: cluster[1:])
    ]
    return assigned_df.withColumn(
        "cluster_id",
        F.array_position(F.lit(ids_by_size), F.col("cluster_id")).cast("int"),
    )


def _fit_kmeans(
    features_df: DataFrame, k: int, seed: int
) -> tuple[float, Centres, int]:
    model = KMeans(k=k, seed=seed, initSteps=4, maxIter=MAX_STEPS, tol=2e-3).fit(
        features_df
    )
    return (
        model.summary.trainingCost,
        [centre.tolist() for centre in model.clusterCenters()],
        model.summary.numIter,
    )


def _nearest_centre_index(columns: Sequence[str], centres: Centres) -> Column:
    def squared_distance(centre: list[float]) -> Column:
        diffs = [
            F.col(column) - value for column, value in zip(columns, centre, strict=True)
        ]
        return sum(diff * diff for diff in diffs)

    distances = [
        F.struct(squared_distance(centre), F.lit(i).alias("index"))
        for i, centre in enumerate(centres)
    ]
    return F.array_min(F.array(*distances))["index"]

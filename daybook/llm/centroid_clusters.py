"""Clusters around a few centroids, in whole numbers, with Orchard's search for the nearest one.

Each centroid has a list of the others, nearest first. A vector starts at its last
centroid and walks that centroid's list. Whenever it meets a closer centroid it goes on
with that one's list. It stops at the first centroid that is more than twice as far from the
current one as the vector is: by the triangle inequality, none behind it is closer.

Vectors never leave their tasks: each round sends only sums and counts of the few
clusters, so equal or very many vectors in one cluster do no harm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.texts import read_table, stored

COMPONENTS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` in whole units of 1 / 1024, of the rows with 64 finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where((F.size("embedding") == COMPONENTS) & F.forall("embedding", finite)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
    )


def squared(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return ((points - centroid) ** 2).sum(1)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid; ties go to the smaller number."""
    k, n = len(centroids), len(points)
    apart = ((centroids[:, None] - centroids[None]) ** 2).sum(2)
    lists = np.argsort(apart, axis=1, kind="stable")
    best, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
    distance = squared(points, centroids[0])
    visited = np.zeros((n, k), bool)
    visited[:, 0] = True
    active = np.arange(n)
    while len(active):
        other = lists[best[active], place[active]]
        # distances are squared, so twice as far is four times as much
        goes_on = apart[best[active], other] <= 4 * distance[active]
        active, other = active[goes_on], other[goes_on]
        place[active] += 1
        new = ~visited[active, other]
        asked, other = active[new], other[new]
        visited[asked, other] = True
        found = squared(points[asked], centroids[other])
        closer = (found < distance[asked]) | ((found == distance[asked]) & (other < best[asked]))
        moved = asked[closer]
        best[moved], distance[moved], place[moved] = other[closer], found[closer], 0
        active = active[place[active] < k]
    return best, distance


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), COMPONENTS)


def moved_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's new place: the mean of its vectors, rounded down; without vectors it stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            points = matrix(batch)
            own, _ = nearest_centroids(points, centroids)
            np.add.at(totals, own, points)
            counts += np.bincount(own, minlength=len(centroids))
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(centroids)), "n": counts, "total": totals.tolist()})

    parts = rows.select("vector").mapInArrow(sums, "cluster long, n long, total array<long>")
    exact = [F.sum(F.get("total", F.lit(i)).cast("decimal(38,0)")).alias(f"_{i}") for i in range(COMPONENTS)]
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*exact).alias("total")).collect():  # one row a centroid
        if row.n:
            moved[row.cluster] = [int(total) // row.n for total in row.total]
    return moved


def clustered(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id``, ``cluster``, its squared ``distance`` and the totals of all clusters, for each usable vector.

    Vectors with another number of components than 64 or with null or non-finite ones take no part. The first
    centroids are the ``k`` vectors whose ids have the smallest hash, all of them if there are fewer. Repeated rows count
    each time, other columns play no part, and an empty table gives no rows. Components may be as large
    as a million; beyond that, squared distances leave the range of a long.
    """
    spark = vectors.sparkSession
    rows = stored(whole_vectors(vectors), "whole-vectors")
    lot = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(lot, "vector").limit(k).collect()
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], schema)
    centroids = np.array([r.vector for r in first], np.int64)
    for _ in range(rounds):
        centroids = moved_centroids(rows, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, distance = nearest_centroids(matrix(batch), centroids)
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "cluster": own.astype(np.int32), "distance": distance})

    found = stored(rows.mapInArrow(assigned, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return found.select(
        "*",
        F.get(F.array(*[F.lit(inertia.get(c, 0)).cast("long") for c in range(len(centroids))]), "cluster").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, digests)), "cluster").alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return clustered(read_table(spark, sf_dir, "embeddings"))

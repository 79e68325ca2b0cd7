"""Clusters of embeddings around centroids, with bounds that spare most distances.

Every vector carries its distance to its own centroid and a lower bound on its
distance to all others. When centroids have moved, the bound must be loosened by
as much as another centroid can have come nearer. For a vector somewhere in the
sphere around its old centroid that is less than the way the other one went:
seen from the middle of that way, the sphere covers a range of directions, and
a move by ``d`` brings a point nearer by at most ``d`` times the cosine between
the move and the closest of these directions. If the sphere lies behind, the
bound even tightens.

Vectors whose own centroid is nearer than the bound stay where they are; all
others are compared with every centroid. All coordinates are integers, so
distances and ties are exact. Only sums per cluster reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import stored

# Beyond this, squared distances would not fit a 64-bit integer.
LARGEST_COMPONENT = 2.0 ** 19
STATE = "vec_id long, vector array<int>, cluster int, distance long, bound double"


def integer_vectors(embeddings: DataFrame, components: int = 64, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component x as floor(``scale`` * x). Left out are
    null vectors and those with another number of components or with a component
    that is null, not finite or beyond ``LARGEST_COMPONENT``."""
    usable = (F.size("embedding") == components) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) <= LARGEST_COMPONENT, F.lit(False)))
    return embeddings.where(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))


def _first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r["vector"] for r in vectors.orderBy(order, "vector").limit(count).collect()], dtype=np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to a vector
    within ``radius`` of the cluster's old centroid; negative if all moved away."""
    move = (new - old).astype(float)
    way = np.sqrt((move ** 2).sum(1))
    to_center = old[:, None, :] - (old + new)[None, :, :] / 2
    apart = np.sqrt((to_center ** 2).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((to_center * move).sum(2) / (apart * way), -1, 1))
        spread = np.arcsin(np.clip(radius[:, None] / apart, 0, 1))
        cosine = np.where(radius[:, None] < apart, np.cos(np.maximum(angle - spread, 0)), 1.0)
        room = np.maximum(apart - radius[:, None], 0)
        cosine = np.where(cosine < 0, cosine * room / (room + way / 2), cosine)
    nearer = np.where(way > 0, way * cosine, 0.0)
    np.fill_diagonal(nearer, -np.inf)
    return nearer.max(axis=1)


def _assigned(vectors: DataFrame, centroids: np.ndarray, loosened: np.ndarray | None) -> DataFrame:
    """Each vector with its nearest centroid (ties: the smaller number), the squared
    distance and a lower bound on the distance to all other centroids."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            points = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
            # Products of whole numbers of this size are exact as doubles, which multiply faster.
            small = max(np.abs(points).max(), np.abs(centroids).max()) < 2 ** 22
            points, centers = (a.astype(np.float64 if small else np.int64) for a in (points, centroids))
            cluster = np.zeros(len(points), dtype=np.int32)
            distance = np.zeros(len(points), dtype=np.int64)
            bound = np.full(len(points), -np.inf)
            if loosened is not None:
                cluster = batch["cluster"].to_numpy().copy()
                distance = ((points - centers[cluster]) ** 2).sum(1).astype(np.int64)
                bound = batch["bound"].to_numpy() - loosened[cluster]
            unsure = np.flatnonzero(~(np.sqrt(distance) < bound - 1e-6 * (1 + np.abs(bound))))
            if len(unsure):
                some = points[unsure]
                squares = (some ** 2).sum(1)[:, None] - 2 * (some @ centers.T) + (centers ** 2).sum(1)
                nearest = squares.argmin(1)
                rows = np.arange(len(unsure))
                cluster[unsure], distance[unsure] = nearest, squares[rows, nearest]
                others = squares.astype(float)
                others[rows, nearest] = np.inf
                bound[unsure] = np.sqrt(others.min(1))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(cluster, pa.int32()), pa.array(distance), pa.array(bound)],
                ["vec_id", "vector", "cluster", "distance", "bound"])

    return stored(vectors.mapInArrow(assign, STATE), "clusters")


def cluster_vectors(vectors: DataFrame, count: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Cluster integer vectors of equal length around ``count`` centroids.

    The vectors with the smallest SHA-256 of ``<seed>:<vec_id>`` start as centroids, in
    that order. Each round assigns every vector to the nearest centroid and moves each
    centroid that has vectors to the floor of their mean; then vectors are assigned once
    more. Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` (distances summed over the cluster and over all) and ``centroid`` for
    each row. Repeated rows count each time; a missing vec_id counts as an empty one;
    fewer vectors than ``count`` give as many centroids; an empty table an empty result.
    """
    centroids = _first_centroids(vectors, count, seed)
    state, loosened = vectors, None
    for _ in range(rounds if len(centroids) else 0):
        state = _assigned(state, centroids, loosened)
        means = (state.select("cluster", "distance", F.posexplode("vector")).groupBy("cluster", "pos")
                 .agg(F.sum("col").alias("total"), F.count(F.lit(1)).alias("size"), F.max("distance").alias("farthest")))
        moved, radius = centroids.copy(), np.zeros(len(centroids))
        for cluster, component, total, size, farthest in means.collect():
            moved[cluster, component] = total // size
            radius[cluster] = np.sqrt(farthest) + 1e-6
        loosened, centroids = loosening(centroids, moved, radius), moved
    state = _assigned(state, centroids, loosened)
    inertia = {r["cluster"]: r["inertia"] for r in
               state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # One row for each centroid, so this side has a known size.
    about = vectors.sparkSession.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), centroid.tolist()) for c, centroid in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def clustered_embeddings(spark, folder: str) -> DataFrame:
    """Cluster the embeddings of a corpus; centroids as digests of their components."""
    vectors = integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return cluster_vectors(vectors).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))

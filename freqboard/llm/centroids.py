"""Centroid clustering of vectors in exact integer arithmetic.

Every vector keeps its dot products with all centroids in a stored table. After
a round, a centroid has moved in some components only, so its dot products are
corrected by those components' changes instead of being computed anew, and the
nearest centroid follows from ``|x|^2 - 2 x.c + |c|^2``. All numbers are
integers: a run gives the same clusters on any number of machines.

What travels between tasks and driver is one sum per centroid and component,
whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freqboard.llm.tables import stored
from freqboard.sources.tables import read_table

#: Largest whole component. With it, distances of up to 128 components fit 64 bits.
LARGEST_COMPONENT = 1 << 26
#: Whole numbers below this are exact in double precision, whose products are faster.
_EXACT_DOUBLE = 1 << 53


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _times(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The exact product of a matrix and a vector of integers."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * max(len(right), 1)
    if largest < _EXACT_DOUBLE:
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
    return left @ right


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """``id, x``: vectors of the right length without null or non-finite components, as floor(scale * component)."""
    x = F.col(vector_column).cast("array<double>")
    usable = (F.size(x) == dimensions) & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    )
    too_large = F.exists(x, lambda v: F.abs(v * scale) > LARGEST_COMPONENT)
    return vectors.where(usable).select(
        F.col(id_column).alias("id"),
        F.when(too_large, F.raise_error(F.lit(f"a component times {scale} is beyond {LARGEST_COMPONENT}")))
        .otherwise(F.transform(x, lambda v: F.floor(v * scale).cast("bigint"))).alias("x"),
    )


def _first_centroids(whole: DataFrame, k: int, seed: str) -> np.ndarray:
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = whole.select(order.alias("h"), "x").orderBy(F.col("h").asc_nulls_last(), "x").limit(k).collect()
    return np.array([row.x for row in rows], np.int64)


def _assigned(table: DataFrame, before: np.ndarray | None, now: np.ndarray) -> DataFrame:
    """``id, x, dots, cluster, distance`` for the centroids ``now``; ``dots`` of ``table`` belong to ``before``."""
    k, width = now.shape
    change = now if before is None else now - before
    moved = [(j, np.flatnonzero(change[j])) for j in range(k) if change[j].any()]
    lengths = (now * now).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["x"], width)
            dots = np.zeros((len(x), k), np.int64) if before is None else _matrix(batch["dots"], k).copy()
            for j, parts in moved:
                dots[:, j] += _times(x[:, parts], change[j, parts])
            distances = (x * x).sum(axis=1)[:, None] - 2 * dots + lengths
            nearest = distances.argmin(axis=1)  # the first of equals
            yield pa.RecordBatch.from_arrays([
                batch["id"], batch["x"],
                pa.ListArray.from_arrays(np.arange(0, dots.size + 1, k, np.int32), dots.ravel()),
                pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(len(x)), nearest]),
            ], ["id", "x", "dots", "cluster", "distance"])

    id_type = table.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, x array<bigint>, dots array<bigint>, cluster int, distance bigint"
    return table.mapInArrow(assign, schema)


def _moved_centroids(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the floor of its vectors' mean; one without vectors stays."""
    k, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, cluster = _matrix(batch["x"], width), batch["cluster"].to_numpy()
            found = np.unique(cluster)
            sums = [x[cluster == j].sum(axis=0) for j in found]
            yield pa.RecordBatch.from_arrays([
                pa.array(found), pa.array([int((cluster == j).sum()) for j in found], pa.int64()),
                pa.array([s.tolist() for s in sums], pa.list_(pa.int64())),
            ], ["cluster", "size", "sums"])

    partial = assigned.select("x", "cluster").mapInArrow(add_up, "cluster int, size bigint, sums array<bigint>")
    rows = partial.groupBy("cluster").agg(
        F.sum("size").alias("size"),
        F.array(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width)]).alias("sums"),
    ).collect()
    moved = centroids.copy()
    for row in rows:
        moved[row["cluster"]] = [int(s) // int(row["size"]) for s in row["sums"]]
    return moved


def _of_cluster(values: Iterable[int | str]) -> Column:
    """The value of the row's cluster."""
    return F.array(*[F.lit(value) for value in values])[F.col("cluster")]


def centroid_clusters(vectors: DataFrame, k: int, rounds: int, dimensions: int, scale: int = 256, seed: str = "0",
                      id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The cluster of every vector after ``rounds`` rounds of moving ``k`` centroids.

    Components count as ``floor(scale * component)``. The first centroids are the
    ``k`` vectors with the smallest SHA-256 of ``<seed>:<id>``. In each round
    every vector goes to the nearest centroid (the smaller number of equals) and
    every centroid to the floor of its vectors' mean.

    Returns the id, ``cluster``, ``distance`` (squared, to the final centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid_sha256``. Vectors that are null, of another length
    or with null or non-finite components are left out; so are other columns.
    Repeated rows are clustered as often as they stand there. Vectors without an
    id take part, but start a cluster only if others are too few. With fewer than
    ``k`` vectors each starts a cluster; without any the result is empty. A whole
    component beyond :data:`LARGEST_COMPONENT` is an error.
    """
    if dimensions > 128:
        raise ValueError("distances of more than 128 components may not fit 64 bits")
    table = stored(whole_vectors(vectors, id_column, vector_column, dimensions, scale), "whole-vectors")
    centroids = _first_centroids(table, k, seed)
    id_type = table.schema["id"].dataType.simpleString()
    if not len(centroids):
        return vectors.sparkSession.createDataFrame(
            [], f"{id_column} {id_type}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, "
                "centroid_sha256 string")
    table, before = stored(_assigned(table, None, centroids), "centroid-distances"), centroids
    for _ in range(rounds):
        centroids = _moved_centroids(table, before)
        if (centroids == before).all():
            break  # no vector would change its cluster in the rounds left
        table, before = stored(_assigned(table, before, centroids), "centroid-distances"), centroids
    inertia = dict(table.groupBy("cluster").agg(F.sum("distance")).collect())
    return table.select(
        F.col("id").alias(id_column), "cluster", "distance",
        _of_cluster(inertia.get(j, 0) for j in range(len(before))).cast("bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        F.sha2(_of_cluster(",".join(map(str, c)) for c in before.tolist()), 256).alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``embeddings`` of 64 components in 40 clusters after five rounds."""
    return centroid_clusters(read_table(spark, tables_dir, "embeddings"), k=40, rounds=5, dimensions=64, seed="2")

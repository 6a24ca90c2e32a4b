"""Nearest neighbours by cosine, with candidates dropped after a few dimensions.

Vectors are dealt into lists around centroids, and a query looks into the lists
nearest to it. All vectors are turned by one random rotation, so that any few
dimensions are a fair sample of a distance. Within a list they lie in column
blocks: after each block, a candidate is dropped if its partial distance, scaled
to all dimensions, exceeds the current k-th distance by more than chance allows.
The survivors are ranked by their exact cosine on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freqboard.llm.tables import stored
from freqboard.sources.tables import read_table

#: Vectors used for centroids and for choosing how many lists to probe, at most.
SAMPLE_ROWS = 20_000
MOST_LISTS = 1024
#: Share of the sample's true neighbours that the probed lists must hold.
COVERAGE = 0.97
#: Columns scanned between two tests, and the tests' width in standard errors.
BLOCK_COLUMNS, ERRORS = 16, 2.1
#: Vectors, and queries, that one task step holds of a list.
CELL_VECTORS, CELL_QUERIES = 4096, 1024


@dataclass
class Lists:
    """Unit centroids, the number of lists to probe and the rotation."""

    centroids: np.ndarray
    probes: int
    rotation: np.ndarray


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_lists(sample: np.ndarray, k: int, seed: int = 7) -> Lists:
    """Spherical k-means on a sample, and the fewest probes that reach ``COVERAGE`` on it."""
    random = np.random.default_rng(seed)
    points = _unit(sample)
    count = int(np.clip(np.sqrt(len(points)), 1, MOST_LISTS))
    centroids = points[random.choice(len(points), count, replace=False)]
    for _ in range(8):
        nearest = (points @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
    nearest = (points @ centroids.T).argmax(axis=1)
    tried = random.choice(len(points), min(500, len(points)), replace=False)
    close = points[tried] @ points.T
    close[np.arange(len(tried)), tried] = -np.inf
    found = np.argsort(-close, axis=1)[:, : min(k, len(points) - 1)]
    order = np.argsort(np.argsort(-(points[tried] @ centroids.T), axis=1), axis=1)
    needed = np.take_along_axis(order, nearest[found], axis=1).ravel()
    probes = int(np.quantile(needed, COVERAGE)) + 1 if len(needed) else count
    rotation, _ = np.linalg.qr(random.standard_normal((points.shape[1], points.shape[1])))
    return Lists(centroids, probes, rotation)


def scan(query: np.ndarray, blocks: list[np.ndarray], wanted: int) -> np.ndarray:
    """Rows that may be among the ``wanted`` nearest; the others were dropped by a test.

    ``blocks`` hold the rotated unit vectors, ``BLOCK_COLUMNS`` columns each.
    """
    size, parts = len(blocks[0]), np.split(query, np.cumsum([b.shape[1] for b in blocks])[:-1])
    first = np.arange(min(size, 8 * wanted))
    start = sum(((block[first] - part) ** 2).sum(axis=1) for block, part in zip(blocks, parts, strict=True))
    limit = np.partition(start, wanted - 1)[wanted - 1] if len(first) > wanted else np.inf
    alive, partial, seen = np.arange(size), np.zeros(size), 0
    for block, part in zip(blocks, parts, strict=True):
        partial = partial + ((block[alive] - part) ** 2).sum(axis=1)
        seen += block.shape[1]
        slack = 1 + ERRORS / np.sqrt(seen) if seen < len(query) else 1.0
        near = partial * (len(query) / seen) <= limit * slack**2 + 1e-9
        alive, partial = alive[near], partial[near]
    if len(alive) > wanted:
        alive = alive[partial <= np.partition(partial, wanted - 1)[wanted - 1] + 1e-9]
    return alive


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of each row with the query, in double precision."""
    return (vectors * query).sum(axis=1) / np.sqrt((query * query).sum() * (vectors * vectors).sum(axis=1))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query.

    Both inputs have ``vec_id`` and ``embedding``; a query's own id is no
    candidate, and ties go to the smaller id. Vectors that are null, zero, of
    another length than most, or hold a null or non-finite component take no
    part. Without usable vectors the result is empty. Other columns are ignored.
    """
    def usable(df: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return df.select(F.col("vec_id").cast("bigint").alias("vec_id"), values.alias("embedding")).where(
            F.col("vec_id").isNotNull() & finite & F.exists(values, lambda x: x != 0)
        )

    empty = "query_id bigint, rank int, vec_id bigint, score double"
    vectors, queries = usable(vectors), usable(queries)
    width = vectors.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], empty)
    vectors, queries = (df.where(F.size("embedding") == width.width) for df in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    lists = fit_lists(_matrix(sample.column("embedding")), k)
    shared = vectors.sparkSession.sparkContext.broadcast(lists)

    def deal(probes: int):
        def assign(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                if batch.num_rows:
                    close = _unit(_matrix(pa.chunked_array([batch.column("embedding")]))) @ shared.value.centroids.T
                    nearest = np.argsort(-close, axis=1, kind="stable")[:, :probes].astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(nearest.tolist(), pa.list_(pa.int32()))], [*batch.schema.names, "lists"]
                    )
        return assign

    schema = "vec_id bigint, embedding array<double>, lists array<int>"
    dealt = stored(vectors.mapInArrow(deal(1), schema).select("vec_id", "embedding", F.col("lists")[0].alias("list")), "lists")
    asked = stored(queries.mapInArrow(deal(lists.probes), schema).select("vec_id", "embedding", F.explode("lists").alias("list")), "probes")
    # A list with many vectors or queries is split; every part of one meets every part of the other.
    parts = dealt.groupBy("list").agg(F.ceil(F.count("*") / CELL_VECTORS).alias("v_parts")).join(
        asked.groupBy("list").agg(F.ceil(F.count("*") / CELL_QUERIES).alias("q_parts")), "list"
    )

    def cells(rows: DataFrame, own: str, other: str, is_query: bool) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.col(own))
        facing = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1))
        pair = ("facing", "part") if is_query else ("part", "facing")
        return rows.join(F.broadcast(parts), "list").withColumn("part", part).withColumn("facing", facing).select(
            "list", F.col(pair[0]).alias("v_part"), F.col(pair[1]).alias("q_part"), F.lit(is_query).alias("is_query"),
            "vec_id", "embedding",
        )

    def search(table: pa.Table) -> pa.Table:
        is_query = table.column("is_query").to_numpy()
        ids, values = table.column("vec_id").to_numpy(), _matrix(table.column("embedding"))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        own, candidates = ids[~is_query], values[~is_query]
        if len(own) and is_query.any():
            turned = _unit(candidates) @ shared.value.rotation
            blocks = [np.ascontiguousarray(turned[:, i : i + BLOCK_COLUMNS]) for i in range(0, turned.shape[1], BLOCK_COLUMNS)]
            turned_queries = _unit(values[is_query]) @ shared.value.rotation
            for query, original, turned_query in zip(ids[is_query], values[is_query], turned_queries, strict=True):
                alive = scan(turned_query, blocks, k + 1)
                alive = alive[own[alive] != query]
                score = cosines(original, candidates[alive])
                best = np.lexsort((own[alive], -score))[:k]
                found.append((np.full(len(best), query), own[alive[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0)] * 3
        return pa.table({
            "query_id": pa.array(columns[0].astype(np.int64)), "vec_id": pa.array(columns[1].astype(np.int64)),
            "score": pa.array(columns[2].astype(np.float64)),
        })

    both = cells(dealt, "v_parts", "q_parts", False).unionByName(cells(asked, "q_parts", "v_parts", True))
    found = both.groupBy("list", "v_part", "q_part").applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """The 5 nearest rows of ``embeddings`` for each row whose id is divisible by ``every``."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0))

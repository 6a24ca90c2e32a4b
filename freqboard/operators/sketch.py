"""Count-Min sketch as DataFrame operations.

A sketch of width ``w`` and depth ``d`` is a table of non-zero cells
``row_idx int, bucket int, cnt bigint``; a missing cell is 0. An event of
weight ``n`` adds ``n`` to cell ``(r, bucket(item, r, w))`` in every row ``r``
(plain update, not conservative update). The estimate of an item is the
smallest of its ``d`` cells.

Scale notes:

* Building counts per item first, so the digests are computed once per
  distinct item rather than once per event, and a hot item is folded by the
  map-side partial aggregate before anything is shuffled.
* The cell table has at most ``w * d`` rows whatever the input size, so the
  second aggregate shuffles at most ``w * d`` rows per partition.
* Estimating joins item buckets to cells. The cell side is broadcast when
  ``w * d`` is below :data:`BROADCAST_CELL_LIMIT`, a bound known before the
  job runs; above it the planner's shuffle join is used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqboard.functions.buckets import (
    bucket_by_columns,
    bucket_from_hex,
    check_dimensions,
    digest_hex,
    digest_slices,
    width_spec,
)
from freqboard.functions.ranking import DEFAULT_K, frequency_board
from freqboard.session import materialize
from freqboard.sources.tables import spread

DEFAULT_WIDTH = 1000
DEFAULT_DEPTH = 5

# Largest sketch (width * depth cells) whose cell table is broadcast for lookups.
# A cell row is about 16 bytes, so this bounds the broadcast near 64 MB.
BROADCAST_CELL_LIMIT = 4_000_000

CELL_COLUMNS = ("row_idx", "bucket", "cnt")


def with_bucket_array(df: DataFrame, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH,
                      item_col: str = "item", out: str = "__b") -> DataFrame:
    """Add ``out``: ``array<int>`` of the item's bucket in sketch rows 0..depth-1.

    The ``depth`` digests are produced by a one-row generator, so each is
    computed once and then cut into slices; the optimizer cannot fold the
    digest back into every slice expression.
    """
    check_dimensions(width, depth)
    cols = df.columns
    digests = F.array(*[digest_hex(F.col(item_col), F.lit(r)) for r in range(depth)])
    pinned = df.select(*cols, F.inline(F.array(F.struct(digests.alias("__h")))))
    buckets = F.array(*[bucket_from_hex(F.col("__h").getItem(r), width) for r in range(depth)])
    return pinned.select(*cols, buckets.alias(out))


def item_buckets(items: DataFrame, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH,
                 item_col: str = "item") -> DataFrame:
    """One row per input row and sketch row: the input columns plus ``row_idx`` and ``bucket``."""
    cols = items.columns
    with_b = with_bucket_array(items, width, depth, item_col)
    return with_b.select(*cols, F.posexplode_outer("__b").alias("row_idx", "bucket")).withColumn(
        "row_idx", F.col("row_idx").cast("int")
    )


def sketch_buckets(items: DataFrame, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH,
                   item_col: str = "item") -> DataFrame:
    """``item, row_idx, bucket`` for every distinct item and row."""
    distinct = items.select(F.col(item_col).alias("item")).where(F.col("item").isNotNull()).distinct()
    return item_buckets(distinct, width, depth).select("item", "row_idx", "bucket")


def cells_from_item_totals(totals: DataFrame, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH,
                           weight_col: str = "cnt", keep_zero: bool = False) -> DataFrame:
    """Sketch cells from per-item totals ``item, <weight_col>``."""
    cells = (
        item_buckets(totals, width, depth)
        .groupBy("row_idx", "bucket")
        .agg(F.sum(weight_col).cast("bigint").alias("cnt"))
    )
    return cells if keep_zero else cells.where(F.col("cnt") != 0)


def build_sketch(events: DataFrame, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH,
                 item_col: str = "item", weight_col: str | None = None) -> DataFrame:
    """``row_idx, bucket, cnt``: the non-zero cells of the sketch of ``events``.

    Each row adds 1, or its ``weight_col`` value, to one cell per sketch row.
    Rows with a null item are ignored.
    """
    check_dimensions(width, depth)
    ev = events.where(F.col(item_col).isNotNull())
    w = F.lit(1) if weight_col is None else F.col(weight_col)
    totals = ev.groupBy(F.col(item_col).alias("item")).agg(F.sum(w).cast("bigint").alias("cnt"))
    return cells_from_item_totals(totals, width, depth)


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Cell-wise sum of sketches of the same dimensions (checked by the caller)."""
    if not sketches:
        raise ValueError("merge needs at least one sketch")
    allcells = sketches[0].select(*CELL_COLUMNS)
    for s in sketches[1:]:
        allcells = allcells.unionByName(s.select(*CELL_COLUMNS))
    return (
        allcells.groupBy("row_idx", "bucket")
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
        .where(F.col("cnt") != 0)
    )


class DimensionMismatch(ValueError):
    """Sketches of different width or depth cannot be merged."""


def merge_dimensioned(sketches: DataFrame) -> DataFrame:
    """Merge stored sketch cells carrying ``width`` and ``depth`` columns, checking dimensions first.

    Raises :class:`DimensionMismatch` when the rows hold more than one
    ``(width, depth)``. The check is one aggregate over the distinct
    dimensions, so it costs a single small job. Returns ``width, depth,
    row_idx, bucket, cnt``.
    """
    dims = sketches.select("width", "depth").distinct().limit(2).collect()
    if len(dims) > 1:
        raise DimensionMismatch(f"cannot merge sketches of dimensions {[tuple(d) for d in dims]}")
    merged = merge_sketches(sketches)
    if not dims:
        return merged.select(F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("depth"), "*")
    w, d = dims[0]
    return merged.select(F.lit(w).cast("int").alias("width"), F.lit(d).cast("int").alias("depth"), "*")


def estimate(items: DataFrame, cells: DataFrame, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH,
             item_col: str = "item", out: str = "estimate") -> DataFrame:
    """``item, <out>``: each distinct item's smallest cell, a missing cell counting as 0."""
    distinct = items.select(F.col(item_col).alias("item")).where(F.col("item").isNotNull()).distinct()
    with_b = with_bucket_array(distinct, width, depth)
    return lookup_cells(with_b, cells, width, depth, out).select("item", out)


def sketch_top_k(candidates: DataFrame, cells: DataFrame, k: int = DEFAULT_K, width: int = DEFAULT_WIDTH,
                 depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``rank, item, cnt``: the K candidates with the largest estimates, zeros included."""
    est = estimate(candidates, cells, width, depth, out="cnt")
    return frequency_board(est, k)


def estimates_at_widths(items: DataFrame, widths: list[int], depth: int = DEFAULT_DEPTH,
                        item_col: str = "item", weight_col: str = "cnt") -> DataFrame:
    """Per-item estimates at several widths from one pass over the digests.

    ``items`` holds per-item totals. The digests do not depend on the width,
    so each item is hashed ``depth`` times, once, and checkpointed; every
    width's buckets then follow by integer arithmetic. Returns
    ``width, item, <weight_col>, estimate``.
    """
    for w in widths:
        check_dimensions(w, depth)
    base = items.select(F.col(item_col).alias("item"), F.col(weight_col).alias("weight"))
    digests = F.array(*[digest_hex(F.col("item"), F.lit(r)) for r in range(depth)])
    pinned = base.select("item", "weight", F.inline(F.array(F.struct(digests.alias("__h")))))
    sliced = spread(materialize(pinned.select(
        "item", "weight", F.array(*[digest_slices(F.col("__h").getItem(r)) for r in range(depth)]).alias("__s")
    )))
    rows = sliced.select("item", "weight", "__s", F.inline_outer(width_spec(widths)))
    rows = rows.select("item", "weight", "width", F.array(*[
        bucket_by_columns(F.col("__s").getItem(r), F.col("width"), F.col("coefs")) for r in range(depth)
    ]).alias("__b"))
    cells = (
        rows.select("width", "weight", F.posexplode_outer("__b").alias("row_idx", "bucket"))
        .groupBy("width", "row_idx", "bucket")
        .agg(F.sum("weight").cast("bigint").alias("cnt"))
    )
    est = lookup_cells(rows, cells, sum(widths), depth, keys=("width",))
    return est.select("width", "item", F.col("weight").alias(weight_col), "estimate")


def smallest(cells: list[Column]) -> Column:
    return cells[0] if len(cells) == 1 else F.least(*cells)


def lookup_cells(with_buckets: DataFrame, cells: DataFrame, width: int, depth: int,
                 out: str = "estimate", keys: tuple[str, ...] = (),
                 combine: Callable[[list[Column]], Column] = smallest) -> DataFrame:
    """Add ``out``, the smallest of each row's cells; ``__b`` holds its bucket per sketch row.

    ``combine`` makes another value of the cells, given in the order of the sketch rows.

    One broadcast hash join per sketch row looks the cell up where the row
    already is, so the input is neither exploded nor shuffled again; a cell
    missing from the sketch reads as 0. ``keys`` name extra columns that
    select one sketch out of several (for example a width). Above
    :data:`BROADCAST_CELL_LIMIT` cells the planner chooses the join strategy.
    """
    # The cells feed one join per sketch row; they are at most width * depth
    # rows, so they are written once rather than aggregated once per join.
    c = materialize(cells.select(*keys, "row_idx", "bucket", F.col("cnt").alias("__cell")))
    small = width * depth <= BROADCAST_CELL_LIMIT
    df = with_buckets
    for r in range(depth):
        side = c.where(F.col("row_idx") == F.lit(r)).select(
            *[F.col(k).alias(f"__{k}{r}") for k in keys],
            F.col("bucket").alias(f"__k{r}"), F.col("__cell").alias(f"__c{r}"),
        )
        side = F.broadcast(side) if small else side
        cond = F.col("__b").getItem(r) == F.col(f"__k{r}")
        for k in keys:
            cond = cond & (F.col(k) == F.col(f"__{k}{r}"))
        df = df.join(side, cond, "left").drop(f"__k{r}", *[f"__{k}{r}" for k in keys])
    found = [F.coalesce(F.col(f"__c{r}"), F.lit(0)) for r in range(depth)]
    return df.withColumn(out, combine(found).cast("bigint")).drop(*[f"__c{r}" for r in range(depth)])


def self_estimates(totals: DataFrame, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH,
                   weight_col: str = "cnt", out: str = "estimate") -> DataFrame:
    """``item, <weight_col>, <out>``: each item's estimate in the sketch of the same per-item totals.

    ``totals`` holds one row per item. Each item is hashed once into its
    ``depth`` buckets and that table is checkpointed, because it feeds both
    the cell aggregate and the lookups: the input is read and aggregated once,
    and every estimate comes from the sketch of exactly these items.
    """
    hashed = spread(materialize(
        with_bucket_array(totals.where(F.col("item").isNotNull()).select("item", weight_col), width, depth)
    ))
    cells = (
        hashed.select(weight_col, F.posexplode_outer("__b").alias("row_idx", "bucket"))
        .groupBy("row_idx", "bucket")
        .agg(F.sum(weight_col).cast("bigint").alias("cnt"))
    )
    return lookup_cells(hashed, cells, width, depth, out).select("item", weight_col, out)


def self_sketch_top_k(events: DataFrame, k: int = DEFAULT_K, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH,
                      weight_col: str | None = None) -> DataFrame:
    """``rank, item, cnt``: the sketch board of ``events``, its own distinct items as candidates."""
    w = F.lit(1) if weight_col is None else F.col(weight_col)
    totals = events.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum(w).cast("bigint").alias("weight"))
    est = self_estimates(totals, width, depth, weight_col="weight", out="cnt")
    return frequency_board(est.select("item", "cnt"), k)

"""Estimates where corrections take counts back.

The smallest cell is only a bound while no weight is negative. Here every item
adds its weight to one cell of each row with a sign of its own, and the median of
its signed cells is the estimate. Other items in a cell cancel out on average, so
the estimate errs to both sides: in each row by at most ``3 * norm / sqrt(width)``
in 8 of 9 cases, where ``norm`` is the square root of the summed squares of all
totals, and with the median of five rows in more than 98 of 100.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqboard.functions.buckets import digest_hex
from freqboard.functions.ranking import DEFAULT_K, frequency_board
from freqboard.operators.sketch import DEFAULT_DEPTH, DEFAULT_WIDTH, item_buckets, lookup_cells, with_bucket_array


def item_sign(item: Column, row_idx: Column, depth: int = DEFAULT_DEPTH) -> Column:
    """1 or -1, independent of the item's bucket in that row.

    It is 1 where the item's bucket of two is 0 in sketch row ``row_idx + depth``, a
    row that holds no cells; of two buckets, the digest's last digit decides.
    """
    last_digit = F.substring(digest_hex(item, row_idx + F.lit(depth)), 64, 1)
    return F.when(last_digit.isin(*"02468ace"), 1).otherwise(-1)


def signed_cells(weights: DataFrame, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH,
                 weight_col: str = "plays") -> DataFrame:
    """``row_idx, bucket, cnt``: the signed sketch of ``item`` and its weights; null items and weights are ignored.

    Sketches of the same dimensions are merged by summing cells.
    """
    totals = weights.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum(weight_col).alias("weight"))
    signed = F.sum(F.col("weight") * item_sign(F.col("item"), F.col("row_idx"), depth)).cast("bigint")
    return item_buckets(totals, width, depth).groupBy("row_idx", "bucket").agg(signed.alias("cnt")).where("cnt <> 0")


def signed_estimates(items: DataFrame, cells: DataFrame, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``item, estimate`` for each distinct item; of an even number of rows, the lower middle one counts."""
    def middle(found: list[Column]) -> Column:
        signed = [cell * item_sign(F.col("item"), F.lit(row), depth) for row, cell in enumerate(found)]
        return F.sort_array(F.array(*signed))[(depth - 1) // 2]

    distinct = items.select("item").where(F.col("item").isNotNull()).distinct()
    return lookup_cells(with_bucket_array(distinct, width, depth), cells, width, depth, combine=middle).select("item", "estimate")


def error_bound(weights: DataFrame, width: int = DEFAULT_WIDTH, weight_col: str = "plays") -> float:
    """What an estimate is off by at most, but for 2 of 100 items; one aggregate over the totals."""
    totals = weights.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum(weight_col).cast("double").alias("weight"))
    squares = totals.agg(F.sum(F.col("weight") * F.col("weight"))).first()[0] or 0.0
    return 3 * math.sqrt(squares / width)


def signed_top_k(items: DataFrame, cells: DataFrame, k: int = DEFAULT_K, width: int = DEFAULT_WIDTH,
                 depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``rank, item, cnt``: the items with the largest signed estimates."""
    return frequency_board(signed_estimates(items, cells, width, depth).withColumnRenamed("estimate", "cnt"), k)

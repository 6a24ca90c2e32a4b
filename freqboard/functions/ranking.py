"""Frequency board ordering: count descending, then item ascending by code point.

Spark compares strings by their UTF-8 bytes, which orders them by Unicode
code point. ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each
partition keeps its own K best rows and only those reach the final merge, so
the full input is never sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_K = 5


def clamp_k(k: int) -> int:
    """K of 0 or less means an empty board; Spark rejects a negative limit."""
    return max(int(k), 0)


def top_k(df: DataFrame, k: int = DEFAULT_K, count_col: str = "cnt", item_col: str = "item") -> DataFrame:
    """The first K rows by count descending, then item ascending; cuts inside a tie."""
    return df.orderBy(F.col(count_col).desc(), F.col(item_col).asc()).limit(clamp_k(k))


def ranked(df: DataFrame, count_col: str = "cnt", item_col: str = "item") -> DataFrame:
    """Number the rows 1, 2, ... in board order; ties get different numbers.

    Meant for an already-cut board of K rows, so the single-partition window
    only ever sees K rows.
    """
    w = Window.orderBy(F.col(count_col).desc(), F.col(item_col).asc())
    return df.select(F.row_number().over(w).cast("int").alias("rank"), F.col(item_col).alias("item"),
                     F.col(count_col).cast("bigint").alias("cnt"))


def frequency_board(df: DataFrame, k: int = DEFAULT_K, count_col: str = "cnt", item_col: str = "item") -> DataFrame:
    """``rank, item, cnt`` for the K best rows."""
    return ranked(top_k(df, k, count_col, item_col), count_col, item_col)


def ranked_per_group(df: DataFrame, group_col: str, k: int = DEFAULT_K, count_col: str = "cnt",
                     item_col: str = "item") -> DataFrame:
    """``group, rank, item, cnt``: the K best rows within each group.

    The window is partitioned by the group, so groups rank in parallel.
    """
    k = clamp_k(k)
    w = Window.partitionBy(group_col).orderBy(F.col(count_col).desc(), F.col(item_col).asc())
    return (
        df.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= F.lit(k))
        .select(group_col, "rank", item_col, F.col(count_col).cast("bigint").alias("cnt"))
    )

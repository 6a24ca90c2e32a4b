"""Exact per-item counts.

Counting is a hash aggregate on the item. Spark aggregates each partition
before the shuffle, so a hot item that holds a third of all rows reaches the
shuffle as one partial count per partition, not as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_counts(events: DataFrame, item_col: str = "item") -> DataFrame:
    """``item, cnt``: the number of rows per item, each row weighing one."""
    return events.groupBy(F.col(item_col).alias("item")).agg(F.count(F.lit(1)).alias("cnt"))


def weighted_counts(events: DataFrame, weight_col: str, item_col: str = "item", out: str = "cnt") -> DataFrame:
    """``item, <out>``: the sum of a weight column per item; any integer weight is allowed."""
    return events.groupBy(F.col(item_col).alias("item")).agg(F.sum(F.col(weight_col)).cast("bigint").alias(out))


def merge_counts(partial_counts: DataFrame) -> DataFrame:
    """``item, cnt``: stored partial counts summed per item over every batch.

    Rows with a null item are left out. Rows are summed as stored, so a row or
    batch stored twice counts twice; use :func:`batch_replays` to find those.
    """
    return (
        partial_counts.where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
    )


def dedupe_uploads(bulk_plays: DataFrame) -> DataFrame:
    """Bulk uploads with a resent upload counted once and null plays skipped.

    Rows that share an ``upload_id`` are copies of one upload, so keeping any
    one of them is exact. ``dropDuplicates`` on the id is a partial aggregate,
    so resent rows collapse before the shuffle.
    """
    return bulk_plays.where(F.col("plays").isNotNull()).dropDuplicates(["upload_id"])

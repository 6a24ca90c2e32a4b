"""Ranks over whole boards, however long.

A window over a whole board would sort it in one task. Here the rows are dealt out
by range in board order, so each partition ranks its own stretch, and one number
per partition says how many rows stand before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freqboard.functions.ranking import DEFAULT_K, clamp_k
from freqboard.session import materialize


def full_board(counts: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """Every row of ``item, cnt`` (and ``groups``) with its ``rank`` and ``above``, the count one place higher.

    Ranks run 1, 2, ... by count descending, then item ascending, within each
    group; ``above`` is null at rank 1. Items must be distinct within a group.
    """
    order = [F.col("cnt").desc(), F.col("item").asc()]
    columns = [*groups, "item", "cnt"]
    # Ranges come from a sample of the rows, so counts are written before they are read twice.
    dealt = materialize(materialize(counts.select(*columns)).repartitionByRange(*groups, *order)
                        .withColumn("__stretch", F.spark_partition_id()))
    before = Window.partitionBy(*groups).orderBy("__stretch")
    stretches = dealt.groupBy("__stretch", *groups).agg(F.count("*").alias("n"), F.min("cnt").alias("last")).select(
        "__stretch", *groups,
        F.coalesce(F.sum("n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
        F.lag("last").over(before).alias("__last"),
    )
    within = Window.partitionBy("__stretch", *groups).orderBy(*order)
    placed = dealt.select("*", F.row_number().over(within).alias("__place"), F.lag("cnt").over(within).alias("__above"))
    return placed.join(stretches, ["__stretch", *groups]).select(
        *columns, (F.col("__before") + F.col("__place")).cast("bigint").alias("rank"),
        F.when(F.col("__place") == 1, F.col("__last")).otherwise(F.col("__above")).alias("above"),
    )


def standings(counts: DataFrame, watched: DataFrame) -> DataFrame:
    """``list_name, item, rank, cnt, gap`` of each watched item on the board of ``counts``.

    ``gap`` is what the item lacks to the count one place higher: 0 in a tie, null
    at rank 1. An item without events has count 0 and neither rank nor gap.
    """
    board = full_board(counts)
    return watched.select("list_name", "item").distinct().join(board, "item", "left").select(
        "list_name", "item", "rank", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"),
        (F.col("above") - F.col("cnt")).alias("gap"),
    )


def with_event_week(valid: DataFrame) -> DataFrame:
    """Events with a time, and ``week_start``, the Monday on or before their UTC date."""
    day = F.floor(F.col("event_ts_seconds") / 86400).cast("int")
    # Day 0 was a Thursday.
    return valid.where(F.col("event_ts_seconds").isNotNull()).withColumn(
        "week_start", F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7))))


def rank_changes(valid: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Each week's K most frequent items with their rank among all items and count of the week before.

    ``week_start, rank, item, cnt, previous_rank, previous_cnt``; an item without
    events in the week before has a null rank and count 0 there.
    """
    counts = with_event_week(valid).groupBy("week_start", "item").agg(F.count(F.lit(1)).alias("cnt"))
    board = materialize(full_board(counts, ("week_start",)).drop("above"))
    before = board.select(
        F.date_add("week_start", 7).alias("week_start"), "item",
        F.col("rank").alias("previous_rank"), F.col("cnt").alias("previous_cnt"),
    )
    return board.where(F.col("rank") <= clamp_k(k)).join(before, ["week_start", "item"], "left").select(
        "week_start", F.col("rank").cast("int").alias("rank"), "item", "cnt", "previous_rank",
        F.coalesce("previous_cnt", F.lit(0)).cast("bigint").alias("previous_cnt"),
    )

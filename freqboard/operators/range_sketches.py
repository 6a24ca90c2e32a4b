"""Boards of any range of hours from stored sketches.

Hours are joined into blocks of 1, 2, 4, ... hours. Each block has its sketch and
a bounded summary of its frequent items. Any range is covered by a few blocks,
about two of each size, so its board reads those and no events. The tables grow
with the hours covered, not with the number of events.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freqboard.functions.ranking import DEFAULT_K, top_k
from freqboard.operators.heavy_items import DEFAULT_COUNTERS, heavy_items
from freqboard.operators.sketch import (
    DEFAULT_DEPTH,
    DEFAULT_WIDTH,
    item_buckets,
    lookup_cells,
    merge_sketches,
    sketch_top_k,
    with_bucket_array,
)
from freqboard.operators.timeseries import parse_instant
from freqboard.session import materialize

#: Block sizes are 2 ** 0 to 2 ** TOP_LEVEL hours; the largest are about 85 days.
TOP_LEVEL = 11


def covering_blocks(first_hour: int, end_hour: int) -> list[tuple[int, int]]:
    """``(level, block)`` of the fewest blocks that make up the hours from ``first_hour`` up to ``end_hour``."""
    blocks = []
    while first_hour < end_hour:
        level = TOP_LEVEL
        while first_hour % (1 << level) or first_hour + (1 << level) > end_hour:
            level -= 1
        blocks.append((level, first_hour >> level))
        first_hour += 1 << level
    return blocks


def _at_all_levels(by_hour: DataFrame) -> DataFrame:
    """Each row of an ``hour`` once for every block that holds the hour, with ``level`` and ``block``."""
    levels = by_hour.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL))))
    return levels.withColumn("block", F.call_function("shiftright", F.col("hour"), F.col("level"))).drop("hour")


def hourly_counts(valid: DataFrame) -> DataFrame:
    """``hour, item, cnt`` with hours since 1970; events without a time are left out."""
    timed = valid.where(F.col("event_ts_seconds").isNotNull() & F.col("item").isNotNull())
    hour = F.floor(F.col("event_ts_seconds") / 3600).cast("bigint").alias("hour")
    return timed.groupBy(hour, "item").agg(F.count(F.lit(1)).alias("cnt"))


def block_cells(counts: DataFrame, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``level, block, row_idx, bucket, cnt``: the sketch of every block, from hourly counts.

    Cells are summed by hour first, so that only they are copied to the levels.
    """
    hours = item_buckets(counts, width, depth).groupBy("hour", "row_idx", "bucket").agg(F.sum("cnt").alias("cnt"))
    return _at_all_levels(hours).groupBy("level", "block", "row_idx", "bucket").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def block_items(counts: DataFrame, counters: int | None = DEFAULT_COUNTERS) -> DataFrame:
    """``level, block, item, cnt``: the frequent items of every block, merged from those of its hours.

    Without ``counters``, every item of a block is kept.
    """
    if counters is None:
        return _at_all_levels(counts).groupBy("level", "block", "item").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    return heavy_items(_at_all_levels(heavy_items(counts, counters, ("hour",))), counters, ("level", "block"))


def _within(blocks: list[tuple[int, int]]) -> Column:
    chosen = [(F.col("level") == level) & (F.col("block") == block) for level, block in blocks]
    return reduce(lambda a, b: a | b, chosen, F.lit(False))


def _blocks_of(start: str | datetime, end: str | datetime) -> Column:
    """Whether a row's block is one of those that make up the whole hours from ``start`` up to ``end``."""
    first, last = parse_instant(start), parse_instant(end)
    if first % 3600 or last % 3600:
        raise ValueError("a range of stored sketches begins and ends at full hours")
    return _within(covering_blocks(first // 3600, last // 3600))


def range_board(cells: DataFrame, items: DataFrame, start: str | datetime, end: str | datetime, k: int = DEFAULT_K,
                width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``rank, item, cnt``: the sketch board of the whole hours from ``start`` up to ``end``.

    ``cells`` and ``items`` may hold several batches of the same block. An item
    with more than ``1 / (counters + 1)`` of the range's events has that share in
    at least one of its blocks too, so it is among the candidates. Bounds within an
    hour are an error; an empty range has an empty board.
    """
    inside = _blocks_of(start, end)
    return sketch_top_k(items.where(inside).select("item"), merge_sketches(cells.where(inside)), k, width, depth)


def range_movers(cells: DataFrame, items: DataFrame, before: tuple[str | datetime, str | datetime],
                 after: tuple[str | datetime, str | datetime], k: int = DEFAULT_K, width: int = DEFAULT_WIDTH,
                 depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``rank, item, before_cnt, after_cnt, change``: the items whose estimates rose most between two ranges.

    Both ranges are whole hours and may overlap. Every stored item of either range is
    a candidate: all of them where blocks keep every item, else the frequent ones.
    """
    earlier, later = _blocks_of(*before), _blocks_of(*after)
    found = materialize(with_bucket_array(items.where(earlier | later).select("item").distinct(), width, depth))
    for inside, name in ((earlier, "before_cnt"), (later, "after_cnt")):
        found = lookup_cells(found, merge_sketches(cells.where(inside)), width, depth, name)
    first = top_k(found.withColumn("change", F.col("after_cnt") - F.col("before_cnt")), k, "change")
    # The window sees the K rows of the board only.
    place = F.row_number().over(Window.orderBy(F.col("change").desc(), "item")).cast("int")
    return first.select(place.alias("rank"), "item", "before_cnt", "after_cnt", "change")

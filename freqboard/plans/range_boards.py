"""Boards of time ranges that go on without the raw log, and play totals with corrections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqboard.functions.ranking import DEFAULT_K
from freqboard.operators.counts import dedupe_uploads
from freqboard.operators.heavy_items import DEFAULT_COUNTERS
from freqboard.operators import range_sketches
from freqboard.operators.range_sketches import block_cells, block_items, hourly_counts, range_board
from freqboard.operators.signed_sketch import error_bound, signed_cells, signed_estimates
from freqboard.operators.sketch import DEFAULT_DEPTH, DEFAULT_WIDTH, merge_sketches
from freqboard.plans.log_queries import DEFAULT_RANGE_END, DEFAULT_RANGE_START
from freqboard.plans.runs import next_batch_id
from freqboard.plans.sql_fragments import DECODED_LOG_CTE, bucket_sql, item_buckets_cte
from freqboard.session import materialize, new_work_dir
from freqboard.sources.event_log import valid_events
from freqboard.sources.store import LEDGER, RANGE_CELLS, RANGE_ITEMS, SIGNED_SKETCH, StateStore
from freqboard.sources.tables import read_table, spread

#: The consumer name of the hourly sketches.
RANGES = "ranges"
#: The consumer name of the signed sketch; its ledger names uploads.
SIGNED = "signed"
WEEK_BEFORE = ("2026-03-16T00:00:00Z", DEFAULT_RANGE_START)


def run_range_refresh(event_files: DataFrame, store: StateStore, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH,
                      counters: int | None = DEFAULT_COUNTERS) -> int:
    """Add the live valid events of new files to the stored blocks of hours; returns how many there were.

    Each block keeps its frequent items as candidates, or all items if ``counters`` is None.
    Events that land late are added to the blocks of their own hour. A run that
    dies before its commit is redone; one without new events writes nothing.
    """
    consumed = store.ledger(RANGES).select("file_name")
    fresh = materialize(
        valid_events(event_files).select("file_name", "item", "event_ts_seconds").join(consumed, "file_name", "left_anti")
    )
    found = fresh.count()
    if found:
        n, attempt = next_batch_id(store, RANGES), store.new_attempt()
        counts = materialize(hourly_counts(fresh))
        cells = block_cells(counts, width, depth).withColumns({"width": F.lit(width), "depth": F.lit(depth)})
        store.write(cells.repartition("level"), RANGE_CELLS, RANGES, n, attempt, ("level",))
        store.write(block_items(counts, counters).repartition("level"), RANGE_ITEMS, RANGES, n, attempt, ("level",))
        store.write(fresh.select("file_name"), LEDGER, RANGES, n, attempt)
        store.commit(RANGES, n, attempt)
    return found


def _stored_cells(store: StateStore, width: int, depth: int) -> DataFrame:
    cells = store.committed(RANGE_CELLS, RANGES)
    if not cells.where((F.col("width") != width) | (F.col("depth") != depth)).isEmpty():
        raise ValueError(f"the store holds hourly sketches of other dimensions than {width} x {depth}")
    return cells


def stored_range_board(store: StateStore, start: str | datetime, end: str | datetime, k: int = DEFAULT_K,
                       width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``rank, item, cnt``: the board of the full hours from ``start`` up to ``end``, from stored blocks alone.

    Blocks of other dimensions can't be added and are an error.
    """
    return range_board(_stored_cells(store, width, depth), store.committed(RANGE_ITEMS, RANGES), start, end, k, width, depth)


def range_board_from_blocks(spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE_START,
                            end: str = DEFAULT_RANGE_END, k: int = DEFAULT_K) -> DataFrame:
    """``rank, item, cnt``: the live log brought into blocks of hours, then a range read from the blocks."""
    store = StateStore(spark, new_work_dir(spark, "range-blocks"))
    run_range_refresh(spread(read_table(spark, tables_dir, "event_files")), store)
    return stored_range_board(store, start, end, k)


def stored_range_movers(store: StateStore, before: tuple[str, str], after: tuple[str, str], k: int = DEFAULT_K,
                        width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``rank, item, before_cnt, after_cnt, change``: what rose most between two ranges of hours, from stored blocks alone."""
    items = store.committed(RANGE_ITEMS, RANGES)
    return range_sketches.range_movers(_stored_cells(store, width, depth), items, before, after, k, width, depth)


def range_movers(spark: SparkSession, tables_dir: str, before: tuple[str, str] = WEEK_BEFORE,
                 after: tuple[str, str] = (DEFAULT_RANGE_START, DEFAULT_RANGE_END), k: int = DEFAULT_K) -> DataFrame:
    """``rank, item, before_cnt, after_cnt, change``: the live log brought into blocks, then two ranges compared."""
    store = StateStore(spark, new_work_dir(spark, "movers"))
    run_range_refresh(spread(read_table(spark, tables_dir, "event_files")), store, counters=None)
    return stored_range_movers(store, before, after, k)


def add_signed_uploads(uploads: DataFrame, store: StateStore, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH) -> None:
    """Add uploads that the store does not have yet to its signed sketch, which is kept apart from unsigned ones.

    ``uploads`` has ``upload_id, item, plays``, each upload once.
    """
    known = store.ledger(SIGNED).select(F.col("file_name").alias("name"))
    fresh = materialize(uploads.select(F.col("upload_id").cast("string").alias("name"), "item", "plays").join(known, "name", "left_anti"))
    if fresh.isEmpty():
        return
    n, attempt = next_batch_id(store, SIGNED), store.new_attempt()
    cells = signed_cells(fresh, width, depth).withColumns({"width": F.lit(width), "depth": F.lit(depth)})
    store.write(cells, SIGNED_SKETCH, SIGNED, n, attempt)
    store.write(fresh.select(F.col("name").alias("file_name")), LEDGER, SIGNED, n, attempt)
    store.commit(SIGNED, n, attempt)


def stored_signed_cells(store: StateStore, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``row_idx, bucket, cnt`` of the signed sketch; cells of other dimensions are an error."""
    cells = store.committed(SIGNED_SKETCH, SIGNED)
    if not cells.where((F.col("width") != width) | (F.col("depth") != depth)).isEmpty():
        raise ValueError(f"the store holds a signed sketch of other dimensions than {width} x {depth}")
    return merge_sketches(cells)


def corrected_play_estimates(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH,
                             depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``item, est``: net plays per item, estimated from the stored signed sketch of all uploads."""
    uploads = dedupe_uploads(read_table(spark, tables_dir, "bulk_plays"))
    store = StateStore(spark, new_work_dir(spark, "signed"))
    add_signed_uploads(uploads, store, width, depth)
    found = signed_estimates(uploads, stored_signed_cells(store, width, depth), width, depth)
    return found.withColumnRenamed("estimate", "est")


def corrected_plays(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``item, plays, estimate, bound``: uploaded play totals, corrections taken off, against their signed estimates."""
    totals = materialize(
        dedupe_uploads(read_table(spark, tables_dir, "bulk_plays")).where(F.col("item").isNotNull())
        .groupBy("item").agg(F.sum("plays").cast("bigint").alias("plays"))
    )
    found = signed_estimates(totals, signed_cells(totals, width, depth), width, depth)
    return totals.join(found, "item").withColumn("bound", F.lit(error_bound(totals, width)))


# Reference SQL (DuckDB) stating what the queries above return ---------------------------------

RANGE_MOVERS_SQL = f"""
WITH {DECODED_LOG_CTE},
totals AS (
  SELECT item, count(*) FILTER (event_ts_seconds < epoch(TIMESTAMPTZ '2026-03-23 00:00:00+00')) AS a,
         count(*) FILTER (event_ts_seconds >= epoch(TIMESTAMPTZ '2026-03-23 00:00:00+00')) AS b
  FROM valid
  WHERE event_ts_seconds >= epoch(TIMESTAMPTZ '2026-03-16 00:00:00+00')
    AND event_ts_seconds < epoch(TIMESTAMPTZ '2026-03-30 00:00:00+00')
  GROUP BY item
),
both_weeks AS (SELECT item, {{'a': a, 'b': b}} AS cnt FROM totals),
{item_buckets_cte("placed", "both_weeks")},
cells AS (SELECT row_idx, bucket, sum(cnt.a) AS a, sum(cnt.b) AS b FROM placed GROUP BY row_idx, bucket),
est AS (
  SELECT p.item, CAST(min(c.a) AS BIGINT) AS before_cnt, CAST(min(c.b) AS BIGINT) AS after_cnt
  FROM placed p JOIN cells c USING (row_idx, bucket) GROUP BY p.item
)
SELECT CAST(row_number() OVER (ORDER BY after_cnt - before_cnt DESC, item) AS INTEGER) AS rank, item, before_cnt, after_cnt,
       after_cnt - before_cnt AS change
FROM est ORDER BY rank LIMIT 5"""

CORRECTED_PLAY_ESTIMATES_SQL = f"""
WITH uploads AS (SELECT DISTINCT ON (upload_id) upload_id, item, plays FROM bulk_plays WHERE plays IS NOT NULL),
totals AS (SELECT item, CAST(sum(plays) AS BIGINT) AS plays FROM uploads WHERE item IS NOT NULL GROUP BY item),
{item_buckets_cte("placed", "totals", weight="plays")},
signed AS (SELECT *, CASE WHEN {bucket_sql("item", "(row_idx + 5)", 2)} = 0 THEN 1 ELSE -1 END AS sign FROM placed),
cells AS (SELECT row_idx, bucket, sum(sign * plays) AS cell FROM signed GROUP BY row_idx, bucket)
SELECT item, CAST(list_sort(list(sign * cell))[3] AS BIGINT) AS est FROM signed JOIN cells USING (row_idx, bucket) GROUP BY item"""

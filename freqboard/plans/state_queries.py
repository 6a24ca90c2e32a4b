"""Queries over stored state: ledgers, partial counts, sketch snapshots and bulk uploads.

Each function takes a session and the folder holding the input tables.
Functions that must persist a result write it to a fresh folder under the
session's checkpoint folder and return the rows read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqboard.functions.ranking import DEFAULT_K, frequency_board
from freqboard.operators import quality
from freqboard.operators.counts import dedupe_uploads, merge_counts, weighted_counts
from freqboard.operators.sketch import (
    DEFAULT_DEPTH,
    DEFAULT_WIDTH,
    build_sketch,
    estimate,
    merge_sketches,
    self_sketch_top_k,
)
from freqboard.plans.sql_fragments import (
    DECODED_LOG_CTE,
    LEDGER_ENTRIES_CTE,
    board_sql,
    bucket_sql,
    self_estimates_ctes,
)
from freqboard.session import new_work_dir
from freqboard.sources import ledger as led
from freqboard.sources.event_log import scan_live_log, valid_events
from freqboard.sources.snapshots import load_snapshots, row_totals, snapshot_report
from freqboard.sources.tables import read_table, spread


def _write_and_read(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return led.ledger_entries(read_table(spark, tables_dir, "ingest_ledger"))


# Ledgers ---------------------------------------------------------------------------------------

def ingest_ledger_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``consumer, file_name``: each consumer's ledger as a set of stripped names."""
    return _entries(spark, tables_dir)


def ledger_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``consumer, file_name, copies, first_line_no``: the clean ledgers, written to a new location."""
    clean = led.normalize_ledger(read_table(spark, tables_dir, "ingest_ledger"))
    return _write_and_read(spark, clean, "clean-ledger")


def ledger_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name``: every name consumed by either consumer."""
    return led.ledger_union(_entries(spark, tables_dir))


def unprocessed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``consumer, file_name``: scanned live files each consumer has not consumed yet."""
    files = scan_live_log(spread(read_table(spark, tables_dir, "event_files"))).select("file_name")
    entries = _entries(spark, tables_dir)
    parts = [led.unconsumed(files, entries, c).select(F.lit(c).alias("consumer"), "file_name")
             for c in led.CONSUMERS]
    return parts[0].unionByName(parts[1])


def processed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, item``: valid live events named in either ledger."""
    valid = valid_events(spread(read_table(spark, tables_dir, "event_files"))).select("file_name", "item")
    return led.consumed_by_any(valid, _entries(spark, tables_dir))


def candidate_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item``: distinct items of valid events either consumer has consumed."""
    return processed_events(spark, tables_dir).select("item").distinct()


def gone_ledger_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``consumer, file_name``: ledger entries naming no file in the live log."""
    files = scan_live_log(spread(read_table(spark, tables_dir, "event_files"))).select("file_name")
    return _entries(spark, tables_dir).join(files, "file_name", "left_anti").select("consumer", "file_name")


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``consumer, pending_files, oldest_pending``: valid live files not yet in each ledger; one scan for all."""
    valid = valid_events(spread(read_table(spark, tables_dir, "event_files"))).select("file_name", "landed_at")
    seen = _entries(spark, tables_dir).groupBy("file_name").agg(F.collect_set("consumer").alias("seen_by"))
    waits = {c: ~F.coalesce(F.array_contains("seen_by", c), F.lit(False)) for c in led.CONSUMERS}
    totals = valid.join(seen, "file_name", "left").agg(*[
        F.struct(
            F.lit(c).alias("consumer"), F.count_if(waiting).alias("pending_files"),
            F.min(F.when(waiting, F.col("landed_at"))).alias("oldest_pending"),
        ).alias(c) for c, waiting in waits.items()
    ])
    return totals.select(F.inline(F.array(*led.CONSUMERS)))


# Partial counts --------------------------------------------------------------------------------

def _partial_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "partial_counts")


def partial_counts_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, item, cnt``: every stored row as stored."""
    return _partial_counts(spark, tables_dir).select("batch_id", "item", "cnt")


def merge_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item, cnt``: stored partial counts summed per item over every batch."""
    return merge_counts(_partial_counts(spark, tables_dir))


def partial_counts_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item, cnt``: all batches compacted into one, written to a new location."""
    return _write_and_read(spark, merge_counts(_partial_counts(spark, tables_dir)), "compacted-counts")


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, stored_rows, items, events, written_at`` per stored batch."""
    return quality.batch_summary(_partial_counts(spark, tables_dir))


def batch_replay_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, replay_of``: batches whose content repeats an earlier batch."""
    return quality.batch_replays(_partial_counts(spark, tables_dir))


# Sketch snapshots ------------------------------------------------------------------------------

def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sketch_snapshots")


def sketch_snapshot_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``snapshot_id, width, depth, accepted, reason`` per saved snapshot."""
    return snapshot_report(_snapshots(spark, tables_dir))


def sketch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``snapshot_id, width, depth, row_idx, bucket, cnt``: non-zero cells of accepted snapshots."""
    return load_snapshots(_snapshots(spark, tables_dir))


def sketch_row_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``snapshot_id, row_idx, total, consistent`` per accepted snapshot and row."""
    return row_totals(_snapshots(spark, tables_dir))


def merged_default_snapshots(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH,
                             depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Cell-wise sum of the accepted snapshots of the given dimensions.

    Only snapshots whose validated dimensions equal the requested ones take
    part, so sketches of different dimensions are never added together.
    """
    cells = load_snapshots(_snapshots(spark, tables_dir))
    same = cells.where((F.col("width") == F.lit(width)) & (F.col("depth") == F.lit(depth)))
    return merge_sketches(same)


def sketch_merge(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH,
                 depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``row_idx, bucket, cnt``: accepted shard sketches merged, stored with their dimensions."""
    merged = merged_default_snapshots(spark, tables_dir, width, depth).select(
        "row_idx", "bucket", "cnt", F.lit(width).alias("width"), F.lit(depth).alias("depth")
    )
    return _write_and_read(spark, merged, "merged-sketch").select("row_idx", "bucket", "cnt")


def watchlist_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``list_name, item, estimate``: each watched item's estimate in the merged shard sketches."""
    cells = merged_default_snapshots(spark, tables_dir)
    watch = read_table(spark, tables_dir, "watchlist").select("list_name", "item").distinct()
    est = estimate(watch, cells)
    return watch.join(est, "item", "left").select(
        "list_name", "item", F.coalesce("estimate", F.lit(0)).cast("bigint").alias("estimate")
    )


def snapshot_merge_top_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``rank, item, cnt``: watched items ranked by their merged-sketch estimates."""
    cells = merged_default_snapshots(spark, tables_dir)
    watch = read_table(spark, tables_dir, "watchlist").select("item")
    return frequency_board(estimate(watch, cells, out="cnt"), k)


# Bulk uploads ----------------------------------------------------------------------------------

def _uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_uploads(read_table(spark, tables_dir, "bulk_plays"))


def weighted_exact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item, plays``: exact play totals per item, each upload once."""
    return weighted_counts(_uploads(spark, tables_dir), "plays", out="plays")


def sketch_add_weighted(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH,
                        depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``row_idx, bucket, cnt``: uploads folded into a sketch, each weighing its play count."""
    return build_sketch(_uploads(spark, tables_dir), width, depth, weight_col="plays")


def weighted_sketch_top_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``rank, item, cnt``: uploaded items ranked by their weighted-sketch estimates."""
    return self_sketch_top_k(_uploads(spark, tables_dir), k, weight_col="plays")


# Reference SQL (DuckDB) stating what the queries above return ---------------------------------

_L = f"WITH {LEDGER_ENTRIES_CTE}"
_LV = f"WITH {DECODED_LOG_CTE}, {LEDGER_ENTRIES_CTE}"

INGEST_LEDGER_SCAN_SQL = f"{_L} SELECT consumer, file_name FROM entries"

LEDGER_NORMALIZE_SQL = f"""{_L}
SELECT consumer, file_name, count(*) AS copies, min(line_no) AS first_line_no
FROM ledger_lines WHERE length(file_name) > 0 GROUP BY consumer, file_name"""

LEDGER_UNION_SQL = f"{_L} SELECT DISTINCT file_name FROM entries WHERE consumer IN ('exact', 'sketch')"

UNPROCESSED_EVENTS_SQL = f"""{_LV}, c(consumer) AS (VALUES ('exact'), ('sketch'))
SELECT c.consumer, s.file_name FROM scanned s, c
WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.consumer = c.consumer AND e.file_name = s.file_name)"""

PROCESSED_EVENTS_SQL = f"""{_LV}
SELECT file_name, item FROM valid v
WHERE EXISTS (SELECT 1 FROM entries e WHERE e.consumer IN ('exact', 'sketch') AND e.file_name = v.file_name)"""

CANDIDATE_ITEMS_SQL = f"""{_LV}
SELECT DISTINCT item FROM valid v
WHERE EXISTS (SELECT 1 FROM entries e WHERE e.consumer IN ('exact', 'sketch') AND e.file_name = v.file_name)"""

GONE_LEDGER_ENTRIES_SQL = f"""{_LV}
SELECT consumer, file_name FROM entries e WHERE NOT EXISTS (SELECT 1 FROM scanned s WHERE s.file_name = e.file_name)"""

CONSUMER_LAG_SQL = f"""{_LV}, c(consumer) AS (VALUES ('exact'), ('sketch'))
SELECT c.consumer, count(v.file_name) AS pending_files, min(v.landed_at) AS oldest_pending
FROM c LEFT JOIN valid v
  ON NOT EXISTS (SELECT 1 FROM entries e WHERE e.consumer = c.consumer AND e.file_name = v.file_name)
GROUP BY c.consumer"""

PARTIAL_COUNTS_SCAN_SQL = "SELECT batch_id, item, cnt FROM partial_counts"

MERGE_COUNTS_SQL = (
    "SELECT item, CAST(sum(cnt) AS BIGINT) AS cnt FROM partial_counts WHERE item IS NOT NULL GROUP BY item"
)

PARTIAL_COUNTS_COMPACT_SQL = MERGE_COUNTS_SQL

BATCH_SUMMARY_SQL = """
SELECT batch_id, count(*) AS stored_rows, count(DISTINCT item) AS items, CAST(sum(cnt) AS BIGINT) AS events,
       max(written_at) AS written_at
FROM partial_counts GROUP BY batch_id"""

# Content equality checked pair by pair: equal sizes and every pair of one found in the other.
BATCH_REPLAY_CHECK_SQL = """
WITH pairs AS (SELECT DISTINCT batch_id, item, cnt FROM partial_counts),
sizes AS (SELECT batch_id, count(*) AS n FROM pairs GROUP BY batch_id),
same AS (
  SELECT a.batch_id AS b, c.batch_id AS a
  FROM sizes a JOIN sizes c ON a.n = c.n AND c.batch_id < a.batch_id
  WHERE (SELECT count(*) FROM pairs p JOIN pairs q
         ON p.item IS NOT DISTINCT FROM q.item AND p.cnt = q.cnt
         WHERE p.batch_id = a.batch_id AND q.batch_id = c.batch_id) = a.n
)
SELECT b AS batch_id, min(a) AS replay_of FROM same GROUP BY b"""

_SNAPSHOTS = """
snap AS (
  SELECT snapshot_id, width AS dw, depth AS dd, state,
         CASE WHEN coalesce(json_valid(state), false) AND json_type(CASE WHEN coalesce(json_valid(state), false)
              THEN state ELSE 'null' END) = 'ARRAY'
              THEN TRY_CAST(CAST(CASE WHEN coalesce(json_valid(state), false) THEN state ELSE '[]' END AS JSON)
                            AS BIGINT[][]) END AS m
  FROM sketch_snapshots
),
checked AS (
  SELECT snapshot_id, m,
    CASE WHEN dw IS NULL AND dd IS NULL THEN 1000 ELSE dw END AS width,
    CASE WHEN dw IS NULL AND dd IS NULL THEN 5 ELSE dd END AS depth,
    CASE WHEN m IS NULL OR list_contains(list_transform(m, lambda x: x IS NULL OR list_contains(list_transform(x, lambda y: y IS NULL), true)), true)
           THEN 'bad_json'
         WHEN (dw IS NULL) <> (dd IS NULL) THEN 'dims_mismatch'
         WHEN coalesce(dw, 1000) < 1 OR coalesce(dd, 5) < 1 THEN 'dims_mismatch'
         WHEN len(m) <> coalesce(dd, 5) THEN 'dims_mismatch'
         WHEN list_contains(list_transform(m, lambda x: len(x) <> coalesce(dw, 1000)), true) THEN 'dims_mismatch'
    END AS reason
  FROM snap
),
cells AS (
  SELECT snapshot_id, width, depth, CAST(r.i - 1 AS INTEGER) AS row_idx, CAST(b.j - 1 AS INTEGER) AS bucket,
         m[r.i][b.j] AS cnt
  FROM checked, range(1, len(m) + 1) r(i), range(1, len(m[r.i]) + 1) b(j)
  WHERE reason IS NULL
)"""

SKETCH_SNAPSHOT_VALIDATE_SQL = f"""WITH {_SNAPSHOTS}
SELECT snapshot_id, CAST(width AS INTEGER) AS width, CAST(depth AS INTEGER) AS depth, reason IS NULL AS accepted, reason
FROM checked"""

SKETCH_LOAD_SQL = f"""WITH {_SNAPSHOTS}
SELECT snapshot_id, CAST(width AS INTEGER), CAST(depth AS INTEGER), row_idx, bucket, cnt FROM cells WHERE cnt <> 0"""

SKETCH_ROW_TOTALS_SQL = f"""WITH {_SNAPSHOTS},
totals AS (
  SELECT snapshot_id, CAST(r.i - 1 AS INTEGER) AS row_idx, CAST(list_sum(m[r.i]) AS BIGINT) AS total
  FROM checked, range(1, len(m) + 1) r(i) WHERE reason IS NULL
)
SELECT snapshot_id, row_idx, total, min(total) OVER (PARTITION BY snapshot_id) = max(total) OVER (PARTITION BY snapshot_id)
FROM totals"""

_MERGED = f"""WITH {_SNAPSHOTS},
merged AS (
  SELECT row_idx, bucket, CAST(sum(cnt) AS BIGINT) AS cnt FROM cells
  WHERE width = 1000 AND depth = 5 GROUP BY row_idx, bucket HAVING sum(cnt) <> 0
)"""

SKETCH_MERGE_SQL = f"{_MERGED} SELECT row_idx, bucket, cnt FROM merged"

_WATCH_BUCKETS = """
wb AS (
  SELECT w.item, r.row_idx, {bucket} AS bucket
  FROM (SELECT DISTINCT item FROM watchlist) w, (SELECT CAST(range AS INTEGER) AS row_idx FROM range(5)) r
),
west AS (
  SELECT wb.item, CAST(min(coalesce(m.cnt, 0)) AS BIGINT) AS estimate
  FROM wb LEFT JOIN merged m USING (row_idx, bucket) GROUP BY wb.item
)"""

WATCHLIST_ESTIMATES_SQL = f"""{_MERGED}, {_WATCH_BUCKETS.format(bucket=bucket_sql("w.item", "r.row_idx", 1000))}
SELECT DISTINCT w.list_name, w.item, e.estimate FROM watchlist w JOIN west e USING (item)"""

SNAPSHOT_MERGE_TOP_K_SQL = f"""{_MERGED}, {_WATCH_BUCKETS.format(bucket=bucket_sql("w.item", "r.row_idx", 1000))}
{board_sql("west", "estimate")}"""

_UPLOADS = """
uploads AS (SELECT DISTINCT ON (upload_id) upload_id, item, plays FROM bulk_plays WHERE plays IS NOT NULL),
totals AS (SELECT item, CAST(sum(plays) AS BIGINT) AS plays FROM uploads GROUP BY item)"""

WEIGHTED_EXACT_COUNTS_SQL = f"WITH {_UPLOADS} SELECT item, plays FROM totals"

SKETCH_ADD_WEIGHTED_SQL = f"""WITH {_UPLOADS}, {self_estimates_ctes("totals", weight="plays")[1:]}
SELECT row_idx, bucket, CAST(cell AS BIGINT) AS cnt FROM cells WHERE cell <> 0"""

WEIGHTED_SKETCH_TOP_K_SQL = f"""WITH {_UPLOADS}, {self_estimates_ctes("totals", weight="plays")[1:]}
{board_sql("est", "estimate")}"""

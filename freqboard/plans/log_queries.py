"""Queries over the event log table (``event_files``).

Each function takes a session and the folder holding the input tables and
returns a DataFrame; nothing is collected. The live log is every file in the
``live`` folder whose name ends in ``.json``; valid events are the files that
decode to one JSON object carrying an item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqboard.functions.ranking import DEFAULT_K, top_k
from freqboard.operators import accuracy, quality, timeseries
from freqboard.operators.counts import exact_counts
from freqboard.operators.sketch import (
    DEFAULT_DEPTH,
    DEFAULT_WIDTH,
    build_sketch,
    self_estimates,
    self_sketch_top_k,
    sketch_buckets,
)
from freqboard.plans.runs import next_batch_id
from freqboard.plans.sql_fragments import (
    DECODED_LOG_CTE,
    board_sql,
    bucket_sql,
    item_buckets_cte,
    self_estimates_ctes,
)
from freqboard.session import materialize, new_work_dir
from freqboard.sources.event_log import decoded_log, scan_live_log, valid_events
from freqboard.sources.store import StateStore
from freqboard.sources.snapshots import dense_sketch
from freqboard.sources.tables import read_table, spread

SCAN_CONSUMER = "scan"
DEFAULT_RANGE_START = "2026-03-23T00:00:00Z"
DEFAULT_RANGE_END = "2026-03-30T00:00:00Z"


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "event_files"))


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_events(_files(spark, tables_dir))


def event_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, payload, landed_at`` of every file in the live log, unparsed."""
    return scan_live_log(_files(spark, tables_dir))


def event_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scanned file with its decoded fields; unparsable files keep nulls."""
    d = decoded_log(_files(spark, tables_dir))
    return d.select(
        "file_name", "parsed",
        *[F.when(F.col("parsed"), F.col(c)).alias(c) for c in ("item", "message_id", "event_type", "event_ts")],
    )


def _quarantine(spark: SparkSession, decoded: DataFrame, store: StateStore | None) -> StateStore:
    """Store the decoded log's rejects in ``store``, or a fresh one; files quarantined there before are left out."""
    store = store or StateStore(spark, new_work_dir(spark, "quarantine"))
    rejects = decoded.where(F.col("reason").isNotNull()).select("file_name", "reason", "payload")
    fresh = materialize(rejects.join(store.quarantined().select("file_name"), "file_name", "left_anti"))
    if not fresh.isEmpty():
        n, attempt = next_batch_id(store, SCAN_CONSUMER), store.new_attempt()
        store.write_rejects(fresh, SCAN_CONSUMER, n, attempt)
        store.commit(SCAN_CONSUMER, n, attempt)
    return store


def event_validate(spark: SparkSession, tables_dir: str, quarantine: StateStore | None = None) -> DataFrame:
    """``file_name, item, message_id, event_type, event_ts`` of every valid event.

    The decoded log is written once, with payloads of invalid files only. Those go
    to the quarantine table, each once however often this runs on the store given as
    ``quarantine``; the valid ones are returned from the same written result.
    """
    decoded = materialize(decoded_log(_files(spark, tables_dir)).select(
        "file_name", "item", "message_id", "event_type", "event_ts", "reason",
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
    ))
    _quarantine(spark, decoded, quarantine)
    return decoded.where(F.col("reason").isNull()).select("file_name", "item", "message_id", "event_type", "event_ts")


def event_rejects(spark: SparkSession, tables_dir: str, quarantine: StateStore | None = None) -> DataFrame:
    """``file_name, reason, payload`` of every scanned file that is not a valid event, as quarantined."""
    store = _quarantine(spark, decoded_log(_files(spark, tables_dir)), quarantine)
    return store.quarantined()


def reject_reasons_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``outcome, files``: scanned files per validation outcome."""
    return quality.outcome_summary(decoded_log(_files(spark, tables_dir)))


def event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``event_type, events``: valid events per type."""
    return quality.event_type_counts(_valid(spark, tables_dir))


def duplicate_message_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message_id, copies, first_file``: message ids in more than one valid file."""
    return quality.duplicate_message_ids(_valid(spark, tables_dir))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``payload_sha256, copies, first_file``: payload texts held by more than one scanned file."""
    return quality.duplicate_payloads(event_log_scan(spark, tables_dir))


def late_events(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Valid events that landed more than ``threshold_seconds`` after their event time."""
    return quality.late_events(_valid(spark, tables_dir), threshold_seconds)


def item_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``folded, variants, events``: items that differ only in case, outer white space or Unicode form."""
    return quality.item_variant_groups(_valid(spark, tables_dir))


def exact_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item, cnt``: valid live events per item."""
    return exact_counts(_valid(spark, tables_dir))


def exact_top_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``item, cnt``: the K most frequent items, largest first, ties by item."""
    return top_k(exact_counts(_valid(spark, tables_dir)), k)


def sketch_buckets_query(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH,
                         depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``item, row_idx, bucket`` for every distinct valid item."""
    return sketch_buckets(_valid(spark, tables_dir), width, depth)


def sketch_build(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH,
                 depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``row_idx, bucket, cnt``: the sketch of the live log, built from zero."""
    return build_sketch(_valid(spark, tables_dir), width, depth)


def sketch_estimate(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH,
                    depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``item, estimate`` for every distinct valid item."""
    est = self_estimates(exact_counts(_valid(spark, tables_dir)), width, depth)
    return est.select("item", "estimate")


def sketch_top_k_query(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, width: int = DEFAULT_WIDTH,
                       depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``rank, item, cnt``: the K items with the largest estimates."""
    return self_sketch_top_k(_valid(spark, tables_dir), k, width, depth)


def sketch_save(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH,
                depth: int = DEFAULT_DEPTH) -> DataFrame:
    """One row ``width, depth, cells, state``: the live sketch in dense form, written with its dimensions."""
    dense = dense_sketch(spark, build_sketch(_valid(spark, tables_dir), width, depth), width, depth)
    path = new_work_dir(spark, "dense-sketch")
    dense.write.parquet(path)
    return spark.read.parquet(path)


def cell_collision_report(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH,
                          depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``row_idx, bucket, items, cnt``: distinct items sharing each non-zero cell."""
    return accuracy.cell_collisions(_valid(spark, tables_dir), width, depth)


def sketch_accuracy_report(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH,
                           depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``item, true_cnt, estimate, overcount`` per item."""
    return accuracy.accuracy_report(_valid(spark, tables_dir), width, depth)


def sketch_error_bound_check(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH,
                             depth: int = DEFAULT_DEPTH) -> DataFrame:
    """One row: events, items, overestimated items, the e/width*N bound and items beyond it."""
    return accuracy.error_bound_check(accuracy.accuracy_report(_valid(spark, tables_dir), width, depth), width)


def heavy_hitters_threshold(spark: SparkSession, tables_dir: str, phi: float = 0.01,
                            width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``item, est``: items holding at least a share ``phi`` of all live events."""
    return accuracy.heavy_hitters(_valid(spark, tables_dir), phi, width, depth)


def topk_overlap(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """One row ``k, exact_items, shared, same_order`` comparing the exact and sketch boards."""
    return accuracy.topk_overlap(_valid(spark, tables_dir), k)


def sketch_width_search(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``width, overestimated, matches`` for widths 64 to 65536."""
    return accuracy.width_search(_valid(spark, tables_dir), k)


def daily_exact_top_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``event_day, rank, item, cnt``: the exact top K of each UTC day of event time."""
    return timeseries.daily_top_k(_valid(spark, tables_dir), k)


def hourly_sketches(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH,
                    depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``event_hour, row_idx, bucket, cnt``: one sketch per UTC hour of event time.

    The sketches are stored with their dimensions in one folder per UTC day,
    sorted by hour, so a range of hours reads only its days' folders and the
    row groups whose hour statistics overlap it.
    """
    cells = timeseries.hourly_sketches(_valid(spark, tables_dir), width, depth)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_hour") / 86400).cast("int"))
    stored = cells.withColumns({"width": F.lit(width), "depth": F.lit(depth), "event_day": day})
    path = new_work_dir(spark, "hourly-sketches")
    stored.repartition("event_day").sortWithinPartitions("event_hour").write.partitionBy("event_day").parquet(path)
    return spark.read.schema(stored.schema).parquet(path).select("event_hour", "row_idx", "bucket", "cnt")


def range_sketch_top_k(spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE_START,
                       end: str = DEFAULT_RANGE_END, k: int = DEFAULT_K) -> DataFrame:
    """``rank, item, cnt``: the sketch board of the events in ``[start, end)``."""
    return timeseries.range_sketch_top_k(_valid(spark, tables_dir), start, end, k)


# Reference SQL (DuckDB) stating what the queries above return ---------------------------------

_W = f"WITH {DECODED_LOG_CTE}"

EVENT_LOG_SCAN_SQL = f"{_W} SELECT file_name, payload, landed_at FROM scanned"

EVENT_DECODE_SQL = f"""{_W}
SELECT file_name, parsed,
  CASE WHEN parsed THEN item END AS item, CASE WHEN parsed THEN message_id END AS message_id,
  CASE WHEN parsed THEN event_type END AS event_type,
  CASE WHEN parsed THEN to_timestamp(event_ts_seconds) END AS event_ts
FROM decoded"""

EVENT_VALIDATE_SQL = f"{_W} SELECT file_name, item, message_id, event_type, event_ts FROM valid"

EVENT_REJECTS_SQL = f"{_W} SELECT file_name, reason, payload FROM decoded WHERE reason IS NOT NULL"

REJECT_REASONS_SUMMARY_SQL = f"{_W} SELECT coalesce(reason, 'valid') AS outcome, count(*) AS files FROM decoded GROUP BY 1"

EVENT_TYPE_COUNTS_SQL = f"{_W} SELECT event_type, count(*) AS events FROM valid GROUP BY event_type"

DUPLICATE_MESSAGE_IDS_SQL = f"""{_W}
SELECT message_id, count(*) AS copies, min(file_name) AS first_file FROM valid
WHERE message_id IS NOT NULL GROUP BY message_id HAVING count(*) >= 2"""

DUPLICATE_PAYLOADS_SQL = f"""{_W}
SELECT sha256(payload) AS payload_sha256, count(*) AS copies, min(file_name) AS first_file
FROM scanned GROUP BY payload HAVING count(*) >= 2"""

LATE_EVENTS_SQL = f"""{_W}
SELECT file_name, item, event_ts, landed_at, CAST(floor(epoch(landed_at)) AS BIGINT) - event_ts_seconds AS lag_seconds
FROM valid WHERE event_ts_seconds IS NOT NULL AND floor(epoch(landed_at)) - event_ts_seconds > 3600"""

EXACT_COUNTS_SQL = f"{_W} SELECT item, count(*) AS cnt FROM valid GROUP BY item"

EXACT_TOP_K_SQL = f"{_W} SELECT item, count(*) AS cnt FROM valid GROUP BY item ORDER BY cnt DESC, item LIMIT 5"

SKETCH_BUCKETS_SQL = f"""{_W}, items AS (SELECT DISTINCT item, 0 AS cnt FROM valid),
{item_buckets_cte('b', 'items')[1:]}
SELECT item, row_idx, bucket FROM b"""

_TOTALS = f"{_W}, totals AS (SELECT item, count(*) AS cnt FROM valid GROUP BY item),"

SKETCH_BUILD_SQL = f"""{_TOTALS}
{item_buckets_cte('b', 'totals')[1:]}
SELECT row_idx, bucket, CAST(sum(cnt) AS BIGINT) AS cnt FROM b GROUP BY row_idx, bucket HAVING sum(cnt) <> 0"""

SKETCH_ESTIMATE_SQL = f"""{_TOTALS}
{self_estimates_ctes('totals')[1:]}
SELECT item, estimate FROM est"""

SKETCH_TOP_K_SQL = f"""{_TOTALS}
{self_estimates_ctes('totals')[1:]}
{board_sql('est', 'estimate')}"""

CELL_COLLISION_REPORT_SQL = f"""{_TOTALS}
{item_buckets_cte('b', 'totals')[1:]}
SELECT row_idx, bucket, count(*) AS items, CAST(sum(cnt) AS BIGINT) AS cnt FROM b GROUP BY row_idx, bucket"""

SKETCH_ACCURACY_REPORT_SQL = f"""{_TOTALS}
{self_estimates_ctes('totals')[1:]}
SELECT item, cnt AS true_cnt, estimate, estimate - cnt AS overcount FROM est"""

SKETCH_ERROR_BOUND_CHECK_SQL = f"""{_TOTALS}
{self_estimates_ctes('totals')[1:]},
n AS (SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) AS events FROM totals)
SELECT n.events, count(*) AS items, count(*) FILTER (WHERE estimate > cnt) AS overestimated,
  exp(1) / 1000 * n.events AS bound,
  count(*) FILTER (WHERE estimate - cnt > exp(1) / 1000 * n.events) AS over_bound
FROM est, n GROUP BY n.events"""

HEAVY_HITTERS_THRESHOLD_SQL = f"""{_TOTALS}
{self_estimates_ctes('totals')[1:]}
SELECT item, estimate AS est FROM est WHERE estimate >= 0.01 * (SELECT sum(cnt) FROM totals)"""

DAILY_EXACT_TOP_K_SQL = f"""{_W},
daily AS (
  SELECT CAST(to_timestamp(event_ts_seconds) AT TIME ZONE 'UTC' AS DATE) AS event_day, item, count(*) AS cnt
  FROM valid WHERE event_ts_seconds IS NOT NULL GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_day ORDER BY cnt DESC, item) AS rank FROM daily)
SELECT event_day, CAST(rank AS INTEGER) AS rank, item, cnt FROM ranked WHERE rank <= 5"""

HOURLY_SKETCHES_SQL = f"""{_W},
hourly AS (
  SELECT to_timestamp(event_ts_seconds // 3600 * 3600) AS event_hour, item, count(*) AS cnt
  FROM valid WHERE event_ts_seconds IS NOT NULL GROUP BY 1, 2
),
b AS (
  SELECT h.event_hour, h.cnt, r.row_idx, {bucket_sql('h.item', 'r.row_idx', 1000)} AS bucket
  FROM hourly h, (SELECT CAST(range AS INTEGER) AS row_idx FROM range(5)) r
)
SELECT event_hour, row_idx, bucket, CAST(sum(cnt) AS BIGINT) AS cnt FROM b GROUP BY 1, 2, 3"""

RANGE_SKETCH_TOP_K_SQL = f"""{_W},
totals AS (
  SELECT item, count(*) AS cnt FROM valid
  WHERE event_ts_seconds >= epoch(TIMESTAMPTZ '2026-03-23 00:00:00+00')
    AND event_ts_seconds < epoch(TIMESTAMPTZ '2026-03-30 00:00:00+00')
  GROUP BY item
),
{self_estimates_ctes('totals')[1:]}
{board_sql('est', 'estimate')}"""

TOPK_OVERLAP_SQL = f"""{_TOTALS}
{self_estimates_ctes('totals')[1:]},
e AS (SELECT item, row_number() OVER (ORDER BY cnt DESC, item) AS r FROM est QUALIFY r <= 5),
s AS (SELECT item, row_number() OVER (ORDER BY estimate DESC, item) AS r FROM est QUALIFY r <= 5)
SELECT 5 AS k, (SELECT count(*) FROM e) AS exact_items,
  (SELECT count(*) FROM e JOIN s USING (item)) AS shared,
  (SELECT count(*) FROM e JOIN s USING (item) WHERE e.r = s.r) = (SELECT count(*) FROM e)
    AND (SELECT count(*) FROM e) = (SELECT count(*) FROM s) AS same_order"""


def _width_search_sql(widths: list[int], k: int = 5) -> str:
    parts = []
    for w in widths:
        parts.append(f"""
  SELECT {w} AS width, e.item, e.cnt, e.estimate FROM (
    WITH {item_buckets_cte('b', 'totals', width=w)[1:]},
    cells AS (SELECT row_idx, bucket, sum(cnt) AS cell FROM b GROUP BY row_idx, bucket)
    SELECT b.item, any_value(b.cnt) AS cnt, CAST(min(c.cell) AS BIGINT) AS estimate
    FROM b JOIN cells c USING (row_idx, bucket) GROUP BY b.item
  ) e""")
    union = "\n  UNION ALL".join(parts)
    return f"""{_TOTALS}
est AS ({union}
),
sboard AS (
  SELECT width, item, estimate, row_number() OVER (PARTITION BY width ORDER BY estimate DESC, item) AS r FROM est
),
eboard AS (SELECT item, cnt, row_number() OVER (ORDER BY cnt DESC, item) AS r FROM totals),
cmp AS (
  SELECT s.width, bool_and(s.item = e.item AND s.estimate = e.cnt) AS same
  FROM sboard s JOIN eboard e USING (r) WHERE r <= {k} GROUP BY s.width
)
SELECT CAST(o.width AS INTEGER) AS width, o.overestimated, coalesce(cmp.same, true) AS matches
FROM (SELECT width, count(*) FILTER (WHERE estimate > cnt) AS overestimated FROM est GROUP BY width) o
LEFT JOIN cmp USING (width)"""


SKETCH_WIDTH_SEARCH_SQL = _width_search_sql(accuracy.SEARCH_WIDTHS)

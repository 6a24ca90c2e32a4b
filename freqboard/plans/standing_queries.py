"""Queries that rank whole boards: where an item stands, and how it moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freqboard.functions.ranking import DEFAULT_K
from freqboard.operators.counts import merge_counts
from freqboard.operators.standings import rank_changes, standings
from freqboard.plans.sql_fragments import DECODED_LOG_CTE
from freqboard.sources.event_log import valid_events
from freqboard.sources.tables import read_table, spread


def watchlist_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``list_name, item, rank, cnt, gap``: each watched item's place on the board of all stored counts."""
    return standings(merge_counts(read_table(spark, tables_dir, "partial_counts")), read_table(spark, tables_dir, "watchlist"))


def weekly_rank_changes(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``week_start, rank, item, cnt, previous_rank, previous_cnt``: weekly top items and how they stood a week before."""
    return rank_changes(valid_events(spread(read_table(spark, tables_dir, "event_files"))), k)


# Reference SQL (DuckDB) stating what the queries above return ---------------------------------

WATCHLIST_STANDINGS_SQL = """
WITH counts AS (SELECT item, CAST(sum(cnt) AS BIGINT) AS cnt FROM partial_counts WHERE item IS NOT NULL GROUP BY item),
board AS (SELECT item, cnt, row_number() OVER w AS rank, lag(cnt) OVER w AS above FROM counts WINDOW w AS (ORDER BY cnt DESC, item))
SELECT w.list_name, w.item, b.rank, coalesce(b.cnt, 0) AS cnt, b.above - b.cnt AS gap
FROM (SELECT DISTINCT list_name, item FROM watchlist) w LEFT JOIN board b USING (item)"""

WEEKLY_RANK_CHANGES_SQL = f"""
WITH {DECODED_LOG_CTE},
days AS (SELECT item, event_ts_seconds // 86400 AS day FROM valid WHERE event_ts_seconds IS NOT NULL),
counts AS (
  SELECT DATE '1970-01-01' + CAST(day - (day + 3) % 7 AS INTEGER) AS week_start, item, count(*) AS cnt FROM days GROUP BY 1, 2
),
board AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY cnt DESC, item) AS rank FROM counts)
SELECT b.week_start, CAST(b.rank AS INTEGER) AS rank, b.item, b.cnt, p.rank AS previous_rank, coalesce(p.cnt, 0) AS previous_cnt
FROM board b LEFT JOIN board p ON p.item = b.item AND p.week_start = b.week_start - 7
WHERE b.rank <= 5"""

"""The board query: one call over stored state, exact or approximate.

``approximate`` (the default) first catches the sketch up with the live log
(one incremental sketch run), then ranks the candidates, the items of events
either consumer has recorded plus the items stored by sketch runs, by their
estimates. ``exact`` sums the stored partial counts and does not catch up
first, so it reflects the exact runs so far. Both return ``rank, item, cnt``.

Candidates are stored on the first call that meets them, so later calls decode no
old files, and boards stay the same once those are gone. Without a saved sketch
and without events the board is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freqboard.functions.ranking import DEFAULT_K, frequency_board
from freqboard.operators.counts import merge_counts
from freqboard.operators.sketch import DEFAULT_DEPTH, DEFAULT_WIDTH, estimate
from freqboard.plans import runs
from freqboard.plans.run_queries import SKETCH_REFRESH_RUN_SQL
from freqboard.plans.sql_fragments import board_sql, item_buckets_cte
from freqboard.session import new_work_dir
from freqboard.sources import ledger as led
from freqboard.sources.store import StateStore
from freqboard.sources.tables import read_table, spread

MODES = ("approximate", "exact")


def board(event_files: DataFrame, entries: DataFrame, partial_counts: DataFrame | None,
          snapshots: DataFrame | None, store: StateStore, mode: str = "approximate", k: int = DEFAULT_K,
          refresh: bool = True, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``rank, item, cnt`` from stored state; see the module notes for the two modes."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    if mode == "exact":
        return frequency_board(merge_counts(runs.stored_partial_counts(store, partial_counts)), k)
    if refresh:
        cells = runs.run_sketch_refresh(event_files, store, entries, snapshots, width, depth)
    else:
        cells = runs.current_sketch(store, snapshots, width, depth)
    if not runs.has_sketch(store, snapshots, width, depth):
        return store.spark.createDataFrame([], "rank int, item string, cnt bigint")
    runs.store_candidates(store, event_files, entries.unionByName(store.ledger().select("consumer", "file_name")))
    return frequency_board(estimate(runs.stored_candidates(store), cells, width, depth, out="cnt"), k)


def frequency_board_query(spark: SparkSession, tables_dir: str, mode: str = "approximate", k: int = DEFAULT_K,
                      refresh: bool = True) -> DataFrame:
    """The board over the input tables' history, with a fresh store for this call's runs."""
    store = StateStore(spark, new_work_dir(spark, "frequency_board"))
    return board(
        spread(read_table(spark, tables_dir, "event_files")),
        led.ledger_entries(read_table(spark, tables_dir, "ingest_ledger")),
        read_table(spark, tables_dir, "partial_counts"),
        read_table(spark, tables_dir, "sketch_snapshots"),
        store, mode, k, refresh,
    )


# Reference SQL (DuckDB) stating what the approximate board returns --------------------------

_REFRESHED = SKETCH_REFRESH_RUN_SQL.replace(
    "SELECT row_idx, bucket, CAST(sum(cnt) AS BIGINT) AS cnt FROM allcells GROUP BY 1, 2 HAVING sum(cnt) <> 0",
    """, refreshed AS (
  SELECT row_idx, bucket, CAST(sum(cnt) AS BIGINT) AS cnt FROM allcells GROUP BY 1, 2 HAVING sum(cnt) <> 0
),
candidates AS (
  SELECT DISTINCT item FROM valid v
  WHERE EXISTS (SELECT 1 FROM entries e WHERE e.consumer IN ('exact', 'sketch') AND e.file_name = v.file_name)
  UNION SELECT item FROM new_sketch
),
""" + item_buckets_cte("cb", "(SELECT item, 0 AS cnt FROM candidates)")[1:] + """,
board AS (
  SELECT cb.item, CAST(min(coalesce(r.cnt, 0)) AS BIGINT) AS cnt
  FROM cb LEFT JOIN refreshed r USING (row_idx, bucket) GROUP BY cb.item
)""" + board_sql("board"),
)
FREQUENCY_BOARD_SQL = _REFRESHED

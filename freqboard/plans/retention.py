"""Retention: consumed files leave the live log for an archive by day.

The move has two steps. The files are copied to the archive, with their items as
candidates; then one commit makes the copies visible and takes the files out of
the live log, which is read through :func:`live_log`. A crash before the commit
leaves the log as it was. The raw files behind archived rows may be removed at any
time after it: nothing reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqboard.plans.runs import next_batch_id
from freqboard.sources.event_log import LIVE, scan_live_log, valid_events
from freqboard.sources.ledger import EXACT, SKETCH, consumer_entries
from freqboard.sources.store import ARCHIVED, CANDIDATES, StateStore

MOVES = "archive"
ARCHIVE_COLUMNS = ("file_name", "landed_day", "landed_at", "payload")


def archived_files(store: StateStore) -> DataFrame:
    """``file_name, landed_day, landed_at, payload`` of every archived file; a filter on the day reads that day only."""
    return store.committed(ARCHIVED, MOVES).select(*ARCHIVE_COLUMNS)


def live_log(event_files: DataFrame, store: StateStore) -> DataFrame:
    """``event_files`` without the live files that have been archived; other folders stay as they are."""
    archived = archived_files(store).select("file_name", F.lit(LIVE).alias("folder"))
    return event_files.join(archived, ["file_name", "folder"], "left_anti").select(event_files.columns)


def archive_consumed(event_files: DataFrame, store: StateStore, base_entries: DataFrame | None = None) -> DataFrame:
    """Archive the live files that both consumers have consumed; returns the files moved by this run.

    ``base_entries`` (``consumer, file_name``) are ledgers kept outside the store. A
    file that only one consumer has consumed stays live, whether valid or not.
    """
    entries = store.ledger().select("consumer", "file_name")
    if base_entries is not None:
        entries = entries.unionByName(base_entries.select("consumer", "file_name"))
    files = scan_live_log(live_log(event_files, store))
    for consumer in (EXACT, SKETCH):
        files = files.join(consumer_entries(entries, consumer), "file_name", "left_semi")
    n, attempt = next_batch_id(store, MOVES), store.new_attempt()
    if files.select("file_name").isEmpty():
        return store.spark.createDataFrame([], "file_name string, landed_day date, landed_at timestamp, payload string")
    # The session's time zone does not matter: whole days since the epoch are UTC days.
    day = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / 86_400_000_000).cast("int"))
    # Rebalancing splits a day that holds much of the log and joins small ones.
    by_day = files.withColumn("landed_day", day).hint("rebalance", "landed_day")
    moved = store.write(by_day, ARCHIVED, MOVES, n, attempt, ("landed_day",))
    items = valid_events(moved.withColumn("folder", F.lit(LIVE))).select("item").distinct()
    store.write(items, CANDIDATES, MOVES, n, attempt)
    store.commit(MOVES, n, attempt)
    return moved.select(*ARCHIVE_COLUMNS)

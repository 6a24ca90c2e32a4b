"""Incremental runs: the exact counter, the sketch refresher, publishing and backfill.

Each run follows the same order so that a crash at any point is safe:

1. Freeze the run's input (the unconsumed files) by writing it to the store;
   this cuts lineage, so later steps and retries see the same files.
2. Write the run's data (partial counts or sketch deltas, candidates, rejects).
3. Append the consumed file names to the consumer's ledger.

4. Append the run's commit row, which makes everything it wrote visible.

The batch id is one more than the largest committed id, so a run that died
before its commit is redone under the same id as a new attempt; readers see
only committed attempts, so nothing is counted twice and nothing is deleted.
A run that finds no new file writes nothing. One that finds only rejects
quarantines them and makes no batch. Each consumer has one run at a time.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqboard.functions.decode import decode_events
from freqboard.operators.counts import exact_counts, merge_counts
from freqboard.operators.sketch import DEFAULT_DEPTH, DEFAULT_WIDTH, build_sketch, merge_sketches
from freqboard.session import materialize
from freqboard.sources.event_log import ARCHIVE, JSON_SUFFIX, LIVE, decoded_log, read_json_dir, scan_live_log
from freqboard.sources.ledger import EXACT, SKETCH, consumed_by_any, unconsumed
from freqboard.sources.snapshots import dense_sketch, load_snapshots, validate_snapshots
from freqboard.sources.store import (
    CANDIDATES,
    COMPACTED,
    CONTENTS,
    LEDGER,
    PARTIAL_COUNTS,
    REPAIRED,
    REPAIRED_COUNTS,
    STAGED,
    StateStore,
)
from freqboard.sources.store import SKETCH as SKETCH_TABLE

DEFAULT_EVENT_TYPE = "view"
#: The name under which the store keeps rejects of runs without a valid event.
QUARANTINE = "quarantine"
#: Names of state from outside the store in the contents of a compaction.
COUNT_HISTORY, SNAPSHOTS = "partial_counts", "sketch_snapshots"


def _all_entries(base_entries: DataFrame | None, store: StateStore, consumer: str) -> DataFrame:
    mine = store.ledger(consumer).select("consumer", "file_name")
    if base_entries is None:
        return mine
    return base_entries.select("consumer", "file_name").unionByName(mine)


def _stage_unconsumed(store: StateStore, event_files: DataFrame, entries: DataFrame, consumer: str,
                      batch_id: int, attempt: str, folders: tuple[str, ...] = (LIVE,)) -> DataFrame | None:
    """The valid events of the consumer's new files, frozen for this attempt; None if there are none.

    New files are those neither in its ledger nor in quarantine. New rejects go
    to quarantine, with this attempt or, if nothing is valid, on their own.
    """
    def new(files: DataFrame) -> DataFrame:
        return unconsumed(files, entries, consumer).join(store.quarantined().select("file_name"), "file_name", "left_anti")

    names = event_files.where(F.col("folder").isin(*folders) & F.col("file_name").endswith(JSON_SUFFIX)).select("file_name")
    if new(names).isEmpty():
        return None
    fresh = new(decoded_log(event_files, folders)).select(
        "file_name", "item", "reason", F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
    )
    staged = store.write(fresh, STAGED, consumer, batch_id, attempt)
    valid, rejects = staged.where(F.col("reason").isNull()), staged.where(F.col("reason").isNotNull())
    if not valid.isEmpty():
        store.write_rejects(rejects, consumer, batch_id, attempt)
        return valid
    alone = next_batch_id(store, QUARANTINE)
    store.write_rejects(rejects, QUARANTINE, alone, attempt)
    store.commit(QUARANTINE, alone, attempt)
    return None


def next_batch_id(store: StateStore, consumer: str, floor_id: int | None = None) -> int:
    """One more than the largest committed batch id of the consumer (and of ``floor_id``)."""
    ids = [i for i in (store.last_committed_batch(consumer), floor_id) if i is not None]
    return max(ids) + 1 if ids else 0


def run_exact_batch(event_files: DataFrame, store: StateStore, base_entries: DataFrame | None = None,
                    base_partial_counts: DataFrame | None = None, folders: tuple[str, ...] = (LIVE,)) -> DataFrame:
    """One incremental exact run; returns the new batch as ``item, cnt`` (empty when nothing is new).

    Counts the valid events of ``folders`` whose file is not in the exact ledger, stores
    them as a new partial-count batch, quarantines rejected files once, and
    then appends the consumed names to the exact ledger.
    """
    floor_id = None
    if base_partial_counts is not None:
        floor_id = base_partial_counts.agg(F.max("batch_id")).first()[0]
    n, attempt = next_batch_id(store, EXACT, floor_id), store.new_attempt()
    valid = _stage_unconsumed(store, event_files, _all_entries(base_entries, store, EXACT), EXACT, n, attempt,
                              folders)
    if valid is None:
        return store.spark.createDataFrame([], "item string, cnt bigint")
    counts = exact_counts(valid).withColumn("written_at", F.current_timestamp())
    written = store.write(counts, PARTIAL_COUNTS, EXACT, n, attempt)
    store.write(valid.select("file_name"), LEDGER, EXACT, n, attempt)
    store.commit(EXACT, n, attempt)
    return written.select("item", "cnt")


def count_batches(store: StateStore, base_partial_counts: DataFrame | None = None) -> DataFrame:
    """``source, batch_id, item, cnt``: base rows and the store's own batches that no compaction stands for.

    Repaired batches come as they are after their repair. The list of repairs is
    read once, so a repair that ends meanwhile shows as a whole or not at all.
    """
    keys = ["source", "batch_id"]
    rows = store.committed(PARTIAL_COUNTS, EXACT).select(F.lit(EXACT).alias("source"), "batch_id", "item", "cnt")
    if base_partial_counts is not None:
        rows = rows.unionByName(base_partial_counts.select(F.lit(COUNT_HISTORY).alias("source"), "batch_id", "item", "cnt"))
    if store.last_committed_batch(REPAIRED) is not None:
        repairs, attempt = store.commits(REPAIRED), ["consumer", "batch_id", "attempt"]
        replaced = store.read_all(CONTENTS).join(repairs, attempt, "left_semi").select("source", F.col("id").alias("batch_id"))
        repaired = store.read_all(REPAIRED_COUNTS).join(repairs, attempt, "left_semi")
        rows = rows.join(replaced, keys, "left_anti").unionByName(
            repaired.select("source", F.col("id").alias("batch_id"), "item", "cnt"))
    version = store.last_committed_batch(COMPACTED)
    if version is not None:
        held = store.committed(CONTENTS, COMPACTED).where(F.col("batch_id") == version)
        rows = rows.join(held.select("source", F.col("id").alias("batch_id")), keys, "left_anti")
    return rows


def stored_partial_counts(store: StateStore, base_partial_counts: DataFrame | None = None) -> DataFrame:
    """``batch_id, item, cnt``: base rows as stored plus the store's committed batches.

    Batches that have been compacted come as one, under the largest of their ids.
    """
    version = store.last_committed_batch(COMPACTED)
    parts = [count_batches(store, base_partial_counts)]
    if version is not None:
        held = store.committed(CONTENTS, COMPACTED).where(
            (F.col("batch_id") == version) & F.col("source").isin(EXACT, COUNT_HISTORY))
        largest = held.agg(F.max("id")).first()[0]
        compacted = store.committed(PARTIAL_COUNTS, COMPACTED).where(F.col("batch_id") == version)
        parts.append(compacted.withColumn("batch_id", F.lit(largest).cast("bigint")))
    columns = ["batch_id", "item", "cnt"]
    return reduce(DataFrame.unionByName, [part.select(columns) for part in parts])


def restored_sketch(snapshots: DataFrame | None, width: int, depth: int) -> DataFrame | None:
    """Cells of the accepted snapshots of the given dimensions, summed; none gives an empty sketch."""
    if snapshots is None:
        return None
    cells = load_snapshots(snapshots).where((F.col("width") == width) & (F.col("depth") == depth))
    return cells.select("row_idx", "bucket", "cnt")


def run_sketch_refresh(event_files: DataFrame, store: StateStore, base_entries: DataFrame | None = None,
                       snapshots: DataFrame | None = None, width: int = DEFAULT_WIDTH,
                       depth: int = DEFAULT_DEPTH) -> DataFrame:
    """One incremental sketch run; returns the cells of the resulting sketch.

    Restores the saved sketch (accepted snapshots of these dimensions plus the
    committed deltas of earlier runs), adds the live valid events not in the
    sketch ledger as a new delta stored with its dimensions, stores the run's
    distinct items as candidates, and appends the consumed names last.
    """
    store.sketch_deltas(width, depth, SKETCH)
    n, attempt = next_batch_id(store, SKETCH), store.new_attempt()
    valid = _stage_unconsumed(store, event_files, _all_entries(base_entries, store, SKETCH), SKETCH, n, attempt)
    if valid is not None:
        add_sketch_batch(store, valid, n, attempt, width, depth)
    return current_sketch(store, snapshots, width, depth)


def add_sketch_batch(store: StateStore, valid: DataFrame, batch_id: int, attempt: str, width: int, depth: int) -> None:
    """Store the sketch, the candidates and the file names of ``valid`` (``file_name, item``), then commit them."""
    delta = build_sketch(valid, width, depth).select(
        "row_idx", "bucket", "cnt", F.lit(width).alias("width"), F.lit(depth).alias("depth")
    )
    store.write(delta, SKETCH_TABLE, SKETCH, batch_id, attempt)
    store.write(valid.select("item").distinct(), CANDIDATES, SKETCH, batch_id, attempt)
    store.write(valid.select("file_name"), LEDGER, SKETCH, batch_id, attempt)
    store.commit(SKETCH, batch_id, attempt)


def current_sketch(store: StateStore, snapshots: DataFrame | None = None, width: int = DEFAULT_WIDTH,
                   depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Cells of saved snapshots plus every committed delta; a delta of other dimensions is an error.

    What the store's latest compaction stands for is read from its compacted
    sketch; snapshots and deltas that came later are added.
    """
    version = store.last_committed_batch(COMPACTED)
    parts = [store.not_compacted(store.sketch_deltas(width, depth, SKETCH), SKETCH, "batch_id", version)]
    if version is not None:
        parts.append(store.sketch_deltas(width, depth, COMPACTED).where(F.col("batch_id") == version))
    if snapshots is not None:
        parts.append(restored_sketch(store.not_compacted(snapshots, SNAPSHOTS, "snapshot_id", version), width, depth))
    return merge_sketches(*parts)


def compact(store: StateStore, partial_counts: DataFrame | None = None, snapshots: DataFrame | None = None,
            width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH, own_snapshot: int | None = None) -> int:
    """Fold counts and sketches into one count batch and one sketch; returns the compaction's version.

    First the batches and snapshots to be folded are listed, then their sums are
    written, and one commit switches readers of counts and of the sketch together.
    Until then they see the state as it was. Batches and snapshots that are not on
    the list, because they came later or can't be merged, are still read beside the
    compaction and go into the next one. ``own_snapshot`` names a snapshot made
    from this compaction, so that it is never added to it.
    """
    before = store.last_committed_batch(COMPACTED)
    version, attempt = next_batch_id(store, COMPACTED), store.new_attempt()
    # What is folded is fixed here: a batch committed while this runs is not in these two tables.
    counts = count_batches(store, partial_counts)
    deltas = store.not_compacted(store.sketch_deltas(width, depth, SKETCH), SKETCH, "batch_id", before)
    cells = deltas.select(F.lit(SKETCH).alias("source"), F.col("batch_id").alias("id"), "row_idx", "bucket", "cnt")
    if snapshots is not None:
        saved = load_snapshots(store.not_compacted(snapshots, SNAPSHOTS, "snapshot_id", before))
        saved = saved.where((F.col("width") == width) & (F.col("depth") == depth))
        cells = cells.unionByName(
            saved.select(F.lit(SNAPSHOTS).alias("source"), F.col("snapshot_id").alias("id"), "row_idx", "bucket", "cnt"))
    counts, cells = materialize(counts), materialize(cells)

    held = counts.select("source", F.col("batch_id").alias("id")).unionByName(cells.select("source", "id")).distinct()
    if own_snapshot is not None:
        held = held.unionByName(store.spark.createDataFrame([(SNAPSHOTS, own_snapshot)], "source string, id bigint"))
    counts, cells = counts.select("item", "cnt"), cells.select("row_idx", "bucket", "cnt")
    if before is not None:
        def earlier(table: str) -> DataFrame:
            return store.committed(table, COMPACTED).where(F.col("batch_id") == before)

        held = held.unionByName(earlier(CONTENTS).select("source", "id"))
        counts = counts.unionByName(earlier(PARTIAL_COUNTS).select("item", "cnt"))
        cells = cells.unionByName(store.sketch_deltas(width, depth, COMPACTED).where(F.col("batch_id") == before)
                                  .select("row_idx", "bucket", "cnt"))
    store.write(held, CONTENTS, COMPACTED, version, attempt)
    store.write(merge_counts(counts).withColumn("written_at", F.current_timestamp()), PARTIAL_COUNTS, COMPACTED, version, attempt)
    store.write(merge_sketches(cells).withColumns({"width": F.lit(width), "depth": F.lit(depth)}),
                SKETCH_TABLE, COMPACTED, version, attempt)
    store.commit(COMPACTED, version, attempt)
    return version


def has_sketch(store: StateStore, snapshots: DataFrame | None, width: int, depth: int) -> bool:
    """Whether there is anything to restore: a run's sketch, or an accepted snapshot of these dimensions."""
    if store.last_committed_batch(SKETCH) is not None:
        return True
    held = store.committed(CONTENTS, COMPACTED).where(F.col("source") == SNAPSHOTS)
    usable = (F.col("width") == width) & (F.col("depth") == depth) & F.col("accepted")
    return not held.isEmpty() or (snapshots is not None and not validate_snapshots(snapshots).where(usable).isEmpty())


def store_candidates(store: StateStore, event_files: DataFrame, entries: DataFrame) -> None:
    """Store the items of live valid files that either ledger in ``entries`` names, each file once.

    Sketch runs store the items of their own files. This covers files consumed by
    others, so that boards need the raw log of no file twice.
    """
    n, attempt = next_batch_id(store, CANDIDATES), store.new_attempt()
    known = store.ledger().where(F.col("consumer").isin(SKETCH, CANDIDATES)).select("file_name")

    def new(files: DataFrame) -> DataFrame:
        return consumed_by_any(files, entries).join(known, "file_name", "left_anti")

    if new(scan_live_log(event_files).select("file_name")).isEmpty():
        return
    decoded = materialize(new(decoded_log(event_files)).select("file_name", "item", "reason"))
    store.write(decoded.where(F.col("reason").isNull()).select("item").distinct(), CANDIDATES, CANDIDATES, n, attempt)
    store.write(decoded.select("file_name"), LEDGER, CANDIDATES, n, attempt)
    store.commit(CANDIDATES, n, attempt)


def stored_candidates(store: StateStore) -> DataFrame:
    """``item``: distinct items of every committed run, archive move and consumed file stored here; streams keep their own."""
    return store.committed(CANDIDATES).where(~F.col("consumer").startswith("stream-")).select("item").distinct()


def quarantined(store: StateStore) -> DataFrame:
    """``file_name, reason, payload`` of every quarantined file."""
    return store.quarantined()


def backfill_archive(event_files: DataFrame, store: StateStore) -> DataFrame:
    """Count the archive and the live log as two batches; ``item, archived_cnt, live_cnt, cnt``.

    Both batches go through the exact consumer's store, so both accumulate on
    the exact board: the archive as one batch, the live log as the next. Files
    that earlier exact runs have counted are left out.
    """
    ids = {}
    counted = store.ledger(EXACT).where(F.col("batch_id") < next_batch_id(store, EXACT)).select("file_name").distinct()
    for folder in (ARCHIVE, LIVE):
        n, attempt = next_batch_id(store, EXACT), store.new_attempt()
        decoded = decoded_log(event_files, (folder,)).join(counted, "file_name", "left_anti")
        valid = store.write(decoded.where(F.col("reason").isNull()).select("file_name", "item"), STAGED, EXACT, n,
                            attempt)
        store.write(exact_counts(valid).withColumn("written_at", F.current_timestamp()), PARTIAL_COUNTS, EXACT, n,
                    attempt)
        store.write(valid.select("file_name"), LEDGER, EXACT, n, attempt)
        store.commit(EXACT, n, attempt)
        ids[folder] = n
    stored = store.committed(PARTIAL_COUNTS, EXACT).where(F.col("item").isNotNull())
    return stored.groupBy("item").agg(
        F.sum(F.when(F.col("batch_id") == ids[ARCHIVE], F.col("cnt")).otherwise(0)).cast("bigint").alias("archived_cnt"),
        F.sum(F.when(F.col("batch_id") == ids[LIVE], F.col("cnt")).otherwise(0)).cast("bigint").alias("live_cnt"),
    ).withColumn("cnt", F.col("archived_cnt") + F.col("live_cnt"))


def envelope(df: DataFrame, item: str = "item", event_type: str = "event_type",
             message_id: str | None = None, ts: str | None = None) -> DataFrame:
    """``message_id, item, event_type, ts`` for rows of any table.

    Without ``message_id`` or ``ts`` columns, a random version-4 UUID and the
    query's current epoch second (one value per query) are used.
    """
    mid = F.col(message_id).cast("string") if message_id else F.expr("uuid()")
    when = F.col(ts).cast("bigint") if ts else F.unix_seconds(F.current_timestamp())
    return df.select(
        mid.alias("message_id"),
        F.col(item).cast("string").alias("item"),
        F.coalesce(F.col(event_type), F.lit(DEFAULT_EVENT_TYPE)).alias("event_type"),
        when.alias("ts"),
    )


def epoch_seconds_utc(ts_ntz: str) -> F.Column:
    """Whole epoch seconds, rounded down, of a ``timestamp_ntz`` read as UTC."""
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts_ntz}`)").cast("bigint")
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def payload_json(events: DataFrame) -> F.Column:
    """The published JSON object of an enveloped event."""
    return F.to_json(F.struct(
        F.col("message_id"), F.col("item").alias("event_id"), F.col("event_type"), F.col("ts").alias("timestamp")
    ))


def append_json_log(enveloped: DataFrame, log_dir: str) -> None:
    """Append enveloped events to a log folder as JSON lines; existing files are never touched."""
    enveloped.select(
        "message_id", F.col("item").alias("event_id"), "event_type", F.col("ts").alias("timestamp")
    ).write.mode("append").option("ignoreNullFields", "false").json(log_dir)


def read_json_log_events(spark: SparkSession, log_dir: str) -> DataFrame:
    """Valid events of a JSON-lines log folder as ``message_id, item, event_type, ts``."""
    decoded = decode_events(read_json_dir(spark, log_dir, one_event_per_file=False))
    return decoded.where(F.col("reason").isNull()).select(
        "message_id", "item", "event_type", F.col("event_ts_seconds").alias("ts")
    )


def publish_requests_to_log(requests: DataFrame, log_root: str) -> DataFrame:
    """Publish each request as one event file in the live log table at ``log_root``.

    The ids and the publish time are drawn once: the published rows are
    written to ``<log_root>/published`` first and everything else is read
    back from there, so a retried task cannot change them. The log itself is
    ``<log_root>/event_files`` with one row per file, appended, never
    overwritten. Returns ``request_id, message_id, file_name, item,
    event_type, ts, payload``.
    """
    spark = requests.sparkSession
    run = spark.range(1).select(F.expr("uuid()").alias("r")).first()[0]
    published = requests.select("request_id", "item", "event_type").select(
        "request_id", F.expr("uuid()").alias("message_id"), F.col("item").cast("string").alias("item"),
        F.coalesce(F.col("event_type"), F.lit(DEFAULT_EVENT_TYPE)).alias("event_type"),
        F.unix_seconds(F.current_timestamp()).alias("ts"),
    )
    published = published.withColumn("file_name", F.concat("message_id", F.lit(JSON_SUFFIX)))
    published = published.withColumn("payload", payload_json(published))
    out = f"{log_root.rstrip('/')}/published/run={run}"
    published.select("request_id", "message_id", "file_name", "item", "event_type", "ts", "payload") \
        .write.mode("errorifexists").parquet(out)
    done = spark.read.parquet(out)
    done.select(
        "file_name", F.lit(LIVE).alias("folder"), "payload", F.timestamp_seconds("ts").alias("landed_at")
    ).write.mode("append").parquet(f"{log_root.rstrip('/')}/event_files")
    return done


def read_log_table(spark: SparkSession, log_root: str) -> DataFrame:
    """The event-files table of a log written by :func:`publish_requests_to_log`."""
    return spark.read.parquet(f"{log_root.rstrip('/')}/event_files")


def merged_counts(store: StateStore, base_partial_counts: DataFrame | None = None) -> DataFrame:
    """``item, cnt``: the exact board's totals over every stored batch."""
    return merge_counts(stored_partial_counts(store, base_partial_counts))


def compact_sketch(store: StateStore, snapshots: DataFrame | None, out_dir: str, width: int = DEFAULT_WIDTH,
                   depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Compact the store with these snapshots and write the sketch as one dense snapshot at ``out_dir``.

    The result has the snapshot table's shape (``snapshot_id, shard, width,
    depth, saved_at, state``) and is written to a new location. Later runs go on
    from the compacted sketch and count nothing twice, whichever snapshots they
    are given, this one included. The dense form is bounded by ``width * depth``
    whatever the history.
    """
    spark = store.spark
    own_id = uuid.uuid4().int >> 65  # 63 bits, a positive bigint
    version = compact(store, None, snapshots, width, depth, own_id)
    cells = store.sketch_deltas(width, depth, COMPACTED).where(F.col("batch_id") == version)
    dense = dense_sketch(spark, cells.select("row_idx", "bucket", "cnt"), width, depth)
    row = dense.select(
        F.lit(own_id).cast("bigint").alias("snapshot_id"), F.lit("compacted").alias("shard"),
        "width", "depth", F.current_timestamp().alias("saved_at"), "state",
    )
    row.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)

"""Incremental state kept as Parquet tables under one root folder.

Layout: every table is split by consumer, batch id and attempt::

    <root>/<table>/consumer=C/batch_id=N/attempt=A/   the rows of one write
    <root>/commits/                                   consumer, batch_id, attempt, committed_at

Tables: ``partial_counts`` (item, cnt, written_at), ``sketch`` (row_idx,
bucket, cnt, width, depth), ``candidates`` (item), ``rejects`` (file_name,
reason, payload), ``ledger`` (file_name), ``staged`` (a run's frozen input),
``contents`` (source, id: what a compaction stands for), ``archived`` (file_name, payload,
landed_at, by landed_day), ``range_cells`` (block, row_idx, bucket, cnt, width,
depth) and ``range_items`` (block, item, cnt), both by level; ``repaired_counts``
and ``removed_counts`` (batches of counts as they are after a repair, and the rows
it took out); ``charts`` and ``revisions`` (daily boards as first published, and
what changed since); ``scores`` (item, score, held_at, half_life); ``signed_sketch``
(as ``sketch``, but with signs) and ``heavy_items`` (item, cnt, counters).

Nothing is ever overwritten or deleted. Each write goes to a fresh attempt
folder, and a run appends its commit row last. Readers keep, for every
consumer and batch id, only the most recently committed attempt, so a
half-written run is invisible, a run redone after a crash replaces it, and a
replayed micro-batch that rewrites the same rows counts once.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PARTIAL_COUNTS = "partial_counts"
SKETCH = "sketch"
CANDIDATES = "candidates"
REJECTS = "rejects"
LEDGER = "ledger"
STAGED = "staged"
CONTENTS = "contents"
ARCHIVED = "archived"
RANGE_CELLS = "range_cells"
RANGE_ITEMS = "range_items"
REPAIRED_COUNTS = "repaired_counts"
REMOVED_COUNTS = "removed_counts"
CHARTS = "charts"
REVISIONS = "revisions"
SCORES = "scores"
SIGNED_SKETCH = "signed_sketch"
HEAVY_ITEMS = "heavy_items"
COMMITS = "commits"

#: The consumer name under which compactions are stored; their batch ids are versions.
COMPACTED = "compacted"
#: The consumer name under which repairs of stored counts are kept.
REPAIRED = "repaired"

_KEYS = [
    StructField("consumer", StringType()),
    StructField("batch_id", LongType()),
    StructField("attempt", StringType()),
]

SCHEMAS = {
    PARTIAL_COUNTS: StructType([
        StructField("item", StringType()), StructField("cnt", LongType()), StructField("written_at", TimestampType()),
        *_KEYS,
    ]),
    SKETCH: StructType([
        StructField("row_idx", IntegerType()), StructField("bucket", IntegerType()), StructField("cnt", LongType()),
        StructField("width", IntegerType()), StructField("depth", IntegerType()), *_KEYS,
    ]),
    CANDIDATES: StructType([StructField("item", StringType()), *_KEYS]),
    REJECTS: StructType([
        StructField("file_name", StringType()), StructField("reason", StringType()),
        StructField("payload", StringType()), *_KEYS,
    ]),
    LEDGER: StructType([StructField("file_name", StringType()), *_KEYS]),
    STAGED: StructType([
        StructField("file_name", StringType()), StructField("item", StringType()),
        StructField("reason", StringType()), StructField("payload", StringType()), *_KEYS,
    ]),
    CONTENTS: StructType([StructField("source", StringType()), StructField("id", LongType()), *_KEYS]),
    ARCHIVED: StructType([
        StructField("file_name", StringType()), StructField("payload", StringType()),
        StructField("landed_at", TimestampType()), *_KEYS, StructField("landed_day", DateType()),
    ]),
    RANGE_CELLS: StructType([
        StructField("block", LongType()), StructField("row_idx", IntegerType()), StructField("bucket", IntegerType()),
        StructField("cnt", LongType()), StructField("width", IntegerType()), StructField("depth", IntegerType()), *_KEYS,
        StructField("level", IntegerType()),
    ]),
    RANGE_ITEMS: StructType([
        StructField("block", LongType()), StructField("item", StringType()), StructField("cnt", LongType()), *_KEYS,
        StructField("level", IntegerType()),
    ]),
    REPAIRED_COUNTS: StructType([
        StructField("source", StringType()), StructField("id", LongType()), StructField("item", StringType()),
        StructField("cnt", LongType()), *_KEYS,
    ]),
    REMOVED_COUNTS: StructType([
        StructField("source", StringType()), StructField("id", LongType()), StructField("item", StringType()),
        StructField("cnt", LongType()), StructField("copies", LongType()), StructField("replay_of", LongType()), *_KEYS,
    ]),
    CHARTS: StructType([
        StructField("event_day", DateType()), StructField("rank", IntegerType()), StructField("item", StringType()),
        StructField("cnt", LongType()), StructField("k", IntegerType()), *_KEYS,
    ]),
    REVISIONS: StructType([
        StructField("event_day", DateType()), StructField("item", StringType()), StructField("first_rank", IntegerType()),
        StructField("final_rank", IntegerType()), StructField("first_cnt", LongType()), StructField("final_cnt", LongType()),
        *_KEYS,
    ]),
    SCORES: StructType([
        StructField("item", StringType()), StructField("score", DoubleType()), StructField("held_at", LongType()),
        StructField("half_life", DoubleType()), *_KEYS,
    ]),
    HEAVY_ITEMS: StructType([
        StructField("item", StringType()), StructField("cnt", LongType()), StructField("counters", IntegerType()), *_KEYS,
    ]),
    COMMITS: StructType([*_KEYS, StructField("committed_at", TimestampType())]),
}
SCHEMAS[SIGNED_SKETCH] = SCHEMAS[SKETCH]


class StateStore:
    """Batch-keyed Parquet tables under ``root`` (a shared, durable folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def new_attempt() -> str:
        """A fresh attempt id; the leading letter keeps it a string in partition discovery."""
        return "a" + uuid.uuid4().hex

    def path(self, table: str, consumer: str | None = None, batch_id: int | None = None,
             attempt: str | None = None) -> str:
        parts = [self.root, table]
        if consumer is not None:
            parts.append(f"consumer={consumer}")
            if batch_id is not None:
                parts.append(f"batch_id={int(batch_id)}")
                if attempt is not None:
                    parts.append(f"attempt={attempt}")
        return "/".join(parts)

    def read_all(self, table: str) -> DataFrame:
        """Every attempt of a table, committed or not; a missing table reads as empty."""
        schema = SCHEMAS[table]
        try:
            return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(self.path(table))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def write(self, df: DataFrame, table: str, consumer: str, batch_id: int, attempt: str,
              partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write one attempt of one batch into its own new folder and return it read back."""
        keys = [c for c in ("consumer", "batch_id", "attempt") if c in df.columns]
        path = self.path(table, consumer, batch_id, attempt)
        df.drop(*keys).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, consumer: str, batch_id: int, attempt: str) -> None:
        """Append the commit row of one attempt; written last, it makes the attempt visible."""
        row = self.spark.createDataFrame(
            [(consumer, int(batch_id), attempt)], "consumer string, batch_id bigint, attempt string"
        ).withColumn("committed_at", F.current_timestamp())
        row.coalesce(1).write.mode("append").parquet(self.path(COMMITS))

    def commits(self, consumer: str | None = None) -> DataFrame:
        """``consumer, batch_id, attempt``: the latest committed attempt of every batch."""
        c = self.read_all(COMMITS)
        if consumer is not None:
            c = c.where(F.col("consumer") == F.lit(consumer))
        return c.groupBy("consumer", "batch_id").agg(F.max_by("attempt", "committed_at").alias("attempt"))

    def committed(self, table: str, consumer: str | None = None) -> DataFrame:
        """Rows of ``table`` from committed attempts only (one attempt per batch)."""
        return self.read_all(table).join(self.commits(consumer), ["consumer", "batch_id", "attempt"], "left_semi")

    def ledger(self, consumer: str | None = None) -> DataFrame:
        """``consumer, file_name, batch_id`` entries of committed runs against this store."""
        return self.committed(LEDGER, consumer).select("consumer", "file_name", "batch_id")

    def last_committed_batch(self, consumer: str) -> int | None:
        """Largest committed batch id of a consumer, or None; one scalar aggregate over the commits."""
        return self.commits(consumer).agg(F.max("batch_id")).first()[0]

    def not_compacted(self, df: DataFrame, source: str, id_column: str, version: int | None) -> DataFrame:
        """Rows of batches or snapshots of ``source`` that compaction ``version`` does not stand for."""
        if version is None:
            return df
        held = self.committed(CONTENTS, COMPACTED).where((F.col("batch_id") == version) & (F.col("source") == source))
        return df.join(held.select(F.col("id").alias(id_column)), id_column, "left_anti")

    def write_rejects(self, rejects: DataFrame, consumer: str, batch_id: int, attempt: str) -> None:
        """Quarantine files that no other batch has quarantined, so each reject is stored once.

        Earlier attempts of the same batch don't count: this one replaces them.
        """
        same_batch = (F.col("consumer") == consumer) & (F.col("batch_id") == int(batch_id))
        known = self.committed(REJECTS).where(~same_batch).select("file_name")
        fresh = rejects.select("file_name", "reason", "payload").join(known, "file_name", "left_anti")
        self.write(fresh, REJECTS, consumer, batch_id, attempt)

    def quarantined(self) -> DataFrame:
        """``file_name, reason, payload`` of every committed reject, each file once."""
        return self.committed(REJECTS).select("file_name", "reason", "payload").dropDuplicates(["file_name"])

    def sketch_deltas(self, width: int, depth: int, consumer: str | None = None) -> DataFrame:
        """Committed sketch deltas, all of which must have these dimensions.

        Deltas of other dimensions can't be added, and leaving them out would lose
        events that the ledger has as consumed, so they are an error.
        """
        deltas = self.committed(SKETCH, consumer)
        other = deltas.where((F.col("width") != width) | (F.col("depth") != depth)).select("width", "depth").first()
        if other is not None:
            raise ValueError(f"the store holds a sketch of {other.width} x {other.depth}, not {width} x {depth}")
        return deltas

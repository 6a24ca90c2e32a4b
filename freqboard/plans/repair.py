"""Repairing stored counts after crashes that made batches or rows count twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqboard.operators.counts import merge_counts
from freqboard.operators.quality import batch_replays
from freqboard.plans import runs
from freqboard.plans.state_queries import BATCH_REPLAY_CHECK_SQL
from freqboard.session import materialize, new_work_dir
from freqboard.sources.store import CONTENTS, REMOVED_COUNTS, REPAIRED, REPAIRED_COUNTS, StateStore
from freqboard.sources.tables import read_table


def repair_counts(store: StateStore, partial_counts: DataFrame | None = None) -> bool:
    """Take batches stored again and rows stored twice out of the stored counts; returns whether there were any.

    ``partial_counts`` is state from outside the store, as for exact runs. Only damaged
    batches are written again, under their own ids; one commit switches readers to all
    of them. What was taken out is kept in ``removed_counts``. Later runs and
    compactions go on from the repaired batches. Compacted batches have lost their
    ids and can't be repaired, so repair before compacting.
    """
    rows = runs.count_batches(store, partial_counts).groupBy("source", "batch_id", "item", "cnt")
    rows = materialize(rows.agg(F.count(F.lit(1)).alias("copies")))
    checked = materialize(rows.join(batch_replays(rows), "batch_id", "left"))
    damaged = checked.where((F.col("copies") > 1) | F.col("replay_of").isNotNull()).select("source", "batch_id").distinct()
    damaged = materialize(damaged)
    if damaged.isEmpty():
        return False
    checked = checked.join(damaged, ["source", "batch_id"], "left_semi").withColumnRenamed("batch_id", "id")
    version, attempt = runs.next_batch_id(store, REPAIRED), store.new_attempt()
    kept = checked.where(F.col("replay_of").isNull())
    surplus = F.when(F.col("replay_of").isNull(), F.col("copies") - 1).otherwise(F.col("copies"))
    store.write(damaged.withColumnRenamed("batch_id", "id"), CONTENTS, REPAIRED, version, attempt)
    store.write(kept.select("source", "id", "item", "cnt"), REPAIRED_COUNTS, REPAIRED, version, attempt)
    store.write(checked.withColumn("copies", surplus).where("copies > 0"), REMOVED_COUNTS, REPAIRED, version, attempt)
    store.commit(REPAIRED, version, attempt)
    return True


def counts_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item, stored_cnt, cnt``: each item's stored count before and after the repair."""
    store = StateStore(spark, new_work_dir(spark, "repair"))
    history = read_table(spark, tables_dir, "partial_counts")
    repair_counts(store, history)
    before = merge_counts(history).withColumnRenamed("cnt", "stored_cnt")
    return before.join(runs.merged_counts(store, history), "item", "left").select("item", "stored_cnt", "cnt")


# Reference SQL (DuckDB) stating what the query above returns ----------------------------------

COUNTS_REPAIR_SQL = f"""
WITH replays AS ({BATCH_REPLAY_CHECK_SQL}),
kept AS (
  SELECT DISTINCT batch_id, item, cnt FROM partial_counts WHERE batch_id NOT IN (SELECT batch_id FROM replays)
),
repaired AS (SELECT item, CAST(sum(cnt) AS BIGINT) AS cnt FROM kept GROUP BY item)
SELECT item, CAST(sum(p.cnt) AS BIGINT) AS stored_cnt, any_value(r.cnt) AS cnt
FROM partial_counts p LEFT JOIN repaired r USING (item) WHERE item IS NOT NULL GROUP BY item"""

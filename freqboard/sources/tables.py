"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: State that earlier runs may not have written yet; without it, these tables are empty.
STATE_SCHEMAS = {
    "partial_counts": "batch_id bigint, item string, cnt bigint, written_at timestamp",
    "sketch_snapshots": "snapshot_id bigint, shard string, width int, depth int, saved_at timestamp, state string",
    "ingest_ledger": "entry_id bigint, consumer string, line_no bigint, line string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``{tables_dir}/{name}.parquet`` as a DataFrame; Spark prunes columns and pushes filters.

    A missing state table is empty; any other missing table is an error.
    """
    try:
        return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    except AnalysisException as error:
        if name in STATE_SCHEMAS and error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], STATE_SCHEMAS[name])
        raise


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it yields fewer partitions than cores.

    A large input arrives as many files and row groups and is returned
    unchanged. A table stored as a single row group would otherwise be
    decoded by one task, so it is redistributed round-robin first. Use it
    before CPU-heavy per-row work such as JSON decoding or text splitting.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df

"""Readers for state kept as plain files: count arrays, text ledgers, dense sketch JSON.

Each reader turns a folder of such files into the table shape the rest of the
library uses, so existing state can be carried over without conversion scripts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freqboard.sources.event_log import file_name_of_row
from freqboard.sources.ledger import strip_ws


def read_count_arrays(spark: SparkSession, folder: str, pattern: str = "batch_*.json") -> DataFrame:
    """``batch_file, item, cnt``: JSON arrays of ``{"event_id", "count"}`` objects, one array per file.

    Files are matched with ``pathGlobFilter`` (a name may contain braces,
    which a path glob would misread). Each file is read whole, so an array may
    span lines; a file that is not such an array gives no rows.
    """
    raw = spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True)
    parsed = raw.select(
        file_name_of_row().alias("batch_file"),
        F.from_json("value", "array<struct<event_id:string,count:bigint>>",
                    {"allowSingleQuotes": "false"}).alias("rows"),
    )
    return parsed.select("batch_file", F.inline_outer("rows")).where(F.col("count").isNotNull()).select(
        "batch_file", F.col("event_id").alias("item"), F.col("count").alias("cnt")
    )


def read_text_ledger(spark: SparkSession, path: str, consumer: str) -> DataFrame:
    """``consumer, file_name``: a ledger file with one consumed name per line, as a set."""
    lines = spark.read.text(path)
    names = lines.select(strip_ws(F.col("value")).alias("file_name")).where(F.length("file_name") > 0)
    return names.distinct().select(F.lit(consumer).alias("consumer"), "file_name")


def read_dense_sketch_files(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Sketch files holding a dense JSON matrix as snapshot rows with no declared dimensions.

    ``snapshot_id`` numbers the files in name order; ``width`` and ``depth``
    are null, so validation applies the legacy 1000 x 5 rule. Numbering is a
    window over the file list, one row per file, never over the cells.
    """
    raw = spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True)
    named = raw.select(file_name_of_row().alias("shard"), F.col("value").alias("state"))
    return named.select(
        F.dense_rank().over(Window.orderBy("shard")).cast("bigint").alias("snapshot_id"),
        "shard",
        F.lit(None).cast("int").alias("width"),
        F.lit(None).cast("int").alias("depth"),
        "state",
    )

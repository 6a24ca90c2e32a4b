"""The event log: scanning it, decoding it, writing to it.

The log is a table with one row per published file: ``file_name``,
``folder`` (``live`` for the log directory, ``processed`` for its archive
subdirectory), ``payload`` (the file's whole text) and ``landed_at``. A raw
directory of JSON files reads into the same shape with :func:`read_json_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqboard.functions.decode import decode_events

LIVE = "live"
ARCHIVE = "processed"
JSON_SUFFIX = ".json"

EVENT_FILE_COLUMNS = ("file_name", "folder", "payload", "landed_at")


def scan_folder(event_files: DataFrame, folder: str = LIVE) -> DataFrame:
    """Files directly in one folder whose name ends in ``.json`` (case-sensitive).

    Both predicates reach the Parquet scan; the archive subdirectory is a
    different folder and is not read by a scan of the live log.
    """
    return event_files.where(
        (F.col("folder") == F.lit(folder)) & F.col("file_name").endswith(JSON_SUFFIX)
    )


def scan_live_log(event_files: DataFrame) -> DataFrame:
    """``file_name, payload, landed_at`` of every scanned live file, unchanged."""
    return scan_folder(event_files, LIVE).select("file_name", "payload", "landed_at")


def decoded_log(event_files: DataFrame, folders: tuple[str, ...] = (LIVE,)) -> DataFrame:
    """Every scanned file of the given folders with its decoded columns and reject reason."""
    scanned = event_files.where(
        F.col("folder").isin(*folders) & F.col("file_name").endswith(JSON_SUFFIX)
    ).select("file_name", "folder", "payload", "landed_at")
    return decode_events(scanned)


def valid_events(event_files: DataFrame, folders: tuple[str, ...] = (LIVE,)) -> DataFrame:
    """Valid events: ``file_name, folder, landed_at, item, message_id, event_type, event_ts, event_ts_seconds``.

    One row per valid file; a payload repeated under two names gives two rows.
    """
    return decoded_log(event_files, folders).where(F.col("reason").isNull()).select(
        "file_name", "folder", "landed_at", "item", "message_id", "event_type", "event_ts", "event_ts_seconds"
    )


def rejected_files(event_files: DataFrame, folders: tuple[str, ...] = (LIVE,)) -> DataFrame:
    """``file_name, reason, payload`` of every scanned file that is not a valid event."""
    return decoded_log(event_files, folders).where(F.col("reason").isNotNull()).select(
        "file_name", "reason", "payload"
    )


def file_name_of_row() -> F.Column:
    """The name of the file a row was read from, as written on disk.

    Spark reports the name URL-encoded; a literal ``+`` is protected before
    decoding so it does not turn into a space.
    """
    raw = F.col("_metadata.file_name")
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def read_json_dir(spark: SparkSession, path: str, one_event_per_file: bool = True) -> DataFrame:
    """Read a directory of ``*.json`` files into the event-files shape.

    Only files directly in ``path`` are read (no recursion into an archive
    subdirectory). With ``one_event_per_file`` each file is one payload, as
    published one message per file; otherwise each line is a payload, as
    Spark's JSON writer lays out appended events.
    """
    reader = spark.read.option("pathGlobFilter", "*" + JSON_SUFFIX).option("recursiveFileLookup", "false")
    df = reader.text(path, wholetext=one_event_per_file)
    return df.select(
        file_name_of_row().alias("file_name"),
        F.lit(LIVE).alias("folder"),
        F.col("value").alias("payload"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )

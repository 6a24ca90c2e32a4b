"""Ledgers of consumed files, one per consumer (``exact`` and ``sketch``).

A ledger line names one consumed file. Lines are stripped of white space at
both ends (as Python's ``str.strip`` does: ASCII white space, the C0 separator
characters and every Unicode space separator); blank lines match nothing and
repeated lines count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = "exact"
SKETCH = "sketch"
CONSUMERS = (EXACT, SKETCH)

# Characters Python's str.isspace() accepts: \s, the separators U+001C..U+001F,
# NEXT LINE (U+0085) and the Unicode separator categories (\p{Z}).
_SPACE_CLASS = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"
_STRIP_PATTERN = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+\z"


def strip_ws(c: Column) -> Column:
    """Strip white space from both ends of a string column."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def ledger_lines(ingest_ledger: DataFrame) -> DataFrame:
    """``consumer, file_name, line_no`` per non-blank ledger line, stripped."""
    return (
        ingest_ledger.select("consumer", strip_ws(F.col("line")).alias("file_name"), "line_no")
        .where(F.length("file_name") > 0)
    )


def ledger_entries(ingest_ledger: DataFrame) -> DataFrame:
    """``consumer, file_name``: each consumer's ledger as a set of names."""
    return ledger_lines(ingest_ledger).select("consumer", "file_name").distinct()


def normalize_ledger(ingest_ledger: DataFrame) -> DataFrame:
    """``consumer, file_name, copies, first_line_no``: the clean set with how often each name was logged."""
    return ledger_lines(ingest_ledger).groupBy("consumer", "file_name").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no")
    )


def consumer_entries(entries: DataFrame, consumer: str) -> DataFrame:
    """``file_name`` of one consumer's ledger."""
    return entries.where(F.col("consumer") == F.lit(consumer)).select("file_name")


def ledger_union(entries: DataFrame) -> DataFrame:
    """``file_name``: every name consumed by either consumer; a missing ledger is empty."""
    return entries.where(F.col("consumer").isin(*CONSUMERS)).select("file_name").distinct()


def unconsumed(files: DataFrame, entries: DataFrame, consumer: str) -> DataFrame:
    """Rows of ``files`` whose ``file_name`` is not in the consumer's ledger (anti join).

    Both sides grow with the log, so the planner picks the join strategy from
    their sizes rather than being told to broadcast.
    """
    return files.join(consumer_entries(entries, consumer), "file_name", "left_anti")


def consumed_by_any(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Rows of ``files`` named in either ledger (semi join); a file in both gives one row."""
    return files.join(ledger_union(entries), "file_name", "left_semi")

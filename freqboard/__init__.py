"""freqboard: frequent-item boards on Spark.

The library answers "which K items occur most often in an event log?" two ways:
exactly, from per-run partial counts that accumulate, and approximately, from a
mergeable Count-Min sketch. Around those it offers event decoding and
validation, ledgers of consumed files for restart-safe incremental runs,
weighted sketch updates, sketch snapshots, and Structured Streaming jobs.

Every operator takes and returns DataFrames and is built from Spark SQL
built-ins, so Catalyst plans it and the work stays in the JVM.
"""

__version__ = "0.1.0"

"""Intermediate tables in the shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from freqboard.session import new_work_dir


def vocabulary_path(path: str | None, file_name: str) -> str:
    """``path``, or ``file_name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps start from the stored rows: a lost executor costs no earlier
    step, and joins are planned with plain exchanges, whose large partitions
    adaptive execution can split.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

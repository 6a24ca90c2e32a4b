"""From raw documents to training tokens: each stage works on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freqboard.llm.byte_pairs import encode_texts, read_definition
from freqboard.llm.decontamination import benchmark_leaks
from freqboard.llm.near_duplicates import near_duplicates
from freqboard.llm.quality import graded_documents
from freqboard.llm.tables import stored
from freqboard.llm.toxicity import toxic_documents
from freqboard.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids; rows without an id stay."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not found toxic."""
    found = toxic_documents(docs, read_table(spark, tables_dir, "labels"))
    return _without(docs, found.where("predicted = 1"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are likely to be rated as sound text."""
    found = graded_documents(docs, read_table(spark, tables_dir, "labels"))
    return _without(docs, found.where("not kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return _without(docs, benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their packed token ids in ``token_ids``."""
    return encode_texts(docs, read_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs

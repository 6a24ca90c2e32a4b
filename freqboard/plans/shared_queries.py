"""Boards over other tables: any column can stand in for the ranked item.

Users of the events table, parts of order lines (optionally weighted by
quantity) and words of documents are ranked exactly and through the sketch,
to show the sketch's behavior on very different key distributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqboard.functions.ranking import DEFAULT_K, frequency_board
from freqboard.operators.counts import exact_counts
from freqboard.operators.sketch import DEFAULT_DEPTH, DEFAULT_WIDTH, self_sketch_top_k
from freqboard.plans.sql_fragments import board_sql, self_estimates_ctes
from freqboard.sources.tables import read_table, spread

NARROW_WIDTH = 64


def exact_board(items: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """``rank, item, cnt``: exact board of a one-column ``item`` table, each row weighing one."""
    return frequency_board(exact_counts(items), k)


def sketch_board(items: DataFrame, k: int = DEFAULT_K, width: int = DEFAULT_WIDTH, depth: int = DEFAULT_DEPTH,
                 weight_col: str | None = None) -> DataFrame:
    """``rank, item, cnt``: sketch board of an ``item`` table; candidates are its distinct items."""
    return self_sketch_top_k(items, k, width, depth, weight_col)


def user_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of the events table as items; null users are left out."""
    events = read_table(spark, tables_dir, "events")
    return events.where(F.col("user_id").isNotNull()).select(F.col("user_id").cast("string").alias("item"))


def part_items(spark: SparkSession, tables_dir: str, weighted: bool = False) -> DataFrame:
    """Parts of order lines as items; with ``weighted``, the quantity truncated to a whole number."""
    li = read_table(spark, tables_dir, "lineitem")
    items = li.where(F.col("l_partkey").isNotNull()).select(
        F.col("l_partkey").cast("string").alias("item"), F.col("l_quantity")
    )
    if not weighted:
        return items.select("item")
    return items.where(F.col("l_quantity").isNotNull()).select(
        "item", F.col("l_quantity").cast("bigint").alias("weight")
    )


def word_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document: pieces between single U+0020 spaces, empty pieces dropped.

    Each document is split in its own task; tabs, new lines, punctuation,
    case and Unicode form stay inside the words.
    """
    docs = spread(read_table(spark, tables_dir, "documents").select("text"))
    words = docs.where(F.col("text").isNotNull()).select(F.explode_outer(F.split("text", " ")).alias("item"))
    return words.where(F.length("item") > 0)


def user_activity_top_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``rank, item, cnt``: users with the most events."""
    return exact_board(user_items(spark, tables_dir), k)


def user_activity_sketch_top_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                               width: int = NARROW_WIDTH, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """``rank, item, cnt``: users ranked through a narrow sketch, showing collision error."""
    return sketch_board(user_items(spark, tables_dir), k, width, depth)


def part_frequency_top_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``rank, item, cnt``: parts on the most order lines."""
    return exact_board(part_items(spark, tables_dir), k)


def part_frequency_sketch_top_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``rank, item, cnt``: parts ranked by quantity-weighted sketch estimates."""
    return sketch_board(part_items(spark, tables_dir, weighted=True), k, weight_col="weight")


def document_word_top_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``rank, item, cnt``: the most frequent words of the documents."""
    return exact_board(word_items(spark, tables_dir), k)


def document_word_sketch_top_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``rank, item, cnt``: words ranked by their estimates in the default sketch."""
    return sketch_board(word_items(spark, tables_dir), k)


# Reference SQL (DuckDB) stating what the queries above return ---------------------------------

_USERS = "users AS (SELECT CAST(user_id AS VARCHAR) AS item FROM events WHERE user_id IS NOT NULL)"
_PARTS = "parts AS (SELECT CAST(l_partkey AS VARCHAR) AS item FROM lineitem WHERE l_partkey IS NOT NULL)"
_WEIGHTED_PARTS = """weighted AS (
  SELECT CAST(l_partkey AS VARCHAR) AS item, CAST(trunc(l_quantity) AS BIGINT) AS w FROM lineitem
  WHERE l_partkey IS NOT NULL AND l_quantity IS NOT NULL
)"""
_WORDS = """words AS (
  SELECT w AS item FROM (SELECT unnest(string_split(text, ' ')) AS w FROM documents WHERE text IS NOT NULL)
  WHERE length(w) > 0
)"""


def _exact(source_cte: str, source: str) -> str:
    return f"WITH {source_cte}, c AS (SELECT item, count(*) AS cnt FROM {source} GROUP BY item) {board_sql('c')}"


def _sketch(source_cte: str, totals: str, width: int = DEFAULT_WIDTH) -> str:
    return f"WITH {source_cte}, totals AS ({totals}), {self_estimates_ctes('totals', width=width)[1:]} " + board_sql(
        "est", "estimate"
    )


USER_ACTIVITY_TOP_K_SQL = _exact(_USERS, "users")
USER_ACTIVITY_SKETCH_TOP_K_SQL = _sketch(_USERS, "SELECT item, count(*) AS cnt FROM users GROUP BY item", NARROW_WIDTH)
PART_FREQUENCY_TOP_K_SQL = _exact(_PARTS, "parts")
PART_FREQUENCY_SKETCH_TOP_K_SQL = _sketch(_WEIGHTED_PARTS, "SELECT item, sum(w) AS cnt FROM weighted GROUP BY item")
DOCUMENT_WORD_TOP_K_SQL = _exact(_WORDS, "words")
DOCUMENT_WORD_SKETCH_TOP_K_SQL = _sketch(_WORDS, "SELECT item, count(*) AS cnt FROM words GROUP BY item")

"""Shards of equal row counts along a Hilbert curve through several metadata columns.

Each column is quantised by its own quantiles, the cells are numbered along a
Hilbert curve, and the rows in curve order are cut into runs. Neighbours on the
curve are close in every dimension, so each shard covers a small range of each
column, and a reader can skip shards by the minimum and maximum of any of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from freqboard.llm.tables import stored
from freqboard.sources.tables import read_table

#: Cells of each dimension: 2 to this power.
BITS = 6
SHARDS = 8


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve of rows of cells, each below ``2 ** bits``.

    From the highest bit down, the axes are reflected and exchanged as the curve
    turns; the bits of all axes are then interleaved and Gray-decoded.
    """
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for axis in range(len(axes)):
            inverted = (axes[axis] & high) > 0
            swapped = np.where(inverted, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] ^= np.where(inverted, low, swapped)
            if axis:
                axes[axis] ^= swapped
    index = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis >> level & 1)
    shift = 1
    while shift < bits * len(axes):
        index ^= index >> shift
        shift *= 2
    return index


def string_edges(df: DataFrame, name: str, cells: int) -> list[tuple[str, int]]:
    """``(value, cell)``: the at most ``cells`` strings at which a cell begins, so that cells hold about equal rows.

    Rows are counted by value and values dealt out by range, so that whole strings
    are compared, however long their common beginning, and only the edges collected.
    """
    counts = stored(df.select(F.col(name).alias("value")).where("value is not null").groupBy("value").count(), "values")
    dealt = stored(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "ranges")
    before, total = [], 0
    for row in dealt.groupBy("part").agg(F.sum("count").alias("rows")).orderBy("part").collect():
        before.append((row.part, total))
        total += row.rows
    if not total:
        return []
    starts = F.broadcast(df.sparkSession.createDataFrame(before, "part int, before bigint"))
    passed = F.col("before") + F.sum("count").over(Window.partitionBy("part").orderBy("value")) - F.col("count")
    placed = dealt.join(starts, "part").select("value", passed.alias("passed"))
    edges = placed.groupBy(F.expr(f"passed * {cells} div {total}").alias("cell")).agg(F.min("value").alias("value"))
    return [(row.value, row.cell) for row in edges.orderBy("cell").collect()]


def number_edges(df: DataFrame, name: str, cells: int) -> list[tuple[float, int]]:
    """``(value, cell)``: the numbers at which a cell begins."""
    numbers = df.select(F.nanvl(F.col(name).cast("double"), F.lit(None)).alias("value"))
    found = numbers.approxQuantile("value", [i / cells for i in range(1, cells)], 0.001)
    edges: dict[float, int] = {}
    for cell, value in enumerate(found, 1):
        edges.setdefault(value, cell)
    return list(edges.items())


def dimension_cell(df: DataFrame, name: str, bits: int = BITS) -> Column:
    """The cell of a column's value, from 1 in the order of its values; 0 for null and NaN."""
    text, cells = isinstance(df.schema[name].dataType, StringType), 2**bits - 1
    edges = (string_edges if text else number_edges)(df, name, cells)
    value = F.col(name) if text else F.nanvl(F.col(name).cast("double"), F.lit(None))
    if not edges:
        return F.when(value.isNull(), 0).otherwise(1)
    reached = F.size(F.filter(F.array(*[F.lit(edge) for edge, _ in edges]), lambda edge: edge <= value))
    return F.when(value.isNull(), 0).otherwise(F.array(*[F.lit(cell + 1) for cell in (0, *(cell for _, cell in edges))])[reached])


def curve_positions(df: DataFrame, dimensions: list[str], bits: int = BITS) -> Column:
    """The place of each row's cell along the curve, from quantiles over all rows."""
    @pandas_udf("bigint")
    def place(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(cells.to_numpy(), bits))

    return place(F.struct(*[dimension_cell(df, name, bits).alias(f"cell_{i}") for i, name in enumerate(dimensions)]))


def curve_shards(df: DataFrame, dimensions: list[str], ties: list[str], shards: int = SHARDS) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (the place within the shard, without gaps).

    Shards hold equal numbers of rows, or one more. ``ties`` order the rows of one
    cell and spread a cell that holds a large part of them over tasks and
    shards. Nulls form a cell of their own at the low end. Other columns are kept;
    one that is named ``shard`` or ``slot`` is an error.
    """
    if taken := {"shard", "slot"} & set(df.columns):
        raise ValueError(f"column {min(taken)} exists")
    placed = stored(df.withColumn("__curve", curve_positions(df, dimensions)), "curve")
    keys = ["__curve", *ties]
    ordered = stored(
        placed.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("slot", F.monotonically_increasing_id()),
        "ordered",
    )
    task = F.call_function("shiftright", F.col("slot"), F.lit(33))
    offsets, total = [], 0
    for row in ordered.groupBy(task.alias("task")).count().orderBy("task").collect():
        offsets.append((row.task, total))
        total += row["count"]
    starts = df.sparkSession.createDataFrame(offsets, "__task bigint, __before bigint")
    position = F.col("__before") + F.col("slot").bitwiseAND((1 << 33) - 1)
    return (
        ordered.withColumn("__task", task).join(F.broadcast(starts), "__task").withColumn("slot", position)
        .withColumn("shard", F.expr(f"cast(slot * {shards} div {max(total, 1)} as int)"))
        .withColumn("slot", F.expr(f"slot - (shard * {total}L + {shards - 1}) div {shards}"))
        .drop("__task", "__before", "__curve")
    )


def shard_ranges(sharded: DataFrame, dimensions: list[str]) -> DataFrame:
    """Rows of each shard and the least and greatest value of each dimension, for skipping shards."""
    ranges = [f(name).alias(f"{word}_{name}") for name in dimensions for f, word in ((F.min, "min"), (F.max, "max"))]
    return sharded.groupBy("shard").agg(F.count("*").alias("rows"), *ranges)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` in eight shards along language, source and size.

    ``doc_id, size, text_crc32, law, shard, slot, grown_shard``; equal texts of
    one cell stand side by side. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return curve_shards(docs, ["lang", "source", "size"], ["text_crc32", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

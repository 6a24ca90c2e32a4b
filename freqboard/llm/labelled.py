"""Folds and bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, target: Column, rows: int) -> list[tuple[str | None, int]]:
    """At most ``rows`` pairs of text and label, picked by a hash of the id so that reruns agree.

    ``target`` is computed from ``labels``; null targets and null ids are left
    out. Only ids and labels are ordered; the texts of the picked rows follow by
    a join with at most ``rows`` keys, which is small enough to broadcast.
    """
    picked = (
        labels.select("doc_id", target.cast("int").alias("target")).where("doc_id is not null and target is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "target").limit(rows)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "target")
    return [(row.text, row.target) for row in found.toLocalIterator()]

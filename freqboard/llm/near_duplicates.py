"""Near-duplicate documents by an inverted join on MinHash coordinates.

A document's words are lower-cased (A-Z) and taken between ASCII white space;
its set holds the distinct runs of five words, or the whole sequence where there
are fewer. Two documents are linked when their sets have a Jaccard similarity of
at least 0.75, and linked documents form groups.

1. Every set gets a signature of 32 MinHash coordinates. Equal sets form one
   class, so exact copies are compared once, whatever their number.
2. Classes are posted under each coordinate with its value. Similar sets agree
   on at least ``MATCHES`` of the coordinates (all but some ten in a million
   pairs at the lowest similarity, fewer above it), so they share one of the
   32 - MATCHES + 1 rarest ones of each; the commoner ones are skipped.
3. Posting lists are compared in blocks of bounded size: agreeing coordinates are
   counted, pairs below ``MATCHES`` dropped, and the rest confirmed on the full
   sets. A block yields the links that join its documents, not all pairs.
4. Links are joined into components. In lists of more than one block, members of
   different components are then compared over the blocks. Those of one component
   are joined already, so a large group of near copies costs no comparison of all
   its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqboard.llm.components import connected_components
from freqboard.llm.tables import stored
from freqboard.llm.text_arrays import batches, mix, words_of
from freqboard.sources.tables import read_table

SHINGLE_WORDS = 5
COORDINATES = 32
MATCHES = 12
SIMILARITY_PERCENT = 75
#: Members of a posting list in one block; one or two blocks are compared at once.
BLOCK_ROWS = 512

_WORD_FACTORS = [np.uint64(pow(0xD6E8FEB86659FD93, i + 1, 1 << 64)) for i in range(SHINGLE_WORDS)]
_COORDINATE_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)

SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature array<bigint>"


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    sets: list[np.ndarray] = []
    for _, run in batches([text.lower() for text in texts]):
        words = words_of(run)
        count = np.diff(words.bounds)
        left = np.repeat(words.bounds[1:], count) - np.arange(len(words.hashes))
        padded = np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
        shingles = np.zeros(len(words.hashes), np.uint64)
        for i, factor in enumerate(_WORD_FACTORS):
            shingles += np.where(left > i, padded[i : i + len(shingles)] * factor, np.uint64(0))
        shingles = mix(shingles)
        for start, n in zip(words.bounds, count, strict=False):
            sets.append(np.unique(shingles[start : start + max(min(n, 1), n - SHINGLE_WORDS + 1)]))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash coordinates of non-empty sets, one row each."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    columns = [np.minimum.reduceat(mix(flat * factor) >> np.uint64(32), starts) for factor in _COORDINATE_FACTORS]
    return np.stack(columns, axis=1).astype(np.int64)


def _sketch(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    coordinate = np.arange(COORDINATES, dtype=np.int64) << 32
    for batch in rows:
        texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
        ids = batch.column("doc_id")
        for first, run in batches(texts):
            sets = shingle_sets(run)
            full = [s for s in sets if len(s)]
            signed = iter((signatures(full) + coordinate).tolist() if full else [])
            yield pa.RecordBatch.from_arrays([
                ids.slice(first, len(run)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else None for s in sets], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets], pa.int64()),
                pa.array([next(signed) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, in slices of the shingles that occur twice."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for low in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        present = np.zeros((len(sets), 4096), np.float32)
        present[owner[part], column[part] - low] = 1
        total += present @ present.T
    return total


def links_within(ids: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Confirmed links that join the members of one posting list; at most one fewer than members."""
    size = np.array([len(s) for s in sets])
    signed = signatures(sets)
    agree = np.zeros((len(sets), len(sets)), np.int16)
    for i in range(COORDINATES):
        agree += signed[:, i, None] == signed[None, :, i]
    agree[np.tril_indices(len(sets))] = 0
    member = np.flatnonzero((agree >= MATCHES).any(axis=0) | (agree >= MATCHES).any(axis=1))
    if not len(member):
        return []
    both = shared_counts([sets[i] for i in member])
    union = size[member, None] + size[None, member] - both
    similar = (100 * both >= SIMILARITY_PERCENT * union) & (agree[np.ix_(member, member)] >= MATCHES)
    root = list(range(len(member)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for a, b in zip(*np.nonzero(similar), strict=True):
        if (x := find(a)) != (y := find(b)):
            root[x] = y
            links.append((ids[member[a]], ids[member[b]]))
    return links


def _link(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each run of rows with the same ``cell``; runs may go over batches."""
    cell, ids, sets = None, [], []
    found: list[tuple[int, int]] = []

    def give() -> pa.RecordBatch:
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for batch in rows:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for key, doc, own in zip(
            batch.column("cell").to_pylist(), batch.column("rep").to_pylist(), shingle_sets(texts), strict=True
        ):
            if key != cell:
                found += links_within(ids, sets) if len(ids) > 1 else []
                cell, ids, sets = key, [], []
            ids.append(doc)
            sets.append(own)
        yield give()
        found.clear()
    found += links_within(ids, sets) if len(ids) > 1 else []
    yield give()


def posting_lists(classes: DataFrame) -> DataFrame:
    """``rep, token, members``: the lists to compare, each with its number of members.

    A class keeps its rarest coordinates, and lists with the same members count once.
    """
    posted = classes.select("rep", F.explode("signature").alias("token"))
    shared = stored(posted.groupBy("token").agg(F.count("*").alias("lists")).where("lists > 1"), "coordinates")
    rarest = (
        posted.join(shared, "token").groupBy("rep")
        .agg(F.sort_array(F.collect_list(F.struct("lists", "token"))).alias("held"))
        .select("rep", F.explode(F.expr(
            f"slice(held, 1, greatest(0, size(held) - {MATCHES - 1}))"
        )).alias("kept")).select("rep", "kept.token")
    )
    rarest = stored(rarest, "postings")
    lists = rarest.groupBy("token").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("rep")).alias("x"), F.bit_xor(F.hash("rep")).alias("y"),
        F.min("rep").alias("least"),
    ).where("members > 1")
    lists = stored(lists.groupBy("members", "x", "y", "least").agg(F.min("token").alias("token")), "lists")
    return rarest.join(lists.select("token", "members"), "token")


def first_cells(postings: DataFrame, block_rows: int) -> DataFrame:
    """``rep, cell``: every list dealt once into blocks, differently for each list."""
    block = F.pmod(F.xxhash64("rep", "token"), F.ceil(F.col("members") / block_rows))
    return postings.select("rep", F.xxhash64("token", block).alias("cell"))


def cells_between_groups(postings: DataFrame, groups: DataFrame, block_rows: int) -> DataFrame:
    """``rep, cell``: pairs of blocks that the first cells left out and that hold different groups.

    Members of one group (``node, component``) are joined already, so they need no
    comparison. Within a list, a large group gets blocks of its own, small groups
    share blocks, and every pair of blocks but those of the same large group is a cell.
    """
    held = stored(
        postings.where(F.col("members") > block_rows).join(groups, F.col("rep") == F.col("node"), "left")
        .select("token", "rep", F.coalesce("component", "rep").alias("team")), "long_lists",
    )
    teams = held.groupBy("token", "team").agg(F.count("*").alias("n")).withColumn("large", F.col("n") > block_rows // 4)
    teams = stored(teams, "teams")
    small = teams.where("not large").groupBy("token").agg(F.sum("n").alias("rest"))
    teams = stored(teams.join(small, "token", "left"), "teams")
    placed = stored(held.join(teams, ["token", "team"]).select(
        "token", "rep", F.when(F.col("large"), F.col("team")).alias("only"), F.when(
            F.col("large"), F.xxhash64("team", F.pmod(F.xxhash64("rep"), F.ceil(F.col("n") / block_rows)))
        ).otherwise(F.pmod(F.xxhash64("team"), F.ceil(F.col("rest") / block_rows))).alias("block"),
    ), "blocks")
    blocks = placed.select("token", "only", "block").distinct()
    others = blocks.select("token", F.col("only").alias("other_only"), F.col("block").alias("other"))
    pairs = blocks.join(others, "token").where("block <= other and not (only <=> other_only and only is not null)")
    cells = pairs.select("token", F.explode(F.array_distinct(F.array("block", "other"))).alias("block"),
                         F.xxhash64("token", "block", "other").alias("cell"))
    return placed.join(cells, ["token", "block"]).select("rep", "cell")


def links_in(cells: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b``: confirmed links that join the similar members of each cell."""
    compared = cells.join(texts.withColumnRenamed("doc_id", "rep"), "rep").select("cell", "rep", "text")
    return compared.repartition("cell").sortWithinPartitions("cell").mapInArrow(_link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, ``kept`` marks the
    row that bears it. A text that is null or holds no word has an empty set and
    is linked with nothing, so it is kept. Rows with equal texts are linked. A
    null id gives a row with a null component that is kept. Other columns are
    ignored.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    sketches = stored(texts.mapInArrow(_sketch, SKETCH_SCHEMA), "sketches")
    classes = stored(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature")), "classes",
    )
    postings = posting_lists(classes)
    joined = stored(connected_components(links_in(first_cells(postings, block_rows), texts)), "groups")
    between = stored(cells_between_groups(postings, joined, block_rows), "cells")
    if not between.isEmpty():
        known = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
        joined = connected_components(known.unionByName(links_in(between, texts)))
    component = stored(
        classes.join(joined, F.col("rep") == F.col("node"), "left")
        .select("set_a", "set_b", F.coalesce("component", "rep").alias("component")), "components",
    )
    return (
        sketches.drop("signature").join(component, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))

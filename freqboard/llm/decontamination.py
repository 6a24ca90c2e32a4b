"""Benchmark passages inside documents, found with Spark SQL functions alone.

A passage is a window of an item's size, laid anywhere over a document and cut at
its ends. It is similar to the item if their runs of five words, each weighing as
often as it occurs, have a shared weight of 0.75 or more of the joint weight.

1. An equality join finds every place where a document has a run of an item. Of
   all windows, one that begins with a shared run is the most similar, or one that
   ends with it if it hangs over the document's beginning, so only those are taken,
   and only of documents that share enough runs with the item.
2. Windows and items get a 64-bit SimHash of their words. Fingerprints within
   ``RADIUS`` bits agree in at least one of eight blocks up to ``RADIUS // 8``
   bits. Items are posted under every such value of each block, and an equality
   join finds all windows within the radius.
3. The pairs left are verified on all their runs.

The radius is wide enough for passages with changed or missing words at one end,
whose fingerprints differ the most.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freqboard.llm.tables import stored
from freqboard.sources.tables import read_table

RUN_WORDS = 5
SIMILARITY = 0.75
RADIUS = 23
BLOCKS, BLOCK_BITS = 8, 8
#: Runs of the benchmark are broadcast up to this number (about 40 MB), joined by shuffles beyond it.
BROADCAST_RUNS = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def word_hashes(text: Column) -> Column:
    """Hashes of the words between ASCII white space, A-Z in lower case; a null text has none."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[ \t-\r]+")
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def runs(words: Column, size: int | Column) -> Column:
    """Hashes of all runs of ``size`` words, in order; none if there are fewer words."""
    return bound(words, lambda held: F.transform(
        F.filter(F.sequence(F.lit(1), F.greatest(F.size(held) - size + 1, F.lit(1))), lambda i: i + size <= F.size(held) + 1),
        lambda i: F.xxhash64(F.slice(held, i, size)),
    ))


def simhash(words: Column) -> Column:
    """64 bits, each set if it is set in more than half of the words' hashes."""
    def bits(held: Column) -> Column:
        def more(taken: Column, place: Column) -> Column:
            ones = F.aggregate(held, F.lit(0), lambda n, word: n + F.getbit(word, place).cast("int"))
            mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
            return taken.bitwiseOR(F.when(ones * 2 > F.size(held), mask).otherwise(F.lit(0).cast("bigint")))

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), more)

    return bound(words, bits)


def block_values(fingerprint: Column) -> Column:
    """``block, value`` for each block of a fingerprint."""
    return F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda block: F.struct(
        block.alias("block"),
        F.call_function("shiftrightunsigned", fingerprint, block * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1).alias("value"),
    ))


def flips() -> Column:
    """Every mask of a block with at most ``RADIUS // BLOCKS`` bits."""
    sizes = range(RADIUS // BLOCKS + 1)
    masks = [sum(1 << bit for bit in bits) for n in sizes for bits in combinations(range(BLOCK_BITS), n)]
    return F.array(*[F.lit(mask).cast("bigint") for mask in masks])


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over joint weight of two lists, where a value weighs as often as it occurs."""
    def times(values: Column, value: Column) -> Column:
        return F.size(F.filter(values, lambda other: other == value))

    repeated = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, value: n + F.least(times(a, value), times(b, value)))
    # Without repeated values on one side, each shared value weighs 1.
    shared = F.when(F.size(F.array_distinct(a)) == F.size(a), F.size(F.array_intersect(a, b))).otherwise(repeated)
    return bound(shared, lambda weight: weight / (F.size(a) + F.size(b) - weight))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``item_id, wording, run_words, runs, fingerprint`` of every different item with a word.

    ``wording`` tells items of the same id apart. Items of fewer than five words
    have one run, the whole item.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = items.withColumn("run_words", F.least(F.size("words"), F.lit(RUN_WORDS)))
    return items.select(
        "item_id", F.xxhash64("words").alias("wording"), "run_words", runs(F.col("words"), F.col("run_words")).alias("runs"),
        simhash(F.col("words")).alias("fingerprint"),
    )


def shared_runs(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, copy, item_id, wording, n_runs, run_words, place, offset``: each place of a document that has an item's run.

    ``copy`` tells documents of the same id apart; ``offset`` is the run's first place in the item.
    """
    placed = items.select("item_id", "wording", F.size("runs").alias("n_runs"), "run_words", F.posexplode("runs").alias("offset", "run"))
    firsts = placed.groupBy("item_id", "wording", "n_runs", "run_words", "run").agg(F.min("offset").alias("offset"))
    found = None
    for size in [row.run_words for row in items.select("run_words").distinct().collect()] or [RUN_WORDS]:
        keys = firsts.where(F.col("run_words") == size)
        if keys.count() <= BROADCAST_RUNS:
            keys = F.broadcast(keys)
        # An outer generator: for an inner one Spark would compute the runs twice, to leave out empty arrays first.
        at = docs.select(
            "doc_id", F.xxhash64("text").alias("copy"), F.posexplode_outer(runs(word_hashes(F.col("text")), size)).alias("place", "run")
        )
        hits = at.join(keys, "run").drop("run")
        found = hits if found is None else found.unionByName(hits)
    return found


def item_windows(hits: DataFrame) -> DataFrame:
    """The different windows that can be the most similar to an item, by their ``start``, which may lie before the text.

    ``shared_runs`` without places; pairs that share too few runs are left out.
    """
    pair = ["doc_id", "copy", "item_id", "wording", "n_runs", "run_words"]
    needed = F.col("n_runs") * SIMILARITY
    placed = stored(hits.distinct(), "shared").select(
        "*", F.count("*").over(Window.partitionBy(*pair)).alias("shared"),
        F.row_number().over(Window.partitionBy(*pair).orderBy("place")).alias("nth"),
    ).where(F.col("shared") >= needed)
    place, before = F.col("place"), F.col("place") - F.col("n_runs") + 1
    # The item's own place over the run shows where a passage with changed first words begins.
    # Too few shared runs from here on, or up to here, rule a window out.
    begins = F.when(F.col("shared") - F.col("nth") + 1 >= needed, F.array(place, place - F.col("offset")))
    ends = F.when((before < 0) & (F.col("nth") >= needed), F.array(before))
    none = F.array().cast("array<int>")
    starts = F.concat(F.coalesce(begins, none), F.coalesce(ends, none))
    return placed.select(*pair, F.explode(starts).alias("start")).distinct()


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, similarity``: the most similar passage of each item in each document.

    ``first_word`` counts from 0; of equally similar passages the first is
    returned. Null and empty texts and null ids are never found; without benchmark
    items the result is empty. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    items = stored(benchmark_items(benchmark), "benchmark")
    windows = stored(item_windows(shared_runs(docs, items)), "windows")
    texts = docs.withColumn("copy", F.xxhash64("text")).join(
        stored(windows.select("doc_id", "copy").distinct(), "matched"), ["doc_id", "copy"], "left_semi"
    ).distinct()
    words = stored(texts.select("doc_id", "copy", word_hashes(F.col("text")).alias("words")), "words")
    length = F.col("n_runs") + F.col("run_words") - 1 + F.least("start", F.lit(0))
    cut = words.join(windows, ["doc_id", "copy"]).select(
        "doc_id", "item_id", "wording", "run_words", F.greatest("start", F.lit(0)).alias("first_word"),
        F.slice("words", F.greatest("start", F.lit(0)) + 1, length).alias("words"),
    )
    # Stored, so that a window's fingerprint is computed once and not for each of its blocks.
    prints = stored(cut.withColumn("window_fingerprint", simhash(F.col("words"))), "fingerprints")
    posted = items.select("*", F.explode(block_values(F.col("fingerprint"))).alias("at")).select(
        "item_id", "wording", "runs", "fingerprint", "at.block", F.explode(flips()).alias("flip"), "at.value"
    ).withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip")
    near = prints.select("*", F.inline(block_values(F.col("window_fingerprint")))).join(
        posted, ["item_id", "wording", "block", "value"]
    ).where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("window_fingerprint"))) <= RADIUS)
    pairs = near.drop("block", "value", "fingerprint", "window_fingerprint").distinct()
    scored = pairs.withColumn("similarity", bound(
        runs(F.col("words"), F.col("run_words")), lambda held: weighted_similarity(F.col("runs"), held)
    ))
    best = F.struct("similarity", (-F.col("first_word")).alias("before"))
    return (
        scored.where(F.col("similarity") >= SIMILARITY).groupBy("doc_id", "item_id").agg(F.max(best).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.similarity")
    )


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in ``documents``."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

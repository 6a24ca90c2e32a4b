"""Phrases of words that belong together, from exact counts of word sequences.

1. Words and pairs of neighbours are counted by hash. Those that occur often
   enough are marked in a table of bits. It has no false gaps, and its size has a
   fixed bound, so every task can hold it.
2. Each batch of texts is read as one sequence per word: its language, the word
   and up to three more, as long as all pairs on the way are marked. The sorted
   sequences make a weighted automaton, cut into ranges of its first pair.
3. The automata of a range are united, which adds up their counts. What is below
   the least count is left behind here, and only here.
4. A phrase is composed of parts, whose counts come by joins on the parts.

A sequence that stands in every text costs one state in each batch's automaton,
not a row for each place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqboard.llm.count_automaton import CountAutomaton
from freqboard.llm.tables import stored
from freqboard.llm.text_arrays import Words, batches, mix, text_slices, words_of
from freqboard.sources.tables import read_table, spread

LONGEST = 4
UNKNOWN_LANGUAGE = "und"
#: Bytes of text that make one automaton.
BATCH_BYTES = 1 << 20
#: Largest table of bits, as a power of two: 16 MB. A fuller table lets more rare sequences through to step 3.
MOST_BITS = 27
#: Marked words and pairs in one range of automata.
RANGE_ENTRIES = 20_000

_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_SEPARATORS = _ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _language_key(language: str) -> int:
    return int.from_bytes(hashlib.sha256(language.encode("utf-8", "replace")).digest()[:8], "little")


def _read(batch: pa.RecordBatch) -> Iterator[tuple[list[str], Words, np.ndarray, np.ndarray, np.ndarray]]:
    """For each run of texts: languages, words, keys of words and of pairs, and whether a pair lies in one piece.

    The last word has no next one; its pair counts as none.
    """
    for part, texts in text_slices(batch, "text"):
        languages = [UNKNOWN_LANGUAGE if language is None else language for language in part["lang"].to_pylist()]
        for first, run in batches(texts, BATCH_BYTES):
            words = words_of([text.lower() for text in run], _SEPARATORS)  # bytes: only A-Z change
            if not len(words.hashes):
                continue
            of_text = np.array([_language_key(language) for language in languages[first:first + len(run)]], np.uint64)
            single = mix(words.hashes + of_text[words.owners])
            pair = np.zeros(len(single), np.uint64)
            pair[:-1] = mix(single[:-1] * _STEP + words.hashes[1:])
            piece = np.cumsum(_ENDS_PIECE[words.data], dtype=np.int32)[words.starts]
            joined = np.zeros(len(single), bool)
            joined[:-1] = piece[1:] == piece[:-1]
            yield languages[first:first + len(run)], words, single, pair, joined


def _key_counts(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        for _, _, single, pair, joined in _read(batch):
            keys, counts = np.unique(np.concatenate([single, pair[joined]]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])


class _Marks:
    """A table of bits, one for each interval of keys that holds a frequent one."""

    def __init__(self, keys: DataFrame):
        self.bits = min(max((keys.count() * 16).bit_length(), 10), MOST_BITS)
        place = F.shiftrightunsigned("key", 64 - self.bits)
        found = keys.select(place.alias("place")).groupBy(F.shiftright("place", 5).alias("word")).agg(
            F.expr("bit_or(shiftleft(1L, cast(place & 31 as int)))").alias("marks")
        ).toArrow()
        self.table = np.zeros(1 << (self.bits - 5), np.uint32)
        self.table[found["word"].to_numpy()] = found["marks"].to_numpy()

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - self.bits)
        return (self.table[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


def _sequences(languages: list[str], words: Words, single: np.ndarray, pair: np.ndarray, joined: np.ndarray,
               marks: _Marks) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Labels in order, and for each word its sequence of labels and the key of its first pair, word or language."""
    known = marks.has(single)
    runs_on = joined & marks.has(pair) & known
    hashes, example = np.unique(words.hashes[known], return_index=True)
    example = np.flatnonzero(known)[example]
    texts = [bytes(words.data[s:e]) for s, e in zip(words.starts[example], words.ends[example])]
    names = [language.encode("utf-8", "replace") for language in languages]
    labels = sorted({*texts, *names})
    index = {label: i for i, label in enumerate(labels)}
    label = np.full(len(single) + LONGEST, -1, np.int32)
    if len(hashes):
        numbers = np.array([index[text] for text in texts], np.int32)
        label[:len(single)][known] = numbers[np.searchsorted(hashes, words.hashes[known])]
    paths = np.full((len(single), LONGEST + 1), -1, np.int32)
    paths[:, 0] = np.array([index[name] for name in names], np.int32)[words.owners]
    going = known.copy()
    for depth in range(LONGEST):
        paths[going, depth + 1] = label[depth:depth + len(single)][going]
        going[:len(going) - depth] &= runs_on[depth:]
        going[len(going) - depth:] = False
    of_language = np.array([_language_key(language) for language in languages], np.uint64)[words.owners]
    return labels, paths, np.where(runs_on, pair, np.where(known, single, of_language))


_AUTOMATON = "prefix_range int, labels array<binary>, sizes array<bigint>, parents array<bigint>, arcs array<bigint>, weights array<bigint>"


def _automata(docs: DataFrame, marks: _Marks, range_bits: int) -> DataFrame:
    """One automaton for each batch of texts and range of first pairs."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def build(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for parts in _read(batch):
                labels, paths, keys = _sequences(*parts, shared.value)
                ranges = (keys >> np.uint64(64 - range_bits)).astype(np.int32)
                order = np.lexsort([*paths.T[::-1], ranges])
                paths, ranges = paths[order], ranges[order]
                opens = np.ones(len(order), bool)
                opens[1:] = (ranges[1:] != ranges[:-1]) | (paths[1:] != paths[:-1]).any(axis=1)
                at = np.flatnonzero(opens)
                counts = np.diff(np.append(at, len(order)))
                paths, ranges = paths[at], ranges[at]
                cuts = [*np.flatnonzero(np.diff(ranges, prepend=-1)), len(ranges)]
                made = [CountAutomaton.from_sorted(labels, paths[a:b], counts[a:b]) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ranges[cuts[:-1]]), pa.array([m.labels for m in made], pa.list_(pa.binary())),
                    *[pa.array([getattr(m, name) for m in made], pa.list_(pa.int64()))
                      for name in ("sizes", "parents", "arcs", "weights")],
                ], ["prefix_range", "labels", "sizes", "parents", "arcs", "weights"])

    return docs.mapInArrow(build, _AUTOMATON)


def _united(automata: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, words, f``: counts of all ranges; languages (0 words) and words may come in several rows.

    The automata of a range arrive one after another. They are united whenever
    those that wait have as many states as their union so far, so memory holds
    distinct sequences, not all arrivals.
    """
    def rows(united: CountAutomaton) -> pa.RecordBatch:
        found = [(s[0], b" ".join(s[1:]), len(s) - 1, weight) for s, weight in united.sequences(least, 1)]
        language, phrase, words, f = zip(*found)
        return pa.RecordBatch.from_arrays([
            pa.array(language, pa.binary()).cast(pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()),
            pa.array(words, pa.int32()), pa.array(f, pa.int64()),
        ], ["lang", "phrase", "words", "f"])

    def unite(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, waiting = None, [], 0
        for batch in source:
            for i in range(batch.num_rows):
                prefix_range = batch["prefix_range"][i].as_py()
                if prefix_range != at and held:
                    yield rows(CountAutomaton.union(held))
                    held, waiting = [], 0
                at = prefix_range
                held.append(CountAutomaton(
                    batch["labels"][i].as_py(),
                    *[batch[name][i].values.to_numpy() for name in ("sizes", "parents", "arcs", "weights")],
                ))
                waiting += len(held[-1].arcs)
                if waiting > max(len(held[0].arcs), 1 << 20):
                    held, waiting = [CountAutomaton.union(held)], 0
        if held:
            yield rows(CountAutomaton.union(held))

    by_range = automata.repartition("prefix_range").sortWithinPartitions("prefix_range")
    return by_range.mapInArrow(unite, "lang string, phrase string, words int, f bigint")


def sequence_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, words, f``: all sequences of 1 to 4 words that occur ``least`` times or more in a language.

    The row without words holds the number of words of the language. Columns
    ``text`` and ``lang`` are read.
    """
    docs = spread(docs.select("text", "lang"))
    keys = docs.mapInArrow(_key_counts, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    keys = stored(keys.where(F.col("n") >= least).select("key"), "frequent-keys")
    marks = _Marks(keys)
    range_bits = max((keys.count() // RANGE_ENTRIES).bit_length(), 4)
    counts = _united(_automata(docs, marks, range_bits), least)
    counts = counts.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))
    return stored(counts.where((F.col("f") >= least) | (F.col("words") == 0)), "sequence-counts")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language whose words most belong together.

    A-Z count as a-z. Texts are cut into pieces at ``. , ; : ! ?`` and line ends,
    and pieces into words at spaces and tabs. A phrase has 2 to 4 words in one
    piece and occurs ``least`` times (``a``) or more, overlaps included. Cut into a
    first part that occurs ``l`` times and a rest that occurs ``r`` times, it scores
    ``floor(2000000 * a / (l + r))``. Its worst cut counts, the first of equal ones.
    A phrase inside a longer one with ``covered_percent`` of its count or more is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, by score, then count, then
    phrase; ``n`` is the number of words of the language. A null language is
    ``und``, a null text is empty, repeated rows count again, and other columns
    are ignored. Without frequent phrases the result is empty.
    """
    counts = sequence_counts(docs, least)
    words = F.col("words")
    cuts = counts.where(words >= 2).select(
        "lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), words - 1)).alias("k")
    ).withColumns({
        "first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)"),
    })
    for part, count in (("first", "l"), ("rest", "r")):
        of_part = counts.where(words >= 1).select("lang", F.col("phrase").alias(part), F.col("f").alias(count))
        cuts = cuts.join(of_part, ["lang", part])
    wide = "cast({} as decimal(38, 0))".format
    cuts = stored(cuts.withColumn("score", F.expr(f"({wide('a')} * 2000000) div ({wide('l')} + {wide('r')})")), "phrase-cuts")

    # The phrase that is one word longer covers at least as much as any still longer one.
    longer = cuts.where(words >= 3)
    one_less = longer.where(F.col("k") == words - 1).select("lang", "a", F.col("first").alias("phrase"), F.col("l").alias("f"))
    one_less = one_less.unionByName(
        longer.where("k = 1").select("lang", "a", F.col("rest").alias("phrase"), F.col("r").alias("f")))
    covered = one_less.where(F.expr(f"{wide('a')} * 100 >= {wide('f')} * {int(covered_percent)}"))

    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    kept = worst.join(covered.select("lang", "phrase").distinct(), ["lang", "phrase"], "left_anti")
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.expr(
        "row_number() over (partition by lang order by score desc, a desc, phrase)").cast("bigint"))
    totals = counts.where(words == 0).select("lang", F.col("f").alias("n"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 firmest phrases of each language of ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))

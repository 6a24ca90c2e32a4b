"""A language model of word pairs, and the probability it gives to each text.

The probability of a word after another one mixes three estimates: the pair's
share of what follows the first word, the word's share of all words, and an equal
share for every word, known or not. How much each counts depends on how often the
first word was seen. Those weights are learned by expectation-maximisation from
texts whose pairs were held out of the counts.

Pairs of words are nearly as many as words, so neither the counts nor the texts
are joined row by row. Texts are stored in chunks. Each chunk asks once for every
distinct word and pair in it, in sorted runs of keys; the runs of one interval of
keys meet in one group, are added up, and each gets its totals back in its own
order. A pair that stands in every text costs one key per chunk. The chunks are
stored in buckets, so that answers move to them and not the other way round.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from freqboard.llm.labelled import fold
from freqboard.llm.tables import stored
from freqboard.llm.text_arrays import batches, mix, text_slices, words_of
from freqboard.session import new_work_dir
from freqboard.sources.tables import read_table, spread

#: Words of a chunk; a longer text is a chunk of its own.
CHUNK_WORDS = 1 << 21
#: Keys of one group in which totals are formed.
GROUP_KEYS = 1 << 21
#: One in so many learned texts is held out for the mixture weights.
HELD_OUT_SHARE = 16
ROUNDS = 20
#: Contexts are told apart by the number of binary digits of their count.
CONTEXTS = 64

_NOT_LEARNED, _COUNTED, _HELD_OUT = range(3)
_END = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = "chunk bigint, ids array<{}>, roles array<int>, sizes array<int>, words array<bigint>, tokens array<int>"


def _row(names: list[str], values: list[list[object]], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)


def _chunks(docs: DataFrame, id_type: str) -> DataFrame:
    """Texts as runs of word numbers, each closed by an end, with the hashes of the chunk's distinct words."""
    def chunk(number: int, ids: list, roles: list, held: list[np.ndarray], id_arrow: pa.DataType) -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate(held), return_inverse=True)
        ends = np.flatnonzero(tokens == np.searchsorted(words, _END))
        place = TaskContext.get().partitionId() << 32 | number
        return _row(
            ["chunk", "ids", "roles", "sizes", "words", "tokens"],
            [[place], [ids], [roles], [np.diff(ends, prepend=-1)], [words.view(np.int64)], [tokens.astype(np.int32)]],
            [pa.int64(), pa.list_(id_arrow), *[pa.list_(pa.int32())] * 2, pa.list_(pa.int64()), pa.list_(pa.int32())],
        )

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, roles, held, id_arrow = 0, [], [], [], None
        for batch in source:
            id_arrow = batch["id"].type
            for part, texts in text_slices(batch, "text"):
                part_ids, part_roles = part["id"].to_pylist(), part["role"].to_pylist()
                for first, run in batches(texts):
                    words = words_of([text.lower() for text in run])  # bytes: only A-Z change
                    held.append(np.insert(words.hashes, words.bounds[1:], _END))
                    ids += part_ids[first:first + len(run)]
                    roles += part_roles[first:first + len(run)]
                    if sum(map(len, held)) >= CHUNK_WORDS:
                        yield chunk(number, ids, roles, held, id_arrow)
                        number, ids, roles, held = number + 1, [], [], []
        if held:
            yield chunk(number, ids, roles, held, id_arrow)

    return docs.mapInArrow(cut, _CHUNK.format(id_type))


class _Chunk:
    """A stored chunk with the sorted keys of its words (odd) and pairs (even), and where each position's keys are."""

    def __init__(self, row: dict[str, np.ndarray]):
        self.roles, self.sizes = row["roles"], row["sizes"]
        tokens, words = row["tokens"], row["words"].view(np.uint64)
        single = mix(words) | np.uint64(1)
        before = np.roll(tokens, 1)  # the first word of a text follows an end
        pair = mix(single[before] * _STEP + words[tokens]) & ~np.uint64(1)
        pairs, pair_at = np.unique(pair, return_inverse=True)
        self.keys = np.concatenate([single, pairs])
        order = np.argsort(self.keys)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.keys = self.keys[order]
        self.word, self.pair = place[tokens], place[len(words):][pair_at]
        self.context = place[before]
        self.role = np.repeat(self.roles, self.sizes)

    @staticmethod
    def of(table: pa.Table | pa.RecordBatch, i: int) -> _Chunk:
        return _Chunk({name: table[name][i].values.to_numpy() for name in ("roles", "sizes", "words", "tokens")})

    def counts(self, role: int) -> np.ndarray:
        mine = self.role == role
        return np.bincount(self.word[mine], minlength=len(self.keys)) + np.bincount(self.pair[mine], minlength=len(self.keys))


#: Counts travel as 16 bits; from this one on, they stand in a second list.
_LARGE = (1 << 15) - 1
_COUNTS = [pa.list_(pa.int16()), pa.list_(pa.int64())]


def _narrowed(counts: list[np.ndarray]) -> list[list[np.ndarray]]:
    return [[np.minimum(c, _LARGE).astype(np.int16) for c in counts], [c[c >= _LARGE] for c in counts]]


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()


def _widened(table: pa.Table, name: str) -> np.ndarray:
    counts = _flat(table, name).astype(np.int64)
    counts[counts == _LARGE] = _flat(table, f"{name}_large")
    return counts


def _count_columns(*names: str) -> str:
    return ", ".join(f"{name} array<smallint>, {name}_large array<bigint>" for name in names)


def _questions(chunks: DataFrame, group_bits: int) -> DataFrame:
    """Each chunk's keys with its own counts, one row for each interval of keys."""
    def ask(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for i in range(batch.num_rows):
                chunk = _Chunk.of(batch, i)
                groups = (chunk.keys >> np.uint64(63 - group_bits) >> np.uint64(1)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(groups, prepend=-1))
                keys, counted, held_out = [np.split(column, cuts[1:]) for column in
                                           (chunk.keys.view(np.int64), chunk.counts(_COUNTED), chunk.counts(_HELD_OUT))]
                yield _row(["key_group", "chunk", "keys", "counted", "counted_large", "held_out", "held_out_large"],
                           [groups[cuts], [batch["chunk"][i].as_py()] * len(cuts), keys, *_narrowed(counted), *_narrowed(held_out)],
                           [pa.int64(), pa.int64(), pa.list_(pa.int64()), *_COUNTS, *_COUNTS])

    return chunks.select("chunk", "roles", "sizes", "words", "tokens").mapInArrow(
        ask, f"key_group bigint, chunk bigint, keys array<bigint>, {_count_columns('counted', 'held_out')}")


def _answers(questions: DataFrame) -> DataFrame:
    """Totals over all chunks in the order of each question's keys.

    ``learned`` holds the counts in all learned texts. ``counted`` leaves out the
    held-out texts, and the keys that the chunk's own held-out texts lack.

    ``n_counted``, ``n_learned`` and ``n_words`` stand in one row of each group:
    the words counted and learned there, and how many different ones.
    """
    def total(table: pa.Table) -> pa.Table:
        keys, mine = np.unique(_flat(table, "keys"), return_inverse=True)
        counted, learned = np.zeros((2, len(keys)), np.int64)
        np.add.at(counted, mine, _widened(table, "counted"))
        held_out = _widened(table, "held_out")
        np.add.at(learned, mine, held_out)
        learned += counted
        words = keys & 1 == 1
        once = {"n_counted": counted[words].sum(), "n_learned": learned[words].sum(), "n_words": (learned[words] > 0).sum()}
        cuts = np.cumsum(table["keys"].combine_chunks().value_lengths().to_numpy())[:-1]
        columns = {"chunk": table["chunk"], "key_group": table["key_group"]}
        asked = [run[own > 0] for run, own in zip(np.split(counted[mine], cuts), np.split(held_out, cuts))]
        for name, runs in (("counted", asked), ("learned", np.split(learned[mine], cuts))):
            columns[name], columns[f"{name}_large"] = map(pa.array, _narrowed(runs), _COUNTS)
        return pa.table(columns | {name: pa.array([int(n)] + [0] * (table.num_rows - 1)) for name, n in once.items()})

    return questions.groupBy("key_group").applyInArrow(
        total, f"chunk bigint, key_group bigint, {_count_columns('counted', 'learned')}, "
               "n_counted bigint, n_learned bigint, n_words bigint")


def _with_totals(chunks: DataFrame, answers: DataFrame, name: str) -> PandasCogroupedOps:
    """Each chunk with its answers of one kind."""
    return chunks.groupBy("chunk").cogroup(answers.select("chunk", "key_group", name, f"{name}_large").groupBy("chunk"))


def _contexts(counts: np.ndarray) -> np.ndarray:
    """The number of binary digits of each count."""
    return np.frexp(counts.astype(np.float64))[1]


def _held_out_estimates(chunks: DataFrame, answers: DataFrame, n_counted: int) -> DataFrame:
    """``context, of_pair, of_word, n``: the estimates from counted texts for each pair in held-out ones."""
    def estimate(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0)] * 3
        if left.num_rows:
            chunk = _Chunk.of(left, 0)
            counted = np.zeros(len(chunk.keys), np.int64)
            counted[chunk.counts(_HELD_OUT) > 0] = _widened(right.sort_by("key_group"), "counted")
            at = np.flatnonzero(chunk.role == _HELD_OUT)
            before = counted[chunk.context[at]]
            found = [_contexts(before), counted[chunk.pair[at]] / np.maximum(before, 1), counted[chunk.word[at]] / max(n_counted, 1)]
        return pa.table({"context": found[0].astype(np.int32), "of_pair": found[1], "of_word": found[2]})

    pairs = _with_totals(chunks, answers, "counted").applyInArrow(
        estimate, "context int, of_pair double, of_word double")
    return pairs.groupBy("context", "of_pair", "of_word").agg(F.count("*").alias("n"))


def _mixture(estimates: DataFrame, n_words: int) -> np.ndarray:
    """For each context: the weights of the pair's, the word's and the equal share.

    One count is added to each weight, so that none vanishes. A context never
    seen has no pairs to go by.
    """
    weights = np.full((CONTEXTS, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    for _ in range(ROUNDS):
        of_context = F.array(*[F.array(*[F.lit(float(w)) for w in row]) for row in weights])[F.col("context")]
        parts = [of_context[0] * F.col("of_pair"), of_context[1] * F.col("of_word"), of_context[2] / F.lit(n_words + 1.0)]
        whole = parts[0] + parts[1] + parts[2]
        before = weights.copy()
        rows = estimates.groupBy("context").agg(*[F.sum(F.col("n") * part / whole) for part in parts]).collect()
        for context, *shares in rows:
            shares = np.array(shares) + [float(context > 0), 1, 1]
            weights[context] = shares / shares.sum()
        if np.abs(weights - before).max() < 1e-4:
            break
    return weights


def _scores(chunks: DataFrame, answers: DataFrame, weights: np.ndarray, n_tokens: int, n_words: int, id_type: str) -> DataFrame:
    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk = _Chunk.of(left, 0)
        counts = _widened(right.sort_by("key_group"), "learned")
        word, before = counts[chunk.word], counts[chunk.context]
        base = np.log10((word + 0.5) / (n_tokens + 0.5 * (n_words + 1)))
        mine = weights[_contexts(before)]
        mixed = np.log10(mine[:, 0] * counts[chunk.pair] / np.maximum(before, 1) + mine[:, 1] * word / max(n_tokens, 1)
                         + mine[:, 2] / (n_words + 1))
        starts = np.cumsum(chunk.sizes) - chunk.sizes
        return pa.table({
            "id": left["ids"].combine_chunks().flatten(), "n_tokens": chunk.sizes.astype(np.int64),
            "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(mixed, starts),
        })

    return _with_totals(chunks, answers, "learned").applyInArrow(
        score, f"id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double")


def _in_buckets(chunks: DataFrame, least: int) -> DataFrame:
    """The chunks stored so that a join on ``chunk`` leaves them where they are."""
    spark = chunks.sparkSession
    name = f"text_chunks_{uuid.uuid4().hex}"
    buckets = max(least, int(spark.conf.get("spark.sql.shuffle.partitions")))
    chunks.write.bucketBy(min(buckets, 100_000), "chunk").option("compression", "zstd").option("path", new_work_dir(spark, "chunks")).saveAsTable(name)
    return spark.table(name)


def word_model_scores(docs: DataFrame, learn: Column, id_column: str = "doc_id") -> DataFrame:
    """The probability of every text under a model of the texts for which ``learn`` is true.

    A-Z count as a-z. Tokens are the words between white space (space, tab to
    carriage return), then one end. Returns the id, ``n_tokens``, ``n_known`` (tokens
    that occur in learned texts), ``train_tokens`` (all tokens there),
    ``base_score`` (log10 probability when each token has its share of learned ones,
    with half a count added for every known token and one unknown) and ``score``
    (that of the mixed model). Other columns than the id, ``text`` and those
    ``learn`` reads are ignored. A null text is empty and consists of its end;
    repeated rows count and are returned as often as they stand there; a null
    ``learn`` is false. If nothing is learned, every score is 0. Without rows the
    result is empty.
    """
    held_out = F.pmod(F.xxhash64(id_column), F.lit(HELD_OUT_SHARE)) == 0
    role = F.when(learn, F.when(held_out, _HELD_OUT).otherwise(_COUNTED)).otherwise(_NOT_LEARNED)
    id_type = docs.schema[id_column].dataType.simpleString()
    docs = spread(docs.select(F.col(id_column).alias("id"), "text", role.alias("role")))
    chunks = _in_buckets(_chunks(docs, id_type), docs.rdd.getNumPartitions())
    n_keys = chunks.agg(F.sum(F.size("tokens") + F.size("words"))).first()[0] or 0
    answers = stored(_answers(_questions(chunks, (n_keys // GROUP_KEYS).bit_length())), "totals")
    n_counted, n_learned, n_words = [
        n or 0 for n in answers.agg(F.sum("n_counted"), F.sum("n_learned"), F.sum("n_words")).first()]
    if n_learned:
        weights = _mixture(stored(_held_out_estimates(chunks, answers, n_counted), "held-out"), n_words)
    else:
        weights = np.tile([0.0, 0.0, 1.0], (CONTEXTS, 1))
    return _scores(chunks, answers, weights, n_learned, n_words, id_type).select(
        F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(n_learned).cast("bigint").alias("train_tokens"),
        "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents``, scored by a model of four fifths of them; ``held_out`` marks the others."""
    docs = read_table(spark, tables_dir, "documents")
    scores = word_model_scores(docs, fold("doc_id", 5) != 1)
    return scores.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")

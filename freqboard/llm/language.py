"""Language of a text by unigram pieces, summed over all segmentations.

A fixed vocabulary gives the pieces; each language has its own probabilities for
them. A word's likelihood is the sum over every way to cut it into pieces, which
a forward pass computes piece by piece; the text's is the product over its words.
Probabilities are learnt by expectation maximisation on a bounded sample of
labelled texts per language. Words are cut and scored as arrays: every distinct
word of a batch once, all words of a batch together.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freqboard.llm.labelled import fold
from freqboard.llm.tables import stored, vocabulary_path
from freqboard.llm.text_arrays import HashIndex, SpanHasher, batches, utf8, words_of
from freqboard.sources.tables import read_table

#: Words up to this many bytes are scored together, longer ones each by itself. Only for fitting are those cut.
WORD_BYTES = 48
#: Places of a long word whose pieces are looked up at once.
STRETCH = 1 << 16
#: Texts of each language used for fitting, at most.
TEXTS_PER_LANGUAGE = 200
ROUNDS = 4
#: Bytes of text scored together; the more, the fewer words are met anew.
BATCH_BYTES = 3 << 20
FOLDS, HELD_OUT = 5, 0
UNDETERMINED = "und"

#: Probabilities are scaled by this factor for each byte, so that products stay near 1.
_SCALE = 8.0
_SEPARATORS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def read_pieces(rank_file: str) -> list[bytes]:
    """Byte strings of a ``.tiktoken`` vocabulary file that can stand in a lower-case word, and all bytes."""
    with open(rank_file, "rb") as file:
        tokens = {base64.b64decode(line.split()[0]).strip().lower() for line in file if line.strip()}
    inner = {t for t in tokens if t and not _SEPARATORS[list(t)].any()}
    return sorted(inner | {bytes([b]) for b in range(256)})


def _hashes(texts: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(text) for text in texts])
    return SpanHasher(np.frombuffer(b"".join(texts), np.uint8))(ends - [len(text) for text in texts], ends)


PieceTable = dict[int, list[tuple[int, np.ndarray, np.ndarray]]]


@dataclass
class DistinctWords:
    """The distinct words of a batch, longest first, and each text's words among them."""

    hasher: SpanHasher
    starts: np.ndarray
    lengths: np.ndarray
    word: np.ndarray  # which distinct word each word is
    owner: np.ndarray  # the text that holds it


def distinct_words(texts: list[bytes], longest: int | None = None) -> DistinctWords:
    """The words between ASCII signs in lower case; those of more than ``longest`` bytes are cut into several."""
    words = words_of([text.lower() for text in texts], _SEPARATORS)
    starts, ends, owner, hashes = words.starts, words.ends, words.owners, words.hashes
    if longest and len(starts) and (ends - starts).max() > longest:
        parts = -(-(ends - starts) // longest)
        which = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + which * longest
        ends, owner = np.minimum(starts + longest, np.repeat(ends, parts)), np.repeat(owner, parts)
        hashes = words.hasher(starts, ends)
    _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    order = np.argsort(starts[first] - ends[first], kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    first = first[order]
    return DistinctWords(words.hasher, starts[first], ends[first] - starts[first], place[word], owner)


def piece_table(words: DistinctWords, index: HashIndex, longest: int) -> PieceTable:
    """For each end position, the pieces that end there: their length, the words that have one, and which it is."""
    table: PieceTable = {}
    for end in range(1, int(words.lengths.max(initial=0)) + 1):
        reach = np.searchsorted(-words.lengths, -end, side="right")
        ends = words.starts[:reach] + end
        table[end] = []
        for size in range(1, min(end, longest) + 1):
            piece = index.find(words.hasher(ends - size, ends))
            held = np.flatnonzero(piece >= 0)
            if len(held):
                table[end].append((size, held, piece[held]))
    return table


def forward(words: DistinctWords, table: PieceTable, probability: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sums over all segmentations up to each position, and the logarithm for whole words.

    ``probability`` has a row for each piece, scaled, and a column for each language.
    """
    sums = [np.ones((len(words.starts), probability.shape[1]))]
    whole = np.zeros((len(words.starts), probability.shape[1]))
    for end in range(1, int(words.lengths.max(initial=0)) + 1):
        reach = np.searchsorted(-words.lengths, -end, side="right")
        total = np.zeros((reach, probability.shape[1]))
        for size, held, piece in table[end]:
            total[held] += sums[end - size][held] * probability[piece]
        sums.append(total)
        done = slice(np.searchsorted(-words.lengths[:reach], -end, side="left"), reach)
        whole[done] = np.log(np.maximum(total[done], 1e-300)) - end * np.log(_SCALE)
    return sums, whole


def expected_counts(words: DistinctWords, table: PieceTable, scaled: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each piece is used over all segmentations of the words, one language's ``scaled`` given."""
    sums, _ = forward(words, table, scaled[:, None])
    longest = int(words.lengths.max(initial=0))
    counts = np.zeros(len(scaled))
    after = [np.zeros(len(part)) for part in sums]
    final = np.array([sums[n][i, 0] for i, n in enumerate(words.lengths)])
    for end in range(longest, 0, -1):
        after[end][words.lengths[: len(after[end])] == end] = 1.0
        for size, held, piece in table[end]:
            share = scaled[piece] * after[end][held]
            after[end - size][held] += share
            used = times[held] * sums[end - size][held, 0] * share / np.maximum(final[held], 1e-300)
            counts += np.bincount(piece, used, len(counts))
    return counts


@dataclass
class LanguageModel:
    """Languages, the vocabulary's index and longest piece, and scaled probabilities of each piece and language."""

    languages: list[str]
    index: HashIndex
    longest: int
    probability: np.ndarray

    def long_word(self, hasher: SpanHasher, start: int, length: int) -> np.ndarray:
        """The logarithm of a word's sum over all segmentations, from the sums at the last ``longest`` places alone."""
        sizes = np.arange(self.longest, 0, -1)
        recent = np.zeros((self.longest, len(self.languages)))
        recent[-1], whole = 1.0, np.full(len(self.languages), -length * np.log(_SCALE))
        for low in range(0, length, STRETCH):
            ends = start + np.arange(low + 1, min(low + STRETCH, length) + 1)
            pieces = np.stack([np.where(ends - size >= start, self.index.find(
                hasher(np.maximum(ends - size, start), ends)), -1) for size in sizes], axis=1)
            for piece in pieces:
                held = piece >= 0
                total = np.maximum((recent[held] * self.probability[piece[held]]).sum(axis=0), 1e-300)
                whole += np.log(total)
                recent[:-1] = recent[1:] / total  # the newest sum becomes 1, so that none runs out of range
        return whole

    def log_likelihoods(self, texts: list[bytes]) -> np.ndarray:
        """One row for each text and one column for each language."""
        words = distinct_words(texts)
        long = int(np.searchsorted(-words.lengths, -WORD_BYTES, side="left"))
        short = replace(words, starts=words.starts[long:], lengths=words.lengths[long:])
        _, whole = forward(short, piece_table(short, self.index, self.longest), self.probability)
        if long:
            spans = zip(words.starts[:long].tolist(), words.lengths[:long].tolist(), strict=True)
            whole = np.concatenate([[self.long_word(words.hasher, *span) for span in spans], whole])
        return np.stack([np.bincount(words.owner, column[words.word], len(texts)) for column in whole.T], axis=1)


def fit_languages(texts: dict[str, list[str]], pieces: list[bytes], rounds: int = ROUNDS) -> LanguageModel:
    """Piece probabilities of each language by expectation maximisation from equal ones."""
    index, longest = HashIndex(_hashes(pieces)), max(map(len, pieces))
    scale = _SCALE ** np.array([len(piece) for piece in pieces])
    languages, columns = sorted(texts), []
    for language in languages:
        parts = []
        for _, run in batches(utf8(texts[language])):
            words = distinct_words(run, WORD_BYTES)
            parts.append((words, piece_table(words, index, longest), np.bincount(words.word, minlength=len(words.starts))))
        share = np.full(len(pieces), 1 / len(pieces))
        for _ in range(rounds):
            counts = sum(expected_counts(words, table, share * scale, times) for words, table, times in parts)
            share = (counts + 0.01) / (counts + 0.01).sum()
        columns.append(share * scale)
    return LanguageModel(languages, index, longest, np.stack(columns, axis=1))


def language_texts(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, list[str]]:
    """At most ``per_language`` texts of each language, picked by a hash of the id.

    Ids are ranked before texts are read; each task passes on at most
    ``per_language`` rows of a language, however common it is. The picked ids are
    written, so that Spark knows their size and need not shuffle the texts.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (
        docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang")
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).drop("place")
    )
    found: dict[str, list[str]] = {}
    for row in docs.select("doc_id", "lang", "text").join(stored(picked, "picked"), ["doc_id", "lang"], "left_semi").toLocalIterator():
        if row.lang is not None and row.text is not None:
            found.setdefault(row.lang, []).append(row.text)
    return found


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row: the likeliest language and its posterior probability.

    Of equally likely languages, the first by name is taken.
    A text that is null or holds no letter is ``und`` with score 0, and so is
    every text if no language was learnt. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in rows:
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            for first, run in batches(texts, BATCH_BYTES):
                likelihood = model.log_likelihoods(run)
                best = likelihood.argmax(axis=1)
                odds = np.exp(likelihood - likelihood.max(axis=1, keepdims=True))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(run)), batch.column("lettered").slice(first, len(run)),
                    pa.array([model.languages[i] for i in best]), pa.array(1 / odds.sum(axis=1)),
                ], ["doc_id", "lettered", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", lettered.alias("lettered"))
    if not model.languages:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = rows.mapInArrow(predict, "doc_id bigint, lettered boolean, lang_pred string, score double")
    return found.select(
        "doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for ``documents``, learnt outside the held-out fold."""
    path = vocabulary_path(rank_file, "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents")
    texts = language_texts(docs.where(fold("doc_id", FOLDS) != HELD_OUT))
    model = fit_languages(texts, read_pieces(path)) if texts else LanguageModel([], None, 0, np.zeros((0, 0)))
    return identify_languages(docs, model).select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score"
    )

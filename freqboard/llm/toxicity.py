"""Toxic documents and their offending sentences by multiple-instance learning.

Only documents carry labels, while one sentence is enough to make a document
toxic. Every sentence gets a probability from hashed words and word beginnings,
and the document's is the noisy-or of them: 1 minus the product of (1 - p). The
weights are fitted to the documents' labels through that product, after which
the sentence probabilities tell where the offence stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqboard.llm.labelled import fold, labelled_texts
from freqboard.llm.text_arrays import PUNCTUATION, HashIndex, batches, utf8, words_of
from freqboard.sources.tables import read_table

#: Bytes of the word beginnings that are features beside the whole word.
BEGINNINGS = (4, 5, 6)
#: Labelled documents used for fitting, at most.
TRAINING_ROWS = 6000
STEPS = 200
#: A feature is weighed if so many toxic training documents hold it, and so many times the share of the others.
LEAST_TOXIC, LEAST_RATIO = 3, 2.0
TOXIC_FROM = 0.7
SENTENCE_FROM = 0.5
FOLDS, HELD_OUT = 3, 1

_SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


@dataclass
class Sentences:
    """Sentences of consecutive texts: feature rows of their words and where they stand."""

    features: np.ndarray  # one row of 64-bit feature hashes for each word
    first_word: np.ndarray
    first_sentence: np.ndarray  # of each text, and the number of sentences
    spans: np.ndarray  # first and last byte of each sentence within the batch
    offsets: np.ndarray  # first byte of each text within the batch


def sentences_of(texts: list[bytes]) -> Sentences:
    words = words_of([text.lower() for text in texts], PUNCTUATION)
    starts, ends = words.starts, words.ends
    hashes = [words.hashes] + [
        words.hasher(starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in BEGINNINGS
    ]
    stops = np.cumsum(_SENTENCE_END[words.data])
    fresh = np.ones(len(starts), bool)
    fresh[1:] = stops[starts[1:]] != stops[starts[:-1]]
    first_word = np.flatnonzero(fresh)
    last_word = np.append(first_word[1:], len(starts)) - 1
    return Sentences(
        np.stack(hashes, axis=1),
        first_word, np.searchsorted(first_word, words.bounds),
        np.stack([starts[first_word], ends[last_word]], axis=1) if len(starts) else np.zeros((0, 2), np.int64),
        np.cumsum([0, *(len(text) + 1 for text in texts)]),
    )


def _sum_runs(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of the runs that begin at ``firsts``, the last of which is the end."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return np.diff(sums[firsts])


@dataclass
class Model:
    """Hashes of the weighed features, their weights, and the bias of every sentence."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.index = HashIndex(self.features)

    def sentence_scores(self, s: Sentences) -> np.ndarray:
        """The log-odds of each sentence."""
        found = self.index.find(s.features.ravel())
        held = np.flatnonzero(found >= 0)
        sentence = np.searchsorted(s.first_word, held // s.features.shape[1], side="right") - 1
        return np.bincount(sentence, self.weights[found[held]], len(s.first_word)) + self.bias


def telling_features(parts: list[Sentences], label: np.ndarray) -> np.ndarray:
    """Features clearly more common in toxic documents than in others."""
    held: list[list[np.ndarray]] = [[], []]
    text = iter((label > 0).astype(int).tolist())
    for s in parts:
        words = np.append(s.first_word, len(s.features))[s.first_sentence]
        for low, high in zip(words[:-1], words[1:], strict=True):
            held[next(text)].append(np.unique(s.features[low:high]))
    clean, toxic = (np.unique(np.concatenate(sets), return_counts=True) for sets in held)
    at = np.minimum(np.searchsorted(clean[0], toxic[0]), len(clean[0]) - 1)
    others = np.where(clean[0][at] == toxic[0], clean[1][at], 0) / len(held[0])
    return toxic[0][(toxic[1] >= LEAST_TOXIC) & (toxic[1] / len(held[1]) >= LEAST_RATIO * others)]


def fit_model(rows: list[tuple[str | None, int]], steps: int = STEPS) -> Model:
    """Weights that make the noisy-or of the sentences match the documents' labels."""
    rows = [(text, target) for text, target in rows if text and text.strip()]
    label = np.array([target for _, target in rows], np.float64)
    if not label.any() or label.all():
        return Model(np.zeros(1, np.uint64), np.zeros(1), 10.0 if label.any() else -15.0)
    parts = [sentences_of(run) for _, run in batches(utf8([text for text, _ in rows]))]
    features = telling_features(parts, label)
    index, sentences = HashIndex(features), 0
    owner, feature, first = [], [], []
    for s in parts:
        found = index.find(s.features.ravel())
        held = np.flatnonzero(found >= 0)
        owner.append(np.searchsorted(s.first_word, held // s.features.shape[1], side="right") - 1 + sentences)
        feature.append(found[held])
        first.append(s.first_sentence[:-1] + sentences)
        sentences += len(s.first_word)
    owner, feature, first = np.concatenate(owner), np.concatenate(feature), np.append(np.concatenate(first), sentences)
    per_text = np.diff(first)
    values = np.append(np.zeros(len(features)), -6.0)
    mean, spread = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, steps + 1):
        z = np.bincount(owner, values[feature], sentences) + values[-1]
        none = np.exp(-np.minimum(_sum_runs(np.logaddexp(0, z), first), 30))
        by_text = np.where(label > 0, -none / np.maximum(1 - none, 1e-9), 1.0) / len(label)
        by_sentence = np.repeat(by_text, per_text) / (1 + np.exp(-np.clip(z, -30, 30)))
        gradient = np.append(
            np.bincount(feature, by_sentence[owner], len(features)) + 1e-5 * values[:-1], by_sentence.sum()
        )
        mean += 0.1 * (gradient - mean)
        spread += 0.01 * (gradient**2 - spread)
        values -= 0.15 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
    return Model(features, values[:-1], float(values[-1]))


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, offending``: the noisy-or of each text and its sentences scored 0.5 or more.

    Null, empty and wordless texts score 0. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in rows:
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            for first, run in batches(texts):
                s = sentences_of(run)
                z = model.sentence_scores(s)
                total = _sum_runs(np.logaddexp(0, z), s.first_sentence)
                offending: list[list[str]] = [[] for _ in run]
                for i in np.flatnonzero(z >= np.log(SENTENCE_FROM / (1 - SENTENCE_FROM))):
                    own = np.searchsorted(s.first_sentence, i, side="right") - 1
                    low, high = s.spans[i] - s.offsets[own]
                    offending[own].append(run[own][low:high].decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(run)), pa.array(np.clip(-np.expm1(-total), 0, 1)),
                    pa.array(offending, pa.list_(pa.string())),
                ], ["doc_id", "score", "offending"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.mapInArrow(score, "doc_id bigint, score double, offending array<string>")


def toxic_documents(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted, offending`` for every row of ``docs``.

    The model learns from at most ``training_rows`` labelled documents outside
    the held-out fold. Without a positive label nothing is found toxic.
    """
    train = labels.where(fold("doc_id", FOLDS) != HELD_OUT)
    model = fit_model(labelled_texts(docs, train, F.col("toxic"), training_rows))
    return toxicity_scores(docs, model).select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "offending",
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learnt from ``labels``."""
    return toxic_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))

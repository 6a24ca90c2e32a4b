"""Graded text quality by cumulative-link regression.

Ratings are grades 0 < 1 < ... . One set of weights over hashed features of the
text places a document on a line, and ordered thresholds cut the line into
grades: P(grade > k) = sigmoid(position - threshold k). This gives an expected
grade for ranking and a tail probability for selection. The position is the mean
weight of the features of the words, so a text's length alone moves nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freqboard.llm.labelled import fold, labelled_texts
from freqboard.llm.text_arrays import SpanHasher, batches, mix, utf8, words_of
from freqboard.sources.tables import read_table

WEIGHT_BITS = 16
#: Rated documents used for fitting, at most.
TRAINING_ROWS = 6000
STEPS = 300
#: Features are weighed if at least this share of the training documents bears them.
LEAST_SHARE = 0.005
#: A document is kept if it earns at least grade 1 with this probability.
KEEP_FROM = 0.5
FOLDS, HELD_OUT = 3, 1


def _character_classes() -> np.ndarray:
    """Upper-case letters, lower-case letters, digits and other scripts as one byte each; the rest as they are."""
    classes = np.arange(256, dtype=np.uint8)
    for kind, test in (("A", str.isupper), ("a", str.islower), ("0", str.isdigit)):
        classes[[b for b in range(128) if test(chr(b))]] = ord(kind)
    classes[128:] = ord("a")
    return classes


_CLASSES = _character_classes()


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Weight indexes of each word, and the number of words of each text.

    A word counts by itself, by its last two bytes, by the classes of its first
    and last three bytes, and by whether it repeats the word before it.
    """
    words = words_of(texts)
    starts, ends = words.starts, words.ends
    shapes = SpanHasher(_CLASSES[words.data])
    again = np.zeros(len(starts), np.uint64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    columns = [
        words.hashes,
        words.hasher(np.maximum(starts, ends - 2), ends) + np.uint64(1),
        shapes(starts, np.minimum(starts + 3, ends)) + np.uint64(2),
        shapes(np.maximum(starts, ends - 3), ends) + np.uint64(3),
        mix(again + np.uint64(4)),
    ]
    return np.stack([(c >> np.uint64(64 - WEIGHT_BITS)).astype(np.int32) for c in columns], 1), np.diff(words.bounds)


def _means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values)])[np.cumsum([0, *counts])]
    return np.diff(sums) / np.maximum(counts, 1)


def tail_probabilities(position: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """P(grade > k) for each position (rows) and threshold k (columns)."""
    return 1 / (1 + np.exp(-np.clip(position[:, None] - thresholds, -30, 30)))


def feature_shares(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``text, feature, share``: how often each text's words bear a feature, without the rare features."""
    parts = []
    for first, run in batches(texts):
        features, counts = text_features(run)
        owner = np.repeat(np.arange(first, first + len(run)), counts) << WEIGHT_BITS
        pairs, times = np.unique((owner[:, None] | features).ravel(), return_counts=True)
        text = pairs >> WEIGHT_BITS
        parts.append((text, pairs & ((1 << WEIGHT_BITS) - 1), times / counts[text - first]))
    text, feature, share = (np.concatenate(column) for column in zip(*parts, strict=True))
    common = (np.bincount(feature, minlength=1 << WEIGHT_BITS) >= LEAST_SHARE * len(texts))[feature]
    return text[common], feature[common], share[common]


def fit_grades(rows: list[tuple[str | None, int]], steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds, one fewer than grades, of greatest likelihood."""
    weights = np.zeros(1 << WEIGHT_BITS)
    grade = np.array([target for _, target in rows], np.int64)
    if not len(grade) or not grade.max():
        return weights, np.zeros(1)
    text, feature, share_of_words = feature_shares(utf8([text for text, _ in rows]))
    levels = np.arange(grade.max() + 2)
    share = np.array([(grade > k).mean() for k in levels[:-2]]).clip(0.01, 0.99)
    first, gaps = -np.log(share[0] / (1 - share[0])), np.log(np.maximum(-np.diff(np.log(share / (1 - share))), 0.1))
    values = np.concatenate([weights, [first], gaps])
    mean, spread, size = np.zeros(len(values)), np.zeros(len(values)), len(weights)
    row = np.arange(len(grade))
    for step in range(1, steps + 1):
        thresholds = values[size] + np.concatenate([[0], np.cumsum(np.exp(values[size + 1 :]))])
        position = np.bincount(text, values[feature] * share_of_words, len(grade))
        tail = tail_probabilities(position, thresholds)
        tail = np.concatenate([np.ones((len(grade), 1)), tail, np.zeros((len(grade), 1))], axis=1)
        upper, lower = tail[row, grade], tail[row, grade + 1]
        likely = np.maximum(upper - lower, 1e-9) * len(grade)
        by_upper, by_lower = -upper * (1 - upper) / likely, lower * (1 - lower) / likely
        by_position = by_upper + by_lower
        by_threshold = -(np.bincount(grade, by_upper, len(levels)) + np.bincount(grade + 1, by_lower, len(levels)))[1:-1]
        by_gap = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(feature, by_position[text] * share_of_words, size) + 1e-5 * values[:size],
            by_gap[:1], by_gap[1:] * np.exp(values[size + 1 :]),
        ])
        mean += 0.1 * (gradient - mean)
        spread += 0.01 * (gradient**2 - spread)
        values -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
    return values[:size], values[size] + np.concatenate([[0], np.cumsum(np.exp(values[size + 1 :]))])


def grade_scores(docs: DataFrame, weights: np.ndarray, thresholds: np.ndarray) -> DataFrame:
    """``doc_id, expected_grade, tail`` where ``tail[k]`` is the probability of a grade above k.

    Null, empty and wordless texts stand at position 0. Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), thresholds))

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = model.value
        for batch in rows:
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            for first, run in batches(texts):
                features, counts = text_features(run)
                tail = tail_probabilities(_means(weights[features].sum(axis=1), counts), thresholds)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(run)), pa.array(tail.sum(axis=1)),
                    pa.array(tail.tolist(), pa.list_(pa.float64())),
                ], ["doc_id", "expected_grade", "tail"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.mapInArrow(score, "doc_id bigint, expected_grade double, tail array<double>")


def rating() -> Column:
    """Three grades from two labels: 0 poor text, 1 sound but toxic text, 2 sound text; null if unrated."""
    return F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 2 - F.coalesce("toxic", F.lit(0)))


def graded_documents(
    docs: DataFrame, labels: DataFrame, grade: Column | None = None, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """``doc_id, held_out, expected_grade, p_sound, kept`` for every row of ``docs``.

    ``p_sound`` is the probability of grade 1 or more. Texts without a word are
    not kept: there is nothing to judge. Without ratings every other text is kept.
    """
    train = labels.where(fold("doc_id", FOLDS) != HELD_OUT)
    rows = labelled_texts(docs, train, rating() if grade is None else grade, training_rows)
    weights, thresholds = fit_grades(rows)
    scores = grade_scores(docs.withColumn("text", F.coalesce("text", F.lit(""))), weights, thresholds)
    p_sound = F.col("tail")[0]
    return scores.select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "expected_grade", p_sound.alias("p_sound"),
        (p_sound >= KEEP_FROM).alias("kept"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every text of ``documents``, learnt from ``labels``."""
    return graded_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))

"""Word model scores against plain counting, on texts made up for these tests."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from freqboard.llm import word_model
from freqboard.llm.word_model import word_model_scores

SCHEMA = "doc_id bigint, text string, learned boolean, chunk int, role string"


def _tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def _rows(n=400):
    random = np.random.default_rng(3)
    words = [f"Word{i}" for i in range(60)]
    rows = []
    for i in range(n):
        at, text = int(random.integers(60)), []
        for _ in range(30):
            text.append(words[at])
            at = (at * 7 + int(random.integers(3))) % 60  # three words follow each
        rows.append((i, " ".join(text), i % 5 != 1))
    return rows + [(900, None, True), (901, "", False), (902, "new \x0bÉTÉ word1", False), (None, "word1 word2", None), rows[0],
                   (903, "word1 word8 " * 4000, False), (904, "loud " * 40_000, True)]


def _scores(spark, rows):
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    return word_model_scores(table, F.col("learned")).collect()


@pytest.mark.parametrize("chunk_words, group_keys", [(1 << 21, 1 << 21), (500, 300)])
def test_counts_and_base_scores(spark, monkeypatch, chunk_words, group_keys):
    monkeypatch.setattr(word_model, "CHUNK_WORDS", chunk_words)
    monkeypatch.setattr(word_model, "GROUP_KEYS", group_keys)
    rows = _rows()
    counts = Counter(t for _, text, learned in rows if learned for t in _tokens(text))
    n = sum(counts.values())
    want = sorted((str(i), len(_tokens(text)), sum(counts[t] > 0 for t in _tokens(text)), n, round(sum(
        math.log10((counts[t] + 0.5) / (n + 0.5 * (len(counts) + 1))) for t in _tokens(text)), 5)) for i, text, _ in rows)
    found = _scores(spark, rows)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in found) == want
    unseen = [r for r in found if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 5 == 1]
    # Three words follow each, so a good model needs little more than log10(3) per word.
    assert unseen and all(max(-0.75 * r.n_tokens, r.base_score) < r.score for r in unseen)


def test_probabilities_of_all_texts_add_up_to_one(spark):
    """``zzz`` stands for any unknown word; texts of more than seven words have next to no share."""
    learned = [(i, ["", "a", "a b", "b"][i % 4], True) for i in range(200)]
    texts = [" ".join(words) for n in range(8) for words in itertools.product(["a", "b", "zzz"], repeat=n)]
    found = _scores(spark, learned + [(1000 + i, text, False) for i, text in enumerate(texts)])
    assert 0.99 < sum(10 ** r.score for r in found if r.doc_id >= 1000) < 1 + 1e-9


def test_nothing_learned_and_no_rows(spark):
    assert [(r.score, r.base_score, r.n_known) for r in _scores(spark, [(1, "a b", False), (2, None, None)])] == [(0, 0, 0)] * 2
    assert _scores(spark, []) == []

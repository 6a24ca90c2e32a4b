"""Phrases and automata against brute force, on texts made up for these tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from freqboard.llm.count_automaton import CountAutomaton
from freqboard.llm.phrases import collocations

SCHEMA = "text string, lang string, score string, words int, f int"


def _brute(rows, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang, tuple(words[i:i + n])] += 1
    candidates = {(lang, p): a for (lang, p), a in counts.items() if len(p) > 1 and a >= least}
    dropped = {
        (lang, p[i:j]) for (lang, p), a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
        if j - i < len(p) and 100 * a >= 80 * counts[lang, p[i:j]]
    }
    found = []
    for (lang, p), a in candidates.items():
        if (lang, p) not in dropped:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((lang, -score, -a, " ".join(p).encode(), l, r))
    result = []
    for lang in totals:
        for rank, (_, score, a, p, l, r) in enumerate(sorted(f for f in found if f[0] == lang)[:top], 1):
            result.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    words = ["the", "The", "old", "grey", "river", "ÉTÉ", "été", "a", "New", "york", "x-1", " "]
    weights = np.arange(len(words), 0, -1) / sum(range(len(words) + 1))
    rows = []
    for i in range(300):
        text = "".join(w + random.choice([" ", "  ", "\t", ". ", ",", "\n"], p=[.7, .1, .05, .05, .05, .05])
                       for w in random.choice(words, 25, p=weights))
        rows.append((text + "in New York City " * (i % 3), [None, "en", "de", "und"][i % 4]))
    return rows + [(None, "en"), ("", None), (" .\n", "fr"), ("one", "fr"), ("same same " * 3000, "en"), rows[0], rows[0]]


@pytest.mark.parametrize("least, top", [(5, 2000), (30, 7), (100_000, 5)])
def test_equals_brute_force(spark, rows, least, top):
    table = spark.createDataFrame([(*row, "extra", 1, 2) for row in rows], SCHEMA)
    found = sorted(tuple(r) for r in collocations(table, least, top).collect())
    assert found == _brute(rows, least, top)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_union_adds_weights_of_equal_sequences():
    random = np.random.default_rng(2)
    automata, want = [], Counter()
    for part in range(5):
        labels = sorted({b"%d" % n for n in random.integers(0, 9, 5)})
        paths = [tuple(random.integers(0, len(labels), random.integers(1, 4))) for _ in range(50)]
        padded = sorted(p + (-1,) * (3 - len(p)) for p in paths)
        automata.append(CountAutomaton.from_sorted(labels, np.array(padded), np.ones(50, np.int64)))
        want.update(tuple(labels[i] for i in p[:n]) for p in paths for n in range(1, len(p) + 1))
    united = CountAutomaton.union([CountAutomaton.union(automata[:2]), *automata[2:]])
    assert dict(united.sequences(1, 0)) == want
    assert dict(united.sequences(10, -1)) == {s: n for s, n in want.items() if n >= 10}

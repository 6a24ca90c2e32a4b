"""Board order, K edges, ledger stripping and snapshot validation, on rows built here."""

from __future__ import annotations

import json

import pytest

from freqboard.functions.ranking import frequency_board, ranked_per_group, top_k
from freqboard.sources.ledger import ledger_entries, normalize_ledger


def _counts(spark):
    rows = [("14", 88), ("7", 75), ("12", 73), ("4", 71), ("10", 71), ("9", 10), ("é", 71), ("Z", 71)]
    return spark.createDataFrame(rows, "item string, cnt long")


def test_order_and_tie_break_by_code_point(spark):
    board = frequency_board(_counts(spark), 6).collect()
    assert [(r.rank, r.item, r.cnt) for r in board] == [
        (1, "14", 88), (2, "7", 75), (3, "12", 73), (4, "10", 71), (5, "4", 71), (6, "Z", 71),
    ]


@pytest.mark.parametrize("k,n", [(0, 0), (-3, 0), (1, 1), (100, 8)])
def test_k_edges(spark, k, n):
    assert top_k(_counts(spark), k).count() == n


def test_top_k_plans_without_full_sort(spark):
    plan = top_k(_counts(spark), 5)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_per_group_ranks(spark):
    df = spark.createDataFrame([("d1", "a", 3), ("d1", "b", 3), ("d1", "c", 1), ("d2", "a", 1)],
                               "day string, item string, cnt long")
    got = sorted((r.day, r.rank, r.item) for r in ranked_per_group(df, "day", 2).collect())
    assert got == [("d1", 1, "a"), ("d1", 2, "b"), ("d2", 1, "a")]


# Made-up ledger lines with odd white space.
LINES = ["a.json", "a.json", " a.json\t", "b.json\r", "", "   ", " c.json ", "\x1cd.json\x85", "A.json"]


def test_ledger_strip_matches_python(spark):
    rows = [(i, "exact", i, line) for i, line in enumerate(LINES)]
    df = spark.createDataFrame(rows, "entry_id long, consumer string, line_no long, line string")
    got = sorted((r.file_name) for r in ledger_entries(df).collect())
    assert got == sorted({line.strip() for line in LINES if line.strip()})
    norm = {r.file_name: (r.copies, r.first_line_no) for r in normalize_ledger(df).collect()}
    assert norm["a.json"] == (3, 0)


def _grid(w, d, v=1):
    return [[v] * w for _ in range(d)]


# Made-up snapshots: one per validation rule.
SNAPSHOTS = [
    (1, 3, 2, json.dumps(_grid(3, 2))),
    (2, None, None, json.dumps(_grid(1000, 5, 0))),
    (3, 3, None, json.dumps(_grid(3, 2))),
    (4, 4, 2, json.dumps(_grid(3, 2))),
    (5, 3, 2, json.dumps(_grid(3, 2))[:-5]),
    (6, 3, 2, "[[1, 2, null], [1, 2, 3]]"),
    (7, 3, 2, "[[1, 2, 3], [1, 2]]"),
    (8, 0, 0, "[]"),
    (9, 3, 2, '[[1, 2, 3], [4, 5, "6"]]'),
]

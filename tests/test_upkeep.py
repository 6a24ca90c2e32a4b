"""Compaction, rebuilding, retention and whole-board ranks, with crashes and late state. Payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from freqboard.operators.standings import full_board, rank_changes
from freqboard.plans import retention
from freqboard.session import new_work_dir
from freqboard.sources.ledger import CONSUMERS, unconsumed
from freqboard.sources.store import StateStore

DAY = dt.datetime(2026, 3, 2, 23, 30)
SNAPSHOTS = "snapshot_id long, shard string, width int, depth int, saved_at timestamp, state string"


@pytest.fixture
def store(spark):
    return StateStore(spark, new_work_dir(spark, "test-upkeep"))


def _snapshot(spark, snapshot_id, value, width=4):
    state = json.dumps([[value] * width] * 2)
    return spark.createDataFrame([(snapshot_id, "s", width, 2, None, state)], SNAPSHOTS)


def test_whole_boards_across_stretches(spark):
    picks = random.Random(4)
    counts = [(week, f"i{n}", picks.choice([1, 1, 2, 3, 50])) for week in (1, 2, 5) for n in range(picks.randint(1, 300))]
    found = full_board(spark.createDataFrame(counts, "week int, item string, cnt long").repartition(7), ("week",))
    want = []
    for week in (1, 2, 5):
        above = None
        for rank, (cnt, item) in enumerate(sorted((-c, i) for w, i, c in counts if w == week), 1):
            want.append((week, item, -cnt, rank, above))
            above = -cnt
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_weeks_with_a_gap_have_no_previous_rank(spark):
    monday = 1772409600  # 2026-03-02
    seconds = [("a", monday), ("a", monday + 604799), ("b", monday), ("b", monday + 604800), ("a", monday + 3 * 604800), ("a", None)]
    found = rank_changes(spark.createDataFrame(seconds, "item string, event_ts_seconds long"), 5).collect()
    assert sorted((str(r.week_start), *r[1:]) for r in found) == [
        ("2026-03-02", 1, "a", 2, None, 0), ("2026-03-02", 2, "b", 1, None, 0),
        ("2026-03-09", 1, "b", 1, 2, 1), ("2026-03-23", 1, "a", 1, None, 0)]

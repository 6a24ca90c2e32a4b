"""Stored blocks of hours, bounded summaries and signed estimates, against plain counting."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from freqboard.operators.range_sketches import TOP_LEVEL, covering_blocks
from freqboard.operators.signed_sketch import signed_cells, signed_estimates
from freqboard.operators.sketch import merge_sketches
from freqboard.plans import range_boards
from freqboard.plans.log_queries import RANGE_SKETCH_TOP_K_SQL
from freqboard.sources.store import StateStore
from tests.compare import assert_same, duck

FILES = "file_name string, folder string, payload string, landed_at timestamp"


def log_of(spark, events, first=0):
    """Made-up log files for ``(item, hour)`` pairs."""
    rows = [
        (f"{first + i}.json", "live", f'{{"message_id": "m{first + i}", "event_id": "{item}", "event_type": "view", "timestamp": {hour * 3600 + 7}}}', None)
        for i, (item, hour) in enumerate(events)
    ]
    return spark.createDataFrame(rows, FILES)


@pytest.mark.parametrize("first,end", [(0, 1), (5, 5), (3, 29), (492_000, 492_700), (1, 3 << TOP_LEVEL)])
def test_blocks_cover_each_hour_once(first, end):
    blocks = covering_blocks(first, end)
    hours = [hour for level, block in blocks for hour in range(block << level, (block + 1) << level)]
    assert hours == list(range(first, end))
    assert len(blocks) <= 2 * (TOP_LEVEL + 1) + (end - first >> TOP_LEVEL)


def test_ranges_equal_plain_counts_over_two_runs(spark, tmp_path):
    rng = random.Random(5)
    events = [(f"i{int(rng.expovariate(0.4))}", rng.randrange(480_000, 480_050)) for _ in range(600)]
    store = StateStore(spark, str(tmp_path / "store"))
    assert range_boards.run_range_refresh(log_of(spark, events[:400]), store) == 400
    assert range_boards.run_range_refresh(log_of(spark, events), store) == 200
    assert range_boards.run_range_refresh(log_of(spark, events), store) == 0
    for first, end in [(480_003, 480_041), (480_049, 480_050), (480_060, 480_070)]:
        start, stop = (spark.sql(f"select timestamp_seconds({hour * 3600}L)").first()[0].astimezone() for hour in (first, end))
        counts = Counter(item for item, hour in events if first <= hour < end)
        want = sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:5]
        got = range_boards.stored_range_board(store, start, stop).orderBy("rank").collect()
        assert [(row["item"], row["cnt"]) for row in got] == want


def test_range_within_an_hour_and_other_width_are_errors(spark, tmp_path):
    store = StateStore(spark, str(tmp_path / "store"))
    assert range_boards.stored_range_board(store, "2026-03-02", "2026-03-03").count() == 0
    range_boards.run_range_refresh(log_of(spark, [("a", 480_000)]), store)
    with pytest.raises(ValueError, match="full hours"):
        range_boards.stored_range_board(store, "2026-03-02T00:30:00", "2026-03-03")
    with pytest.raises(ValueError, match="dimensions"):
        range_boards.stored_range_board(store, "2026-03-02", "2026-03-03", width=500)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_range_board_equals_the_board_of_the_raw_log(spark, tables_root, scale):
    tables = f"{tables_root}/{scale}"
    assert_same(range_boards.range_board_from_blocks(spark, tables), duck(tables), RANGE_SKETCH_TOP_K_SQL)


def test_signed_sketches_merge_and_take_corrections_back(spark):
    first = spark.createDataFrame([("a", 50), ("b", 7), (None, 3), ("c", None)], "item string, plays bigint")
    second = spark.createDataFrame([("a", -20), ("b", -9)], "item string, plays bigint")
    cells = merge_sketches(signed_cells(first), signed_cells(second))
    found = signed_estimates(first, cells)
    assert {row["item"]: row["estimate"] for row in found.collect()} == {"a": 30, "b": -2, "c": 0}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_signed_estimates_stay_within_the_bound(spark, tables_root, scale):
    rows = range_boards.corrected_plays(spark, f"{tables_root}/{scale}").collect()
    assert rows and sum(abs(row.estimate - row.plays) > row.bound for row in rows) <= 0.02 * len(rows)

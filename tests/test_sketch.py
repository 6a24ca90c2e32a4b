"""Count-Min sketch: bucket rule, laws and forced collisions, on rows built here."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from freqboard.operators.sketch import (
    build_sketch,
    estimate,
    estimates_at_widths,
    merge_sketches,
    self_estimates,
    sketch_buckets,
    sketch_top_k,
)


def py_bucket(item: str, r: int, w: int) -> int:
    return int(hashlib.sha256(str(r).encode() + item.encode()).hexdigest(), 16) % w


# Known buckets at width 1000 for rows 0..4.
KNOWN_BUCKETS = {
    "song_A": [278, 528, 890, 477, 485],
    "song_B": [523, 9, 36, 842, 512],
    "song_C": [554, 505, 291, 496, 671],
    "": [305, 315, 861, 678, 322],
    "é☃": [895, 773, 616, 849, 419],
}


def _items(spark, items):
    return spark.createDataFrame([(i,) for i in items], "item string")


def test_known_buckets(spark):
    got = {}
    for r in sketch_buckets(_items(spark, list(KNOWN_BUCKETS))).collect():
        got.setdefault(r.item, [None] * 5)[r.row_idx] = r.bucket
    assert got == KNOWN_BUCKETS


@pytest.mark.parametrize("width", [1, 7, 64, 1000, 65536, 2**31 - 1])
def test_buckets_match_big_integer_modulo(spark, width):
    rng = random.Random(width)
    items = ["", " ", "x" * 300, "Ünïcödé", "tab\there"] + [f"trk-{rng.randrange(10**9)}" for _ in range(40)]
    for r in sketch_buckets(_items(spark, items), width, 12).collect():
        assert r.bucket == py_bucket(r.item, r.row_idx, width)


def _events(spark, counts):
    rows = [(item,) for item, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "item string")


def test_stored_sketch_of_archived_events(spark):
    cells = {(r.row_idx, r.bucket): r.cnt for r in build_sketch(_events(spark, {"song_A": 2, "song_B": 1})).collect()}
    want = {(r, b): 2 for r, b in enumerate(KNOWN_BUCKETS["song_A"])}
    want.update({(r, b): 1 for r, b in enumerate(KNOWN_BUCKETS["song_B"])})
    assert cells == want


@pytest.mark.parametrize(
    "width,depth,cells,board",
    [
        (1, 1, {(0, 0): 6}, [("song_A", 6), ("song_B", 6), ("song_C", 6)]),
        (2, 1, {(0, 0): 4, (0, 1): 2}, [("song_A", 4), ("song_C", 4), ("song_B", 2)]),
        (4, 2, {(0, 2): 4, (0, 3): 2, (1, 0): 3, (1, 1): 3}, [("song_A", 3), ("song_C", 3), ("song_B", 2)]),
    ],
)
def test_forced_collisions(spark, width, depth, cells, board):
    ev = _events(spark, {"song_A": 3, "song_B": 2, "song_C": 1})
    got = {(r.row_idx, r.bucket): r.cnt for r in build_sketch(ev, width, depth).collect()}
    assert got == cells
    top = sketch_top_k(ev, build_sketch(ev, width, depth), 5, width, depth).collect()
    assert [(r.item, r.cnt) for r in top] == board
    assert [r.rank for r in top] == [1, 2, 3]


def test_laws(spark):
    rng = random.Random(7)
    counts = {f"i{n}": rng.randint(1, 30) for n in range(300)}
    counts["hot"] = 5000
    ev = _events(spark, counts).withColumn("part", (F.rand(3) * 3).cast("int"))
    whole = build_sketch(ev, 64, 5)
    # Every row sums to the number of events.
    sums = {r.row_idx: r.s for r in whole.groupBy("row_idx").agg(F.sum("cnt").alias("s")).collect()}
    assert sums == {r: sum(counts.values()) for r in range(5)}
    # The merge of the sketches of any split is the sketch of the whole.
    parts = [build_sketch(ev.where(F.col("part") == p), 64, 5) for p in range(3)]
    assert sorted(merge_sketches(*parts).collect()) == sorted(whole.collect())
    # Estimates never fall below the exact count.
    for r in estimate(ev, whole, 64, 5).collect():
        assert r.estimate >= counts[r.item]
    # One row of weight n equals n unit events.
    weighted = spark.createDataFrame(list(counts.items()), "item string, w long")
    assert sorted(build_sketch(weighted, 64, 5, weight_col="w").collect()) == sorted(whole.collect())
    # Repartitioning the input changes nothing.
    assert sorted(build_sketch(ev.repartition(7), 64, 5).collect()) == sorted(whole.collect())


def test_negative_and_zero_weights(spark):
    df = spark.createDataFrame([("a", 5), ("a", -5), ("b", 0), ("c", -2)], "item string, w long")
    cells = build_sketch(df, 1000, 5, weight_col="w").collect()
    assert sorted({r.cnt for r in cells}) == [-2]


def test_estimates_at_widths_equal_separate_sketches(spark):
    rng = random.Random(1)
    totals = spark.createDataFrame([(f"k{n}", rng.randint(1, 9)) for n in range(200)], "item string, cnt long")
    multi = {(r.width, r.item): r.estimate for r in estimates_at_widths(totals, [8, 64]).collect()}
    for w in (8, 64):
        single = {r.item: r.estimate for r in self_estimates(totals, w, 5).collect()}
        assert single == {i: e for (ww, i), e in multi.items() if ww == w}


def test_missing_cells_read_as_zero(spark):
    cells = build_sketch(_events(spark, {"song_A": 2}), 1000, 5)
    est = {r.item: r.estimate for r in estimate(_items(spark, ["song_A", "song_B"]), cells).collect()}
    assert est == {"song_A": 2, "song_B": 0}


@pytest.mark.parametrize("width,depth", [(0, 5), (5, 0), (-1, 1)])
def test_dimensions_must_be_positive(spark, width, depth):
    with pytest.raises(ValueError):
        build_sketch(_items(spark, ["a"]), width, depth)

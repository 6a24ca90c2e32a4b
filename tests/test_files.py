"""Readers for state kept as plain files, and the dimension check on merges; files are written here."""

from __future__ import annotations

import json

import pytest

from freqboard.operators.sketch import DimensionMismatch, merge_dimensioned
from freqboard.sources.files import read_count_arrays, read_text_ledger


def test_count_arrays_with_braces_in_names(spark, tmp_path):
    # Made-up stored counts; the brace in the name must not be read as a glob.
    (tmp_path / "batch_{batch_timestamp}.json").write_text(
        json.dumps([{"event_id": "song_B", "count": 1}, {"event_id": "song_A", "count": 1}], indent=2))
    (tmp_path / "batch_2.json").write_text(json.dumps([{"event_id": "song_A", "count": 2}]))
    (tmp_path / "batch_bad.json").write_text("[{'event_id': 'x', 'count': 1}]")
    (tmp_path / "processed_log.txt").write_text("a.json\n")
    rows = sorted((r.batch_file, r.item, r.cnt) for r in read_count_arrays(spark, str(tmp_path)).collect())
    assert rows == [("batch_2.json", "song_A", 2), ("batch_{batch_timestamp}.json", "song_A", 1),
                    ("batch_{batch_timestamp}.json", "song_B", 1)]


def test_text_ledger(spark, tmp_path):
    p = tmp_path / "processed_log.txt"
    p.write_text("a.json\n b.json \n\na.json\n")
    got = sorted(tuple(r) for r in read_text_ledger(spark, str(p), "exact").collect())
    assert got == [("exact", "a.json"), ("exact", "b.json")]


def test_merge_checks_dimensions(spark):
    rows = [(1000, 5, 0, 1, 2), (1000, 5, 0, 1, 3), (1000, 5, 1, 2, 1)]
    cells = spark.createDataFrame(rows, "width int, depth int, row_idx int, bucket int, cnt long")
    got = sorted(tuple(r) for r in merge_dimensioned(cells).collect())
    assert got == [(1000, 5, 0, 1, 5), (1000, 5, 1, 2, 1)]
    mixed = cells.unionByName(spark.createDataFrame([(2000, 5, 0, 1, 1)], cells.schema))
    with pytest.raises(DimensionMismatch):
        merge_dimensioned(mixed)

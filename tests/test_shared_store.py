"""One store used by several streams and runs: nothing is lost or counted twice. Payloads are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest

from freqboard.functions.decode import decode_events
from freqboard.plans import runs
from freqboard.session import new_work_dir
from freqboard.sources.store import StateStore

FILES = "file_name string, folder string, payload string, landed_at timestamp"


@pytest.fixture
def store(spark):
    return StateStore(spark, new_work_dir(spark, "test-shared"))


def _files(spark, items, folder="live", bad=0):
    rows = [(f"{folder}-{i}.json", folder, json.dumps({"event_id": item}), None) for i, item in enumerate(items)]
    return spark.createDataFrame(rows + [(f"bad-{i}.json", folder, "{", None) for i in range(bad)], FILES)


def _counts(df):
    return {r.item: r.cnt for r in df.collect()}


def test_other_dimensions_are_an_error(spark, store):
    files = _files(spark, ["a"])
    runs.run_sketch_refresh(files, store, width=1000)
    with pytest.raises(ValueError, match="1000 x 5"):
        runs.run_sketch_refresh(files, store, width=500)


def test_backfill_leaves_out_counted_files(spark, store):
    files = _files(spark, ["a", "a"]).unionByName(_files(spark, ["a", "c"], "processed"))
    runs.run_exact_batch(files, store)
    runs.backfill_archive(files, store)
    assert _counts(runs.merged_counts(store)) == {"a": 3, "c": 1}


def test_items_as_python_reads_them(spark):
    texts = ['{"event_id": 7.0}', '{"event_id": 100.00}', '{"event_id": "a", "event_id": "b"}', '{"event_id": 7, "x": {"k": 1, "k": 2}}']
    rows = decode_events(spark.createDataFrame([(t,) for t in texts], "payload string")).collect()
    assert [r.item for r in rows] == ["7.0", "100.0", "b", "7"]


def _stored_files(store):
    return sum(len(names) for _, _, names in os.walk(store.root.removeprefix("file:")))


def test_idle_runs_write_nothing_and_rejects_alone_make_no_batch(spark, store):
    only_bad = _files(spark, [], bad=2)
    assert runs.run_exact_batch(only_bad, store).count() == 0
    assert runs.quarantined(store).count() == 2 and store.last_committed_batch("exact") is None
    files = _files(spark, ["a", "b"], bad=3)
    runs.run_exact_batch(files, store)
    runs.run_sketch_refresh(files, store)
    before = _stored_files(store)
    assert before and runs.run_exact_batch(files, store).count() == 0
    runs.run_sketch_refresh(files, store)
    assert _stored_files(store) == before and runs.quarantined(store).count() == 3


def test_runs_go_on_from_a_compacted_sketch(spark, store):
    saved = runs.compact_sketch(store, None, f"{store.root}/empty")
    runs.run_sketch_refresh(_files(spark, ["a"] * 3), store, snapshots=saved)
    compacted = runs.compact_sketch(store, saved, f"{store.root}/first")
    files = _files(spark, ["a"] * 5)
    for snapshots in (None, saved, compacted):
        cells = runs.run_sketch_refresh(files, store, snapshots=snapshots).collect()
        assert {r.cnt for r in cells} == {5}
    runs.compact_sketch(store, compacted, f"{store.root}/second")
    assert {r.cnt for r in runs.current_sketch(store).collect()} == {5}

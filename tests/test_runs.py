"""Incremental runs, replays, crashes and streams, on event files built here.

Every payload below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest

from freqboard.operators.sketch import build_sketch
from freqboard.plans import frequency_board, runs
from freqboard.session import new_work_dir
from freqboard.sources.event_log import read_json_dir, valid_events
from freqboard.sources.store import PARTIAL_COUNTS, StateStore

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _payload(item, ts=1772452800):
    return json.dumps({"message_id": str(uuid.uuid4()), "event_id": item, "event_type": "view", "timestamp": ts})


def _files(spark, rows):
    """rows: (file_name, folder, payload, minutes after T0)."""
    data = [(f, d, p, T0 + dt.timedelta(minutes=m)) for f, d, p, m in rows]
    return spark.createDataFrame(data, "file_name string, folder string, payload string, landed_at timestamp")


def _first_wave(spark):
    return [
        ("a1.json", "live", _payload("song_A"), 1),
        ("a2.json", "live", _payload("song_A"), 2),
        ("b1.json", "live", _payload("song_B"), 3),
        ("bad.json", "live", "{'event_id': 'song_A'}", 4),
        ("x.json.tmp", "live", _payload("song_A"), 5),
        ("old.json", "processed", _payload("song_C"), 0),
    ]


def _second_wave(spark):
    return [
        ("a3.json", "live", _payload("song_A"), 10),
        ("c1.json", "live", _payload("song_C"), 11),
        ("dup.json", "live", json.dumps({"event_id": "song_C"}), 12),
    ]


def _totals(store):
    return {r.item: r.cnt for r in runs.merged_counts(store).collect()}


def test_exact_runs_accumulate_and_rerun_changes_nothing(spark):
    store = StateStore(spark, new_work_dir(spark, "test-exact"))
    first = _files(spark, _first_wave(spark))
    assert {r.item: r.cnt for r in runs.run_exact_batch(first, store).collect()} == {"song_A": 2, "song_B": 1}
    assert runs.run_exact_batch(first, store).count() == 0
    both = first.unionByName(_files(spark, _second_wave(spark)))
    assert {r.item: r.cnt for r in runs.run_exact_batch(both, store).collect()} == {"song_A": 1, "song_C": 2}
    assert _totals(store) == {"song_A": 3, "song_B": 1, "song_C": 2}
    assert sorted(r.batch_id for r in store.ledger("exact").select("batch_id").distinct().collect()) == [0, 1]
    # The unparsable file is quarantined once although every run retries it.
    assert [(r.file_name, r.reason) for r in store.quarantined().collect()] == [("bad.json", "unparsable")]


def test_crash_before_ledger_does_not_double_count(spark):
    store = StateStore(spark, new_work_dir(spark, "test-crash"))
    files = _files(spark, _first_wave(spark))
    # A run that died after writing its counts but before its ledger entries.
    half = spark.createDataFrame([("song_A", 2, T0)], "item string, cnt long, written_at timestamp")
    store.write(half, PARTIAL_COUNTS, "exact", 0, store.new_attempt())
    assert _totals(store) == {}
    runs.run_exact_batch(files, store)
    assert _totals(store) == {"song_A": 2, "song_B": 1}
    # The dead attempt stays on disk, untouched, and is never read.
    assert store.read_all(PARTIAL_COUNTS).select("attempt").distinct().count() == 2
    assert store.committed(PARTIAL_COUNTS).select("batch_id").distinct().count() == 1


def test_history_sets_next_batch_id(spark):
    store = StateStore(spark, new_work_dir(spark, "test-history"))
    history = spark.createDataFrame([(41, "song_Z", 5)], "batch_id long, item string, cnt long")
    entries = spark.createDataFrame([("exact", "a1.json")], "consumer string, file_name string")
    new = runs.run_exact_batch(_files(spark, _first_wave(spark)), store, entries, history)
    assert {r.item: r.cnt for r in new.collect()} == {"song_A": 1, "song_B": 1}
    stored = sorted(tuple(r) for r in runs.stored_partial_counts(store, history).collect())
    assert stored == [(41, "song_Z", 5), (42, "song_A", 1), (42, "song_B", 1)]


def test_sketch_refresh_accumulates(spark):
    store = StateStore(spark, new_work_dir(spark, "test-sketch"))
    first = _files(spark, _first_wave(spark))
    both = first.unionByName(_files(spark, _second_wave(spark)))
    runs.run_sketch_refresh(first, store)
    again = sorted(runs.run_sketch_refresh(first, store).collect())
    assert again == sorted(build_sketch(valid_events(first)).collect())
    final = sorted(runs.run_sketch_refresh(both, store).collect())
    assert final == sorted(build_sketch(valid_events(both)).collect())
    assert sorted(r.item for r in runs.stored_candidates(store).collect()) == ["song_A", "song_B", "song_C"]


def test_archive_and_live_are_two_batches(spark):
    store = StateStore(spark, new_work_dir(spark, "test-backfill"))
    got = {r.item: (r.archived_cnt, r.live_cnt, r.cnt) for r in runs.backfill_archive(
        _files(spark, _first_wave(spark)), store).collect()}
    assert got == {"song_A": (0, 2, 2), "song_B": (0, 1, 1), "song_C": (1, 0, 1)}


def test_board_modes(spark):
    store = StateStore(spark, new_work_dir(spark, "test-board"))
    files = _files(spark, _first_wave(spark) + _second_wave(spark))
    entries = spark.createDataFrame([], "consumer string, file_name string")
    runs.run_exact_batch(files, store, entries)
    exact = [(r.rank, r.item, r.cnt) for r in frequency_board.board(files, entries, None, None, store, "exact").collect()]
    assert exact == [(1, "song_A", 3), (2, "song_C", 2), (3, "song_B", 1)]
    approx = frequency_board.board(files, entries, None, None, store, "approximate", k=2).collect()
    assert [(r.item, r.cnt) for r in approx] == [("song_A", 3), ("song_C", 2)]
    with pytest.raises(ValueError):
        frequency_board.board(files, entries, None, None, store, "median")


def test_publish_then_count(spark):
    root = new_work_dir(spark, "test-publish")
    requests = spark.createDataFrame(
        [(1, " padded ", None, T0), (2, "42", "CLICK", T0), (3, "42", None, T0)],
        "request_id long, item string, event_type string, requested_at timestamp",
    )
    published = runs.publish_requests_to_log(requests, root).collect()
    assert len({r.message_id for r in published}) == 3
    assert {r.request_id: r.event_type for r in published} == {1: "view", 2: "CLICK", 3: "view"}
    for r in published:
        assert json.loads(r.payload) == {
            "message_id": r.message_id, "event_id": r.item, "event_type": r.event_type, "timestamp": r.ts}
        assert r.file_name == r.message_id + ".json"
    counts = runs.run_exact_batch(runs.read_log_table(spark, root), StateStore(spark, f"{root}/state"))
    assert {r.item: r.cnt for r in counts.collect()} == {" padded ": 1, "42": 2}


def test_raw_json_directory_scan(spark, tmp_path):
    log = tmp_path / "log"
    (log / "processed").mkdir(parents=True)
    (log / "e1.json").write_text(_payload("song_B"))
    (log / "e2.json").write_text('{\n "event_id": "song_A"\n}\n')
    (log / "e3.JSON").write_text(_payload("song_A"))
    (log / "processed" / "e4.json").write_text(_payload("song_C"))
    files = read_json_dir(spark, str(log))
    assert sorted((r.file_name, r.item) for r in valid_events(files).collect()) == [
        ("e1.json", "song_B"), ("e2.json", "song_A")]


def test_replayed_batch_counts_once_and_nothing_is_deleted(spark):
    store = StateStore(spark, new_work_dir(spark, "test-replay"))
    rows = spark.createDataFrame([("song_A", 2, T0)], "item string, cnt long, written_at timestamp")
    first, second = store.new_attempt(), store.new_attempt()
    store.write(rows, PARTIAL_COUNTS, "stream", 3, first)
    store.commit("stream", 3, first)
    store.write(rows, PARTIAL_COUNTS, "stream", 3, second)
    store.commit("stream", 3, second)
    assert [(r.item, r.cnt) for r in store.committed(PARTIAL_COUNTS).collect()] == [("song_A", 2)]
    assert store.read_all(PARTIAL_COUNTS).count() == 2

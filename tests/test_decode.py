"""Payload decoding against Python's strict JSON reader, on payloads built here."""

from __future__ import annotations

import json

from freqboard.functions.decode import decode_events

# Made-up payloads covering every validation rule; none of them is real traffic.
PAYLOADS = [
    '{"message_id": "m1", "event_id": "song_A", "event_type": "view", "timestamp": 1758620829}',
    '  {"event_id": "song_B"}\n',
    '﻿{"event_id": "song_A"}',
    "{'event_id': 'song_A'}",
    '{"event_id": "song_A"',
    '{"event_id": "a"}\n{"event_id": "b"}',
    '{"event_id": "a"} trailing',
    '{"event_id": "a"}]',
    '{"event_id": "a"},{"event_id": "b"}',
    '[{"event_id": "a"}]',
    '"just a string"',
    "",
    "   \n",
    '{"event_id": 7}',
    '{"event_id": -0}',
    '{"event_id": true}',
    '{"event_id": null}',
    '{"event_id": {"id": "x"}}',
    '{"event_id": ["x"]}',
    '{"event_type": "view"}',
    '{"event_id": ""}',
    '{"event_id": "\\u00e9\\u2603"}',
    '{"event_id": NaN}',
    '{"event_id": "x", "timestamp": "1758620829"}',
    '{"event_id": "x", "timestamp": 1758620829000}',
    '{"event_id": "x", "timestamp": -1}',
    '{"event_id": "x", "timestamp": 4102444799}',
    '{"event_id": "x", "timestamp": 1758620829.0}',
    '{"event_id": "x", "message_id": 12, "event_type": null}',
    '{\n  "event_id": "multi",\n  "timestamp": 5\n}',
    '{"event_id": " Padded ", "extra": {"deep": [1, 2, {"k": "v"}]}}',
    None,
]


def python_decode(p):
    """(reason, item, message_id, event_type, ts) by Python's json module, rejecting NaN."""
    if p is None:
        return ("unparsable", None, None, None, None)
    try:
        v = json.loads(p, parse_constant=lambda s: (_ for _ in ()).throw(ValueError(s)))
    except ValueError:
        return ("unparsable", None, None, None, None)
    if not isinstance(v, dict):
        return ("not_object", None, None, None, None)
    e = v.get("event_id")
    if e is None:
        return ("no_item", None, None, None, None)
    if isinstance(e, (bool, dict, list)):
        return ("bad_item", None, None, None, None)
    item = e if isinstance(e, str) else json.dumps(e)
    mid = v.get("message_id") if isinstance(v.get("message_id"), str) else None
    et = v.get("event_type") if isinstance(v.get("event_type"), str) else None
    t = v.get("timestamp")
    ts = t if isinstance(t, int) and not isinstance(t, bool) and 0 <= t <= 4102444799 else None
    return (None, item, mid, et, ts)


def test_decode_matches_python_json(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(PAYLOADS)], "i int, payload string")
    got = {
        r.i: (r.reason, r.item, r.message_id, r.event_type, r.event_ts_seconds)
        for r in decode_events(df).collect()
    }
    for i, p in enumerate(PAYLOADS):
        want = python_decode(p)
        g = got[i]
        if want[0] is None:
            assert g == want, (p, g, want)
        else:
            assert g[0] == want[0], (p, g, want)


def test_parsed_flag_and_reasons(spark):
    df = spark.createDataFrame([("[1, 2]",), ("{}",), ("{",)], "payload string")
    rows = {r.payload: (r.parsed, r.reason) for r in decode_events(df).collect()}
    assert rows == {"[1, 2]": (True, "not_object"), "{}": (True, "no_item"), "{": (False, "unparsable")}

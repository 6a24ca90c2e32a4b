"""Reports without reference SQL, checked against brute force in Python on the odd-rows tables."""

from __future__ import annotations

import json
import math
import unicodedata
from collections import Counter, defaultdict

import duckdb

from freqboard.plans import log_queries as q


def _python_valid_items(tables: str) -> list[str]:
    rows = duckdb.connect().execute(
        f"SELECT payload FROM read_parquet('{tables}/event_files.parquet') "
        "WHERE folder = 'live' AND ends_with(file_name, '.json')"
    ).fetchall()
    items = []
    for (p,) in rows:
        try:
            v = json.loads(p, parse_constant=lambda s: (_ for _ in ()).throw(ValueError(s)))
        except ValueError:
            continue
        if not isinstance(v, dict):
            continue
        e = v.get("event_id")
        if e is None or isinstance(e, (bool, dict, list)):
            continue
        items.append(e if isinstance(e, str) else json.dumps(e))
    return items


def test_item_variant_groups_brute_force(spark, tables_root):
    tables = f"{tables_root}/odd"
    counts = Counter(_python_valid_items(tables))
    groups = defaultdict(list)
    for item, n in counts.items():
        groups[unicodedata.normalize("NFC", item).strip().lower()].append(n)
    want = {f: (len(ns), sum(ns)) for f, ns in groups.items() if len(ns) >= 2}
    got = {r.folded: (r.variants, r.events) for r in q.item_variant_groups(spark, tables).collect()}
    assert got == want
    assert want, "the odd tables hold spelling variants"


def test_heavy_hitters_meet_their_bounds(spark, tables_root):
    tables = f"{tables_root}/odd"
    counts = Counter(_python_valid_items(tables))
    n = sum(counts.values())
    phi, eps = 0.01, math.e / 1000
    got = {r.item: r.est for r in q.heavy_hitters_threshold(spark, tables, phi).collect()}
    for item, c in counts.items():
        if c >= phi * n:
            assert item in got
        if c < (phi - eps) * n:
            assert item not in got
    for item, est in got.items():
        assert counts[item] <= est <= counts[item] + eps * n


def test_rejects_are_quarantined_once_across_calls(spark, tables_root):
    from freqboard.plans import log_queries
    from freqboard.session import new_work_dir
    from freqboard.sources.store import REJECTS, StateStore

    store = StateStore(spark, new_work_dir(spark, "test-quarantine"))
    log_queries.event_validate(spark, f"{tables_root}/sf0.001", store)
    stored = store.read_all(REJECTS).count()
    again = log_queries.event_rejects(spark, f"{tables_root}/sf0.001", store)
    assert stored and store.read_all(REJECTS).count() == again.count() == stored

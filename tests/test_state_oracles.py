"""Queries over ledgers, stored counts, snapshots and shared tables against their reference SQL."""

from __future__ import annotations

import pytest

from freqboard.plans import shared_queries as sh
from freqboard.plans import state_queries as q
from tests.compare import assert_same, duck

CASES = [
    (q.ingest_ledger_scan, q.INGEST_LEDGER_SCAN_SQL),
    (q.ledger_normalize, q.LEDGER_NORMALIZE_SQL),
    (q.ledger_union, q.LEDGER_UNION_SQL),
    (q.unprocessed_events, q.UNPROCESSED_EVENTS_SQL),
    (q.processed_events, q.PROCESSED_EVENTS_SQL),
    (q.candidate_items, q.CANDIDATE_ITEMS_SQL),
    (q.gone_ledger_entries, q.GONE_LEDGER_ENTRIES_SQL),
    (q.consumer_lag, q.CONSUMER_LAG_SQL),
    (q.partial_counts_scan, q.PARTIAL_COUNTS_SCAN_SQL),
    (q.merge_counts_query, q.MERGE_COUNTS_SQL),
    (q.partial_counts_compact, q.PARTIAL_COUNTS_COMPACT_SQL),
    (q.batch_summary, q.BATCH_SUMMARY_SQL),
    (q.batch_replay_check, q.BATCH_REPLAY_CHECK_SQL),
    (q.sketch_snapshot_validate, q.SKETCH_SNAPSHOT_VALIDATE_SQL),
    (q.sketch_load, q.SKETCH_LOAD_SQL),
    (q.sketch_row_totals, q.SKETCH_ROW_TOTALS_SQL),
    (q.sketch_merge, q.SKETCH_MERGE_SQL),
    (q.watchlist_estimates, q.WATCHLIST_ESTIMATES_SQL),
    (q.snapshot_merge_top_k, q.SNAPSHOT_MERGE_TOP_K_SQL),
    (q.weighted_exact_counts, q.WEIGHTED_EXACT_COUNTS_SQL),
    (q.sketch_add_weighted, q.SKETCH_ADD_WEIGHTED_SQL),
    (q.weighted_sketch_top_k, q.WEIGHTED_SKETCH_TOP_K_SQL),
    (sh.user_activity_top_k, sh.USER_ACTIVITY_TOP_K_SQL),
    (sh.user_activity_sketch_top_k, sh.USER_ACTIVITY_SKETCH_TOP_K_SQL),
    (sh.part_frequency_top_k, sh.PART_FREQUENCY_TOP_K_SQL),
    (sh.part_frequency_sketch_top_k, sh.PART_FREQUENCY_SKETCH_TOP_K_SQL),
    (sh.document_word_top_k, sh.DOCUMENT_WORD_TOP_K_SQL),
    (sh.document_word_sketch_top_k, sh.DOCUMENT_WORD_SKETCH_TOP_K_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_root, scale, query, sql):
    tables = f"{tables_root}/{scale}"
    assert_same(query(spark, tables), duck(tables), sql)

"""Queries over the event log against their reference SQL, at two scales and on odd rows."""

from __future__ import annotations

import pytest

from freqboard.plans import log_queries as q
from tests.compare import assert_same, duck

CASES = [
    (q.event_log_scan, q.EVENT_LOG_SCAN_SQL),
    (q.event_decode, q.EVENT_DECODE_SQL),
    (q.event_validate, q.EVENT_VALIDATE_SQL),
    (q.event_rejects, q.EVENT_REJECTS_SQL),
    (q.reject_reasons_summary, q.REJECT_REASONS_SUMMARY_SQL),
    (q.event_type_counts, q.EVENT_TYPE_COUNTS_SQL),
    (q.duplicate_message_ids, q.DUPLICATE_MESSAGE_IDS_SQL),
    (q.duplicate_payloads, q.DUPLICATE_PAYLOADS_SQL),
    (q.late_events, q.LATE_EVENTS_SQL),
    (q.exact_counts_query, q.EXACT_COUNTS_SQL),
    (q.exact_top_k, q.EXACT_TOP_K_SQL),
    (q.sketch_buckets_query, q.SKETCH_BUCKETS_SQL),
    (q.sketch_build, q.SKETCH_BUILD_SQL),
    (q.sketch_estimate, q.SKETCH_ESTIMATE_SQL),
    (q.sketch_top_k_query, q.SKETCH_TOP_K_SQL),
    (q.cell_collision_report, q.CELL_COLLISION_REPORT_SQL),
    (q.sketch_accuracy_report, q.SKETCH_ACCURACY_REPORT_SQL),
    (q.sketch_error_bound_check, q.SKETCH_ERROR_BOUND_CHECK_SQL),
    (q.heavy_hitters_threshold, q.HEAVY_HITTERS_THRESHOLD_SQL),
    (q.daily_exact_top_k, q.DAILY_EXACT_TOP_K_SQL),
    (q.hourly_sketches, q.HOURLY_SKETCHES_SQL),
    (q.range_sketch_top_k, q.RANGE_SKETCH_TOP_K_SQL),
    (q.topk_overlap, q.TOPK_OVERLAP_SQL),
    (q.sketch_width_search, q.SKETCH_WIDTH_SEARCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_root, scale, query, sql):
    tables = f"{tables_root}/{scale}"
    assert_same(query(spark, tables), duck(tables), sql)

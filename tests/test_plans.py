"""Plan shapes that keep the jobs fast at scale."""

from __future__ import annotations

import contextlib
import io

from freqboard.plans import log_queries as q
from freqboard.plans import shared_queries as sh


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_counting_aggregates_before_the_shuffle_and_prunes_the_scan(spark, tables_root):
    df = q.exact_counts_query(spark, f"{tables_root}/sf0.001")
    plan = _plan(df)
    assert "partial_count" in plan
    formatted = _formatted(df)
    assert "EqualTo(folder,live)" in formatted and "StringEndsWith(file_name,.json)" in formatted
    assert "ReadSchema: struct<file_name:string,folder:string,payload:string>" in formatted


def test_decoding_parses_each_payload_in_one_place(spark, tables_root):
    plan = _plan(q.exact_counts_query(spark, f"{tables_root}/sf0.001"))
    # The wrapped parse appears once, in the generator that pins it.
    assert plan.count("parseJson(concat([") == 1


def test_top_k_and_per_group_limits(spark, tables_root):
    t = f"{tables_root}/sf0.001"
    assert "TakeOrderedAndProject" in _plan(q.exact_top_k(spark, t))
    daily = _plan(q.daily_exact_top_k(spark, t))
    assert "WindowGroupLimit" in daily and "Partial" in daily


def test_sketch_lookups_broadcast_and_stay_in_the_jvm(spark, tables_root):
    plan = _plan(sh.document_word_sketch_top_k(spark, f"{tables_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_only_the_unicode_fold_uses_python_and_it_is_vectorized(spark, tables_root):
    plan = _plan(q.item_variant_groups(spark, f"{tables_root}/sf0.001"))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan

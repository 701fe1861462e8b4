"""Physical plans: pushdown, pruning, no Python UDFs and no cartesian products."""

from __future__ import annotations

import contextlib
import io

from conftest import data
from joinwright.plans import feed, students, titles


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_reach_the_scan_and_columns_are_pruned(spark):
    plan = _plan(students.filtered_equi_join(spark, data("sf0.001")))
    assert "GreaterThanOrEqual(year,1990)" in plan
    assert "GreaterThan(s1,80)" in plan and "GreaterThan(s3,80)" in plan
    assert "ReadSchema: struct<id:bigint,s1:int,s2:int,s3:int>" in plan
    assert "ReadSchema: struct<id:bigint,name:string,year:int>" in plan


def test_bloom_probe_is_a_broadcast_with_no_python(spark):
    plan = _plan(students.bloom_join_filtered(spark, data("sf0.001"), preset="v7"))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_cartesian_product_or_python_in_heavy_queries(spark):
    folder = data("sf0.001")
    for df in (
        titles.similarity_join(spark, folder),
        titles.pair_jaccard_distance(spark, folder),
        feed.student_update_history_join(spark, folder),
        students.bloom_pass_counts(spark, folder),
    ):
        plan = _plan(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan

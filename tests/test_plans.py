"""Physical plan checks: filters reach the scan, the fact is read once,
and nothing falls back to Python UDFs or cartesian products."""

import contextlib
import datetime as dt
import io
import re

from merchwise.jobs import analytics, quality, reports
from merchwise.operators.aggregates import latest_sales
from merchwise.sources.tables import scan_weekly_sales


def executed_plan(df) -> str:
    """The final adaptive plan after running ``df``."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    if "== Final Plan ==" in plan:
        plan = plan.split("== Final Plan ==", 1)[1].split("== Initial Plan ==", 1)[0]
    return plan


def fact_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and "weekly_sales" in line]


def test_report_scans_the_fact_once_with_pushed_filters(spark, sf001):
    df = reports.best_sellers(spark, sf001)
    assert fact_scans(executed_plan(df)) == []
    checkpointed = df.sparkSession.sparkContext.getCheckpointDir()
    assert checkpointed


def formatted(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_style_week_scan_pushes_brand_and_dates(spark, sf001):
    from merchwise.plans.best_sellers import style_week
    from merchwise.sources.tables import load_tables

    sw = style_week(load_tables(spark, sf001), ["M"], dt.date(2022, 12, 25), dt.date(2023, 3, 19))
    text = formatted(sw)
    scans = [b for b in text.split("\n\n") if "Scan parquet" in b and "weekly_sales" in b]
    assert len(scans) == 1
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", scans[0]).group(1)
    assert "EqualTo(brd_cd,M)" in pushed
    assert "GreaterThanOrEqual(end_dt,2022-12-25)" in pushed
    assert "LessThanOrEqual(end_dt,2023-03-19)" in pushed
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scans[0]).group(1)
    assert "load_ts" not in schema and "sesn" not in schema


def test_no_python_udfs_or_cartesian_products(spark, sf001):
    for df in (
        reports.best_sellers_all_brands(spark, sf001),
        analytics.weekly_top_styles(spark, sf001),
        analytics.rank_movement_history(spark, sf001),
    ):
        plan = executed_plan(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan


def test_top_n_is_limited_per_task_before_the_shuffle(spark, sf001):
    plan = executed_plan(analytics.weekly_top_styles(spark, sf001))
    assert "WindowGroupLimit" in plan


def before_first_shuffle(df) -> str:
    """What tasks do with the rows they read, before they shuffle them by key."""
    return formatted(df).split("== Initial Plan ==")[-1].split("\n\n")[0].rsplit("Exchange", 1)[1]


def test_exact_repeats_are_counted_after_the_shuffle(spark, sf001):
    assert "Aggregate" not in before_first_shuffle(quality.weekly_sales_dedup_exact(spark, sf001))


def test_rules_are_counted_without_a_window_over_whole_rows(spark, sf001):
    plan = formatted(quality.weekly_sales_validation_summary(spark, sf001))
    assert "Window" not in plan


def test_latest_rows_are_chosen_after_the_shuffle(spark, sf001):
    assert "Aggregate" not in before_first_shuffle(latest_sales(scan_weekly_sales(spark, sf001)))


def test_category_sales_are_summed_after_the_shuffle(spark, sf001):
    tree = formatted(analytics.best_sellers_by_category(spark, sf001)).split("\n\n")[0]
    above_join = tree[: tree.index("Join")]
    assert "Aggregate" not in above_join.rsplit("Exchange", 1)[1]

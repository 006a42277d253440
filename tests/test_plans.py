"""Plan shape: reports stay in the JVM, scans read only needed columns with filters
pushed down, the fact is aggregated before it meets a master, and no window sorts the
whole fact in one task."""

from __future__ import annotations

import re

import pytest

from salesyard.plans import food, incremental, normalized, retail, star


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [retail.retail_customer_rank, retail.retail_cumulative_sales,
                                 star.star_membership_trend, normalized.norm_regional_dashboard,
                                 incremental.incr_running_revenue, food.food_orders_after_date])
def test_no_python_in_report_plans(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan(retail.retail_total_revenue(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas == ["total_amount:decimal(10,2)"]


def test_cut_off_filter_reaches_the_scan(spark, small_dir):
    text = plan(food.food_orders_after_date(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(order_date", text)


def test_fact_is_aggregated_before_the_member_join(spark, small_dir):
    text = plan(star.star_customer_sales(spark, small_dir))
    join_at = min(i for i in (text.find("SortMergeJoin"), text.find("BroadcastHashJoin"), text.find("ShuffledHashJoin"))
                  if i >= 0)
    below = text[join_at:]
    assert re.search(r"HashAggregate\(keys=\[customer_id#\d+L?\]", below)


def test_running_total_window_is_partitioned(spark, small_dir):
    text = plan(retail.retail_cumulative_sales(spark, small_dir))
    windows = re.findall(r"Window \[[^\n]*\], \[([^\]]*)\], \[", text)
    big = [w for w in windows if "_range" in w]
    assert big, windows

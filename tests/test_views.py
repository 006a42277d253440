"""Views recompute on read, and reports refuse a state under two regions."""

from __future__ import annotations

import os

import pytest

from salesyard.plans import food, normalized, retail

TABLES = ["food_orders", "shoppers", "store_sales", "products", "branches", "calendar_days"]


@pytest.fixture()
def warehouse(spark, small_dir, scratch):
    """A writable copy of the stored tables."""
    for table in TABLES:
        spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")).write.parquet(
            os.path.join(scratch, f"{table}.parquet"))
    return scratch


@pytest.mark.parametrize("job, view, table, measure", [
    (food.food_customer_spend, "food_customer_spend", "food_orders", "totalspent"),
    (food.food_customer_sales_view, "food_customer_sales", "food_orders", "total_amount_spent"),
    (retail.retail_top_customers_view, "top_customers", "store_sales", "total_spent"),
    (retail.retail_sales_report_view, "sales_report", "store_sales", "total_amount"),
])
def test_a_view_sees_rows_that_arrive_later(spark, warehouse, job, view, table, measure):
    job(spark, warehouse)
    total = lambda: spark.sql(f"SELECT SUM({measure}) FROM {view}").first()[0]
    before = total()
    path = os.path.join(warehouse, f"{table}.parquet")
    spark.read.parquet(path).limit(10**9).write.mode("append").parquet(path)
    assert total() == 2 * before


@pytest.mark.parametrize("report", [
    normalized.norm_geo_hierarchy, normalized.norm_city_sales, normalized.norm_state_revenue,
    normalized.norm_region_revenue, normalized.norm_top10_branches, normalized.norm_regional_dashboard])
def test_a_state_under_two_regions_fails_every_report(spark, warehouse, report):
    path = os.path.join(warehouse, "branches.parquet")
    known = spark.read.parquet(path).where("region IS NOT NULL").limit(1)
    known.selectExpr("branch_id + 1000 AS branch_id", "branch_name", "city", "state", "'Elsewhere' AS region",
                     "manager_name").write.mode("append").parquet(path)
    with pytest.raises(Exception, match="two regions"):
        report(spark, warehouse).collect()

"""Customer retention: who buys again, by month of the first purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..sources.tables import Warehouse


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def customer_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers and revenue per cohort (month of first purchase) and month since then.

    Sales are added up per customer and month first, so a customer has few rows afterwards.
    """
    sales = Warehouse(spark, source_dir).sales.where("customer_id IS NOT NULL AND sale_date IS NOT NULL")
    months = sales.groupBy("customer_id", month_start("sale_date").alias("month")).agg(F.sum("total_amount").alias("revenue"))
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (_month_number("month") - _month_number("cohort_month")).cast("bigint")
    return cohorts.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


# ---- reference SQL (DuckDB) over the same tables, used by the tests ----------------------

CUSTOMER_RETENTION_COHORTS_SQL = """
WITH s AS (SELECT *, MIN(sale_date) OVER (PARTITION BY customer_id) AS first_day FROM store_sales
           WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL)
SELECT CAST(date_trunc('month', first_day) AS DATE) AS cohort_month,
       date_diff('month', first_day, sale_date) AS months_since,
       COUNT(DISTINCT customer_id) AS active_customers, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
FROM s GROUP BY 1, 2
"""

"""Star-schema reports: the sales fact joined to customer, product, branch and date
dimensions.

Two report sets share this module: the first data mart (``mart_*``) and the full star
dashboards (``star_*``).  Every join is inner, so members without sales never appear and
a sale with a NULL or unknown member drops; a member id stored several times joins every
copy.  Each report is declared as joins, groups and measures for ``summarize_through``,
which pre-aggregates the fact per join key before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_number
from ..operators.aggregate import (COUNT, DISTINCT, MEAN, MONEY, UNITS, asc, desc, measure,
                                   summarize_through, top_k)
from ..sources.tables import Warehouse
from .sql import mean_sql

REV = "total_amount"
QTY = "quantity"


def _w(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir)


# ---- DataFrame-level reports --------------------------------------------------------------

def customer_revenue(sales, shoppers, groups, measures):
    """Measures per ``groups`` of the fact joined to the customer master."""
    return summarize_through(sales, [("customer_id", shoppers)], groups, measures)


def product_revenue(sales, products, groups, measures):
    """Measures per ``groups`` of the fact joined to the product master."""
    return summarize_through(sales, [("product_id", products)], groups, measures)


def branch_revenue(sales, branches, groups, measures):
    """Measures per ``groups`` of the fact joined to the branch master."""
    return summarize_through(sales, [("branch_id", branches)], groups, measures)


def date_revenue(sales, calendar, groups, measures):
    """Measures per ``groups`` of the fact joined to the calendar on ``date_id``."""
    return summarize_through(sales, [("date_id", calendar)], groups, measures)


def monthly_order(df: DataFrame) -> DataFrame:
    """Sort by year and calendar month (January first), never by month name."""
    return (df.withColumn("_month_no", month_number("month"))
            .orderBy(asc("year"), asc("_month_no")).drop("_month_no"))


# ---- data mart jobs -------------------------------------------------------------------------

def mart_customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer id, name and membership, highest first."""
    w = _w(spark, source_dir)
    return (customer_revenue(w.sales, w.shoppers, ["customer_id", "customer_name", "membership"],
                             [measure("total_spent", MONEY, REV)])
            .orderBy(desc("total_spent")))


def mart_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per product with category and brand, highest revenue first."""
    w = _w(spark, source_dir)
    return (product_revenue(w.sales, w.products, ["product_id", "product_name", "category", "brand"],
                            [measure("total_units_sold", UNITS, QTY), measure("total_revenue", MONEY, REV)])
            .orderBy(desc("total_revenue")))


def mart_branch_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per branch with its state, highest first."""
    w = _w(spark, source_dir)
    return (branch_revenue(w.sales, w.branches, ["branch_id", "branch_name", "state"],
                           [measure("total_revenue", MONEY, REV)])
            .orderBy(desc("total_revenue")))


def mart_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per year, quarter and month of the calendar, in calendar order."""
    w = _w(spark, source_dir)
    return monthly_order(date_revenue(w.sales, w.calendar, ["year", "quarter", "month"],
                                      [measure("monthly_revenue", MONEY, REV)]))


def mart_state_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per branch state: branches that sold, quantity and revenue."""
    w = _w(spark, source_dir)
    return (branch_revenue(w.sales, w.branches, ["state"],
                           [measure("total_branches", DISTINCT, "branch_id"),
                            measure("total_quantity", UNITS, QTY), measure("total_revenue", MONEY, REV)])
            .orderBy(desc("total_revenue")))


def mart_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product category: distinct products sold, units and revenue."""
    w = _w(spark, source_dir)
    return (product_revenue(w.sales, w.products, ["category"],
                            [measure("distinct_products_sold", DISTINCT, "product_id"),
                             measure("total_units_sold", UNITS, QTY), measure("category_revenue", MONEY, REV)])
            .orderBy(desc("category_revenue")))


def mart_top_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer name with the highest spend."""
    w = _w(spark, source_dir)
    groups = customer_revenue(w.sales, w.shoppers, ["customer_name"], [measure("total_spent", MONEY, REV)])
    return top_k(groups, 1, [desc("total_spent"), asc("customer_name")])


def mart_top10_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest spend, with membership."""
    w = _w(spark, source_dir)
    keys = ["customer_id", "customer_name", "membership"]
    groups = customer_revenue(w.sales, w.shoppers, keys, [measure("total_spent", MONEY, REV)])
    return top_k(groups, 10, [desc("total_spent")] + [asc(k) for k in keys])


def mart_top10_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest revenue, with category and units sold."""
    w = _w(spark, source_dir)
    keys = ["product_id", "product_name", "category"]
    groups = product_revenue(w.sales, w.products, keys,
                             [measure("units_sold", UNITS, QTY), measure("total_revenue", MONEY, REV)])
    return top_k(groups, 10, [desc("total_revenue")] + [asc(k) for k in keys])


def mart_branch_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every branch with sales, with city and state, by revenue."""
    w = _w(spark, source_dir)
    return (branch_revenue(w.sales, w.branches, ["branch_id", "branch_name", "city", "state"],
                           [measure("total_revenue", MONEY, REV)])
            .orderBy(desc("total_revenue"), asc("branch_id")))


def mart_daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar date with sales: month, transactions, items and revenue."""
    w = _w(spark, source_dir)
    return (date_revenue(w.sales, w.calendar, ["date", "month"],
                         [measure("total_transactions", COUNT, "sale_id"), measure("items_sold", UNITS, QTY),
                          measure("daily_revenue", MONEY, REV)])
            .orderBy(asc("date")))


# ---- star dashboard jobs --------------------------------------------------------------------

def star_customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per customer id, name and membership."""
    w = _w(spark, source_dir)
    return (customer_revenue(w.sales, w.shoppers, ["customer_id", "customer_name", "membership"],
                             [measure("total_units_bought", UNITS, QTY), measure("total_sales", MONEY, REV)])
            .orderBy(desc("total_sales")))


def star_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per product with category and brand."""
    return mart_product_revenue(spark, source_dir)


def star_branch_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per branch with city and state."""
    w = _w(spark, source_dir)
    return (branch_revenue(w.sales, w.branches, ["branch_id", "branch_name", "city", "state"],
                           [measure("total_units_sold", UNITS, QTY), measure("total_revenue", MONEY, REV)])
            .orderBy(desc("total_revenue")))


def star_state_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per branch state: branches that sold, units and revenue."""
    w = _w(spark, source_dir)
    return (branch_revenue(w.sales, w.branches, ["state"],
                           [measure("total_branches", DISTINCT, "branch_id"),
                            measure("total_units_sold", UNITS, QTY), measure("total_revenue", MONEY, REV)])
            .orderBy(desc("total_revenue")))


def star_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per year and month, in calendar order."""
    w = _w(spark, source_dir)
    return monthly_order(date_revenue(w.sales, w.calendar, ["year", "month"],
                                      [measure("total_units_sold", UNITS, QTY),
                                       measure("monthly_revenue", MONEY, REV)]))


def star_quarterly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per year and quarter."""
    w = _w(spark, source_dir)
    return (date_revenue(w.sales, w.calendar, ["year", "quarter"],
                         [measure("total_units_sold", UNITS, QTY), measure("quarterly_revenue", MONEY, REV)])
            .orderBy(asc("year"), asc("quarter")))


def star_top10_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest spend, with city and membership."""
    w = _w(spark, source_dir)
    keys = ["customer_id", "customer_name", "city", "membership"]
    groups = customer_revenue(w.sales, w.shoppers, keys, [measure("total_spent", MONEY, REV)])
    return top_k(groups, 10, [desc("total_spent")] + [asc(k) for k in keys])


def star_top10_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest revenue, with category and units sold."""
    return mart_top10_products(spark, source_dir)


def star_top10_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten branches with the highest revenue, with location and manager."""
    w = _w(spark, source_dir)
    keys = ["branch_id", "branch_name", "city", "state", "manager_name"]
    groups = branch_revenue(w.sales, w.branches, keys, [measure("total_revenue", MONEY, REV)])
    return top_k(groups, 10, [desc("total_revenue")] + [asc(k) for k in keys])


def star_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: distinct products sold, units and revenue."""
    w = _w(spark, source_dir)
    return (product_revenue(w.sales, w.products, ["category"],
                            [measure("total_products", DISTINCT, "product_id"),
                             measure("total_units_sold", UNITS, QTY), measure("category_revenue", MONEY, REV)])
            .orderBy(desc("category_revenue")))


def star_membership_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per membership tier: customers, transactions, items, mean and total revenue."""
    w = _w(spark, source_dir)
    return (customer_revenue(w.sales, w.shoppers, ["membership"],
                             [measure("total_customers", DISTINCT, "customer_id"),
                              measure("total_transactions", COUNT, "sale_id"),
                              measure("total_items_purchased", UNITS, QTY),
                              measure("avg_transaction", MEAN, REV), measure("total_revenue", MONEY, REV)])
            .orderBy(desc("total_revenue")))


def star_product_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category, brand, name and price: units and revenue."""
    w = _w(spark, source_dir)
    groups = product_revenue(w.sales, w.products, ["category", "brand", "product_name", "price"],
                             [measure("total", UNITS, QTY), measure("revenue", MONEY, REV)])
    return (groups.select("category", "brand", "product_name", F.col("price").alias("unit_price"),
                          "total", "revenue")
            .orderBy(desc("revenue")))


def star_branch_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, state, city, branch and manager: invoices, items and revenue."""
    w = _w(spark, source_dir)
    return (branch_revenue(w.sales, w.branches, ["region", "state", "city", "branch_name", "manager_name"],
                           [measure("total_invoices", DISTINCT, "sale_id"), measure("items_sold", UNITS, QTY),
                            measure("total_branch_revenue", MONEY, REV)])
            .orderBy(desc("total_branch_revenue")))


def star_regional_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per branch region: branches that sold, units and revenue."""
    w = _w(spark, source_dir)
    return (branch_revenue(w.sales, w.branches, ["region"],
                           [measure("branch_count", DISTINCT, "branch_id"),
                            measure("total_units_sold", UNITS, QTY), measure("regional_revenue", MONEY, REV)])
            .orderBy(desc("regional_revenue")))


def star_daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar date with sales: weekday, weekend flag, transactions, units, revenue."""
    w = _w(spark, source_dir)
    return (date_revenue(w.sales, w.calendar, ["date", "day_name", "is_weekend"],
                         [measure("daily_transactions", COUNT, "sale_id"),
                          measure("total_units_sold", UNITS, QTY), measure("daily_revenue", MONEY, REV)])
            .orderBy(asc("date")))


# ---- reference SQL (DuckDB) over the same tables, used by the tests ----------------------

_S = "CAST(SUM(s.total_amount) AS DECIMAL(20,2))"
_Q = "CAST(SUM(s.quantity) AS BIGINT)"
_SC = "FROM store_sales s JOIN shoppers c ON s.customer_id = c.customer_id"
_SP = "FROM store_sales s JOIN products p ON s.product_id = p.product_id"
_SB = "FROM store_sales s JOIN branches b ON s.branch_id = b.branch_id"
_SD = "FROM store_sales s JOIN calendar_days d ON s.date_id = d.date_id"

MART_CUSTOMER_SALES_SQL = f"""
SELECT s.customer_id, c.customer_name, c.membership, {_S} AS total_spent {_SC}
GROUP BY s.customer_id, c.customer_name, c.membership
"""
MART_PRODUCT_REVENUE_SQL = f"""
SELECT s.product_id, p.product_name, p.category, p.brand, {_Q} AS total_units_sold, {_S} AS total_revenue {_SP}
GROUP BY s.product_id, p.product_name, p.category, p.brand
"""
STAR_PRODUCT_REVENUE_SQL = MART_PRODUCT_REVENUE_SQL
MART_BRANCH_REVENUE_SQL = f"""
SELECT s.branch_id, b.branch_name, b.state, {_S} AS total_revenue {_SB} GROUP BY s.branch_id, b.branch_name, b.state
"""
MART_MONTHLY_REVENUE_SQL = f"""
SELECT d.year, d.quarter, d.month, {_S} AS monthly_revenue {_SD} GROUP BY d.year, d.quarter, d.month
"""
MART_STATE_REVENUE_SQL = f"""
SELECT b.state, CAST(COUNT(DISTINCT s.branch_id) AS BIGINT) AS total_branches, {_Q} AS total_quantity,
       {_S} AS total_revenue {_SB} GROUP BY b.state
"""
MART_CATEGORY_REVENUE_SQL = f"""
SELECT p.category, CAST(COUNT(DISTINCT s.product_id) AS BIGINT) AS distinct_products_sold,
       {_Q} AS total_units_sold, {_S} AS category_revenue {_SP} GROUP BY p.category
"""
MART_TOP_CUSTOMER_SQL = f"""
SELECT c.customer_name, {_S} AS total_spent {_SC} GROUP BY c.customer_name
ORDER BY total_spent DESC NULLS LAST, customer_name ASC NULLS FIRST LIMIT 1
"""
MART_TOP10_CUSTOMERS_SQL = f"""
SELECT s.customer_id, c.customer_name, c.membership, {_S} AS total_spent {_SC}
GROUP BY s.customer_id, c.customer_name, c.membership
ORDER BY total_spent DESC NULLS LAST, customer_id NULLS FIRST, customer_name NULLS FIRST, membership NULLS FIRST
LIMIT 10
"""
MART_TOP10_PRODUCTS_SQL = f"""
SELECT s.product_id, p.product_name, p.category, {_Q} AS units_sold, {_S} AS total_revenue {_SP}
GROUP BY s.product_id, p.product_name, p.category
ORDER BY total_revenue DESC NULLS LAST, product_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST
LIMIT 10
"""
STAR_TOP10_PRODUCTS_SQL = MART_TOP10_PRODUCTS_SQL
MART_BRANCH_LEADERBOARD_SQL = f"""
SELECT s.branch_id, b.branch_name, b.city, b.state, {_S} AS total_revenue {_SB}
GROUP BY s.branch_id, b.branch_name, b.city, b.state
"""
MART_DAILY_TREND_SQL = f"""
SELECT d.date, d.month, CAST(COUNT(s.sale_id) AS BIGINT) AS total_transactions, {_Q} AS items_sold,
       {_S} AS daily_revenue {_SD} GROUP BY d.date, d.month
"""
STAR_CUSTOMER_SALES_SQL = f"""
SELECT s.customer_id, c.customer_name, c.membership, {_Q} AS total_units_bought, {_S} AS total_sales {_SC}
GROUP BY s.customer_id, c.customer_name, c.membership
"""
STAR_BRANCH_REVENUE_SQL = f"""
SELECT s.branch_id, b.branch_name, b.city, b.state, {_Q} AS total_units_sold, {_S} AS total_revenue {_SB}
GROUP BY s.branch_id, b.branch_name, b.city, b.state
"""
STAR_STATE_REVENUE_SQL = f"""
SELECT b.state, CAST(COUNT(DISTINCT s.branch_id) AS BIGINT) AS total_branches, {_Q} AS total_units_sold,
       {_S} AS total_revenue {_SB} GROUP BY b.state
"""
STAR_MONTHLY_REVENUE_SQL = f"""
SELECT d.year, d.month, {_Q} AS total_units_sold, {_S} AS monthly_revenue {_SD} GROUP BY d.year, d.month
"""
STAR_QUARTERLY_REVENUE_SQL = f"""
SELECT d.year, d.quarter, {_Q} AS total_units_sold, {_S} AS quarterly_revenue {_SD} GROUP BY d.year, d.quarter
"""
STAR_TOP10_CUSTOMERS_SQL = f"""
SELECT s.customer_id, c.customer_name, c.city, c.membership, {_S} AS total_spent {_SC}
GROUP BY s.customer_id, c.customer_name, c.city, c.membership
ORDER BY total_spent DESC NULLS LAST, customer_id NULLS FIRST, customer_name NULLS FIRST, city NULLS FIRST,
         membership NULLS FIRST
LIMIT 10
"""
STAR_TOP10_BRANCHES_SQL = f"""
SELECT s.branch_id, b.branch_name, b.city, b.state, b.manager_name, {_S} AS total_revenue {_SB}
GROUP BY s.branch_id, b.branch_name, b.city, b.state, b.manager_name
ORDER BY total_revenue DESC NULLS LAST, branch_id NULLS FIRST LIMIT 10
"""
STAR_CATEGORY_REVENUE_SQL = f"""
SELECT p.category, CAST(COUNT(DISTINCT s.product_id) AS BIGINT) AS total_products,
       {_Q} AS total_units_sold, {_S} AS category_revenue {_SP} GROUP BY p.category
"""
STAR_MEMBERSHIP_TREND_SQL = f"""
SELECT c.membership, CAST(COUNT(DISTINCT s.customer_id) AS BIGINT) AS total_customers,
       CAST(COUNT(s.sale_id) AS BIGINT) AS total_transactions, {_Q} AS total_items_purchased,
       {mean_sql('s.total_amount')} AS avg_transaction, {_S} AS total_revenue {_SC}
GROUP BY c.membership
"""
STAR_PRODUCT_DASHBOARD_SQL = f"""
SELECT p.category, p.brand, p.product_name, p.price AS unit_price, {_Q} AS total, {_S} AS revenue {_SP}
GROUP BY p.category, p.brand, p.product_name, p.price
"""
STAR_BRANCH_DASHBOARD_SQL = f"""
SELECT b.region, b.state, b.city, b.branch_name, b.manager_name,
       CAST(COUNT(DISTINCT s.sale_id) AS BIGINT) AS total_invoices, {_Q} AS items_sold,
       {_S} AS total_branch_revenue {_SB}
GROUP BY b.region, b.state, b.city, b.branch_name, b.manager_name
"""
STAR_REGIONAL_SALES_SQL = f"""
SELECT b.region, CAST(COUNT(DISTINCT s.branch_id) AS BIGINT) AS branch_count, {_Q} AS total_units_sold,
       {_S} AS regional_revenue {_SB} GROUP BY b.region
"""
STAR_DAILY_TREND_SQL = f"""
SELECT d.date, d.day_name, d.is_weekend, CAST(COUNT(s.sale_id) AS BIGINT) AS daily_transactions,
       {_Q} AS total_units_sold, {_S} AS daily_revenue {_SD} GROUP BY d.date, d.day_name, d.is_weekend
"""

"""Food-ordering reports: spend, order counts and revenue by category and status.

Orders refer to the shared customer master (``shoppers``) and to the menu
(``food_menu``).  Joins are inner, so orders with a NULL or unknown customer or dish drop,
and a customer id stored several times in the master joins every copy.  Orders are
pre-aggregated per join key before they meet the master.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.measures import money_total
from ..functions.names import full_name
from ..operators.aggregate import asc, desc, pre_aggregate, recount, top_k
from ..sources.tables import Warehouse
from .views import create_view

CUSTOMER_SPEND_VIEW = "food_customer_spend"
CUSTOMER_SALES_VIEW = "food_customer_sales"
# Orders placed after this day are listed by the after-date report.
DEFAULT_CUTOFF = "2025-12-01"

# Orders are added up per customer before they meet the customer table.
CUSTOMER_SPEND_VIEW_TEXT = """
SELECT o.customer_id, concat(s.first_name, ' ', s.last_name) AS {name},
       CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS {total}
FROM (SELECT customer_id, SUM(total_amount) AS total_amount FROM {{food_orders}} GROUP BY customer_id) o
JOIN {{shoppers}} s ON o.customer_id = s.customer_id
GROUP BY o.customer_id, s.first_name, s.last_name {order}
"""


def _spend_groups(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per (customer_id, first_name, last_name): total spend and number of orders."""
    per_customer = pre_aggregate(orders, ["customer_id"], sums=["total_amount"], counts=["order_id"])
    names = shoppers.select("customer_id", "first_name", "last_name")
    return (per_customer.join(names, "customer_id")
            .groupBy("customer_id", "first_name", "last_name")
            .agg(money_total("total_amount").alias("totalspent"), recount("order_id").alias("orderplaced")))


def customer_spend(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Spend per customer id and name, by id."""
    groups = _spend_groups(orders, shoppers)
    return (groups.select("customer_id", full_name().alias("customername"), "totalspent")
            .orderBy(asc("customer_id")))


def top_spenders(orders: DataFrame, shoppers: DataFrame, k: int) -> DataFrame:
    """The ``k`` customers with the highest spend (ties by id, then name)."""
    groups = _spend_groups(orders, shoppers)
    best = top_k(groups, k, [desc("totalspent"), asc("customer_id"), asc("first_name"), asc("last_name")])
    return best.select("customer_id", full_name().alias("customername"), "totalspent")


def order_counts(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orders per customer, most first."""
    groups = _spend_groups(orders, shoppers)
    return (groups.select("customer_id", full_name().alias("customername"), "orderplaced")
            .orderBy(desc("orderplaced")))


def total_revenue(orders: DataFrame) -> DataFrame:
    """One row: the total of every order amount."""
    return orders.agg(money_total("total_amount").alias("totalrevenue"))


def category_revenue(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Revenue per menu category, highest first."""
    per_dish = pre_aggregate(orders, ["food_id"], sums=["total_amount"])
    return (per_dish.join(menu.select("food_id", "category"), "food_id")
            .groupBy("category").agg(money_total("total_amount").alias("revenue"))
            .orderBy(desc("revenue")))


def status_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per order status, highest first."""
    return (orders.groupBy("status").agg(money_total("total_amount").alias("revenue"))
            .orderBy(desc("revenue")))


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``Delivered``."""
    return (orders.where(F.col("status") == "Delivered")
            .select("order_id", "customer_id", "food_id", "status", "total_amount"))


def orders_after(orders: DataFrame, shoppers: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Orders whose calendar day is after ``cutoff``, oldest first, with the customer name.

    ``to_date(order_date) > cutoff`` is written as ``order_date >= cutoff + 1 day`` so the
    bound reaches the Parquet scan as a plain timestamp filter.
    """
    next_day = F.date_add(F.lit(cutoff).cast("date"), 1).cast("timestamp_ntz")
    late = orders.where(F.col("order_date") >= next_day)
    names = shoppers.select("customer_id", "first_name", "last_name")
    return (late.join(names, "customer_id")
            .select("order_id", full_name().alias("customername"), "order_date", "status", "total_amount")
            .orderBy(asc("order_date")))


# ---- jobs -------------------------------------------------------------------------------

def food_customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per customer, as the view ``food_customer_spend``."""
    return create_view(spark, CUSTOMER_SPEND_VIEW, CUSTOMER_SPEND_VIEW_TEXT.format(
        name="customername", total="totalspent", order="ORDER BY o.customer_id"), source_dir)


def food_customer_sales_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The view ``food_customer_sales``: customer id, full name and total amount spent."""
    return create_view(spark, CUSTOMER_SALES_VIEW, CUSTOMER_SPEND_VIEW_TEXT.format(
        name="customer_name", total="total_amount_spent", order=""), source_dir)


def food_top_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer with the highest food spend."""
    w = Warehouse(spark, source_dir)
    return top_spenders(w.food_orders, w.shoppers, 1)


def food_top3_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three customers with the highest food spend."""
    w = Warehouse(spark, source_dir)
    return top_spenders(w.food_orders, w.shoppers, 3)


def food_total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue of all food orders."""
    return total_revenue(Warehouse(spark, source_dir).food_orders)


def food_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Food revenue per menu category."""
    w = Warehouse(spark, source_dir)
    return category_revenue(w.food_orders, w.food_menu)


def food_status_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Food revenue per order status."""
    return status_revenue(Warehouse(spark, source_dir).food_orders)


def food_delivered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Food orders with status ``Delivered``."""
    return delivered_orders(Warehouse(spark, source_dir).food_orders)


def food_orders_after_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Food orders placed after the cut-off day, oldest first."""
    w = Warehouse(spark, source_dir)
    return orders_after(w.food_orders, w.shoppers)


def food_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Food orders per customer."""
    w = Warehouse(spark, source_dir)
    return order_counts(w.food_orders, w.shoppers)


# ---- reference SQL (DuckDB) over the same tables, used by the tests ----------------------

FOOD_CUSTOMER_SPEND_SQL = """
SELECT o.customer_id, s.first_name || ' ' || s.last_name AS customername,
       CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS totalspent
FROM food_orders o JOIN shoppers s ON o.customer_id = s.customer_id
GROUP BY o.customer_id, s.first_name, s.last_name
"""

FOOD_CUSTOMER_SALES_VIEW_SQL = """
SELECT o.customer_id, s.first_name || ' ' || s.last_name AS customer_name,
       CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS total_amount_spent
FROM food_orders o JOIN shoppers s ON o.customer_id = s.customer_id
GROUP BY o.customer_id, s.first_name, s.last_name
"""

FOOD_TOP_CUSTOMERS_SQL = """
SELECT customer_id, customername, totalspent FROM (
  SELECT o.customer_id, s.first_name, s.last_name, s.first_name || ' ' || s.last_name AS customername,
         CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS totalspent
  FROM food_orders o JOIN shoppers s ON o.customer_id = s.customer_id
  GROUP BY o.customer_id, s.first_name, s.last_name)
ORDER BY totalspent DESC NULLS LAST, customer_id ASC NULLS FIRST, first_name ASC NULLS FIRST,
         last_name ASC NULLS FIRST
LIMIT {k}
"""
FOOD_TOP_CUSTOMER_SQL = FOOD_TOP_CUSTOMERS_SQL.format(k=1)
FOOD_TOP3_CUSTOMERS_SQL = FOOD_TOP_CUSTOMERS_SQL.format(k=3)

FOOD_TOTAL_REVENUE_SQL = """
SELECT CAST(SUM(total_amount) AS DECIMAL(20,2)) AS totalrevenue FROM food_orders
"""

FOOD_CATEGORY_REVENUE_SQL = """
SELECT m.category, CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS revenue
FROM food_orders o JOIN food_menu m ON o.food_id = m.food_id
GROUP BY m.category
"""

FOOD_STATUS_REVENUE_SQL = """
SELECT status, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue FROM food_orders GROUP BY status
"""

FOOD_DELIVERED_ORDERS_SQL = """
SELECT order_id, customer_id, food_id, status, total_amount FROM food_orders WHERE status = 'Delivered'
"""

FOOD_ORDERS_AFTER_DATE_SQL = """
SELECT o.order_id, s.first_name || ' ' || s.last_name AS customername, o.order_date, o.status,
       o.total_amount
FROM food_orders o JOIN shoppers s ON o.customer_id = s.customer_id
WHERE CAST(o.order_date AS DATE) > DATE '2025-12-01'
"""

FOOD_ORDER_COUNTS_SQL = """
SELECT o.customer_id, s.first_name || ' ' || s.last_name AS customername,
       CAST(COUNT(o.order_id) AS BIGINT) AS orderplaced
FROM food_orders o JOIN shoppers s ON o.customer_id = s.customer_id
GROUP BY o.customer_id, s.first_name, s.last_name
"""

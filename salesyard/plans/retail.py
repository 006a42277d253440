"""Retail sales reports over the sales fact and its customer, product and branch masters.

Totals, rankings, running totals and a wide report view.  Joins are inner: a sale with a
NULL or unknown member drops, and a member id stored several times in its master joins
every copy.  Fact rows are pre-aggregated per join key before they meet a master.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.measures import money_total, mean_half_up
from ..operators.aggregate import asc, desc, pre_aggregate, top_k
from ..operators.ordering import dense_rank_desc, running_total
from ..sources.tables import Warehouse
from .sql import mean_sql
from .views import create_view

SALES_REPORT_VIEW = "sales_report"
TOP_CUSTOMERS_VIEW = "top_customers"

SALES_REPORT_VIEW_TEXT = """
SELECT s.sale_id, s.sale_date, c.customer_name, p.product_name, p.category, b.branch_name,
       s.quantity, s.total_amount
FROM {store_sales} s
JOIN {shoppers} c ON s.customer_id = c.customer_id
JOIN {products} p ON s.product_id = p.product_id
JOIN {branches} b ON s.branch_id = b.branch_id
"""

# Sales are added up per customer before they meet the customer table.
TOP_CUSTOMERS_VIEW_TEXT = """
SELECT s.customer_id, c.customer_name, CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS total_spent
FROM (SELECT customer_id, SUM(total_amount) AS total_amount FROM {store_sales} GROUP BY customer_id) s
JOIN {shoppers} c ON s.customer_id = c.customer_id
GROUP BY s.customer_id, c.customer_name
"""


def revenue_by(sales: DataFrame, key: str, master: DataFrame, groups: list[str], out: str) -> DataFrame:
    """Revenue per ``groups`` of ``master`` columns, through the fact's ``key``."""
    per_key = pre_aggregate(sales, [key], sums=["total_amount"])
    return (per_key.join(master.select(key, *[g for g in groups if g != key]), key)
            .groupBy(*groups).agg(money_total("total_amount").alias(out)))


def total_revenue(sales: DataFrame) -> DataFrame:
    """One row: the total of every sale amount."""
    return sales.agg(money_total("total_amount").alias("total_business_revenue"))


def customer_sales(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Revenue per customer id and name, by id."""
    return (revenue_by(sales, "customer_id", shoppers, ["customer_id", "customer_name"], "total_spent")
            .orderBy(asc("customer_id")))


def branch_sales(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Revenue per branch id and name, lowest first."""
    return (revenue_by(sales, "branch_id", branches, ["branch_id", "branch_name"], "total_sales")
            .orderBy(asc("total_sales")))


def product_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product id and name, highest first."""
    return (revenue_by(sales, "product_id", products, ["product_id", "product_name"], "total_revenue")
            .orderBy(desc("total_revenue")))


def category_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product category, highest first."""
    return (revenue_by(sales, "product_id", products, ["category"], "total_revenue")
            .orderBy(desc("total_revenue")))


def top_names(sales: DataFrame, key: str, master: DataFrame, name: str, out: str, k: int) -> DataFrame:
    """The ``k`` names with the most revenue; members sharing a name are merged."""
    groups = revenue_by(sales, key, master, [name], out)
    return top_k(groups, k, [desc(out), asc(name)])


def ranked_names(sales: DataFrame, key: str, master: DataFrame, name: str, out: str,
                 rank_col: str) -> DataFrame:
    """Revenue per name with its dense rank, highest first, without a one-task window."""
    groups = revenue_by(sales, key, master, [name], out)
    return dense_rank_desc(groups, out, rank_col).select(name, out, rank_col)


def cumulative_sales(sales: DataFrame, out: str = "cumulative_sales") -> DataFrame:
    """Every sale with the running revenue in (sale date, sale id) order."""
    rows = sales.select("sale_id", "sale_date", "total_amount")
    return running_total(rows, "total_amount", ["sale_date", "sale_id"], out)


def sale_vs_average(sales: DataFrame) -> DataFrame:
    """Every sale next to the mean amount of all sales (one aggregate, as a scalar subquery)."""
    overall = (sales.agg(F.sum("total_amount").alias("_t"), F.count("total_amount").alias("_n"))
               .select(mean_half_up("_t", "_n")))
    return sales.select("sale_id", "customer_id", "total_amount",
                        overall.scalar().alias("global_avg_sale_amount"))


def above_average_customers(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Customers whose total exceeds the mean customer total.

    ``total > sum / n`` is tested as ``total * n > sum``, exact in decimals, so a total
    that the rounded mean would misplace is still classified correctly.
    """
    groups = revenue_by(sales, "customer_id", shoppers, ["customer_id", "customer_name"], "total_spent")
    threshold = groups.agg(F.struct(F.sum("total_spent").alias("total"), F.count("total_spent").alias("n"))).scalar()
    return (groups.where(F.col("total_spent") * threshold.getField("n") > threshold.getField("total"))
            .select("customer_name", "total_spent"))


def sales_report(sales: DataFrame, shoppers: DataFrame, products: DataFrame,
                 branches: DataFrame) -> DataFrame:
    """One row per sale and matching customer, product and branch copy."""
    return (sales.select("sale_id", "sale_date", "customer_id", "product_id", "branch_id",
                         "quantity", "total_amount")
            .join(shoppers.select("customer_id", "customer_name"), "customer_id")
            .join(products.select("product_id", "product_name", "category"), "product_id")
            .join(branches.select("branch_id", "branch_name"), "branch_id")
            .select("sale_id", "sale_date", "customer_name", "product_name", "category",
                    "branch_name", "quantity", "total_amount"))


# ---- jobs -------------------------------------------------------------------------------

def retail_total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total business revenue over all sales."""
    return total_revenue(Warehouse(spark, source_dir).sales)


def retail_customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer id and name."""
    w = Warehouse(spark, source_dir)
    return customer_sales(w.sales, w.shoppers)


def retail_customer_revenue_cte(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer revenue as a named intermediate result, read as a whole (no order)."""
    w = Warehouse(spark, source_dir)
    customer_revenue = revenue_by(w.sales, "customer_id", w.shoppers, ["customer_id", "customer_name"],
                                  "total_spent")
    return customer_revenue


def retail_top_customers_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The view ``top_customers``: revenue of every customer (it keeps all of them)."""
    return create_view(spark, TOP_CUSTOMERS_VIEW, TOP_CUSTOMERS_VIEW_TEXT, source_dir)


def retail_branch_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per branch, lowest first."""
    w = Warehouse(spark, source_dir)
    return branch_sales(w.sales, w.branches)


def retail_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product, highest first."""
    w = Warehouse(spark, source_dir)
    return product_sales(w.sales, w.products)


def retail_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product category."""
    w = Warehouse(spark, source_dir)
    return category_sales(w.sales, w.products)


def retail_top_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The branch name with the highest sales."""
    w = Warehouse(spark, source_dir)
    return top_names(w.sales, "branch_id", w.branches, "branch_name", "total_sales", 1)


def retail_top_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer name with the highest spend."""
    w = Warehouse(spark, source_dir)
    return top_names(w.sales, "customer_id", w.shoppers, "customer_name", "total_spent", 1)


def retail_top3_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three customer names with the highest spend."""
    w = Warehouse(spark, source_dir)
    return top_names(w.sales, "customer_id", w.shoppers, "customer_name", "total_spent", 3)


def retail_top3_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three product names with the highest revenue."""
    w = Warehouse(spark, source_dir)
    return top_names(w.sales, "product_id", w.products, "product_name", "total_revenue", 3)


def retail_customer_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of customer names by spend."""
    w = Warehouse(spark, source_dir)
    return ranked_names(w.sales, "customer_id", w.shoppers, "customer_name", "total_spent", "customer_rank")


def retail_branch_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of branch names by sales."""
    w = Warehouse(spark, source_dir)
    return ranked_names(w.sales, "branch_id", w.branches, "branch_name", "total_sales", "branch_rank")


def retail_cumulative_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running revenue on every sale, in date and sale id order."""
    return cumulative_sales(Warehouse(spark, source_dir).sales)


def retail_sale_vs_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale next to the mean sale amount."""
    return sale_vs_average(Warehouse(spark, source_dir).sales)


def retail_above_average_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose spend exceeds the mean customer spend."""
    w = Warehouse(spark, source_dir)
    return above_average_customers(w.sales, w.shoppers)


def retail_sales_report_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide sales report, as the view ``sales_report``."""
    return create_view(spark, SALES_REPORT_VIEW, SALES_REPORT_VIEW_TEXT, source_dir)



# ---- reference SQL (DuckDB) over the same tables, used by the tests ----------------------

RETAIL_TOTAL_REVENUE_SQL = """
SELECT CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_business_revenue FROM store_sales
"""

RETAIL_CUSTOMER_SALES_SQL = """
SELECT s.customer_id, c.customer_name, CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS total_spent
FROM store_sales s JOIN shoppers c ON s.customer_id = c.customer_id
GROUP BY s.customer_id, c.customer_name
"""

RETAIL_CUSTOMER_REVENUE_CTE_SQL = RETAIL_CUSTOMER_SALES_SQL
RETAIL_TOP_CUSTOMERS_VIEW_SQL = RETAIL_CUSTOMER_SALES_SQL

RETAIL_BRANCH_SALES_SQL = """
SELECT s.branch_id, b.branch_name, CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS total_sales
FROM store_sales s JOIN branches b ON s.branch_id = b.branch_id
GROUP BY s.branch_id, b.branch_name
"""

RETAIL_PRODUCT_SALES_SQL = """
SELECT s.product_id, p.product_name, CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM store_sales s JOIN products p ON s.product_id = p.product_id
GROUP BY s.product_id, p.product_name
"""

RETAIL_CATEGORY_SALES_SQL = """
SELECT p.category, CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM store_sales s JOIN products p ON s.product_id = p.product_id
GROUP BY p.category
"""

RETAIL_TOP_BRANCH_SQL = """
SELECT b.branch_name, CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS total_sales
FROM store_sales s JOIN branches b ON s.branch_id = b.branch_id
GROUP BY b.branch_name ORDER BY total_sales DESC NULLS LAST, branch_name ASC NULLS FIRST LIMIT 1
"""

RETAIL_TOP_CUSTOMERS_SQL = """
SELECT c.customer_name, CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS total_spent
FROM store_sales s JOIN shoppers c ON s.customer_id = c.customer_id
GROUP BY c.customer_name ORDER BY total_spent DESC NULLS LAST, customer_name ASC NULLS FIRST LIMIT {k}
"""
RETAIL_TOP_CUSTOMER_SQL = RETAIL_TOP_CUSTOMERS_SQL.format(k=1)
RETAIL_TOP3_CUSTOMERS_SQL = RETAIL_TOP_CUSTOMERS_SQL.format(k=3)

RETAIL_TOP3_PRODUCTS_SQL = """
SELECT p.product_name, CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM store_sales s JOIN products p ON s.product_id = p.product_id
GROUP BY p.product_name ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 3
"""

RETAIL_CUSTOMER_RANK_SQL = """
SELECT customer_name, total_spent,
       CAST(DENSE_RANK() OVER (ORDER BY total_spent DESC NULLS LAST) AS BIGINT) AS customer_rank
FROM (SELECT c.customer_name, CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS total_spent
      FROM store_sales s JOIN shoppers c ON s.customer_id = c.customer_id GROUP BY c.customer_name)
"""

RETAIL_BRANCH_RANK_SQL = """
SELECT branch_name, total_sales,
       CAST(DENSE_RANK() OVER (ORDER BY total_sales DESC NULLS LAST) AS BIGINT) AS branch_rank
FROM (SELECT b.branch_name, CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS total_sales
      FROM store_sales s JOIN branches b ON s.branch_id = b.branch_id GROUP BY b.branch_name)
"""

RETAIL_CUMULATIVE_SALES_SQL = """
SELECT sale_id, sale_date, total_amount,
       CAST(SUM(total_amount) OVER (ORDER BY sale_date ASC NULLS FIRST, sale_id ASC NULLS FIRST
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS cumulative_sales
FROM store_sales
"""

RETAIL_SALE_VS_AVERAGE_SQL = f"""
SELECT sale_id, customer_id, total_amount,
       (SELECT {mean_sql('total_amount')} FROM store_sales) AS global_avg_sale_amount
FROM store_sales
"""

RETAIL_ABOVE_AVERAGE_CUSTOMERS_SQL = """
WITH t AS (SELECT s.customer_id, c.customer_name, CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS total_spent
           FROM store_sales s JOIN shoppers c ON s.customer_id = c.customer_id
           GROUP BY s.customer_id, c.customer_name)
SELECT customer_name, total_spent FROM t
WHERE total_spent * (SELECT COUNT(total_spent) FROM t) > (SELECT SUM(total_spent) FROM t)
"""

RETAIL_SALES_REPORT_VIEW_SQL = """
SELECT s.sale_id, s.sale_date, c.customer_name, p.product_name, p.category, b.branch_name,
       s.quantity, s.total_amount
FROM store_sales s JOIN shoppers c ON s.customer_id = c.customer_id
JOIN products p ON s.product_id = p.product_id JOIN branches b ON s.branch_id = b.branch_id
"""

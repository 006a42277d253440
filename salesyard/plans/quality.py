"""Data-quality jobs over the masters and the sales fact.

Declared primary keys are not enforced on load, so these jobs report the keys that
repeat, the fact rows whose references dangle, and a profile of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import (duplicate_keys, duplicate_keys_detail, orphans, profile,
                                 unmatched_counts)
from ..sources.tables import (BRANCHES, CALENDAR, FOOD_MENU, FOOD_ORDERS, PRODUCTS, SALES,
                              SHOPPERS, Warehouse)

# Declared primary key of each master and fact table.
PRIMARY_KEYS = {SHOPPERS: "customer_id", PRODUCTS: "product_id", BRANCHES: "branch_id",
                CALENDAR: "date_id", SALES: "sale_id", FOOD_MENU: "food_id", FOOD_ORDERS: "order_id"}


def repeated_primary_keys(tables: dict[str, DataFrame], keys: dict[str, str] = PRIMARY_KEYS) -> DataFrame:
    """One row per table and repeated key value, with whether the repeats differ."""
    parts = []
    for name, key in keys.items():
        detail = duplicate_keys_detail(tables[name], key)
        parts.append(detail.select(F.lit(name).alias("table_name"),
                                   F.col(key).cast("bigint").alias("key_value"),
                                   "count_occurrences", "differing"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def duplicate_sale_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale ids stored in more than one sales row, with their counts."""
    return duplicate_keys(Warehouse(spark, source_dir).sales, "sale_id")


def master_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated primary keys of every master and fact table."""
    w = Warehouse(spark, source_dir)
    return repeated_primary_keys({name: w.table(name) for name in PRIMARY_KEYS})


def orphan_customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows whose customer is NULL or missing from the master."""
    w = Warehouse(spark, source_dir)
    return orphans(w.sales, "customer_id", w.shoppers)


def orphan_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows whose product is NULL or missing from the master."""
    w = Warehouse(spark, source_dir)
    return orphans(w.sales, "product_id", w.products)


def fact_unmatched_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows with no matching customer, product, branch or date."""
    w = Warehouse(spark, source_dir)
    return unmatched_counts(w.sales, [("customer_id", w.shoppers, "customer_id", "unmatched_customers"),
                                      ("product_id", w.products, "product_id", "unmatched_products"),
                                      ("branch_id", w.branches, "branch_id", "unmatched_branches"),
                                      ("date_id", w.calendar, "date_id", "unmatched_dates")])


def fact_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and distinct customers, products, branches and dates of the fact."""
    return profile(Warehouse(spark, source_dir).sales,
                   [("customer_id", "distinct_customers"), ("product_id", "distinct_products"),
                    ("branch_id", "distinct_branches"), ("date_id", "distinct_dates")])


# ---- reference SQL (DuckDB) over the same tables, used by the tests ----------------------

DUPLICATE_SALE_IDS_SQL = """
SELECT sale_id, CAST(COUNT(*) AS BIGINT) AS count_occurrences FROM store_sales
WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING COUNT(*) > 1
"""

_DUP = """
SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS count_occurrences,
       COUNT(DISTINCT t) > 1 AS differing
FROM {t} t WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1
"""
MASTER_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(_DUP.format(t=t, k=k) for t, k in PRIMARY_KEYS.items())

ORPHAN_CUSTOMER_SALES_SQL = """
SELECT s.* FROM store_sales s
WHERE s.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM shoppers c WHERE c.customer_id = s.customer_id)
"""

ORPHAN_PRODUCT_SALES_SQL = """
SELECT s.* FROM store_sales s
WHERE s.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
"""

FACT_UNMATCHED_COUNTS_SQL = """
SELECT
  CAST(COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)) AS BIGINT) AS unmatched_customers,
  CAST(COUNT(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS BIGINT) AS unmatched_products,
  CAST(COUNT(*) FILTER (WHERE branch_id IS NULL OR branch_id NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL)) AS BIGINT) AS unmatched_branches,
  CAST(COUNT(*) FILTER (WHERE date_id IS NULL OR date_id NOT IN (SELECT date_id FROM calendar_days WHERE date_id IS NOT NULL)) AS BIGINT) AS unmatched_dates
FROM store_sales
"""

FACT_PROFILE_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_sales_records,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS distinct_customers,
       CAST(COUNT(DISTINCT product_id) AS BIGINT) AS distinct_products,
       CAST(COUNT(DISTINCT branch_id) AS BIGINT) AS distinct_branches,
       CAST(COUNT(DISTINCT date_id) AS BIGINT) AS distinct_dates
FROM store_sales
"""

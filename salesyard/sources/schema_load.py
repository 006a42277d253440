"""Loading source tables into typed target tables, rejecting rows with over-long text.

Each source is read and written once.  Its table has a ``reject_column``, the first column
whose text is too long: rows where it is NULL are loaded, all others are rejected, kept whole and
stored in partitions of their own.  Repeated rows and keys load as they are; NULLs always pass.  The summary reads
the written tables back, so it reports what was actually stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import Warehouse
from .specs import FOOD_SPECS, RETAIL_SPECS, STAR_SPECS, TableSpec

REJECT_COLUMN = "reject_column"


def load_table(df: DataFrame, spec: TableSpec, path: str) -> DataFrame:
    """Write ``df``, typed as ``spec`` declares, to the new folder ``path``, and return what is
    stored: every row, with ``reject_column``."""
    flagged = spec.typed(df).withColumn(REJECT_COLUMN, spec.too_long())
    # Partitioning sorts the rows, in vain where no text can be too long.
    partitions = [REJECT_COLUMN] if spec.widths else []
    flagged.write.mode("errorifexists").partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(flagged.schema).parquet(path)


def load_tables(spark: SparkSession, sources: dict[str, tuple[DataFrame, TableSpec]],
                target_dir: str) -> DataFrame:
    """Load each source into a table of its name under ``target_dir``; return one summary
    row per target: ``table_name``, ``rows_loaded``, ``rows_rejected``."""
    loaded = F.col(REJECT_COLUMN).isNull()
    summaries = [load_table(df, spec, f"{target_dir}/{name}").agg(
        F.count_if(loaded).alias("rows_loaded"), F.count_if(~loaded).alias("rows_rejected")).select(
        F.lit(name).alias("table_name"), "rows_loaded", "rows_rejected") for name, (df, spec) in sources.items()]
    return reduce(DataFrame.unionByName, summaries)


def star_schema_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Masters and fact into typed star tables named after their sources."""
    w = Warehouse(spark, source_dir)
    sources = {name: (w.table(name), spec) for name, spec in STAR_SPECS.items()}
    return load_tables(spark, sources, target_dir or new_work_dir(spark, "star-load"))


def food_schema_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Customers, menu and orders of the food-ordering business."""
    w = Warehouse(spark, source_dir)
    sources = {"customers": (w.shoppers, FOOD_SPECS["customers"]),
               "menu": (w.food_menu, FOOD_SPECS["menu"]),
               "orders": (w.food_orders, FOOD_SPECS["orders"])}
    return load_tables(spark, sources, target_dir or new_work_dir(spark, "food-load"))


def retail_schema_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Customers, products, branches and sales into the narrower retail tables."""
    w = Warehouse(spark, source_dir)
    sources = {"customers": (w.shoppers, RETAIL_SPECS["customers"]),
               "products": (w.products, RETAIL_SPECS["products"]),
               "branches": (w.branches, RETAIL_SPECS["branches"]),
               "sales": (w.sales, RETAIL_SPECS["sales"])}
    return load_tables(spark, sources, target_dir or new_work_dir(spark, "retail-load"))


def _summary_sql(parts: list[tuple[str, str, dict[str, int]]]) -> str:
    """Reference SQL counting loaded and rejected rows per target."""
    selects = []
    for name, table, widths in parts:
        bad = " OR ".join(f"length({c}) > {w}" for c, w in widths.items()) or "FALSE"
        selects.append(f"SELECT '{name}' AS table_name, CAST(COUNT(*) FILTER (WHERE NOT COALESCE({bad}, FALSE)) "
                       f"AS BIGINT) AS rows_loaded, CAST(COUNT(*) FILTER (WHERE COALESCE({bad}, FALSE)) AS BIGINT) "
                       f"AS rows_rejected FROM {table}")
    return "\nUNION ALL\n".join(selects)


# ---- reference SQL (DuckDB) over the same tables, used by the tests ----------------------

STAR_SCHEMA_LOAD_SQL = _summary_sql([(n, n, s.widths) for n, s in STAR_SPECS.items()])
FOOD_SCHEMA_LOAD_SQL = _summary_sql([("customers", "shoppers", FOOD_SPECS["customers"].widths),
                                     ("menu", "food_menu", FOOD_SPECS["menu"].widths),
                                     ("orders", "food_orders", FOOD_SPECS["orders"].widths)])
RETAIL_SCHEMA_LOAD_SQL = _summary_sql([("customers", "shoppers", RETAIL_SPECS["customers"].widths),
                                       ("products", "products", RETAIL_SPECS["products"].widths),
                                       ("branches", "branches", RETAIL_SPECS["branches"].widths),
                                       ("sales", "store_sales", RETAIL_SPECS["sales"].widths)])

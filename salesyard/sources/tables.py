"""Reading the warehouse's stored tables.

Every table is one Parquet dataset named after the table inside a source folder.  Reads
are lazy: Catalyst prunes columns and pushes filters into the Parquet scan, so a report
that needs two columns of the fact reads only those two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SHOPPERS = "shoppers"
PRODUCTS = "products"
BRANCHES = "branches"
CALENDAR = "calendar_days"
SALES = "store_sales"
STAGING = "sales_staging"
FOOD_MENU = "food_menu"
FOOD_ORDERS = "food_orders"
LANDED_CSV = "landed_csv"

SALES_COLUMNS = ["sale_id", "customer_id", "product_id", "branch_id", "date_id",
                 "sale_date", "quantity", "total_amount"]
STAGING_COLUMNS = ["change_seq", "batch_id", "landed_at", "sale_id", "customer_id",
                   "product_id", "branch_id", "quantity", "sale_date", "total_amount"]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Warehouse:
    """The stored tables of one warehouse folder, read on demand."""

    spark: SparkSession
    source_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def shoppers(self) -> DataFrame:
        return self.table(SHOPPERS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def branches(self) -> DataFrame:
        return self.table(BRANCHES)

    @property
    def calendar(self) -> DataFrame:
        return self.table(CALENDAR)

    @property
    def sales(self) -> DataFrame:
        return self.table(SALES)

    @property
    def staging(self) -> DataFrame:
        return self.table(STAGING)

    @property
    def food_menu(self) -> DataFrame:
        return self.table(FOOD_MENU)

    @property
    def food_orders(self) -> DataFrame:
        return self.table(FOOD_ORDERS)

    @property
    def landed_csv(self) -> DataFrame:
        return self.table(LANDED_CSV)

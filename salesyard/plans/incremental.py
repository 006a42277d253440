"""The incremental sales pipeline: change feed, upserts, history and post-merge reports.

The sales table starts as the stored fact and takes the staging feed's sale images by
upsert (see ``history.merge``).  Jobs here run the pipeline's steps on a versioned copy of
the table in a fresh folder under the session's work root, and the reports read the
merged table.  Scenario parameters (the consumed offset, the saved instant, the sale
that is deleted and restored, the row written to a clone) are module constants and
keyword arguments.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..operators.aggregate import COUNT, MONEY, asc, desc, measure, summarize_through, top_k
from ..operators.joins import missing_from
from ..operators.ordering import running_total
from ..history.feed import pending_changes, sales_as_of_batch as replay_to_batch
from ..history.feed import sales_as_of_instant
from ..history.materialized import MaterializedAggregate
from ..history.merge import merge_changes, visible
from ..history.table import SINCE, UNTIL, VersionedTable
from ..session import new_work_dir
from ..sources.tables import SALES, Warehouse
from .retail import ranked_names
from .views import create_view

# Batches up to and including this landing day count as consumed.
CONSUMED_BATCH = 20251130
# The saved instant the time-travel read goes back to.
SAVED_INSTANT = datetime(2025, 11, 15, 12, 0, 0, tzinfo=timezone.utc)
# The sale removed and restored by the recovery scenario.
RECOVERED_SALE = 10
# The row written to the clone only.
CLONE_TEST_ROW = (99, 1, 101, 1, 20260715, "2026-07-15", 1, "60000.00")
MERGED_SALES_VIEW = "merged_sales"
CUSTOMER_REVENUE_VIEW = "incr_customer_revenue"
# Sales are added up per customer before they meet the customer table.
CUSTOMER_REVENUE_VIEW_TEXT = f"""
SELECT s.customer_id, c.customer_name, CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM (SELECT customer_id, SUM(total_amount) AS total_amount FROM {MERGED_SALES_VIEW} GROUP BY customer_id) s
JOIN {{shoppers}} c ON s.customer_id = c.customer_id
GROUP BY s.customer_id, c.customer_name ORDER BY total_revenue DESC NULLS LAST
"""


def sales_table(spark: SparkSession, source_dir: str, label: str) -> VersionedTable:
    """A versioned sales table whose first version is the stored fact, referenced in place."""
    path = f"{source_dir.rstrip('/')}/{SALES}.parquet"
    return VersionedTable.adopt(spark, new_work_dir(spark, label), path, "create")


def merged_sales(sales: DataFrame, feed: DataFrame) -> DataFrame:
    """The sales table after upserting the whole feed (lazy, not stored)."""
    return visible(merge_changes(sales, feed).table)


def merge_pending(table: VersionedTable, feed: DataFrame) -> int | None:
    """Merge the feed's batches after the table's consumed offset and store the new offset
    with the new version.  Returns the new version, or None when nothing was pending."""
    offset = table.consumed_offset()
    pending = pending_changes(feed, offset)
    last = pending.agg(F.max("batch_id").alias("b")).collect()[0]["b"]
    if last is None:
        return None
    return table.merge(pending, consumed_offset=int(last))


# ---- change-data jobs -------------------------------------------------------------------------

def sales_change_feed(spark: SparkSession, source_dir: str, since_batch: int = CONSUMED_BATCH) -> DataFrame:
    """Changes landed after the consumed offset; reading does not consume them."""
    return pending_changes(Warehouse(spark, source_dir).staging, since_batch)


def sales_merge_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert every staged image into the sales table, committed as a new version."""
    w = Warehouse(spark, source_dir)
    table = sales_table(spark, source_dir, "sales-merge")
    table.merge(w.staging, consumed_offset=w.staging.agg(F.max("batch_id")).collect()[0][0])
    return visible(table.read())


def sales_merge_from_feed(spark: SparkSession, source_dir: str, consumed: int = CONSUMED_BATCH) -> DataFrame:
    """Start from the table holding the consumed part of the feed, merge what is pending,
    then run again to show that a rerun finds nothing to apply."""
    w = Warehouse(spark, source_dir)
    table = sales_table(spark, source_dir, "sales-feed")
    table.merge(w.staging.where(F.col("batch_id") <= consumed), consumed_offset=consumed)
    merge_pending(table, w.staging)
    merge_pending(table, w.staging)
    return visible(table.read())


def sales_delete_where(spark: SparkSession, source_dir: str, sale_id: int = RECOVERED_SALE) -> DataFrame:
    """Delete every row of one sale as a new version; the earlier version stays readable."""
    table = sales_table(spark, source_dir, "sales-delete")
    table.delete_where(F.col("sale_id") == sale_id)
    return visible(table.read())


def sale_restore_after_delete(spark: SparkSession, source_dir: str, sale_id: int = RECOVERED_SALE) -> DataFrame:
    """Delete one sale, then append its rows back from the version before the delete."""
    table = sales_table(spark, source_dir, "sales-restore")
    before = table.version()
    table.delete_where(F.col("sale_id") == sale_id)
    table.restore_rows(before, F.col("sale_id") == sale_id)
    return visible(table.read())


def sales_clone_isolation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clone the sales table and append one test row to the clone only."""
    source = sales_table(spark, source_dir, "sales-source")
    clone = source.clone(new_work_dir(spark, "sales-clone"))
    schema = spark.read.parquet(f"{source_dir.rstrip('/')}/{SALES}.parquet").schema
    row = spark.createDataFrame([CLONE_TEST_ROW], "sale_id bigint, customer_id bigint, product_id bigint, "
                                "branch_id bigint, date_id bigint, sale_date string, quantity bigint, "
                                "total_amount string")
    typed = row.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    clone.append(typed, "insert")
    return visible(clone.read())


def sales_as_of_batch(spark: SparkSession, source_dir: str, batch: int = CONSUMED_BATCH) -> DataFrame:
    """The merged table right after ``batch`` was merged."""
    w = Warehouse(spark, source_dir)
    return replay_to_batch(w.sales, w.staging, batch)


def sales_as_of_time(spark: SparkSession, source_dir: str, instant: datetime = SAVED_INSTANT) -> DataFrame:
    """The merged table at ``instant``."""
    w = Warehouse(spark, source_dir)
    return sales_as_of_instant(w.sales, w.staging, instant)


def new_sales_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the merged table that the merge added (NULL or new sale ids)."""
    w = Warehouse(spark, source_dir)
    added = missing_from(merged_sales(w.sales, w.staging), "sale_id", w.sales, "sale_id")
    return added.agg(F.count(F.lit(1)).cast("bigint").alias("total_newly_inserted_records"))


def maintain_branch_revenue(spark: SparkSession, source_dir: str) -> tuple[VersionedTable, MaterializedAggregate]:
    """Merge every landing batch of the feed as a version of its own, and refresh the stored
    revenue per branch after each, so both have one version per batch."""
    w = Warehouse(spark, source_dir)
    table = sales_table(spark, source_dir, "sales-mv")
    before = table.read()
    aggregate = MaterializedAggregate.create(spark, new_work_dir(spark, "branch-revenue"), before,
                                             ["branch_id"], "total_amount", "total_revenue")
    table.merge_each(w.staging)
    aggregate.refresh_each(before, w.staging)
    return table, aggregate


def sales_table_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of the sales table when each landing batch is merged on its own: what
    made it, the batch it consumed, and its number of rows."""
    w = Warehouse(spark, source_dir)
    table = sales_table(spark, source_dir, "sales-history")
    table.merge_each(w.staging)
    log = spark.createDataFrame([(v.version, v.operation, v.consumed_offset) for v in table.history()],
                                "version bigint, operation string, consumed_batch bigint")
    # Rows by the versions between which they were there: a few per pair of versions.
    held = table.lifetimes().groupBy(SINCE, UNTIL).count()
    there = (F.col(SINCE) <= F.col("version")) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > F.col("version")))
    return log.join(F.broadcast(held), there, "left").groupBy("version", "operation", "consumed_batch").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"))


def branch_revenue_materialized(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored revenue per branch after the whole feed has been merged."""
    _, aggregate = maintain_branch_revenue(spark, source_dir)
    return aggregate.read()


# ---- reports over the merged table ------------------------------------------------------------

def _merged(spark: SparkSession, source_dir: str) -> tuple[Warehouse, DataFrame]:
    """The tables and the sales table after the whole feed is merged."""
    w = Warehouse(spark, source_dir)
    return w, merged_sales(w.sales, w.staging)


def incr_customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer as a view over the merged table, highest first.

    The view reads the latest merged version: the table publishes each one it commits.
    """
    table = sales_table(spark, source_dir, "sales-view")
    table.publish(MERGED_SALES_VIEW)
    merge_pending(table, Warehouse(spark, source_dir).staging)
    return create_view(spark, CUSTOMER_REVENUE_VIEW, CUSTOMER_REVENUE_VIEW_TEXT, source_dir)


def incr_customer_revenue_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the customer revenue view, highest first."""
    return incr_customer_revenue(spark, source_dir).orderBy(desc("total_revenue"))


def incr_branch_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per branch with its state after the merge."""
    w, sales = _merged(spark, source_dir)
    return (summarize_through(sales, [("branch_id", w.branches)], ["branch_id", "branch_name", "state"],
                              [measure("total_revenue", MONEY, "total_amount")])
            .orderBy(desc("total_revenue")))


def incr_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product with its category after the merge."""
    w, sales = _merged(spark, source_dir)
    return (summarize_through(sales, [("product_id", w.products)], ["product_id", "product_name", "category"],
                              [measure("total_revenue", MONEY, "total_amount")])
            .orderBy(desc("total_revenue")))


def incr_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar month of the sale date after the merge."""
    _, sales = _merged(spark, source_dir)
    return (sales.groupBy(month_start("sale_date").alias("sales_month"))
            .agg(F.sum("total_amount").cast("decimal(20,2)").alias("monthly_revenue"))
            .orderBy(asc("sales_month")))


def incr_top_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer name with the highest spend after the merge."""
    w, sales = _merged(spark, source_dir)
    groups = summarize_through(sales, [("customer_id", w.shoppers)], ["customer_name"],
                               [measure("total_spent", MONEY, "total_amount")])
    return top_k(groups, 1, [desc("total_spent"), asc("customer_name")])


def incr_top_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The branch name with the highest revenue after the merge."""
    w, sales = _merged(spark, source_dir)
    groups = summarize_through(sales, [("branch_id", w.branches)], ["branch_name"],
                               [measure("total_revenue", MONEY, "total_amount")])
    return top_k(groups, 1, [desc("total_revenue"), asc("branch_name")])


def incr_top5_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five product names with the most revenue after the merge."""
    w, sales = _merged(spark, source_dir)
    groups = summarize_through(sales, [("product_id", w.products)], ["product_name"],
                               [measure("total_revenue", MONEY, "total_amount")])
    return top_k(groups, 5, [desc("total_revenue"), asc("product_name")])


def incr_purchase_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases per customer name after the merge."""
    w, sales = _merged(spark, source_dir)
    return (summarize_through(sales, [("customer_id", w.shoppers)], ["customer_name"],
                              [measure("total_purchases", COUNT, "sale_id")])
            .orderBy(desc("total_purchases")))


def incr_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running revenue in date and sale id order after the merge."""
    _, sales = _merged(spark, source_dir)
    rows = sales.select("sale_id", "sale_date", "total_amount")
    return running_total(rows, "total_amount", ["sale_date", "sale_id"], "running_revenue")


def incr_customer_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of customer names by spend after the merge."""
    w, sales = _merged(spark, source_dir)
    return ranked_names(sales, "customer_id", w.shoppers, "customer_name", "total_spent", "customer_rank")


def incr_branch_revenue_mv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Branch revenue read from the stored aggregate, labelled with branch name and state."""
    w = Warehouse(spark, source_dir)
    _, aggregate = maintain_branch_revenue(spark, source_dir)
    return (aggregate.read().join(w.branches.select("branch_id", "branch_name", "state"), "branch_id")
            .select("branch_name", "state", "total_revenue")
            .orderBy(desc("total_revenue")))


# ---- reference SQL (DuckDB) over the same tables, used by the tests ----------------------

def merged_sales_sql(feed_filter: str = "TRUE") -> str:
    """CTEs ending in ``merged``: the sales table after upserting the filtered feed."""
    return f"""
WITH src AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY change_seq) AS copy_no
                            FROM sales_staging WHERE {feed_filter}) WHERE copy_no = 1),
img AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY change_seq DESC) AS rn
                       FROM src WHERE sale_id IS NOT NULL) WHERE rn = 1),
upd AS (SELECT t.sale_id,
               CASE WHEN i.sale_id IS NULL THEN t.customer_id ELSE i.customer_id END AS customer_id,
               CASE WHEN i.sale_id IS NULL THEN t.product_id ELSE i.product_id END AS product_id,
               CASE WHEN i.sale_id IS NULL THEN t.branch_id ELSE i.branch_id END AS branch_id,
               CASE WHEN i.sale_id IS NULL THEN t.date_id
                    ELSE CAST(year(i.sale_date) * 10000 + month(i.sale_date) * 100 + day(i.sale_date) AS BIGINT)
               END AS date_id,
               CASE WHEN i.sale_id IS NULL THEN t.sale_date ELSE i.sale_date END AS sale_date,
               CASE WHEN i.sale_id IS NULL THEN t.quantity ELSE i.quantity END AS quantity,
               CASE WHEN i.sale_id IS NULL THEN t.total_amount ELSE i.total_amount END AS total_amount
        FROM store_sales t LEFT JOIN img i ON t.sale_id = i.sale_id),
ins AS (SELECT sale_id, customer_id, product_id, branch_id,
               CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS BIGINT) AS date_id,
               sale_date, quantity, total_amount
        FROM img i WHERE NOT EXISTS (SELECT 1 FROM store_sales t WHERE t.sale_id = i.sale_id)
        UNION ALL
        SELECT sale_id, customer_id, product_id, branch_id,
               CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS BIGINT) AS date_id,
               sale_date, quantity, total_amount
        FROM src WHERE sale_id IS NULL),
merged AS (SELECT * FROM upd UNION ALL SELECT * FROM ins)
"""


_S = "CAST(SUM(s.total_amount) AS DECIMAL(20,2))"
_MERGED = merged_sales_sql()

SALES_CHANGE_FEED_SQL = "SELECT * FROM sales_staging WHERE batch_id > 20251130"
SALES_MERGE_UPSERT_SQL = _MERGED + "SELECT * FROM merged"
SALES_MERGE_FROM_FEED_SQL = SALES_MERGE_UPSERT_SQL
SALES_AS_OF_BATCH_SQL = merged_sales_sql("batch_id <= 20251130") + "SELECT * FROM merged"
SALES_AS_OF_TIME_SQL = (merged_sales_sql("landed_at <= TIMESTAMPTZ '2025-11-15 12:00:00+00'")
                        + "SELECT * FROM merged")
SALES_DELETE_WHERE_SQL = "SELECT * FROM store_sales WHERE sale_id IS DISTINCT FROM 10 OR sale_id IS NULL"
SALE_RESTORE_AFTER_DELETE_SQL = "SELECT * FROM store_sales"
SALES_CLONE_ISOLATION_SQL = """
SELECT * FROM store_sales
UNION ALL SELECT 99, 1, 101, 1, 20260715, DATE '2026-07-15', 1, CAST(60000.00 AS DECIMAL(10,2))
"""
NEW_SALES_COUNT_SQL = _MERGED + """
SELECT CAST(COUNT(*) AS BIGINT) AS total_newly_inserted_records FROM merged m
WHERE m.sale_id IS NULL OR NOT EXISTS (SELECT 1 FROM store_sales t WHERE t.sale_id = m.sale_id)
"""
BRANCH_REVENUE_MATERIALIZED_SQL = _MERGED + """
SELECT branch_id, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue FROM merged GROUP BY branch_id
"""
INCR_CUSTOMER_REVENUE_SQL = _MERGED + f"""
SELECT s.customer_id, c.customer_name, {_S} AS total_revenue
FROM merged s JOIN shoppers c ON s.customer_id = c.customer_id GROUP BY s.customer_id, c.customer_name
"""
INCR_CUSTOMER_REVENUE_VIEW_SQL = INCR_CUSTOMER_REVENUE_SQL
INCR_BRANCH_REVENUE_SQL = _MERGED + f"""
SELECT s.branch_id, b.branch_name, b.state, {_S} AS total_revenue
FROM merged s JOIN branches b ON s.branch_id = b.branch_id GROUP BY s.branch_id, b.branch_name, b.state
"""
INCR_PRODUCT_REVENUE_SQL = _MERGED + f"""
SELECT s.product_id, p.product_name, p.category, {_S} AS total_revenue
FROM merged s JOIN products p ON s.product_id = p.product_id GROUP BY s.product_id, p.product_name, p.category
"""
INCR_MONTHLY_REVENUE_SQL = _MERGED + f"""
SELECT CAST(date_trunc('month', s.sale_date) AS DATE) AS sales_month, {_S} AS monthly_revenue
FROM merged s GROUP BY 1
"""
INCR_TOP_CUSTOMER_SQL = _MERGED + f"""
SELECT c.customer_name, {_S} AS total_spent FROM merged s JOIN shoppers c ON s.customer_id = c.customer_id
GROUP BY c.customer_name ORDER BY total_spent DESC NULLS LAST, customer_name NULLS FIRST LIMIT 1
"""
INCR_TOP_BRANCH_SQL = _MERGED + f"""
SELECT b.branch_name, {_S} AS total_revenue FROM merged s JOIN branches b ON s.branch_id = b.branch_id
GROUP BY b.branch_name ORDER BY total_revenue DESC NULLS LAST, branch_name NULLS FIRST LIMIT 1
"""
INCR_TOP5_PRODUCTS_SQL = _MERGED + f"""
SELECT p.product_name, {_S} AS total_revenue FROM merged s JOIN products p ON s.product_id = p.product_id
GROUP BY p.product_name ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST LIMIT 5
"""
INCR_PURCHASE_FREQUENCY_SQL = _MERGED + """
SELECT c.customer_name, CAST(COUNT(s.sale_id) AS BIGINT) AS total_purchases
FROM merged s JOIN shoppers c ON s.customer_id = c.customer_id GROUP BY c.customer_name
"""
INCR_RUNNING_REVENUE_SQL = _MERGED + """
SELECT sale_id, sale_date, total_amount,
       CAST(SUM(total_amount) OVER (ORDER BY sale_date ASC NULLS FIRST, sale_id ASC NULLS FIRST
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_revenue
FROM merged
"""
INCR_CUSTOMER_RANK_SQL = _MERGED + f"""
SELECT customer_name, total_spent,
       CAST(DENSE_RANK() OVER (ORDER BY total_spent DESC NULLS LAST) AS BIGINT) AS customer_rank
FROM (SELECT c.customer_name, {_S} AS total_spent FROM merged s JOIN shoppers c ON s.customer_id = c.customer_id
      GROUP BY c.customer_name)
"""
INCR_BRANCH_REVENUE_MV_SQL = _MERGED + f"""
SELECT b.branch_name, b.state, a.total_revenue
FROM (SELECT branch_id, {_S} AS total_revenue FROM merged s GROUP BY branch_id) a
JOIN branches b ON a.branch_id = b.branch_id
"""

SALES_TABLE_HISTORY_SQL = """
WITH batches AS (SELECT DISTINCT batch_id FROM sales_staging),
added AS (
    SELECT MIN(batch_id) AS batch_id FROM sales_staging s
    WHERE sale_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_sales t WHERE t.sale_id = s.sale_id)
    GROUP BY sale_id
    UNION ALL
    SELECT MIN(batch_id) FROM sales_staging WHERE sale_id IS NULL GROUP BY change_seq)
SELECT 1 AS version, 'create' AS operation, NULL AS consumed_batch, (SELECT COUNT(*) FROM store_sales) AS row_count
UNION ALL
SELECT 1 + ROW_NUMBER() OVER (ORDER BY batch_id), 'merge', batch_id,
       (SELECT COUNT(*) FROM store_sales) + (SELECT COUNT(*) FROM added a WHERE a.batch_id <= b.batch_id)
FROM batches b
"""

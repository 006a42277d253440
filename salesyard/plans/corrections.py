"""Checking and correcting the merged sales table: what changed between two versions, taking
back a faulty batch, appending staged rows by column list, and publishing validated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..history.materialized import AMOUNTS, ROWS, MaterializedAggregate
from ..history.merge import APPLIED, IMAGE_VALUES, KEY, SEQ, merge_changes, of_sales, visible
from ..history.table import SINCE, UNTIL, VersionedTable
from ..operators.joins import mark_listed, missing_from
from ..session import new_work_dir
from ..sources.tables import SALES_COLUMNS, Warehouse
from .incremental import maintain_branch_revenue, merged_sales_sql, sales_table

# The batch that is taken back.
FAULTY_BATCH = 20251115
# The two states of the table that are compared: right after these batches.
EARLIER_BATCH, LATER_BATCH = 20251031, 20251130
ISSUES = "issues"


# ---- versions ---------------------------------------------------------------------------------

def version_after(table: VersionedTable, batch: int) -> int:
    """The version right after all batches up to ``batch`` were merged."""
    return max(c.version for c in table.history() if c.consumed_offset is None or c.consumed_offset <= batch)


def row_difference(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Distinct rows that don't occur equally often on both sides, with ``change`` and ``copies``."""
    columns = earlier.columns
    signed = earlier.withColumn("_n", F.lit(-1)).unionByName(later.withColumn("_n", F.lit(1)))
    counts = signed.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return counts.select(*columns, F.when(F.col("_n") > 0, "INSERT").otherwise("DELETE").alias("change"),
                         F.abs("_n").alias("copies"))


def sales_version_diff(spark: SparkSession, source_dir: str, earlier: int = EARLIER_BATCH,
                       later: int = LATER_BATCH) -> DataFrame:
    """Rows that the sales table gained and lost between two batches.

    Only rows that one of the two versions has and the other hasn't are compared.
    """
    table = sales_table(spark, source_dir, "sales-diff")
    table.merge_each(Warehouse(spark, source_dir).staging)
    held = [(F.col(SINCE) <= v) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > v))
            for v in (version_after(table, earlier), version_after(table, later))]
    changed = table.lifetimes().where(held[0] != held[1]).withColumn("_later", held[1])
    return row_difference(visible(changed.where("NOT _later")), visible(changed.where("_later")))


def back_out(table: VersionedTable, feed: DataFrame, batch: int) -> int:
    """Commit the sales ``table``, into which all of ``feed`` was merged, as if ``batch`` had never come.

    Only the sales that the batch names are written: they are merged anew from the table's first
    version and the other batches.  Backing out a batch again changes nothing.
    """
    name = f"back out {batch}"
    if table.has_batch(name):
        return table.version()
    faulty, others = feed.where(F.col("batch_id") == batch), feed.where(F.col("batch_id") != batch)
    sales = faulty.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    rebuilt = merge_changes(of_sales(table.read(version=1), sales), of_sales(others, sales), few=False).table
    # Rows without a sale_id go unless another batch brought them too.
    keyless = faulty.where(F.col(KEY).isNull()).join(others.where(F.col(KEY).isNull()), SEQ, "left_anti").select(SEQ).distinct()
    ended = sales.unionByName(keyless.withColumnRenamed(SEQ, APPLIED), allowMissingColumns=True)
    return table.replace(ended, rebuilt, "back out", batch_key=name)


def sales_batch_backout(spark: SparkSession, source_dir: str, batch: int = FAULTY_BATCH) -> DataFrame:
    """Take one batch out of the merged table again; the version with it stays readable."""
    feed = Warehouse(spark, source_dir).staging
    table = sales_table(spark, source_dir, "sales-backout")
    table.merge(feed)
    back_out(table, feed, batch)
    return visible(table.read())


def sale_validity_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row the sales table ever held, with the batch that wrote it and the one that replaced it.

    NULL stands for the stored sales before the first batch, and for rows that are still current.
    """
    table = sales_table(spark, source_dir, "sales-validity")
    table.merge_each(Warehouse(spark, source_dir).staging)
    # One row per version.
    batches = F.broadcast(spark.createDataFrame([(v.version, v.consumed_offset) for v in table.history()],
                                                "version long, batch long"))
    rows = table.lifetimes()
    for column in (SINCE, UNTIL):
        names = batches.withColumnsRenamed({"version": column, "batch": f"{column}_batch"})
        rows = rows.join(names, column, "left")
    return rows.select(*SALES_COLUMNS, f"{SINCE}_batch", f"{UNTIL}_batch")


def staged_sales_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append every staged row to a clone of the sales table by column name.

    Columns that the list leaves out, here ``date_id``, stay NULL.  The source table doesn't change.
    """
    clone = sales_table(spark, source_dir, "sales-source").clone(new_work_dir(spark, "sales-append"))
    clone.append(Warehouse(spark, source_dir).staging.select(KEY, *IMAGE_VALUES))
    return visible(clone.read())


# ---- validation -------------------------------------------------------------------------------

def with_issues(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``sales`` with ``issues``, the checks that a row fails (empty if none).

    No row is repeated, and no task gets all rows of a frequent or missing customer or product.
    Rows are looked up among the ids that fail a check, which are far fewer than all customers.
    """
    def unmatched(column: str, master: DataFrame) -> DataFrame:
        return missing_from(sales.where(F.col(column).isNotNull()).select(column).distinct(), column, master, column)

    repeated = sales.where(F.col(KEY).isNotNull()).groupBy(KEY).count().where("count > 1")
    checked = mark_listed(sales, KEY, repeated, "_repeated")
    checked = mark_listed(checked, "customer_id", unmatched("customer_id", customers), "_no_customer")
    checked = mark_listed(checked, "product_id", unmatched("product_id", products), "_no_product")
    failed = F.array_compact(F.array(F.when(F.col("_repeated"), "duplicate_sale_id"),
                                     F.when(F.col("customer_id").isNull() | F.col("_no_customer"), "missing_customer"),
                                     F.when(F.col("product_id").isNull() | F.col("_no_product"), "missing_product")))
    return checked.select(*sales.columns, failed.alias(ISSUES))


def publish_valid(checked: DataFrame, target_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write rows without issues and rows with issues as two tables, in one pass; returns both."""
    (checked.withColumn("table", F.when(F.size(ISSUES) == 0, "published").otherwise("quarantine"))
     .write.mode("errorifexists").partitionBy("table").parquet(target_dir))
    stored = checked.sparkSession.read.schema(checked.schema.add("table", "string")).parquet(target_dir)
    return tuple(stored.where(F.col("table") == name).drop("table") for name in ("published", "quarantine"))


def validated_sales_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the merged sales table; publish the good rows and quarantine the others."""
    w = Warehouse(spark, source_dir)
    table = sales_table(spark, source_dir, "sales-validate")
    table.merge(w.staging)
    # Each check reads the merged rows, so they are saved once.
    merged_dir = new_work_dir(spark, "sales-merged")
    visible(table.read()).write.parquet(merged_dir)
    published, quarantine = publish_valid(with_issues(spark.read.parquet(merged_dir), w.shoppers, w.products),
                                          new_work_dir(spark, "sales-published"))
    return published.unionByName(quarantine)


# ---- audit of the stored aggregate ------------------------------------------------------------

def audit_refreshes(table: VersionedTable, aggregate: MaterializedAggregate) -> DataFrame:
    """For each version, whether the stored revenue per branch equals the sum over the table's rows.

    Both have one version per batch.  Each row counts from the version that wrote it until the
    one that ended it, so running sums per branch give every version's revenue in one pass.
    """
    sums = ["total_revenue", ROWS, AMOUNTS]
    alive = table.lifetimes().groupBy("branch_id", SINCE, UNTIL).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias(sums[0]), F.count("*").alias(ROWS),
        F.count("total_amount").alias(AMOUNTS))
    events = F.explode(F.array(F.struct(F.col(SINCE).alias("version"), F.lit(1).alias("sign")),
                               F.struct(F.col(UNTIL).alias("version"), F.lit(-1).alias("sign"))))
    fresh = alive.withColumn("event", events).where("event.version IS NOT NULL").select(
        "branch_id", "event.version", *[(F.col(c) * F.col("event.sign")).alias(f"fresh_{c}") for c in sums])
    stored = aggregate.table.lifetimes().select(
        "branch_id", F.col(SINCE).alias("version"), *[F.col(c).alias(f"stored_{c}") for c in sums])
    columns = [f"{side}_{c}" for side in ("stored", "fresh") for c in sums]
    steps = stored.unionByName(fresh, allowMissingColumns=True).groupBy("branch_id", "version").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
    # A branch has one row per version at most.
    by_version = Window.partitionBy("branch_id").orderBy("version")
    state = steps.select("branch_id", "version", *[F.sum(c).over(by_version).alias(c) for c in columns])

    def shown(side: str):
        return F.col(f"{side}_{ROWS}") > 0, F.when(F.col(f"{side}_{AMOUNTS}") > 0, F.col(f"{side}_total_revenue"))

    (here, total), (expected_here, expected) = shown("stored"), shown("fresh")
    equal = (here == expected_here) & (~here | total.eqNullSafe(expected))
    facts = {"branches": here.cast("int"), "revenue": F.when(here, F.coalesce(total, F.lit(0))).otherwise(0),
             "amounts": (here & total.isNotNull()).cast("int"), "wrong": (~equal).cast("int")}
    state = state.select("branch_id", "version", *[v.alias(n) for n, v in facts.items()])
    changes = state.select("version", *[(F.col(n) - F.coalesce(F.lag(n).over(by_version), F.lit(0))).alias(n) for n in facts])
    # One row per version from here on.
    numbers = table.spark.createDataFrame([(v.version, v.consumed_offset) for v in table.history()], "version long, batch_id long")
    versions = numbers.join(changes.groupBy("version").agg(*[F.sum(n).alias(n) for n in facts]), "version", "left")
    so_far = Window.orderBy("version")
    return versions.select("version", "batch_id", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in facts]).select(
        "version", "batch_id", F.col("branches").cast("bigint").alias("branch_count"),
        F.when(F.col("amounts") > 0, F.col("revenue")).cast("decimal(30,2)").alias("total_revenue"),
        (F.col("wrong") == 0).alias("matches"))


def materialized_refresh_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the stored revenue per branch equalled a recompute over the merged table after every batch."""
    audit = audit_refreshes(*maintain_branch_revenue(spark, source_dir))
    return audit.where("batch_id IS NOT NULL").drop("version")


# ---- reference SQL (DuckDB) over the same tables, used by the tests ----------------------

_ROW = ", ".join(SALES_COLUMNS)

SALES_BATCH_BACKOUT_SQL = merged_sales_sql("batch_id <> 20251115") + "SELECT * FROM merged"
STAGED_SALES_APPEND_SQL = f"""
SELECT {_ROW} FROM store_sales
UNION ALL SELECT sale_id, customer_id, product_id, branch_id, NULL, sale_date, quantity, total_amount FROM sales_staging
"""
SALES_VERSION_DIFF_SQL = f"""
SELECT {_ROW}, CASE WHEN SUM(n) > 0 THEN 'INSERT' ELSE 'DELETE' END AS change, CAST(abs(SUM(n)) AS BIGINT) AS copies
FROM (SELECT *, -1 AS n FROM ({merged_sales_sql("batch_id <= 20251031")} SELECT * FROM merged)
      UNION ALL SELECT *, 1 FROM ({merged_sales_sql("batch_id <= 20251130")} SELECT * FROM merged))
GROUP BY {_ROW} HAVING SUM(n) <> 0
"""
VALIDATED_SALES_PUBLISH_SQL = merged_sales_sql() + f"""
SELECT {_ROW}, list_filter([
    CASE WHEN sale_id IS NOT NULL AND COUNT(*) OVER (PARTITION BY sale_id) > 1 THEN 'duplicate_sale_id' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM shoppers c WHERE c.customer_id = m.customer_id) THEN 'missing_customer' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = m.product_id) THEN 'missing_product' END
], lambda x: x IS NOT NULL) AS issues FROM merged m
"""

"""Taking batches back, the audit of stored revenue, and master files.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from salesyard.history import merge
from salesyard.history.feed import sales_as_of_batch
from salesyard.history.materialized import MaterializedAggregate
from salesyard.history.merge import visible
from salesyard.history.table import VersionedTable
from salesyard.operators import joins
from salesyard.plans.corrections import (audit_refreshes, back_out, materialized_refresh_audit, sale_validity_history,
                                         with_issues)

from .oracle import as_bag

SALES = ("sale_id bigint, customer_id bigint, product_id bigint, branch_id bigint, date_id bigint, sale_date date, "
         "quantity bigint, total_amount decimal(10,2)")
CHANGES = ("change_seq bigint, batch_id bigint, sale_id bigint, customer_id bigint, product_id bigint, branch_id bigint, "
           "quantity bigint, sale_date date, total_amount decimal(10,2)")
DAY = dt.date(2025, 1, 1)
SALES_HEADER = "sale_id,customer_id,product_id,branch_id,quantity,sale_date,total_amount"


def _sale(sale_id, amount):
    return (sale_id, 1, 1, 1, 20250101, DAY, 1, None if amount is None else Decimal(amount))


def _change(seq, batch, sale_id, amount):
    return (seq, batch, sale_id, 1, 1, 1, 1, DAY, Decimal(amount))


def _amounts(table):
    return as_bag((r["sale_id"], r["total_amount"]) for r in visible(table.read()).collect())


def test_a_batch_is_taken_back_and_the_others_stay(spark, scratch):
    table = VersionedTable.create(spark, os.path.join(scratch, "t"), spark.createDataFrame(
        [_sale(1, "1"), _sale(1, "1.50"), _sale(2, "2")], SALES))
    feed = spark.createDataFrame([_change(1, 1, 2, "20"), _change(2, 2, 1, "10"), _change(3, 2, 2, "21"),
                                  _change(4, 2, None, "5"), _change(5, 2, 7, "7"), _change(6, 3, 8, "8")], CHANGES)
    table.merge_each(feed)
    with_batch, before = table.version(), _amounts(table)
    back_out(table, feed, 2)
    assert _amounts(table) == as_bag([(1, Decimal("1.00")), (1, Decimal("1.50")), (2, Decimal("20.00")), (8, Decimal("8.00"))])
    version = table.version()
    assert back_out(table, feed, 2) == version
    assert as_bag((r["sale_id"], r["total_amount"]) for r in table.read(version=with_batch).collect()) == before
    # A second reader of the stored log sees the same rows.
    assert _amounts(VersionedTable(spark, table.path)) == _amounts(table)


def test_few_sales_are_found_without_shuffling_the_table(spark, monkeypatch):
    rows = spark.createDataFrame([_sale(1, "1"), _sale(1, "1.50"), _sale(2, "2"), _sale(None, "3")], SALES)
    sales = spark.createDataFrame([(1,), (1,), (None,)], "sale_id bigint")
    for limit, join in ((merge.SMALL_FEED, "BroadcastHashJoin"), (0, "ShuffledHashJoin")):
        monkeypatch.setattr(merge, "SMALL_FEED", limit)
        found = merge.of_sales(rows, sales)
        assert join in found._jdf.queryExecution().executedPlan().toString()
        assert [r["total_amount"] for r in found.orderBy("total_amount").collect()] == [Decimal("1.00"), Decimal("1.50")]


def test_rows_are_validated_without_a_shuffle(spark, monkeypatch):
    sales = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (2, 3, None), (3, None, 9), (None, 1, 1), (None, 1, 1)],
                                  "sale_id bigint, customer_id bigint, product_id bigint")
    customers = spark.createDataFrame([(1,), (1,), (2,), (None,)], "customer_id bigint")
    products = spark.createDataFrame([(1,), (5,)], "product_id bigint")
    expected = as_bag([(1, 1, 1, ["duplicate_sale_id"]), (1, 2, 1, ["duplicate_sale_id"]),
                       (2, 3, None, ["missing_customer", "missing_product"]),
                       (3, None, 9, ["missing_customer", "missing_product"]), (None, 1, 1, []), (None, 1, 1, [])])
    checked = with_issues(sales, customers, products)
    assert "hashpartitioning" not in checked._jdf.queryExecution().executedPlan().toString()
    assert as_bag(checked.collect()) == expected
    monkeypatch.setattr(joins, "FEW_KEYS", 0)
    assert as_bag(with_issues(sales, customers, products).collect()) == expected


def test_audit_agrees_with_the_table_after_single_batches(spark, small_dir):
    audit = {r["batch_id"]: r for r in materialized_refresh_audit(spark, small_dir).collect()}
    sales, feed = (spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("store_sales", "sales_staging"))
    assert set(audit) == {r[0] for r in feed.select("batch_id").distinct().collect()}
    assert all(r["matches"] for r in audit.values())
    for batch in (min(audit), sorted(audit)[len(audit) // 2], max(audit)):
        total, branches = sales_as_of_batch(sales, feed, batch).agg(
            F.sum("total_amount"), F.count_distinct(F.coalesce("branch_id", F.lit(-1)))).first()
        assert (audit[batch]["total_revenue"], audit[batch]["branch_count"]) == (total, branches)


def test_audit_notices_a_wrong_merge(spark, scratch):
    feed = spark.createDataFrame([_change(1, 1, 2, "20"), _change(2, 2, 1, "10"), _change(3, 3, 8, "8")], CHANGES)
    wrong = feed.withColumn("total_amount", F.when(F.col("batch_id") == 2, F.lit(11)).otherwise(F.col("total_amount")).cast("decimal(10,2)"))
    sales = spark.createDataFrame([_sale(1, "1"), _sale(2, None)], SALES)
    for number, (changes, expected) in enumerate([(feed, [True] * 4), (wrong, [True, True, False, False])]):
        table = VersionedTable.create(spark, os.path.join(scratch, f"t{number}"), sales)
        stored = MaterializedAggregate.create(spark, os.path.join(scratch, f"a{number}"), sales, ["branch_id"], "total_amount", "total_revenue")
        table.merge_each(changes)
        stored.refresh_each(sales, feed)
        rows = audit_refreshes(table, stored).orderBy("version").collect()
        assert [r["matches"] for r in rows] == expected
        assert [r["total_revenue"] for r in rows] == [Decimal(1), Decimal(21), Decimal(30), Decimal(38)]


def test_validity_tells_the_table_after_every_batch(spark, small_dir):
    history = sale_validity_history(spark, small_dir).cache()
    sales, feed = (spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("store_sales", "sales_staging"))
    batches = sorted(r[0] for r in feed.select("batch_id").distinct().collect())
    for batch in (batches[0], batches[len(batches) // 2], batches[-1]):
        then = history.where((F.coalesce("since_batch", F.lit(0)) <= batch) & (F.coalesce("until_batch", F.lit(batch + 1)) > batch))
        assert as_bag(then.drop("since_batch", "until_batch").collect()) == as_bag(sales_as_of_batch(sales, feed, batch).collect())


def test_deleting_a_sale_writes_only_that_sale(spark, scratch):
    rows = [_sale(i, "1") for i in range(2000)] + [_sale(7, "2")]
    table = VersionedTable.create(spark, os.path.join(scratch, "t"), spark.createDataFrame(rows, SALES))
    stored = spark.read.parquet(f"{table.path}/rows").count()
    table.delete_where((F.col("sale_id") == 7) & (F.col("total_amount") == 2))
    assert table.read().count() == 2000 and table.read().where("sale_id = 7").count() == 1
    table.restore_rows(1, (F.col("sale_id") == 7) & (F.col("total_amount") == 2))
    assert as_bag(table.read().collect()) == as_bag(table.read(version=1).collect())
    assert spark.read.parquet(f"{table.path}/rows").count() == stored + 3

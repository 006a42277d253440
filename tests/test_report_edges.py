"""Report edge cases on rows built here: an empty fact, all-NULL amounts, a tie at the
top-k cut, namesakes, and orders on and just after the cut-off day."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesyard.operators.aggregate import MONEY, asc, desc, measure, summarize_through, top_k
from salesyard.plans import food, retail

from .oracle import as_bag

SALES = ("sale_id bigint, customer_id bigint, product_id bigint, branch_id bigint, date_id bigint, "
         "sale_date date, quantity bigint, total_amount decimal(10,2)")
SHOPPERS = "customer_id bigint, first_name string, last_name string, customer_name string"


def test_empty_fact_gives_empty_groups_and_a_null_total(spark):
    sales = spark.createDataFrame([], SALES)
    shoppers = spark.createDataFrame([(1, "A", "B", "A B")], SHOPPERS)
    assert retail.customer_sales(sales, shoppers).count() == 0
    assert retail.total_revenue(sales).collect()[0][0] is None
    assert retail.cumulative_sales(sales).count() == 0


def test_all_null_amounts_total_null_and_rank_last(spark):
    sales = spark.createDataFrame([
        (1, 1, 1, 1, 1, dt.date(2024, 1, 1), 1, None),
        (2, 2, 1, 1, 1, dt.date(2024, 1, 1), 1, Decimal("5.00")),
        (3, 3, 1, 1, 1, dt.date(2024, 1, 1), 1, Decimal("5.00")),
    ], SALES)
    shoppers = spark.createDataFrame([(1, "A", "B", "Ann"), (2, "C", "D", "Bob"), (3, "E", "F", "Cy")], SHOPPERS)
    ranked = retail.ranked_names(sales, "customer_id", shoppers, "customer_name", "total", "rank")
    assert as_bag(ranked.collect()) == as_bag([("Ann", None, 2), ("Bob", Decimal("5.00"), 1),
                                               ("Cy", Decimal("5.00"), 1)])


def test_top_k_breaks_ties_at_the_cut_by_name(spark):
    sales = spark.createDataFrame([
        (i, i, 1, 1, 1, dt.date(2024, 1, 1), 1, Decimal(amount)) for i, amount in
        [(1, "9.00"), (2, "5.00"), (3, "5.00"), (4, "5.00"), (5, "1.00")]], SALES)
    shoppers = spark.createDataFrame([(1, "", "", "Zed"), (2, "", "", "Cat"), (3, "", "", "Abe"),
                                      (4, "", "", "Bea"), (5, "", "", "Dan")], SHOPPERS)
    top = retail.top_names(sales, "customer_id", shoppers, "customer_name", "total", 3)
    assert [r["customer_name"] for r in top.collect()] == ["Zed", "Abe", "Bea"]


def test_namesakes_merge_only_where_the_report_groups_by_name(spark):
    sales = spark.createDataFrame([(1, 1, 1, 1, 1, None, 1, Decimal("2.00")),
                                   (2, 2, 1, 1, 1, None, 1, Decimal("3.00"))], SALES)
    shoppers = spark.createDataFrame([(1, "", "", "Sam"), (2, "", "", "Sam")], SHOPPERS)
    by_name = summarize_through(sales, [("customer_id", shoppers)], ["customer_name"],
                                [measure("total", MONEY, "total_amount")])
    by_id = summarize_through(sales, [("customer_id", shoppers)], ["customer_id", "customer_name"],
                              [measure("total", MONEY, "total_amount")])
    assert by_name.collect()[0]["total"] == Decimal("5.00") and by_id.count() == 2
    assert [r["customer_id"] for r in top_k(by_id, 1, [desc("total"), asc("customer_id")]).collect()] == [2]


def test_orders_after_the_cut_off_day(spark):
    orders = spark.createDataFrame([
        (1, 1, 1, 1, dt.datetime(2025, 12, 1, 23, 59, 59), "Delivered", Decimal("1.00")),
        (2, 1, 1, 1, dt.datetime(2025, 12, 2, 0, 0, 0), "Delivered", Decimal("2.00")),
        (3, None, 1, 1, dt.datetime(2025, 12, 3, 9, 0, 0), None, None),
    ], "order_id bigint, customer_id bigint, food_id bigint, quantity bigint, order_date timestamp_ntz, "
       "status string, total_amount decimal(10,2)")
    shoppers = spark.createDataFrame([(1, "Ann", None, "Ann")], SHOPPERS)
    rows = food.orders_after(orders, shoppers, "2025-12-01").collect()
    assert [(r["order_id"], r["customername"]) for r in rows] == [(2, None)]

"""Properties on generated rows: scalable ordering equals Spark's literal windows, merging
twice equals merging once, and every landed line is either loaded or rejected."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesyard.history.merge import merge_changes, visible
from salesyard.operators.ordering import dense_rank_desc, running_total

from .oracle import as_bag
from .test_history import STAGING, sales_rows

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

dates = st.one_of(st.none(), st.dates(dt.date(2023, 1, 1), dt.date(2023, 1, 6)))
ids = st.one_of(st.none(), st.integers(-3, 6))
amounts = st.one_of(st.none(), st.integers(-500, 5000).map(lambda c: Decimal(c) / 100))
rows = st.lists(st.tuples(ids, dates, amounts), min_size=0, max_size=40)


@SETTINGS
@given(rows=rows)
def test_running_total_matches_literal_window(spark, rows):
    df = spark.createDataFrame(rows, "sale_id bigint, sale_date date, amount decimal(10,2)")
    literal = Window.orderBy(F.col("sale_date").asc_nulls_first(), F.col("sale_id").asc_nulls_first())
    expected = df.withColumn("run", F.sum("amount").over(literal).cast("decimal(20,2)"))
    got = running_total(df, "amount", ["sale_date", "sale_id"], "run")
    assert as_bag(got.collect()) == as_bag(expected.collect())


@SETTINGS
@given(totals=st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=0, max_size=30))
def test_dense_rank_matches_literal_window(spark, totals):
    df = spark.createDataFrame([(f"n{i}", None if t is None else Decimal(t)) for i, t in enumerate(totals)],
                               "name string, total decimal(20,2)")
    expected = df.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("total").desc_nulls_last()))
                             .cast("bigint"))
    got = dense_rank_desc(df, "total", "rank")
    assert as_bag(got.collect()) == as_bag(expected.collect())


changes = st.lists(st.tuples(st.integers(1, 30), st.one_of(st.none(), st.integers(1, 6)), amounts),
                   min_size=0, max_size=25)


@SETTINGS
@given(changes=changes)
def test_merging_twice_equals_merging_once(spark, changes):
    landed = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame(
        [(seq, 20251001, landed, key, 1, 2, 3, 1, dt.date(2025, 10, 1), amount) for seq, key, amount in changes],
        STAGING)
    once = merge_changes(sales_rows(spark), feed).table
    twice = merge_changes(once, feed).table
    assert as_bag(visible(once).collect()) == as_bag(visible(twice).collect())


fields = st.sampled_from(["1", "-7", "NULL", "null", "", "x", "3.5", '"9"', "2025-10-01", "2025-02-30",
                          "12.34", "123456789.00", '"1,0"', "99999999"])
lines = st.lists(st.lists(fields, min_size=5, max_size=9).map(",".join), min_size=1, max_size=20)

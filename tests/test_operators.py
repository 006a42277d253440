"""Operators against literal Spark windows and brute force, on small rows built here."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesyard.functions.measures import mean_half_up
from salesyard.operators import ordering
from salesyard.operators.aggregate import DISTINCT, MEAN, MONEY, COUNT, UNITS, measure, summarize_through
from salesyard.operators.joins import mark_known, missing_from, not_in
from salesyard.operators.ordering import dense_ids, dense_rank_desc, in_ranges, running_total
from salesyard.operators.quality import duplicate_keys_detail, profile, unmatched_counts

from .oracle import as_bag

SALES_SCHEMA = "sale_id bigint, sale_date date, amount decimal(10,2)"


def _rows(df):
    return as_bag(tuple(r) for r in df.collect())


def test_mean_half_up_rounds_once_half_up(spark):
    cases = [("0.01", 20000), ("0.01", 20001), ("10.00", 3), ("2.00", 3), ("100.00", 7), ("0.05", 100000)]
    df = spark.createDataFrame([(Decimal(t), n) for t, n in cases], "t decimal(20,2), n bigint")
    got = [r[0] for r in df.select(mean_half_up("t", "n")).collect()]
    expected = [(Decimal(t) / Decimal(n)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) for t, n in cases]
    assert got == expected


def test_mean_half_up_is_null_without_values(spark):
    df = spark.createDataFrame([(None, 0)], "t decimal(20,2), n bigint")
    assert df.select(mean_half_up("t", "n")).collect()[0][0] is None


def _sales(spark):
    # Ties on the order key, NULL dates, ids and amounts, and an all-NULL start.
    rows = [(None, None, None), (3, None, "1.00"), (3, None, "2.00"), (1, "2024-01-01", None),
            (2, "2024-01-01", "5.00"), (2, "2024-01-01", "5.00"), (None, "2024-01-02", "7.50"),
            (4, "2024-01-02", "1.25"), (5, "2024-01-03", None), (6, "2024-01-04", "3.00")]
    rows += [(100 + i, f"2024-02-{1 + i % 27:02d}", f"{i}.10") for i in range(40)]
    typed = [(a, None if b is None else __import__("datetime").date.fromisoformat(b),
              None if c is None else Decimal(c)) for a, b, c in rows]
    return spark.createDataFrame(typed, SALES_SCHEMA)


def test_running_total_equals_literal_window(spark):
    sales = _sales(spark)
    literal = Window.orderBy(F.col("sale_date").asc_nulls_first(), F.col("sale_id").asc_nulls_first())
    expected = sales.withColumn("run", F.sum("amount").over(literal).cast("decimal(20,2)"))
    assert _rows(running_total(sales, "amount", ["sale_date", "sale_id"], "run")) == _rows(expected)


@pytest.fixture()
def many_ranges(spark):
    """Keep small inputs in as many ranges as there are shuffle partitions."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_a_day_with_most_rows_is_spread_over_ranges(spark, many_ranges):
    day = "date'2024-01-05'"
    hot = spark.range(400).selectExpr("id AS sale_id", f"{day} AS sale_date", "CAST(1 AS DECIMAL(10,2)) AS amount")
    rows = hot.unionByName(_sales(spark))
    ranged = in_ranges(rows.select("sale_date", "sale_id").distinct(), ["sale_date", "sale_id"])
    assert ranged.where(f"sale_date = {day}").select("_range").distinct().count() > 3
    literal = Window.orderBy(F.col("sale_date").asc_nulls_first(), F.col("sale_id").asc_nulls_first())
    expected = rows.withColumn("run", F.sum("amount").over(literal).cast("decimal(20,2)"))
    assert _rows(running_total(rows, "amount", ["sale_date", "sale_id"], "run")) == _rows(expected)


def test_running_total_sorts_a_bounded_number_of_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 60)
    # Most rows share one key, which thus spans several ranges; some of its amounts are NULL.
    same = spark.range(500).selectExpr("CAST(7 AS BIGINT) AS sale_id", "date'2024-01-05' AS sale_date",
                                       "CAST(IF(id % 3 = 0, NULL, id) AS DECIMAL(10,2)) AS amount")
    rows = same.unionByName(_sales(spark))
    literal = Window.orderBy(F.col("sale_date").asc_nulls_first(), F.col("sale_id").asc_nulls_first())
    expected = rows.withColumn("run", F.sum("amount").over(literal).cast("decimal(20,2)"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        got = running_total(rows, "amount", ["sale_date", "sale_id"], "run")
        assert _rows(got) == _rows(expected)
        assert got.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 400
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_running_total_all_null_amounts_stay_null(spark):
    rows = spark.createDataFrame([(1, None, None), (2, None, None)], SALES_SCHEMA)
    got = running_total(rows, "amount", ["sale_date", "sale_id"], "run")
    assert [r["run"] for r in got.collect()] == [None, None]


def test_dense_rank_equals_literal_window(spark):
    values = [("a", "5.00"), ("b", "5.00"), ("c", "3.00"), ("d", None), ("e", "9.99"), ("f", "3.00"), ("g", None)]
    values += [(f"x{i}", f"{i % 13}.00") for i in range(30)]
    df = spark.createDataFrame([(n, None if v is None else Decimal(v)) for n, v in values], "name string, total decimal(20,2)")
    literal = df.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("total").desc_nulls_last())).cast("bigint"))
    assert _rows(dense_rank_desc(df, "total", "rank")) == _rows(literal)


def test_dense_ids_are_dense_in_order(spark, many_ranges):
    names = ["b", "a", "C", "a", None, "é", "B", "aa", "b"] + [f"n{i:03d}" for i in range(50)]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    expected = sorted(set(names), key=lambda n: (n is not None, (n or "").encode()))
    got = dense_ids(df, ["name"], "id").orderBy("id").collect()
    assert [r["id"] for r in got] == list(range(1, len(set(names)) + 1))
    assert [r["name"] for r in got] == expected


def test_not_in_follows_three_valued_logic(spark):
    probes = spark.createDataFrame([("a",), ("b",), (None,)], "state string")
    plain = spark.createDataFrame([("a",)], "state string")
    with_null = spark.createDataFrame([("a",), (None,)], "state string")
    empty = spark.createDataFrame([], "state string")
    assert _rows(not_in(probes, "state", plain, "state")) == [("b",)]
    assert _rows(not_in(probes, "state", with_null, "state")) == []
    assert _rows(not_in(probes, "state", empty, "state")) == as_bag([("a",), ("b",), (None,)])


def test_missing_from_keeps_null_keys_and_ignores_master_repeats(spark):
    fact = spark.createDataFrame([(1, 10), (2, None), (3, 11), (4, 10)], "id bigint, k bigint")
    master = spark.createDataFrame([(10,), (10,), (None,)], "k bigint")
    assert _rows(missing_from(fact, "k", master, "k")) == [(2, None), (3, 11)]


def test_summarize_through_equals_row_level_join(spark):
    fact = spark.createDataFrame(
        [(1, 1, 2, Decimal("10.00")), (2, 1, None, Decimal("5.00")), (3, 2, 1, None), (4, None, 1, Decimal("1.00")),
         (None, 3, 4, Decimal("2.50")), (6, 9, 1, Decimal("3.00")), (7, 1, 1, Decimal("4.00"))],
        "sale_id bigint, customer_id bigint, quantity bigint, total_amount decimal(10,2)")
    master = spark.createDataFrame(
        [(1, "Gold"), (1, "Gold "), (2, None), (3, "Gold")], "customer_id bigint, membership string")
    got = summarize_through(fact, [("customer_id", master)], ["membership"],
                            [measure("n", DISTINCT, "customer_id"), measure("c", COUNT, "sale_id"),
                             measure("q", UNITS, "quantity"), measure("avg", MEAN, "total_amount"),
                             measure("rev", MONEY, "total_amount")])
    joined = fact.join(master, "customer_id")
    expected = joined.groupBy("membership").agg(
        F.count_distinct("customer_id").cast("bigint"), F.count("sale_id").cast("bigint"),
        F.sum("quantity").cast("bigint"), F.avg("total_amount"), F.sum("total_amount").cast("decimal(20,2)"))
    assert _rows(got) == _rows(expected)


def test_duplicate_detail_tells_reloads_from_conflicts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "c"), (None, "x"), (None, "x")],
                               "k bigint, v string")
    assert _rows(duplicate_keys_detail(df, "k")) == [(1, 2, False), (2, 2, True)]


def test_profile_and_unmatched_counts(spark):
    fact = spark.createDataFrame([(1, 10), (2, 10), (3, None), (4, 12)], "id bigint, k bigint")
    master = spark.createDataFrame([(10,), (10,), (11,)], "k bigint")
    assert profile(fact, [("k", "keys")], "rows").collect()[0] == (4, 2)
    assert unmatched_counts(fact, [("k", master, "k", "missing")]).collect()[0] == (2,)


def test_frequent_and_missing_keys_are_spread(spark):
    """Half of the rows have one key and a quarter none, yet no task of the shuffle gets more than a fraction."""
    rows = [(i, 1 if i % 2 else None if i % 4 else i) for i in range(8000)]
    df = spark.createDataFrame(rows, "id bigint, k bigint")
    known = spark.createDataFrame([(1,), (1,), (8,), (None,)], "k bigint")
    marked = mark_known(df, "k", known, "known")
    assert {(r["id"], r["known"]) for r in marked.collect()} == {(i, k in (1, 8)) for i, k in rows}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = mark_known(df, "k", known, "known").groupBy(F.spark_partition_id()).agg(F.count("known").alias("rows"),
                                                                                        F.count_if("known").alias("known"))
        sizes = [r["rows"] for r in tasks.collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 8000 and len(sizes) == 8 and max(sizes) < 2000

"""The normalized model on small masters built here: complete natural keys, fallback
region, calendar-ordered time ids, kept surrogate keys and the two-region failure."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesyard.operators.keys import assign_ids, extend_ids
from salesyard.plans.normalized import ModelError, NormalizedModel, require_single_region

SHOPPERS = ("customer_id bigint, first_name string, last_name string, customer_name string, email string, "
            "phone string, address string, city string, state string, membership string")
PRODUCTS = "product_id bigint, product_name string, category string, brand string, price decimal(10,2)"
BRANCHES = "branch_id bigint, branch_name string, city string, state string, region string, manager_name string"
CALENDAR = ("date_id bigint, date date, day bigint, day_name string, week_no bigint, month string, quarter string, "
            "year bigint, is_weekend string")
SALES = ("sale_id bigint, customer_id bigint, product_id bigint, branch_id bigint, date_id bigint, "
         "sale_date date, quantity bigint, total_amount decimal(10,2)")


def _model(spark, branches=None):
    shoppers = spark.createDataFrame([
        (1, "A", "B", "A B", None, None, None, "Springfield", "North State", "Gold"),
        (2, "C", "D", "C D", None, None, None, "Springfield", "South State", "Silver"),
        (3, "E", "F", "E F", None, None, None, "Lonely", "Customer State", "Gold"),
        (4, "G", "H", "G H", None, None, None, None, "North State", "Gold"),
    ], SHOPPERS)
    products = spark.createDataFrame([
        (101, "Widget", "Tools", "Acme", Decimal("1.00")),
        (102, "Gadget", "Toys", "Acme", Decimal("2.00")),
        (103, "Thing", None, "Acme", Decimal("3.00")),
    ], PRODUCTS)
    branches = branches or spark.createDataFrame([
        (1, "Online", "Springfield", "North State", "North", None),
        (2, "Mall", "Shelby", "Far State", None, "M"),
    ], BRANCHES)
    calendar = spark.createDataFrame([
        (20231231, dt.date(2023, 12, 31), 31, "Sunday", 52, "December", "Q4", 2023, "Yes"),
        (20240101, dt.date(2024, 1, 1), 1, "Monday", 1, "January", "Q1", 2024, "No"),
        (20240201, dt.date(2024, 2, 1), 1, "Thursday", 5, "February", "Q1", 2024, "No"),
        (20240401, dt.date(2024, 4, 1), 1, "Monday", 14, "April", "Q2", 2024, "No"),
    ], CALENDAR)
    sales = spark.createDataFrame([(1, 1, 101, 1, 20240101, dt.date(2024, 1, 1), 1, Decimal("5.00"))], SALES)
    return NormalizedModel(shoppers, products, branches, calendar, sales)


def test_brand_in_two_categories_is_two_members(spark):
    model = _model(spark)
    brands = model.brand.join(model.category, "category_id").select("brand_id", "brand_name", "category_name")
    assert sorted(tuple(r) for r in brands.collect()) == [(1, "Acme", "Tools"), (2, "Acme", "Toys")]
    assert model.product.count() == 2


def test_geography_uses_complete_keys_and_fallback_region(spark):
    model = _model(spark)
    regions = {r["region_name"]: r["region_id"] for r in model.region.collect()}
    assert regions == {"North": 1, "Other": 2}
    states = {r["state_name"]: r["region_id"] for r in model.state.collect()}
    assert states == {"Customer State": 2, "Far State": 2, "North State": 1, "South State": 2}
    cities = sorted((r["city_name"], r["state_id"]) for r in model.city.collect())
    assert cities == [("Lonely", 1), ("Shelby", 2), ("Springfield", 3), ("Springfield", 4)]
    assert model.customer.count() == 3      # the customer without a city is left out


def test_time_ids_follow_the_calendar(spark):
    model = _model(spark)
    months = [r["month_name"] for r in model.month.orderBy("month_id").collect()]
    assert months == ["December", "January", "February", "April"]
    quarters = [(r["quarter_id"], r["quarter_name"]) for r in model.quarter.orderBy("quarter_id").collect()]
    assert quarters == [(1, "Q4"), (2, "Q1"), (3, "Q2")]


def test_state_with_two_regions_fails_the_build(spark):
    branches = spark.createDataFrame([
        (1, "One", "X", "Split State", "North", None),
        (2, "Two", "Y", "Split State", "South", None),
        (3, "Three", "Z", "Split State", None, None),
    ], BRANCHES)
    with pytest.raises(ModelError, match="Split State"):
        require_single_region(_model(spark, branches))


def test_extending_ids_keeps_earlier_ones(spark):
    earlier = assign_ids(spark.createDataFrame([("b",), ("d",)], "name string"), ["name"], "id")
    members = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("c",)], "name string")
    extended = {r["name"]: r["id"] for r in extend_ids(earlier, members, ["name"], "id").collect()}
    assert extended == {"b": 1, "d": 2, "a": 3, "c": 4}
    assert extend_ids(earlier, members.where(F.col("name") == "b"), ["name"], "id").count() == 2

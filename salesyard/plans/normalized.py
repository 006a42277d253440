"""The normalized (snowflake) model and its reports.

Three hierarchies replace the flat member attributes of the star:

* geography: region -> state -> city, shared by branches and customers;
* product:   category -> brand -> product;
* time:      year -> quarter -> month -> date.

Levels carry surrogate ids dense from 1 in the order of their natural key.  Natural keys
are complete: a city is (city, state) and a brand is (brand, category), so a brand sold
in two categories is two members and no product is counted twice.  A state takes the
region its branches name; a state whose branches name none falls under the fallback
region ``Other``, and so does a state that only customers live in.  A state whose
branches name two different regions fails the build instead of yielding two rows.

Reports join each level chain first (a small table) and join the fact to it once, after
pre-aggregating the fact per member key.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_number
from ..operators.aggregate import (COUNT, DISTINCT, MEAN, MONEY, UNITS, asc, desc, measure,
                                   summarize_through, top_k)
from ..operators.joins import not_in
from ..operators.keys import assign_ids, extend_ids
from ..operators.ordering import small_dense_ids
from ..operators.quality import duplicate_keys, unmatched_counts
from ..session import new_work_dir
from ..sources.tables import Warehouse
from .sql import mean_sql

FALLBACK_REGION = "Other"
REV = "total_amount"
QTY = "quantity"


class ModelError(ValueError):
    """The masters cannot form a valid normalized model."""


def regions_by_state(branches: DataFrame, fallback: str = FALLBACK_REGION) -> DataFrame:
    """Each branch state with its region: the region its branches name, or ``fallback``
    when none of them names one (a NULL region is unknown, not a second region).

    A state whose branches name two regions is an error for every reader."""
    conflict = F.raise_error(F.concat(F.lit("state under two regions: "), F.first("state")))
    return (branches.where(F.col("state").isNotNull()).groupBy(F.col("state").alias("state_name"))
            .agg(F.when(F.min("region") != F.max("region"), conflict)
                 .otherwise(F.coalesce(F.max("region"), F.lit(fallback))).alias("region_name")))


def region_names(branches: DataFrame, fallback: str = FALLBACK_REGION) -> DataFrame:
    """Distinct branch regions, NULL read as ``fallback``."""
    return branches.select(F.coalesce(F.col("region"), F.lit(fallback)).alias("region_name")).distinct()


def conflicting_states(branches: DataFrame) -> DataFrame:
    """States whose branches name more than one region."""
    return (branches.where(F.col("state").isNotNull() & F.col("region").isNotNull())
            .groupBy(F.col("state").alias("state_name"))
            .agg(F.count_distinct("region").alias("regions"), F.sort_array(F.collect_set("region")).alias("names"))
            .where(F.col("regions") > 1))


def states_without_branch(shoppers: DataFrame, branches: DataFrame) -> DataFrame:
    """Non-NULL customer states that no branch is in (exact names)."""
    branch_states = branches.where(F.col("state").isNotNull()).select("state").distinct()
    return (shoppers.where(F.col("state").isNotNull()).select("state").distinct()
            .join(branch_states, "state", "left_anti"))


def customer_only_states_not_in(shoppers: DataFrame, branches: DataFrame) -> DataFrame:
    """Distinct customer states ``NOT IN`` the branch states, with SQL's NULL semantics."""
    return not_in(shoppers.select("state").distinct(), "state", branches.select("state"), "state")


@dataclass
class NormalizedModel:
    """Lazily built levels, dimensions and fact of the normalized model."""

    shoppers: DataFrame
    products: DataFrame
    branches: DataFrame
    calendar: DataFrame
    sales: DataFrame
    fallback_region: str = FALLBACK_REGION

    # ---- geography -------------------------------------------------------------------
    @cached_property
    def region(self) -> DataFrame:
        names = region_names(self.branches, self.fallback_region)
        fallback = (states_without_branch(self.shoppers, self.branches).limit(1)
                    .select(F.lit(self.fallback_region).alias("region_name")))
        return small_dense_ids(names.unionByName(fallback), ["region_name"], "region_id") \
            .select("region_id", "region_name")

    @cached_property
    def state(self) -> DataFrame:
        branch_states = regions_by_state(self.branches, self.fallback_region)
        customer_states = (states_without_branch(self.shoppers, self.branches)
                           .select(F.col("state").alias("state_name"),
                                   F.lit(self.fallback_region).alias("region_name")))
        pairs = branch_states.unionByName(customer_states)
        ids = assign_ids(pairs, ["state_name"], "state_id")
        return (ids.join(pairs, "state_name").join(self.region, "region_name")
                .select("state_id", "state_name", "region_id"))

    def _places(self) -> DataFrame:
        def pairs(df: DataFrame) -> DataFrame:
            return (df.where(F.col("city").isNotNull() & F.col("state").isNotNull())
                    .select(F.col("city").alias("city_name"), F.col("state").alias("state_name")))
        return pairs(self.branches).unionByName(pairs(self.shoppers)).distinct()

    @cached_property
    def city(self) -> DataFrame:
        ids = assign_ids(self._places(), ["city_name", "state_name"], "city_id")
        return (ids.join(self.state.select("state_id", "state_name"), "state_name")
                .select("city_id", "city_name", "state_id"))

    # ---- product ---------------------------------------------------------------------
    @cached_property
    def category(self) -> DataFrame:
        names = self.products.where(F.col("category").isNotNull()).select(F.col("category").alias("category_name"))
        return assign_ids(names, ["category_name"], "category_id").select("category_id", "category_name")

    @cached_property
    def brand(self) -> DataFrame:
        pairs = (self.products.where(F.col("brand").isNotNull() & F.col("category").isNotNull())
                 .select(F.col("brand").alias("brand_name"), F.col("category").alias("category_name")))
        ids = assign_ids(pairs, ["brand_name", "category_name"], "brand_id")
        return (ids.join(self.category, "category_name")
                .select("brand_id", "brand_name", "category_id"))

    # ---- time ------------------------------------------------------------------------
    @cached_property
    def year(self) -> DataFrame:
        years = self.calendar.select(F.col("year").alias("year_number"))
        return small_dense_ids(years, ["year_number"], "year_id").select("year_id", "year_number")

    @cached_property
    def quarter(self) -> DataFrame:
        pairs = self.calendar.select(F.col("year").alias("year_number"), F.col("quarter").alias("quarter_name"))
        ids = small_dense_ids(pairs, ["year_number", "quarter_name"], "quarter_id")
        return ids.join(self.year, "year_number").select("quarter_id", "quarter_name", "year_id")

    @cached_property
    def month(self) -> DataFrame:
        months = (self.calendar.select(F.col("year").alias("year_number"), F.col("quarter").alias("quarter_name"),
                                       F.col("month").alias("month_name"))
                  .distinct().withColumn("month_no", month_number("month_name")))
        ids = small_dense_ids(months, ["year_number", "month_no", "quarter_name", "month_name"], "month_id")
        quarters = self.quarter.join(self.year, "year_id").select("quarter_id", "quarter_name", "year_number")
        return (ids.join(quarters, ["year_number", "quarter_name"])
                .select("month_id", "month_name", "quarter_id"))

    # ---- member dimensions and fact --------------------------------------------------
    def _city_of(self, df: DataFrame) -> DataFrame:
        cities = (self.city.join(self.state.select("state_id", "state_name"), "state_id")
                  .select("city_id", F.col("city_name").alias("city"), F.col("state_name").alias("state")))
        return df.join(cities, ["city", "state"])

    @cached_property
    def customer(self) -> DataFrame:
        return self._city_of(self.shoppers).select("customer_id", "customer_name", "city_id", "membership")

    @cached_property
    def product(self) -> DataFrame:
        brands = (self.brand.join(self.category, "category_id")
                  .select("brand_id", F.col("brand_name").alias("brand"), F.col("category_name").alias("category")))
        return self.products.join(brands, ["brand", "category"]).select("product_id", "product_name", "brand_id", "price")

    @cached_property
    def branch(self) -> DataFrame:
        return self._city_of(self.branches).select("branch_id", "branch_name", "city_id", "manager_name")

    @cached_property
    def date(self) -> DataFrame:
        months = (self.month.join(self.quarter, "quarter_id").join(self.year, "year_id")
                  .select("month_id", F.col("year_number").alias("year"), F.col("quarter_name").alias("quarter"),
                          F.col("month_name").alias("month")))
        return (self.calendar.join(months, ["year", "quarter", "month"])
                .select("date_id", "date", "month_id", "day", "day_name", "week_no", "is_weekend"))

    @cached_property
    def fact(self) -> DataFrame:
        return self.sales.select("sale_id", "customer_id", "product_id", "branch_id", "date_id", "quantity",
                                 "total_amount")

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_region": self.region, "dim_state": self.state, "dim_city": self.city,
                "dim_category": self.category, "dim_brand": self.brand, "dim_year": self.year,
                "dim_quarter": self.quarter, "dim_month": self.month, "dim_customer": self.customer,
                "dim_product": self.product, "dim_branch": self.branch, "dim_date": self.date,
                "fact_sales": self.fact}

    # ---- flattened hierarchies (small tables joined to the fact once) ----------------
    @cached_property
    def product_levels(self) -> DataFrame:
        return (self.product.join(self.brand, "brand_id").join(self.category, "category_id")
                .select("product_id", "product_name", "price", "brand_id", "brand_name", "category_id",
                        "category_name"))

    @cached_property
    def geography(self) -> DataFrame:
        return (self.city.join(self.state, "state_id").join(self.region, "region_id")
                .select("city_id", "city_name", "state_id", "state_name", "region_id", "region_name"))

    @cached_property
    def branch_levels(self) -> DataFrame:
        return self.branch.join(self.geography, "city_id")

    @cached_property
    def customer_levels(self) -> DataFrame:
        return self.customer.join(self.geography.select("city_id", "city_name", "state_name"), "city_id")

    @cached_property
    def date_levels(self) -> DataFrame:
        return (self.date.join(self.month, "month_id").join(self.quarter, "quarter_id").join(self.year, "year_id")
                .select("date_id", "month_id", "month_name", "quarter_id", "quarter_name", "year_id", "year_number"))


def model_of(spark: SparkSession, source_dir: str) -> NormalizedModel:
    """The normalized model over the tables stored in ``source_dir``."""
    w = Warehouse(spark, source_dir)
    return NormalizedModel(w.shoppers, w.products, w.branches, w.calendar, w.sales)


def require_single_region(model: NormalizedModel) -> None:
    """Fail when a state is listed under two regions; the message names the states."""
    bad = conflicting_states(model.branches).limit(20).collect()
    if bad:
        detail = "; ".join(f"{r['state_name']}: {', '.join(r['names'])}" for r in bad)
        raise ModelError(f"states listed under more than one region: {detail}")


DIMENSION_KEYS = {"dim_region": "region_id", "dim_state": "state_id", "dim_city": "city_id",
                  "dim_category": "category_id", "dim_brand": "brand_id", "dim_year": "year_id",
                  "dim_quarter": "quarter_id", "dim_month": "month_id", "dim_date": "date_id"}


def write_model(model: NormalizedModel, target_dir: str) -> dict[str, str]:
    """Check and write every table of the model as Parquet under ``target_dir``.

    Fails before writing when a state has two regions, and after writing when a level's
    surrogate key repeats.  Returns the path of each written table.
    """
    require_single_region(model)
    spark = model.sales.sparkSession
    tables = model.tables()
    paths = {name: f"{target_dir}/{name}" for name in tables}

    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").parquet(paths[name])

    # The tables are independent small jobs; submitting them together keeps every core busy.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, tables))
    checks = [duplicate_keys(spark.read.parquet(paths[name]), key)
              .select(F.lit(name).alias("level"), F.col(key).alias("id"), "count_occurrences")
              for name, key in DIMENSION_KEYS.items()]
    repeated = checks[0]
    for check in checks[1:]:
        repeated = repeated.unionByName(check)
    found = repeated.limit(20).collect()
    if found:
        raise ModelError(f"surrogate keys repeat: {[tuple(r) for r in found]}")
    return paths


def validate_fact(fact: DataFrame, customer: DataFrame, product: DataFrame, branch: DataFrame,
                  date: DataFrame) -> DataFrame:
    """One row: fact size, distinct members and fact rows unmatched by each dimension."""
    from ..operators.quality import profile
    counts = profile(fact, [("customer_id", "distinct_customers"), ("product_id", "distinct_products"),
                            ("branch_id", "distinct_branches"), ("date_id", "distinct_dates")])
    unmatched = unmatched_counts(fact, [("customer_id", customer, "customer_id", "unmatched_customers"),
                                        ("product_id", product, "product_id", "unmatched_products"),
                                        ("branch_id", branch, "branch_id", "unmatched_branches"),
                                        ("date_id", date, "date_id", "unmatched_dates")])
    return counts.select("*", *[unmatched.select(c).scalar().alias(c) for c in unmatched.columns])


# ---- level build jobs -----------------------------------------------------------------------

def dim_region_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region level: ids dense in name order, NULL regions as ``Other``."""
    return model_of(spark, source_dir).region


def dim_state_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """State level with each state's region id; fails on a state with two regions."""
    model = model_of(spark, source_dir)
    require_single_region(model)
    return model.state


def dim_city_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """City level keyed by (city, state) with the state id."""
    return model_of(spark, source_dir).city


def dim_category_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product category level."""
    return model_of(spark, source_dir).category


def dim_brand_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand level keyed by (brand, category) with the category id."""
    return model_of(spark, source_dir).brand


def dim_year_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year level of the time hierarchy."""
    return model_of(spark, source_dir).year


def dim_quarter_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarter level: one row per quarter of each year, in calendar order."""
    return model_of(spark, source_dir).quarter


def dim_month_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month level: one row per month of each quarter and year, in calendar order."""
    return model_of(spark, source_dir).month


def dim_customer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with a city id in place of city and state."""
    return model_of(spark, source_dir).customer


def dim_product_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with the brand id of its (brand, category)."""
    return model_of(spark, source_dir).product


def dim_branch_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Branch dimension with a city id in place of its address."""
    return model_of(spark, source_dir).branch


def dim_date_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension with a month id in place of month, quarter and year."""
    return model_of(spark, source_dir).date


def surrogate_key_extend(spark: SparkSession, source_dir: str) -> DataFrame:
    """City ids built from branch addresses, then extended with customer-only cities."""
    w = Warehouse(spark, source_dir)

    def pairs(df: DataFrame) -> DataFrame:
        return (df.where(F.col("city").isNotNull() & F.col("state").isNotNull())
                .select(F.col("city").alias("city_name"), F.col("state").alias("state_name")))

    earlier = assign_ids(pairs(w.branches), ["city_name", "state_name"], "city_id")
    extended = extend_ids(earlier, pairs(w.shoppers), ["city_name", "state_name"], "city_id")
    return extended.select("city_id", "city_name", "state_name")


def customer_only_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer states ``NOT IN`` the branch states, under SQL three-valued logic."""
    w = Warehouse(spark, source_dir)
    return customer_only_states_not_in(w.shoppers, w.branches)


def normalized_schema_build(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Build, check and write the whole model, then validate the written fact.

    ``target_dir`` defaults to a fresh folder under the session's shared work root.
    """
    model = model_of(spark, source_dir)
    paths = write_model(model, target_dir or new_work_dir(spark, "normalized"))
    read = {name: spark.read.parquet(path) for name, path in paths.items()}
    return validate_fact(read["fact_sales"], read["dim_customer"], read["dim_product"],
                         read["dim_branch"], read["dim_date"])


def star_normalized_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-side revenue of the star join versus the normalized hierarchy join."""
    model = model_of(spark, source_dir)
    star = summarize_through(model.sales, [("product_id", model.products)], [],
                             [measure("star_revenue", MONEY, REV)])
    normalized = summarize_through(model.fact, [("product_id", model.product_levels)], [],
                                   [measure("normalized_revenue", MONEY, REV)])
    both = star.select("star_revenue", normalized.scalar().alias("normalized_revenue"))
    return both.withColumn("difference", (F.col("star_revenue") - F.col("normalized_revenue")).cast("decimal(21,2)"))


# ---- reports ----------------------------------------------------------------------------------

def _by_product(model, groups, measures):
    """Measures through the product hierarchy."""
    return summarize_through(model.fact, [("product_id", model.product_levels)], groups, measures)


def _by_branch(model, groups, measures):
    """Measures through the branch geography."""
    return summarize_through(model.fact, [("branch_id", model.branch_levels)], groups, measures)


def _by_customer(model, groups, measures):
    """Measures through the customer's own city and state."""
    return summarize_through(model.fact, [("customer_id", model.customer_levels)], groups, measures)


def _by_date(model, groups, measures):
    """Measures through the time hierarchy."""
    return summarize_through(model.fact, [("date_id", model.date_levels)], groups, measures)


def norm_product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue by category, brand and product name."""
    m = model_of(spark, source_dir)
    return (_by_product(m, ["category_name", "brand_name", "product_name"],
                        [measure("total_units_sold", UNITS, QTY), measure("total_revenue", MONEY, REV)])
            .orderBy(desc("total_revenue")))


def norm_geo_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by region, state, city and branch."""
    m = model_of(spark, source_dir)
    return (_by_branch(m, ["region_name", "state_name", "city_name", "branch_name"],
                       [measure("total_revenue", MONEY, REV)])
            .orderBy(desc("total_revenue")))


def norm_time_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by year, quarter and month, in calendar order."""
    m = model_of(spark, source_dir)
    groups = _by_date(m, ["year_number", "quarter_name", "month_name"], [measure("total_revenue", MONEY, REV)])
    return (groups.withColumn("_m", month_number("month_name"))
            .orderBy(asc("year_number"), asc("quarter_name"), asc("_m")).drop("_m"))


def norm_customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per customer with the customer's city and state."""
    m = model_of(spark, source_dir)
    return (_by_customer(m, ["customer_id", "customer_name", "membership", "city_name", "state_name"],
                         [measure("total_units_bought", UNITS, QTY), measure("total_sales", MONEY, REV)])
            .orderBy(desc("total_sales")))


def norm_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per product with brand and category."""
    m = model_of(spark, source_dir)
    return (_by_product(m, ["product_id", "product_name", "brand_name", "category_name"],
                        [measure("total_units_sold", UNITS, QTY), measure("total_revenue", MONEY, REV)])
            .orderBy(desc("total_revenue")))


def norm_brand_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per brand of a category: products sold, units and revenue."""
    m = model_of(spark, source_dir)
    return (_by_product(m, ["brand_id", "brand_name", "category_name"],
                        [measure("total_products", DISTINCT, "product_id"), measure("total_units_sold", UNITS, QTY),
                         measure("total_revenue", MONEY, REV)])
            .orderBy(desc("total_revenue")))


def norm_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: brands and products sold, units and revenue."""
    m = model_of(spark, source_dir)
    return (_by_product(m, ["category_id", "category_name"],
                        [measure("total_brands", DISTINCT, "brand_id"), measure("total_products", DISTINCT, "product_id"),
                         measure("total_units_sold", UNITS, QTY), measure("total_revenue", MONEY, REV)])
            .orderBy(desc("total_revenue")))


def norm_city_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per branch city: distinct orders, units and revenue, with state and region."""
    m = model_of(spark, source_dir)
    return (_by_branch(m, ["city_id", "city_name", "state_name", "region_name"],
                       [measure("total_orders", DISTINCT, "sale_id"), measure("total_units_sold", UNITS, QTY),
                        measure("total_revenue", MONEY, REV)])
            .orderBy(desc("total_revenue")))


def norm_state_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per branch state: branches with sales, units and revenue, with region."""
    m = model_of(spark, source_dir)
    return (_by_branch(m, ["state_id", "state_name", "region_name"],
                       [measure("total_branches", DISTINCT, "branch_id"), measure("total_units_sold", UNITS, QTY),
                        measure("total_revenue", MONEY, REV)])
            .orderBy(desc("total_revenue")))


def norm_region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region: states and branches with sales, units and revenue."""
    m = model_of(spark, source_dir)
    return (_by_branch(m, ["region_id", "region_name"],
                       [measure("states_covered", DISTINCT, "state_id"), measure("branches_operating", DISTINCT, "branch_id"),
                        measure("total_units_sold", UNITS, QTY), measure("total_revenue", MONEY, REV)])
            .orderBy(desc("total_revenue")))


def norm_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per month id, in calendar order."""
    m = model_of(spark, source_dir)
    return (_by_date(m, ["year_number", "quarter_name", "month_id", "month_name"],
                     [measure("total_units_sold", UNITS, QTY), measure("monthly_revenue", MONEY, REV)])
            .orderBy(asc("year_number"), asc("month_id")))


def norm_quarterly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per quarter id, in calendar order."""
    m = model_of(spark, source_dir)
    return (_by_date(m, ["year_number", "quarter_id", "quarter_name"],
                     [measure("total_units_sold", UNITS, QTY), measure("quarterly_revenue", MONEY, REV)])
            .orderBy(asc("year_number"), asc("quarter_id")))


def norm_top10_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest spend, with membership and home city."""
    m = model_of(spark, source_dir)
    keys = ["customer_id", "customer_name", "membership", "city_name"]
    groups = _by_customer(m, keys, [measure("total_spent", MONEY, REV)])
    return top_k(groups, 10, [desc("total_spent")] + [asc(k) for k in keys])


def norm_top10_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest revenue, with brand and category."""
    m = model_of(spark, source_dir)
    keys = ["product_id", "product_name", "brand_name", "category_name"]
    groups = _by_product(m, keys, [measure("units_sold", UNITS, QTY), measure("total_revenue", MONEY, REV)])
    return top_k(groups, 10, [desc("total_revenue")] + [asc(k) for k in keys])


def norm_top10_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten branches with the highest revenue, with geography and manager."""
    m = model_of(spark, source_dir)
    keys = ["branch_id", "branch_name", "city_name", "state_name", "region_name", "manager_name"]
    groups = _by_branch(m, keys, [measure("total_revenue", MONEY, REV)])
    return top_k(groups, 10, [desc("total_revenue"), asc("branch_id")])


def norm_membership_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per membership tier and month name: customers, purchases, units, mean, revenue."""
    m = model_of(spark, source_dir)
    return (summarize_through(m.fact, [("customer_id", m.customer.select("customer_id", "membership")),
                                       ("date_id", m.date_levels.select("date_id", "month_name"))],
                              ["membership", "month_name"],
                              [measure("customer_count", DISTINCT, "customer_id"),
                               measure("total_purchases", COUNT, "sale_id"),
                               measure("total_units_bought", UNITS, QTY),
                               measure("avg_order_value", MEAN, REV), measure("total_revenue", MONEY, REV)])
            .orderBy(desc("total_revenue")))


def norm_product_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category, brand, name and price: orders, volume and gross sales."""
    m = model_of(spark, source_dir)
    return (_by_product(m, ["category_name", "brand_name", "product_name", "price"],
                        [measure("total_orders", COUNT, "sale_id"), measure("volume_sold", UNITS, QTY),
                         measure("gross_sales", MONEY, REV)])
            .orderBy(desc("gross_sales")))


def norm_regional_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, state, city, branch and manager: customers, orders, quantity, revenue."""
    m = model_of(spark, source_dir)
    branches = m.branch_levels.select("branch_id", "region_name", "state_name", "city_name", "branch_name",
                                      "manager_name")
    return (summarize_through(m.fact, [("branch_id", branches), ("customer_id", m.customer.select("customer_id"))],
                              ["region_name", "state_name", "city_name", "branch_name", "manager_name"],
                              [measure("distinct_customers", DISTINCT, "customer_id"),
                               measure("total_orders", COUNT, "sale_id"),
                               measure("total_quantity_sold", UNITS, QTY), measure("total_revenue", MONEY, REV)])
            .orderBy(asc("region_name"), desc("total_revenue")))


# ---- reference SQL (DuckDB) over the same tables, used by the tests ----------------------

MODEL_SQL = """
WITH
branch_regions AS (SELECT state AS state_name, COALESCE(MAX(region), 'Other') AS region_name
                   FROM branches WHERE state IS NOT NULL GROUP BY state),
cust_only AS (SELECT DISTINCT state AS state_name FROM shoppers
              WHERE state IS NOT NULL AND state NOT IN (SELECT state FROM branches WHERE state IS NOT NULL)),
region_names AS (SELECT COALESCE(region, 'Other') AS region_name FROM branches UNION SELECT 'Other' FROM cust_only),
dim_region AS (SELECT CAST(DENSE_RANK() OVER (ORDER BY region_name) AS BIGINT) AS region_id, region_name
               FROM region_names),
state_pairs AS (SELECT state_name, region_name FROM branch_regions
                UNION SELECT state_name, 'Other' FROM cust_only),
dim_state AS (SELECT CAST(DENSE_RANK() OVER (ORDER BY p.state_name) AS BIGINT) AS state_id, p.state_name,
                     r.region_id
              FROM state_pairs p JOIN dim_region r ON p.region_name = r.region_name),
places AS (SELECT city AS city_name, state AS state_name FROM branches WHERE city IS NOT NULL AND state IS NOT NULL
           UNION SELECT city, state FROM shoppers WHERE city IS NOT NULL AND state IS NOT NULL),
dim_city AS (SELECT CAST(DENSE_RANK() OVER (ORDER BY p.city_name, p.state_name) AS BIGINT) AS city_id,
                    p.city_name, s.state_id, p.state_name
             FROM places p JOIN dim_state s ON p.state_name = s.state_name),
dim_category AS (SELECT CAST(DENSE_RANK() OVER (ORDER BY category) AS BIGINT) AS category_id,
                        category AS category_name
                 FROM (SELECT DISTINCT category FROM products WHERE category IS NOT NULL)),
dim_brand AS (SELECT CAST(DENSE_RANK() OVER (ORDER BY b.brand, b.category) AS BIGINT) AS brand_id,
                     b.brand AS brand_name, c.category_id
              FROM (SELECT DISTINCT brand, category FROM products WHERE brand IS NOT NULL AND category IS NOT NULL) b
              JOIN dim_category c ON b.category = c.category_name),
dim_year AS (SELECT CAST(DENSE_RANK() OVER (ORDER BY year) AS BIGINT) AS year_id, year AS year_number
             FROM (SELECT DISTINCT year FROM calendar_days)),
dim_quarter AS (SELECT CAST(DENSE_RANK() OVER (ORDER BY q.year, q.quarter) AS BIGINT) AS quarter_id,
                       q.quarter AS quarter_name, y.year_id, q.year
                FROM (SELECT DISTINCT year, quarter FROM calendar_days) q JOIN dim_year y ON q.year = y.year_number),
dim_month AS (SELECT CAST(DENSE_RANK() OVER (ORDER BY m.year, list_position(['January', 'February', 'March',
                     'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December'],
                     m.month)) AS BIGINT) AS month_id,
                     m.month AS month_name, q.quarter_id, m.year, m.quarter
              FROM (SELECT DISTINCT year, quarter, month FROM calendar_days) m
              JOIN dim_quarter q ON m.year = q.year AND m.quarter = q.quarter_name),
dim_customer AS (SELECT s.customer_id, s.customer_name, c.city_id, s.membership
                 FROM shoppers s JOIN dim_city c ON s.city = c.city_name AND s.state = c.state_name),
dim_product AS (SELECT p.product_id, p.product_name, b.brand_id, p.price
                FROM products p JOIN dim_category c ON p.category = c.category_name
                JOIN dim_brand b ON p.brand = b.brand_name AND b.category_id = c.category_id),
dim_branch AS (SELECT b.branch_id, b.branch_name, c.city_id, b.manager_name
               FROM branches b JOIN dim_city c ON b.city = c.city_name AND b.state = c.state_name),
dim_date AS (SELECT d.date_id, d.date, m.month_id, d.day, d.day_name, d.week_no, d.is_weekend
             FROM calendar_days d
             JOIN dim_month m ON d.year = m.year AND d.quarter = m.quarter AND d.month = m.month_name),
fact_sales AS (SELECT sale_id, customer_id, product_id, branch_id, date_id, quantity, total_amount FROM store_sales),
prod AS (SELECT p.product_id, p.product_name, p.price, b.brand_id, b.brand_name, c.category_id, c.category_name
         FROM dim_product p JOIN dim_brand b ON p.brand_id = b.brand_id JOIN dim_category c ON b.category_id = c.category_id),
geo AS (SELECT ci.city_id, ci.city_name, st.state_id, st.state_name, r.region_id, r.region_name
        FROM dim_city ci JOIN dim_state st ON ci.state_id = st.state_id JOIN dim_region r ON st.region_id = r.region_id),
br AS (SELECT b.branch_id, b.branch_name, b.manager_name, g.* FROM dim_branch b JOIN geo g ON b.city_id = g.city_id),
cu AS (SELECT c.customer_id, c.customer_name, c.membership, g.city_name, g.state_name
       FROM dim_customer c JOIN geo g ON c.city_id = g.city_id),
dt AS (SELECT d.date_id, m.month_id, m.month_name, q.quarter_id, q.quarter_name, y.year_id, y.year_number
       FROM dim_date d JOIN dim_month m ON d.month_id = m.month_id JOIN dim_quarter q ON m.quarter_id = q.quarter_id
       JOIN dim_year y ON q.year_id = y.year_id)
"""

_S = "CAST(SUM(f.total_amount) AS DECIMAL(20,2))"
_Q = "CAST(SUM(f.quantity) AS BIGINT)"
_FP = "FROM fact_sales f JOIN prod p ON f.product_id = p.product_id"
_FB = "FROM fact_sales f JOIN br b ON f.branch_id = b.branch_id"
_FC = "FROM fact_sales f JOIN cu c ON f.customer_id = c.customer_id"
_FD = "FROM fact_sales f JOIN dt d ON f.date_id = d.date_id"

DIM_REGION_BUILD_SQL = MODEL_SQL + "SELECT region_id, region_name FROM dim_region"
DIM_STATE_BUILD_SQL = MODEL_SQL + "SELECT state_id, state_name, region_id FROM dim_state"
DIM_CITY_BUILD_SQL = MODEL_SQL + "SELECT city_id, city_name, state_id FROM dim_city"
DIM_CATEGORY_BUILD_SQL = MODEL_SQL + "SELECT category_id, category_name FROM dim_category"
DIM_BRAND_BUILD_SQL = MODEL_SQL + "SELECT brand_id, brand_name, category_id FROM dim_brand"
DIM_YEAR_BUILD_SQL = MODEL_SQL + "SELECT year_id, year_number FROM dim_year"
DIM_QUARTER_BUILD_SQL = MODEL_SQL + "SELECT quarter_id, quarter_name, year_id FROM dim_quarter"
DIM_MONTH_BUILD_SQL = MODEL_SQL + "SELECT month_id, month_name, quarter_id FROM dim_month"
DIM_CUSTOMER_BUILD_SQL = MODEL_SQL + "SELECT * FROM dim_customer"
DIM_PRODUCT_BUILD_SQL = MODEL_SQL + "SELECT * FROM dim_product"
DIM_BRANCH_BUILD_SQL = MODEL_SQL + "SELECT * FROM dim_branch"
DIM_DATE_BUILD_SQL = MODEL_SQL + "SELECT * FROM dim_date"

SURROGATE_KEY_EXTEND_SQL = """
WITH earlier AS (SELECT CAST(DENSE_RANK() OVER (ORDER BY city, state) AS BIGINT) AS city_id, city AS city_name,
                        state AS state_name
                 FROM (SELECT DISTINCT city, state FROM branches WHERE city IS NOT NULL AND state IS NOT NULL)),
fresh AS (SELECT DISTINCT city AS city_name, state AS state_name FROM shoppers s
          WHERE city IS NOT NULL AND state IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM earlier e WHERE e.city_name = s.city AND e.state_name = s.state))
SELECT city_id, city_name, state_name FROM earlier
UNION ALL
SELECT (SELECT COALESCE(MAX(city_id), 0) FROM earlier)
       + CAST(DENSE_RANK() OVER (ORDER BY city_name, state_name) AS BIGINT), city_name, state_name FROM fresh
"""

CUSTOMER_ONLY_STATES_SQL = """
SELECT DISTINCT state FROM shoppers WHERE state NOT IN (SELECT state FROM branches)
"""

NORMALIZED_SCHEMA_BUILD_SQL = MODEL_SQL + """
SELECT CAST(COUNT(*) AS BIGINT) AS total_sales_records,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS distinct_customers,
       CAST(COUNT(DISTINCT product_id) AS BIGINT) AS distinct_products,
       CAST(COUNT(DISTINCT branch_id) AS BIGINT) AS distinct_branches,
       CAST(COUNT(DISTINCT date_id) AS BIGINT) AS distinct_dates,
       CAST(COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer)) AS BIGINT) AS unmatched_customers,
       CAST(COUNT(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product)) AS BIGINT) AS unmatched_products,
       CAST(COUNT(*) FILTER (WHERE branch_id IS NULL OR branch_id NOT IN (SELECT branch_id FROM dim_branch)) AS BIGINT) AS unmatched_branches,
       CAST(COUNT(*) FILTER (WHERE date_id IS NULL OR date_id NOT IN (SELECT date_id FROM dim_date)) AS BIGINT) AS unmatched_dates
FROM fact_sales
"""

STAR_NORMALIZED_RECONCILIATION_SQL = MODEL_SQL + """
SELECT s.star_revenue, n.normalized_revenue,
       CAST(s.star_revenue - n.normalized_revenue AS DECIMAL(21,2)) AS difference
FROM (SELECT CAST(SUM(x.total_amount) AS DECIMAL(20,2)) AS star_revenue
      FROM store_sales x JOIN products y ON x.product_id = y.product_id) s,
     (SELECT {_S} AS normalized_revenue {_FP}) n
""".replace("{_S}", _S).replace("{_FP}", _FP)

NORM_PRODUCT_HIERARCHY_SQL = MODEL_SQL + f"""
SELECT p.category_name, p.brand_name, p.product_name, {_Q} AS total_units_sold, {_S} AS total_revenue {_FP}
GROUP BY p.category_name, p.brand_name, p.product_name
"""
NORM_GEO_HIERARCHY_SQL = MODEL_SQL + f"""
SELECT b.region_name, b.state_name, b.city_name, b.branch_name, {_S} AS total_revenue {_FB}
GROUP BY b.region_name, b.state_name, b.city_name, b.branch_name
"""
NORM_TIME_HIERARCHY_SQL = MODEL_SQL + f"""
SELECT d.year_number, d.quarter_name, d.month_name, {_S} AS total_revenue {_FD}
GROUP BY d.year_number, d.quarter_name, d.month_name
"""
NORM_CUSTOMER_SALES_SQL = MODEL_SQL + f"""
SELECT c.customer_id, c.customer_name, c.membership, c.city_name, c.state_name, {_Q} AS total_units_bought,
       {_S} AS total_sales {_FC}
GROUP BY c.customer_id, c.customer_name, c.membership, c.city_name, c.state_name
"""
NORM_PRODUCT_REVENUE_SQL = MODEL_SQL + f"""
SELECT p.product_id, p.product_name, p.brand_name, p.category_name, {_Q} AS total_units_sold,
       {_S} AS total_revenue {_FP}
GROUP BY p.product_id, p.product_name, p.brand_name, p.category_name
"""
NORM_BRAND_REVENUE_SQL = MODEL_SQL + f"""
SELECT p.brand_id, p.brand_name, p.category_name, CAST(COUNT(DISTINCT f.product_id) AS BIGINT) AS total_products,
       {_Q} AS total_units_sold, {_S} AS total_revenue {_FP}
GROUP BY p.brand_id, p.brand_name, p.category_name
"""
NORM_CATEGORY_REVENUE_SQL = MODEL_SQL + f"""
SELECT p.category_id, p.category_name, CAST(COUNT(DISTINCT p.brand_id) AS BIGINT) AS total_brands,
       CAST(COUNT(DISTINCT f.product_id) AS BIGINT) AS total_products, {_Q} AS total_units_sold,
       {_S} AS total_revenue {_FP}
GROUP BY p.category_id, p.category_name
"""
NORM_CITY_SALES_SQL = MODEL_SQL + f"""
SELECT b.city_id, b.city_name, b.state_name, b.region_name, CAST(COUNT(DISTINCT f.sale_id) AS BIGINT) AS total_orders,
       {_Q} AS total_units_sold, {_S} AS total_revenue {_FB}
GROUP BY b.city_id, b.city_name, b.state_name, b.region_name
"""
NORM_STATE_REVENUE_SQL = MODEL_SQL + f"""
SELECT b.state_id, b.state_name, b.region_name, CAST(COUNT(DISTINCT f.branch_id) AS BIGINT) AS total_branches,
       {_Q} AS total_units_sold, {_S} AS total_revenue {_FB}
GROUP BY b.state_id, b.state_name, b.region_name
"""
NORM_REGION_REVENUE_SQL = MODEL_SQL + f"""
SELECT b.region_id, b.region_name, CAST(COUNT(DISTINCT b.state_id) AS BIGINT) AS states_covered,
       CAST(COUNT(DISTINCT f.branch_id) AS BIGINT) AS branches_operating, {_Q} AS total_units_sold,
       {_S} AS total_revenue {_FB}
GROUP BY b.region_id, b.region_name
"""
NORM_MONTHLY_REVENUE_SQL = MODEL_SQL + f"""
SELECT d.year_number, d.quarter_name, d.month_id, d.month_name, {_Q} AS total_units_sold,
       {_S} AS monthly_revenue {_FD}
GROUP BY d.year_number, d.quarter_name, d.month_id, d.month_name
"""
NORM_QUARTERLY_REVENUE_SQL = MODEL_SQL + f"""
SELECT d.year_number, d.quarter_id, d.quarter_name, {_Q} AS total_units_sold, {_S} AS quarterly_revenue {_FD}
GROUP BY d.year_number, d.quarter_id, d.quarter_name
"""
NORM_TOP10_CUSTOMERS_SQL = MODEL_SQL + f"""
SELECT c.customer_id, c.customer_name, c.membership, c.city_name, {_S} AS total_spent {_FC}
GROUP BY c.customer_id, c.customer_name, c.membership, c.city_name
ORDER BY total_spent DESC NULLS LAST, customer_id NULLS FIRST, customer_name NULLS FIRST, membership NULLS FIRST,
         city_name NULLS FIRST
LIMIT 10
"""
NORM_TOP10_PRODUCTS_SQL = MODEL_SQL + f"""
SELECT p.product_id, p.product_name, p.brand_name, p.category_name, {_Q} AS units_sold, {_S} AS total_revenue {_FP}
GROUP BY p.product_id, p.product_name, p.brand_name, p.category_name
ORDER BY total_revenue DESC NULLS LAST, product_id NULLS FIRST, product_name NULLS FIRST, brand_name NULLS FIRST,
         category_name NULLS FIRST
LIMIT 10
"""
NORM_TOP10_BRANCHES_SQL = MODEL_SQL + f"""
SELECT b.branch_id, b.branch_name, b.city_name, b.state_name, b.region_name, b.manager_name,
       {_S} AS total_revenue {_FB}
GROUP BY b.branch_id, b.branch_name, b.city_name, b.state_name, b.region_name, b.manager_name
ORDER BY total_revenue DESC NULLS LAST, branch_id NULLS FIRST LIMIT 10
"""
NORM_MEMBERSHIP_TREND_SQL = MODEL_SQL + f"""
SELECT c.membership, d.month_name, CAST(COUNT(DISTINCT f.customer_id) AS BIGINT) AS customer_count,
       CAST(COUNT(f.sale_id) AS BIGINT) AS total_purchases, {_Q} AS total_units_bought,
       {mean_sql('f.total_amount')} AS avg_order_value, {_S} AS total_revenue
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id JOIN dt d ON f.date_id = d.date_id
GROUP BY c.membership, d.month_name
"""
NORM_PRODUCT_DASHBOARD_SQL = MODEL_SQL + f"""
SELECT p.category_name, p.brand_name, p.product_name, p.price, CAST(COUNT(f.sale_id) AS BIGINT) AS total_orders,
       {_Q} AS volume_sold, {_S} AS gross_sales {_FP}
GROUP BY p.category_name, p.brand_name, p.product_name, p.price
"""
NORM_REGIONAL_DASHBOARD_SQL = MODEL_SQL + f"""
SELECT b.region_name, b.state_name, b.city_name, b.branch_name, b.manager_name,
       CAST(COUNT(DISTINCT f.customer_id) AS BIGINT) AS distinct_customers,
       CAST(COUNT(f.sale_id) AS BIGINT) AS total_orders, {_Q} AS total_quantity_sold, {_S} AS total_revenue
FROM fact_sales f JOIN br b ON f.branch_id = b.branch_id JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY b.region_name, b.state_name, b.city_name, b.branch_name, b.manager_name
"""

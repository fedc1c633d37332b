"""Device-sales reports: payment mix, customer spend, revenue and add-on breakdowns,
price spreads, seeded samples.

Every report is one aggregation over the export; partial (map-side) aggregation
absorbs the few customers that make a large share of the sales.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import ymd_date, ymd_spellings
from millrace.session import release, work_path
from millrace.sources.landing import read_table

# The declared sixteen-column schema of the export (add-on total is not part of it).
TYPED_COLUMNS = ["customer_id", "age", "gender", "loyalty_member", "product_type", "sku", "rating",
                 "order_status", "payment_method", "total_price", "unit_price", "quantity",
                 "purchase_date", "shipping_type", "addons", "addons_cnt"]

SPREAD_DAY = dt.date(2024, 9, 3)


def typed_device_sales(raw: DataFrame) -> DataFrame:
    """The export under its declared schema, with the purchase date as a date."""
    return raw.select(*[ymd_date(F.col(c)).alias(c) if c == "purchase_date" else F.col(c)
                        for c in TYPED_COLUMNS])


def _method() -> Column:
    return F.lower(F.col("payment_method"))


def payment_methods(sales: DataFrame) -> DataFrame:
    """Distinct lower-cased payment methods (NULL included when present)."""
    return sales.select(_method().alias("payment_method")).distinct()


def payment_mix(sales: DataFrame) -> DataFrame:
    """Sales per lower-cased payment method, most used first."""
    return (sales.filter(F.col("payment_method").isNotNull())
            .groupBy(_method().alias("payment_method"))
            .agg(F.count(F.lit(1)).alias("sales"))
            .orderBy(F.desc("sales"), "payment_method"))


def customer_summary(sales: DataFrame) -> DataFrame:
    """Per customer: most frequent payment method (ties to the smallest), spend, add-on spend."""
    return sales.groupBy("customer_id").agg(
        F.mode(_method(), deterministic=True).alias("preferred_payment_method"),
        F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("total_spend"),
        F.coalesce(F.sum("addon_total"), F.lit(0.0)).alias("addon_spend"))


def addon_total(sales: DataFrame) -> DataFrame:
    return sales.agg(F.coalesce(F.sum("addon_total"), F.lit(0.0)).alias("addon_total"))


def revenue_by(sales: DataFrame, dimension: str) -> DataFrame:
    """Sum of total price per non-NULL value of ``dimension``, compared exactly."""
    return (sales.filter(F.col(dimension).isNotNull())
            .groupBy(dimension).agg(F.sum("total_price").alias("revenue")))


def addons_by_period(sales: DataFrame, period: str) -> DataFrame:
    """Add-on revenue per month, quarter or (year, month) of a readable purchase day."""
    day = ymd_date(F.col("purchase_date"))
    keys = {"month": [F.month(day).alias("month")],
            "quarter": [F.quarter(day).alias("quarter")],
            "year_month": [F.year(day).alias("year"), F.month(day).alias("month")]}[period]
    return (sales.filter(day.isNotNull())
            .groupBy(*keys).agg(F.sum("addon_total").alias("addon_revenue")))


def sample_customers(sales: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """``n`` distinct customers drawn uniformly for ``seed``, with their total spend.

    Customers are ranked by a seeded hash of their id, which does not depend on the
    partitioning; the final pick is a top-k that keeps ``n`` rows per partition.
    """
    spend = sales.groupBy("customer_id").agg(F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("total_spend"))
    draw = F.xxhash64(F.lit(seed), F.col("customer_id"))
    return spend.orderBy(draw, "customer_id").limit(n)


def _addon_pieces(addons: Column) -> Column:
    """Add-on items: comma pieces with white space trimmed, empty pieces dropped."""
    trimmed = F.transform(F.split(addons, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.filter(trimmed, lambda x: x != "")


def one_addon_sales(sales: DataFrame, day: dt.date = SPREAD_DAY) -> DataFrame:
    """Sales of ``day`` whose add-on list holds exactly one item.

    The day test is written as membership in the day's spellings so it reaches the
    Parquet scan; the strict parse then confirms it.
    """
    picked = sales.filter(F.col("purchase_date").isin(ymd_spellings(day)))
    return (picked.filter(F.size(_addon_pieces(F.col("addons"))) == 1)
            .select("customer_id", "age", "gender", "product_type", "unit_price", "total_price", "quantity",
                    ymd_date(F.col("purchase_date")).alias("purchase_date"), "addons"))


def price_spread(sales: DataFrame) -> DataFrame:
    """Max minus min of unit and order price by gender, by age and by both.

    One pass with grouping sets; ``grouping_id`` tells a rolled-up column from a real
    NULL group.
    """
    gid = F.col("_gid")
    label = (F.when(gid == 2, "gender").when(gid == 1, "age").otherwise("age_gender"))
    return (sales.groupingSets([["gender"], ["age"], ["age", "gender"]], "age", "gender")
            .agg((F.max("unit_price") - F.min("unit_price")).alias("unit_price_diff"),
                 (F.max("total_price") - F.min("total_price")).alias("total_price_diff"),
                 F.grouping_id("age", "gender").alias("_gid"))
            .select(label.alias("grouping"), "age", "gender", "unit_price_diff", "total_price_diff"))


MATERIALIZE_MODES = ["none", "cache", "memory_and_disk", "checkpoint"]


def _materialize(df: DataFrame, mode: str, path: str | None = None) -> DataFrame:
    """``df`` kept in one way; a checkpoint is written to ``path``, or to a new folder."""
    if mode == "checkpoint":
        # A written copy cuts lineage as a checkpoint does, and its files can be deleted when it has served.
        path = path or work_path(df.sparkSession, "kept_sales")
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    if mode == "none":
        return df
    return df.persist(StorageLevel.MEMORY_ONLY if mode == "cache" else StorageLevel.MEMORY_AND_DISK)


def price_spread_materialized(spark: SparkSession, sales: DataFrame, day: dt.date = SPREAD_DAY,
                              runs: int = 3, out_path: str | None = None) -> tuple[DataFrame, list[dict]]:
    """The price-spread report once per way of keeping the filtered input.

    For each mode the filtered input is materialised once (fill time measured on its
    own), the report is timed as the mean of ``runs`` runs after a warm-up, stored, and
    the materialised copy is released.
    Timings are stored beside the reports, in ``<out_path>_timings``.  Returns both.
    """
    out_path = out_path or work_path(spark, "price_spread_modes")
    timings = []
    for mode in MATERIALIZE_MODES:
        t0 = time.perf_counter()
        copy = work_path(spark, "kept_sales")
        kept = _materialize(one_addon_sales(sales, day), mode, copy)
        kept.write.format("noop").mode("overwrite").save()
        fill = time.perf_counter() - t0
        report = price_spread(kept)
        report.write.format("noop").mode("overwrite").save()
        spent = []
        for _ in range(runs):
            t0 = time.perf_counter()
            report.write.format("noop").mode("overwrite").save()
            spent.append(time.perf_counter() - t0)
        report.withColumn("mode", F.lit(mode)).write.mode("append").parquet(out_path)
        kept.unpersist()
        release(spark, copy)
        timings.append({"mode": mode, "fill_sec": fill, "mean_sec": sum(spent) / len(spent)})
    spark.createDataFrame(timings, "mode string, fill_sec double, mean_sec double").write.parquet(f"{out_path}_timings")
    stored = spark.read.schema("grouping string, age int, gender string, unit_price_diff double, "
                               "total_price_diff double, mode string").parquet(out_path)
    return stored.select("mode", "grouping", "age", "gender", "unit_price_diff", "total_price_diff"), timings


def addon_item_counts(sales: DataFrame) -> DataFrame:
    """Sales listing each add-on item (a sale listing an item twice counts twice)."""
    return (sales.select(F.explode(_addon_pieces(F.col("addons"))).alias("addon_item"))
            .groupBy("addon_item").agg(F.count(F.lit(1)).alias("sales")))


# ---- jobs ---------------------------------------------------------------------------------

def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_sales")


def typed_device_sales_job(spark, folder):
    return typed_device_sales(_sales(spark, folder))


def payment_methods_job(spark, folder):
    return payment_methods(_sales(spark, folder))


def payment_mix_job(spark, folder):
    return payment_mix(_sales(spark, folder))


def customer_summary_job(spark, folder):
    return customer_summary(_sales(spark, folder))


def addon_total_job(spark, folder):
    return addon_total(_sales(spark, folder))


def revenue_by_shipping_job(spark, folder):
    return revenue_by(_sales(spark, folder), "shipping_type")


def revenue_by_product_type_job(spark, folder):
    return revenue_by(_sales(spark, folder), "product_type")


def addons_by_month_job(spark, folder):
    return addons_by_period(_sales(spark, folder), "month")


def addons_by_quarter_job(spark, folder):
    return addons_by_period(_sales(spark, folder), "quarter")


def addons_by_year_month_job(spark, folder):
    return addons_by_period(_sales(spark, folder), "year_month")


def sample_customers_job(spark, folder, n: int = 10, seed: int = 42):
    return sample_customers(_sales(spark, folder), n, seed)


def one_addon_sales_job(spark, folder):
    return one_addon_sales(_sales(spark, folder))


def price_spread_job(spark, folder):
    return price_spread(one_addon_sales(_sales(spark, folder)))


def price_spread_materialized_job(spark, folder):
    return price_spread_materialized(spark, _sales(spark, folder))[0]


def addon_item_counts_job(spark, folder):
    return addon_item_counts(_sales(spark, folder))


# ---- the same results as DuckDB statements (used by tests) ----------------------------

_DAY = ("CASE WHEN regexp_matches(purchase_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') "
        "THEN TRY_CAST(try_strptime(purchase_date, '%Y-%m-%d') AS DATE) END")
_PIECES = "list_filter(string_split(addons, ','), lambda x: NOT regexp_matches(x, '^\\s*$'))"

TYPED_DEVICE_SALES_SQL = f"""
SELECT customer_id, age, gender, loyalty_member, product_type, sku, rating, order_status, payment_method,
       total_price, unit_price, quantity, {_DAY} AS purchase_date, shipping_type, addons, addons_cnt
FROM device_sales"""
PAYMENT_METHODS_SQL = "SELECT DISTINCT lower(payment_method) AS payment_method FROM device_sales"
PAYMENT_MIX_SQL = """SELECT lower(payment_method) AS payment_method, COUNT(*) AS sales FROM device_sales
WHERE payment_method IS NOT NULL GROUP BY 1 ORDER BY sales DESC, payment_method"""
CUSTOMER_SUMMARY_SQL = """
WITH m AS (SELECT customer_id, lower(payment_method) pm, COUNT(*) n FROM device_sales
           WHERE payment_method IS NOT NULL GROUP BY 1, 2),
best AS (SELECT customer_id, arg_min(pm, (-n, pm)) AS pm FROM m GROUP BY 1)
SELECT s.customer_id, best.pm AS preferred_payment_method,
       COALESCE(SUM(total_price), 0) AS total_spend, COALESCE(SUM(addon_total), 0) AS addon_spend
FROM device_sales s LEFT JOIN best USING (customer_id) GROUP BY s.customer_id, best.pm"""
ADDON_TOTAL_SQL = "SELECT COALESCE(SUM(addon_total), 0) AS addon_total FROM device_sales"
REVENUE_BY_SHIPPING_SQL = """SELECT shipping_type, SUM(total_price) AS revenue FROM device_sales
WHERE shipping_type IS NOT NULL GROUP BY 1"""
REVENUE_BY_PRODUCT_TYPE_SQL = """SELECT product_type, SUM(total_price) AS revenue FROM device_sales
WHERE product_type IS NOT NULL GROUP BY 1"""
ADDONS_BY_MONTH_SQL = f"""SELECT CAST(month(d) AS INTEGER) AS month, SUM(addon_total) AS addon_revenue
FROM (SELECT {_DAY} d, addon_total FROM device_sales) WHERE d IS NOT NULL GROUP BY 1"""
ADDONS_BY_QUARTER_SQL = f"""SELECT CAST(quarter(d) AS INTEGER) AS quarter, SUM(addon_total) AS addon_revenue
FROM (SELECT {_DAY} d, addon_total FROM device_sales) WHERE d IS NOT NULL GROUP BY 1"""
ADDONS_BY_YEAR_MONTH_SQL = f"""SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
SUM(addon_total) AS addon_revenue
FROM (SELECT {_DAY} d, addon_total FROM device_sales) WHERE d IS NOT NULL GROUP BY 1, 2"""
ONE_ADDON_SALES_SQL = f"""SELECT customer_id, age, gender, product_type, unit_price, total_price, quantity,
{_DAY} AS purchase_date, addons FROM device_sales
WHERE {_DAY} = DATE '2024-09-03' AND len({_PIECES}) = 1"""
PRICE_SPREAD_SQL = f"""
WITH s AS ({ONE_ADDON_SALES_SQL})
SELECT 'gender' AS grouping, CAST(NULL AS INTEGER) AS age, gender, max(unit_price) - min(unit_price) AS unit_price_diff,
       max(total_price) - min(total_price) AS total_price_diff FROM s GROUP BY gender
UNION ALL
SELECT 'age', age, NULL, max(unit_price) - min(unit_price), max(total_price) - min(total_price) FROM s GROUP BY age
UNION ALL
SELECT 'age_gender', age, gender, max(unit_price) - min(unit_price), max(total_price) - min(total_price)
FROM s GROUP BY age, gender"""
PRICE_SPREAD_MATERIALIZED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS mode, * FROM ({PRICE_SPREAD_SQL})" for m in MATERIALIZE_MODES)
ADDON_ITEM_COUNTS_SQL = """
SELECT addon_item, COUNT(*) AS sales FROM (
  SELECT unnest(string_split(addons, ',')) AS raw FROM device_sales WHERE addons IS NOT NULL),
  LATERAL (SELECT regexp_replace(raw, '^\\s+|\\s+$', '', 'g') AS addon_item)
WHERE addon_item <> '' GROUP BY 1"""


def synthesize_device_sales_job(spark: SparkSession, folder: str, n: int = 1_000_000, seed: int = 42) -> DataFrame:
    """One million rows statistically similar to the typed device sales."""
    from millrace.operators.synth import synthesize
    return synthesize(typed_device_sales(_sales(spark, folder)), n, seed)

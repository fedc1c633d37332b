"""Questions about spans of time: sales of any period from daily summaries, and how soon customers order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.operators.dedupe import distinct_rows
from millrace.session import work_path
from millrace.sources.landing import read_table

CUSTOMER_BITS = 14      # of the customer sketch: standard error 0.8%, 8 KB a day at most
AMOUNT_ITEMS = 1600     # of the amount sketch: rank error about 0.2%
PERIODS = ("month", "quarter", "year")


def daily_summaries(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order day: the number of lines, a sketch of their customers and one of their amounts.

    Exact copies of a line count once; lines without a dated order are left out. The sketches have a fixed
    greatest size and can be merged, so any span of days can be answered from them.
    """
    dated = orders.filter("order_date IS NOT NULL").select("order_id", "user_id", F.to_date("order_date").alias("day"))
    sold = distinct_rows(lines, cluster_on="order_id").select(
        "order_id", (F.col("total_price") * 100).cast("bigint").alias("cents")).join(dated, "order_id")
    return sold.groupBy("day").agg(
        F.count(F.lit(1)).alias("line_count"), F.hll_sketch_agg("user_id", F.lit(CUSTOMER_BITS)).alias("customers"),
        F.kll_sketch_agg_bigint("cents", F.lit(AMOUNT_ITEMS)).alias("amounts"))


def span_sales(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """Lines, distinct customers and median line amount of each span, from the daily summaries alone.

    ``spans`` has first_day and last_day (both included) and any other columns, which stay. Spans may
    overlap; one without sales gives no row.
    """
    names = spans.columns
    days = spans.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(summaries, "day").groupBy(*names).agg(
        F.sum("line_count").alias("line_count"), F.hll_union_agg("customers").alias("c"),
        F.kll_merge_agg_bigint("amounts").alias("a"))
    return merged.select(
        *names, "line_count", F.hll_sketch_estimate("c").alias("customers"),
        (F.kll_sketch_get_quantile_bigint("a", F.lit(0.5)) / 100).cast("decimal(10,2)").alias("median_amount"))


def calendar_spans(summaries: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Every calendar month, quarter and year that has a summary."""
    named = summaries.select(F.explode(F.array(*(F.struct(
        F.lit(p).alias("period"), F.trunc("day", p).alias("first_day")) for p in periods))).alias("p")).select("p.*").distinct()
    months = F.when(F.col("period") == "month", 1).when(F.col("period") == "quarter", 3).otherwise(12)
    return named.withColumn("last_day", F.date_sub(F.add_months("first_day", months), 1))


def mart_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily summaries, then answer all calendar periods from the stored ones."""
    path = work_path(spark, "daily_summaries")
    daily_summaries(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_details")).write.parquet(path)
    stored = spark.read.parquet(path)
    return span_sales(stored, calendar_spans(stored)).drop("last_day")


def repeat_purchase_curve(orders: DataFrame) -> DataFrame:
    """The share of customers still without a second order, by days since their first (Kaplan-Meier).

    Customers with one order count as waiting until the day of the latest order of all, and leave the
    number at risk after it. One row per number of days after which somebody ordered again.
    """
    valid = orders.filter("user_id IS NOT NULL AND order_date IS NOT NULL").select(
        "user_id", F.to_date("order_date").alias("day"), F.row_number().over(
            Window.partitionBy("user_id").orderBy("order_date", "order_id")).alias("turn")).filter("turn <= 2")
    customers = valid.groupBy("user_id").agg(F.min("day").alias("first"), F.max(F.when(F.col("turn") == 2, F.col("day"))).alias("second"))
    last = orders.filter("user_id IS NOT NULL").agg(F.to_date(F.max("order_date"))).first()[0]
    waits = customers.select(F.date_diff(F.coalesce("second", F.lit(last).cast("date")), F.col("first")).alias("days"),
                             F.col("second").isNotNull().alias("again"))
    # From here on there is at most a row for every day between two orders.
    by_days = waits.groupBy("days").agg(F.count(F.lit(1)).alias("ended"), F.count_if("again").alias("repeats"))
    falling = Window.orderBy(F.desc("days"))
    at_risk = by_days.withColumn("at_risk", F.sum("ended").over(falling)).filter("repeats > 0")
    share = F.product(1 - F.col("repeats") / F.col("at_risk")).over(Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("days", "at_risk", "repeats", share.alias("share_waiting"))


def repeat_purchase_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_purchase_curve(read_table(spark, folder, "shop_orders"))


# The same results as DuckDB statements; sketched figures are compared within their error.

MART_PERIODS_SQL = """WITH l AS (SELECT CAST(o.order_date AS DATE) AS day, o.user_id, d.total_price
  FROM (SELECT DISTINCT * FROM order_details) d JOIN shop_orders o ON o.order_id = d.order_id WHERE o.order_date IS NOT NULL)
SELECT period, CAST(date_trunc(period, day) AS DATE) AS first_day, COUNT(*) AS line_count,
       COUNT(DISTINCT user_id) AS customers, list(total_price) AS amounts
FROM l, (VALUES ('month'), ('quarter'), ('year')) p(period) GROUP BY ALL"""

REPEAT_PURCHASE_CURVE_SQL = """WITH o AS (SELECT user_id, CAST(order_date AS DATE) AS day,
    row_number() OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS turn
  FROM shop_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT min(day) AS first, min(day) FILTER (WHERE turn = 2) AS second FROM o GROUP BY user_id),
w AS (SELECT COALESCE(second, (SELECT max(day) FROM o)) - first AS days, second IS NOT NULL AS again FROM c),
d AS (SELECT CAST(days AS INTEGER) AS days, COUNT(*) FILTER (WHERE again) AS repeats FROM w GROUP BY days),
r AS (SELECT days, (SELECT COUNT(*) FROM w WHERE w.days >= d.days) AS at_risk, repeats FROM d WHERE repeats > 0)
SELECT days, at_risk, repeats,
       list_reduce(list(1 - repeats / at_risk) OVER (ORDER BY days), lambda x, y: x * y) AS share_waiting FROM r"""

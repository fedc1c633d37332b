"""Shop-database jobs: the daily sales mart and order-level checks.

The mart joins de-duplicated order lines to their orders and aggregates per order
day, user and product.  Lines are hash-partitioned on ``order_id`` once; the join,
the exact de-duplication and the per-order pre-aggregation all reuse that
partitioning, so the large line table crosses the network a single time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import day_span
from millrace.functions.numeric import ratio_half_up
from millrace.operators.dedupe import distinct_rows
from millrace.session import work_path
from millrace.sources.landing import read_table

LINE_COLUMNS = ["order_detail_id", "order_id", "product_id", "quantity", "price_per_unit", "total_price"]

LINES_PER_TASK = 500_000    # about; hashed in memory to find copies and to sum up orders

MART_SCHEMA_COLUMNS = ["order_date_sk", "user_id", "product_id", "total_orders", "total_quantity",
                       "total_amount", "avg_order_amount", "load_date"]


def _load_stamp(load_ts: dt.datetime | None) -> Column:
    """One load timestamp for every row of a run."""
    if load_ts is None:
        return F.current_timestamp()
    return F.lit(load_ts).cast("timestamp")


def order_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct order lines inner-joined to their orders.

    Orders carry a unique ``order_id``, so de-duplicating the line columns after the
    join equals de-duplicating before it.  Both sides are hash-partitioned on
    ``order_id`` once; the join, the distinct and any per-order aggregate that follows
    need no further shuffle.

    More lines make more partitions, not larger ones: adaptive execution would merge them by
    their compressed size, of which lines in memory take many times as much.
    """
    parts = max(details.sparkSession.sparkContext.defaultParallelism, -(-details.count() // LINES_PER_TASK))
    orders = orders.select("order_id", "user_id", "order_date", "total_amount")
    joined = details.repartition(parts, "order_id").join(orders.repartition(parts, "order_id"), "order_id")
    return joined.dropDuplicates(LINE_COLUMNS)


def day_key(order_date: Column, as_int: bool = False) -> Column:
    day = F.to_date(order_date)
    if as_int:
        return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")
    return day


def sales_mart(orders: DataFrame, details: DataFrame, load_ts: dt.datetime | None = None,
               int_key: bool = False, distinct_orders: bool = False) -> DataFrame:
    """Per order day, user and product: line count, units, amount, mean order total.

    ``total_orders`` counts lines (a product repeated in an order counts twice) unless
    ``distinct_orders``; ``avg_order_amount`` is the order total averaged once per line,
    rounded to 6 decimals with halves away from zero.
    """
    lines = order_lines(orders, details).withColumn("order_date_sk", day_key(F.col("order_date"), int_key))
    keys = ["order_date_sk", "user_id", "product_id"]
    # Pre-aggregate per order inside the order_id partitioning (no shuffle), then roll
    # up per mart key; the second shuffle carries at most one row per order and key.
    per_order = lines.groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("qty"),
        F.sum("total_price").alias("amount"),
        F.sum("total_amount").alias("order_total_per_line"),
    )
    orders_measure = F.count(F.lit(1)) if distinct_orders else F.sum("n_lines")
    return per_order.groupBy(*keys).agg(
        orders_measure.cast("bigint").alias("total_orders"),
        F.sum("qty").cast("bigint").alias("total_quantity"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        ratio_half_up(F.sum("order_total_per_line") * 100, F.sum("n_lines") * 100, 6, 14)
        .alias("avg_order_amount"),
    ).withColumn("load_date", _load_stamp(load_ts))


def write_mart(mart: DataFrame, path: str) -> None:
    """Replace the whole stored mart at ``path``, partitioned by day.

    The rebalance hint lets adaptive execution gather each day into few files, and
    split a large day over several writers, instead of every task writing every day.
    """
    (mart.hint("rebalance", "order_date_sk").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("order_date_sk").parquet(path))


def refresh_mart_day(spark: SparkSession, orders: DataFrame, details: DataFrame, path: str,
                     day: dt.date, load_ts: dt.datetime | None = None) -> DataFrame:
    """Recompute one order day and replace only that day's partition of the stored mart.

    Orders are filtered on their timestamp range so the predicate reaches the scan;
    adaptive execution can then broadcast the small day of orders against the lines.
    An ``INSERT OVERWRITE`` with a static partition clause empties the day even when
    the recomputed day has no rows, and leaves every other day untouched.
    """
    start = F.lit(dt.datetime.combine(day, dt.time()).isoformat(sep=" ")).cast("timestamp_ntz")
    end = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()).isoformat(sep=" ")).cast("timestamp_ntz")
    day_orders = orders.filter((F.col("order_date") >= start) & (F.col("order_date") < end))
    fresh = sales_mart(day_orders, details, load_ts).drop("order_date_sk")
    view = f"mart_day_{uuid.uuid4().hex[:12]}"
    table = f"mart_store_{uuid.uuid4().hex[:12]}"
    fresh.createOrReplaceTempView(view)
    spark.sql(f"""CREATE TABLE {table} (user_id bigint, product_id bigint, total_orders bigint,
        total_quantity bigint, total_amount decimal(20,2), avg_order_amount decimal(14,6),
        load_date timestamp, order_date_sk date)
        USING parquet PARTITIONED BY (order_date_sk) LOCATION '{path}'""")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (order_date_sk = DATE'{day.isoformat()}') "
                  f"SELECT user_id, product_id, total_orders, total_quantity, total_amount, "
                  f"avg_order_amount, load_date FROM {view}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(view)
    return read_mart_day(spark, path, day)


def read_mart(spark: SparkSession, path: str, int_key: bool = False) -> DataFrame:
    key_type = "int" if int_key else "date"
    schema = (f"user_id bigint, product_id bigint, total_orders bigint, total_quantity bigint, "
              f"total_amount decimal(20,2), avg_order_amount decimal(14,6), load_date timestamp, "
              f"order_date_sk {key_type}")
    return spark.read.schema(schema).parquet(path).select(*MART_SCHEMA_COLUMNS)


def read_mart_day(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """One stored day, read from its partition folder alone (no listing of other days)."""
    schema = ("user_id bigint, product_id bigint, total_orders bigint, total_quantity bigint, "
              "total_amount decimal(20,2), avg_order_amount decimal(14,6), load_date timestamp")
    part = f"{path.rstrip('/')}/order_date_sk={day.isoformat()}"
    try:
        rows = spark.read.schema(schema).parquet(part)
    except AnalysisException:
        rows = spark.createDataFrame([], schema)
    return rows.withColumn("order_date_sk", F.lit(day)).select(*MART_SCHEMA_COLUMNS)


def line_sums(details: DataFrame) -> DataFrame:
    """Per order: the sum and number of its distinct lines (one shuffle on order_id)."""
    return (details.repartition("order_id").dropDuplicates()
            .groupBy("order_id")
            .agg(F.sum("total_price").alias("line_sum"), F.count(F.lit(1)).alias("line_count")))


def order_totals(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Each order's stored total beside the sum of its distinct lines."""
    per_order = line_sums(details)
    joined = orders.select("order_id", F.col("total_amount").alias("stored_amount")).join(
        per_order, "order_id", "left")
    total = F.coalesce(F.col("line_sum"), F.lit(0)).cast("decimal(20,2)")
    return joined.select(
        "order_id", "stored_amount", total.alias("total_amount"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        (total == F.col("stored_amount")).alias("matches"))


def reconcile_order_totals(orders: DataFrame, details: DataFrame) -> DataFrame:
    """The orders with ``total_amount`` set to the sum of their distinct lines.

    Orders without lines keep their stored total; ``changed`` tells which totals moved.
    """
    has_lines = F.coalesce(F.col("line_count"), F.lit(0)) > 0
    return orders.join(line_sums(details), "order_id", "left").select(
        "order_id", "user_id", "order_date",
        F.when(has_lines, F.col("line_sum").cast("decimal(10,2)")).otherwise(F.col("total_amount"))
        .alias("total_amount"),
        "status", "delivery_date",
        (has_lines & (F.col("line_sum") != F.col("total_amount"))).alias("changed"))


def fill_order_defaults(orders: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Column defaults of the order table: NULL status is 'Pending', NULL order date the load time."""
    stamp = F.lit(load_ts.isoformat(sep=" ")).cast("timestamp_ntz")
    return orders.select(
        "order_id", "user_id",
        F.coalesce(F.col("order_date"), stamp).alias("order_date"),
        "total_amount",
        F.coalesce(F.col("status"), F.lit("Pending")).alias("status"),
        "delivery_date")


def date_ranges(orders: DataFrame) -> DataFrame:
    """One row per calendar day from order day to delivery day, inclusive, numbered from 1."""
    span = day_span(F.to_date("order_date"), F.to_date("delivery_date"))
    return orders.select("order_id", F.posexplode(span).alias("pos", "day")).select(
        "order_id", "day", (F.col("pos") + 1).cast("int").alias("day_no"))


def head_tail(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest and the ``n`` with the largest ``key``.

    Each end is a top-k (``TakeOrderedAndProject``): every partition keeps only its own
    best ``n`` before the merge, so nothing large reaches one task.
    """
    head = df.orderBy(F.col(key).asc()).limit(n).withColumn("end", F.lit("head"))
    tail = df.orderBy(F.col(key).desc()).limit(n).withColumn("end", F.lit("tail"))
    return head.unionByName(tail).select("end", *df.columns)


# ---- jobs over a landing folder -------------------------------------------------------

FIXED_REFRESH_DAY = dt.date(2024, 3, 1)


def _stored_mart(spark: SparkSession, mart: DataFrame, target: str | None) -> DataFrame:
    path, columns = target or work_path(spark, "sales_mart"), mart.columns
    write_mart(mart, path)
    return spark.read.schema(mart.schema).parquet(path).select(*columns)


def sales_mart_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the stored mart at ``target`` by one over the landing tables; return the stored rows."""
    return _stored_mart(spark, sales_mart(read_table(spark, folder, "shop_orders"),
                                          read_table(spark, folder, "order_details")), target)


def sales_mart_int_key_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """As ``sales_mart_job``, with an integer day key."""
    return _stored_mart(spark, sales_mart(read_table(spark, folder, "shop_orders"),
                                          read_table(spark, folder, "order_details"), int_key=True), target)


def sales_mart_distinct_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_mart(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_details"),
                      distinct_orders=True)


def sales_mart_day_refresh_job(spark: SparkSession, folder: str, day: dt.date = FIXED_REFRESH_DAY,
                               target: str | None = None) -> DataFrame:
    """Recompute one day into the stored mart at ``target``; return that day's stored rows."""
    orders = read_table(spark, folder, "shop_orders")
    details = read_table(spark, folder, "order_details")
    return refresh_mart_day(spark, orders, details, target or work_path(spark, "sales_mart_daily"), day)


def order_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_totals(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_details"))


def reconcile_order_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile_order_totals(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_details"))


def fill_defaults_job(spark: SparkSession, folder: str, load_ts: dt.datetime | None = None) -> DataFrame:
    load_ts = load_ts or dt.datetime.now().replace(microsecond=0)
    return fill_order_defaults(read_table(spark, folder, "shop_orders"), load_ts)


def head_tail_orders_job(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return head_tail(read_table(spark, folder, "shop_orders"), "order_id", n)


def date_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    return date_ranges(read_table(spark, folder, "shop_orders"))


def dedupe_order_details_job(spark: SparkSession, folder: str) -> DataFrame:
    # Copies share order_detail_id, so clustering on it makes the distinct local.
    return distinct_rows(read_table(spark, folder, "order_details"), cluster_on="order_detail_id")


# ---- the same results as DuckDB statements over the landing tables (used by tests) -------

_MART_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details),
j AS (SELECT {key} AS order_date_sk, o.user_id, l.product_id, l.order_id, l.quantity, l.total_price,
             o.total_amount AS order_total
      FROM lines l JOIN shop_orders o ON l.order_id = o.order_id)
SELECT order_date_sk, user_id, product_id, {orders} AS total_orders,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(total_price) AS DECIMAL(20,2)) AS total_amount,
       CAST(CAST(sign(SUM(order_total)) * ((abs(SUM(CAST(order_total * 100 AS BIGINT))) * 20000 + COUNT(*))
            // (2 * COUNT(*))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS avg_order_amount,
       CAST(current_timestamp AS TIMESTAMP) AS load_date
FROM j GROUP BY ALL
"""

SALES_MART_SQL = _MART_SQL.format(key="CAST(o.order_date AS DATE)", orders="COUNT(*)")
SALES_MART_INT_KEY_SQL = _MART_SQL.format(
    key="CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER)",
    orders="COUNT(*)")
SALES_MART_DISTINCT_ORDERS_SQL = _MART_SQL.format(key="CAST(o.order_date AS DATE)",
                                                  orders="COUNT(DISTINCT order_id)")
SALES_MART_DAY_REFRESH_SQL = (
    "SELECT * FROM (" + SALES_MART_SQL + ") WHERE order_date_sk = DATE '2024-03-01'")

ORDER_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details)
SELECT o.order_id, o.total_amount AS stored_amount,
       CAST(COALESCE(SUM(l.total_price), 0) AS DECIMAL(20,2)) AS total_amount,
       COUNT(l.order_id) AS line_count,
       COALESCE(SUM(l.total_price), 0) = o.total_amount AS matches
FROM shop_orders o LEFT JOIN lines l ON l.order_id = o.order_id
GROUP BY o.order_id, o.total_amount
"""

DEDUPE_ORDER_DETAILS_SQL = "SELECT DISTINCT * FROM order_details"

HEAD_TAIL_ORDERS_SQL = """
(SELECT 'head' AS "end", * FROM shop_orders ORDER BY order_id ASC LIMIT 5)
UNION ALL
(SELECT 'tail' AS "end", * FROM shop_orders ORDER BY order_id DESC LIMIT 5)
"""

DATE_RANGES_SQL = """SELECT order_id, CAST(d AS DATE) AS day, CAST(datediff('day', CAST(order_date AS DATE), d) + 1 AS INTEGER) AS day_no
FROM (SELECT order_id, order_date, unnest(generate_series(CAST(order_date AS DATE), CAST(delivery_date AS DATE), INTERVAL 1 DAY)) AS d
      FROM shop_orders WHERE order_date IS NOT NULL AND delivery_date IS NOT NULL
      AND CAST(order_date AS DATE) <= CAST(delivery_date AS DATE))"""

RECONCILE_ORDER_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details),
s AS (SELECT order_id, SUM(total_price) AS line_sum, COUNT(*) AS n FROM lines GROUP BY order_id)
SELECT o.order_id, o.user_id, o.order_date,
       CAST(CASE WHEN s.n > 0 THEN s.line_sum ELSE o.total_amount END AS DECIMAL(10,2)) AS total_amount,
       o.status, o.delivery_date, COALESCE(s.n > 0 AND s.line_sum <> o.total_amount, false) AS changed
FROM shop_orders o LEFT JOIN s ON s.order_id = o.order_id
"""

"""Jobs along the product catalogue: sales up the category tree, arriving listings, and the
first load of the whole shop database under its rules."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import split_listing
from millrace.operators.baskets import LEAST, frequent_sets
from millrace.operators.ids import assign_serial_ids, next_id_after
from millrace.operators.quality import SHOP_RULES, TableRules, check_rows
from millrace.session import ensure_checkpoint_dir, work_path
from millrace.sources.landing import SHOP_TABLES, read_table, read_tables
from millrace.sources.stores import ParquetStore, load_if_empty

#: Creation time of arriving listings that bring none.
LOAD_TIME = dt.datetime(2025, 1, 1)

ARRIVAL_RULES = replace(SHOP_RULES["catalog_products"], max_length={"name": 255})

#: What a row must keep to enter an empty shop database, besides a category's way up to a root.
DATABASE_RULES = {
    "shop_users": SHOP_RULES["shop_users"],
    "catalog_products": TableRules("product_id", foreign_keys=SHOP_RULES["catalog_products"].foreign_keys),
    "shop_orders": replace(SHOP_RULES["shop_orders"], not_null=[]),
    "order_details": TableRules("order_detail_id", foreign_keys=SHOP_RULES["order_details"].foreign_keys),
}


def frequent_baskets(lines: DataFrame, min_orders: int = LEAST) -> DataFrame:
    """Sets of two or more products with the number of orders that hold them all, if that is ``min_orders`` or more."""
    sets = frequent_sets(lines, "order_id", "product_id", min_orders)
    return sets.select(F.array_join(F.col("items").cast("array<string>"), ",").alias("products"),
                       F.size("items").alias("product_count"), F.col("baskets").alias("order_count"))


def frequent_baskets_job(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_baskets(read_table(spark, folder, "order_details"))


def category_ancestors(categories: DataFrame) -> DataFrame:
    """``category_id, ancestor_id``: each category with itself and every category above it.

    Each step joins the pairs to themselves and so doubles the height covered: a tree of depth d
    takes about log2(d) steps. Parents that form a loop are above each other, once each.
    """
    ensure_checkpoint_dir(categories.sparkSession)
    parents = categories.select("category_id", F.col("parent_category_id").alias("ancestor_id"))
    known = categories.select(F.col("category_id").alias("ancestor_id"))
    itself = categories.select("category_id", F.col("category_id").alias("ancestor_id"))
    pairs = parents.join(known, "ancestor_id", "left_semi").select("category_id", "ancestor_id") \
        .union(itself).distinct().checkpoint()
    size, before = pairs.count(), 0
    while size > before:
        upper = pairs.select(F.col("category_id").alias("ancestor_id"), F.col("ancestor_id").alias("above"))
        pairs = pairs.join(upper, "ancestor_id").select("category_id", F.col("above").alias("ancestor_id")) \
            .distinct().checkpoint()
        size, before = pairs.count(), size
    return pairs


def category_tree_sales(categories: DataFrame, products: DataFrame, orders: DataFrame,
                        details: DataFrame) -> DataFrame:
    """Purchases and amount of each category alone, and with all categories below it.

    Distinct order lines are summed per product before they meet the catalogue, so a product with a large
    share of all lines is one row in the joins that follow.
    """
    lines = (details.select("order_detail_id", "order_id", "product_id", "total_price")
             .join(orders.select("order_id"), "order_id", "left_semi").repartition("order_id").distinct())
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("amount"))
    own = (per_product.join(products.select("product_id", "category_id"), "product_id").groupBy("category_id")
           .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    below = category_ancestors(categories).join(own, "category_id")
    mine = F.col("category_id") == F.col("ancestor_id")
    sums = below.groupBy(F.col("ancestor_id").alias("category_id")).agg(
        F.sum(F.when(mine, F.col("n"))).alias("own_purchases"), F.sum(F.when(mine, F.col("amount"))).alias("own_amount"),
        F.sum("n").alias("tree_purchases"), F.sum("amount").alias("tree_amount"))
    filled = [F.coalesce(c, F.lit(0)).cast("bigint" if c.endswith("purchases") else "decimal(20,2)").alias(c)
              for c in sums.columns[1:]]
    return categories.join(sums, "category_id", "left").select("category_id", "name", *filled)


def check_arrivals(arrivals: DataFrame, categories: DataFrame, load_ts: dt.datetime = LOAD_TIME) -> DataFrame:
    """Arriving listings as catalogue rows, with ``accepted`` and the ``reason`` of a rejection."""
    name, description = split_listing(F.col("listing_text"))
    stamp = F.lit(load_ts.isoformat(sep=" ")).cast("timestamp_ntz")
    rows = arrivals.select(
        "arrival_no", name.alias("name"), F.when(F.col("listing_text").isNotNull(), description).alias("description"),
        "category_id", "price", "stock_quantity", F.coalesce("creation_date", stamp).alias("creation_date"),
        "listing_text")
    return check_rows(rows, ARRIVAL_RULES, {"product_categories": categories})


def load_database(tables: dict[str, DataFrame], target) -> DataFrame:
    """Load the shop tables into ``target``, parents first; return the rejected rows.

    A row is loaded when it keeps its table's rules and refers to loaded rows only, so a rejected row takes
    those that refer to it along. A category is loaded when its way up ends at one without a parent.
    """
    spark = target.spark
    ensure_checkpoint_dir(spark)
    loaded, rejected = {}, []
    for name in SHOP_TABLES:
        rows = tables[name]
        if name == "product_categories":
            roots = rows.filter(F.col("parent_category_id").isNull()).select(F.col("category_id").alias("ancestor_id"))
            rooted = category_ancestors(rows).join(roots, "ancestor_id", "left_semi").select("category_id")
            checked = rows.join(rooted.withColumn("accepted", F.lit(True)), "category_id", "left").withColumn(
                "reason", F.when(F.col("accepted").isNull(), "fk:parent_category_id"))
        else:
            rows = rows.distinct() if name == "order_details" else rows
            checked = check_rows(rows, DATABASE_RULES[name], loaded)
        checked = checked.checkpoint()
        target.write(checked.filter("reason IS NULL").select(*tables[name].columns), name)
        loaded[name] = target.read(name)
        rejected.append(checked.filter("reason IS NOT NULL").select(
            F.lit(name).alias("table_name"), F.col(SHOP_RULES[name].key).alias("row_id"),
            F.when(F.startswith("reason", F.lit("fk:")), "foreign_key").otherwise("rule").alias("reason")))
    out = rejected[0]
    for part in rejected[1:]:
        out = out.union(part)
    return out


# ---- jobs over a landing folder -------------------------------------------------------

def category_tree_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    names = ["product_categories", "catalog_products", "shop_orders", "order_details"]
    return category_tree_sales(*read_tables(spark, folder, names).values())


def load_catalog_arrivals_job(spark: SparkSession, folder: str, load_ts: dt.datetime = LOAD_TIME,
                              target_root: str | None = None) -> DataFrame:
    """Append the good arrivals to the stored catalogue under new ids, the others to a quarantine table.

    A store without a catalogue first gets that of the landing folder.
    """
    ensure_checkpoint_dir(spark)
    target = ParquetStore(spark, target_root or work_path(spark, "catalog_store"))
    load_if_empty(read_table(spark, folder, "catalog_products"), target, "catalog_products")
    catalogue = target.read("catalog_products")
    checked = check_arrivals(read_table(spark, folder, "catalog_arrivals"),
                             read_table(spark, folder, "product_categories"), load_ts).checkpoint()
    accepted = assign_serial_ids(checked.filter("accepted"), next_id_after(catalogue, "product_id"), "product_id")
    rejected = checked.filter("NOT accepted").withColumn("product_id", F.lit(None).cast("bigint"))
    target.write(accepted.select(*catalogue.columns), "catalog_products", mode="append")
    target.write(rejected.drop("accepted", "product_id"), "catalog_arrivals_quarantine", mode="append")
    return accepted.unionByName(rejected).select(
        "arrival_no", "accepted", "reason", "product_id", "name", "description", "category_id", "price",
        "stock_quantity", "creation_date")


def load_shop_database_job(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    target = ParquetStore(spark, target_root or work_path(spark, "shop_database"))
    return load_database(read_tables(spark, folder, SHOP_TABLES), target)


# ---- the same results as DuckDB statements (used by tests) ----------------------------

_ANCESTORS = """up(category_id, ancestor_id) AS (
  SELECT category_id, category_id FROM product_categories
  UNION
  SELECT up.category_id, c.parent_category_id FROM up JOIN product_categories c ON c.category_id = up.ancestor_id
  WHERE c.parent_category_id IN (SELECT category_id FROM product_categories))"""

CATEGORY_TREE_SALES_SQL = f"""WITH RECURSIVE {_ANCESTORS},
p AS (SELECT c.category_id, l.total_price FROM (SELECT DISTINCT * FROM order_details) l
      JOIN shop_orders o ON o.order_id = l.order_id JOIN catalog_products c ON c.product_id = l.product_id),
own AS (SELECT category_id, COUNT(*) AS n, SUM(total_price) AS amount FROM p GROUP BY 1)
SELECT k.category_id, k.name, COALESCE(any_value(o.n), 0) AS own_purchases,
       CAST(COALESCE(any_value(o.amount), 0) AS DECIMAL(20,2)) AS own_amount,
       CAST(COALESCE(SUM(b.n), 0) AS BIGINT) AS tree_purchases,
       CAST(COALESCE(SUM(b.amount), 0) AS DECIMAL(20,2)) AS tree_amount
FROM product_categories k JOIN up ON up.ancestor_id = k.category_id
LEFT JOIN own b ON b.category_id = up.category_id LEFT JOIN own o ON o.category_id = k.category_id
GROUP BY k.category_id, k.name"""

#: Without product_id: which accepted row gets which new id is free.
LOAD_CATALOG_ARRIVALS_SQL = """WITH a AS (SELECT *, split_part(listing_text, '|', 1) AS name,
  CASE WHEN contains(listing_text, '|') THEN split_part(listing_text, '|', 2)
       WHEN listing_text IS NOT NULL THEN 'empty' END AS description FROM catalog_arrivals),
r AS (SELECT *, CASE WHEN listing_text IS NULL OR price IS NULL OR stock_quantity IS NULL THEN 'not_null'
  WHEN length(name) > 255 THEN 'length:name'
  WHEN category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM product_categories) THEN 'fk:category_id'
  END AS reason FROM a)
SELECT arrival_no, reason IS NULL AS accepted, reason, CASE WHEN listing_text IS NOT NULL THEN name END AS name,
  description, category_id, price, stock_quantity,
  COALESCE(creation_date, TIMESTAMP '2025-01-01 00:00:00') AS creation_date FROM r"""

LOAD_SHOP_DATABASE_SQL = f"""WITH RECURSIVE {_ANCESTORS},
dup AS (SELECT email FROM shop_users GROUP BY email HAVING COUNT(*) > 1),
c AS (SELECT category_id AS id, CASE WHEN category_id NOT IN (SELECT up.category_id FROM up
      JOIN product_categories r ON r.category_id = up.ancestor_id WHERE r.parent_category_id IS NULL)
      THEN 'foreign_key' END AS reason FROM product_categories),
u AS (SELECT user_id AS id, CASE WHEN first_name IS NULL OR last_name IS NULL OR email IS NULL OR length(phone) > 20
      OR loyalty_status NOT IN ('Gold', 'Silver', 'Bronze', 'None')
      OR email IN (SELECT email FROM dup WHERE email IS NOT NULL) THEN 'rule' END AS reason FROM shop_users),
p AS (SELECT product_id AS id, CASE WHEN category_id IS NOT NULL AND category_id NOT IN
      (SELECT id FROM c WHERE reason IS NULL) THEN 'foreign_key' END AS reason FROM catalog_products),
o AS (SELECT order_id AS id, CASE
      WHEN status NOT IN ('Pending', 'Completed', 'Cancelled', 'Shipped', 'Processing') THEN 'rule'
      WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM u WHERE reason IS NULL) THEN 'foreign_key'
      END AS reason FROM shop_orders),
d AS (SELECT order_detail_id AS id, CASE
      WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM o WHERE reason IS NULL)
        OR product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM p WHERE reason IS NULL) THEN 'foreign_key'
      END AS reason FROM (SELECT DISTINCT * FROM order_details))
SELECT 'product_categories' AS table_name, id AS row_id, reason FROM c WHERE reason IS NOT NULL
UNION ALL SELECT 'shop_users', id, reason FROM u WHERE reason IS NOT NULL
UNION ALL SELECT 'catalog_products', id, reason FROM p WHERE reason IS NOT NULL
UNION ALL SELECT 'shop_orders', id, reason FROM o WHERE reason IS NOT NULL
UNION ALL SELECT 'order_details', id, reason FROM d WHERE reason IS NOT NULL"""

FREQUENT_BASKETS_SQL = """WITH RECURSIVE b AS (SELECT DISTINCT order_id, product_id FROM order_details
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
often AS (SELECT product_id FROM b GROUP BY product_id HAVING COUNT(*) >= 10),
f AS (SELECT b.* FROM b JOIN often USING (product_id)),
s AS (SELECT order_id, product_id AS last, CAST(product_id AS VARCHAR) AS products, 1 AS product_count FROM f
      UNION ALL SELECT s.order_id, f.product_id, products || ',' || f.product_id, product_count + 1
      FROM s JOIN f ON f.order_id = s.order_id AND f.product_id > s.last)
SELECT products, product_count, COUNT(*) AS order_count FROM s WHERE product_count > 1
GROUP BY products, product_count HAVING COUNT(*) >= 10"""

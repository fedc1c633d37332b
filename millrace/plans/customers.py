"""Customer mart and customer metrics over the shop tables and customer feedback.

Purchases are distinct order lines whose order exists; everything one-to-many from
a customer (contacts, service feedback) is reduced to customer grain before it meets
the purchases, and everything one-to-many from a purchase (product feedback) is
reduced to purchase grain, so no join multiplies rows unless the output asks for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.functions.numeric import ratio_half_even
from millrace.plans.shop import order_lines
from millrace.plans.sqlparts import sql_ratio_half_even
from millrace.session import ensure_checkpoint_dir
from millrace.sources.landing import read_table, read_tables

# Loyalty discount in percent by exact loyalty status; anything else gets none.
LOYALTY_DISCOUNT = {"Gold": 5, "Silver": 3, "Bronze": 2}

PURCHASE_COLUMNS = ["order_detail_id", "order_id", "user_id", "order_date", "product_id", "quantity"]


def purchases(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct order lines whose order exists, with the ordering customer and date."""
    return order_lines(orders, details).select(*PURCHASE_COLUMNS)


def purchase_ref_id(ref: Column) -> Column:
    """A purchase reference written as a number ('123.0' is 123); non-integers match nothing."""
    number = ref.try_cast("decimal(38,18)")
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def product_feedback(feedback: DataFrame) -> DataFrame:
    """Product feedback keyed by the purchase it refers to (all rows, unresolved refs dropped)."""
    return (feedback.filter(F.col("kind") == "product")
            .select(purchase_ref_id(F.col("purchase_ref")).alias("order_detail_id"),
                    "feedback_id", "rating", "comment")
            .filter(F.col("order_detail_id").isNotNull()))


def first_product_feedback(feedback: DataFrame) -> DataFrame:
    """One product feedback per purchase: the one with the lowest feedback_id."""
    best = F.min_by(F.struct("rating", "comment"), "feedback_id")
    return (product_feedback(feedback).groupBy("order_detail_id")
            .agg(best.alias("fb"))
            .select("order_detail_id", F.col("fb.rating").alias("product_rating"),
                    F.col("fb.comment").alias("review")))


def latest_service_feedback(feedback: DataFrame) -> DataFrame:
    """One service feedback per customer: the one with the highest feedback_id."""
    best = F.max_by(F.struct("rating", "comment"), "feedback_id")
    return (feedback.filter((F.col("kind") == "service") & F.col("customer_id").isNotNull())
            .groupBy(F.col("customer_id").alias("user_id")).agg(best.alias("fb"))
            .select("user_id", F.col("fb.rating").alias("service_rating"),
                    F.col("fb.comment").alias("service_comment")))


def contact_lists(contacts: DataFrame) -> DataFrame:
    """Each customer's non-NULL contact types joined by ', ' in preference order."""
    return (contacts.filter(F.col("contact_type").isNotNull())
            .groupBy("customer_id")
            .agg(F.expr("listagg(contact_type, ', ') WITHIN GROUP (ORDER BY position, contact_type)")
                 .alias("contacts"),
                 F.count(F.lit(1)).alias("contact_count")))


def discount_of(status: Column) -> Column:
    expr = F.lit(0)
    for name, pct in reversed(list(LOYALTY_DISCOUNT.items())):
        expr = F.when(status == name, F.lit(pct)).otherwise(expr)
    return expr.cast("int")


def _products_with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    return (products.select("product_id", F.col("name").alias("product_name"), "category_id", "price")
            .join(categories.select("category_id", F.col("name").alias("category_name")), "category_id", "left")
            .drop("category_id"))


def _with_purchases(customers: DataFrame, lines: DataFrame, bought: DataFrame) -> DataFrame:
    """Customers with each of their purchases, and those who are not in ``bought``.

    An inner join, so that adaptive execution can split a customer with very many purchases;
    a left join could not split its right side.
    """
    without = customers.join(bought.select("user_id").distinct(), "user_id", "left_anti")
    return customers.join(lines, "user_id").unionByName(without, allowMissingColumns=True)


def _stored_purchases(t: dict[str, DataFrame]) -> DataFrame:
    """Purchases, joined once and kept, as they are needed both by row and to tell who bought nothing."""
    ensure_checkpoint_dir(t["shop_orders"].sparkSession)
    return purchases(t["shop_orders"], t["order_details"]).checkpoint()


def customer_flat(t: dict[str, DataFrame]) -> DataFrame:
    """Every customer × contact preference × purchase (with product, category and every
    matching product feedback), exact duplicates removed."""
    bought = _stored_purchases(t)
    enriched = (bought
                .join(_products_with_category(t["catalog_products"], t["product_categories"]), "product_id", "left")
                .join(product_feedback(t["customer_feedback"])
                      .select("order_detail_id", F.col("rating").alias("product_rating"),
                              F.col("comment").alias("review")), "order_detail_id", "left"))
    users = t["shop_users"].select("user_id", "first_name", "last_name", "email", "loyalty_status")
    contacts = t["customer_contacts"].select(F.col("customer_id").alias("user_id"), "contact_type")
    flat = _with_purchases(users.join(contacts.distinct(), "user_id", "left"), enriched, bought)
    return flat.select("user_id", "first_name", "last_name", "email", "loyalty_status", "contact_type",
                       "order_detail_id", "order_date", "product_id", "product_name", "category_name",
                       "price", "quantity", "product_rating", "review").dropDuplicates()


def customer_mart(t: dict[str, DataFrame]) -> DataFrame:
    """One row per purchase (or per customer without purchases) with product, feedback,
    service rating, loyalty discount and contact list."""
    users = (t["shop_users"].select("user_id", "first_name", "last_name", "email", "loyalty_status")
             .withColumn("discount", discount_of(F.col("loyalty_status"))))
    per_customer = (users
                    .join(contact_lists(t["customer_contacts"]).select(F.col("customer_id").alias("user_id"),
                                                                        "contacts"), "user_id", "left")
                    .join(latest_service_feedback(t["customer_feedback"]), "user_id", "left"))
    bought = _stored_purchases(t)
    enriched = (bought
                .join(_products_with_category(t["catalog_products"], t["product_categories"]), "product_id", "left")
                .join(first_product_feedback(t["customer_feedback"]), "order_detail_id", "left"))
    mart = _with_purchases(per_customer, enriched, bought)
    return mart.select("user_id", "first_name", "last_name", "email", "loyalty_status", "discount", "contacts",
                       "order_detail_id", "order_date", "product_id", "product_name", "category_name", "price",
                       "quantity", "product_rating", "review", "service_rating", "service_comment")


def customer_metrics(t: dict[str, DataFrame]) -> DataFrame:
    """Per customer: purchases, spend net of the loyalty discount, product reviews.

    Review counts are reduced to one row per purchase first, so one aggregation over
    the purchases yields all three measures and the order lines are read once.
    """
    bought = purchases(t["shop_orders"], t["order_details"])
    prices = t["catalog_products"].select("product_id", "price")
    reviews = (product_feedback(t["customer_feedback"]).filter(F.col("comment").isNotNull())
               .groupBy("order_detail_id").agg(F.count(F.lit(1)).alias("_reviews")))
    per_user = (bought.join(prices, "product_id", "left").join(reviews, "order_detail_id", "left")
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("purchase_count"),
                     F.sum(F.col("price") * F.col("quantity")).alias("gross"),
                     F.sum("_reviews").alias("review_count")))
    users = t["shop_users"].select("user_id", discount_of(F.col("loyalty_status")).alias("discount"))
    joined = users.join(per_user, "user_id", "left")
    # gross has cents; net = gross * (100 - discount) / 100, rounded from the exact ratio.
    net_cents_x100 = F.coalesce(F.col("gross"), F.lit(0)) * 100 * (F.lit(100) - F.col("discount"))
    return joined.select(
        "user_id",
        F.coalesce(F.col("purchase_count"), F.lit(0)).cast("bigint").alias("purchase_count"),
        ratio_half_even(net_cents_x100, F.lit(10000), 2, 22).alias("net_spend"),
        F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"))


def first_purchases(orders: DataFrame, details: DataFrame, n: int = 5) -> DataFrame:
    """Each customer's first ``n`` purchases by order date (NULL last), then line id.

    ``row_number() <= n`` is planned with a window group limit, so every partition keeps
    only its best ``n`` rows per customer before the shuffle, even for a hot customer.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("order_date").asc_nulls_last(), "order_detail_id")
    ranked = (purchases(orders, details).filter(F.col("user_id").isNotNull())
              .withColumn("rank", F.row_number().over(w)))
    return ranked.filter(F.col("rank") <= n).select(
        "user_id", F.col("rank").cast("int"), "order_detail_id", "order_id", "order_date", "product_id", "quantity")


def _categorised_purchases(t: dict[str, DataFrame]) -> DataFrame:
    products = t["catalog_products"].select("product_id", "category_id", "price")
    categories = t["product_categories"].select("category_id", F.col("name").alias("category_name"))
    return (purchases(t["shop_orders"], t["order_details"])
            .join(products, "product_id").join(categories, "category_id"))


def category_popularity(t: dict[str, DataFrame]) -> DataFrame:
    """Purchases (rows, not units) per category name, most popular first."""
    return (_categorised_purchases(t).groupBy("category_name").agg(F.count(F.lit(1)).alias("purchases"))
            .orderBy(F.desc("purchases"), "category_name"))


def product_ratings(t: dict[str, DataFrame], by_id: bool = False) -> DataFrame:
    """Mean product rating (2 decimals, halves to even) and rating count per product
    title, or per product id with ``by_id``, over purchased catalogue products."""
    products = t["catalog_products"].select("product_id", F.col("name").alias("product_name"))
    rated = (purchases(t["shop_orders"], t["order_details"]).join(products, "product_id")
             .join(first_product_feedback(t["customer_feedback"]), "order_detail_id", "left"))
    keys = ["product_id", "product_name"] if by_id else ["product_name"]
    out = rated.groupBy(*keys).agg(F.sum("product_rating").alias("s"),
                                  F.count("product_rating").alias("rating_count"))
    mean = F.when(F.col("rating_count") > 0, ratio_half_even(F.col("s"), F.col("rating_count"), 2, 6))
    return out.select(*keys, mean.alias("avg_rating"),
                      F.col("rating_count").cast("bigint"))


def category_shares(t: dict[str, DataFrame]) -> DataFrame:
    """Each category's percentage of a customer's gross spend, zeros for absent categories.

    Spend is summed per (customer, category) and checkpointed; the category list comes
    from it (bounded by the category table).  Each customer's spend becomes a small map
    (at most one entry per category) that is expanded over the category list, so the
    zeros are filled without a cross join.
    """
    bought = _categorised_purchases(t).filter(F.col("user_id").isNotNull())
    gross = F.col("price") * F.col("quantity")
    ensure_checkpoint_dir(bought.sparkSession)
    spend = (bought.groupBy("user_id", "category_name").agg(F.sum(gross).alias("_spend"))
             .checkpoint(eager=True))
    names = sorted(r[0] for r in spend.select("category_name").distinct().collect())
    if not names:
        return bought.sparkSession.createDataFrame([], "user_id bigint, category_name string, share_pct decimal(5,2)")
    per_user = spend.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("category_name", "_spend"))).alias("_by_category"),
        F.sum("_spend").alias("_total"))
    cells = per_user.select("user_id", "_total", "_by_category",
                            F.explode(F.array(*[F.lit(n) for n in names])).alias("category_name"))
    cell = F.coalesce(F.element_at("_by_category", F.col("category_name")), F.lit(0))
    # Spend carries cents: share = 100 * spend / total, rounded from the exact ratio.
    share = F.when((cell != 0) & (F.col("_total") != 0),
                   ratio_half_even(cell * 10000, F.col("_total") * 100, 2, 5))
    return cells.select("user_id", "category_name",
                        F.coalesce(share, F.lit(0).cast("decimal(5,2)")).alias("share_pct"))


# ---- jobs ---------------------------------------------------------------------------------

MART_TABLES = ["shop_users", "customer_contacts", "shop_orders", "order_details", "catalog_products",
               "product_categories", "customer_feedback"]


def customer_flat_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_flat(read_tables(spark, folder, MART_TABLES))


def customer_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_mart(read_tables(spark, folder, MART_TABLES))


def customer_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_metrics(read_tables(spark, folder, MART_TABLES))


def contact_lists_job(spark: SparkSession, folder: str) -> DataFrame:
    return contact_lists(read_table(spark, folder, "customer_contacts"))


def first_purchases_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_purchases(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_details"))


def category_popularity_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_popularity(read_tables(spark, folder, MART_TABLES))


def product_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_ratings(read_tables(spark, folder, MART_TABLES))


def product_ratings_by_id_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_ratings(read_tables(spark, folder, MART_TABLES), by_id=True)


def category_shares_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_shares(read_tables(spark, folder, MART_TABLES))


# ---- the same results as DuckDB statements (used by tests) ----------------------------

_PURCHASES = """p AS (SELECT DISTINCT d.order_detail_id, d.order_id, o.user_id, o.order_date, d.product_id,
    d.quantity FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id)"""
_PFB = """pfb AS (SELECT CASE WHEN TRY_CAST(purchase_ref AS DECIMAL(38,6)) = floor(TRY_CAST(purchase_ref AS DECIMAL(38,6)))
    THEN CAST(TRY_CAST(purchase_ref AS DECIMAL(38,6)) AS BIGINT) END AS ref, feedback_id, rating, comment
    FROM customer_feedback WHERE kind = 'product')"""
_PFB1 = """pfb1 AS (SELECT ref, arg_min_null(rating, feedback_id) AS rating, arg_min_null(comment, feedback_id) AS comment
    FROM pfb WHERE ref IS NOT NULL GROUP BY ref)"""

CONTACT_LISTS_SQL = """SELECT customer_id, string_agg(contact_type, ', ' ORDER BY position, contact_type) AS contacts,
COUNT(*) AS contact_count FROM customer_contacts WHERE contact_type IS NOT NULL GROUP BY customer_id"""

CUSTOMER_FLAT_SQL = f"""WITH {_PURCHASES}, {_PFB}
SELECT DISTINCT u.user_id, u.first_name, u.last_name, u.email, u.loyalty_status, c.contact_type,
  p.order_detail_id, p.order_date, p.product_id, cp.name AS product_name, pc.name AS category_name, cp.price,
  p.quantity, f.rating AS product_rating, f.comment AS review
FROM shop_users u LEFT JOIN customer_contacts c ON c.customer_id = u.user_id
LEFT JOIN p ON p.user_id = u.user_id
LEFT JOIN catalog_products cp ON cp.product_id = p.product_id
LEFT JOIN product_categories pc ON pc.category_id = cp.category_id
LEFT JOIN pfb f ON f.ref = p.order_detail_id"""

CUSTOMER_MART_SQL = f"""WITH {_PURCHASES}, {_PFB}, {_PFB1},
cl AS ({CONTACT_LISTS_SQL}),
sf AS (SELECT customer_id, arg_max_null(rating, feedback_id) AS rating, arg_max_null(comment, feedback_id) AS comment
       FROM customer_feedback WHERE kind = 'service' AND customer_id IS NOT NULL GROUP BY customer_id)
SELECT u.user_id, u.first_name, u.last_name, u.email, u.loyalty_status,
  CAST(CASE u.loyalty_status WHEN 'Gold' THEN 5 WHEN 'Silver' THEN 3 WHEN 'Bronze' THEN 2 ELSE 0 END AS INTEGER) AS discount,
  cl.contacts, p.order_detail_id, p.order_date, p.product_id, cp.name AS product_name, pc.name AS category_name,
  cp.price, p.quantity, f.rating AS product_rating, f.comment AS review, sf.rating AS service_rating,
  sf.comment AS service_comment
FROM shop_users u LEFT JOIN cl ON cl.customer_id = u.user_id
LEFT JOIN sf ON sf.customer_id = u.user_id
LEFT JOIN p ON p.user_id = u.user_id
LEFT JOIN catalog_products cp ON cp.product_id = p.product_id
LEFT JOIN product_categories pc ON pc.category_id = cp.category_id
LEFT JOIN pfb1 f ON f.ref = p.order_detail_id"""

CUSTOMER_METRICS_SQL = f"""WITH {_PURCHASES}, {_PFB},
s AS (SELECT p.user_id, COUNT(*) AS n, SUM(cp.price * p.quantity) AS gross FROM p
      LEFT JOIN catalog_products cp ON cp.product_id = p.product_id GROUP BY p.user_id),
r AS (SELECT p.user_id, COUNT(*) AS n FROM pfb JOIN p ON pfb.ref = p.order_detail_id
      WHERE pfb.comment IS NOT NULL GROUP BY p.user_id),
x AS (SELECT u.user_id, COALESCE(s.n, 0) AS purchase_count,
      CAST(COALESCE(s.gross, 0) AS DECIMAL(30,2)) * (100 - CASE u.loyalty_status WHEN 'Gold' THEN 5
        WHEN 'Silver' THEN 3 WHEN 'Bronze' THEN 2 ELSE 0 END) AS net100,
      COALESCE(r.n, 0) AS review_count
      FROM shop_users u LEFT JOIN s ON s.user_id = u.user_id LEFT JOIN r ON r.user_id = u.user_id)
SELECT user_id, CAST(purchase_count AS BIGINT) AS purchase_count,
  {sql_ratio_half_even("CAST(net100 * 100 AS HUGEINT)", "10000", 2, 22)} AS net_spend,
  CAST(review_count AS BIGINT) AS review_count FROM x"""

FIRST_PURCHASES_SQL = f"""WITH {_PURCHASES},
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_date ASC NULLS LAST, order_detail_id) AS rk
      FROM p WHERE user_id IS NOT NULL)
SELECT user_id, CAST(rk AS INTEGER) AS rank, order_detail_id, order_id, order_date, product_id, quantity
FROM r WHERE rk <= 5"""

_CATP = f"""{_PURCHASES},
cp AS (SELECT p.*, cp.price, pc.name AS category_name FROM p JOIN catalog_products cp ON cp.product_id = p.product_id
       JOIN product_categories pc ON pc.category_id = cp.category_id)"""

CATEGORY_POPULARITY_SQL = f"""WITH {_CATP}
SELECT category_name, COUNT(*) AS purchases FROM cp GROUP BY 1 ORDER BY purchases DESC, category_name"""

_RATINGS = """WITH {purch}, {pfb}, {pfb1},
r AS (SELECT {keys}, SUM(f.rating) AS s, COUNT(f.rating) AS n FROM p
      JOIN catalog_products cp ON cp.product_id = p.product_id LEFT JOIN pfb1 f ON f.ref = p.order_detail_id
      GROUP BY ALL)
SELECT {keys_out}, CASE WHEN n > 0 THEN {avg} END AS avg_rating, n AS rating_count FROM r"""

PRODUCT_RATINGS_SQL = _RATINGS.format(
    purch=_PURCHASES, pfb=_PFB, pfb1=_PFB1, keys="cp.name AS product_name", keys_out="product_name",
    avg=sql_ratio_half_even("s", "n", 2, 6))
PRODUCT_RATINGS_BY_ID_SQL = _RATINGS.format(
    purch=_PURCHASES, pfb=_PFB, pfb1=_PFB1, keys="cp.product_id, cp.name AS product_name",
    keys_out="product_id, product_name", avg=sql_ratio_half_even("s", "n", 2, 6))

CATEGORY_SHARES_SQL = f"""WITH {_CATP},
u AS (SELECT user_id, category_name, SUM(price * quantity) AS spend FROM cp WHERE user_id IS NOT NULL GROUP BY ALL),
t AS (SELECT user_id, SUM(spend) AS total FROM u GROUP BY 1),
c AS (SELECT DISTINCT category_name FROM cp WHERE user_id IS NOT NULL)
SELECT t.user_id, c.category_name,
  CASE WHEN t.total = 0 OR u.spend IS NULL THEN CAST(0 AS DECIMAL(5,2))
       ELSE {sql_ratio_half_even("CAST(u.spend * 100 AS HUGEINT) * 100", "CAST(t.total * 100 AS HUGEINT)", 2, 5)} END AS share_pct
FROM t CROSS JOIN c LEFT JOIN u ON u.user_id = t.user_id AND u.category_name = c.category_name"""

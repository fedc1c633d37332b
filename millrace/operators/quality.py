"""Table constraints as data: audit a table against its rules, or split a batch into
accepted and quarantined rows.

Rules mirror what the shop database enforces: primary key, not-null, unique, length,
value domain and foreign key.  Row-local rules become ``count_if`` terms of a single
aggregation per table; key rules group on the key (partial aggregation absorbs hot
keys); foreign keys are left-anti joins, which never multiply rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class TableRules:
    key: str
    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    domain: dict[str, list[str]] = field(default_factory=dict)
    # column -> (referenced table, referenced column)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)


# The shop database's declared constraints.
LOYALTY_STATUSES = ["Gold", "Silver", "Bronze", "None"]
ORDER_STATUSES = ["Pending", "Completed", "Cancelled", "Shipped", "Processing"]

SHOP_RULES: dict[str, TableRules] = {
    "product_categories": TableRules(
        key="category_id", not_null=["name"],
        foreign_keys={"parent_category_id": ("product_categories", "category_id")}),
    "shop_users": TableRules(
        key="user_id", not_null=["first_name", "last_name", "email"], unique=["email"],
        max_length={"phone": 20}, domain={"loyalty_status": LOYALTY_STATUSES}),
    "catalog_products": TableRules(
        key="product_id", not_null=["name", "price", "stock_quantity"],
        foreign_keys={"category_id": ("product_categories", "category_id")}),
    "shop_orders": TableRules(
        key="order_id", not_null=["total_amount"], domain={"status": ORDER_STATUSES},
        foreign_keys={"user_id": ("shop_users", "user_id")}),
    "order_details": TableRules(
        key="order_detail_id", not_null=["quantity", "price_per_unit", "total_price"],
        foreign_keys={"order_id": ("shop_orders", "order_id"),
                      "product_id": ("catalog_products", "product_id")}),
}


def _length_breach(col: str, limit: int) -> Column:
    return F.length(F.col(col)) > limit


def _domain_breach(col: str, values: list[str]) -> Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(values)


def _duplicated_rows(df: DataFrame, col: str, count_nulls: bool) -> DataFrame:
    """Rows whose ``col`` value occurs more than once (all copies), as one count."""
    per_value = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    breach = F.col("n") > 1
    if count_nulls:
        breach = breach | F.col(col).isNull()
    else:
        breach = breach & F.col(col).isNotNull()
    return per_value.agg(F.coalesce(F.sum(F.when(breach, F.col("n"))), F.lit(0)).cast("bigint").alias("violations"))


def audit_table(name: str, df: DataFrame, rules: TableRules, tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rule, violations`` for every rule of one table, zeros included.

    The key rule and the row-local rules share one pass: rows are grouped on the key
    with a count and one ``count_if`` per rule, then the per-key counts are summed.
    Uniqueness of other columns and each foreign key take one more pass each.
    """
    row_rules: list[tuple[str, Column]] = []
    row_rules += [(f"not_null:{c}", F.col(c).isNull()) for c in rules.not_null]
    row_rules += [(f"length:{c}", _length_breach(c, n)) for c, n in rules.max_length.items()]
    row_rules += [(f"domain:{c}", _domain_breach(c, v)) for c, v in rules.domain.items()]
    key = F.col(rules.key)
    per_key = df.groupBy(rules.key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(cond).alias(f"r{i}") for i, (_, cond) in enumerate(row_rules)])
    totals = per_key.agg(
        F.coalesce(F.sum(F.when((F.col("_n") > 1) | key.isNull(), F.col("_n"))), F.lit(0)).alias("pk"),
        *[F.coalesce(F.sum(f"r{i}"), F.lit(0)).alias(f"r{i}") for i in range(len(row_rules))])
    pairs = ["'pk', pk"] + [f"'{rule}', r{i}" for i, (rule, _) in enumerate(row_rules)]
    parts = [totals.selectExpr(f"stack({len(pairs)}, {', '.join(pairs)}) AS (rule, violations)")]
    for col in rules.unique:
        parts.append(_duplicated_rows(df, col, count_nulls=False)
                     .select(F.lit(f"unique:{col}").alias("rule"), "violations"))
    for col, (ref_table, ref_col) in rules.foreign_keys.items():
        ref = tables[ref_table].select(F.col(ref_col).alias(col))
        orphans = df.select(col).filter(F.col(col).isNotNull()).join(ref, col, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations"))
                     .select(F.lit(f"fk:{col}").alias("rule"), "violations"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(F.lit(name).alias("table_name"), "rule", F.col("violations").cast("bigint"))


def constraint_audit(tables: dict[str, DataFrame], rules: dict[str, TableRules] = SHOP_RULES) -> DataFrame:
    """Violation counts per table and rule over all ``tables`` that have rules."""
    audits = [audit_table(name, tables[name], r, tables) for name, r in rules.items() if name in tables]
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    return out


def check_rows(df: DataFrame, rules: TableRules, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add ``accepted`` and ``reason`` (the first failed rule, in rule order) to every row.

    Order: not-null, length, domain, uniqueness within the batch, then foreign keys, which
    are checked when the ``tables`` they refer to are given.  Uniqueness is
    decided from per-value counts joined back on the value, so a hot value is
    pre-aggregated instead of being gathered into one window partition.
    """
    checks: list[tuple[str, Column]] = []
    if rules.not_null:
        checks.append(("not_null", F.greatest(*[F.col(c).isNull() for c in rules.not_null])
                       if len(rules.not_null) > 1 else F.col(rules.not_null[0]).isNull()))
    checks += [(f"length:{c}", F.coalesce(_length_breach(c, n), F.lit(False)))
               for c, n in rules.max_length.items()]
    checks += [(f"domain:{c}", _domain_breach(c, v)) for c, v in rules.domain.items()]
    out = df
    for col in rules.unique:
        repeated = (df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
                    .filter((F.col("_n") > 1) & F.col(col).isNotNull())
                    .select(col, F.lit(True).alias(f"_dup_{col}")))
        out = out.join(repeated, col, "left")
        checks.append((f"unique:{col}", F.coalesce(F.col(f"_dup_{col}"), F.lit(False))))
    for col, (ref_table, ref_col) in (rules.foreign_keys if tables else {}).items():
        known = tables[ref_table].select(F.col(ref_col).alias(col)).distinct().withColumn(f"_ref_{col}", F.lit(True))
        out = out.join(known, col, "left")
        checks.append((f"fk:{col}", F.col(col).isNotNull() & F.col(f"_ref_{col}").isNull()))
    reason = F.lit(None).cast("string")
    for rule, cond in reversed(checks):
        reason = F.when(cond, F.lit(rule)).otherwise(reason)
    out = out.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    return out.select(*df.columns, "accepted", "reason")


def load_with_quarantine(checked: DataFrame, target, name: str, quarantine_name: str) -> None:
    """Append accepted rows to ``target[name]`` and rejected rows, with their reason,
    to ``target[quarantine_name]``.  ``checked`` should be materialised by the caller
    so both writes read the same verdicts."""
    cols = [c for c in checked.columns if c not in ("accepted", "reason")]
    target.write(checked.filter("accepted").select(*cols), name, mode="append")
    target.write(checked.filter("NOT accepted").select(*cols, "reason"), quarantine_name, mode="append")

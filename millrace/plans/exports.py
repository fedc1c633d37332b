"""Purchase exports: CSV texts with either separator, gathered into one report that keeps every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import work_path
from millrace.sources.files import CSV_AS_WRITTEN, read_csv, write_csv
from millrace.sources.landing import read_table

PURCHASE_SCHEMA = ("id bigint, user_id bigint, product_name string, purchase_date date, quantity int, "
                   "price decimal(10,2), review string")
SEPARATORS = [";", ","]

# One record: text outside quotes up to a line feed, and quoted stretches whole. The possessive
# quantifiers let Java match long records in a loop instead of by recursion.
RECORD = r'(?:[^"\n]++|"[^"]*+")++'


def purchases(exports: DataFrame) -> DataFrame:
    """The records of all exported files, typed; a field that does not read as its type is NULL.

    An unquoted empty field is NULL and a quoted one the empty text. A separator other than those
    in ``SEPARATORS`` stops the job.
    """
    files = exports.select("separator", F.regexp_extract_all("content", F.lit(RECORD), F.lit(0)).alias("records"))
    # Line ends of a file are those of its header.
    returns = F.endswith(F.get("records", F.lit(0)), F.lit("\r"))
    records = files.select("separator", returns.alias("returns"), F.posexplode("records").alias("line", "record")) \
        .filter("line > 0").withColumn("record", F.when(
            F.col("returns") & F.endswith("record", F.lit("\r")), F.expr("left(record, length(record) - 1)"))
            .otherwise(F.col("record"))).filter("record <> ''")
    parsed = F.raise_error(F.concat(F.lit("unknown separator: "), "separator")).cast(f"struct<{PURCHASE_SCHEMA}>")
    for sep in SEPARATORS:
        fields = F.from_csv("record", PURCHASE_SCHEMA, CSV_AS_WRITTEN | {"sep": sep})
        parsed = F.when(F.col("separator") == sep, fields).otherwise(parsed)
    # Behind inline the record is parsed once, not once for each field.
    return records.select(F.inline(F.array(parsed)))


def changed_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that do not occur equally often on both sides, with the difference in ``surplus``."""
    both = left.withColumn("side", F.lit(1)).unionByName(right.withColumn("side", F.lit(-1)))
    return both.groupBy(*left.columns).agg(F.sum("side").alias("surplus")).filter("surplus <> 0")


def csv_roundtrip_job(spark: SparkSession, folder: str, report: str | None = None,
                      single_file: bool = False) -> DataFrame:
    """Write all exported purchases as one CSV report and return it as read back.

    Fails if a value did not survive. The report is a folder of part files, each with the header;
    ``single_file`` makes it one file, through one task.
    """
    rows = purchases(read_table(spark, folder, "purchase_exports"))
    path = report or work_path(spark, "purchase_report")
    write_csv(rows, path, single_file=single_file, exact=True)
    stored = read_csv(spark, path, PURCHASE_SCHEMA, exact=True)
    if not changed_rows(rows, stored).isEmpty():
        raise RuntimeError(f"the report at {path} does not hold the purchases as they were read")
    return stored

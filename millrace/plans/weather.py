"""Weather reports: city temperatures against their district, and observation dates.

Readings are reduced to one row per city before the city meets its district lookup,
so the lookup join and the district window only ever see one row per city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.functions.dates import weekday_date
from millrace.functions.numeric import ratio_half_even, round_half_even
from millrace.plans.sqlparts import sql_ratio_half_even
from millrace.session import work_path
from millrace.sources.landing import read_table


def reading_value(morning, evening):
    """Midpoint of the two readings rounded to 1 decimal, halves to even, on decimals."""
    mid = (morning.cast("decimal(20,10)") + evening.cast("decimal(20,10)")) / 2
    return round_half_even(mid, 1, 21)


def city_districts(lookup: DataFrame) -> DataFrame:
    """Each city's district: that of its lowest line_no row (cities matched exactly)."""
    return lookup.groupBy("city").agg(F.min_by("federal_district", "line_no").alias("district"))


def regional_deviation(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per matched city: mean temperature, district, deviation from the district mean.

    City means, district means of the rounded city means and the deviations are each
    rounded to 1 decimal with halves to even, from exact ratios.
    """
    values = (readings.filter(F.col("temp_morning").isNotNull() & F.col("temp_evening").isNotNull())
              .select("city", reading_value(F.col("temp_morning"), F.col("temp_evening")).alias("v")))
    per_city = (values.groupBy("city")
                .agg(F.sum(F.col("v") * 10).alias("tenths"), F.count(F.lit(1)).alias("n"))
                .select("city", ratio_half_even(F.col("tenths"), F.col("n") * 10, 1, 8).alias("avg_city_temp")))
    matched = per_city.join(city_districts(lookup), "city")
    w = Window.partitionBy("district")
    district_mean = ratio_half_even(F.sum(F.col("avg_city_temp") * 10).over(w), F.count(F.lit(1)).over(w) * 10, 1, 8)
    out = matched.withColumn("avg_district_temp", district_mean)
    return out.select(
        "city", "avg_city_temp", "district",
        (F.col("avg_city_temp") - F.col("avg_district_temp")).cast("decimal(8,1)").alias("city_temp_deviation"),
        "avg_district_temp")


def write_csv_report(report: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write a small report as one UTF-8 CSV file with a header, rows in ``order_by`` order."""
    if order_by:
        report = report.orderBy(*order_by)
    (report.coalesce(1).write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .csv(path))


def observation_dates(readings: DataFrame) -> DataFrame:
    """Each distinct non-NULL observation text with the date it states (or NULL)."""
    texts = readings.select("observed_on").filter(F.col("observed_on").isNotNull()).distinct()
    return texts.select("observed_on", weekday_date(F.col("observed_on")).alias("observed_date"))


# ---- jobs ---------------------------------------------------------------------------------

def regional_deviation_job(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    """Compute the report, write it as one CSV, and return it."""
    report = regional_deviation(read_table(spark, folder, "weather_readings"),
                                read_table(spark, folder, "city_districts"))
    write_csv_report(report, report_path or work_path(spark, "regional_deviation_csv"), ["district", "city"])
    return report


def parse_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return observation_dates(read_table(spark, folder, "weather_readings"))


# ---- the same results as DuckDB statements (used by tests) ----------------------------

_CITY = f"""v AS (SELECT city, round_even((CAST(temp_morning AS DECIMAL(20,10)) + CAST(temp_evening AS DECIMAL(20,10)))
    * CAST(0.5 AS DECIMAL(2,1)), 1) AS v FROM weather_readings
    WHERE temp_morning IS NOT NULL AND temp_evening IS NOT NULL),
c AS (SELECT city, {sql_ratio_half_even("SUM(CAST(v * 10 AS BIGINT))", "COUNT(*) * 10", 1, 8)} AS m FROM v GROUP BY city),
d AS (SELECT city, arg_min(federal_district, line_no) AS district FROM city_districts GROUP BY city),
cd AS (SELECT c.city, c.m, d.district FROM c JOIN d ON c.city = d.city),
dm AS (SELECT district, {sql_ratio_half_even("SUM(CAST(m * 10 AS BIGINT))", "COUNT(*) * 10", 1, 8)} AS dmean
       FROM cd GROUP BY district)"""

REGIONAL_DEVIATION_SQL = f"""WITH {_CITY}
SELECT cd.city, cd.m AS avg_city_temp, cd.district, CAST(cd.m - dm.dmean AS DECIMAL(8,1)) AS city_temp_deviation,
       dm.dmean AS avg_district_temp
FROM cd JOIN dm ON cd.district = dm.district"""

_WD = "lower(regexp_extract(observed_on, '^([A-Za-z]+), ', 1)) IN ('monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday')"
_MONTH = ("list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', "
          "'september', 'october', 'november', 'december'], lower({g}))")

PARSE_DATES_SQL = f"""
SELECT observed_on, CASE
  WHEN NOT {_WD} THEN NULL
  WHEN regexp_matches(observed_on, '^[A-Za-z]+, [A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}$') THEN
    try_strptime(regexp_extract(observed_on, ', ([0-9]{{4}})$', 1) || '-' ||
      CAST({_MONTH.format(g="regexp_extract(observed_on, '^[A-Za-z]+, ([A-Za-z]+) ', 1)")} AS VARCHAR) || '-' ||
      regexp_extract(observed_on, ' ([0-9]{{1,2}}),', 1), '%Y-%m-%d')::DATE
  WHEN regexp_matches(observed_on, '^[A-Za-z]+, [0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{2}}$') THEN
    try_strptime(CAST(CASE WHEN CAST(regexp_extract(observed_on, '\\.([0-9]{{2}})$', 1) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
      + CAST(regexp_extract(observed_on, '\\.([0-9]{{2}})$', 1) AS INTEGER) AS VARCHAR) || '-' ||
      regexp_extract(observed_on, '\\.([0-9]{{1,2}})\\.', 1) || '-' ||
      regexp_extract(observed_on, ', ([0-9]{{1,2}})\\.', 1), '%Y-%m-%d')::DATE
  WHEN regexp_matches(observed_on, '^[A-Za-z]+, [0-9]{{1,2}} [A-Za-z]+ [0-9]{{4}}$') THEN
    try_strptime(regexp_extract(observed_on, ' ([0-9]{{4}})$', 1) || '-' ||
      CAST({_MONTH.format(g="regexp_extract(observed_on, '^[A-Za-z]+, [0-9]+ ([A-Za-z]+) ', 1)")} AS VARCHAR) || '-' ||
      regexp_extract(observed_on, ', ([0-9]{{1,2}}) ', 1), '%Y-%m-%d')::DATE
  END AS observed_date
FROM (SELECT DISTINCT observed_on FROM weather_readings WHERE observed_on IS NOT NULL)"""

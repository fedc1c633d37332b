"""Regional temperature deviation and its CSV report."""

import csv
import glob
from decimal import Decimal

from millrace.plans import weather
from millrace.sources.landing import LANDING_SCHEMAS


def test_deviation_example(spark, scratch):
    means = [-0.3, 0.2, 0.3, -3.1, 1.2]
    readings = spark.createDataFrame([(f"c{i}", None, m, m) for i, m in enumerate(means)] + [("c0", None, None, 1.0)],
                                     LANDING_SCHEMAS["weather_readings"])
    lookup = spark.createDataFrame([(i + 1, "D", f"c{i}") for i in range(5)] + [(99, "Other", "c0")],
                                   LANDING_SCHEMAS["city_districts"])
    report = weather.regional_deviation(readings, lookup)
    got = {r["city"]: (r["avg_city_temp"], r["district"], r["city_temp_deviation"], r["avg_district_temp"])
           for r in report.collect()}
    assert [got[f"c{i}"][2] for i in range(5)] == [Decimal(x) for x in ["0.0", "0.5", "0.6", "-2.8", "1.5"]]
    assert {v[3] for v in got.values()} == {Decimal("-0.3")} and {v[1] for v in got.values()} == {"D"}
    weather.write_csv_report(report, f"{scratch}/report")
    files = glob.glob(f"{scratch}/report/*.csv")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["city", "avg_city_temp", "district", "city_temp_deviation", "avg_district_temp"] and len(rows) == 6


def test_district_mean_ties_go_to_even(spark):
    means = [-4.2, -4.3]
    readings = spark.createDataFrame([(f"c{i}", None, m, m) for i, m in enumerate(means)], LANDING_SCHEMAS["weather_readings"])
    lookup = spark.createDataFrame([(i, "D", f"c{i}") for i in range(2)], LANDING_SCHEMAS["city_districts"])
    assert {r["avg_district_temp"] for r in weather.regional_deviation(readings, lookup).collect()} == {Decimal("-4.2")}

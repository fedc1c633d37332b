"""CSV reads and writes under declared schemas."""

from millrace.sources.files import load_csv_folder, read_csv, write_csv
from millrace.sources.landing import LANDING_SCHEMAS, read_table


def test_csv_round_trip_keeps_values(spark, small_dir, scratch):
    for name, sep in [("shop_orders", ";"), ("customer_feedback", ",")]:
        table = read_table(spark, small_dir, name)
        write_csv(table, f"{scratch}/{name}", sep=sep, single_file=False)
        back = read_csv(spark, f"{scratch}/{name}", LANDING_SCHEMAS[name], sep=sep)
        # Empty strings and NULL are one value in CSV; compare with both sides mapped to NULL.
        def blank_to_null(df):
            from pyspark.sql import functions as F
            return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                               if t == "string" else F.col(c) for c, t in df.dtypes])
        assert blank_to_null(back).exceptAll(blank_to_null(table)).count() == 0
        assert back.count() == table.count()


def test_csv_folder_by_stem(spark, small_dir, scratch):
    import glob
    import os
    import shutil
    write_csv(read_table(spark, small_dir, "city_districts"), f"{scratch}/parts")
    os.makedirs(f"{scratch}/landing")
    shutil.copy(glob.glob(f"{scratch}/parts/*.csv")[0], f"{scratch}/landing/city_districts.csv")
    tables = load_csv_folder(spark, f"{scratch}/landing", LANDING_SCHEMAS)
    assert list(tables) == ["city_districts"] and tables["city_districts"].count() == 93

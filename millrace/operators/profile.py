"""Column profile of tables: type, position, row count and non-null count.

One aggregation pass per table counts the rows and every column's non-NULL values;
the wide result is unpivoted with ``stack`` into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(name: str, df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    stack = ", ".join(f"'{f.name}', {i + 1}, '{f.dataType.simpleString()}', c{i}"
                      for i, f in enumerate(fields))
    return counts.selectExpr(
        f"'{name}' AS table_name",
        f"stack({len(fields)}, {stack}) AS (column_name, position, data_type, non_null_count)",
        "_rows AS row_count",
    ).select("table_name", "column_name", F.col("position").cast("int"), "data_type",
             F.col("row_count").cast("bigint"), F.col("non_null_count").cast("bigint"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [profile_table(name, df) for name, df in sorted(tables.items())]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

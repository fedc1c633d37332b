"""Delimited text files: declared-schema CSV reads, folder loads, one-file CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Read CSV text as it stands: doubled quotes, plain backslashes, outer spaces, NULL (an unquoted empty
#: field) apart from the empty text. The value for NULL is one that no text field holds.
CSV_AS_WRITTEN = {"quote": '"', "escape": '"', "nullValue": "\u0000NULL\u0000", "emptyValue": "",
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                  "dateFormat": "yyyy-MM-dd", "maxCharsPerColumn": "-1"}


def read_csv(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",", header: bool = True,
             date_format: str | None = None, timestamp_format: str | None = None, exact: bool = False) -> DataFrame:
    """Read CSV text (UTF-8) under a declared schema; without one, types are inferred,
    which costs an extra pass over the files.  ``exact`` keeps every text as written, line
    breaks inside quotes included; each file is then read by one task."""
    reader = spark.read.option("header", header).option("sep", sep).option("encoding", "UTF-8")
    if exact:
        reader = reader.options(**CSV_AS_WRITTEN).option("multiLine", True)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def load_csv_folder(spark: SparkSession, folder: str, schemas: dict[str, str], sep: str = ",",
                    register: bool = True) -> dict[str, DataFrame]:
    """Each ``<stem>.csv`` under ``folder`` with a declared schema, as a table named by its stem."""
    from millrace.sources.stores import list_table_files
    tables = {}
    for stem, path in list_table_files(spark, folder, suffix=".csv"):
        if stem in schemas:
            tables[stem] = read_csv(spark, path, schemas[stem], sep)
            if register:
                tables[stem].createOrReplaceTempView(stem)
    return tables


def write_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False, exact: bool = False) -> None:
    """Write with a header in UTF-8; ``single_file`` gathers a small report into one file and
    ``exact`` writes texts so that ``read_csv`` with ``exact`` returns them unchanged."""
    out = df.coalesce(1) if single_file else df
    kept = {**CSV_AS_WRITTEN, "nullValue": "", "emptyValue": '""', "quoteAll": "false"} if exact else {}
    (out.write.options(**kept).mode("overwrite").option("header", True).option("sep", sep).option("encoding", "UTF-8")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))

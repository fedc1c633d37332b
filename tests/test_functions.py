"""Column functions on small hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F
from millrace.functions.numeric import ratio_half_even, ratio_half_up


def _one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def _collapse_by_hand(text):
    """Plain-Python statement of the repeat rule, for comparison on small inputs."""
    import re
    words = list(re.finditer(r"[^\W\d_]+", text))
    out, pos, i = [], 0, 0
    while i < len(words):
        j = i
        while (j + 1 < len(words) and words[j + 1].group().lower() == words[i].group().lower()
               and text[words[j].end():words[j + 1].start()].strip() == ""
               and text[words[j].end():words[j + 1].start()] != ""):
            j += 1
        if j > i:
            out.append(text[pos:words[i].end()])
            pos = words[j].end()
        i = j + 1
    out.append(text[pos:])
    return "".join(out)


def test_ratio_rounding_ties(spark):
    df = spark.createDataFrame([(15, 100), (25, 100), (-425, 100), (7, 3), (-15, 100)], "n long, d long")
    even = [str(r[0]) for r in df.select(ratio_half_even(F.col("n"), F.col("d"), 1, 8)).collect()]
    up = [str(r[0]) for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 1, 8)).collect()]
    assert even == ["0.2", "0.2", "-4.2", "2.3", "-0.2"]
    assert up == ["0.2", "0.3", "-4.3", "2.3", "-0.2"]

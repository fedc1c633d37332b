"""Items that often come together, of any number, with exact counts.

Every basket is written in the order of falling frequency. All sets whose rarest item is x then lie in the
parts of baskets before x, so each item's sets are found in a task of its own, from those parts alone. Equal
parts are counted before they are dealt out: an item in a third of all baskets stands near the front, where
few different parts are possible, and makes little work.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST = 10   # baskets that hold a set


def grow(parts: Iterable[tuple[tuple, int]], found: tuple, least: int) -> Iterator[tuple[tuple, int]]:
    """All sets of ``found`` and items of ``parts`` (item tuples with their numbers of baskets) that are frequent."""
    parts, counts = list(parts), Counter()
    for items, n in parts:
        for x in items:
            counts[x] += n
    for x, n in counts.items():
        if n < least:
            continue
        yield (x, *found), n
        before: Counter = Counter()
        for items, k in parts:
            if x in items and (head := tuple(y for y in items[:items.index(x)] if counts[y] >= least)):
                before[head] += k
        yield from grow(before.items(), (x, *found), least)


def frequent_sets(lines: DataFrame, basket: str, item: str, least: int = LEAST) -> DataFrame:
    """Every set of two or more items that ``least`` baskets or more contain: items (ascending) and baskets.

    Repeated items of a basket count once; rows without a basket or item are left out. One basket's items are
    in a task's memory together.
    """
    held = lines.select(F.col(basket).alias("basket"), F.col(item).cast("bigint").alias("item")).dropna().distinct()
    often = held.groupBy("item").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    baskets = held.join(often, "item").groupBy("basket").agg(
        F.transform(F.sort_array(F.collect_list(F.struct(-F.col("n"), "item"))), lambda x: x["item"]).alias("items"))
    parts = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("n")).select(
        "n", "items", F.posexplode("items").alias("at", "last")).filter("at > 0").groupBy(
        "last", F.slice("items", F.lit(1), F.col("at")).alias("items")).agg(F.sum("n").alias("n"))

    def sets_of(rows: pd.DataFrame) -> pd.DataFrame:
        last = int(rows["last"].iloc[0])
        found = [(sorted(items), n) for items, n in grow(zip(map(tuple, rows["items"]), rows["n"]), (last,), least)]
        return pd.DataFrame(found, columns=["items", "baskets"])

    return parts.groupBy("last").applyInPandas(sets_of, "items array<bigint>, baskets bigint")

"""Find records of one person without labelled examples and without comparing all pairs.

How much an agreement says is learnt from all pairs at once. For every set of fields, the sizes of the groups
that agree in it tell how many pairs do; from these counts follows how many pairs agree in exactly which
fields. Expectation maximisation then splits the few patterns into pairs of one person and chance ones.

An agreement weighs more the rarer its value. All pairs that agree in the same values weigh the same, so a
group is linked, or not, as a whole: a frequent name costs one row, not all its pairs.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import ensure_checkpoint_dir

ROUNDS = 200
WHITE_SPACE = " \t\n\x0b\x0c\r"


def smallest_linked(members: DataFrame) -> DataFrame:
    """The smallest id that each id reaches over shared links (columns id and link), as id and root.

    Every round goes on from the roots of roots, so long chains take few rounds.
    """
    ensure_checkpoint_dir(members.sparkSession)
    members = members.distinct().checkpoint()
    roots = members.select("id", F.col("id").alias("root")).distinct()
    total, before = F.sum(F.col("root").cast("decimal(38,0)")), None
    while (now := roots.agg(total).first()[0]) != before:
        least = members.join(roots, "id").groupBy("link").agg(F.min("root").alias("root"))
        reached = members.join(least, "link").groupBy("id").agg(F.min("root").alias("root")).checkpoint()
        further = reached.select(F.col("id").alias("root"), F.col("root").alias("further"))
        roots, before = reached.join(further, "root").select("id", F.col("further").alias("root")).checkpoint(), now
    return roots


def exact_patterns(agreeing: dict[frozenset, int], fields: list[str], pairs: int) -> dict[frozenset, int]:
    """How many pairs agree in exactly these fields, from how many agree in at least them."""
    subsets = [frozenset(s) for k in range(len(fields) + 1) for s in combinations(fields, k)]
    exact: dict[frozenset, int] = {}
    for s in reversed(subsets):
        total = agreeing.get(s, 0) if s else pairs
        exact[s] = total - sum(n for t, n in exact.items() if s < t)
    return exact


def learn_weights(patterns: dict[frozenset, int], fields: list[str], rows: int) -> tuple[float, dict[str, float], dict[str, float]]:
    """The share of pairs that are one person, and how often such pairs and others agree in each field."""
    sets = list(patterns)
    agree = np.array([[f in s for f in fields] for s in sets], float)
    n = np.array([float(patterns[s]) for s in sets])
    same, m = 1 / rows, np.full(len(fields), 0.9)
    u = np.clip(n @ agree / n.sum(), 1e-12, 0.5)
    for _ in range(ROUNDS):
        one = same * np.prod(np.where(agree > 0, m, 1 - m), axis=1)
        two = (1 - same) * np.prod(np.where(agree > 0, u, 1 - u), axis=1)
        part = n * one / (one + two)
        same = min(max(part.sum() / n.sum(), 1e-300), 0.5)
        m = np.clip(part @ agree / max(part.sum(), 1e-300), 0.001, 0.999)
        u = np.clip((n - part) @ agree / (n - part).sum(), 1e-12, 0.999)
    return same, dict(zip(fields, m)), dict(zip(fields, u))


def link_records(records: DataFrame, key: str, always: str, fields: list[str], certainty: float = 0.5) -> DataFrame:
    """``key`` of every record with ``root``, the smallest key among the records of the same person.

    Records that agree in ``always`` are linked. Others need to agree in two of the other ``fields`` at least, and
    learnt weights must make them one person with more than ``certainty``. Values are compared without regard to
    case and outer white space; missing and empty ones agree with nothing. Learning takes it that different people
    agree in one field by chance, whether or not they agree in another.
    """
    ensure_checkpoint_dir(records.sparkSession)
    every = [always, *fields]
    plain = {f: F.nullif(F.lower(F.btrim(f, F.lit(WHITE_SPACE))), F.lit("")) for f in every}
    known = records.select(F.col(key).alias("id"), *(c.alias(f) for f, c in plain.items())).checkpoint()
    rows = known.count()
    subsets = [s for k in range(1, len(every) + 1) for s in combinations(every, k)]
    # One row for every set of fields that a record has values in.
    whole = lambda s: F.when(~F.greatest(F.lit(False), *(F.isnull(f) for f in s)), F.to_json(F.struct(*s)))
    spread = known.select("id", F.explode(F.array(*(
        F.struct(F.lit(i).alias("fields"), whole(s).alias("link")) for i, s in enumerate(subsets)))).alias("g")).select(
        "id", "g.*").filter("link IS NOT NULL")
    groups = spread.groupBy("fields", "link").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").checkpoint()
    pairs = (F.col("n").cast("decimal(20,0)") * (F.col("n") - 1)) / 2
    counts = {subsets[r["fields"]]: r for r in groups.groupBy("fields").agg(
        F.sum(pairs).cast("decimal(38,0)").alias("pairs"),
        (F.sum(pairs * (F.col("n") - 1)) / F.sum(pairs)).cast("double").alias("others")).collect()}
    agreeing = {frozenset(s): int(r["pairs"]) for s, r in counts.items()}
    patterns = exact_patterns(agreeing, every, rows * (rows - 1) // 2)
    same, m, u = learn_weights(patterns, every, rows) if rows > 1 else (0.5, dict.fromkeys(every, 0.5), dict.fromkeys(every, 0.5))

    shared = groups.filter(F.col("fields") == subsets.index((always,))).select("fields", "link")
    for s in (s for s in counts if len(s) > 1 and always not in s):
        against = sum(math.log((1 - m[f]) / (1 - u[f])) for f in every if f not in s)
        found = groups.filter(F.col("fields") == subsets.index(s)).withColumn(
            "weight", F.lit(math.log(same / (1 - same)) + against))
        for f in s:
            # Chance agreement in a value goes by how many others have it, and is u on average.
            often = F.lit(u[f] / counts[f,]["others"]) * (F.col("n") - 1)
            value = groups.filter(F.col("fields") == subsets.index((f,))).select(
                F.col("link").alias("of"), F.log(F.lit(m[f]) / often).alias("says"))
            own = F.to_json(F.struct(F.get_json_object("link", f"$.{f}").alias(f)))
            found = found.join(value, own == F.col("of")).withColumn("weight", F.col("weight") + F.col("says")).drop("of", "says")
        shared = shared.union(found.filter(F.col("weight") > math.log(certainty / (1 - certainty))).select("fields", "link"))
    linked = smallest_linked(spread.join(shared, ["fields", "link"]).select("id", "link"))
    return known.select("id").join(linked, "id", "left").select(F.col("id").alias(key), F.coalesce("root", "id").alias("root"))

"""URL verdicts from rules, and from path templates learnt per host.

Rules allow or block a host with its subdomains, or a path on it. The pages they cover label the rest, and
so do hosts named after goods that only spam sells. From these labels a verdict is learnt for the others: per host, paths form a tree whose variable segments become wildcards. Branches of a node that are
blocked about as often as the others are merged into the wildcard as well. A template is rejected
if the labelled pages it covers were nearly all blocked, smoothed by the host's and the overall share.
All of it is DataFrame expressions over counts, so a host of any size is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import ensure_checkpoint_dir

#: (verdict, host and path prefix); a rule holds for all subdomains of its host.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

#: Words of a host that count as a blocked label where no rule fits.
SPAM_WORDS = ("bets", "casino", "pills", "porn", "viagra")

DEPTH = 4             # segments that make a template; what lies deeper is one more, variable one
VARIABLE = r"\d|%|^.{24,}$|^$"
SUPPORT = 20          # labelled pages that a branch needs to stay on its own
Z = 3.0               # standard errors by which it must differ from its siblings
PRIOR = 5.0           # weight of the share above a node, in pages
REJECTED = 0.8        # smoothed share of blocked pages


def url_host(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ?, # or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct (verdict, rule), or null."""
    tried = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        at = rule.index("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + rule[:at])) & F.startswith(path, F.lit(rule[at:]))
        tried = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(tried)
    return tried


def _segments(path: Column, depth: int) -> Column:
    """The path's segments with the variable ones as *; all that lies below ``depth`` is one **."""
    parts = F.split(F.regexp_replace(path, "^/|/$", ""), "/")
    shown = F.transform(F.slice(parts, 1, depth), lambda p: F.when(p.rlike(VARIABLE), F.lit("*")).otherwise(p))
    return F.when(F.size(parts) > depth, F.concat(shown, F.array(F.lit("**")))).otherwise(shown)


def _grow(leaves: DataFrame, level: int) -> DataFrame:
    """Extend every leaf's template by its next segment, or by a wildcard where branches are merged."""
    leaves = leaves.withColumn("step", F.get("segments", F.lit(level)))
    sums = [F.sum(n).alias(n) for n in ("labelled", "blocked")]
    children = leaves.filter("step is not null").groupBy("host", "template", "step").agg(*sums)
    nodes = children.groupBy("host", "template").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    rest, rest_blocked = F.col("all_labelled") - F.col("labelled"), F.col("all_blocked") - F.col("blocked")
    own, other = (F.col("blocked") + 0.5) / (F.col("labelled") + 1), (rest_blocked + 0.5) / (rest + 1)
    error = F.sqrt(own * (1 - own) / (F.col("labelled") + 1) + other * (1 - other) / (rest + 1))
    apart = (F.col("labelled") >= SUPPORT) & ((rest == 0) | (F.abs(own - other) > Z * error))
    kept = children.join(nodes, ["host", "template"]).filter(apart).select("host", "template", "step", F.lit(True).alias("apart"))
    grown = F.when(F.col("step").isNull(), F.col("template")).otherwise(
        F.concat("template", F.lit("/"), F.when(F.col("apart"), F.col("step")).otherwise(F.lit("*"))))
    return leaves.join(kept, ["host", "template", "step"], "left").withColumn("template", grown).drop("step", "apart")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, id_col: str = "page_id",
               url_col: str = "url", spam_words: tuple[str, ...] = SPAM_WORDS, depth: int = DEPTH) -> DataFrame:
    """A verdict for every URL.

    Returns one row per row of ``pages``: the id column, host, path, rule (the longest that fits, else
    null), verdict (allow or block), template and blocked_share (of its template, smoothed). Where no rule
    fits, the verdict is the template's: blocked if nearly all of its labelled pages are, by rules or because
    ``spam_words`` stand in their host between dots and hyphens. A null URL or one without :// has an empty host and path, which no rule fits. Other
    columns, such as the page itself, are not read.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    url = F.col(url_col)
    parsed = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    parsed = parsed.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "segments", _segments(F.col("path"), depth))
    spam = F.col("host").rlike(rf"(^|[.-])({'|'.join(spam_words)})([.-]|$)") if spam_words else F.lit(False)
    label = F.coalesce("match.verdict", F.when(spam, F.lit("block")))
    leaves = parsed.groupBy("host", "segments").agg(
        F.count(label).alias("labelled"), F.count_if(label == "block").alias("blocked")).withColumn(
        "template", F.lit("")).checkpoint()
    for level in range(depth + 1):
        leaves = _grow(leaves, level).checkpoint()

    total = leaves.agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b")).first()
    overall = (total["b"] or 0) / max(1, total["n"] or 0)

    def shares(above: Column) -> Column:
        return (F.sum("blocked") + PRIOR * above) / (F.sum("labelled") + PRIOR)

    hosts = leaves.groupBy("host").agg(shares(F.lit(overall)).alias("above"))
    judged = leaves.join(hosts, "host").groupBy("host", "template").agg(shares(F.max("above")).alias("blocked_share"))
    found = leaves.select("host", "segments", "template").join(judged, ["host", "template"])
    verdict = F.coalesce("match.verdict", F.when(F.col("blocked_share") >= REJECTED, "block").otherwise("allow"))
    return parsed.join(found, ["host", "segments"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"),
        "template", "blocked_share")


def judge_urls_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on all pages of a landing folder."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))

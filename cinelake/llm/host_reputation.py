"""Judging urls by rules and by the reputation of their hosts.

A host's share of bad pages is estimated from labelled pages. A host with few
labels says little, so its share is drawn towards that of its registered
domain, the domain's towards that of its suffix, and the suffix's towards the
overall share. At each level the pull is that of a beta prior whose weight
comes from the data: the less the groups of a level differ beyond chance, the
stronger the prior. A page is blocked when the share of bad pages on its host
surely exceeds the limit, that is when a lower bound of the posterior does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.workspace import ensure_checkpoint_dir

LIMIT = 0.5
Z = 1.645
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    rest = F.when(F.instr(text, "://") > 0, F.expr(f"substring(coalesce(cast(`{url}` as string), ''), instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[tuple[str, str]], column: int) -> Column:
    """Part ``column`` (0: rule, 1: verdict) of the longest rule that fits ``host`` and ``path``; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        host, slash, path = rule[0].partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule[column])).otherwise(found)
    return found


def _posterior(groups: DataFrame, mean: float | None = None) -> DataFrame:
    """Add the share drawn towards ``prior`` and its bound; groups have n and bad.

    The prior's weight is found by the method of moments: chance alone gives a
    mean squared distance of share*(1-share)/n from the prior's share, and the
    surplus shows how far the groups really lie apart.
    """
    p = F.col("prior")
    spread = F.pow(F.col("bad") - F.col("n") * p, 2) / (F.col("n") * p * (1 - p))
    seen = groups.where("n > 0 AND prior > 0 AND prior < 1")
    surplus, more = seen.agg(F.sum(spread - 1), F.sum(F.col("n") - 1)).first()
    within = min(max((surplus or 0.0) / more if more else 0.0, 0.001), 0.999)
    weight = 1 / within - 1
    a, b = F.col("bad") + weight * p, F.col("n") - F.col("bad") + weight * (1 - p)
    share = a / (a + b)
    return groups.withColumn("share", share).withColumn("bound", share - Z * F.sqrt(share * (1 - share) / (a + b + 1)))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, n, bad, share, bound) from (host, n, bad): labelled pages of each host, and bad ones.

    The suffix is the part after the last dot, and the registered domain has
    one part more. Hosts without labelled pages take their domain's share.
    """
    ensure_checkpoint_dir(outcomes.sparkSession)
    named = outcomes.withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("domain", F.substring_index("host", ".", -2)).checkpoint()
    n, bad = named.agg(F.sum("n"), F.sum("bad")).first()
    share = (bad + 1) / (n + 2) if n else 0.0
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    suffixes = _posterior(named.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(share)))
    above = suffixes.select("suffix", F.col("share").alias("prior"))
    domains = _posterior(named.groupBy("suffix", "domain").agg(*sums).join(above, "suffix"))
    above = domains.select("domain", F.col("share").alias("prior"))
    return _posterior(named.join(above, "domain")).select("host", "n", "bad", "share", "bound")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]] = RULES, limit: float = LIMIT) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every row of ``pages``.

    ``labels`` has page_id and bad (0 or 1; the larger counts if one page has
    both). A null url has an empty host, which is judged like any other.
    """
    host, path = host_and_path()
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    marks = labels.where("page_id IS NOT NULL AND bad IS NOT NULL").groupBy("page_id").agg(F.max("bad").cast("long").alias("bad"))
    outcomes = urls.join(marks, "page_id", "left").groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    known = host_reputation(outcomes).select("host", "share", "bound")
    own = F.when(F.col("bound") > limit, "block").otherwise("allow")
    return urls.join(known, "host", "left").select(
        "page_id", "host", "path", matching_rule(rules, 0).alias("rule"), F.coalesce(matching_rule(rules, 1), own).alias("verdict"), "share", "bound"
    )


def host_reputation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's url; a page is bad if its label says low quality or toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad")))

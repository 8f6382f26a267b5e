"""Judging pages by their address: curated rules first, then the reputation of the host.

A host's reputation is the share of good pages among those of it that were
judged.  Few hosts have enough judged pages for a share of their own, so each
share is drawn towards that of the registered domain, which is drawn towards that of
the suffix, and that towards the overall share.  How strongly is read off the
data: the more the units of a level differ beyond chance, the less they are
drawn together (a beta-binomial model, fitted by moments).  A host is blocked
when even the upper bound of its share is too low.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import html_text, quality
from contrail.llm.store import stored, table

MIN_GOOD = 0.5
DEVIATIONS = 1.645
HOT_HOSTS = 1_000
LEAST_SPREAD, MOST_SPREAD = 1e-4, 0.5


class Rule(NamedTuple):
    """Applies to a host and its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    found = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest_first
    ]
    return F.coalesce(F.lit(None).cast("struct<rule: string, verdict: string>"), *found)


def _drawn_together(units: DataFrame) -> DataFrame:
    """``units(n, k, prior)`` with the strength of the prior, in judged pages, and the share after it.

    Under a beta-binomial model, the squared distance of ``k`` from ``n * prior``
    exceeds its binomial value by the factor ``1 + (n - 1) * spread``.
    """
    chance = F.col("n") * F.col("prior") * (1 - F.col("prior"))
    beyond = F.when(F.col("n") > 1, (F.col("k") - F.col("n") * F.col("prior")) ** 2 / chance - 1)
    spread = units.agg(F.try_divide(F.sum(beyond), F.sum(F.when(F.col("n") > 1, F.col("n") - 1)))).first()[0]
    strength = 1 / min(max(spread if spread is not None else LEAST_SPREAD, LEAST_SPREAD), MOST_SPREAD) - 1
    pages = F.col("n") + strength
    return units.withColumn("strength", F.lit(strength)).withColumn("share", (F.col("k") + strength * F.col("prior")) / pages)


def reputations(hosts: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """``hosts(host, n, k)`` with the expected share of good pages and its upper bound.

    ``n`` pages of the host were judged, ``k`` of them good.  The registered domain is taken to be
    the last two labels of the host, the suffix the last one.  Hosts without
    judged pages have the share of their domain.
    """
    name = F.regexp_replace("host", r"^.*@|:\d*$", "")
    units = hosts.withColumn("domain", F.substring_index(name, ".", -2)).withColumn("suffix", F.substring_index(name, ".", -1))
    n, k = units.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("k"), F.lit(0))).first()
    suffixes = units.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k")).withColumn("prior", F.lit((k + 1) / (n + 2)))
    suffixes = _drawn_together(suffixes).select("suffix", F.col("share").alias("prior"))
    domains = units.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    domains = _drawn_together(domains.join(suffixes, "suffix")).select("domain", F.col("share").alias("prior"))
    found = _drawn_together(units.join(domains, "domain"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + F.col("strength") + 1))
    return found.select("host", "n", "share", F.least(F.lit(1.0), F.col("share") + deviations * deviation).alias("bound"))


def judged(pages: DataFrame, rules: tuple[Rule, ...] = (), min_good: float = MIN_GOOD, id_col: str = "page_id") -> DataFrame:
    """``(id_col, host, path, rule, verdict, good_share, good_bound)`` for every row of ``pages(id_col, url, good)``.

    ``good`` is 1 or 0 for pages that were judged and NULL for others.  URLs that are NULL or without ``://`` have
    an empty host, which has a reputation like any other.  Repeated rows count as often as they occur.
    """
    host, path = address(F.col("url"))
    given = stored(pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col("good").cast("double").alias("good")), "addresses")
    counted = given.groupBy("host").agg(F.count("*").alias("pages"), F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0.0)).alias("k"))
    hosts = stored(counted, "hosts")
    known = stored(reputations(hosts).join(hosts.select("host", "pages"), "host"), "reputations")
    # at most HOT_HOSTS hosts can have this share of all pages; they are sent to the pages instead of the pages to them
    total = hosts.agg(F.sum("pages")).first()[0] or 0
    standing = F.struct("share", "bound")
    hot = known.where(F.col("pages") * HOT_HOSTS > total).select("host", standing.alias("hot"))
    others = known.where(F.col("pages") * HOT_HOSTS <= total).select(F.struct(F.lit(0).alias("part"), "host").alias("key"), standing.alias("other"))
    rows = given.join(F.broadcast(hot), "host", "left")
    # rows that are settled match nothing, and are spread over all tasks
    settled = F.struct((F.pmod(F.xxhash64("id", "path"), F.lit(1 << 20)) + 1).cast("int").alias("part"), F.lit("").alias("host"))
    open_ = F.struct(F.lit(0).alias("part"), "host")
    rows = rows.withColumn("key", F.when(F.col("hot").isNotNull(), settled).otherwise(open_)).join(others, "key", "left")
    found, own = F.coalesce("hot", "other"), matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(found["bound"] < min_good, "block").otherwise("allow")
    return rows.select(
        F.col("id").alias(id_col), "host", "path", own["rule"].alias("rule"), F.coalesce(own["verdict"], by_host).alias("verdict"),
        found["share"].alias("good_share"), found["bound"].alias("good_bound"),
    )


def with_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(page_id, url, good)`` of every page: whether its main text passes the quality model that labelled documents teach."""
    page = F.struct(F.lit("page").alias("kind"), F.col("page_id").alias("number"), F.coalesce("url", F.lit("")).alias("url"))
    doc = F.struct(F.lit("document").alias("kind"), F.col("doc_id").alias("number"), F.lit("").alias("url"))
    # as many documents as the model learns from at most, so few that their ids go to all tasks
    n = max(labels.count(), 1)
    known = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < quality.MOST_LABELLED).select("doc_id")
    taught = docs.join(F.broadcast(known), "doc_id", "left_semi").select(doc.alias("id"), "text")
    texts = html_text.extracted(pages).select(page.alias("id"), "text").unionByName(taught)
    scores = quality.scored(texts, labels.select(doc.alias("id"), "quality"), "id")
    return scores.where(F.col("id.kind") == "page").select(F.col("id.number").alias("page_id"), "id.url", F.col("predicted").alias("good"))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on the address of every page."""
    pages = with_outcomes(*(table(spark, tables, name) for name in ("pages", "documents", "labels")))
    return judged(pages, RULES)

"""Judge URLs by fixed rules first and by the reputation of their host otherwise.

A host's reputation is the share of its pages that turn out good. Few pages say
little, so each host's share is shrunk towards that of its registered domain,
the domain's towards that of its suffix, and the suffix's towards that of all
pages. How strongly is estimated from how much the shares differ (empirical
Bayes with beta-binomial counts). A host is blocked only if its share is below
the wanted one with near certainty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.text import ascii_lower, broadcast_if_small
from tidewatch.llm.text import words as split_words
from tidewatch.sources.tables import ensure_checkpoint_dir, read_table

#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.nz", "co.jp", "ne.jp", "com.br", "com.ar", "com.mx", "co.in", "co.za", "com.tr", "com.cn")
#: A host is blocked if this share of good pages is above the upper bound of its reputation.
LEAST_GOOD = 0.5
#: Standard deviations between the posterior mean and its upper bound.
BOUND_WIDTH = 2.5
BROADCAST_HOSTS = 200_000
#: A page with fewer words of visible text counts as a bad outcome.
LEAST_PAGE_WORDS = 20


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct ``rule, verdict``; null if none does."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        choice = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(choice)
    return choice


def host_suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The suffix and the label before it."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def page_outcomes(pages: DataFrame) -> DataFrame:
    """``host, good``: whether a page's visible text has enough words, without scripts, styles and tags."""
    visible = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return pages.select(url_host(F.col("url")).alias("host"), (F.size(split_words(visible)) >= LEAST_PAGE_WORDS).cast("int").alias("good"))


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """``host, n, good, mean, upper`` from labelled pages ``host, good`` with ``good`` 0 or 1.

    ``mean`` is the posterior mean of the host's share of good pages and
    ``upper`` its upper bound. Null labels are left out. Pages are counted by
    host before anything is shuffled, and each level is counted from the one below.
    """
    hosts = outcomes.where("good is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    hosts = hosts.withColumns({"domain": registered_domain(F.col("host")), "suffix": host_suffix(F.col("host"))}).checkpoint()
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = suffixes.agg(F.coalesce(F.sum("good") / F.sum("n"), F.lit(0.5))).first()[0]

    level = _shrunk(suffixes.withColumn("prior", F.lit(overall)), "suffix")
    for frame, key, above in ((domains, "domain", "suffix"), (hosts, "host", "domain")):
        prior = level.select(above, F.col("mean").alias("prior"))
        level = _shrunk(frame.join(broadcast_if_small(prior, BROADCAST_HOSTS), above), key)
    variance = F.col("mean") * (1 - F.col("mean")) / (F.col("n") + F.col("strength") + 1)
    return level.select("host", "n", "good", "mean", F.least(F.lit(1.0), F.col("mean") + BOUND_WIDTH * F.sqrt(variance)).alias("upper"))


def _shrunk(groups: DataFrame, key: str) -> DataFrame:
    """Posterior means of groups ``key, n, good`` around each one's ``prior``.

    The prior's strength, in pages, follows from the spread of the shares around
    their priors beyond what chance gives (method of moments), over all groups.
    """
    groups = groups.checkpoint()
    chance = F.col("prior") * (1 - F.col("prior"))
    beyond = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), 2) - chance)
    fit = groups.agg(beyond.alias("beyond"), F.sum(chance).alias("chance"), F.sum((F.col("n") - 1) * chance).alias("pairs")).first()
    # The correlation of two pages of a group; 0 means that groups don't differ.
    alike = min(max((fit["beyond"] or 0.0) / (fit["pairs"] or 1.0), 1e-4), 0.5)
    strength = F.lit(1 / alike - 1)
    return groups.withColumns({"mean": (F.col("good") + strength * F.col("prior")) / (F.col("n") + strength), "strength": strength})


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[UrlRule, ...] = RULES, least_good: float = LEAST_GOOD) -> DataFrame:
    """One row per row of ``pages``: ``page_id, host, path, rule, verdict, reputation, upper``.

    A fitting rule decides; else the host's reputation from ``outcomes``. Hosts
    without outcomes are allowed. URLs that are null or hold no ``://`` share the
    empty host.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    reputations = host_reputations(outcomes).select(F.col("host").alias("_host"), F.col("mean").alias("reputation"), "upper").checkpoint()
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = rows.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    judged = ruled.join(broadcast_if_small(reputations, BROADCAST_HOSTS), F.col("host") == F.col("_host"), "left")
    by_host = F.when(F.col("upper") < least_good, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", by_host).alias("verdict"), "reputation", "upper")


def run_url_reputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's URL; outcomes come from the visible text of all pages."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_urls(pages, page_outcomes(pages))

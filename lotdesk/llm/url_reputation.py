"""URL filter: explicit rules first, then an empirical-Bayes reputation of the host.

Labelled page outcomes are counted per host. A host's share of good pages is
shrunk towards its registered domain, the domain's towards its public suffix and
the suffix's towards all pages: at every level the parent's estimate is the mean
of a beta prior whose strength is fitted from how much the children differ. A
page is allowed when the lower posterior bound of its host's share of good pages
reaches ``min_good``. Everything is DataFrame expressions; only one row per host
is ever joined to the pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotdesk.llm.public_suffixes import suffix_rules
from lotdesk.llm.shared import stored


@dataclass(frozen=True)
class UrlRule:
    """``target`` is a host suffix, a slash and a path prefix, e.g. ``example.org/es/``."""

    target: str
    verdict: str

    @property
    def host(self) -> str:
        return self.target.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.target.partition("/")[2]


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits host (or a parent domain) and path start, as a struct or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.target)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.target).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _shrunk(children: DataFrame, parents: DataFrame, parent_key: str, default_strength: float = 10.0) -> DataFrame:
    """Add the posterior beta parameters of each child, its parent's mean being the prior mean.

    A parent's prior strength comes from the spread of its children's shares
    around its mean (method of moments), kept between 2 and 1000 pseudo-counts;
    parents with fewer than three labelled children use ``default_strength``.
    """
    rows = children.join(parents.select(parent_key, F.col("mean").alias("prior_mean")), parent_key)
    p, n = F.col("prior_mean"), F.col("n")
    expected = F.sum(F.when(n > 1, p * (1 - p) * (n - 1)))
    excess = F.sum(F.when(n > 1, n * F.pow(F.col("good") / n - p, 2) - p * (1 - p)))
    fitted = F.when(excess > 0, F.greatest(F.lit(2.0), F.least(F.lit(1000.0), expected / excess))).otherwise(1000.0)
    strengths = rows.groupBy(parent_key).agg(
        F.when(F.count(F.when(n > 1, 1)) < 3, F.lit(default_strength)).otherwise(fitted).alias("strength")
    )
    alpha = F.col("good") + p * F.col("strength")
    beta = n - F.col("good") + (1 - p) * F.col("strength")
    return rows.join(strengths, parent_key).select(
        *children.columns, alpha.alias("alpha"), beta.alias("beta"), (alpha / (alpha + beta)).alias("mean")
    )


def with_domain(hosts: DataFrame) -> DataFrame:
    """Add the registered domain and public suffix of each host; ``hosts`` has one row per host.

    The longest rule of the Public Suffix List decides, an exception before all
    others; without a rule the suffix is the last label. The domain has one more.
    An IP address is its own domain and suffix.
    """
    rules = suffix_rules()
    most = max(rule.count(".") + 1 for rule in rules)
    known = F.broadcast(hosts.sparkSession.range(1).select(F.explode(F.split(F.lit(" ".join(rules)), " ")).alias("rule")))
    labels = F.size(F.split("name", "[.]"))
    tails = []
    for n in range(2, most + 1):
        tail = F.substring_index("name", ".", -n)
        forms = (tail, F.concat(F.lit("*."), F.substring_index("name", ".", 1 - n)), F.concat(F.lit("!"), tail))
        tails += [F.when(labels >= n, form) for form in forms]
    columns = [c for c in hosts.columns if c != "host"]
    # An exception names a registered domain, so its suffix is one label shorter.
    excepted = F.col("rule").startswith("!")
    size = F.size(F.split("rule", "[.]")) - excepted.cast("int")
    return (
        hosts.withColumn("name", F.regexp_replace("host", r":\d*$", ""))
        .select("*", F.explode(F.array(*tails)).alias("tail")).join(known, F.col("tail") == F.col("rule"), "left")
        .groupBy("host").agg(*(F.first(c).alias(c) for c in columns), F.first("name").alias("name"), F.max(F.when(F.col("rule").isNotNull(), F.struct(excepted.alias("excepted"), size.alias("size")))).alias("best"))
        .withColumn("size", F.when(F.col("name").rlike(r"^(\d+(\.\d+){3}|\[.*\])$"), F.lit(4)).otherwise(F.coalesce("best.size", F.lit(1))))
        .select(*hosts.columns, F.expr("substring_index(name, '.', -1 - size)").alias("domain"), F.expr("substring_index(name, '.', -size)").alias("suffix"))
    )


def host_reputation(pages: DataFrame, outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """One row per host of ``pages`` (page_id, host): posterior mean and lower bound of its good share.

    ``outcomes`` holds ``page_id`` and ``good`` (0 or 1). Hosts without outcomes
    take their parent's estimate; without any outcome the prior mean is one half.
    The bound is the normal approximation ``z`` deviations below the mean.
    """
    # Counted once per host; the levels above are sums of these few rows.
    labelled = outcomes.where("good is not null").groupBy("page_id").agg(F.max("good").alias("good"))
    counted = (
        pages.select("page_id", "host").join(labelled, "page_id", "left")
        .groupBy("host").agg(F.sum(F.coalesce("good", F.lit(0))).cast("double").alias("good"), F.count("good").cast("double").alias("n"))
    )
    hosts = stored(with_domain(counted), "host_outcomes")
    total = lambda df, *keys: df.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    domains = total(hosts, "domain", "suffix")
    # One row per public suffix, so a window over all of them is small.
    every = Window.partitionBy()
    overall = (F.sum("good").over(every) + 1) / (F.sum("n").over(every) + 2)
    by_suffix = total(domains, "suffix").withColumn("overall", overall).withColumn("mean", (F.col("good") + 10 * F.col("overall")) / (F.col("n") + 10))
    by_domain = _shrunk(domains, by_suffix, "suffix")
    by_host = _shrunk(hosts.drop("suffix"), by_domain, "domain")
    a, b = F.col("alpha"), F.col("beta")
    deviation = F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
    return by_host.select("host", F.col("mean").alias("reputation"), F.greatest(F.lit(0.0), F.col("mean") - z * deviation).alias("bound"))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[UrlRule] = (), min_good: float = 0.5, z: float = 1.645
) -> DataFrame:
    """Verdict per page: page_id, host, path, rule, verdict, reputation, bound.

    A null address or one without ``://`` has an empty host and path and is
    judged like any other host. Repeated page ids keep one row each; other
    columns of ``pages`` are ignored.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = host_reputation(judged, outcomes.select("page_id", "good"), z)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bound") >= min_good, "allow").otherwise("block")
    return judged.join(known, "host", "left").withColumn("matched", rule).select(
        "page_id", "host", "path", F.col("matched.rule").alias("rule"),
        F.coalesce("matched.verdict", by_host).alias("verdict"), "reputation", "bound",
    )

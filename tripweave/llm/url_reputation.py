"""URL filtering by host reputation, learnt by empirical Bayes.

Most hosts have few labelled pages, so their raw share of good pages says little.  Each host's
share is shrunk towards its registered domain, the domain's towards its suffix, and the suffix's
towards the whole: at every level a beta distribution fitted to the groups below serves as prior
for their binomial outcomes.  A host is blocked only if even the upper posterior bound of its good
share is too low.  Explicit allow and block rules come first.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, functions as F

from tripweave.llm.frames import settled
from tripweave.session import cut_lineage

#: Public suffixes of two labels; every other suffix is the host's last label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in")
LEAST_GOOD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LEVELS = ("host", "domain", "suffix")


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Lower-cased host and path of a url; both empty for null and for text without ``://``."""
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, _URL, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, _URL, 2)


def matching_rule(host: F.Column, path: F.Column, rules: dict[str, str]) -> tuple[F.Column, F.Column]:
    """The longest rule ``host/path`` that fits, and its verdict; null if none does.

    A rule fits its host and all subdomains when the path starts with the rule's path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules.items(), key=lambda r: (len(r[0]), r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _registered_parts(host: F.Column) -> tuple[F.Column, F.Column]:
    name = F.regexp_replace(host, r":\d*$", "")
    last_two = F.substring_index(name, ".", -2)
    long = last_two.isin(*LONG_SUFFIXES)
    return (F.when(long, F.substring_index(name, ".", -3)).otherwise(last_two),
            F.when(long, last_two).otherwise(F.substring_index(name, ".", -1)))


def _prior_strength(groups: DataFrame, parent: F.Column) -> float:
    """Pseudo-pages a parent's share is worth, by the moments of its groups' shares."""
    share = F.col("good") / F.col("pages")
    spread = F.col("pages") * (share - parent) ** 2
    row = groups.filter("pages > 0").agg(F.count("*").alias("k"), F.sum("pages").alias("n"), F.sum(spread).alias("s"),
                                         F.avg(parent * (1 - parent)).alias("v")).first()
    if not row["k"] or not row["v"]:
        return 10.0
    within = row["k"] * row["v"]  # the spread that chance alone explains
    between = max((row["s"] - within) / max(row["n"] - row["k"], 1), 1e-3 * row["v"])
    return min(max(row["v"] / between - 1, 1.0), 1_000.0)


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per host of ``hosts``: labelled pages, posterior mean and upper bound of its good share.

    ``outcomes`` has a row per labelled page: host and ``good`` (boolean; null rows are ignored).
    Hosts without labelled pages take the estimate of their domain or suffix.
    """
    seen = outcomes.filter(F.col("good").isNotNull()).groupBy("host").agg(
        F.count("*").alias("pages"), F.sum(F.col("good").cast("int")).alias("good"))
    domain, suffix = _registered_parts(F.col("host"))
    table = cut_lineage(hosts.select("host").distinct().join(seen, "host", "left").select(
        "host", domain.alias("domain"), suffix.alias("suffix"), F.coalesce("pages", F.lit(0)).alias("pages"),
        F.coalesce("good", F.lit(0)).alias("good")))
    total = table.agg(F.sum("pages").alias("pages"), F.sum("good").alias("good")).first()
    overall = ((total["good"] or 0) + 1) / ((total["pages"] or 0) + 2)

    known = None
    for level in reversed(_LEVELS):
        keys = list(_LEVELS[_LEVELS.index(level):])
        groups = table.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("good").alias("good"))
        groups = groups.withColumn("parent", F.lit(overall)) if known is None else groups.join(known, keys[1:])
        groups = cut_lineage(groups)
        strength = _prior_strength(groups, F.col("parent"))
        a = F.col("good") + strength * F.col("parent")
        n = F.col("pages") + strength
        posterior = groups.select(*keys, "pages", (a / n).alias("mean"), n.alias("weight"))
        known = settled(posterior.select(*keys, F.col("mean").alias("parent")))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return posterior.select("host", "pages", "mean", (F.col("mean") + BOUND_DEVIATIONS * deviation).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Per page: id, host, path, the rule that applies (or null), verdict and the host's good share.

    Urls without a host are judged like a host of their own with an empty name.  Ids that repeat
    give a row each; an empty table gives an empty result.
    """
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("row_id"), host.alias("host"), path.alias("path"))
    known = settled(host_reputation(rows, outcomes).select("host", "mean", "upper"))
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    learnt = F.when(F.col("upper") < LEAST_GOOD_SHARE, "block").otherwise("allow")
    return rows.join(known, "host", "left").select(
        F.col("row_id").alias(id_col), "host", "path", rule.alias("rule"), F.coalesce(says, learnt).alias("verdict"),
        F.col("mean").alias("good_share"))

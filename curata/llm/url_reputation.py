"""URL filters: fixed rules by host and path, then the reputation of the host.

A host's reputation starts from its registered domain's, which starts from its suffix's, which
starts from all pages', so a host without labelled pages is judged by the levels above it. Each level is a beta distribution over the share of bad pages; how strongly
it holds its children back is estimated from how much they differ (empirical Bayes). A page is
blocked when even the lower bound of its host's share of bad pages is high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.heavy_keys import join_per_key
from curata.session import materialize

WIDE_SUFFIXES = ("example.com", "example.net", "example.org", "co.uk", "com.au", "co.jp", "github.io")
"""Suffixes of two labels under which domains are registered; elsewhere the last label is the suffix."""
MOST_BAD = 0.5
BOUND_SD = 1.64
"""The lower bound lies so many standard deviations below the mean: about 95 % certainty."""
STRENGTHS = (2.0, 200.0)
"""Least and most pages that a parent's reputation counts for."""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for a null one or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule, like ``example.net/en/``, that fits the host or a parent and begins the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda rule: (len(rule), rule)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, rule).otherwise(found)
    return found


def _levels(host: Column, wide: Sequence[str]) -> tuple[Column, Column]:
    """Registered domain and suffix of a host."""
    labels = F.split(host, r"\.")
    tail = F.substring_index(host, ".", -2)
    size = F.when(tail.isin(*wide), 2).otherwise(1)

    def last(n: Column) -> Column:
        return F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")

    return last(size + 1), last(size)


def _shrunk(groups: DataFrame, parent: Column, evidence: Column) -> DataFrame:
    """Add ``mean`` and ``strength`` of each group's share of bad pages, shrunk towards ``parent``.

    The parent counts for no more pages than its ``evidence`` has beside the group. Up to that it counts for as many pages as make the groups' spread around it likely: the method of
    moments over all groups with pages. That is one row, whatever the number of groups. A group
    without pages has its parent's mean, held as strongly as the parent counts.
    """
    rows = groups.withColumn("_parent", parent)
    share, spread = F.col("bad") / F.col("pages"), F.col("_parent") * (1 - F.col("_parent"))
    moments = rows.filter("pages > 0").agg(
        F.sum(F.col("pages") * (share - F.col("_parent")) ** 2).alias("between"),
        F.sum(spread).alias("chance"),
        F.sum(F.col("pages") * spread).alias("most"),
    ).first()
    between, chance, most = (value or 0.0 for value in moments)
    excess = between - chance
    weight = min(max((most - between) / excess, STRENGTHS[0]), STRENGTHS[1]) if excess > 0 else STRENGTHS[1]
    prior = F.least(F.lit(weight), F.greatest(evidence - F.col("pages"), F.lit(STRENGTHS[0])))
    total = F.col("pages") + prior
    return rows.withColumns({"mean": (F.col("bad") + prior * F.col("_parent")) / total, "strength": total}).drop("_parent")


def host_reputations(outcomes: DataFrame, wide: Sequence[str] = WIDE_SUFFIXES, others: DataFrame | None = None) -> DataFrame:
    """Reputation of each labelled host and of each ``host`` of ``others``: ``host``, ``pages``, ``mean`` share of bad pages and its ``lower`` bound.

    ``outcomes`` has ``host`` and ``bad`` (boolean); rows with a null in either are left out. A host
    without labelled pages (``pages`` is 0) has the reputation that its domain, or else its suffix, or
    else all pages lead to expect.
    """
    known = outcomes.filter(F.col("host").isNotNull() & F.col("bad").isNotNull())
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    marks = known.select("host", F.lit(1).alias("pages"), F.col("bad").cast("int").alias("bad"))
    if others is not None:
        marks = marks.unionByName(others.select("host", F.lit(0).alias("pages"), F.lit(0).alias("bad")))
    counted = marks.groupBy("host").agg(*sums)
    domain, suffix = _levels(F.col("host"), wide)
    hosts = materialize(counted.withColumns({"domain": domain, "suffix": suffix}), "judged-hosts")
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    pages, bad = suffixes.agg(*sums).first()
    overall = F.lit((bad + 1) / (pages + 2) if pages else 0.5)
    parent = [F.col("mean").alias("above"), F.col("strength").alias("evidence")]
    above = _shrunk(suffixes, overall, F.lit(pages or 0)).select("suffix", *parent)
    middle = _shrunk(domains.join(above, "suffix"), F.col("above"), F.col("evidence")).select("domain", *parent)
    judged = _shrunk(hosts.join(middle, "domain"), F.col("above"), F.col("evidence"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + 1))
    return judged.select("host", "pages", "mean", F.greatest(F.col("mean") - BOUND_SD * deviation, F.lit(0.0)).alias("lower"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, blocked: Sequence[str], allowed: Sequence[str], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every page.

    The longest matching rule decides. Without one, a page is blocked when the lower bound of its
    host's share of bad pages exceeds ``MOST_BAD``; for a host without labelled pages the levels above
    it give the bound. Null URLs and those without a host are allowed.
    """
    host, path = url_parts(F.col(f"`{url}`"))
    parts = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    sizes = materialize(parts.filter("host != ''").groupBy("host").agg(F.count(F.lit(1)).alias("_size")), "page-hosts")
    bounds = host_reputations(outcomes, others=sizes).select("host", F.col("lower").alias("_lower")).join(sizes, "host")
    judged = join_per_key(parts, bounds, "host", "_size", "path")
    rule = matching_rule(F.col("host"), F.col("path"), [*blocked, *allowed])
    by_rule = F.when(F.col("rule").isin(*allowed), "allow").when(F.col("rule").isNotNull(), "block")
    by_host = F.when(F.col("_lower") > MOST_BAD, "block").otherwise("allow")
    return judged.withColumn("rule", rule).withColumn("verdict", F.coalesce(by_rule, by_host)).drop("_size", "_lower")

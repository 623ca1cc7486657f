"""URL filter: explicit rules, then the reputation of the host.

Labelled pages give every host a number of good pages out of some. A host with
few labelled pages says little, so its rate is shrunk towards that of its
registered domain, the domain's towards its public suffix, and the suffix's
towards all pages. Each level has a beta prior whose strength is estimated from
how much the rates below it differ beyond chance (empirical Bayes). A host is
blocked when even the upper bound of its posterior rate is too low; a host
without labels is judged by its domain alone.

A NULL url, or one without ``://``, has an empty host and path. Pages are
counted by host before anything is joined, and repeated pages are judged row
by row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.scratch import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Second-level labels under which registries of two-letter suffixes sell names.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
#: Blocked if mean + BOUND standard deviations of the posterior is below LEAST_RATE.
BOUND = 1.645
LEAST_RATE = 0.5


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (after the first ``://``, A-Z lower-cased) and ``path`` (up to ``?`` or ``#``)."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    return pages.select(
        "*", F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER).alias("host"), F.regexp_extract(text, parts, 2).alias("path")
    )


def first_rule(rules: Sequence[UrlRule]) -> str:
    """SQL for the longest rule that fits ``host`` and ``path``: a struct of rule and verdict, or NULL."""
    quoted = lambda s: "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
    branches = [
        f"WHEN (host = {quoted(r.host)} OR endswith(host, {quoted('.' + r.host)})) AND startswith(path, {quoted(r.path)}) "
        f"THEN named_struct('rule', {quoted(r.host + r.path)}, 'verdict', {quoted(r.verdict)})"
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return f"CASE {' '.join(branches)} END" if rules else "CAST(NULL AS struct<rule: string, verdict: string>)"


def _levels(hosts: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and the public ``suffix`` of each host."""
    registry = ", ".join(f"'{x}'" for x in REGISTRY_LABELS)
    labels = hosts.selectExpr("*", "split(rtrim('.', regexp_replace(host, '^.*@|:[0-9]*$', '')), '[.]') AS _labels")
    depth = f"IF(size(_labels) > 2 AND length(element_at(_labels, -1)) = 2 AND element_at(_labels, -2) IN ({registry}), 2, 1)"
    return labels.selectExpr(
        *hosts.columns,
        f"array_join(slice(_labels, greatest(size(_labels) - {depth}, 1), 3), '.') AS domain",
        f"array_join(slice(_labels, greatest(size(_labels) - {depth} + 1, 1), 2), '.') AS suffix",
    )


def _shrunk(groups: DataFrame, mean: str, level: str) -> DataFrame:
    """Add the posterior ``<level>_rate`` and the prior's ``<level>_strength`` to groups with counts ``n`` and ``good``.

    ``mean`` is the column with the rate of the level above. The strength comes
    from the correlation of outcomes within groups, by the method of moments.
    """
    spread = groups.where("n > 0").selectExpr(
        f"sum(n * pow(good / n - {mean}, 2) / ({mean} * (1 - {mean}))) AS observed", "count(*) AS groups", "sum(n) AS pages"
    )
    observed, count, pages = spread.first()
    within = (observed - count) / (pages - count) if observed is not None and pages > count else 0.0
    strength = 1 / min(max(within, 1e-3), 0.5) - 1
    return groups.selectExpr("*", f"(good + {strength!r}D * {mean}) / (n + {strength!r}D) AS {level}_rate", f"{strength!r}D AS {level}_strength")


def host_reputation(pages: DataFrame, outcomes: DataFrame, url: str = "url", page: str = "page_id", good: str = "good") -> DataFrame:
    """Posterior ``rate`` and upper ``bound`` of good pages for every host of ``pages``.

    ``outcomes`` has the labelled pages by id, with 1 or 0 in ``good``.
    """
    known = outcomes.where(F.col(good).isNotNull()).groupBy(page).agg(F.min(good).alias("_good"))
    labelled = with_address(pages.select(page, url), url).join(known, page, "left")
    counts = labelled.groupBy("host").agg(F.count("_good").alias("n"), F.coalesce(F.sum("_good"), F.lit(0)).alias("good"))
    hosts = materialize(_levels(counts))
    total, positive = hosts.agg(F.sum("n"), F.sum("good")).first()
    overall = ((positive or 0) + 1) / ((total or 0) + 2)
    domains = materialize(hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("good").alias("good")))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    by_suffix = _shrunk(suffixes.selectExpr("*", f"{overall!r}D AS overall"), "overall", "suffix").select("suffix", "suffix_rate")
    by_domain = _shrunk(domains.join(by_suffix, "suffix"), "suffix_rate", "domain").select("suffix", "domain", "domain_rate")
    by_host = _shrunk(hosts.join(by_domain, ["suffix", "domain"]), "domain_rate", "host")
    deviation = "sqrt(host_rate * (1 - host_rate) / (n + host_strength + 1))"
    return by_host.selectExpr("host", "n", "good", "host_rate AS rate", f"host_rate + {BOUND}D * {deviation} AS bound")


def filter_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[UrlRule], url: str = "url", page: str = "page_id", good: str = "good"
) -> DataFrame:
    """``page``, ``host``, ``path``, the ``rule`` that fits, the ``verdict`` and the host's posterior ``rate`` of every page."""
    reputation = host_reputation(pages, outcomes, url, page, good).select("host", "rate", "bound")
    judged = with_address(pages.select(page, url), url).selectExpr("*", f"{first_rule(rules)} AS _rule").join(reputation, "host")
    return judged.selectExpr(
        f"`{page}`",
        "host",
        "path",
        "_rule.rule AS rule",
        f"coalesce(_rule.verdict, IF(bound < {LEAST_RATE}D, 'block', 'allow')) AS verdict",
        "rate",
    )

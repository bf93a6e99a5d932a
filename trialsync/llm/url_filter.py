"""Filter pages by URL, applying explicit rules first and falling back to host reputation.

A host's bad-page rate is estimated by empirical Bayes. Suffixes, registered domains and hosts form
a hierarchy in which each level's beta prior is centred on its parent's estimate, so a host with
few labels is scored mostly from related hosts. Only DataFrame operations are used.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsync.operators.joins import join_lookup
from trialsync.storage.workspace import stage

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Pass the Public Suffix List for full coverage.
PUBLIC_SUFFIXES = tuple(
    "ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn "
    "com.mx com.tr github.io gov.uk org.uk".split()
)

_LEVELS = ("suffix", "domain", "host")
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Prior strength as a pseudo-count of pages. The default applies when it cannot be estimated.
_MIN_STRENGTH = 2.0
_MAX_STRENGTH = 1000.0
_DEFAULT_STRENGTH = 10.0


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    *,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    credibility: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Allow or block each ``url``, using ``outcomes`` (``url``, ``bad``) as training labels.

    The longest matching rule applies, and block wins ties. If no rule matches, a page is blocked
    when its host's bad rate exceeds ``max_bad_rate`` with the given posterior credibility.

    Adds or replaces ``host``, ``path``, ``rule``, ``bad_rate`` (the posterior mean),
    ``bad_rate_bound`` (its lower bound) and ``verdict``. A URL that is null or lacks ``://`` gets
    an empty host and path, and only the global prior. Outcomes without a host or a label are
    skipped, and duplicates are all counted. With no outcomes, reputation blocks nothing at the
    default threshold. Returns one row per input page, including duplicates.

    Outcomes are pre-aggregated by host before the shuffle, and Spark can split the skewed join
    partitions of a hot host.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    pages = pages.withColumns(
        {"host": url_host(F.col("url")), "path": _url_part(F.col("url"), 2)}
    )
    posteriors = host_posteriors(pages.select("host").distinct(), outcomes, suffixes)
    bound = _lower_bound(F.col("mean"), F.col("strength"), credibility)
    reputation = posteriors.select(
        "host", F.col("mean").alias("bad_rate"), bound.alias("bad_rate_bound")
    )
    scored = join_lookup(
        pages.drop("bad_rate", "bad_rate_bound"), stage(reputation), ["host"]
    )
    rule = _longest_matching_rule(rules)
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return scored.withColumns(
        {
            "rule": rule["name"],
            "verdict": F.coalesce(rule["verdict"], reputation_verdict),
        }
    )


def host_posteriors(
    hosts: DataFrame, outcomes: DataFrame, suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> DataFrame:
    """Return the beta posterior of each ``host``'s bad rate as ``mean`` and ``strength`` (a + b).

    From the top of the hierarchy down, each level updates the mean with its labels minus those of
    the next level, to avoid double counting. A level's strength is fitted from the variance
    between sibling nodes.
    """
    labelled = outcomes.select(
        url_host(F.col("url")).alias("host"), F.col("bad").cast("boolean")
    )
    host_counts = (
        labelled.filter("host != '' AND bad IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("pages"), F.count_if("bad").alias("bad"))
    )
    counts = stage(
        host_counts.select(
            F.inline(_host_hierarchy(F.col("host"), suffixes)), "pages", "bad"
        )
        .groupBy("depth", "node", "parent")
        .agg(*(F.sum(name).cast("double").alias(name) for name in ("pages", "bad")))
    )
    strengths, total_pages, total_bad = _fit_priors(counts)

    hierarchy = hosts.select("host", F.inline(_host_hierarchy(F.col("host"), suffixes)))
    totals = [
        F.sum(F.when(F.col("depth") == depth, F.col(name)).otherwise(0.0)).alias(
            f"{level}_{name}"
        )
        for depth, level in enumerate(_LEVELS)
        for name in ("pages", "bad")
    ]
    host_stats = (
        join_lookup(hierarchy, counts, ["depth", "node", "parent"])
        .groupBy("host")
        .agg(*totals)
    )
    pages = [
        F.lit(total_pages),
        *(F.col(f"{level}_pages") for level in _LEVELS),
        F.lit(0.0),
    ]
    bad = [F.lit(total_bad), *(F.col(f"{level}_bad") for level in _LEVELS), F.lit(0.0)]
    mean = F.lit(0.5)
    for step, strength in enumerate([2.0, *strengths]):
        sample_size = pages[step] - pages[step + 1]
        mean = (strength * mean + bad[step] - bad[step + 1]) / (strength + sample_size)
    strength = F.col("host_pages") + strengths[-1]
    return host_stats.select("host", mean.alias("mean"), strength.alias("strength"))


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return F.translate(_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def _url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))


def _host_hierarchy(host: Column, suffixes: Sequence[str]) -> Column:
    """Return a host's suffix, registered domain and hostname. All IP addresses share one suffix."""
    hostname = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
    )

    def last_labels(n: int) -> Column:
        return F.substring_index(hostname, ".", -n)

    suffix, domain = last_labels(1), last_labels(2)
    for n in sorted({entry.count(".") + 1 for entry in suffixes}):
        is_suffix = last_labels(n).isin(
            [entry for entry in suffixes if entry.count(".") == n - 1]
        )
        suffix = F.when(is_suffix, last_labels(n)).otherwise(suffix)
        domain = F.when(is_suffix, last_labels(n + 1)).otherwise(domain)
    is_ip_address = hostname.rlike(r"\A([0-9.]+|\[.*\])\z")
    nodes = [
        F.lit(""),
        F.when(is_ip_address, "(address)").otherwise(suffix),
        F.when(is_ip_address, hostname).otherwise(domain),
        hostname,
    ]
    edges = (
        F.struct(
            F.lit(depth).alias("depth"),
            node.alias("node"),
            nodes[depth].alias("parent"),
        )
        for depth, node in enumerate(nodes[1:])
    )
    return F.array(*edges)


def _fit_priors(counts: DataFrame) -> tuple[list[float], float, float]:
    """Return the prior strength of each level, and the total labelled and bad page counts.

    Uses Kleinman's method of moments, pooled over sibling groups: the variance of their rates in
    excess of binomial variance gives the intraclass correlation ``1 / (strength + 1)``.
    """
    pages = F.sum("pages")
    bad = F.sum("bad")
    n_siblings = F.count("*")
    binomial_variance = bad / pages * (1 - bad / pages)
    sum_of_squares = F.sum(F.col("bad") ** 2 / F.col("pages")) - bad**2 / pages
    size_factor = pages - F.sum(F.col("pages") ** 2) / pages - (n_siblings - 1)
    sibling_stats = counts.groupBy("depth", "parent").agg(
        (sum_of_squares - binomial_variance * (n_siblings - 1)).alias("excess"),
        (binomial_variance * size_factor).alias("room"),
        pages.alias("pages"),
        bad.alias("bad"),
    )
    sums = (F.sum(name).alias(name) for name in ("excess", "room", "pages", "bad"))
    levels = {
        row["depth"]: row for row in sibling_stats.groupBy("depth").agg(*sums).collect()
    }
    if not levels:
        return [_DEFAULT_STRENGTH] * len(_LEVELS), 0.0, 0.0
    strengths = [
        _estimate_prior_strength(row["excess"], row["room"])
        for _, row in sorted(levels.items())
    ]
    return strengths, levels[0]["pages"], levels[0]["bad"]


def _estimate_prior_strength(
    excess_variance: float, max_excess_variance: float
) -> float:
    if max_excess_variance < 1e-9:
        return _DEFAULT_STRENGTH
    correlation = max(excess_variance / max_excess_variance, 1 / (_MAX_STRENGTH + 1))
    return max(1 / correlation - 1, _MIN_STRENGTH)


def _lower_bound(mean: Column, strength: Column, credibility: float) -> Column:
    """Approximate a beta distribution's lower quantile with the Wilson score interval."""
    z = NormalDist().inv_cdf(credibility)
    margin = z * F.sqrt(mean * (1 - mean) * strength + z * z / 4)
    return (mean * strength + z * z / 2 - margin) / (strength + z * z)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked
    )
    return F.coalesce(*matches, F.lit(None).cast("struct<name:string, verdict:string>"))

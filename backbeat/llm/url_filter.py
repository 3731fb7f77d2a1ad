"""URL filtering with curated rules, falling back to empirical-Bayes host reputation for unmatched pages.

The model is hierarchical: a host's bad-page rate has a beta prior centred on its registered domain's rate,
a domain's on its suffix's rate, and a suffix's on the global rate. The prior strength at each level is
estimated from the variance between siblings.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from backbeat.llm.frames import salted_left_join, materialize
from backbeat.operators.frames import alias_columns

# Common multi-label public suffixes. For any other host, the suffix is its last label.
MULTI_LABEL_SUFFIXES = tuple(
    """ac.uk co.uk gov.uk org.uk com.au net.au org.au com.br com.cn co.in co.jp co.kr com.mx co.nz com.tr
    co.za blogspot.com github.io""".split()
)
_LEVELS = ("everything", "suffix", "domain", "site")
# Prior strength as a pseudo-count of pages: the minimum, the default if it cannot be estimated, and the maximum.
_WEAKEST = 1.0
_UNINFORMED = 10.0
_STRONGEST = 1000.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lower-case host and its subdomains, on paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationConfig:
    """Settings for blocking hosts whose bad-page rate exceeds ``max_bad_rate`` with the given ``confidence``."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    long_suffixes: tuple[str, ...] = MULTI_LABEL_SUFFIXES


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Add an allow or block ``verdict`` to every row of ``pages`` based on its ``url``.

    The longest ``rule`` matching the ``host`` and ``path`` applies, with ties resolved as block. If no rule
    matches, the host's reputation from ``outcomes`` (``url``, ``bad``) is used: see ``host_reputations`` for
    ``bad_rate`` and ``bad_rate_floor``. A null URL, or one without ``://``, has an empty host and path,
    and all such pages share one reputation. Neither pages nor outcomes are deduplicated.
    """
    parsed_pages = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    unlabelled = pages.select("url", lit(None).cast("boolean").alias("bad"))
    hosts = host_reputations(
        outcomes.select("url", "bad").unionByName(unlabelled), config
    )
    hosts = materialize(hosts.select("site", "bad_rate", "bad_rate_floor"))
    scored_pages = salted_left_join(
        parsed_pages,
        hosts,
        {"site": _normalise_host(col("host"))},
        spread_by=col("url"),
    )
    reputation_verdict = when(
        col("bad_rate_floor") > config.max_bad_rate, "block"
    ).otherwise("allow")
    rule = _longest_matching_rule(rules)
    return scored_pages.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], reputation_verdict)}
    )


def host_reputations(
    outcomes: DataFrame, config: ReputationConfig = ReputationConfig()
) -> DataFrame:
    """Estimate the reputation of each ``site``, which is a host without user info, port or trailing dot.

    Each row has the ``domain``, the ``suffix``, the non-null outcome counts ``n`` and ``n_bad``, the
    posterior mean ``bad_rate``, and ``bad_rate_floor``, the Wilson lower bound at the configured
    confidence. A host with no outcomes inherits its domain's rate, with a wider bound.
    """
    sites = outcomes.groupBy(_normalise_host(url_host("url")).alias("site"))
    sites = sites.agg(F.count("bad").alias("n"), count_if("bad").alias("n_bad"))
    sites = sites.withColumns(
        {**_ancestors(col("site"), config), "everything": lit("")}
    )
    level_counts, strengths = [materialize(sites)], []
    for depth in (3, 2, 1):
        strengths.insert(0, _prior_strength(level_counts[0], _LEVELS[depth - 1]))
        # Down-weight large children: each is a single draw from its parent's prior, regardless of page count.
        weight = strengths[0] / (col("n") + strengths[0])
        weighted_counts = (
            F.sum(col(name) * weight).alias(name) for name in ("n", "n_bad")
        )
        level_counts.insert(
            0,
            materialize(
                level_counts[0].groupBy(*_LEVELS[:depth]).agg(*weighted_counts)
            ),
        )

    posteriors = _with_posterior(
        level_counts[0], _WEAKEST, prior_rate=lit(0.5), prior_variance=lit(0.0)
    )
    for parent_col, child_col, children, strength in zip(
        _LEVELS, _LEVELS[1:], level_counts[1:], strengths
    ):
        priors = posteriors.select(
            parent_col, struct("bad_rate", "variance").alias("prior")
        )
        children = salted_left_join(
            children, priors, [parent_col], spread_by=col(child_col)
        )
        posteriors = _with_posterior(
            children, strength, col("prior.bad_rate"), col("prior.variance")
        )
    lower_bound = _wilson_lower_bound(
        col("bad_rate"), col("variance"), config.confidence
    )
    return posteriors.select(
        "site",
        "domain",
        "suffix",
        "n",
        "n_bad",
        "bad_rate",
        lower_bound.alias("bad_rate_floor"),
    )


def url_host(url: Column | str) -> Column:
    """Extract the text between the first ``://`` and the path, query or fragment, lower-casing only A-Z."""
    host = regexp_extract(url, r"://([^/?#]*)", 1)
    return coalesce(
        translate(host, string.ascii_uppercase, string.ascii_lowercase), lit("")
    )


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding any query or fragment."""
    return coalesce(regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), lit(""))


def _normalise_host(host: Column) -> Column:
    return regexp_replace(host, r"^.*@|\.?(:\d*)?\z", "")


def _ancestors(site: Column, config: ReputationConfig) -> dict[str, Column]:
    """Return a site's ``domain`` and ``suffix``. An IP address is its own domain, with an empty suffix."""
    max_labels = max(
        (suffix.count(".") + 1 for suffix in config.long_suffixes), default=1
    )
    n_labels = lit(1)
    for size in range(2, max_labels + 1):
        is_known_suffix = substring_index(site, ".", -size).isin(*config.long_suffixes)
        n_labels = when(is_known_suffix, size).otherwise(n_labels)

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", site, lit("."), -count)

    is_ip_address = site.rlike(r"^([\d.]+|\[.*\])\z")
    return {
        "domain": when(is_ip_address, site).otherwise(get_last_labels(n_labels + 1)),
        "suffix": when(is_ip_address, "").otherwise(get_last_labels(n_labels)),
    }


def _prior_strength(children: DataFrame, parent_col: str) -> float:
    """Estimate the beta-binomial ``alpha + beta`` from sibling overdispersion, by the method of moments.

    Groups are weighted by sibling count rather than page count, so one large host cannot dominate the prior.
    """
    n = col("n").cast("double")
    n_bad = col("n_bad").cast("double")
    rate = F.sum(n_bad) / F.sum(n)
    bernoulli_variance = rate * (1 - rate)
    dof = F.count("*") - 1
    excess_variance = (
        F.sum(n_bad * n_bad / n) - F.sum(n_bad) * rate - bernoulli_variance * dof
    )
    n_replicates = F.sum(n) - F.sum(n * n) / F.sum(n) - dof
    moments = {
        "excess": excess_variance,
        "room": bernoulli_variance * n_replicates,
        "weight": least(dof, n_replicates),
    }
    group_stats = (
        children.where(n > 0)
        .groupBy(parent_col)
        .agg(*alias_columns(moments))
        .where("room > 1e-9")
    )
    group_correlation = greatest(
        lit(-1.0), least(col("excess") / col("room"), lit(1.0))
    )
    correlation = group_stats.agg(
        F.sum(group_correlation * col("weight")) / F.sum("weight")
    ).first()[0]
    if correlation is None:
        return _UNINFORMED
    return max(_WEAKEST, 1 / max(correlation, 1 / (_STRONGEST + 1)) - 1)


def _with_posterior(
    counts: DataFrame, strength: float, prior_rate: Column, prior_variance: Column
) -> DataFrame:
    """Add the posterior ``bad_rate`` and its ``variance``, which includes the uncertainty in the prior."""
    total = col("n") + strength
    rate = (col("n_bad") + strength * prior_rate) / total
    variance = (
        rate * (1 - rate) / (total + 1) + (strength / total) ** 2 * prior_variance
    )
    return counts.withColumns({"bad_rate": rate, "variance": variance})


def _wilson_lower_bound(rate: Column, variance: Column, confidence: float) -> Column:
    z = NormalDist().inv_cdf(confidence)
    correction = z**2 * coalesce(try_divide(variance, rate * (1 - rate)), lit(0.0))
    return (rate + correction / 2 - sqrt(z**2 * variance + correction**2 / 4)) / (
        1 + correction
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``, or null."""
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict), reverse=True
    ):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        matched_rule = matched_rule.when(
            is_match, struct(name.alias("name"), verdict.alias("verdict"))
        )
    return matched_rule

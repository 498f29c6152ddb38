"""Web host reputation: hierarchical empirical Bayes estimates of each host's bad-page rate.

A host's rate is drawn from a beta distribution around its registered domain's rate, the domain's around its
suffix's, and the suffix's around the global rate. The dispersion of each level is estimated from the labels.
Evidence propagates up the hierarchy and posteriors propagate down, as moment-matched beta distributions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausemill.llm.arrays import with_arrow_columns
from clausemill.llm.relational import lookup_join, stage_narrow

LEVELS = ("site", "domain", "suffix")
# Common two-label public suffixes. Every top-level domain also counts as a suffix.
COMMON_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "edu.au",
        "net.au",
        "org.au",
        "co.nz",
        "co.za",
        "co.in",
    ),
    *(
        "ac.jp",
        "co.jp",
        "ne.jp",
        "co.kr",
        "com.cn",
        "com.hk",
        "com.tw",
        "com.ar",
        "com.br",
        "com.mx",
        "com.tr",
    ),
)

# A level's dispersion (scatter) is the intraclass correlation between the outcomes of two pages of the same member.
_LEAST_SCATTER = 0.001
_UNKNOWN_SCATTER = 0.1
_MOST_SCATTER = 0.95
_GRID = np.linspace(-14, 14, 701)


@dataclass(frozen=True)
class Reputation:
    """A fitted model: each level's ``evidence`` (``pages`` and ``bad`` per member) and dispersion (``scatter``)."""

    evidence: dict[str, DataFrame]
    scatter: dict[str, float]
    all_pages: float
    all_bad: float
    suffixes: Sequence[str]

    def of_hosts(self, hosts: DataFrame, confidence: float = 0.95) -> DataFrame:
        """Return ``labelled_pages``, the posterior mean ``bad_rate`` and its credible bounds for each row's ``host``.

        ``bad_rate_low`` and ``bad_rate_high`` are one-sided bounds, each holding with probability ``confidence``.
        An unlabelled host gets the prior for a new host in its domain, falling back to its suffix.
        """
        if not 0.5 <= confidence < 1:
            raise ValueError("The confidence must be at least 0.5 and below 1.")

        def compute_bounds(alpha: pa.Array, beta: pa.Array) -> list[pa.Array]:
            bounds = beta_quantiles(
                alpha.to_numpy(), beta.to_numpy(), [1 - confidence, confidence]
            )
            return [pa.array(bound.round(6)) for bound in bounds]

        global_posterior = {
            "alpha": F.lit(1.0 + self.all_bad),
            "strength": F.lit(2.0 + self.all_pages),
        }
        posteriors = _with_host_hierarchy(
            hosts.select("host"), self.suffixes
        ).withColumns(global_posterior)
        for level in reversed(LEVELS):
            counts = self.evidence[level].select(level, "pages", "bad")
            joined = lookup_join(
                posteriors.drop("pages", "bad"), counts, level, "host"
            ).fillna(0, ["pages", "bad"])
            posteriors = joined.withColumns(_posterior(self.scatter[level]))
        output_cols = {
            "labelled_pages": F.col("pages").cast("long"),
            "bad_rate": F.expr("round(alpha / strength, 6)"),
        }
        rates = posteriors.withColumns(output_cols).select(
            "host", *output_cols, "alpha", "strength"
        )
        shapes = [F.col("alpha"), F.expr("strength - alpha")]
        schema = "bad_rate_low double, bad_rate_high double"
        return with_arrow_columns(
            rates,
            shapes,
            compute_bounds,
            schema,
            drop=["alpha", "strength"],
            batch_bytes=16 << 10,
        )


def fit_reputation(
    outcomes: DataFrame, suffixes: Sequence[str] = COMMON_SUFFIXES
) -> Reputation:
    """Fit the model on all labelled pages, given as rows with a lowercase ``host`` and a ``bad`` flag.

    Each member contributes at most ``1 / scatter`` effective pages to its parent, so one huge host cannot dominate
    its domain's reputation. Rows with a null or empty host or a null outcome are dropped, duplicate rows all count,
    and other columns are ignored. With no labels, every host gets a rate of 0.5 with wide bounds.
    """
    labelled = outcomes.select("host", F.col("bad").cast("int")).where(
        "host != '' AND bad IS NOT NULL"
    )
    counts = labelled.groupBy("host").agg(
        F.count("*").cast("double").alias("pages"), F.sum("bad").alias("bad")
    )
    members = _with_host_hierarchy(counts, suffixes)
    evidence = {}
    dispersion = {}
    totals = [F.sum(name).cast("double").alias(name) for name in ("pages", "bad")]
    for index, level in enumerate(LEVELS):
        evidence[level] = stage_narrow(
            members.groupBy(*LEVELS[index:]).agg(*totals), f"{level}-evidence"
        )
        dispersion[level] = _estimate_dispersion(evidence[level], LEVELS[index + 1 :])
        members = evidence[level].withColumns(
            {
                name: _effective_count(name, dispersion[level])
                for name in ("pages", "bad")
            }
        )
    all_pages, all_bad = members.agg(*totals).first()
    return Reputation(evidence, dispersion, all_pages or 0.0, all_bad or 0.0, suffixes)


def beta_quantiles(
    alpha: np.ndarray, beta: np.ndarray, probabilities: Sequence[float]
) -> list[np.ndarray]:
    """Approximate beta distribution quantiles to about 0.1% of the spread, for shape parameters of any magnitude.

    The density of the log-odds is integrated on a grid that is finest at the mode and widens exponentially.
    """
    alpha, beta, rows = alpha[:, None], beta[:, None], np.arange(len(alpha))
    log_odds = np.log(alpha / beta) + np.minimum(
        np.sqrt(1 / alpha + 1 / beta), 1
    ) * np.sinh(_GRID)
    log_density = alpha * log_odds - (alpha + beta) * np.logaddexp(0, log_odds)
    mass = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.cosh(_GRID)
    cdf = (mass.cumsum(axis=1) - mass / 2) / mass.sum(axis=1, keepdims=True)

    def quantile(p: float) -> np.ndarray:
        upper_index = (cdf < p).sum(axis=1).clip(1, len(_GRID) - 1)
        left = (rows, upper_index - 1)
        right = (rows, upper_index)
        interpolated = log_odds[left] + (log_odds[right] - log_odds[left]) * (
            p - cdf[left]
        ) / (cdf[right] - cdf[left])
        return np.exp(-np.logaddexp(0, -interpolated))

    return [quantile(p) for p in probabilities]


def _with_host_hierarchy(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the ``site`` (the host without userinfo, port or trailing dot), its registered ``domain`` and ``suffix``.

    An IP address is its own domain, and all IP addresses share the empty suffix.
    """

    def last_labels(count: int) -> Column:
        return F.substring_index("site", ".", -count)

    domain, suffix = last_labels(2), last_labels(1)
    for count in sorted({public_suffix.count(".") + 1 for public_suffix in suffixes}):
        is_public_suffix = last_labels(count).isin(list(suffixes))
        domain = F.when(is_public_suffix, last_labels(count + 1)).otherwise(domain)
        suffix = F.when(is_public_suffix, last_labels(count)).otherwise(suffix)
    is_ip_address = F.col("site").rlike(r"^(\[.*\]|[\d.]+)$")
    domain = F.when(is_ip_address, F.col("site")).otherwise(domain)
    suffix = F.when(is_ip_address, "").otherwise(suffix)
    sites = hosts.withColumn("site", F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", ""))
    return sites.withColumns({"domain": domain, "suffix": suffix})


def _estimate_dispersion(members: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the intraclass correlation by the method of moments.

    Compares how often page labels disagree within a member and between siblings. Each member's weight is at most 1,
    regardless of its page count.
    """
    rates = members.selectExpr(
        *parent_keys, "bad / pages AS rate", "1 - 1 / pages AS weight"
    )
    parent_stats = rates.groupBy(*parent_keys).agg(
        F.expr("count(*) - 1 AS siblings"),
        F.expr("sum(2 * rate * (1 - rate)) AS within"),
        F.expr("sum(weight * rate) AS own"),
        F.expr(
            "sum(rate) * sum(weight * (1 - 2 * rate)) - sum(weight * (1 - 2 * rate) * rate) AS crossed"
        ),
    )
    correlation = "1 - try_divide(sum(within), sum(own + crossed / siblings))"
    [estimate] = parent_stats.where("siblings > 0").selectExpr(correlation).first()
    return (
        _UNKNOWN_SCATTER
        if estimate is None
        else round(min(max(estimate, _LEAST_SCATTER), _MOST_SCATTER), 6)
    )


def _effective_count(count_col: str, dispersion: float) -> Column:
    """Scale a count to its effective sample size for the parent level, since a member's pages are correlated."""
    return F.col(count_col) / (1 + (F.col("pages") - 1) * dispersion)


def _posterior(dispersion: float) -> dict[str, Column]:
    """Derive a member's posterior from its parent's, first subtracting its own pages to avoid double counting."""
    other_bad = F.col("alpha") - _effective_count("bad", dispersion)
    other_pages = F.col("strength") - _effective_count("pages", dispersion)
    prior_strength = 1 / (dispersion + (1 - dispersion) / (other_pages + 1)) - 1
    return {
        "alpha": prior_strength * other_bad / other_pages + F.col("bad"),
        "strength": prior_strength + F.col("pages"),
    }

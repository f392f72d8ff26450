"""Empirical Bayes host reputation: estimates each host's bad-page rate and its uncertainty.

A host's bad-page rate is drawn from a beta distribution around its registered domain's rate, the domain's around its
public suffix's, and the suffix's around the corpus rate. Each level's *concentration* (how tightly its rates cluster)
is estimated from the labels by the weighted method of moments for beta-binomial data (Kleinman, 1973).

Evidence is propagated up the hierarchy, discounted so that no host outweighs one exact observation of its domain, and
then back down, excluding the host's own contribution. Hosts with few labels thus shrink towards their siblings' rate,
hosts with many keep their own, and one huge host cannot dominate its domain. Counts are aggregated before shuffling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.urls import (
    SHARED_SUFFIXES,
    extract_registered_domain,
    extract_host,
    extract_hostname,
    extract_public_suffix,
)
from tallygrid.llm.workers import ship_library
from tallygrid.operators.skew import lookup_join
from tallygrid.session import materialize

LEVELS = ("machine", "domain", "suffix")
# Concentrations are pseudo-counts of labelled pages. The default applies when the variance cannot be estimated.
MIN_CONCENTRATION = 1.0
DEFAULT_CONCENTRATION = 10.0
MAX_CONCENTRATION = 1000.0

_LOG_ODDS_GRID = np.linspace(-14, 14, 281)
_MIN_EVIDENCE = 1e-5
_HOSTS_PER_BATCH = 1024


@dataclass(frozen=True)
class HostReputation:
    """Fitted model with per-level ``evidence(name, pages, bad)`` and ``concentration``, plus corpus-level evidence."""

    evidence: Mapping[str, DataFrame]
    concentration: Mapping[str, float]
    pages: float
    bad: float
    suffixes: Sequence[str]

    def rate(self, df: DataFrame, confidence: float = 0.95) -> DataFrame:
        """Add three reputation columns for each row's ``host``. Hosts not seen during fitting are supported.

        ``n_labelled`` is the host's labelled page count, ``bad_rate`` is the posterior mean of its bad-page rate, and
        the rate exceeds ``lower_bound`` with probability ``confidence``.
        """
        ship_library(df.sparkSession)
        hosts_df = _with_host_hierarchy(
            df.select("host", F.struct("*").alias("row"), F.spark_partition_id()),
            self.suffixes,
        )
        for level in LEVELS:
            evidence_df = self.evidence[level].select(
                level, F.struct("pages", "bad").alias(f"of_{level}")
            )
            hosts_df = lookup_join(hosts_df, evidence_df, [level], "left", costly=True)

        # Use the uninformative Jeffreys prior, which adds 0.5 to both the bad and the good page count.
        hosts_df = hosts_df.withColumns(
            {"pages": F.lit(self.pages + 1), "bad": F.lit(self.bad + 0.5)}
        )
        for level in reversed(LEVELS):
            concentration = self.concentration[level]
            pages, bad = (
                F.expr(f"nvl(of_{level}.{name}, 0)") for name in ("pages", "bad")
            )
            other_pages = F.col("pages") - pages * _parent_evidence_weight(
                pages, concentration
            )
            other_bad = F.col("bad") - bad * _parent_evidence_weight(
                pages, concentration
            )
            prior_weight = concentration / (other_pages + concentration + 1)
            posterior = {
                "pages": other_pages * prior_weight + pages,
                "bad": other_bad * prior_weight + bad,
            }
            hosts_df = hosts_df.withColumns(posterior)
        return hosts_df.select(
            "row.*",
            F.expr("bigint(nvl(of_machine.pages, 0)) AS n_labelled"),
            F.expr("bad / pages AS bad_rate"),
            _lower_bound(confidence).alias("lower_bound"),
        )


def fit_reputation(
    labels_df: DataFrame, suffixes: Sequence[str] = SHARED_SUFFIXES
) -> HostReputation:
    """Fit the model on all labelled pages in ``labels_df(url, bad)``, using the public suffix rules ``suffixes``.

    Rows with a null ``bad`` are skipped, and duplicate rows each count. URLs that are null or have no host map to
    the empty host. Other columns are ignored. Without labels, every host has a rate of 0.5 and a lower bound near 0.
    """
    host_labels_df = labels_df.select(
        extract_host(F.col("url")).alias("host"),
        F.col("bad").cast("boolean").cast("int"),
    )
    counts_df = host_labels_df.groupBy("host").agg(
        F.expr("double(count(bad)) AS pages"), F.expr("double(sum(bad)) AS bad")
    )
    children_df = _with_host_hierarchy(counts_df.filter("pages > 0"), suffixes)
    evidence = {}
    concentration = {}
    for level_idx, level in enumerate(LEVELS):
        totals_df = children_df.groupBy(*LEVELS[level_idx:]).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )
        evidence[level] = materialize(totals_df)
        concentration[level] = _estimate_concentration(
            evidence[level], LEVELS[level_idx + 1 :]
        )
        weight = _parent_evidence_weight(F.col("pages"), concentration[level])
        children_df = evidence[level].withColumns(
            {name: F.col(name) * weight for name in ("pages", "bad")}
        )
    pages, bad = children_df.selectExpr(
        "nvl(sum(pages), 0)", "nvl(sum(bad), 0)"
    ).first()
    return HostReputation(evidence, concentration, pages, bad, suffixes)


def beta_quantiles(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Return each beta distribution's quantile at ``probability``, accurate to within 0.005.

    The density is integrated over the log odds, on a grid that is fine at the peak and coarser towards the tails.
    This handles both hosts with millions of labels and hosts whose prior has a pseudo-count below one.
    """
    a, b = (np.maximum(param, _MIN_EVIDENCE)[:, None] for param in (alpha, beta))
    centre = np.log(np.maximum(a, 1) / np.maximum(b, 1))
    scale = np.minimum(np.sqrt(1 / a + 1 / b), 1)
    midpoints = (_LOG_ODDS_GRID[1:] + _LOG_ODDS_GRID[:-1]) / 2
    log_odds = centre + scale * np.sinh(midpoints)
    log_density = -a * np.logaddexp(0, -log_odds) - b * np.logaddexp(0, log_odds)
    masses = np.exp(log_density - log_density.max(1, keepdims=True)) * np.cosh(
        midpoints
    )
    cdf = np.cumulative_sum(masses, axis=1, include_initial=True) / masses.sum(
        1, keepdims=True
    )
    rows = np.arange(len(cdf))
    bins = (cdf < probability).sum(1) - 1
    fraction = (probability - cdf[rows, bins]) / (cdf[rows, bins + 1] - cdf[rows, bins])
    quantile_log_odds = centre[:, 0] + scale[:, 0] * np.sinh(
        _LOG_ODDS_GRID[bins] + fraction * (_LOG_ODDS_GRID[1] - _LOG_ODDS_GRID[0])
    )
    return (1 + np.tanh(quantile_log_odds / 2)) / 2


def _lower_bound(confidence: float) -> Column:
    if not 0 < confidence < 1:
        raise ValueError(
            f"the confidence must lie between 0 and 1, not at {confidence}"
        )

    @F.arrow_udf("double")
    def compute_lower_bound(bad: pa.Array, good: pa.Array) -> pa.Array:
        batches = np.array_split(
            np.column_stack([bad.to_numpy(), good.to_numpy()]),
            len(bad) // _HOSTS_PER_BATCH + 1,
        )
        return pa.array(
            np.concatenate(
                [beta_quantiles(*batch.T, 1 - confidence) for batch in batches]
            )
        )

    return compute_lower_bound("bad", F.expr("pages - bad"))


def _with_host_hierarchy(df: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    hostname = F.col("machine")
    parsed_df = df.withColumn("machine", extract_hostname(F.col("host"))).withColumn(
        "suffix", extract_public_suffix(hostname, suffixes)
    )
    return parsed_df.withColumn(
        "domain", extract_registered_domain(hostname, F.col("suffix"))
    )


def _parent_evidence_weight(pages: Column, concentration: float) -> Column:
    """Return the weight of a child's evidence in its parent: the inverse of the beta-binomial design effect."""
    return (concentration + 1) / (pages + concentration)


def _estimate_concentration(
    children_df: DataFrame, parent_cols: Sequence[str]
) -> float:
    """Estimate the concentration of sibling rates in ``children_df(pages, bad)``, pooled over ``parent_cols`` groups.

    The estimate is the ratio of within-child to between-child variance. A child's weight grows with its page count
    but is bounded, so the largest child cannot dominate.
    """
    weight = F.col("pages") * _parent_evidence_weight(
        F.col("pages"), DEFAULT_CONCENTRATION
    )
    agg_exprs = {
        "within_squares": "sum(w * rate * (1 - rate))",
        "within_freedom": "sum(w - w / pages)",
        "between_squares": "sum(w * rate * rate) - pow(sum(w * rate), 2) / sum(w)",
        "between_freedom": "sum(w) - sum(w * w) / sum(w)",
        "chance_freedom": "sum(w / pages) - sum(w * w / pages) / sum(w)",
    }
    parent_stats_df = (
        children_df.withColumns({"w": weight, "rate": F.expr("bad / pages")})
        .groupBy(*parent_cols)
        .agg(
            F.count("*").alias("members"),
            *(F.expr(sql).alias(name) for name, sql in agg_exprs.items()),
        )
    )
    totals = (
        parent_stats_df.filter("members > 1")
        .selectExpr(*(f"nvl(sum({name}), 0) AS {name}" for name in agg_exprs))
        .first()
    )
    if totals.within_freedom < 1:
        return DEFAULT_CONCENTRATION
    within_var = totals.within_squares / totals.within_freedom
    between_var = (
        totals.between_squares - within_var * totals.chance_freedom
    ) / totals.between_freedom
    return (
        min(max(within_var / between_var, MIN_CONCENTRATION), MAX_CONCENTRATION)
        if between_var > 0
        else MAX_CONCENTRATION
    )

"""Allows or blocks pages by URL, using a matching rule and falling back to the host's reputation.

Both are evaluated once per *site*: a host plus its path truncated to the longest rule path. The rules are a table
matched with equi-joins, so there may be millions. Pages are shuffled only if the sites cannot be broadcast,
in which case a skewed host is spread over several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.reputation import HostReputation
from tallygrid.llm.urls import ascii_lower, extract_host, extract_path
from tallygrid.operators.skew import lookup_join, materialize_unless_small
from tallygrid.session import materialize, materialize_with_metrics

RULES_SCHEMA = "verdict string, host string, path string"

_SITE_KEY = ["host", "stem"]


@dataclass(frozen=True)
class UrlFilter:
    """Filters pages by ``rules(verdict, host, path)``, where a verdict is ``allow`` or ``block``, and by ``reputation``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest rule wins, then
    the one with the longer host, and then ``block``. Null rule paths count as empty; rules without a host are skipped.
    If no rule matches, a page is blocked if, with ``confidence``, over ``max_bad_rate`` of its host's pages are bad.
    """

    rules: DataFrame
    reputation: HostReputation
    max_bad_rate: float = 0.5
    confidence: float = 0.95

    def judge(self, pages: DataFrame) -> DataFrame:
        """Return ``(page_id, host, path, rule, verdict, n_labelled, bad_rate, lower_bound)`` per ``(page_id, url)``.

        ``rule`` is the winning rule's host and path, or null. A URL that is null or lacks ``://`` has an empty host
        and path and is evaluated normally. URLs of any length are parsed in full, in linear time.
        Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
        """
        evaluated = self._judged(pages, F.col("page_id"))
        return evaluated.select(
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
            "n_labelled",
            "bad_rate",
            "lower_bound",
        )

    def drop_blocked(self, pages: DataFrame) -> DataFrame:
        """Return the rows of ``pages`` that :meth:`judge` allows, preserving all columns."""
        return (
            self._judged(pages, F.struct("*").alias("row"))
            .filter("verdict = 'allow'")
            .select("row.*")
        )

    def _judged(self, pages: DataFrame, passthrough_col: Column) -> DataFrame:
        rules, rule_metrics = _validate_rules(self.rules)
        url = F.col("url")
        url_parts = pages.select(
            passthrough_col,
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
        )
        url_parts = url_parts.withColumn(
            "stem", F.substring("path", 1, rule_metrics["path_length"])
        )
        sites = materialize(url_parts.select(*_SITE_KEY).distinct())
        rule_matches = _match_best_rules(sites, rules, rule_metrics["labels"])
        rated_sites = self.reputation.rate(sites, self.confidence).join(
            rule_matches, _SITE_KEY, "left"
        )
        reputation_verdict = F.when(
            F.col("lower_bound") > self.max_bad_rate, "block"
        ).otherwise("allow")
        verdicts = materialize(
            rated_sites.withColumn("verdict", F.coalesce("verdict", reputation_verdict))
        )
        # Add the partition id so that even duplicates of one URL can be spread across tasks.
        return lookup_join(
            url_parts.withColumn("task", F.spark_partition_id()),
            verdicts,
            _SITE_KEY,
            "left",
        )


def _validate_rules(rules: DataFrame) -> tuple[DataFrame, dict]:
    """Validate and deduplicate the rules. Also return their maximum host ``labels`` count and ``path_length``."""
    normalized = rules.filter("host != ''").select(
        ascii_lower(F.col("host")).alias("rule_host"),
        F.expr("nvl(path, '') AS rule_path"),
        F.expr(
            "CASE verdict WHEN 'allow' THEN 0 WHEN 'block' THEN 1 ELSE 2 END AS severity"
        ),
    )
    deduplicated, metrics = materialize_with_metrics(
        normalized.groupBy("rule_host", "rule_path").agg(
            F.max("severity").alias("severity")
        ),
        labels="nvl(max(size(split(rule_host, '[.]'))), 1)",
        path_length="nvl(max(length(rule_path)), 0)",
        unknown="min(IF(severity = 2, rule_host || rule_path, NULL))",
    )
    if metrics["unknown"] is not None:
        raise ValueError(
            f"the verdict of the rule {metrics['unknown']} is neither allow nor block"
        )
    return deduplicated, metrics


def _match_best_rules(sites: DataFrame, rules: DataFrame, max_labels: int) -> DataFrame:
    """Return ``(host, stem, rule, verdict)`` for the sites that match a rule.

    The join keys are each suffix of a site's host, paired with its path truncated to each rule path length for that suffix.
    """
    host_suffixes = f"array_distinct(transform(sequence(1, {max_labels}), kept -> substring_index(host, '.', -kept)))"
    path_lengths = materialize_unless_small(
        rules.groupBy("rule_host").agg(
            F.collect_set(F.length("rule_path")).alias("lengths")
        )
    )
    host_matches = lookup_join(
        sites.selectExpr("*", f"explode({host_suffixes}) AS rule_host"),
        path_lengths,
        ["rule_host"],
    )
    probes = host_matches.selectExpr(
        *_SITE_KEY,
        "rule_host",
        "explode(transform(lengths, kept -> left(stem, kept))) AS rule_path",
    )
    matches = lookup_join(probes, rules, ["rule_host", "rule_path"], costly=True)
    by_site = matches.withColumn("rule", F.concat("rule_host", "rule_path")).groupBy(
        *_SITE_KEY
    )
    best_matches = by_site.agg(
        F.expr("max(struct(length(rule), length(rule_host), rule, severity)) AS best")
    )
    return best_matches.selectExpr(
        *_SITE_KEY, "best.rule", "IF(best.severity = 1, 'block', 'allow') AS verdict"
    )

"""Incremental secret scanning with built-in Spark expressions and a ledger of scanned content.

Each input row is one version of one path, and its content (*blob*) is identified by the SHA-256 of its text. The
ledger records which rule versions have scanned each blob, along with their findings. A run scans only the (blob,
rule version) pairs missing from the ledger, once per distinct blob, and joins the findings back to all paths.
New entries are committed atomically, so an interrupted run can safely be retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.columns import sanitized_text
from tallygrid.llm.secret_rules import SECRET_RULES, SecretRule
from tallygrid.llm.spans import SPANS_TYPE, sort_spans, located, redact_spans
from tallygrid.operators.skew import (
    fits_broadcast,
    lookup_join,
    materialize_unless_small,
)
from tallygrid.sources.collection import Collection
from tallygrid.sources.merged_table import compact_if_needed

# One entry per blob scan: the rule versions that ran and their findings. Stores offsets, never secret values.
LEDGER_SCHEMA = f"blob binary, rules array<string>, spans {SPANS_TYPE}"


class SecretScanner:
    """Incremental secret scanner that stores its ledger in a collection. Each of ``rules`` must have a unique kind."""

    def __init__(self, ledger: Collection, rules: Sequence[SecretRule] = SECRET_RULES):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("give at least one rule, and only one of each kind")
        self.ledger, self.rules = ledger, rules

    def scan(self, docs_df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``spans``, an array of ``(kind, start, end, score)`` sorted by start, then by rule.

        Null text is treated as empty and has no findings. Null ids, duplicate rows and other columns, such as a path
        or revision, are preserved, but an existing ``spans`` column is overwritten. Empty input gives empty output.
        Each text, however long, is scanned in linear time by a single task using about ten times its size in memory.
        """
        scanned_df = self._with_findings(docs_df, F.struct("*").dropFields("text"))
        return scanned_df.select(
            F.col("row").withField("spans", F.col("spans")).alias("row")
        ).select("row.*")

    def redact(
        self,
        docs_df: DataFrame,
        length_column: str | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Replace each finding that scores at least ``min_score`` with a placeholder for its kind, e.g. ``[ACCESS]``.

        If ``length_column`` is given, it is set to the new text length in redacted rows. Other values are unchanged.
        """
        scanned_df = self._with_findings(docs_df, F.struct("*"))
        scanned_df = scanned_df.withColumn(
            "spans", F.filter("spans", lambda span: span["score"] >= min_score)
        )
        redacted_df = scanned_df.withColumn(
            "text", redact_spans(F.col("row.text"), F.col("spans"))
        )
        row = F.col("row").withField("text", F.col("text"))
        if length_column:
            length = F.when(F.size("spans") > 0, F.length("text")).otherwise(
                F.col("row")[length_column]
            )
            row = row.withField(length_column, length)
        return redacted_df.select(row.alias("row")).select("row.*")

    def update(self, docs_df: DataFrame) -> int:
        """Scan and record the (blob, rule) pairs of ``docs_df`` missing from the ledger, and return their count."""
        searches = [
            rule.search(F.col("text"), F.array_contains("rules", rule.version))
            for rule in self.rules
        ]
        entries_df = self.due(docs_df).select(
            "blob", "rules", located(searches).alias("spans")
        )
        staged_part = self.ledger.stage(
            entries_df, figures={"pairs": "sum(size(rules))"}
        )
        if staged_part.figures["pairs"]:
            self.ledger.commit(staged_part, keep=None)
            compact_if_needed(self.ledger)
        return staged_part.figures["pairs"] or 0

    def due(self, docs_df: DataFrame) -> DataFrame:
        """Return exactly one ``(blob, text, rules)`` row for each blob with at least one current rule still to run.

        Each task deduplicates its blobs before the shuffle, so no blob becomes a hot key.
        """
        blobs_df = docs_df.select(_blob_hash(), sanitized_text().alias("text"))
        if not self.ledger.exists():
            return blobs_df.dropDuplicates(["blob"]).withColumn(
                "rules", self._versions()
            )
        pending_df = materialize_unless_small(self._unseen(blobs_df))
        if fits_broadcast(pending_df):
            return blobs_df.join(F.broadcast(pending_df), "blob").dropDuplicates(
                ["blob"]
            )
        return blobs_df.dropDuplicates(["blob"]).join(pending_df, "blob")

    def findings(self) -> DataFrame:
        """Return ``(blob, spans)`` for blobs that have findings from the current rule versions."""
        version_by_kind = F.create_map(
            *(F.lit(item) for rule in self.rules for item in (rule.kind, rule.version))
        )
        findings_df = self.ledger.read(LEDGER_SCHEMA).select(
            "blob", "rules", F.explode("spans").alias("span")
        )
        current_df = findings_df.filter(
            F.array_contains("rules", version_by_kind[F.col("span.kind")])
        )
        spans = sort_spans(F.collect_set("span"), [rule.kind for rule in self.rules])
        return current_df.groupBy("blob").agg(spans.alias("spans"))

    def _with_findings(self, docs_df: DataFrame, row: Column) -> DataFrame:
        self.update(docs_df)
        # Salt rows that share a blob, even under the same path, so the join can distribute them across tasks.
        salt = F.xxhash64("doc_id", F.spark_partition_id()).alias("holder")
        salted_df = docs_df.select(_blob_hash(), salt, row.alias("row"))
        joined_df = lookup_join(
            salted_df, materialize_unless_small(self.findings()), ["blob"], "left"
        )
        return joined_df.select(
            "row", F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans")
        )

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules])

    def _unseen(self, blobs_df: DataFrame) -> DataFrame:
        """Return ``(blob, rules)`` for blobs with at least one current rule version still to run."""
        scanned_df = (
            self.ledger.read(LEDGER_SCHEMA)
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        pending_rules = F.coalesce(
            F.array_except(self._versions(), "seen"), self._versions()
        ).alias("rules")
        joined_df = blobs_df.select("blob").distinct().join(scanned_df, "blob", "left")
        return joined_df.select("blob", pending_rules).filter(F.size("rules") > 0)


def _blob_hash() -> Column:
    return F.unhex(F.sha2(sanitized_text(), 256)).alias("blob")

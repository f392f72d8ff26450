"""Scores texts for toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon behind the features is learned from the labels, so it works for any language. Training features are
computed with out-of-fold lexicon weights; otherwise target leakage would make the trees overfit to the lexicon.
The trees and the calibration model are then fitted on disjoint sets of examples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.sql import create_literal_df
from tallygrid.llm.arrays import iter_row_chunks, text_chunk_slices
from tallygrid.llm.columns import select_id_and_text, sanitized_text
from tallygrid.llm.toxicity_features import (
    FEATURES,
    FULL_VOTE,
    Lexicon,
    extract_features,
    compute_term_votes,
)
from tallygrid.llm.workers import ship_library
from tallygrid.operators.skew import choose_partition_count
from tallygrid.session import materialize, materialize_with_metrics

NUM_FOLDS = 5

# Calibration maps whole ranges of raw predictions to one value; blending in this fraction of them breaks the ties.
_TIE_BREAKER = 1e-3


@dataclass(frozen=True)
class TrainingSettings:
    """Training parameters. ``max_examples`` limits the labelled rows used, and ``max_terms`` the broadcast lexicon.

    The lexicon is never truncated: exceeding ``max_terms`` raises an error instead.

    Each text gives a term up to one vote, based on term frequency. A term enters the lexicon if it gets more than
    ``min_toxic_votes`` from toxic texts, and if those make up at least ``min_toxic_share`` of all its votes.
    """

    max_examples: int = 20_000
    max_terms: int = 1_000_000
    min_toxic_votes: float = 1.0
    min_toxic_share: float = 0.6
    trees: int = 20
    depth: int = 3
    min_leaf_examples: int = 5
    calibration_share: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Broadcast[Lexicon]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` for each row, where ``score`` is the probability that its whole text is toxic.

        The score depends only on the text. Null text is treated as empty text, whose features are all 0. Null ids
        and duplicate rows are scored normally, other columns are ignored, and empty input gives empty output.
        Texts are never truncated: each is scored by a single task, which needs tens of times its size in memory.
        """
        return self._scored(select_id_and_text(docs)).select("row.doc_id", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
        return self._scored(docs).filter(F.col("score") < threshold).select("row.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        features_df = docs.select(
            F.struct("*").alias("row"), _features(self.lexicon, F.lit(NUM_FOLDS))
        )
        calibrated = self.calibration.transform(
            _with_raw_predictions(self.trees, features_df)
        )
        blended_score = (1 - _TIE_BREAKER) * F.col("calibrated") + _TIE_BREAKER * F.col(
            "output"
        )
        return calibrated.select(
            "row",
            F.greatest(F.least(blended_score, F.lit(1.0)), F.lit(0.0)).alias("score"),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train a model on the texts of ``docs`` that are labelled 0 or 1 in ``labels(doc_id, toxic)``.

    If there are more than ``settings.max_examples`` labels, those with the lowest id hashes are sampled. Null ids
    and null labels are skipped. Identical texts are deduplicated into one example, which is toxic if any of them is.
    One blank, non-toxic example is always added, so that without toxic labels every text gets a score near 0.
    """
    spark = docs.sparkSession
    ship_library(spark)
    examples = materialize(_build_training_examples(docs, labels, settings))
    lexicon = spark.sparkContext.broadcast(_learn_lexicon(examples, settings))
    features_df = materialize(
        examples.select("draw", "label", _features(lexicon, F.col("fold")))
    )

    blank_example = create_literal_df(
        spark,
        [{"label": 0, "measures": [0.0] * len(FEATURES)}],
        "label int, measures array<double>",
    )
    train_df = (
        features_df.filter(F.col("draw") >= settings.calibration_share)
        .drop("draw")
        .union(blank_example)
    )
    classifier = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf_examples,
        stepSize=0.3,
        maxBins=64,
        seed=settings.seed,
    )
    gbt_model = classifier.fit(
        train_df.withColumn("features", array_to_vector("measures")).coalesce(
            choose_partition_count(features_df)
        )
    )

    holdout_df = _with_raw_predictions(
        gbt_model, features_df.filter(F.col("draw") < settings.calibration_share)
    )
    # Add both endpoints so that the calibration curve is defined however few examples there are.
    endpoints = create_literal_df(
        spark,
        [{"output": 0.0, "label": 0}, {"output": 1.0, "label": 1}],
        "output double, label int",
    )
    # Most non-toxic texts get the same prediction, so aggregate equal predictions into one weighted point.
    by_output = holdout_df.select("output", "label").union(endpoints).groupBy("output")
    points = materialize(
        by_output.agg(F.avg("label").alias("label"), F.count("*").alias("examples"))
    )
    calibrator = IsotonicRegression(
        featuresCol="output", weightCol="examples", predictionCol="calibrated"
    )
    return ToxicityModel(lexicon, gbt_model, calibrator.fit(points))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Return ``(text, label, fold, draw)``, where ``draw`` is a uniform value in [0, 1) derived from the text's hash."""
    sampled_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS label")
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .orderBy(F.xxhash64("doc_id", F.lit(settings.seed)), "label")
        .limit(settings.max_examples)
    )
    texts = (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    return texts.selectExpr(
        "*",
        f"pmod(hash(text, {settings.seed}), {NUM_FOLDS}) AS fold",
        f"pmod(xxhash64(text, {settings.seed}), {2**30}) / {2**30} AS draw",
    )


def _learn_lexicon(examples: DataFrame, settings: TrainingSettings) -> Lexicon:
    """Sum each term's non-toxic and toxic votes per fold, and weight the term by its smoothed log-odds."""
    harmless_cols, toxic_cols = (
        [f"{label}_{fold}" for fold in range(NUM_FOLDS)]
        for label in ("harmless", "toxic")
    )
    vote_cols = harmless_cols + toxic_cols

    def count_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            classes = chunk["label"].to_numpy() * NUM_FOLDS + chunk["fold"].to_numpy()
            terms, votes = compute_term_votes(chunk["text"], classes, len(vote_cols))
            yield pa.record_batch(
                [terms, *votes.T.astype(np.int32, order="C")], ["term", *vote_cols]
            )

    def out_of_fold_weight(fold: int) -> Column:
        harmless, toxic = (
            sum(F.sum(name) for name in cols[:fold] + cols[fold + 1 :])
            for cols in (harmless_cols, toxic_cols)
        )
        qualifies = (toxic > settings.min_toxic_votes * FULL_VOTE) & (
            toxic >= settings.min_toxic_share * (toxic + harmless)
        )
        return F.when(
            qualifies, F.log((toxic + FULL_VOTE) / (harmless + FULL_VOTE))
        ).otherwise(0.0)

    vote_counts = examples.mapInArrow(
        count_votes, ", ".join(["term string", *(f"{name} int" for name in vote_cols)])
    )
    term_weights = vote_counts.groupBy("term").agg(
        F.array(*map(out_of_fold_weight, range(NUM_FOLDS + 1))).alias("weights")
    )
    lexicon_df, metrics = materialize_with_metrics(
        term_weights.filter(F.array_max("weights") > 0), terms="count(*)"
    )
    if metrics["terms"] > settings.max_terms:
        raise ValueError(
            f"the labels give more than {settings.max_terms} terms; raise max_terms or min_toxic_votes"
        )
    table = lexicon_df.toArrow()
    weights = (
        table["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS + 1)
    )
    return Lexicon(table["term"].combine_chunks(), weights)


def _features(lexicon: Broadcast[Lexicon], fold: Column) -> Column:
    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array, folds: pa.Array) -> pa.Array:
        rows = np.vstack(
            [
                extract_features(texts[chunk], lexicon.value, folds[chunk].to_numpy())
                for chunk in text_chunk_slices(texts)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * len(FEATURES), rows.ravel()
        )

    return featurize(sanitized_text(), fold).alias("measures")


def _with_raw_predictions(
    gbt_model: GBTClassificationModel, df: DataFrame
) -> DataFrame:
    """Add an ``output`` column with the uncalibrated probability predicted from the features in ``measures``."""
    predictions = gbt_model.transform(
        df.withColumn("features", array_to_vector("measures"))
    )
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("output")
    )

"""Test toxicity feature extraction and model performance on held-out labels. All insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallygrid.llm import corpus, toxicity
from tallygrid.llm.toxicity import NUM_FOLDS, TrainingSettings, fit_toxicity
from tallygrid.llm.toxicity_features import (
    FEATURES,
    FULL_VOTE,
    Lexicon,
    extract_features,
    compute_term_votes,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_NAMES,
    LABEL_SCHEMA,
    make_docs_df,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import data_dir, make_df, collect_sorted


def test_model_is_accurate_and_calibrated_on_held_out_data(spark):
    corpus_dir = data_dir("sf0.1")
    docs, labels = (
        corpus.read_corpus_table(spark, corpus_dir, name)
        for name in ("documents", "labels")
    )
    scores_df = corpus.train_toxicity_model(spark, corpus_dir).score(
        docs.filter(corpus.is_held_out())
    )
    scores, is_toxic = np.array(
        collect_sorted(scores_df.join(labels, "doc_id").select("score", "toxic"))
    ).T
    flagged = scores >= corpus.TOXIC_FROM
    assert flagged[is_toxic == 1].mean() > 0.9 and flagged[is_toxic == 0].mean() < 0.01
    assert np.mean((scores - is_toxic) ** 2) < 0.015 and scores.mean() == pytest.approx(
        is_toxic.mean(), abs=0.015
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus, "fit_toxicity", lambda _, labels: labels)
    training_labels = corpus.train_toxicity_model(
        spark, write_corpus(tmp_path, labels=[(doc_id, 1) for doc_id in range(100)])
    )
    assert (
        training_labels.count() > 60
        and training_labels.filter(corpus.is_held_out()).isEmpty()
    )


def test_learned_stem_matches_unseen_variant_at_end_of_text(spark):
    texts = [
        generate_prose(seed, 40) + f" grawlix{'aeiou'[seed % 5]}" * (seed % 3 == 0)
        for seed in range(240)
    ]
    labels = make_df(
        spark, [(seed, int(seed % 3 == 0)) for seed in range(240)], LABEL_SCHEMA
    )
    model = fit_toxicity(
        make_docs_df(spark, texts), labels, TrainingSettings(max_examples=200, trees=3)
    )
    docs = with_clashing_columns(
        make_docs_df(
            spark,
            [generate_prose(900, 40), f"{generate_prose(901, 30)} GR4WLIXED!", None],
        )
    )
    assert collect_sorted(model.drop_toxic(docs, 0.3)) == [
        (0, generate_prose(900, 40), *CLASHING_NAMES),
        (2, None, *CLASHING_NAMES),
    ]


def test_lexicon_features_and_calibration_match_brute_force(spark):
    rng = random.Random(0)
    toxic_terms = [
        "zorb",
        "ZORB!",
        "gr4wlix",
        "grawlixed,",
        "f.o.o.l",
        "idiot",
        "You",
        "du",
    ]
    is_toxic = [int(rng.random() < 0.3) for _ in range(300)]
    insults = [
        rng.choices(toxic_terms, k=rng.randrange(4) * (rng.random() < 0.08 + label))
        for label in is_toxic
    ]
    texts = [
        " ".join([generate_prose(seed, 20), *words])
        for seed, words in enumerate(insults)
    ]
    docs = make_docs_df(spark, texts)
    labels = make_df(spark, enumerate(is_toxic), LABEL_SCHEMA)
    settings = TrainingSettings(trees=2)
    model = fit_toxicity(docs, labels, settings)
    expected_lexicon = brute_force.build_toxicity_lexicon(zip(texts, is_toxic))
    learned_lexicon = model.lexicon.value
    assert {
        t: w
        for t, w in zip(
            learned_lexicon.terms.to_pylist(), learned_lexicon.weights[:, -1]
        )
        if w
    } == pytest.approx(expected_lexicon)

    eval_texts = [*texts, "", f"{generate_prose(1, 200_000)} you zorb"]
    expected_features = [
        brute_force.toxicity_measures(text, expected_lexicon) for text in eval_texts
    ]
    assert extract_features(
        pa.array(eval_texts), learned_lexicon, np.full(len(eval_texts), NUM_FOLDS)
    ) == pytest.approx(np.array(expected_features))

    calibration_df = toxicity._build_training_examples(docs, labels, settings).filter(
        F.col("draw") < settings.calibration_share
    )
    predictions_df = toxicity._with_raw_predictions(
        model.trees,
        calibration_df.select("label", toxicity._features(model.lexicon, "fold")),
    )
    points = [
        *collect_sorted(predictions_df.select("output", "label")),
        (0.0, 0),
        (1.0, 1),
    ]
    labels_by_score = {
        score: [label for point_score, label in points if point_score == score]
        for score, _ in sorted(points)
    }
    expected_curve = brute_force.fit_isotonic(
        [float(np.mean(group)) for group in labels_by_score.values()],
        [*map(len, labels_by_score.values())],
    )
    assert [
        model.calibration.predict(score) for score in labels_by_score
    ] == pytest.approx(expected_curve)
    with pytest.raises(ValueError, match="more than 3 terms"):
        fit_toxicity(docs, labels, TrainingSettings(max_terms=3))


def test_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["zorb", "graw "]), np.array([[2.0, 0.0], [1.0, 3.0]]))
    texts = pa.array(["You utter ID1OT!! zorb, grawlix", "", "zorb grawlix", "you"])
    toxic_features, empty_features, other_fold_features, _ = extract_features(
        texts, lexicon, np.array([0, 0, 1, 0])
    )
    assert dict(zip(FEATURES, toxic_features)) == pytest.approx(
        {
            "lexicon_density": 2 / 5,
            "lexicon_weight_density": 3 / 5,
            "padded_weight_density": 3 / 205,
            "lexicon_weight": 3,
            "strongest_term": 2,
            "insult_density": 1 / 5,
            "second_person_density": 1 / 5,
            "second_person_proximity": 1 / 2,
            "capitals_rate": 1 / 5,
            "punctuation_rate": 3 / 5,
            "exclamation_rate": 2 / 5,
            "obfuscation_rate": 1 / 5,
        }
    )
    assert not empty_features.any() and other_fold_features.tolist() == [
        0.5,
        1.5,
        3 / 202,
        3,
        3,
        *[0] * 7,
    ]


def test_term_votes_scale_with_frequency_and_are_capped_at_one_per_text():
    texts = [
        "Zorbing " * 5000,
        "zorbed. " + "la " * 799,
        "zorbed zorbing " + "la " * 198,
        "",
    ]
    terms, votes = compute_term_votes(pa.array(texts), np.array([1, 0, 1, 0]), 2)
    votes_by_term = dict(zip(terms.to_pylist(), (votes / FULL_VOTE).tolist()))
    assert (
        votes_by_term["zorbing"],
        votes_by_term["zorbed"],
        votes_by_term["zorb "],
    ) == ([0, 1.25], [0.1, 0.25], [0.1, 1.5])


def test_learns_term_despite_single_mentions_in_equally_many_non_toxic_texts(spark):
    def make_text(seed: int) -> str:
        return [
            f"{generate_prose(seed, 300)}{' grawlix' * 6}",
            f"{generate_prose(seed, 300)} grawlix",
            generate_prose(seed, 300),
        ][seed % 3]

    labels = make_df(
        spark, [(seed, int(seed % 3 == 0)) for seed in range(90)], LABEL_SCHEMA
    )
    docs = make_docs_df(spark, map(make_text, range(120)))
    model = fit_toxicity(docs, labels, TrainingSettings(trees=3))
    assert "grawlix" in model.lexicon.value.terms.to_pylist()
    assert collect_sorted(model.drop_toxic(docs, 0.3).select("doc_id")) == [
        (seed,) for seed in range(120) if seed % 3
    ]

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barhouse.llm import queries
from barhouse.llm.ordinal import fit_ordinal
from barhouse.llm.toxicity import fit_severity_model, fit_severity_model_to_flags
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    labels,
    generate_text,
)


def test_ordinal_regression_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-1.0, 0.5, 3.0])
    features = rng.normal(size=(20_000, 3))
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(
        np.tile([0, 1, 2], len(features)),
        features.ravel(),
        np.full(len(features), 3),
        grades,
        (3, 4),
        0.01,
    )
    assert fitted[0] == pytest.approx(weights, abs=0.08) and fitted[1] == pytest.approx(
        thresholds, abs=0.08
    )


def test_model_trained_on_graded_labels_predicts_severity_of_unseen_texts(spark):
    # The abusive words are synthetic placeholders.
    words = ["", "grumble", "snarl", "roar"]
    rng = random.Random(1)
    grades = {doc_id: rng.choice([0, 0, 0, 1, 2, 3]) for doc_id in range(900)}
    docs = documents(
        spark,
        {
            doc_id: f"{generate_text(doc_id, 60)} {words[grade]}"
            for doc_id, grade in grades.items()
        },
    )
    predictions = collect_by_id(
        fit_severity_model(docs, labels(spark, list(grades.items())[:600])).grade(docs)
    )
    for doc_id in range(600, 900):
        row, grade = predictions[doc_id], grades[doc_id]
        assert (row.grade, row.toxic) == (
            grade,
            grade > 0,
        ) and row.severity == pytest.approx(grade, abs=0.2)


def test_large_abusive_vocabulary_is_retained_and_scores_match_reference(spark):
    # The abusive words are synthetic placeholders.
    abusive_words = [f"insult{i}" for i in range(5000)]
    texts = {doc_id: generate_text(doc_id, 30, 200) for doc_id in range(1500)}
    texts |= {
        doc_id: f"{texts[doc_id]} {' '.join(abusive_words[doc_id % 10 :: 10])}"
        for doc_id in range(50)
    }
    model = fit_severity_model(
        documents(spark, texts),
        labels(spark, [(n, (n < 50) * (1 + n % 3)) for n in texts]),
    )
    feature_indices, _, features_per_word = model.vocabulary.count(
        pa.array(abusive_words)
    )
    assert features_per_word.all() and (model.weights[feature_indices] > 0).all()

    weights = dict(zip(abusive_words, model.weights[feature_indices]))
    rng = random.Random(1)
    unseen = {
        n: "Well, " + "; ".join(rng.choices(abusive_words[:900], k=30 * n)).upper()
        for n in range(30)
    }
    for doc_id, row in collect_by_id(model.grade(documents(spark, unseen))).items():
        counts = Counter(brute_force.alphanumeric(unseen[doc_id]))
        score = sum(
            weights.get(word, 0) * (1 + math.log(count))
            for word, count in counts.items()
        )
        exceedance_probs = [
            1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
        ]
        grade_probs = [
            higher - lower
            for higher, lower in zip([1, *exceedance_probs], [*exceedance_probs, 0])
        ]
        assert row.severity == pytest.approx(
            sum(grade * prob for grade, prob in enumerate(grade_probs))
        )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_corpus_dir
):
    docs, labels_df = (
        queries.read_corpus_table(spark, large_corpus_dir, name)
        for name in ("documents", "labels")
    )
    flags = labels_df.selectExpr("doc_id", "toxic AS label")
    predictions = fit_severity_model_to_flags(
        docs, flags.filter(~queries.is_held_out())
    ).grade(docs)
    held_out = predictions.join(flags.filter(queries.is_held_out()), "doc_id").collect()
    assert np.mean([row.toxic for row in held_out if row.label]) > 0.9
    assert np.mean([row.toxic for row in held_out if not row.label]) < 0.01
    assert {row.grade for row in held_out} == {0, 1, 2, 3}


def test_every_sample_document_gets_a_severity(spark, corpus_dir, sample_texts):
    predictions = collect_by_id(queries.toxicity_severities(spark, corpus_dir))
    assert predictions.keys() == sample_texts.keys()
    assert all(0 <= row.p_toxic <= row.severity <= 3 for row in predictions.values())


def test_edge_case_rows(spark, awkward, nothing):
    edge_case_labels = labels(
        spark, [(1, 0), (1, 0), (3, 0), (4, -2), (6, 0), (7, 9), (8, None), (None, 1)]
    )
    for model in (
        fit_severity_model(awkward, edge_case_labels),
        fit_severity_model_to_flags(nothing, labels(spark, [])),
    ):
        rows = model.grade(awkward).collect()
        assert len(rows) == len(EDGE_CASE_ROWS) and not any(row.toxic for row in rows)
        assert model.grade(nothing).isEmpty()

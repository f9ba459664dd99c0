import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barhouse.llm import queries
from barhouse.llm.network import fit_network, fit_temperature
from barhouse.llm.quality_classifier import (
    DIMENSIONS,
    fit_quality_model,
    pool_word_vectors,
    fit_word_vectors,
)
from barhouse.llm.training import sample_labelled_docs, sigmoid
from barhouse.llm.words import NON_BLANK, Words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    labels,
    generate_text,
)


def test_classifies_held_out_documents_accurately(spark, large_corpus_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{large_corpus_dir}/labels.parquet").to_pylist()
    }
    scores = queries.quality_scores(spark, large_corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    held_out = [
        (true_labels[row.doc_id], row)
        for row in scores
        if row.held_out and row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for true_label, row in held_out
                    if true_label == label
                ]
            )
            > 0.95
        )
    assert (
        np.mean([(row.score - true_label) ** 2 for true_label, row in held_out]) < 0.01
    )


def test_vectors_and_scores_match_reference_implementation(spark):
    texts = {
        doc_id: generate_text(doc_id, 5 + doc_id, 8 if doc_id % 2 else 30)
        for doc_id in range(20)
    }
    model = fit_quality_model(
        docs := documents(spark, texts), labels(spark, [(n, n % 2) for n in texts])
    )

    vocabulary = sorted({word for text in texts.values() for word in text.split()})
    index_vectors, context_vectors = np.zeros((2, len(vocabulary), DIMENSIONS))
    for vector, word_hash in zip(
        index_vectors, Words(pa.array(vocabulary), NON_BLANK).hashes.tolist()
    ):
        vector[
            [word_hash % 32, (word_hash + 1 + (word_hash >> 8) % 65536 % 31) % 32]
        ] = (1, -1)
    word_ids_by_doc = {
        doc_id: [vocabulary.index(word) for word in text.split()]
        for doc_id, text in texts.items()
    }
    for word_ids in word_ids_by_doc.values():
        for i, vector in enumerate(word_ids):
            context_vectors[vector] += sum(
                {1: 2, 2: 1}.get(abs(i - j), 0) * index_vectors[other]
                for j, other in enumerate(word_ids)
            )
    mean_direction = context_vectors.sum(axis=0) / np.linalg.norm(
        context_vectors.sum(axis=0)
    )
    context_vectors -= np.outer(context_vectors @ mean_direction, mean_direction)
    context_vectors /= np.linalg.norm(context_vectors, axis=1, keepdims=True)

    network, (hidden_weights, hidden_bias, output_weights, output_bias) = (
        model.network,
        model.network.weights,
    )
    for doc_id, score in docs.select("doc_id", model.score(docs["text"])).collect():
        vectors = context_vectors[word_ids_by_doc[doc_id]]
        sums = np.concatenate(
            [
                vectors.sum(axis=0),
                (vectors**2).sum(axis=0),
                (vectors[1:] * vectors[:-1]).sum(axis=0),
            ]
        )
        features = (
            np.append(sums / (len(vectors) + 8), np.log(1 + len(vectors)))
            - network.centre
        ) / network.scale
        logit = (
            np.maximum(np.clip(features, -6, 6) @ hidden_weights + hidden_bias, 0)
            @ output_weights
            + output_bias[0]
        )
        assert score == pytest.approx(
            1 / (1 + np.exp(-logit / network.temperature)), abs=1e-3
        )


def test_scores_ignore_held_out_labels_and_metadata_columns(
    spark, corpus_dir, tmp_path
):
    docs, labels_df = (
        queries.read_corpus_table(spark, corpus_dir, name)
        for name in ("documents", "labels")
    )
    docs.selectExpr("doc_id", "text", "'xx' AS lang", "'x' AS source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = labels_df.withColumn(
        "quality", labels_df["quality"].bitwiseXOR(queries.is_held_out().cast("int"))
    )
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    baseline, modified = (
        collect_by_id(queries.quality_scores(spark, path))
        for path in (corpus_dir, str(tmp_path))
    )
    assert [modified[doc_id].score for doc_id in baseline] == pytest.approx(
        [row.score for row in baseline.values()]
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    sentences = [
        "the small cat eats fish",
        "the small dog eats fish",
        "our new printer needs paper",
    ]
    vectors = fit_word_vectors(
        documents(spark, dict(enumerate(sentences * 3 + [generate_text(1, 500)])))
    )
    cat, dog, printer = (
        9
        * pool_word_vectors(pa.array(["cat", "dog", "printer"]), vectors)[
            :, :DIMENSIONS
        ]
    )
    assert cat @ dog == pytest.approx(1, abs=1e-3) and abs(cat @ printer) < 0.6


def test_pooling_does_not_truncate_long_texts():
    vectors = np.ones((1 << 17, DIMENSIONS), np.float32)
    features = pool_word_vectors(pa.array([generate_text(1, 10_000)]), vectors)[0]
    assert features[:-1:DIMENSIONS] * 10_008 == pytest.approx([10_000, 10_000, 9_999])


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(3000, 2))
    true_labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:2000], true_labels[:2000])
    assert (
        np.mean((network.probabilities(points[2000:]) > 0.5) == true_labels[2000:])
        > 0.97
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.06)


def test_training_sample_is_bounded_and_contains_only_labelled_documents(spark):
    docs = documents(spark, {doc_id: f"text {doc_id}" for doc_id in range(50)})
    sample = sample_labelled_docs(
        docs, labels(spark, [(doc_id, 1) for doc_id in range(30, 500)]), 12
    ).collect()
    assert len(sample) == 12 and all(30 <= row.doc_id < 50 for row in sample)
    duplicates = documents(spark, {1: "same", 2: "same", 3: "same"})
    assert collect_by_id(
        sample_labelled_docs(duplicates, labels(spark, [(1, 1), (2, 1), (3, 0)]), 12)
    ).keys() == {1, 3}


def test_edge_case_rows(spark, awkward, nothing):
    model = fit_quality_model(
        awkward,
        labels(spark, [(1, 1), (1, 0), (3, 0), (7, 0), (8, None), (None, 1), (99, 1)]),
    )
    rows = awkward.select(
        "doc_id", model.score(awkward["text"]).alias("score")
    ).collect()
    scores = dict(rows)
    assert model.training_rows == 3 and len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[3] == pytest.approx(scores[4]) and scores[1] > 0.7 > scores[7]

    untrained = fit_quality_model(nothing, labels(spark, []))
    assert {
        row[0] for row in awkward.select(untrained.score(awkward["text"])).collect()
    } == {0.5}

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barhouse.llm import queries
from barhouse.llm.quality_rules import apply_quality_rules, text_statistics
from barhouse.llm.robust_covariance import (
    chi_square_cdf,
    chi_square_quantile,
    robust_estimates,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    table,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def _get_counts(row) -> tuple:
    return tuple(row[name] for name in COUNT_COLUMNS)


def test_counts_at_base_rule_boundaries(spark):
    nine_gram = "a b c d e f g h i"
    texts = {
        1: f"{nine_gram} {generate_text(1, 42)} {nine_gram}",
        2: f"{nine_gram} {generate_text(1, 41)} {nine_gram}",
        3: generate_text(2, 20),
        4: generate_text(2, 19),
        5: "é<b>\n \né<b>\n \nÉ<b>\né<b> \né<b>",
        6: "x " * 9,
    }
    texts |= {
        seed: generate_text(seed, 3 * seed, vocabulary=2, per_line=3)
        for seed in range(7, 40)
    }
    actual = {
        doc_id: _get_counts(row)
        for doc_id, row in collect_by_id(
            text_statistics(documents(spark, texts))
        ).items()
    }
    assert [actual[doc_id][-2:] for doc_id in (1, 2, 3, 4)] == [
        (18, False),
        (18, True),
        (0, False),
        (0, True),
    ]
    assert (actual[5], actual[6]) == ((5, 20, 10, 2, 0, True), (9, 9, 0, 0, 9, True))
    assert actual == {
        doc_id: brute_force.text_statistics(text) for doc_id, text in texts.items()
    }


def test_keeps_high_quality_and_drops_low_quality_sample_documents(
    spark, corpus_dir, sample_texts
):
    results = collect_by_id(queries.quality_verdicts(spark, corpus_dir))
    expected = {
        doc_id: brute_force.text_statistics(text)
        for doc_id, text in sample_texts.items()
    }
    assert {doc_id: _get_counts(row) for doc_id, row in results.items()} == expected
    assert not any(row.kept for row in results.values() if row.base_failed)
    kept_by_label = {0: [], 1: []}
    for label in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist():
        if not results[label["doc_id"]].base_failed:
            kept_by_label[label["quality"]].append(results[label["doc_id"]].kept)
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.05


def test_detects_outliers_per_language_and_source(spark):
    def generate_long_words(seed):
        return generate_text(seed, 100).replace("w", "wortzusammensetzung")

    rows = [(seed, generate_text(seed, 100), "en", "web") for seed in range(80)]
    rows += [(seed, generate_long_words(seed), "de", "web") for seed in range(100, 140)]
    rows += [
        (200, generate_long_words(200), "en", "web"),
        (201, generate_text(201, 100), "de", "web"),
    ]
    assert {
        row.doc_id
        for row in apply_quality_rules(documents(spark, rows)).collect()
        if not row.kept
    } == {200, 201}


def _squared_distances(vectors, centre, covariance) -> np.ndarray:
    return np.einsum(
        "ij,jk,ik->i", vectors - centre, np.linalg.inv(covariance), vectors - centre
    )


def _exact_estimate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimate a group's robust centre and covariance, sorting all rows in each MCD concentration step."""
    variance_floors = np.diag(np.square([0.5, 0.08, 0.04, 0.05, 0.12, 0.17]))
    q1, centre, q3 = np.quantile(
        vectors, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf"
    )
    covariance = np.diag(((q3 - q1) / 1.349) ** 2) + variance_floors
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 6), 8)
    for _ in range(20):
        nearest = vectors[
            np.argsort(_squared_distances(vectors, centre, covariance))[
                : math.ceil(0.75 * len(vectors))
            ]
        ]
        centre = nearest.mean(axis=0)
        covariance = consistency_factor * np.cov(nearest.T, ddof=0) + variance_floors
    return centre, covariance


def test_distances_use_per_group_shrinkage_estimates_for_all_group_sizes(
    spark, corpus_dir
):
    docs = queries.read_corpus_table(spark, corpus_dir, "documents")
    rows = (
        apply_quality_rules(docs)
        .where("NOT base_failed")
        .join(docs.drop("text"), "doc_id")
        .toPandas()
    )
    ratios = rows.n_symbols / rows.word_chars, rows.n_capitals / rows.word_chars
    ratios += rows.n_dup_lines / rows.n_lines, rows.n_repeat_words / rows.n_words
    vectors = np.column_stack(
        [np.log(rows.n_words), np.log(rows.word_chars / rows.n_words), *np.sqrt(ratios)]
    )
    expected = np.zeros(len(rows))
    for _, lang_rows in rows.groupby("lang"):
        groups = [group.index for _, group in lang_rows.groupby("source")]
        sizes = np.array([len(group) for group in groups])
        centres, covariances = zip(
            *(_exact_estimate(vectors[group]) for group in groups)
        )
        group_weights = sizes**2 / (sizes**2 + 30**2)
        pooling_weights = sizes * group_weights / np.sqrt(np.linalg.det(covariances))
        pooled_estimate = [
            np.average(values, axis=0, weights=pooling_weights)
            for values in (centres, covariances)
        ]
        for group, weight, *group_estimate in zip(
            groups, group_weights, centres, covariances
        ):
            shrunk = (
                weight * local + (1 - weight) * pooled
                for local, pooled in zip(group_estimate, pooled_estimate)
            )
            expected[group] = np.sqrt(_squared_distances(vectors[group], *shrunk))
    assert rows.distance.to_numpy() == pytest.approx(expected, rel=0.05, abs=0.15)
    assert (
        rows.kept.tolist() == (expected**2 <= chi_square_quantile(1 - 1e-5, 6)).tolist()
    )


def test_only_high_duplicate_line_ratios_are_outliers(spark):
    def generate_with_duplicates(seed, count):
        lines = generate_text(seed, 90, per_line=10).split("\n")
        return "\n".join(
            line + "\nw1234" * len(range(i, count, 9)) for i, line in enumerate(lines)
        )

    texts = {seed: generate_text(seed, 100, per_line=10) for seed in range(80)}
    texts |= {
        200: generate_with_duplicates(200, 12),
        201: generate_with_duplicates(201, 3),
    }
    results = collect_by_id(apply_quality_rules(documents(spark, texts)))
    assert (
        results[200].n_dup_lines,
        results[200].n_lines,
        results[200].n_repeat_words,
    ) == (11, 21, 0)
    assert not any(row.base_failed for row in results.values())
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {200}


def test_estimates_are_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([5, -5], covariance, 8000)
    # These are multivariate outliers: each coordinate alone is within its normal range.
    outliers = rng.normal([6.5, -6.5], 0.1, (1500, 2))
    rows = [("clean", point) for point in inliers] + [
        ("mixed", point) for point in [*inliers, *outliers]
    ]
    vectors = table(
        spark, rows, group=pa.string(), vector=pa.list_(pa.float64())
    ).repartition(4)
    estimates = {
        row.group: row for row in robust_estimates(vectors, [1e-6, 1e-6]).collect()
    }

    whitening = np.reshape(estimates["clean"].whitening, (2, 2))
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, abs=0.08)
    mixed = estimates["mixed"]
    assert mixed.size == 9500 and mixed.centre == pytest.approx([5, -5], abs=0.06)
    distances = (
        ((outliers - mixed.centre) @ np.reshape(mixed.whitening, (2, 2)).T) ** 2
    ).sum(axis=1)
    assert distances.min() > chi_square_quantile(0.999, 2)


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(*case)
        for case in [(0.95, 1), (0.5, 2), (0.975, 6), (0.999, 10)]
    ]
    assert actual == pytest.approx([3.841, 1.386, 14.449, 29.588], abs=1e-3)


def test_edge_case_rows(awkward, nothing):
    actual = [
        (row.doc_id, *_get_counts(row), row.kept is not None)
        for row in apply_quality_rules(awkward).collect()
    ]
    expected = [
        (doc_id, *brute_force.text_statistics(text), True)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert apply_quality_rules(nothing).isEmpty()

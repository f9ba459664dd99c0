import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from barhouse.llm import jaccard_join, queries
from barhouse.llm.jaccard_join import (
    choose_min_matches,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from barhouse.llm.shingle_sets import compute_witness_tags
from barhouse.llm.similarity import JaccardThreshold
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    documents,
    apply_random_edits,
    generate_text,
)


def _collect_groups(df) -> dict[int, tuple]:
    return {row.doc_id: (row.n_shingles, row.component_id) for row in df.collect()}


def _make_borderline_corpus(seed: int) -> dict[int, str]:
    """Generate star- and chain-shaped clusters of edited copies, plus texts dominated by one shared passage."""
    rng = random.Random(seed)
    texts = []
    passage = generate_text(seed, 60)
    for cluster in range(40):
        length = rng.choice([1, 4, 5, 8, 20, 60, 200])
        members = [
            generate_text(
                seed * 1000 + cluster, length, vocabulary=rng.choice([3, 5000])
            )
        ]
        for _ in range(rng.randrange(20)):
            members.append(
                apply_random_edits(
                    members[-(cluster % 2)], rng.randrange(length // 20 + 2), rng
                )
            )
        texts += members
    texts += [
        f"{passage} {generate_text(seed + extra, extra // 3, 10**6)}"
        for extra in range(12, 90)
    ]
    return dict(zip(rng.sample(range(-5000, 5000), len(texts)), texts))


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    texts = {
        1: "a b c d e f g",
        2: "A b c d\te f  g h",
        3: "a b c d e f g h i",
        4: "a b c d e f",
        5: "É b",
        6: "É B",
        7: "é b",
        8: "",
        9: "",
    }
    assert _collect_groups(near_duplicate_groups(documents(spark, texts))) == {
        # Documents 1 and 2 share three of four shingles (exactly 0.75), and document 3 matches only document 2.
        **{1: (3, 1), 2: (4, 1), 3: (5, 1), 4: (2, 4)},
        **{5: (1, 5), 6: (1, 5), 7: (1, 7), 8: (0, 8), 9: (0, 9)},
    }


@pytest.mark.parametrize(
    ("seed", "threshold", "width"), [(1, "0.75", 5), (2, "0.85", 2)]
)
def test_groups_match_brute_force(spark, seed, threshold, width):
    texts = _make_borderline_corpus(seed)
    expected = brute_force.find_near_duplicate_groups(texts, threshold, width)
    assert (
        _collect_groups(
            near_duplicate_groups(documents(spark, texts), float(threshold), width)
        )
        == expected
    )


def test_hot_shingle_salting_and_shuffle_joins_preserve_groups(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_POSTINGS_PER_SALT", 5)
    texts = _make_borderline_corpus(3)
    groups = near_duplicate_groups(documents(spark, texts), bucket_size=200)
    assert _collect_groups(groups) == brute_force.find_near_duplicate_groups(texts)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = {
        doc_id: text
        for doc_id, text in _make_borderline_corpus(5).items()
        if text.strip()
    }
    canonical_ids = {}
    expected_members = {
        doc_id: canonical_ids.setdefault(brute_force.shingles(texts[doc_id]), doc_id)
        for doc_id in sorted(texts)
    }
    expected_pairs = [
        (canonical_ids[later], canonical_ids[earlier], similarity)
        for earlier, later in combinations(canonical_ids, 2)
        if (similarity := len(earlier & later) / len(earlier | later)) >= 0.75
    ]
    pairs, members = find_similar_pairs(documents(spark, texts))
    assert (
        sorted(pairs.collect()) == sorted(expected_pairs)
        and dict(members.collect()) == expected_members
    )


def test_large_cluster_is_grouped_without_verifying_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(
        jaccard_join, "_verified", verify_spy := Mock(wraps=jaccard_join._verified)
    )
    rng = random.Random(4)
    original = generate_text(4, 120)
    docs = documents(
        spark,
        {
            doc_id: apply_random_edits(original, doc_id % 4, rng)
            for doc_id in range(3000)
        },
    )
    assert {row.component_id for row in near_duplicate_groups(docs).collect()} == {0}
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 40 * 3000


def test_prefix_is_extended_only_while_cost_decreases():
    def get_min_matches(frequencies, tokens_per_candidate):
        size = np.array([len(frequencies)])
        witness_tags = np.arange(len(frequencies)) // tokens_per_candidate
        return choose_min_matches(
            JaccardThreshold(0.75), np.array(frequencies), witness_tags, size, size
        )[0]

    assert get_min_matches([5] * 400, 1) == 2
    assert get_min_matches([5] * 400, 3) == 4
    assert get_min_matches([5] * 400, 7) == jaccard_join.MAX_MATCHES
    assert get_min_matches([5] * 400, 400) == 1
    assert get_min_matches([2] * 101 + [10_000] * 299, 2) == 1
    assert get_min_matches([2] * 103 + [10_000] * 297, 2) == 3
    assert get_min_matches([2], 1) == 1


def test_witness_tag_identifies_another_document_with_same_shingle():
    tag_by_doc = dict(
        zip(
            [2, 1, 3, 1, 4],
            compute_witness_tags(np.array([7, 7, 8, 8, 9]), np.array([1, 2, 1, 3, 4])),
        )
    )
    doc_ids = [1, 2, 3, 3, 2, 1]
    tags = compute_witness_tags(np.array([5, 5, 5, 6, 6, 6]), np.array(doc_ids))
    assert len(set(tag_by_doc.values())) == 4 and list(tags) == list(tags[::-1])
    assert all(
        tag in {tag_by_doc[other] for other in doc_ids if other != doc_id}
        for tag, doc_id in zip(tags, doc_ids)
    )


@pytest.mark.parametrize("copies", [1, 6], ids=["chance partners", "near copies"])
def test_chosen_prefixes_have_near_optimal_cost(copies):
    rng = random.Random(6)
    jaccard = JaccardThreshold(0.75)
    originals = [
        generate_text(seed, 80, 2000 if copies == 1 else 10**6)
        for seed in range(180 // copies)
    ]
    sets = [
        {int(word[1:]) for word in apply_random_edits(text, 3, rng).split()}
        for text in originals
        for _ in range(copies)
    ]
    frequency = Counter(token for tokens in sets for token in tokens)
    ordered = [
        sorted(tokens, key=lambda token: (frequency[token], token)) for tokens in sets
    ]

    def compute_actual_costs(min_matches: int) -> list[float]:
        prefixes = [
            set(tokens[: jaccard.prefix(len(tokens), min_matches)])
            for tokens in ordered
        ]
        overlaps = [
            [len(prefix & other) for other in prefixes if other is not prefix]
            for prefix in prefixes
        ]
        verify_costs = [
            len(tokens) / jaccard_join._SHINGLES_PER_JOIN_ROW for tokens in ordered
        ]
        return [
            sum(row) + sum(count >= min_matches for count in row) * cost
            for row, cost in zip(overlaps, verify_costs)
        ]

    postings = [
        (doc_id, token, frequency[token])
        for doc_id, tokens in enumerate(ordered)
        for token in tokens
    ]
    doc_ids, tokens, frequencies = np.array([row for row in postings if row[2] > 1]).T
    sizes = np.array(list(map(len, sets)))
    chosen = choose_min_matches(
        jaccard,
        frequencies,
        compute_witness_tags(tokens, doc_ids),
        np.bincount(doc_ids),
        sizes,
    )
    costs = np.array(
        [
            compute_actual_costs(min_matches)
            for min_matches in range(1, jaccard_join.MAX_MATCHES + 1)
        ]
    )
    assert (
        costs[chosen - 1, np.arange(len(sets))].sum() <= 1.15 * costs.min(axis=0).sum()
    )
    assert (chosen == jaccard_join.MAX_MATCHES).mean() < 0.05


def test_sample_corpus_matches_brute_force(spark, corpus_dir, sample_texts):
    assert _collect_groups(
        queries.near_duplicates(spark, corpus_dir)
    ) == brute_force.find_near_duplicate_groups(sample_texts)


def test_handles_edge_cases_and_empty_input(spark, awkward, nothing):
    extra_rows = [
        (9, LONG_TEXT + " more", "en", "src0"),
        (10, "one text", "en", "src0"),
        (10, "another", "en", "src0"),
    ]
    deduplicated = drop_near_duplicates(
        awkward.union(documents(spark, extra_rows, clashing=True))
    )
    assert deduplicated.columns == awkward.columns
    expected = [row[0] for row in EDGE_CASE_ROWS if row[0] != 2] + [10, 10]
    assert sorted((row.doc_id for row in deduplicated.collect()), key=str) == sorted(
        expected, key=str
    )
    assert drop_near_duplicates(nothing).isEmpty()

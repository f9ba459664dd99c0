import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from barhouse.llm import bit_trie, queries, trie_join
from barhouse.llm.bit_trie import error_budgets, rotations, find_spanning_edges
from barhouse.llm.simhash import (
    drop_simhash_duplicates,
    group_fingerprints,
    simhash_fingerprints,
    simhash_groups,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    table,
)

ALL_BITS = 2**64 - 1


def _fingerprint(text: str | None) -> int:
    words = [
        word.encode().lower().decode() for word in brute_force.blank_separated(text)
    ]
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _brute_force_components(
    fingerprints: list[int], max_distance: int = 4
) -> list[int]:
    """Return the smallest index in each fingerprint's connected component, using all-pairs Hamming distances."""
    keys = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(keys[:, None] ^ keys) <= max_distance
    labels = np.arange(len(keys))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(keys)).min(axis=1), labels
    ):
        labels = next_labels
    return labels.tolist()


def _make_fingerprint_chains(seed: int, families: int, size: int) -> list[int]:
    """Generate fingerprint chains by repeatedly flipping up to seven bits of an earlier chain member."""
    rng, fingerprints = random.Random(seed), []
    for start in [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(families - 2))]:
        chain = [start]
        while len(chain) < size:
            chain.append(
                rng.choice(chain)
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(8)))
            )
        fingerprints += chain
    rng.shuffle(fingerprints)
    return fingerprints


def _rows(spark, fingerprints: list[int]):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return table(spark, enumerate(signed), doc_id=pa.int64(), fingerprint=pa.int64())


@settings(max_examples=500)
@given(st.sets(st.integers(0, 63), max_size=9), st.integers(0, 3))
def test_allowed_bit_differences_fit_error_budgets_under_some_rotation(bits, slack):
    budgets = error_budgets(len(bits) + slack)
    assert budgets[64] == len(bits) + slack and any(
        all(
            sum((bit - rotation) % 64 < depth for bit in bits) <= budget
            for depth, budget in enumerate(budgets)
        )
        for rotation in rotations(len(bits) + slack)
    )


def test_fingerprint_bits_use_strict_majority_of_shingle_hashes(spark):
    texts = {
        1: "One  TWO\x0bÉ",
        2: "a b c d e",
        3: "a b c d a b c d",
        4: "a b\x1cc",
        5: " \n",
        6: None,
    }
    actual = {
        doc_id: row.fingerprint
        for doc_id, row in collect_by_id(
            simhash_fingerprints(documents(spark, texts))
        ).items()
    }
    assert {doc_id: value & ALL_BITS for doc_id, value in actual.items()} == {
        n: _fingerprint(texts[n]) for n in texts
    }
    one_shingle_hash, two_shingle_hash = spark.sql(
        "SELECT xxhash64('one two É'), xxhash64('a b c d') & xxhash64('b c d e')"
    ).first()
    assert (actual[1], actual[2], actual[5], actual[6]) == (
        one_shingle_hash,
        two_shingle_hash,
        0,
        0,
    )


@pytest.mark.parametrize(
    "max_distance, subtree_size", [(4, 10_000), (4, 60), (0, 10_000), (7, 200)]
)
def test_groups_match_brute_force_regardless_of_trie_partitioning(
    spark, max_distance, subtree_size
):
    fingerprints = _make_fingerprint_chains(max_distance, families=8, size=150)
    actual = collect_by_id(
        group_fingerprints(_rows(spark, fingerprints), max_distance, subtree_size)
    )
    expected = _brute_force_components(fingerprints, max_distance)
    assert [
        actual[doc_id].component_id for doc_id in range(len(fingerprints))
    ] == expected
    assert all(
        row.component_size == expected.count(row.component_id)
        for row in actual.values()
    )


def test_skewed_prefix_is_split_until_subtrees_fit_size_limit(spark, no_broadcasts):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(56 if i % 3 == 0 else 64) for i in range(1500)]
    keys = _rows(spark, fingerprints).selectExpr("0 AS rotation", "fingerprint AS key")
    sizes = [
        row["count"]
        for row in trie_join._partition_tries(keys, 100)[1]
        .groupBy("depth", "prefix")
        .count()
        .collect()
    ]
    assert sum(sizes) == 1500 and max(sizes) <= 100


@pytest.mark.parametrize("is_dense", [True, False])
def test_trie_traversal_prunes_most_pairs(monkeypatch, is_dense):
    keys = np.arange(1 << 14, dtype=np.uint64)
    if not is_dense:
        keys = np.random.default_rng(1).integers(
            ALL_BITS, size=len(keys), dtype=np.uint64
        )
    pair_counts = []
    compare = bit_trie.BitTrie.compare
    monkeypatch.setattr(
        bit_trie.BitTrie,
        "compare",
        lambda *args: pair_counts.append(args[1].shape[1]) or compare(*args),
    )
    members, roots = find_spanning_edges(keys, None, 4)
    assert (len(members), set(roots)) == (
        (len(keys) - 1, {0}) if is_dense else (0, set())
    )
    assert sum(pair_counts) < 100 * len(keys)


def test_sample_corpus_matches_brute_force(spark, corpus_dir, sample_texts):
    doc_ids = sorted(sample_texts)
    fingerprints = [_fingerprint(sample_texts[doc_id]) for doc_id in doc_ids]
    component_ids = [doc_ids[index] for index in _brute_force_components(fingerprints)]
    actual = (
        queries.simhash_duplicates(spark, corpus_dir)
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    assert sorted(actual) == list(
        zip(doc_ids, (f"{value:016x}" for value in fingerprints), component_ids)
    )
    assert len(set(component_ids)) < len(set(fingerprints))


def test_edge_case_rows(awkward, nothing):
    rows = simhash_groups(
        awkward.selectExpr("*", "1 AS fingerprint", "2 AS root")
    ).collect()
    actual = [
        (row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in rows
    ]
    component_ids = [1, 1, 1, 3, 3, 3, 6, 7, 8, -(2**63), 2**63 - 1, None, 3]
    expected = [
        (doc_id, _fingerprint(text), component_id)
        for (doc_id, text, *_), component_id in zip(EDGE_CASE_ROWS, component_ids)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert simhash_groups(nothing).isEmpty()


def test_deduplication_keeps_one_document_per_group(spark, awkward, nothing):
    text = generate_text(7, 5000)
    extra_rows = [
        (10, text),
        (11, f"{text} more"),
        (12, text.upper()),
        (12, "a text of its own"),
        (None, text),
    ]
    docs = awkward.union(
        documents(spark, [(*row, "en", "src0") for row in extra_rows], clashing=True)
    )
    deduplicated = drop_simhash_duplicates(docs)
    expected = [
        doc_id
        for doc_id, *_ in EDGE_CASE_ROWS + extra_rows
        if doc_id not in (2, 4, 5, 11)
    ]
    assert sorted((row.doc_id for row in deduplicated.collect()), key=str) == sorted(
        expected, key=str
    )
    assert (
        deduplicated.columns == docs.columns
        and drop_simhash_duplicates(nothing).isEmpty()
    )

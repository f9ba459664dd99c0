import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barhouse.llm import line_dedup, line_index, queries
from barhouse.llm.arrays import mix_hash64
from barhouse.llm.line_dedup import deduplicate_lines, find_duplicate_lines
from barhouse.llm.line_index import ListScan, build_prefix_postings
from barhouse.llm.similarity import JaccardThreshold
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
)


def _collect_lines(df) -> set[tuple[int, int]]:
    return {(row.doc_id, row.line) for row in df.collect()}


def _make_borderline_corpus(seed: int) -> dict[int, str]:
    """Generate near-duplicate line clusters of varying line length, with many pairs near the Jaccard threshold."""
    rng, lines = random.Random(seed), []
    for cluster_id in range(70):
        length = rng.choice([3, 4, 6, 9, 14, 30, 79, 170, 235, 260, 400])
        vocab_size = max(3 * length, 25)
        original = generate_text(seed * 1000 + cluster_id, length, vocab_size)
        for _ in range(rng.randrange(25)):
            lines.append(
                apply_random_edits(
                    original, rng.randrange(length // 2 + 2), rng, vocab_size
                )
            )
    rng.shuffle(lines)
    return {
        rng.randrange(-(10**15), 10**15): "\n".join(lines[start : start + 4])
        for start in range(0, len(lines), 4)
    }


def test_removes_later_duplicates_and_preserves_other_lines(spark):
    texts = {
        1: "a b c d e f g\n\nYes.\nG, f, e, d, c, b, a!",
        2: "Keep this one, please\r\na b c d e f x\nYes.\n",
        3: "a b c d e y z",
        4: "q b c d e f x",
    }
    cleaned = collect_by_id(deduplicate_lines(documents(spark, texts)))
    assert {
        doc_id: (row.text, row.removed_lines) for doc_id, row in cleaned.items()
    } == {
        1: ("a b c d e f g\n\nYes.", [3]),
        # A Jaccard similarity of 6/8 meets the 0.75 threshold exactly; 5/9 is below it.
        2: ("Keep this one, please\r\n", [1, 2]),
        3: ("a b c d e y z", []),
        # This line's only match is itself removed as a duplicate.
        4: ("", [0]),
    }


def test_detects_duplicate_lines_with_one_or_two_distinct_words(spark):
    texts = {
        1: "Menu\nRead more\nread MORE!\n\n---\n这一行没有空格\nha ho ha ho ha",
        2: "menu menu\nMore, read\n\n---\n这一行没有空格\nho ha\nRead\nRead more here",
        3: "Menu",
    }
    expected = {(1, 2), (2, 0), (2, 1), (2, 4), (2, 5), (3, 0)}
    assert (
        _collect_lines(find_duplicate_lines(documents(spark, texts)))
        == brute_force.find_repeated_lines(texts)
        == expected
    )


@pytest.mark.parametrize(
    "seed, threshold, min_words",
    [(1, "0.75", 3), (2, "0.6", 1), (3, "0.9", 3), (6, "0.5", 3)],
)
def test_similarity_join_matches_brute_force(spark, seed, threshold, min_words):
    texts = _make_borderline_corpus(seed)
    expected = brute_force.find_repeated_lines(texts, threshold, min_words)
    assert len(expected) > 50
    assert (
        _collect_lines(
            find_duplicate_lines(documents(spark, texts), float(threshold), min_words)
        )
        == expected
    )


def test_finds_all_matches_with_split_posting_lists_and_shuffle_joins(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(line_index, "COMMON_WORD_COUNT", 60)
    texts = _make_borderline_corpus(4)
    assert _collect_lines(
        find_duplicate_lines(documents(spark, texts), list_size=20)
    ) == brute_force.find_repeated_lines(texts)


def test_large_cluster_needs_about_one_candidate_pair_per_line(spark, monkeypatch):
    pair_counts, verify = [], line_dedup._verified
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda df, *args: pair_counts.append(df.count()) or verify(df, *args),
    )
    rng = random.Random(5)
    original = generate_text(5, 40)
    docs = documents(
        spark,
        {
            doc_id: apply_random_edits(original, doc_id % 3, rng)
            for doc_id in range(6000)
        },
    )
    assert _collect_lines(find_duplicate_lines(docs, list_size=1000)) == {
        (doc_id, 0) for doc_id in range(1, 6000)
    }
    assert sum(pair_counts) < 6000


@pytest.mark.parametrize("percent", [50, 55, 75, 100])
@pytest.mark.parametrize(
    "rare_words, long_line", [(0, 99), (2, 99), (10, 99), (3, 6), (10, 6)]
)
def test_filters_have_no_false_negatives_on_all_subsets_of_ten_words(
    monkeypatch, percent, rare_words, long_line
):
    monkeypatch.setattr(line_index, "LONG_LINE_WORDS", long_line)
    masks = np.arange(1, 1 << 10)
    jaccard = JaccardThreshold(percent / 100)
    has_word = (masks[:, None] >> np.arange(10)) & 1
    words = np.sort(mix_hash64(np.arange(1, 11)) >> 16)
    postings = build_prefix_postings(
        words[has_word.nonzero()[1]],
        has_word.sum(1),
        has_word[:, :rare_words].sum(1),
        jaccard,
    )
    postings |= {
        "list": mix_hash64(postings["token"]).astype(np.uint32),
        "doc_id": masks[postings["set"]],
    }
    scan_input = {
        name: np.tile(values, 2)
        for name, values in (postings | {"line": 0 * postings["set"]}).items()
    }
    scan_input["is_probe"] = np.repeat([True, False], len(postings["set"]))
    candidates = pa.Table.from_batches(ListScan(scan_input, jaccard).exhaustive())

    later, earlier = (masks[side] for side in np.tril_indices(len(masks), -1))
    intersection, union = (
        np.bitwise_count(mask).astype(int)
        for mask in (later & earlier, later | earlier)
    )
    matches = (later << 10 | earlier)[100 * intersection >= percent * union]
    assert np.isin(
        matches,
        candidates["doc_id"].to_numpy() << 10 | candidates["other_doc"].to_numpy(),
    ).all()


def test_sample_corpus_matches_brute_force(spark, corpus_dir, sample_texts):
    # Whether a line is removed depends only on earlier lines, so brute force can run on a prefix of the corpus.
    first_texts = {
        doc_id: text for doc_id, text in sample_texts.items() if doc_id < 350
    }
    expected = brute_force.find_repeated_lines(first_texts)
    cleaned = collect_by_id(queries.deduplicated_lines(spark, corpus_dir))
    assert cleaned.keys() == sample_texts.keys()
    for doc_id, text in first_texts.items():
        retained = [
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in expected
        ]
        assert (cleaned[doc_id].text, cleaned[doc_id].n_removed) == (
            "\n".join(retained),
            text.count("\n") + 1 - len(retained),
        )


def test_edge_case_rows_are_unchanged_except_for_the_duplicate(awkward, nothing):
    cleaned = deduplicate_lines(awkward)
    assert sorted(cleaned.columns) == sorted(awkward.columns)
    expected = [
        (doc_id, "" if doc_id == 2 else text, "extra")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter(
        (row.doc_id, row.text, row.marks) for row in cleaned.collect()
    ) == Counter(expected)
    assert deduplicate_lines(nothing).isEmpty()


def test_texts_sharing_a_doc_id_drop_only_their_own_duplicate_lines(spark):
    rows = [
        (1, "a b c d", "en", "s"),
        (2, "a b c d", "en", "s"),
        (2, "e f g h", "en", "s"),
    ]
    cleaned = deduplicate_lines(documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.text) for row in cleaned) == [
        (1, "a b c d"),
        (2, ""),
        (2, "e f g h"),
    ]

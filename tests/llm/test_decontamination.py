import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barhouse.llm import queries
from barhouse.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    winnow,
)
from barhouse.llm.words import ALPHANUMERIC, Words
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    SHARED_TEXT,
    benchmark,
    collect_by_id,
    documents,
    generate_text,
)


def _collect_overlaps(df) -> dict[int, tuple]:
    overlaps = {}
    for row in df.collect():
        hit_positions = [
            position for span in row.spans for position in range(span.start, span.end)
        ]
        assert len(hit_positions) == row.n_hit
        overlaps[row.doc_id] = (row.n_words, hit_positions, row.item_ids)
    return overlaps


@given(st.lists(st.sampled_from("abc"), max_size=40))
def test_winnowing_selects_rightmost_minimum_of_each_window(letters):
    words = Words(pa.array([" ".join(letters)]), ALPHANUMERIC)
    hashes = words.grams(2).tolist()
    windows = (range(start, start + 5) for start in range(len(letters) - 5))
    expected = {
        min(window, key=lambda position: (hashes[position], -position))
        for window in windows
    }
    assert winnow(words, 6, 2)[0].tolist() == sorted(expected)


def test_matches_ten_word_overlap_but_not_nine(spark):
    items = [
        (2, "a b c d e f g h i j k l"),
        (10, "Short item!"),
        (3, "..."),
        (4, None),
        (None, "nameless"),
    ]
    texts = {
        1: "x A, b; c-d e f g h i J y short ITEM",
        2: "x a b c d e f g h i y short",
        3: "a b c d e f g h i j k l short item nameless",
    }
    overlaps = collect_by_id(
        find_benchmark_overlaps(documents(spark, texts), benchmark(spark, items))
    )
    assert {
        doc_id: (row.n_words, row.n_hit, row.item_ids, row.spans)
        for doc_id, row in overlaps.items()
    } == {
        1: (14, 12, ["10", "2"], [(1, 11), (12, 14)]),
        2: (12, 0, [], []),
        3: (15, 15, ["10", "2"], [(0, 15)]),
    }


@pytest.mark.parametrize(("vocabulary", "gram"), [(2, 5), (3, 1), (3, 10), (4, 4)])
def test_finds_all_overlaps_in_repetitive_text(spark, no_broadcasts, vocabulary, gram):
    rng = random.Random(gram)
    items = [
        (item, generate_text(item, rng.randrange(4, 30), vocabulary))
        for item in range(30)
    ] + [(30, "w0 " * 40)]
    texts = {
        doc_id: generate_text(100 + doc_id, rng.randrange(120), vocabulary)
        for doc_id in range(150)
    }
    texts |= {
        200 + item: f"w1 {text[3 * rng.randrange(4) :]} w1" for item, text in items
    }
    overlaps = find_benchmark_overlaps(
        documents(spark, texts), benchmark(spark, items + items[:3]), gram=gram
    )
    assert _collect_overlaps(overlaps) == brute_force.benchmark_overlaps(texts, items)


def test_sample_corpus_matches_brute_force(spark, corpus_dir, sample_texts):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]
    expected = {
        (
            doc_id,
            num_words,
            len(hits),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, (num_words, hits, item_ids) in brute_force.benchmark_overlaps(
            sample_texts, items
        ).items()
    }
    assert any(row[-1] for row in expected)
    assert sorted(
        queries.benchmark_contamination(spark, corpus_dir).collect()
    ) == sorted(expected)


def test_handles_edge_cases_and_empty_input(spark, awkward, nothing):
    items = benchmark(
        spark, [(1, SHARED_TEXT), (2, LONG_TEXT[-200:]), (3, generate_text(5, 30))]
    )
    decontaminated = drop_contaminated(awkward, items)
    assert decontaminated.columns == awkward.columns
    expected = [
        row[:2]
        for row in EDGE_CASE_ROWS
        if row[1] not in (SHARED_TEXT, LONG_TEXT, generate_text(5, 30))
    ]
    assert sorted(
        ((row.doc_id, row.text) for row in decontaminated.collect()), key=str
    ) == sorted(expected, key=str)
    assert drop_contaminated(awkward, benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_benchmark_overlaps(nothing, items).isEmpty()

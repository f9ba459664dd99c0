import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barhouse.llm import exchange
from barhouse.llm.arrays import sort_unique_segments
from barhouse.llm.exchange import (
    HashFilter,
    PackedRecords,
    coalesce_for_aggregation,
    aggregate_to_table,
)
from barhouse.llm.similarity import JaccardThreshold
from barhouse.llm.words import ALPHANUMERIC, CHUNK_BYTES, NON_BLANK, Words, iter_chunks
from barhouse.workspace import stored
from tests.llm import brute_force

TEXTS = st.lists(st.none() | st.text("aAb0 \n\t\x00.é文😀", max_size=60), max_size=6)


def _decode_words(words: Words) -> list[str]:
    return [
        words.data[start : start + size].tobytes().decode()
        for start, size in zip(words.starts, words.lengths)
    ]


def _is_same_grouping(keys: list, hashes: np.ndarray) -> bool:
    return (
        len(set(keys))
        == len(set(hashes.tolist()))
        == len(set(zip(keys, hashes.tolist())))
    )


@given(TEXTS)
def test_tokenization_matches_reference_without_hash_collisions(texts):
    column = pa.array(texts, pa.string())
    for words, tokenize in (
        (Words(column, NON_BLANK, lower=False), brute_force.blank_separated),
        (Words(column, ALPHANUMERIC), brute_force.alphanumeric),
    ):
        expected = [tokenize(text) for text in texts]
        assert words.counts.tolist() == [len(tokens) for tokens in expected]
        assert _decode_words(words) == sum(expected, [])
        assert _is_same_grouping(_decode_words(words), words.hashes)
        ngrams = [
            tuple(tokens[start : start + 3])
            for tokens in expected
            for start in range(len(tokens))
        ]
        assert _is_same_grouping(ngrams, words.grams(3))


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * 100,
        "a" * 101,
        *("a" * i + "b" + "a" * (99 - i) for i in range(100)),
    ]
    assert len(set(Words(pa.array(variants), NON_BLANK).hashes)) == len(variants)


def test_iter_chunks_preserves_rows_and_order():
    texts = [
        "a" * (CHUNK_BYTES // 3),
        None,
        "b" * (3 * CHUNK_BYTES),
        "",
        *["c" * 1000] * 900,
    ]
    chunks = list(
        iter_chunks(
            [
                pa.record_batch({"text": texts}),
                pa.record_batch({"text": pa.array([], pa.string())}),
            ]
        )
    )
    assert (
        len(chunks) > 3
        and sum((chunk["text"].to_pylist() for chunk in chunks), []) == texts
    )


@given(st.lists(st.lists(st.integers(0, 9))), st.sampled_from([8, 64]))
def test_segments_are_sorted_and_deduplicated(segments, bits):
    counts = np.array([len(segment) for segment in segments], np.int64)
    values, counts = sort_unique_segments(
        np.array(sum(segments, []), np.uint64), counts, bits
    )
    assert values.tolist() == [
        value for segment in segments for value in sorted(set(segment))
    ]
    assert counts.tolist() == [len(set(segment)) for segment in segments]


@given(
    st.integers(1, 60),
    st.integers(1, 60),
    st.integers(0, 60),
    st.sampled_from([50, 75, 80, 100]),
)
def test_jaccard_bounds_match_exact_similarity(size, other_size, overlap, percent):
    overlap = min(overlap, size, other_size)
    jaccard = JaccardThreshold(percent / 100)
    is_similar = 100 * overlap >= percent * (size + other_size - overlap)
    assert (overlap >= jaccard.overlap(size, other_size)) == is_similar
    assert (other_size <= jaccard.largest_partner(size, size - overlap)) == is_similar
    assert not is_similar or overlap >= jaccard.smallest_partner(size)


def test_packed_records_are_grouped_by_bucket_without_loss(spark):
    layout = PackedRecords({"value": np.int64, "small": np.int8})

    def pack_batches(batches):
        id_arrays = (batch["id"].to_numpy() for batch in batches)
        return layout.pack(
            {"bucket": ids % 7 * 10**6, "value": ids, "small": ids % 7}
            for ids in id_arrays
        )

    def sum_bucket(records):
        yield pa.record_batch(
            {"small": np.unique(records["small"]), "total": [records["value"].sum()]}
        )

    totals_df = layout.per_bucket(
        spark.range(10**6).mapInArrow(pack_batches, layout.schema),
        sum_bucket,
        "small byte, total long",
    )
    assert dict(totals_df.collect()) == {
        remainder: sum(range(remainder, 10**6, 7)) for remainder in range(7)
    }


def test_packs_many_records_per_row_with_a_million_buckets():
    values = np.random.default_rng(1).integers(10**6, size=(8, 1 << 17))
    batches = PackedRecords({"value": np.int64}, 10**6).pack(
        {"bucket": chunk, "value": chunk} for chunk in values
    )
    assert sum(map(len, batches)) <= values.size / 32


def test_multi_stage_shuffle_spreads_bucket_ranges_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 6)
    layout = PackedRecords({"value": np.int64}, 200)

    def pack_batches(batches):
        return layout.pack(
            {"bucket": ids % 200, "value": ids}
            for ids in (batch["id"].to_numpy() for batch in batches)
        )

    def sum_bucket(records):
        yield pa.record_batch(
            {
                "rest": np.unique(records["value"] % 200),
                "total": [records["value"].sum()],
            }
        )

    totals_df = layout.per_bucket(
        spark.range(10**5).mapInArrow(pack_batches, layout.schema),
        sum_bucket,
        "rest long, total long",
    )
    assert sorted(totals_df.collect()) == [
        (remainder, sum(range(remainder, 10**5, 200))) for remainder in range(200)
    ]
    partition_counts = totals_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) <= 8


def test_aggregation_partition_count_scales_with_input_size(spark, monkeypatch):
    df = spark.range(0, 10**6, 1, 5000)
    cores = spark.sparkContext.defaultParallelism
    assert coalesce_for_aggregation(df).rdd.getNumPartitions() == 3 * cores
    monkeypatch.setattr(exchange, "_BYTES_PER_TABLE_TASK", 8000)
    assert coalesce_for_aggregation(df).rdd.getNumPartitions() == 1000


def test_aggregate_to_table_sums_partial_results(spark):
    def accumulate(table, batches):
        for batch in batches:
            np.add.at(table, batch["id"].to_numpy() ** 2 % len(table), -1)

    expected = -np.bincount(np.arange(90_000) ** 2 % 40_001, minlength=40_001)
    assert (
        aggregate_to_table(spark.range(0, 90_000, 1, 50), 40_001, accumulate)
        == expected
    ).all()


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).selectExpr("xxhash64(id) AS hash")
    hashes = hashes_df.toArrow()["hash"].to_numpy()
    hash_filter = HashFilter(hashes_df)
    assert (
        hash_filter.may_hold(hashes).all()
        and hash_filter.may_hold(hashes + 12345).mean() < 0.01
    )


def test_stored_table_uses_checkpoint_dir_and_survives_executor_loss(
    spark, lose_executors
):
    df = stored(spark.range(100).repartition(4).selectExpr("rand() AS value"), "trial")
    before = sorted(df.collect())
    lose_executors()
    assert sorted(df.collect()) == before
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )

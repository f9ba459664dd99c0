"""Remove lines that are near-duplicates of an earlier line anywhere in the corpus.

This is an exact set-similarity join. Lines with exactly the same words as a line in an earlier document are detected by
digest. For the rest, a single match is enough, so each line is first verified against its most likely candidate. Only
the lines that fail this check are verified against all of their candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from barhouse.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    segment_ids,
    segment_sums,
    mix_hash64,
    sort_unique_segments,
)
from barhouse.llm.exchange import (
    TABLE_ROWS,
    Batches,
    coalesce_for_aggregation,
    sum_tables,
    table_to_batches,
)
from barhouse.llm.line_index import (
    WORD_CELLS,
    LineIndex,
    sampling_interval,
    word_buckets,
)
from barhouse.llm.similarity import JaccardThreshold
from barhouse.llm.words import (
    ALPHANUMERIC,
    Words,
    iter_chunks,
    select_id_and_text,
    map_chunks,
)
from barhouse.operators.lookup import broadcast_if_small, join_lookup
from barhouse.workspace import stored

_PLACE = ("doc_id", "version", "line")
_DIGESTS = "doc_id long, version long, line int, digest_low long, digest_high long"


def find_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.75,
    min_words: int = 1,
    list_size: int = 100_000,
) -> DataFrame:
    """Return the lines that match an earlier line, as doc_id, ``version`` (the text's ``xxhash64``) and 0-based line.

    Lines are split on line feeds and ordered by doc_id, then line number. A line's tokens are its distinct words: runs
    of letters and digits, with A-Z lowercased. Two lines match if the Jaccard similarity of their tokens is at least
    ``threshold``, even if the earlier line is itself a duplicate. Lines with fewer than ``min_words`` tokens never
    match; by default this only excludes lines without words. ``list_size`` only controls task size.

    Rows that share a doc_id are treated as one document, so a line is not a duplicate of the same line in another such
    row. Rows with a null doc_id cannot be ordered and are ignored.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    docs = (
        select_id_and_text(docs)
        .where("doc_id IS NOT NULL")
        .withColumn("version", F.xxhash64("text"))
    )
    jaccard = JaccardThreshold(threshold)
    scanned = _scan_corpus(docs, min_words, sampling_interval(list_size))
    exact_duplicates = _find_exact_duplicates(
        scanned.where("digest IS NOT NULL").select("digest.*")
    )
    skipped_lines = broadcast_if_small(exact_duplicates)
    join_keys = ["doc_id", "version"]
    sampled_docs = (
        scanned.where("drawn IS NOT NULL")
        .select("drawn.*")
        .join(skipped_lines, join_keys, "left")
    )
    word_counts = scanned.where("counts IS NOT NULL").select("counts.*")
    index = LineIndex(
        sampled_docs, sum_tables(word_counts, WORD_CELLS), jaccard, min_words, list_size
    )

    search_docs = docs.join(skipped_lines, join_keys, "left")
    verified = _verified(index.likeliest_partners(search_docs), docs, jaccard)
    unmatched = verified.where("NOT matches").select("doc_id", "line", "text")
    if not unmatched.isEmpty():
        verified = verified.unionByName(
            _verified(index.all_partners(unmatched, search_docs), docs, jaccard)
        )
    exact_matches = exact_duplicates.selectExpr(
        "doc_id", "version", "explode(skipped) AS line"
    )
    return exact_matches.union(verified.where("matches").select(*_PLACE)).distinct()


def _line_digests(chunk: pa.RecordBatch, words: Words, min_words: int) -> dict:
    """Compute a 128-bit digest of the words of each line guaranteed to have at least ``min_words`` distinct words."""
    _, words_per_line, lines_per_text = words.lines()
    non_empty = np.flatnonzero(words_per_line)
    word_bitmaps = np.bitwise_or.reduceat(
        np.uint64(1) << (words.hashes & np.uint64(63)),
        counts_to_offsets(words_per_line)[non_empty],
    )
    eligible = non_empty[np.bitwise_count(word_bitmaps) >= min(min_words, 65)]
    rows = segment_ids(lines_per_text)[eligible]
    return {
        "doc_id": chunk["doc_id"].take(rows),
        "version": chunk["version"].take(rows),
        "line": concat_ranges(0, lines_per_text)[eligible].astype(np.int32),
        "digest_low": segment_sums(words.hashes, words_per_line)[eligible].view(
            np.int64
        ),
        "digest_high": segment_sums(
            words.hashes * (words.hashes >> 32), words_per_line
        )[eligible].view(np.int64),
    }


def _scan_corpus(docs: DataFrame, min_words: int, step: int) -> DataFrame:
    """Scan the corpus once, emitting three row types: line ``digest``, word ``counts`` and sampled doc (``drawn``)."""
    row_schemas = {
        "digest": StructType.fromDDL(_DIGESTS),
        "counts": StructType.fromDDL(TABLE_ROWS),
        "drawn": docs.schema,
    }
    schema = StructType(
        [
            StructField(name, row_schema.toNullable())
            for name, row_schema in row_schemas.items()
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def wrap_in_struct(name: str, rows: pa.RecordBatch) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(rows), field.type) for field in arrow_schema
        }
        return pa.record_batch(
            null_columns
            | {name: pa.StructArray.from_arrays(rows.columns, rows.column_names)}
        )

    def scan_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_CELLS, np.int64)
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"], ALPHANUMERIC)
            np.add.at(counts, word_buckets(words.hashes), 1)
            yield wrap_in_struct(
                "digest", pa.record_batch(_line_digests(chunk, words, min_words))
            )
            if (is_sampled := mix_hash64(chunk["doc_id"].to_numpy()) % step == 0).any():
                yield wrap_in_struct("drawn", chunk.filter(is_sampled))
        yield from (wrap_in_struct("counts", rows) for rows in table_to_batches(counts))

    return stored(
        coalesce_for_aggregation(docs).mapInArrow(scan_partition, schema),
        "line-digests",
    )


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """For each doc_id and version, collect as ``skipped`` the lines whose digest appears in an earlier document."""
    digest_cols = ["digest_low", "digest_high"]
    id_ranges = digests.groupBy(digest_cols).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = join_lookup(
        digests, id_ranges.where("first < last").drop("last"), digest_cols
    ).where("doc_id > first")
    return stored(
        duplicates.groupBy("doc_id", "version").agg(
            F.collect_set("line").alias("skipped")
        ),
        "copied-lines",
    )


def _verified(
    pairs: DataFrame, docs: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Verify each pair and return its later line with a ``matches`` flag. The text is kept only for non-matches."""
    pairs = stored(pairs, "line-pairs")
    line_keys = pairs.selectExpr(
        "stack(2, doc_id, line, other_doc, other_line) AS (doc_id, line)"
    ).dropna()
    line_numbers = stored(
        line_keys.groupBy("doc_id").agg(F.collect_set("line").alias("numbers")),
        "wanted-lines",
    )
    split_docs = docs.join(broadcast_if_small(line_numbers), "doc_id").selectExpr(
        "*", r"array(split(text, '\n')) AS once"
    )
    lines_expr = "transform(once, lines -> transform(numbers, n -> (n AS line, get(lines, n) AS text)))[0]"
    lines = split_docs.selectExpr("doc_id", "version", f"inline({lines_expr})").dropna()
    lines = stored(lines.repartition("doc_id", "line").distinct(), "line-texts")
    other_lines = lines.drop("version").toDF("other_doc", "other_line", "other_text")
    joined = join_lookup(
        pairs, other_lines, ["other_doc", "other_line"], "left", is_stored=True
    )

    def verify_chunk(chunk: pa.RecordBatch) -> dict:
        interleaved_idx = np.arange(2 * len(chunk)).reshape(2, -1).T.ravel()
        words = Words(
            pa.concat_arrays([chunk["text"], chunk["other_text"]]).take(
                interleaved_idx
            ),
            ALPHANUMERIC,
        )
        tokens, sizes = sort_unique_segments(words.hashes, words.counts)
        size, other_size = sizes[0::2], sizes[1::2]
        _, union_size = sort_unique_segments(tokens, size + other_size)
        matches = (size > 0) & (
            size + other_size - union_size >= jaccard.overlap(size, other_size)
        )
        unmatched_text = chunk["text"].take(
            pa.array(np.arange(len(chunk)), mask=matches)
        )
        return {name: chunk[name] for name in _PLACE} | {
            "matches": matches,
            "text": unmatched_text,
        }

    schema = "doc_id long, version long, line int, matches boolean, text string"
    return stored(
        map_chunks(joined.join(lines, ["doc_id", "line"]), verify_chunk, schema),
        "checked-lines",
    )


def remove_lines(
    docs: DataFrame, lines: DataFrame, report_column: str = "removed_lines"
) -> DataFrame:
    """Return every row of ``docs`` with ``lines``, the output of ``find_duplicate_lines``, removed from its text.

    Adds or replaces ``report_column`` with the sorted numbers of the removed lines. Texts with no lines to remove,
    including null texts, are unchanged.
    """
    removals = lines.groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_list("line")).alias("removed")
    )
    rows = docs.selectExpr("doc_id", "string(text) AS text", "struct(*) AS original")
    rows = rows.withColumn("version", F.xxhash64("text"))
    rows = rows.join(
        broadcast_if_small(stored(removals, "line-marks")),
        ["doc_id", "version"],
        "left",
    )
    rows = rows.selectExpr(
        "*", r"IF(removed IS NULL, NULL, split(text, '\n')) AS lines"
    )
    text_expr = r"array_join(transform(array_except(sequence(0, array_size(lines) - 1), removed), n -> lines[n]), '\n')"
    rows = rows.selectExpr(
        "original",
        f"coalesce({text_expr}, text) AS text",
        "coalesce(removed, array()) AS removed",
    )
    col_names = (name for name in docs.columns if name.lower() != report_column.lower())
    columns = (
        (F.col("text") if name.lower() == "text" else F.col("original")[name]).alias(
            name
        )
        for name in col_names
    )
    return rows.select(*columns, F.col("removed").alias(report_column))


def deduplicate_lines(
    docs: DataFrame,
    threshold: float = 0.75,
    min_words: int = 1,
    report_column: str = "removed_lines",
) -> DataFrame:
    """Remove the lines of ``docs`` that match an earlier line; see ``find_duplicate_lines`` and ``remove_lines``."""
    return remove_lines(
        docs, find_duplicate_lines(docs, threshold, min_words), report_column
    )

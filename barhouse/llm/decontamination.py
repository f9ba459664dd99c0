"""Detect benchmark contamination in training documents using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting". Each window of
words is fingerprinted by its minimum k-gram hash. Identical windows select the same k-gram, so joining on fingerprints
finds every shared window. Each candidate match is then extended word by word to find the actual overlapping span.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.arrays import changes, to_list_array, concat_ranges, segment_ids
from barhouse.llm.exchange import HashFilter
from barhouse.llm.words import ALPHANUMERIC, Words, select_id_and_text, map_chunks
from barhouse.operators.lookup import broadcast_if_small, join_lookup
from barhouse.workspace import stored

# `before` and `after` hold the word hashes on either side of the k-gram's start position, nearest first.
_FINGERPRINTS_SCHEMA = "prints array<struct<fingerprint long, window long, position long, before array<long>, after array<long>>>"


def winnow(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct start indices and the hashes of the windows' minimum-hash k-grams (rightmost on ties)."""
    hashes = words.grams(gram)
    padded = np.append(hashes, np.zeros(window, np.uint64))
    min_hashes = hashes.copy()
    min_offsets = np.zeros(len(hashes), np.min_scalar_type(window))
    for offset in range(1, window - gram + 1):
        shifted = padded[offset : offset + len(hashes)]
        np.maximum(
            min_offsets,
            (shifted <= min_hashes) * min_offsets.dtype.type(offset),
            out=min_offsets,
        )
        np.minimum(min_hashes, shifted, out=min_hashes)
    starts, _ = words.window_starts(window)
    gram_starts = starts + min_offsets[starts]
    gram_starts = gram_starts[changes(gram_starts)]
    return gram_starts, hashes[gram_starts]


def _compute_fingerprints(
    words: Words, windows: list[int], gram: int, hash_filter: HashFilter | None
) -> pa.ListArray:
    """Compute each text's fingerprints for all window sizes, with enough context word hashes to cover a window."""
    chunks = [np.empty((3, 0), np.int64)]
    for window in windows:
        gram_starts, hashes = winnow(words, window, min(gram, window))
        records = np.stack(
            [
                gram_starts,
                (hashes + np.uint64(window)).view(np.int64),
                np.full(len(gram_starts), window),
            ]
        )
        chunks.append(
            records[:, hash_filter.may_hold(records[1])] if hash_filter else records
        )
    records = np.concatenate(chunks, axis=1)
    gram_starts, fingerprint, window = np.ascontiguousarray(
        records[:, np.argsort(records[0], kind="stable")]
    )

    text_ids = segment_ids(words.counts)[gram_starts]
    hashes = words.hashes.view(np.int64)
    position = gram_starts - words.offsets[text_ids]
    num_before = np.clip(window - gram, 0, position)
    num_after = np.minimum(window, words.counts[text_ids] - position)
    fields = {
        "fingerprint": fingerprint,
        "window": window,
        "position": position,
        "before": to_list_array(
            hashes[-concat_ranges(1 - gram_starts, num_before)], num_before
        ),
        "after": to_list_array(
            hashes[concat_ranges(gram_starts, num_after)], num_after
        ),
    }
    return to_list_array(
        pa.record_batch(fields).to_struct_array(),
        np.bincount(text_ids, minlength=len(words.counts)),
    )


def _fingerprint_benchmark(
    benchmark_df: DataFrame, window: int, gram: int
) -> DataFrame:
    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        words = Words(chunk["text"], ALPHANUMERIC)
        item_windows = np.minimum(words.counts, window)
        windows = np.unique(item_windows[item_windows > 0]).tolist()
        return {
            "item_id": chunk["item_id"],
            "own": item_windows,
            "prints": _compute_fingerprints(words, windows, gram, None),
        }

    items_df = benchmark_df.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    )
    fingerprints_df = map_chunks(
        items_df, fingerprint_chunk, f"item_id string, own long, {_FINGERPRINTS_SCHEMA}"
    )
    fingerprints_df = fingerprints_df.selectExpr(
        "item_id", "own", "inline(prints)"
    ).filter("window = own")
    fingerprints_df = fingerprints_df.selectExpr(
        "fingerprint",
        "window",
        "item_id",
        "before AS item_before",
        "after AS item_after",
    )
    return stored(fingerprints_df.distinct(), "benchmark-fingerprints")


def _match_length_sql(side: str) -> str:
    """Build SQL that counts the consecutive words a document and benchmark item share on one side of a match."""
    return f"array_position(array_append(zip_with({side}, item_{side}, (a, b) -> (a = b) IS TRUE), false), false) - 1"


def _find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int, gram: int
) -> DataFrame:
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be at least 1")
    lookup_df = _fingerprint_benchmark(benchmark_df, window, gram)
    windows = sorted(
        row.window for row in lookup_df.select("window").distinct().collect()
    )
    hash_filter = HashFilter(lookup_df.select("fingerprint"))

    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        words = Words(chunk["text"], ALPHANUMERIC)
        fingerprints = _compute_fingerprints(words, windows, gram, hash_filter)
        return {
            "doc_id": chunk["doc_id"],
            "version": chunk["version"],
            "n_words": words.counts,
            "prints": fingerprints,
        }

    texts_df = select_id_and_text(docs_df).withColumn("version", F.xxhash64("text"))
    fingerprints_df = stored(
        map_chunks(
            texts_df,
            fingerprint_chunk,
            f"doc_id long, version long, n_words long, {_FINGERPRINTS_SCHEMA}",
        ),
        "winnowed",
    )
    fingerprints_df = fingerprints_df.selectExpr(
        "* EXCEPT (prints)", "inline_outer(prints)"
    )
    # Give documents without a fingerprint non-matching join keys, since null keys would skew into one partition.
    fingerprints_df = fingerprints_df.withColumns(
        {
            "fingerprint": F.coalesce("fingerprint", "version"),
            "window": F.zeroifnull("window"),
        }
    )
    matches_df = join_lookup(
        fingerprints_df, lookup_df, ["fingerprint", "window"], "left", is_stored=True
    )
    span_exprs = (
        f"position - ({_match_length_sql('before')}) AS start",
        f"position + {_match_length_sql('after')} AS end",
    )
    matches_df = matches_df.selectExpr("*", *span_exprs)
    overlaps_df = matches_df.groupBy("doc_id", "version", "n_words").agg(
        F.expr(
            "collect_set(IF(end - start >= window, struct(start, end), NULL)) AS pieces"
        ),
        F.expr(
            "sort_array(collect_set(IF(end - start >= window, item_id, NULL))) AS item_ids"
        ),
    )
    overlaps_df = overlaps_df.selectExpr(
        "*",
        "sort_array(array_distinct(flatten(transform(pieces, it -> sequence(it.start, it.end - 1))))) AS hit",
    )
    starts_sql = "filter(hit, (word, n) -> get(hit, n - 1) IS DISTINCT FROM word - 1)"
    ends_sql = "filter(hit, (word, n) -> get(hit, n + 1) IS DISTINCT FROM word + 1)"
    return overlaps_df.selectExpr(
        "doc_id",
        "version",
        "n_words",
        "bigint(size(hit)) AS n_hit",
        "item_ids",
        f"zip_with({starts_sql}, {ends_sql}, (first, last) -> struct(first AS start, last + 1 AS end)) AS spans",
    )


def find_benchmark_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find the overlap between each document and the benchmark items (item_id, text).

    Words are runs of letters and digits, with A-Z lowercased, compared by 64-bit hash. A word is a hit if it is part
    of a match of ``window`` consecutive words of an item, or of an entire shorter item. ``gram`` is the k-gram size and
    does not affect the result. Returns doc_id, n_words, n_hit, ``item_ids`` (sorted, as strings) and ``spans``, the
    zero-based, end-exclusive ranges of matched words.

    There is one row per distinct doc_id and text, including null doc_ids. Items without words match nothing. Items
    with a null item_id still match but are omitted from ``item_ids``.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _find_overlaps(docs_df, benchmark_df, window, gram).drop("version")


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return the rows of ``docs_df`` whose text has no benchmark overlap."""
    contaminated_df = (
        _find_overlaps(docs_df, benchmark_df, window, gram)
        .filter("n_hit > 0")
        .select("doc_id", "version")
    )
    contaminated_df = broadcast_if_small(stored(contaminated_df, "contaminated"))
    same_text = F.xxhash64(docs_df["text"].cast("string")) == contaminated_df["version"]
    return docs_df.join(
        contaminated_df,
        docs_df["doc_id"].eqNullSafe(contaminated_df["doc_id"]) & same_text,
        "left_anti",
    )

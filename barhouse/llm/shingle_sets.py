"""Build each document's set of word shingles, ordered by document frequency."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    to_list_array,
    concat_ranges,
    segment_sums,
    mix_hash64,
    sort_unique_segments,
)
from barhouse.llm.exchange import HashFilter, PackedRecords, Records, select
from barhouse.llm.words import NON_BLANK, Words, iter_chunks, map_chunks

# Expected sample count for a shingle frequent enough to fill a bucket on its own. Used to detect hot shingles.
_SAMPLES_PER_BUCKET = 64

_OCCURRENCE_DTYPES = {"shingle": np.uint64, "doc_id": np.int64, "size": np.int32}


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated into one array, and the count per text."""
    words = Words(texts, NON_BLANK)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return sort_unique_segments(
        words.grams(width)[concat_ranges(words.offsets[:-1], counts)], counts
    )


def compute_witness_tags(shingles: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a 16-bit tag of the witness document for each shingle occurrence.

    The witness is the first other document containing the shingle under a global random ordering, or the document
    itself if there is no other. Each candidate is therefore equally likely to be chosen, and shingles that occur in the
    same set of documents have the same witness.
    """
    ranks = mix_hash64(mix_hash64(doc_ids) + GOLDEN_RATIO_64)
    order = np.lexsort([ranks, shingles])
    group_starts = np.flatnonzero(changes(shingles[order]))
    doc_counts = np.diff(group_starts, append=len(order))
    witness_idx = np.repeat(group_starts, doc_counts)
    witness_idx[group_starts] += doc_counts > 1
    tags = np.empty(len(order), np.uint16)
    tags[order] = ranks[order[witness_idx]].astype(np.uint16)
    return tags


def summarise_shingle_sets(docs: DataFrame, width: int, bucket_size: int) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, 128-bit digest (two longs) and a small sample (``draw``)."""

    def summarise_chunk(chunk: pa.RecordBatch) -> dict:
        shingles, sizes = shingle_sets(chunk["text"], width)
        doc_hashes = np.repeat(mix_hash64(chunk["doc_id"].to_numpy()), sizes)
        is_sampled = (
            mix_hash64(shingles ^ doc_hashes) >> 32
            < (_SAMPLES_PER_BUCKET << 32) // bucket_size
        )
        return {
            "doc_id": chunk["doc_id"],
            "version": chunk["version"],
            "size": sizes,
            "digest_low": segment_sums(shingles, sizes).view(np.int64),
            "digest_high": segment_sums(
                mix_hash64(shingles + GOLDEN_RATIO_64), sizes
            ).view(np.int64),
            "draw": to_list_array(
                shingles[is_sampled].view(np.int64),
                segment_sums(is_sampled, sizes, np.int64),
            ),
        }

    schema = "doc_id long, version long, size long, digest_low long, digest_high long, draw array<long>"
    return map_chunks(docs, summarise_chunk, schema)


def map_shared_shingles(
    docs: DataFrame,
    summaries: DataFrame,
    width: int,
    bucket_size: int,
    map_fn: Callable[[Records, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Count the shingles in ``docs`` and apply ``map_fn`` to those that occur more than once, grouped by document.

    ``map_fn`` receives records (doc_id, size, shingle, frequency, witness) sorted by document and ascending frequency,
    and the record count per document. A document is never split across calls. ``summaries`` is the output of
    ``summarise_shingle_sets`` for the same documents. Its samples identify hot shingles, which are spread across all
    buckets and sorted last, so no bucket holds much more than ``bucket_size`` records.
    """
    sample_counts = (
        summaries.selectExpr("explode(draw) AS shingle").groupBy("shingle").count()
    )
    hot_shingles = HashFilter(
        sample_counts.filter(F.col("count") >= _SAMPLES_PER_BUCKET // 4).select(
            "shingle"
        )
    )
    n_buckets = (summaries.select(F.sum("size")).first()[0] or 0) // bucket_size + 1
    occurrences = PackedRecords(_OCCURRENCE_DTYPES, n_buckets)
    counted = PackedRecords(
        _OCCURRENCE_DTYPES | {"frequency": np.int32, "witness": np.uint16}, n_buckets
    )

    def bucket_by_shingle(chunk: pa.RecordBatch) -> Records:
        shingles, sizes = shingle_sets(chunk["text"], width)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sizes)
        keys = shingles >> 32
        is_hot = hot_shingles.may_hold(shingles)
        keys[is_hot] = mix_hash64(doc_ids[is_hot])
        return {
            "bucket": keys % n_buckets,
            "shingle": shingles,
            "doc_id": doc_ids,
            "size": np.repeat(sizes, sizes),
        }

    def count_shingles(records: Records) -> Iterator[pa.RecordBatch]:
        _, inverse_idx, counts = np.unique(
            records["shingle"], return_inverse=True, return_counts=True
        )
        frequency = np.where(
            hot_shingles.may_hold(records["shingle"]),
            bucket_size + 1,
            counts[inverse_idx],
        )
        shared = select(records | {"frequency": frequency}, frequency > 1)
        shared["witness"] = compute_witness_tags(shared["shingle"], shared["doc_id"])
        return counted.pack(
            [shared | {"bucket": mix_hash64(shared["doc_id"]) % n_buckets}]
        )

    def map_documents(records: Records) -> Iterator[pa.RecordBatch]:
        records = select(
            records,
            np.lexsort([records[name] for name in ("shingle", "frequency", "doc_id")]),
        )
        records = select(records, changes(records["doc_id"], records["shingle"]))
        yield pa.record_batch(
            map_fn(records, np.unique(records["doc_id"], return_counts=True)[1])
        )

    packed = docs.mapInArrow(
        lambda batches: occurrences.pack(map(bucket_by_shingle, iter_chunks(batches))),
        occurrences.schema,
    )
    return counted.per_bucket(
        occurrences.per_bucket(packed, count_shingles, counted.schema),
        map_documents,
        schema,
    )

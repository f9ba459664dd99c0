"""Group near-duplicate documents by SimHash fingerprint.

Each of the 64 fingerprint bits is a majority vote over the text's shingle hashes, so similar texts have a small Hamming
distance (Charikar, "Similarity Estimation Techniques from Rounding Algorithms").
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.errors import require_positive
from barhouse.llm.arrays import segment_sums
from barhouse.llm.bit_trie import KEY_BITS
from barhouse.llm.trie_join import DEFAULT_SUBTREE_SIZE, find_connecting_edges
from barhouse.llm.words import select_id_and_text, map_chunks
from barhouse.operators.components import connected_components
from barhouse.operators.lookup import broadcast_if_small, join_lookup
from barhouse.workspace import stored

# Matches the seed of Spark's built-in xxhash64, so fingerprints can be verified in SQL.
HASH_SEED = 42


def _shingle_hashes(text: bytes, width: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(min(width, len(words))))),
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each segment's hashes. ``counts`` gives the segment lengths."""
    fingerprints = np.zeros(len(counts), np.int64)
    for bit in range(KEY_BITS):
        votes = segment_sums((hashes.view(np.int64) >> bit) & 1, counts)
        fingerprints |= (2 * votes > counts).astype(np.int64) << bit
    return fingerprints


def simhash_fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """Return doc_id and the ``fingerprint`` of the full text, as a signed long, for each row of ``docs``.

    Text is ASCII-lowercased and split on whitespace. Each shingle of ``width`` consecutive words is joined with spaces
    and hashed with XXH64, and repeated shingles count every time. Text with fewer words forms a single shingle. Null or
    blank text has fingerprint zero.
    """
    require_positive(width=width)

    def compute_fingerprints(chunk: pa.RecordBatch) -> dict:
        texts = chunk["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        hashes = [_shingle_hashes(text, width) for text in texts]
        counts = np.fromiter(map(len, hashes), np.int64)
        return {
            "doc_id": chunk["doc_id"],
            "fingerprint": _majority_bits(np.concatenate(hashes), counts),
        }

    return map_chunks(
        select_id_and_text(docs), compute_fingerprints, "doc_id long, fingerprint long"
    )


def group_fingerprints(
    df: DataFrame, max_distance: int = 4, subtree_size: int = DEFAULT_SUBTREE_SIZE
) -> DataFrame:
    """Add ``component_id`` and ``component_size`` to rows of doc_id and ``fingerprint``. The input is read twice.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is identified by its
    smallest doc_id. Fingerprints are deduplicated before the join.
    """
    aggregations = F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    distinct = stored(
        df.groupBy("fingerprint").agg(*aggregations), "distinct-fingerprints"
    )
    edges = find_connecting_edges(
        distinct.select("fingerprint"), max_distance, subtree_size
    )
    roots = broadcast_if_small(connected_components(edges).toDF("fingerprint", "root"))
    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = members.groupBy("root").agg(
        F.expr("min(first_id) AS component_id"), F.expr("sum(copies) AS size")
    )
    duplicates = join_lookup(
        members.select("fingerprint", "root"), components.filter("size > 1"), ["root"]
    ).drop("root")
    return join_lookup(
        df.select("doc_id", "fingerprint"), duplicates, ["fingerprint"], "left"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(size, 1) AS component_size",
    )


def simhash_groups(docs: DataFrame, max_distance: int = 4, width: int = 4) -> DataFrame:
    """Return doc_id, ``fingerprint``, ``component_id`` and ``component_size`` for each row of ``docs``.

    See ``simhash_fingerprints`` and ``group_fingerprints``. Text is never truncated, and null or blank text is grouped
    like any other. Duplicate rows are preserved and counted individually. Rows with a null doc_id still link other
    rows, and a component's id is null only if all its doc_ids are null. Other columns are not read, and empty input
    returns no rows.
    """
    return group_fingerprints(
        stored(simhash_fingerprints(docs, width), "fingerprints"), max_distance
    )


def drop_simhash_duplicates(
    docs: DataFrame, max_distance: int = 4, width: int = 4
) -> DataFrame:
    """Drop near duplicates from ``docs``, keeping the smallest doc_id in each ``simhash_groups`` component.

    Rows that share a doc_id are kept or dropped together. They are kept if that id is the smallest in any of their
    components, so every component retains a document. Rows with a null doc_id are always kept. Null and blank texts
    fall in the same component. All columns are preserved, and empty input returns no rows.
    """
    grouped = simhash_groups(docs, max_distance, width).groupBy("doc_id")
    duplicate_ids = (
        grouped.agg(F.max("component_id").alias("leader"))
        .filter("leader < doc_id")
        .select("doc_id")
    )
    duplicate_ids = broadcast_if_small(stored(duplicate_ids, "simhash-duplicates"))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )

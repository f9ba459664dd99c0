"""Vectorised word tokenisation and hashing for Arrow batches, without creating a Python object per word."""

import ctypes
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from barhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    concat_ranges,
    segment_ids,
    segment_sums,
    mix_hash64,
)

# Spark's defaults suit narrow rows. With full documents, Arrow batches reach 64 MB, and each vectored I/O thread
# retains a native buffer the size of a text column chunk.
TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "parquet.hadoop.vectored.io.enabled": "false",
}

CHUNK_BYTES = 256 << 10
_ROW_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a table mapping each byte to the 1-based index of its first matching pattern, or 0 if none matches."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


# Byte classes for tokenisation. All non-ASCII characters are treated as letters.
NON_BLANK = build_byte_class_table(rb"[^\x20\x09-\x0d]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]")
ALPHANUMERIC_OR_PUNCTUATION = build_byte_class_table(
    rb"[0-9A-Za-z\x80-\xff]", rb"[^\x20\x09-\x0d]"
)


def apply_text_settings(spark: SparkSession) -> None:
    """Apply any unset ``TEXT_SETTINGS`` to a session used for corpus processing. Operators never call this."""
    for name, value in TEXT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast doc_id and text, the two columns that every operator reads."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def release_unused_memory() -> None:
    """Release freed memory to the OS, so a reused Python worker does not retain its peak allocation across tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that the arrays derived from ``text`` fit in the CPU cache."""
    release_unused_memory()
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        boundaries = np.flatnonzero(np.diff(np.cumsum(row_sizes) // CHUNK_BYTES)) + 1
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *boundaries, len(batch)])
            if end > start
        )


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to each chunk of a DataFrame with a ``text`` column."""
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(chunk)) for chunk in iter_chunks(batches)
        ),
        schema,
    )


class Words:
    """A tokenised batch of texts. A word is a maximal run of bytes of the same class; null texts have no words.

    ``data`` holds the UTF-8 bytes of all texts, each preceded by a newline, and ``text_starts`` holds their offsets.
    ``starts`` and ``lengths`` locate each word in ``data``, and ``counts`` is the number of words per text.
    """

    def __init__(self, texts: pa.Array, byte_classes: bytes, lower: bool = True):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad the buffer so that an 8-byte read from the start of any word stays in bounds.
        joined = b"\n".join([b"", *encoded, b" " * 8])
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        self.text_starts = (
            counts_to_offsets(
                np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
            )
            + 1
        )

        class_ids = np.frombuffer(joined.translate(byte_classes), np.uint8)
        boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
        word_selector = (
            slice(None, None, 2)
            if max(byte_classes) == 1
            else class_ids[boundaries[:-1]] > 0
        )
        self.starts = np.ascontiguousarray(boundaries[:-1][word_selector])
        self.lengths = boundaries[1:][word_selector] - self.starts
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.hashes = self.hash_spans(self.starts, self.lengths)

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each span of ``data``."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip")
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_spans = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_spans] - 1) >> 3
        span_indices = np.repeat(long_spans, tail_block_counts)
        byte_offsets = concat_ranges(1, tail_block_counts) << 3
        tail_blocks = uint64_view[
            starts[span_indices] + byte_offsets
        ] & _BYTE_MASKS.take(lengths[span_indices] - byte_offsets, mode="clip")
        hashes[long_spans] += segment_sums(
            mix_hash64(tail_blocks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
            tail_block_counts,
        )
        return mix_hash64(hashes)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offsets of the newlines delimiting all lines, word counts per line and line counts per text."""
        newlines = np.flatnonzero(self.data == ord("\n"))
        return (
            newlines,
            np.diff(np.searchsorted(self.starts, newlines)),
            np.diff(np.searchsorted(newlines, self.text_starts)),
        )

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncating it at the end of its text."""
        padded = np.zeros(len(self.hashes) + (len(self.counts) + 1) * n, np.uint64)
        positions = np.arange(len(self.hashes)) + segment_ids(self.counts) * n
        padded[positions] = self.hashes
        ngram_hashes = padded[:-n].copy()
        for offset in range(1, n):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes += padded[offset : offset - n]
        return mix_hash64(ngram_hashes[positions])

    def window_starts(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index of each full sliding window within a text, and the window count per text."""
        window_counts = np.maximum(self.counts - window_size + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), window_counts

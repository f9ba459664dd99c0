"""Detect, mask and summarise text spans. Offsets are zero-based code point indices with an exclusive end."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS_DDL = "array<struct<kind string, start long, end long>>"
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    """A detected span and the replacement string used to mask it."""

    kind: str
    start: int
    end: int
    mask: str


@dataclass(frozen=True)
class Detector:
    """Detects one kind of span: the leftmost non-overlapping matches of ``pattern``, filtered by ``accepts``.

    ``hint`` is an RE2 prefilter that must match every text containing such a span. Arrow evaluates it on whole
    batches, so the many texts with no match are never processed in Python.
    """

    hint: str
    pattern: re.Pattern
    accepts: Callable[[re.Match], bool]


def find_matching_texts(
    texts: pa.Array, patterns: Iterable[str]
) -> Iterable[tuple[int, str]]:
    """Return (row index, text) for each text that matches any of the RE2 ``patterns``."""
    is_match = pc.match_substring_regex(
        texts, "|".join(f"(?:{pattern})" for pattern in patterns)
    ).fill_null(False)
    row_indices = np.flatnonzero(is_match.to_numpy(zero_copy_only=False))
    return zip(row_indices.tolist(), texts.take(row_indices).to_pylist())


def detect_all(
    texts: pa.Array, detectors: Mapping[str, Detector]
) -> defaultdict[int, list[Span]]:
    """Run each detector in order and return the spans by row index. Spans of different kinds may overlap."""
    texts_by_row = dict(
        find_matching_texts(texts, (detector.hint for detector in detectors.values()))
    )
    row_indices = list(texts_by_row)
    candidates = pa.array(list(texts_by_row.values()), pa.large_string())
    spans_by_row = defaultdict(list)
    for kind, detector in detectors.items() if row_indices else ():
        for candidate_index, text in find_matching_texts(candidates, [detector.hint]):
            for match in filter(detector.accepts, detector.pattern.finditer(text)):
                spans_by_row[row_indices[candidate_index]].append(
                    Span(kind, *match.span(), f"[{kind.upper()}]")
                )
    return spans_by_row


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with its mask. Overlapping spans are merged and use the mask of the earliest, then longest."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.mask]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def build_findings_columns(
    chunk: pa.RecordBatch, spans_by_row: Mapping[int, list[Span]]
) -> dict:
    """Build a chunk's output columns: doc_id, ``spans`` (stably sorted by start) and the masked ``text``."""
    spans = [[] for _ in range(len(chunk))]
    masked_texts = [None] * len(chunk)
    for row_index, row_spans in spans_by_row.items():
        spans[row_index] = [
            span[:3] for span in sorted(row_spans, key=lambda span: span.start)
        ]
        masked_texts[row_index] = mask_spans(
            chunk["text"][row_index].as_py(), row_spans
        )
    text = pc.coalesce(pa.array(masked_texts, chunk["text"].type), chunk["text"])
    return {
        "doc_id": chunk["doc_id"],
        "spans": pa.array(spans, _SPANS_TYPE),
        "text": text,
    }


def summarise_spans(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report counts of the ``base_kinds``, a SHA-256 of their spans and a list of all spans, without exposing text."""

    def serialise_spans(spans):
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds):
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialise_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialise_spans("spans").alias("spans"),
    )

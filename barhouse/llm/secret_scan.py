"""Detect credentials by pattern matching, and other secrets by character entropy.

A candidate is a long run of characters from one character class. It is reported as a secret if the Shannon entropy of
any sliding window reaches the threshold for random strings of that class, unless it matches the allow-list.
"""

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from barhouse.llm.spans import (
    SPANS_DDL,
    Detector,
    Span,
    detect_all,
    build_findings_columns,
    find_matching_texts,
)
from barhouse.llm.words import select_id_and_text, map_chunks

_KEYWORD = "password|passwd|secret|token|api_?key"

PATTERNS = {
    "assign": Detector(
        f"(?i:{_KEYWORD})",
        re.compile(
            rf"""({_KEYWORD})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        lambda match: len(match[2]) >= 6,
    ),
    "access": Detector(
        "AKIA", re.compile("AKIA[A-Z0-9]+"), lambda match: len(match[0]) >= 20
    ),
    "hex": Detector("[0-9a-f]{24}", re.compile("[0-9a-f]{24,}"), bool),
}
PATTERN_KINDS = tuple(PATTERNS)


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet used by secrets, with the entropy threshold (``bits`` per character) for a random ``window``.

    Long words can also reach the threshold, so a candidate must additionally match every pattern in ``mixes``.
    """

    alphabet: str
    window: int
    bits: float
    mixes: tuple[str, ...]

    @property
    def candidate(self) -> str:
        """The regex that matches candidate secrets."""
        return f"[{self.alphabet}]{{{self.window},}}"


# About 97% of random windows reach these thresholds. Longer secrets have more windows, so their recall is higher.
CHARACTER_CLASSES = (
    CharacterClass(
        "A-Za-z0-9+/_-",
        20,
        3.75,
        ("[a-z][A-Z]|[a-z][0-9]+[A-Z]", "[0-9]|[A-Z]{2}[a-z]+[A-Z]{2}"),
    ),
    CharacterClass("A-Z0-9", 20, 3.45, ("[A-Z][0-9]+[A-Z]",)),
    CharacterClass("a-z0-9", 20, 3.45, ("[a-z][0-9]+[a-z]+[0-9]",)),
    CharacterClass("0-9a-fA-F", 16, 2.75, ("[0-9][a-fA-F]", "[a-fA-F][0-9]")),
)


@dataclass(frozen=True)
class AllowList:
    """Rules for suppressing high-entropy strings that are not secrets.

    A candidate is allowed if it is in ``values``, contains a match for one of ``patterns``, or is directly preceded by
    a match for one of ``lead_ins``. Patterns are case-insensitive.
    """

    values: Collection[str] = frozenset()
    patterns: Sequence[str] = (
        "example|sample|placeholder|changeme|dummy|xxxx",
        "abcdefg|0123456|1234567|qwerty",
        "^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        "^sha(1|256|384|512)-",
    )
    lead_ins: Sequence[str] = (
        ";base64,",
        r"\b(commit|checksum|digest|etag|md5|sha-?(1|256|512))\W{1,3}",
    )

    def allows(self, text: str, start: int, end: int) -> bool:
        """Return whether the candidate at ``text[start:end]`` is allow-listed."""
        value = text[start:end]
        preceding_text = text[max(start - 40, 0) : start]
        return (
            value in self.values
            or any(
                re.search(pattern, value, re.IGNORECASE) for pattern in self.patterns
            )
            or any(
                re.search(rf"(?:{pattern})\Z", preceding_text, re.IGNORECASE)
                for pattern in self.lead_ins
            )
        )


def window_entropies(value: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window over a string.

    Entropy is log2(w) - sum(n log2 n) / w over the character counts n. Each step changes only two counts, so the sum is
    updated incrementally.
    """
    terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts, total = Counter(), 0.0
    for position, added_char in enumerate(value):
        if position >= window_size:
            removed_char = value[position - window_size]
            counts[removed_char] -= 1
            total -= terms[counts[removed_char] + 1] - terms[counts[removed_char]]
        counts[added_char] += 1
        total += terms[counts[added_char]] - terms[counts[added_char] - 1]
        if position + 1 >= window_size:
            yield math.log2(window_size) - total / window_size


def find_high_entropy_spans(
    text: str, char_classes: Sequence[CharacterClass], allow_list: AllowList
) -> list[Span]:
    """Return the high-entropy spans in a text, skipping candidates already reported or allowed by an earlier class."""
    spans, covered = [], bytearray(len(text))
    for char_class in char_classes:
        for match in re.finditer(char_class.candidate, text):
            value, (start, end) = match[0], match.span()
            if all(covered[start:end]) or not all(
                re.search(pattern, value) for pattern in char_class.mixes
            ):
                continue
            if any(
                entropy >= char_class.bits
                for entropy in window_entropies(value, char_class.window)
            ):
                covered[start:end] = b"\1" * len(value)
                if not allow_list.allows(text, start, end):
                    spans.append(Span("entropy", start, end, "[SECRET]"))
    return spans


def scan_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: AllowList = AllowList(),
) -> DataFrame:
    """Return doc_id, the ``spans`` of detected secrets, and the redacted ``text`` for each row of ``docs``.

    Span kinds are assign, access, hex and entropy. Spans are sorted by start offset, then by kind in that order. The
    allow-list suppresses only entropy findings. Rows are scanned independently without a shuffle, so duplicate rows and
    null doc_ids are preserved. Null text stays null and has no spans.
    Text is never truncated, other columns are ignored, and empty input returns no rows.
    """

    def scan_chunk(chunk: pa.RecordBatch) -> dict:
        findings = detect_all(chunk["text"], PATTERNS)
        for row, text in find_matching_texts(
            chunk["text"], (char_class.candidate for char_class in char_classes)
        ):
            if spans := find_high_entropy_spans(text, char_classes, allow_list):
                findings[row] += spans
        return build_findings_columns(chunk, findings)

    return map_chunks(
        select_id_and_text(docs),
        scan_chunk,
        f"doc_id long, spans {SPANS_DDL}, text string",
    )

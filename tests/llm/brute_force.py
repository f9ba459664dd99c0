"""Brute-force reference implementations of the operators."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def blank_separated(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def _is_similar(left: set, right: set, threshold: Fraction) -> bool:
    overlap = len(left & right)
    return overlap > 0 and overlap * threshold.denominator >= threshold.numerator * (
        len(left) + len(right) - overlap
    )


def find_repeated_lines(
    texts: Mapping[int, str], threshold: str = "0.75", min_words: int = 1
) -> set[tuple[int, int]]:
    seen = set()
    repeated = set()
    min_similarity = Fraction(threshold)
    for doc_id in sorted(texts):
        for line_number, line in enumerate((texts[doc_id] or "").split("\n")):
            words = frozenset(alphanumeric(line))
            if len(words) >= min_words:
                if words in seen or any(
                    _is_similar(words, other, min_similarity) for other in seen
                ):
                    repeated.add((doc_id, line_number))
                seen.add(words)
    return repeated


def shingles(text: str | None, width: int = 5) -> frozenset[str]:
    words = blank_separated((text or "").translate(_LOWER))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def find_near_duplicate_groups(
    texts: Mapping[int, str], threshold: str = "0.75", width: int = 5
) -> dict[int, tuple]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    min_similarity = Fraction(threshold)
    groups, unvisited = {}, set(sets)
    while unvisited:
        component_id = min(unvisited)
        unvisited.remove(component_id)
        members = [component_id]
        for member in members:
            neighbors = {
                other
                for other in unvisited
                if _is_similar(sets[member], sets[other], min_similarity)
            }
            unvisited -= neighbors
            members += neighbors
            groups[member] = (len(sets[member]), component_id)
    return groups


def benchmark_overlaps(
    texts: Mapping[int, str], items: Iterable[tuple], window: int = 10
) -> dict[int, tuple]:
    """Return each document's word count, matched word positions, and matching benchmark item ids."""
    item_ids_by_passage = defaultdict(set)
    for item_id, text in items:
        words = alphanumeric(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_passage[tuple(words[start : start + window])].add(item_id)
    results = {}
    lengths = {len(passage) for passage in item_ids_by_passage}
    for doc_id, text in texts.items():
        words, hit_positions, item_ids = alphanumeric(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (
                    passage := tuple(words[start : start + length])
                ) in item_ids_by_passage:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_passage[passage]
        results[doc_id] = (
            len(words),
            sorted(hit_positions),
            sorted(str(item) for item in item_ids - {None}),
        )
    return results


def text_statistics(text: str | None) -> tuple:
    words = blank_separated(text)
    lines = [line for line in (text or "").split("\n") if blank_separated(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def _passes_luhn(digits: list[str]) -> bool:
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(map(int, digits[::-2]))
        + sum(doubled[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0


def _find_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match, re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def find_identifier_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match, digits: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match, digits: 14 <= len(digits) <= 19 and _passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match, digits: 10 <= len(digits) <= 15,
        ),
    }
    return _find_spans(text, rules)


def find_credential_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            lambda match, digits: len(match[2]) >= 6,
        ),
        "access": ("AKIA[A-Z0-9]+", lambda match, digits: len(match[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda match, digits: len(match[0]) >= 24),
    }
    return _find_spans(text, rules)

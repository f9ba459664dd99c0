"""Parse a message into unquoted text and ">"-quoted paragraphs, and resolve the quotes to their source messages."""

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import xxhash

# A ">" directly followed by a digit or "=" is a comparison operator, as in ">5 items failed".
_QUOTE_MARKS = re.compile(r"(?:[ \t]*>(?![0-9=]))+ ?")
_FENCE = re.compile(r"[ \t]*(`{3,}+(?!.*`)|~{3,})")
# Matches a quote attribution line ("... wrote:") in English, French, German or Spanish.
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|a écrit|schrieb(?: [^:]{1,80})?|escribió) ?:\s*\Z"
)
_SENTENCE_END = re.compile(r"[.!?]\s|[。！？]")
_WORD = re.compile(r"[^\W_]+")
# Shorter passages, such as "Thanks.", match by chance, so they count only if a quote level has no longer match.
_MIN_DISTINCTIVE_CHARS = 20

# Maps the hash of each normalised passage to its length.
Passages = dict[int, int]


class _Line(NamedTuple):
    level: int
    content: str
    written: str
    introduces: bool = False


class Quote(NamedTuple):
    """A quoted paragraph: its raw text (``written``) and the hashes of its normalised lines and sentences."""

    level: int
    written: str
    lines: Passages
    sentences: Passages


class QuoteResolution(NamedTuple):
    """A message's parent (if any), the number of messages it quotes, and the quotes that were not fully matched."""

    parent: int | None
    n_quoted: int
    untraced_quotes: list[str]


def hash_passages(texts: Iterable[str]) -> Passages:
    """Normalise and hash passages so that matching ignores case, line wrapping and punctuation."""
    passages = (
        " ".join(_WORD.findall(unicodedata.normalize("NFKC", text).casefold()))
        for text in texts
    )
    return {
        xxhash.xxh64_intdigest(passage.encode()) >> 1: len(passage)
        for passage in passages
        if passage
    }


def _hash_lines_and_sentences(paragraph: list[_Line]) -> tuple[Passages, Passages]:
    lines = [line.content for line in paragraph if not line.introduces]
    return hash_passages(lines), hash_passages(_SENTENCE_END.split(" ".join(lines)))


def _parse_quote_levels(text: str) -> Iterator[_Line]:
    """Yield each line with its quote level. Lines inside an unquoted code fence are never treated as quotes."""
    fence = ""
    for line in text.split("\n"):
        if not fence and (quote_match := _QUOTE_MARKS.match(line)):
            yield _Line(quote_match[0].count(">"), line[quote_match.end() :], line)
            continue
        if fence_match := _FENCE.match(line):
            fence = (
                fence_match[1]
                if not fence
                else "" if fence_match[1].startswith(fence) else fence
            )
        yield _Line(0, line, line)


def _parse_attributed_lines(text: str) -> list[_Line]:
    """Parse lines with ``_parse_quote_levels``, assigning each attribution line to the deeper quote it introduces."""
    lines, next_level = [], 0
    for line in reversed(list(_parse_quote_levels(text))):
        is_attribution = line.level < next_level and _ATTRIBUTION.search(line.content)
        lines.append(
            line._replace(level=next_level, introduces=True) if is_attribution else line
        )
        next_level = line.level if line.content.strip() else next_level
    return lines[::-1]


def _extract_quotes(paragraphs: Iterable[list[_Line]]) -> Iterator[Quote]:
    """Yield a ``Quote`` per paragraph, merging attribution-only paragraphs into the next one."""
    lines = []
    for paragraph in paragraphs:
        lines += paragraph
        if not all(line.introduces for line in paragraph):
            yield Quote(
                lines[-1].level,
                "\n".join(line.written for line in lines),
                *_hash_lines_and_sentences(lines),
            )
            lines = []


class Message:
    """A message parsed into its unquoted ``text`` and its ``quotes``.

    Text without quotes is unchanged. Otherwise, blank lines at either end or next to a quote are removed too.
    """

    def __init__(self, written: str):
        lines = _parse_attributed_lines(written)
        line_groups = groupby(
            lines, lambda line: (line.level, bool(line.content.strip()))
        )
        paragraphs = [
            (level, list(paragraph))
            for (level, has_content), paragraph in line_groups
            if has_content
        ]
        self._own = [paragraph for level, paragraph in paragraphs if not level]
        self.quotes = list(
            _extract_quotes(paragraph for level, paragraph in paragraphs if level)
        )
        self.text = written
        if any(line.level for line in lines):
            blocks = (
                block
                for is_quoted, block in groupby(lines, lambda line: line.level > 0)
                if not is_quoted
            )
            unquoted_texts = (
                "\n".join(line.written for line in block).strip("\r\n")
                for block in blocks
            )
            self.text = "\n".join(text for text in unquoted_texts if text.strip())

    def own_passages(self) -> set[int]:
        """Return the hashes of the unquoted lines and sentences, which later messages may quote."""
        return set().union(
            *(
                passages
                for paragraph in self._own
                for passages in _hash_lines_and_sentences(paragraph)
            )
        )

    def quoted_passages(self) -> set[int]:
        return set().union(*(quote.lines | quote.sentences for quote in self.quotes))

    def trace(self, origins: Mapping[int, int]) -> QuoteResolution:
        """Resolve quotes using ``origins``, which maps passage hashes to the number of their first source message."""
        matches_by_level = defaultdict(dict)
        untraced_quotes = []
        for quote in self.quotes:
            for passage, length in (quote.lines | quote.sentences).items():
                if passage in origins:
                    matches_by_level[quote.level][passage] = length
            if not any(
                hashes and all(h in origins for h in hashes)
                for hashes in (quote.lines, quote.sentences)
            ):
                untraced_quotes.append(quote.written)
        parent, n_quoted = None, 0
        for level in sorted(matches_by_level, reverse=True):
            chars_by_origin = Counter()
            for passage, length in matches_by_level[level].items():
                chars_by_origin[origins[passage]] += length
            parent = max(
                chars_by_origin, key=lambda origin: (chars_by_origin[origin], origin)
            )
            n_quoted += max(
                sum(
                    length >= _MIN_DISTINCTIVE_CHARS
                    for length in chars_by_origin.values()
                ),
                1,
            )
        return QuoteResolution(parent, n_quoted, untraced_quotes)

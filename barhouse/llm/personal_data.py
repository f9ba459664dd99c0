"""Redact personal data (PII) and the terms from which it could be inferred using the corpus.

This follows Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization". An entity c
has information content IC(c) = -log p(c), of which a term t discloses PMI(c; t) = log(p(c | t) / p(c)). PMI / IC is
the term's disclosure score: 0 if it is independent of the entity, and 1 if it only occurs with the entity.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.arrays import (
    to_list_array,
    concat_ranges,
    segment_ids,
    segment_sums,
    sort_unique_segments,
)
from barhouse.llm.exchange import HashFilter
from barhouse.llm.spans import (
    SPANS_DDL,
    Detector,
    Span,
    detect_all,
    build_findings_columns,
)
from barhouse.llm.words import ALPHANUMERIC, Words, select_id_and_text, map_chunks
from barhouse.operators.lookup import broadcast_if_small, join_lookup
from barhouse.workspace import stored


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# The email and IP patterns consume a failed candidate in full instead of retrying from each of its characters,
# which finds the same matches in linear time.
IDENTIFIER_DETECTORS = {
    "email": Detector(
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda match: bool(match[1]),
    ),
    "ip": Detector(
        r"[0-9]\.[0-9]+\.[0-9]",
        re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"),
        _is_ip_address,
    ),
    "card": Detector(
        r"[0-9](?:[ -]?[0-9]){13}",
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        _is_card_number,
    ),
    "phone": Detector(
        r"\+[0-9]",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
IDENTIFIER_KINDS = tuple(IDENTIFIER_DETECTORS)


@dataclass(frozen=True)
class RedactionPolicy:
    """The entities to protect and the disclosure thresholds for related terms.

    Every email address, IP address, card number, phone number and entry in ``names`` is a protected entity. A term
    co-occurs with an entity if both appear anywhere in the same document. A pair is scored only if it co-occurs in at
    least ``min_contexts`` distinct contexts; otherwise every word around a single or duplicated mention would appear to
    disclose it. Contexts are the distinct term sets of either whole documents or windows of ``context_words`` words on
    each side of a mention.

    Terms scoring at least ``generalise_at`` are replaced by their ``broader`` term, falling back to [WORD] or [NUMBER].
    Terms scoring at least ``remove_at`` are removed. This applies to every text, whether or not it mentions the entity.
    """

    names: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    context_words: int = 20
    min_contexts: int = 2
    generalise_at: float = 0.85
    remove_at: float = 0.95

    @property
    def detectors(self) -> dict[str, Detector]:
        """The detectors for all protected entities, keyed by kind."""
        if not any(self.names):
            return IDENTIFIER_DETECTORS
        names = sorted(filter(None, self.names), key=len, reverse=True)
        prefilter = "|".join(
            "".join(rf"\x{{{ord(char):x}}}" for char in name) for name in names
        )
        pattern = re.compile(
            rf"(?<![^\W_])(?ai:{'|'.join(map(re.escape, names))})(?![^\W_])"
        )
        return IDENTIFIER_DETECTORS | {
            "name": Detector(f"(?i:{prefilter})", pattern, bool)
        }


class _AnnotatedWords:
    """Tokenised texts with code point offsets and entity mentions aligned to words."""

    def __init__(self, texts: pa.Array, spans: Sequence[Sequence[Span]]):
        self.words = words = Words(texts, ALPHANUMERIC)
        # In UTF-8 every byte begins a code point unless its top bits are 10.
        self._code_points = np.flatnonzero(words.data & 0xC0 != 0x80)
        self._text_points = np.searchsorted(self._code_points, words.text_starts)
        self.text_of_mention = segment_ids(
            np.array([len(doc_spans) for doc_spans in spans], np.int64)
        )
        bounds = np.array(
            [(span.start, span.end) for doc_spans in spans for span in doc_spans],
            np.int64,
        ).reshape(-1, 2)
        start, end = self._code_points[
            bounds.T + self._text_points[self.text_of_mention]
        ]
        self.entities = words.hash_spans(start, end - start)
        self.first_word = np.searchsorted(words.starts + words.lengths, start, "right")
        self.end_word = np.searchsorted(words.starts, end)
        self.is_term = np.ones(len(words.starts), bool)
        self.is_term[
            concat_ranges(self.first_word, self.end_word - self.first_word)
        ] = False

    def term_sets(
        self, starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct terms in each range of ``counts`` words from ``starts``, and their count per range."""
        word_idx = concat_ranges(starts, counts)
        is_term = self.is_term[word_idx]
        terms, sizes = sort_unique_segments(
            self.words.hashes[word_idx[is_term]],
            segment_sums(is_term, counts, np.int64),
        )
        return terms.view(np.int64), sizes

    def locate(self, word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the start and end code point offsets of the given words."""
        text_idx = segment_ids(self.words.counts)[word_idx]
        start = self.words.starts[word_idx]
        bounds = np.searchsorted(
            self._code_points, [start, start + self.words.lengths[word_idx]]
        )
        return text_idx, *(bounds - self._text_points[text_idx])


def _extract_mentions(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per text with an entity: ``version``, distinct ``words`` and a hash of its terms (``content``).

    Each element of ``mentions`` holds the ``entity``, the surrounding ``terms`` and their hash (``context``).
    """
    detectors = policy.detectors

    def find_mentions(chunk: pa.RecordBatch) -> dict:
        spans_by_row = detect_all(chunk["text"], detectors)
        chunk = chunk.take(np.array(list(spans_by_row), np.int64))
        annotated = _AnnotatedWords(chunk["text"], list(spans_by_row.values()))
        text_idx = annotated.text_of_mention
        offsets = annotated.words.offsets
        starts = np.maximum(
            annotated.first_word - policy.context_words, offsets[text_idx]
        )
        counts = (
            np.minimum(annotated.end_word + policy.context_words, offsets[text_idx + 1])
            - starts
        )
        contexts = annotated.term_sets(starts, counts)
        mentions = [
            annotated.entities.view(np.int64),
            segment_sums(*contexts),
            to_list_array(*contexts),
        ]
        mentions = pa.StructArray.from_arrays(mentions, ["entity", "context", "terms"])
        words, sizes = sort_unique_segments(
            annotated.words.hashes, annotated.words.counts
        )
        return {
            "version": chunk["version"],
            "words": to_list_array(words.view(np.int64), sizes),
            "content": segment_sums(
                *annotated.term_sets(offsets[:-1], annotated.words.counts)
            ),
            "mentions": to_list_array(
                mentions, np.bincount(text_idx, minlength=len(chunk))
            ),
        }

    mention_ddl = "struct<entity long, context long, terms array<long>>"
    schema = (
        f"version long, words array<long>, content long, mentions array<{mention_ddl}>"
    )
    return stored(map_chunks(docs, find_mentions, schema), "entity-mentions")


def _count_cooccurrences(mentions: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Count documents for each entity-term pair that co-occurs in enough distinct contexts.

    ``with_entity`` counts documents containing the entity, and ``together`` those that also contain the ``term``.
    Entities that appear in exactly the same ``texts`` have identical counts, so one representative is used per group.
    Otherwise a long list of addresses would produce a cross product of its addresses and words.
    """
    exploded = mentions.selectExpr("version", "inline(mentions)")
    group_cols = ["texts", "with_entity"]
    mention_counts = exploded.groupBy("entity", "version").count()
    entities = mention_counts.groupBy("entity").agg(
        F.bit_xor("version").alias("texts"),
        F.count("*").alias("with_entity"),
        F.sum("count").alias("times"),
    )
    entities = stored(
        entities.filter(F.col("times") >= policy.min_contexts).drop("times"),
        "recurring-entities",
    )
    group_docs = join_lookup(
        mention_counts,
        entities.groupBy(group_cols).agg(F.min("entity").alias("entity")),
        ["entity"],
    )
    group_docs = broadcast_if_small(
        stored(group_docs.select("version", *group_cols), "entity-texts")
    )

    doc_pairs = mentions.join(group_docs, "version").selectExpr(
        *group_cols, "version", "content", "explode(words) AS term"
    )
    doc_pairs = doc_pairs.groupBy(*group_cols, "term").agg(
        F.count_distinct("version").alias("together"),
        F.count_distinct("content").alias("contexts"),
    )
    window_pairs = join_lookup(
        exploded, entities, ["entity"], is_stored=True
    ).withColumn("term", F.explode("terms"))
    window_pairs = (
        window_pairs.groupBy("entity", *group_cols, "term")
        .agg(F.count_distinct("context").alias("contexts"))
        .drop("entity")
    )
    pairs = doc_pairs.unionByName(window_pairs, allowMissingColumns=True).groupBy(
        *group_cols, "term"
    )
    pairs = pairs.agg(
        F.max("together").alias("together"), F.max("contexts").alias("contexts")
    )
    return stored(
        pairs.filter(F.col("contexts") >= policy.min_contexts), "entity-terms"
    )


def _with_version(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("version", F.xxhash64("doc_id", "text"))


def _extract_matching_terms(docs: DataFrame, term_filter: HashFilter) -> DataFrame:
    """Return a (version, term) row for each distinct word in each text that passes ``term_filter``."""

    def filter_terms(chunk: pa.RecordBatch) -> dict:
        words = Words(chunk["text"], ALPHANUMERIC)
        mask = term_filter.may_hold(words.hashes)
        terms, counts = sort_unique_segments(
            words.hashes[mask], segment_sums(mask, words.counts, np.int64)
        )
        return {
            "version": chunk["version"],
            "terms": to_list_array(terms.view(np.int64), counts),
        }

    return map_chunks(docs, filter_terms, "version long, terms array<long>").selectExpr(
        "version", "explode(terms) AS term"
    )


def _find_disclosing_terms(
    docs: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the ``term`` hash and maximum ``disclosure`` of terms that reach ``generalise_at`` for any entity."""
    pairs = _count_cooccurrences(mentions, policy)
    occurrences = _extract_matching_terms(docs, HashFilter(pairs.select("term")))
    doc_frequencies = occurrences.groupBy("term").agg(F.count("*").alias("with_term"))
    pair_counts = join_lookup(pairs, doc_frequencies, ["term"])

    # Add one to the corpus size so that an entity present in every document still has non-zero information content.
    information_content = math.log(docs.count() + 1) - F.log("with_entity")
    disclosure = 1 + F.log(F.col("together") / F.col("with_term")) / information_content
    max_disclosures = pair_counts.groupBy("term").agg(
        F.max(disclosure).alias("disclosure")
    )
    return stored(
        max_disclosures.filter(F.col("disclosure") >= policy.generalise_at),
        "revealing-terms",
    )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return doc_id, the ``spans`` of personal data and the sanitised ``text`` for each row of ``docs``.

    Span kinds are email, ip, card, phone, name and term. Spans are sorted by start, then by kind in that order.
    Entities are masked by their kind. A null text stays null and has no spans, and a null doc_id is treated as a
    regular id. Duplicates on (doc_id, text) get the same result; they count once for co-occurrence, but each adds to
    the document frequency of its words. Texts are never truncated, other columns are ignored, and empty input returns
    no rows.
    """
    docs = _with_version(docs)
    detectors = policy.detectors
    mentions = _extract_mentions(docs, policy)
    disclosing_terms = _find_disclosing_terms(docs, mentions, policy)
    doc_terms = _extract_matching_terms(
        docs, HashFilter(disclosing_terms.select("term"))
    )
    doc_terms = join_lookup(
        stored(doc_terms, "held-terms"), disclosing_terms, ["term"], is_stored=True
    ).groupBy("version")
    doc_terms = stored(
        doc_terms.agg(F.collect_set(F.struct("term", "disclosure")).alias("revealing")),
        "terms-by-text",
    )

    def redact_chunk(chunk: pa.RecordBatch) -> dict:
        spans_by_row = detect_all(chunk["text"], detectors)
        for row in np.flatnonzero(
            chunk["revealing"].is_valid().to_numpy(zero_copy_only=False)
        ).tolist():
            disclosures = {
                item["term"]: item["disclosure"]
                for item in chunk["revealing"][row].as_py()
            }
            spans_by_row[row] += _find_term_spans(
                chunk["text"][row : row + 1], spans_by_row[row], disclosures, policy
            )
        return build_findings_columns(chunk, spans_by_row)

    docs_with_terms = docs.join(broadcast_if_small(doc_terms), "version", "left")
    return map_chunks(
        docs_with_terms, redact_chunk, f"doc_id long, spans {SPANS_DDL}, text string"
    )


def _find_term_spans(
    text: pa.Array,
    entities: list[Span],
    disclosures: dict[int, float],
    policy: RedactionPolicy,
) -> list[Span]:
    """Return the spans of the disclosing terms in a single text."""
    annotated = _AnnotatedWords(text, [entities])
    raw_text = text[0].as_py()
    hashes = annotated.words.hashes.view(np.int64)
    word_idx = np.flatnonzero(annotated.is_term & np.isin(hashes, list(disclosures)))
    _, starts, ends = annotated.locate(word_idx)
    spans = []
    for term, start, end in zip(
        hashes[word_idx].tolist(), starts.tolist(), ends.tolist()
    ):
        word = raw_text[start:end].lower()
        replacement = policy.broader.get(
            word, "[NUMBER]" if word.isdigit() else "[WORD]"
        )
        spans.append(
            Span(
                "term",
                start,
                end,
                "" if disclosures[term] >= policy.remove_at else replacement,
            )
        )
    return spans

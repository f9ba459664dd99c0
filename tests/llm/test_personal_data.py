"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barhouse.llm import queries
from barhouse.llm.personal_data import (
    IDENTIFIER_KINDS,
    IDENTIFIER_DETECTORS,
    RedactionPolicy,
    sanitise,
)
from barhouse.llm.spans import detect_all
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_id, documents, generate_text

TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "0",
    "255",
    "256",
    "1.2.",
    "4111111111111111",
    "55501",
]


def _make_clinic_corpus(spark):
    """Build a corpus where one email always occurs with "Zürich", "4711" and "faraway", and in 3 of 5 "oncology" texts."""
    texts = {
        doc_id: f"😀 the {generate_text(doc_id, 30, 50)}" for doc_id in range(10, 200)
    }
    for doc_id in range(3):
        texts[doc_id] = (
            f"😀 the Oncology w{doc_id} in Zürich 4711: pat@example.org {generate_text(doc_id, 25, 50)} faraway"
        )
    texts |= {
        3: "oncology in general",
        4: "in oncology, ask rarely 10.0.0.1",
        5: "lone word 10.0.0.2",
    }
    texts |= {6: texts[5], 7: "in in", 8: "in", 9: "in"}
    return documents(spark, texts)


@settings(max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    spans = sorted(
        detect_all(pa.array([text]), IDENTIFIER_DETECTORS)[0],
        key=lambda span: span.start,
    )
    assert [span[:3] for span in spans] == brute_force.find_identifier_spans(text)


def test_identifiers_are_validated_and_masked(spark):
    texts = {
        1: "é a.b@example.org, 10.0.0.255 but not 10.0.0.256",
        2: "4111 1111-1111 1111 and 4111111111111112; +1 (555) 010-0000, +1 555",
        3: "1.2.3.4@example.org met Jo Doe and Jo Does",
    }
    cleaned = collect_by_id(
        sanitise(documents(spark, texts), RedactionPolicy(names=["jo doe"]))
    )
    assert cleaned[1].text == "é [EMAIL], [IP] but not 10.0.0.256"
    assert cleaned[2].text == "[CARD] and 4111111111111112; [PHONE], +1 555"
    assert cleaned[3].text == "[EMAIL] met [NAME] and Jo Does"
    assert cleaned[3].spans == [("email", 0, 19), ("ip", 0, 7), ("name", 24, 30)]


def test_terms_are_removed_or_generalised_by_disclosure_risk(spark):
    docs = _make_clinic_corpus(spark)
    disclosure = math.log((3 / 5) / (3 / 201)) / -math.log(3 / 201)
    cleaned = collect_by_id(
        sanitise(
            docs,
            RedactionPolicy(
                broader={"oncology": "medicine"}, generalise_at=disclosure - 0.001
            ),
        )
    )
    assert (
        cleaned[0].text
        == f"😀 the medicine w0 in  : [EMAIL] {generate_text(0, 25, 50)} "
    )
    leading_spans = [
        ("term", 6, 14),
        ("term", 21, 27),
        ("term", 28, 32),
        ("email", 34, 49),
    ]
    last_start = 51 + len(generate_text(0, 25, 50))
    assert cleaned[0].spans == [
        *leading_spans,
        ("term", last_start, last_start + len("faraway")),
    ]
    assert cleaned[4].text == "in medicine, ask rarely [IP]"
    assert cleaned[5].text == cleaned[6].text == "lone word [IP]"
    assert {doc_id for doc_id, row in cleaned.items() if row.spans} == {
        0,
        1,
        2,
        3,
        4,
        5,
        6,
    }

    assert (
        collect_by_id(
            sanitise(docs, RedactionPolicy(generalise_at=disclosure + 0.001))
        )[4].text
        == "in oncology, ask rarely [IP]"
    )


def test_term_entity_cooccurrence_is_counted_at_document_level(spark):
    body = generate_text(1, 300, 50)
    texts = {doc_id: f"Dear {body}" for doc_id in range(10, 60)}
    texts |= {
        doc_id: f"Dear Quillon n{doc_id} {body} pat@example.org 10.0.0.7"
        for doc_id in (1, 2)
    }
    texts |= {doc_id: f"10.0.0.8 Copied {body}" for doc_id in (3, 4)}
    texts[5] = f"Host 10.0.0.9 {body} Midway {body} Host 10.0.0.9"
    cleaned = collect_by_id(sanitise(documents(spark, texts)))
    assert [cleaned[doc_id].text for doc_id in (1, 2)] == [
        f"Dear  n{doc_id} {body} [EMAIL] [IP]" for doc_id in (1, 2)
    ]
    assert cleaned[3].text == cleaned[4].text == f"[IP] Copied {body}"
    assert cleaned[5].text == f" [IP] {body} Midway {body}  [IP]"


def test_sanitises_texts_without_entities(spark, no_broadcasts):
    assert (
        collect_by_id(sanitise(_make_clinic_corpus(spark)))[3].text
        == "[WORD] in general"
    )


def test_term_spans_match_brute_force_pair_counting(spark):
    rng, texts = random.Random(1), {}
    for doc_id in range(300):
        person_id = rng.randrange(40)
        correlated_terms = [
            f"h{person_id}x{term_id}" for term_id in range(4) if rng.random() < 0.5
        ]
        emails = [f"p{person_id}@example.org"] * (rng.random() < 0.6)
        texts[doc_id] = " ".join(
            [f"own{doc_id}", *correlated_terms, generate_text(doc_id, 20, 100), *emails]
        )
    inverted_index = {}
    for doc_id, text in texts.items():
        for word in text.split():
            inverted_index.setdefault(word, set()).add(doc_id)
    quasi_identifiers = {
        term
        for entity, entity_docs in inverted_index.items()
        for term, term_docs in inverted_index.items()
        if "@" in entity
        and "@" not in term
        and len(shared_docs := entity_docs & term_docs) >= 2
        if math.log(len(shared_docs) / len(term_docs) * 301 / len(entity_docs))
        >= 0.85 * math.log(301 / len(entity_docs))
    }
    expected = {
        doc_id: [
            ("term", *word.span())
            for word in re.finditer(r"\S+", text)
            if word[0] in quasi_identifiers
        ]
        for doc_id, text in texts.items()
    }
    actual = collect_by_id(sanitise(documents(spark, texts)))
    assert {
        doc_id: [span for span in row.spans if span.kind == "term"]
        for doc_id, row in actual.items()
    } == expected
    assert (
        any(spans for doc_id, spans in expected.items() if "@" not in texts[doc_id])
        and len(quasi_identifiers) < 160
    )


def test_sample_corpus_matches_brute_force(spark, corpus_dir, sample_texts):
    actual = collect_by_id(queries.personal_data_spans(spark, corpus_dir))
    assert actual.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        spans, row = brute_force.find_identifier_spans(text), actual[doc_id]
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == serialised_spans


def test_edge_case_rows(spark, awkward, nothing):
    adversarial_texts = [
        "a" * 300_000 + "@",
        "1" * 300_000 + ".1.1.1",
        "+1" + " " * 300_000,
        "a@" + "b" * 300_000,
    ]
    extra_rows = [(None, "x@example.org", None, None)] * 2 + [
        (20, text, None, None) for text in adversarial_texts
    ]
    rows = sanitise(
        awkward.union(documents(spark, extra_rows, clashing=True))
    ).collect()
    expected = [row[:2] for row in EDGE_CASE_ROWS + extra_rows[2:]] + [
        (None, "[EMAIL]")
    ] * 2
    assert sorted(((row.doc_id, row.text) for row in rows), key=str) == sorted(
        expected, key=str
    )
    assert sanitise(nothing).isEmpty()

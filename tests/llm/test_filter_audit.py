import random
import re
from collections import Counter
from itertools import permutations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barhouse.llm import queries
from barhouse.llm.filter_audit import (
    TEXT_FILTERS,
    audit_filters,
    audit_text_filters,
    filter_failures,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    table,
)


def _make_labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32())


def _get_failed_filters(doc_id, text, rows) -> set[str]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    earlier_texts = [
        other or ""
        for other_id, other, *_ in rows
        if None not in (doc_id, other_id) and other_id < doc_id
    ]
    conditions = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        bool(set(text) & set("#$%&*|")),
        text in earlier_texts,
    )
    return {name for name, fails in zip(TEXT_FILTERS, conditions) if fails}


def _brute_force_report(rows, labels) -> list[tuple]:
    """Build the expected report by applying every permutation of the filters to each language's documents."""
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[index] == 1} - {None} for index in (1, 2)
    )
    evaluated = [
        (doc_id, lang or "", _get_failed_filters(doc_id, text, rows))
        for doc_id, text, lang, _ in rows
    ]
    report = []
    for partition in {lang for _, lang, _ in evaluated}:
        docs, steps, total_removed = (
            [
                (doc_id, failed)
                for doc_id, lang, failed in evaluated
                if lang == partition
            ],
            [],
            Counter(),
        )
        for order in permutations(TEXT_FILTERS):
            remaining, already_removed = docs, []
            for step, name in enumerate(order, 1):
                removed = [doc for doc in remaining if name in doc[1]]
                remaining = [doc for doc in remaining if name not in doc[1]]
                overlaps = sum(name in failed for _, failed in already_removed), sum(
                    failed == {name} for _, failed in docs
                )
                label_counts = (
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        name,
                        (
                            partition,
                            "".join(order),
                            step,
                            len(remaining),
                            len(removed),
                            *overlaps,
                            *label_counts,
                        ),
                    )
                )
                already_removed, total_removed[name] = (
                    already_removed + removed,
                    total_removed[name] + len(removed),
                )
        report += [(*metrics, total_removed[name], name) for name, metrics in steps]
    return sorted(report)


def test_filter_boundary_conditions(spark):
    words = [f"w{index}" for index in range(200)]
    texts = {
        1: " ".join(words),
        2: "\x0b".join(words[:199]) + " w",
        3: "\t".join(words[:100] * 2),
        4: " ".join(words[:100] * 2 + ["w0"]),
        5: " ".join(words[:100] * 2 + ["W0"]),
        6: "ABC" + "😀" * 97,
        7: "ABC" + "😀" * 95 + "É",
        8: "a|b",
        9: " ".join(words),
        10: None,
        11: "",
    }
    rows = collect_by_id(filter_failures(documents(spark, texts)))
    failed = [
        "".join(name for name in TEXT_FILTERS if rows[doc_id][name]) for doc_id in texts
    ]
    assert failed == ["", "A", "", "B", "", "A", "AC", "AD", "E", "A", "AE"]


def test_two_filter_audit_matches_hand_computed_report(spark):
    rows = [("x", True, True, 1), ("x", True, None, 1), ("x", True, False, 0)]
    rows += [("x", False, True, 0), ("x", None, None, 1)]
    failures = table(
        spark,
        rows,
        part=pa.string(),
        short=pa.bool_(),
        cell=pa.bool_(),
        tallies=pa.int32(),
    )
    report = audit_filters(
        failures, ["short", "cell"], {"valued": F.col("tallies") == 1}
    )
    assert sorted(report.drop("part").collect()) == [
        ("cell,short", 1, 3, 2, 0, 1, 1, 3, "cell"),
        ("cell,short", 2, 1, 2, 1, 2, 1, 5, "short"),
        ("short,cell", 1, 2, 3, 0, 2, 2, 5, "short"),
        ("short,cell", 2, 1, 1, 1, 1, 0, 3, "cell"),
    ]
    with pytest.raises(ValueError, match="different filters"):
        audit_filters(failures, ["short", "short"])


def test_audit_matches_brute_force_for_all_filter_orders(spark, no_broadcasts):
    rng, rows = random.Random(1), []
    for doc_id in range(120):
        text = generate_text(
            rng.randrange(3), rng.choice([150, 250]), rng.choice([30, 5000])
        ) + rng.choice(["", " 5%"])
        rows.append(
            (
                doc_id,
                rng.choice([text, text.upper()]),
                rng.choice(["en", "de", "", None]),
                None,
            )
        )
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1]))
        for doc_id in range(40, 140)
    ]
    report = audit_text_filters(documents(spark, rows), _make_labels(spark, labels))
    assert sorted(report.collect()) == _brute_force_report(rows, labels)


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    conn = duckdb.connect()
    for name in ("documents", "labels"):
        conn.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    expected = conn.execute(queries.FILTER_INTERACTIONS_SQL).fetchall()
    report = queries.filter_interactions(spark, corpus_dir)
    assert report.columns == [column[0] for column in conn.description]
    assert len(expected) == 4 * 600 and sorted(report.collect()) == sorted(expected)


def test_handles_edge_cases_and_empty_input(spark, awkward, nothing):
    labels = [(1, 1, 0), (1, 0, 1), (3, None, 1), (6, 1, None), (None, 1, 1)]
    clashing_docs = awkward.selectExpr(
        "*", "1 AS part", "2 AS A", "3 AS words", "4 AS digest", "5 AS toxic"
    )
    report = audit_text_filters(
        clashing_docs, _make_labels(spark, labels).selectExpr("*", "6 AS good")
    )
    assert sorted(report.collect()) == _brute_force_report(EDGE_CASE_ROWS, labels)
    assert audit_text_filters(nothing, _make_labels(spark, [])).isEmpty()

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barhouse.llm.queries import read_corpus_table
from barhouse.workspace import stored
from tests.llm import brute_force
from tests.llm.corpora import LONG_TEXT, documents, generate_text


@pytest.fixture(scope="module")
def stages(spark, corpus_dir) -> dict:
    """Run the pipeline once and return each stage's output, keyed by stage name."""
    results = {}

    def capture_output(df, name):
        return results.setdefault(name, stored(df, name))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "stored", capture_output)
        assert corpus_pipeline.run(spark, corpus_dir) is results["source_mixing"]
    return results


def _collect_texts(docs) -> dict[int, str]:
    return dict(docs.select("doc_id", "text").collect())


def test_all_stages_except_last_preserve_document_schema(spark, corpus_dir, stages):
    expected_dtypes = read_corpus_table(spark, corpus_dir, "documents").dtypes
    assert list(stages) == [name for name, _ in corpus_pipeline.STAGES]
    assert [docs.dtypes == expected_dtypes for docs in stages.values()] == [
        True,
        True,
        True,
        True,
        False,
    ]
    assert all(
        docs.filter("n_chars <> length(text)").isEmpty() for docs in stages.values()
    )


def test_quality_classifier_agrees_with_labels(corpus_dir, stages):
    accepted = _collect_texts(stages["quality_classifier"])
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    assert sum(
        (row["doc_id"] in accepted) == row["quality"] for row in labels
    ) > 0.98 * len(labels)


def test_each_stage_processes_full_output_of_previous_stage(corpus_dir, stages):
    accepted, line_deduped, doc_deduped, decontaminated, mixed = map(
        _collect_texts, stages.values()
    )
    assert line_deduped.keys() < accepted.keys()
    assert not brute_force.find_repeated_lines(
        {doc_id: text for doc_id, text in line_deduped.items() if doc_id % 4 == 0}
    )
    assert doc_deduped == {
        min_id: line_deduped[min_id]
        for _, min_id in brute_force.find_near_duplicate_groups(line_deduped).values()
    }
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]
    overlaps = brute_force.benchmark_overlaps(doc_deduped, items)
    assert (
        decontaminated
        == {
            doc_id: text
            for doc_id, text in doc_deduped.items()
            if not overlaps[doc_id][1]
        }
        != doc_deduped
    )
    assert mixed.items() < decontaminated.items()


def test_line_dedup_removes_short_duplicate_lines(spark, corpus_dir):
    docs = documents(
        spark, {1: "Menu\nRead more", 2: "Menu\nSomething new", 3: "Read more"}
    )
    cleaned = corpus_pipeline.remove_repeated_lines(spark, docs, corpus_dir)
    assert _collect_texts(cleaned) == {1: "Menu\nRead more", 2: "Something new"}


def test_rewrapped_copy_passes_line_dedup_but_is_dropped_as_near_duplicate(
    spark, corpus_dir
):
    docs = documents(
        spark,
        {1: generate_text(1, 200, per_line=10), 2: generate_text(1, 200, per_line=25)},
    )
    docs = corpus_pipeline.remove_repeated_lines(spark, docs, corpus_dir)
    assert _collect_texts(docs).keys() == {1, 2}
    assert _collect_texts(
        corpus_pipeline.remove_near_duplicates(spark, docs, corpus_dir)
    ).keys() == {1}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, awkward, nothing, stage
):
    result = stage(spark, awkward, corpus_dir)
    rows = result.collect()
    assert result.columns[: len(awkward.columns)] == awkward.columns
    assert all(
        row.removed_lines == row.version == row["odd.name"] == "extra" for row in rows
    )
    assert stage(spark, nothing, corpus_dir).isEmpty()
    if stage is corpus_pipeline.remove_repeated_lines:
        assert {2, 3, 4, 5} & {row.doc_id for row in rows} == {
            3,
            4,
            5,
        } and LONG_TEXT in {row.text for row in rows}

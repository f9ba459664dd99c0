"""Build a training mixture from raw documents: filter, deduplicate lines and documents, decontaminate, and mix.

Each stage takes the session, the previous stage's output, and the directory containing the other tables. Null text is
treated as empty, empty input produces empty output, and extra columns pass through. See the operators in
``barhouse.llm`` for how duplicate rows and null ids are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.llm.decontamination import drop_contaminated
from barhouse.llm.jaccard_join import drop_near_duplicates
from barhouse.llm.line_dedup import deduplicate_lines
from barhouse.llm.mixing import mix_sources
from barhouse.llm.queries import (
    GOOD_QUALITY_SCORE,
    TRAINING_RECIPE,
    read_corpus_table,
    train_quality_model,
)
from barhouse.workspace import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all documents if none has a training label."""
    model = train_quality_model(spark, sf_dir, docs)
    return (
        docs.filter(model.score(docs["text"]) >= GOOD_QUALITY_SCORE)
        if model.training_rows
        else docs
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier lines, update ``n_chars``, and drop documents that become blank."""
    # Longer than every existing column name, so it cannot collide.
    report_col = "_" * (1 + max(map(len, docs.columns)))
    cleaned = deduplicate_lines(docs, report_column=report_col)
    is_unchanged = F.size(report_col) == 0
    cleaned = cleaned.withColumn(
        "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    )
    # Use inline() to emit zero or one row: a filter would be pushed below the line removal and evaluate it again.
    should_keep = is_unchanged | F.col("text").rlike(r"\S")
    return cleaned.select(F.inline(F.when(should_keep, F.array(F.struct("*"))))).drop(
        report_col
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest doc_id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_recipe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture: one row per document per epoch that uses it, with domain, epoch and n_tokens."""
    return mix_sources(docs, TRAINING_RECIPE)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_to_recipe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

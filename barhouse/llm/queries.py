"""Predefined queries that run the corpus operators on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding),
each as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.llm.clustering import cluster_embeddings
from barhouse.llm.decontamination import find_benchmark_overlaps
from barhouse.llm.filter_audit import audit_text_filters
from barhouse.llm.jaccard_join import near_duplicate_groups
from barhouse.llm.line_dedup import deduplicate_lines
from barhouse.llm.mixing import MixtureConfig, mix_sources
from barhouse.llm.personal_data import IDENTIFIER_KINDS, sanitise
from barhouse.llm.quality_classifier import QualityModel, fit_quality_model
from barhouse.llm.quality_rules import apply_quality_rules
from barhouse.llm.secret_scan import PATTERN_KINDS, scan_secrets
from barhouse.llm.simhash import simhash_groups
from barhouse.llm.spans import summarise_spans
from barhouse.llm.toxicity import fit_severity_model_to_flags
from barhouse.llm.words import apply_text_settings

GOOD_QUALITY_SCORE = 0.7
EMBEDDING_DIMENSIONS = 64

_SOURCES_BY_DOMAIN = {
    "web": range(0, 8),
    "news": range(8, 13),
    "books": range(13, 18),
    "science": range(18, 20),
}

# Weights are percentages, so an unlisted domain or language (default weight 1) gets a small share.
TRAINING_RECIPE = MixtureConfig(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in _SOURCES_BY_DOMAIN.items()
        for source_id in source_ids
    },
    domain_weights={"web": 40, "news": 20, "books": 25, "science": 15},
    lang_weights={"en": 55, "de": 15, "es": 15, "fr": 15},
    corpus_share=0.8,
    max_epochs=2,
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. Also configures the Spark session, since every predefined query starts here."""
    apply_text_settings(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the classifier."""
    return F.expr("(crc32(string(doc_id)) % 4 = 2) IS TRUE")


def train_quality_model(
    spark: SparkSession, data_dir: str, docs: DataFrame
) -> QualityModel:
    """Train the quality model on ``docs``, excluding held-out labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(docs, labels.selectExpr("doc_id", "quality AS label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = train_quality_model(spark, data_dir, docs).score(docs["text"])
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= GOOD_QUALITY_SCORE).cast("int")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document, and report which lines were removed."""
    deduplicated = deduplicate_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlaps(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, and whether it passes the fixed rules and its group's outlier check."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents using ``TRAINING_RECIPE``, with one row per selected document and epoch."""
    mixture = mix_sources(
        read_corpus_table(spark, data_dir, "documents"), TRAINING_RECIPE
    )
    return mixture.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def toxicity_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity from 0 (clean) to 3, most likely grade and toxicity flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_severity_model_to_flags(
        docs, labels.selectExpr("doc_id", "toxic AS label")
    ).grade(docs)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's spans of personal identifiers and terms that could disclose one."""
    return summarise_spans(
        sanitise(read_corpus_table(spark, data_dir, "documents")), IDENTIFIER_KINDS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's spans of known credential formats and high-entropy strings."""
    return summarise_spans(
        scan_secrets(read_corpus_table(spark, data_dir, "documents")), PATTERN_KINDS
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention, removals and cost per language at each step of all 120 orderings of five common filters."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_text_filters(docs, labels)


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT '' AS filter_order
    UNION ALL SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT doc_id, part,
           concat(IF(len(words) < 200, 'A', ''), IF(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
                  IF(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts),
kinds AS (SELECT part, failed, quality, toxic, count(*) AS n FROM judged LEFT JOIN labels USING (doc_id) GROUP BY ALL),
fates AS (
    SELECT *, instr(filter_order, letter)::INT AS step,
           coalesce(list_min([place FOR place IN range(1, 6) IF contains(failed, filter_order[place])]), 6) AS exit_step
    FROM kinds, orders, letters WHERE length(filter_order) = 5),
figures AS (
    SELECT part, filter_order, step, letter,
           sum(IF(exit_step > step, n, 0))::BIGINT AS kept,
           sum(IF(exit_step = step, n, 0))::BIGINT AS removed,
           sum(IF(exit_step < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
           sum(IF(failed = letter, n, 0))::BIGINT AS unique_fails,
           sum(IF(exit_step = step AND quality = 1, n, 0))::BIGINT AS good_lost,
           sum(IF(exit_step = step AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM figures"""


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group (Hamming distance of at most 4)."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster (k=8), its squared distance to the centroid, and the overall inertia."""
    clustering = cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), EMBEDDING_DIMENSIONS
    )
    digests = F.lit(clustering.centroid_digests()).cast("array<string>")
    return clustering.with_inertia().withColumn(
        "centroid_sha256", F.get(digests, "cluster")
    )

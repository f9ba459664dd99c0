"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

CLASHING_COLUMNS = (
    *(
        "bucket",
        "count",
        "group",
        "label",
        "leaf",
        "line",
        "lines",
        "marks",
        "original",
        "score",
        "size",
        "spans",
    ),
    *(
        "term",
        "turn",
        "version",
        "removed_lines",
        "component_id",
        "n_words",
        "odd.name",
        "_salt",
        "meta.crawl_url",
    ),
)


def generate_text(
    seed: int, num_words: int, vocabulary: int = 5000, per_line: int = 1_000_000
) -> str:
    """Generate text from words like ``w17``, sampled uniformly from a vocabulary."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def apply_random_edits(
    text: str, num_edits: int, rng: random.Random, vocabulary: int = 5000
) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"w{rng.randrange(vocabulary)}"
        ] * rng.randrange(2)
    return " ".join(words)


SHARED_TEXT = generate_text(1, 60, per_line=15)
LONG_TEXT = generate_text(2, 120_000, vocabulary=10**6, per_line=30_000)

EDGE_CASE_ROWS = [
    (1, SHARED_TEXT, "en", "src0"),
    (1, SHARED_TEXT, "en", "src0"),
    (2, SHARED_TEXT, None, None),
    (3, None, "en", "src0"),
    (4, "", "en", None),
    (5, " \t\r\n\n ", None, "src0"),
    (6, LONG_TEXT, "en", "src0"),
    (7, "x" * 400_000, "en", "src1"),
    (8, "Ünï\x00cödé 文字 😀   words\r\nand a lone é", "de", "src1"),
    (-(2**63), generate_text(3, 30), "en", "src0"),
    (2**63 - 1, generate_text(4, 30), "en", "src0"),
    (None, generate_text(5, 30), "en", "src0"),
    (None, None, None, None),
]


def documents(
    spark: SparkSession,
    rows: Mapping[int, str] | Iterable[tuple],
    clashing: bool = False,
) -> DataFrame:
    """Create a three-partition documents DataFrame from ``{doc_id: text}`` or (doc_id, text, lang, source) rows."""
    rows = (
        [(*row, "en", "src0") for row in rows.items()]
        if isinstance(rows, Mapping)
        else rows
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENTS_SCHEMA.names, row)) for row in rows], _DOCUMENTS_SCHEMA
    )
    docs = (
        spark.createDataFrame(arrow_table)
        .repartition(3)
        .withColumn("n_chars", F.length("text").cast("long"))
    )
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS if clashing)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given column names and Arrow types."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], pa.schema(types))
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def benchmark(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}

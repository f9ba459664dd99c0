"""Filter documents with two fixed rules and outlier detection on text statistics per language and source."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    segment_ids,
    segment_sums,
    sort_unique_segments,
)
from barhouse.llm.robust_covariance import (
    chi_square_quantile,
    robust_estimates,
    shrink_to_families,
    squared_mahalanobis_distance,
)
from barhouse.llm.words import NON_BLANK, Words, build_byte_class_table, map_chunks
from barhouse.operators.lookup import join_lookup
from barhouse.workspace import stored

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

_SYMBOLS, _CAPITALS = build_byte_class_table(rb"[#*$%&|<>]"), build_byte_class_table(
    rb"[A-Z]"
)
_UTF8_CONTINUATION_BYTES = build_byte_class_table(rb"[\x80-\xbf]")
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Logarithms of sizes and square roots of ratios are roughly normal. Each feature maps to a minimum standard deviation,
# because most documents have no symbols or repeats and a few of either are acceptable. In a group without duplicate
# lines, a text with 50% duplicate lines is an outlier. Repeated words have their own fixed threshold.
_STATISTICS = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.17,
}
_LANGUAGE_OF_GROUP = "to_json(slice(from_json(group, 'array<string>'), 1, 1))"


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    starts, counts = words.window_starts(REPEAT_WINDOW)
    ngram_hashes = (
        words.grams(REPEAT_WINDOW)[starts]
        + segment_ids(counts).view(np.uint64) * GOLDEN_RATIO_64
    )
    order = np.argsort(ngram_hashes)
    is_run_start = changes(ngram_hashes[order])
    repeat_starts = np.sort(
        starts[
            order[
                ~(is_run_start & np.append(is_run_start[1:], True)[: len(is_run_start)])
            ]
        ]
    )
    n_covered = np.minimum(
        np.diff(repeat_starts, append=len(words.starts)), REPEAT_WINDOW
    )
    return segment_sums(
        n_covered, np.diff(np.searchsorted(repeat_starts, words.offsets))
    )


def _compute_text_counts(chunk: pa.RecordBatch) -> dict:
    words = Words(chunk["text"], NON_BLANK, lower=False)

    def count_bytes(class_table: bytes) -> np.ndarray:
        positions = np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(class_table), bool)
        )
        return np.diff(np.searchsorted(positions, words.text_starts))

    newlines, words_per_line, lines_per_text = words.lines()
    non_blank = np.flatnonzero(words_per_line)
    n_lines = segment_sums(words_per_line > 0, lines_per_text, np.int64)
    _, n_distinct_lines = sort_unique_segments(
        words.hash_spans(newlines[non_blank] + 1, np.diff(newlines)[non_blank] - 1),
        n_lines,
    )
    return {
        "doc_id": chunk["doc_id"],
        "group": chunk["group"],
        "n_words": words.counts,
        "word_chars": segment_sums(words.lengths, words.counts)
        - count_bytes(_UTF8_CONTINUATION_BYTES),
        "n_symbols": count_bytes(_SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": count_bytes(_CAPITALS),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return doc_id, the (lang, source) ``group`` key, text counts and ``base_failed`` for each row.

    Words are runs of non-whitespace characters. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>`` and ``n_capitals`` A-Z. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by 8-grams that occur more than once in the text. A text fails
    the base rules if it has fewer than 20 words, or if more than 30% of its words are in repeated 8-grams.
    """
    rows = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "to_json(array(string(lang), string(source))) AS group",
        "string(text) AS text",
    )
    counts = map_chunks(
        rows,
        _compute_text_counts,
        ", ".join(
            ["doc_id long, group string", *(f"{name} long" for name in _COUNT_COLUMNS)]
        ),
    )
    fail_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return counts.withColumn("base_failed", F.expr(fail_condition))


def apply_quality_rules(
    docs: DataFrame,
    support_fraction: float = 0.75,
    false_positive_rate: float = 1e-5,
    prior_strength: float = 30,
) -> DataFrame:
    """Return ``text_statistics``, ``kept`` and ``distance`` for each row of ``docs`` (doc_id, text, lang, source).

    A minimum covariance determinant (MCD) estimate is fitted per (lang, source), using ``support_fraction`` of the
    texts that pass the base rules. Those texts are kept unless their Mahalanobis distance exceeds the threshold that
    would reject ``false_positive_rate`` of normally distributed data. Small groups give noisy estimates, so each
    estimate is shrunk towards its language's, with equal weighting at ``prior_strength`` texts (see
    ``shrink_to_families``). Texts that fail the base rules have a null distance.

    A null lang or source forms its own group, a null doc_id passes through, and duplicate rows each count. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    vector = F.when(~F.col("base_failed"), F.array(*map(F.expr, _STATISTICS)))
    stats = stored(text_statistics(docs), "text-statistics").withColumn(
        "vector", vector
    )
    estimates = robust_estimates(
        stats.filter("NOT base_failed"), list(_STATISTICS.values()), support_fraction
    )
    estimates = shrink_to_families(
        estimates, F.expr(_LANGUAGE_OF_GROUP), len(_STATISTICS), prior_strength
    )
    stats = join_lookup(stats, estimates, ["group"], "left", is_stored=True)
    stats = stats.withColumn(
        "distance", F.sqrt(squared_mahalanobis_distance(len(_STATISTICS)))
    )
    max_distance = chi_square_quantile(1 - false_positive_rate, len(_STATISTICS)) ** 0.5
    is_inlier = F.coalesce(F.col("distance") <= max_distance, F.lit(False)).alias(
        "kept"
    )
    return stats.select(
        "doc_id",
        *_COUNT_COLUMNS[:5],
        "base_failed",
        is_inlier,
        "distance",
        *_COUNT_COLUMNS[5:],
    )

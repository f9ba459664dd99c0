"""Grade document toxicity using ordinal regression on the counts of toxicity-associated terms.

A few abusive words make a text toxic regardless of its length, so term frequencies are scaled sublinearly but not
normalised by length.

Feature hashing maps each word to one of 2^26 columns, so the model's dimension is independent of the vocabulary.
Columns not associated with toxicity have zero weight. Only the others are stored, with no cap on their number.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.arrays import (
    to_list_array,
    segment_ids,
    segment_sums,
    sort_unique_segments,
)
from barhouse.llm.ordinal import exceedance_probabilities, fit_ordinal
from barhouse.llm.training import sample_labelled_docs
from barhouse.llm.words import ALPHANUMERIC, Words, select_id_and_text, map_chunks

_TERM_BITS, _SIEVE_BITS = 26, 20
_RIDGE = 0.05
# Minimum likelihood-ratio statistic for selecting a term as a feature. About 1 term in 10,000 passes by chance.
_MIN_ASSOCIATION = 14.0
# A term must also be this many times as frequent in toxic texts, which excludes common words and keeps rows sparse.
_MIN_RATE_RATIO = 4
# A term is abusive if at least this fraction of the labelled texts containing it are toxic.
_ABUSIVE_SHARE = 0.9


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, ALPHANUMERIC)
    return words.hashes >> (64 - _TERM_BITS), words.counts


class Vocabulary:
    """The sorted term hashes used as model features."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms).astype(np.uint64)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse document-term matrix as (column indices, term frequencies, non-zero entries per text)."""
        terms, word_counts = _hash_terms(texts)
        prefix_filter = np.zeros(1 << _SIEVE_BITS, bool)
        prefix_filter[self.terms >> (_TERM_BITS - _SIEVE_BITS)] = True
        candidates = np.flatnonzero(
            prefix_filter[(terms >> (_TERM_BITS - _SIEVE_BITS)).view(np.int64)]
        )
        columns = np.searchsorted(self.terms[:-1], terms[candidates])
        in_vocabulary = self.terms[columns] == terms[candidates]
        packed_indices, term_freqs = np.unique(
            segment_ids(word_counts)[candidates[in_vocabulary]] << 32
            | columns[in_vocabulary],
            return_counts=True,
        )
        return (
            packed_indices & 0xFFFFFFFF,
            term_freqs,
            np.bincount(packed_indices >> 32, minlength=len(word_counts)),
        )


def _sublinear_tf(term_freqs: np.ndarray) -> np.ndarray:
    return 1 + np.log(term_freqs)


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal regression model with one weight per vocabulary term and a threshold between adjacent grades."""

    vocabulary: Vocabulary
    weights: np.ndarray
    thresholds: np.ndarray

    def grade(self, docs: DataFrame) -> DataFrame:
        """Score each row, returning doc_id, the expected ``severity``, the median ``grade``, ``p_toxic`` and ``toxic``.

        Any grade above 0 is toxic. Rows are scored independently, so duplicates and null doc_ids are preserved.
        A null or empty text is scored like any text with no vocabulary terms. Texts are never truncated, other
        columns are ignored, and empty input returns no rows.
        """

        def score_chunk(chunk: pa.RecordBatch) -> dict:
            columns, term_freqs, row_lengths = self.vocabulary.count(chunk["text"])
            exceedance_probs = exceedance_probabilities(
                segment_sums(
                    self.weights[columns] * _sublinear_tf(term_freqs), row_lengths
                ),
                self.thresholds,
            )[:, 1:-1]
            return {
                "doc_id": chunk["doc_id"],
                "severity": exceedance_probs.sum(axis=1),
                "grade": (exceedance_probs > 0.5).sum(axis=1, dtype=np.int32),
                "p_toxic": exceedance_probs[:, 0].copy(),
                "toxic": exceedance_probs[:, 0] > 0.5,
            }

        schema = (
            "doc_id long, severity double, grade int, p_toxic double, toxic boolean"
        )
        return map_chunks(select_id_and_text(docs), score_chunk, schema)


def _select_toxic_terms(sample: DataFrame) -> pa.Table:
    """Select all terms associated with toxicity by Dunning's likelihood-ratio test, with their toxic ``share``."""

    def count_doc_frequencies(chunk: pa.RecordBatch) -> dict:
        terms, terms_per_doc = sort_unique_segments(
            *_hash_terms(chunk["text"]), _TERM_BITS
        )
        terms, term_indices, doc_freqs = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        toxic_doc_freqs = np.bincount(
            term_indices[np.repeat(chunk["label"].to_numpy() > 0, terms_per_doc)],
            minlength=len(terms),
        )
        return {
            "term": terms.view(np.int64),
            "texts": doc_freqs,
            "toxic": toxic_doc_freqs,
        }

    term_counts = map_chunks(
        sample, count_doc_frequencies, "term long, texts long, toxic long"
    ).groupBy("term")
    term_counts = term_counts.agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    total_docs, total_toxic = sample.selectExpr(
        "count(*)", "count_if(label > 0)"
    ).first()

    def log_likelihood(num_toxic, num_docs):
        return sum(
            F.zeroifnull(count * F.log(F.try_divide(count, num_docs)))
            for count in (num_toxic, num_docs - num_toxic)
        )

    num_toxic = F.col("toxic")
    num_docs = F.col("texts")
    alt_log_likelihood = log_likelihood(num_toxic, num_docs) + log_likelihood(
        total_toxic - num_toxic, total_docs - num_docs
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(total_toxic), F.lit(total_docs))
    )
    exceeds_rate_ratio = (
        num_toxic * (total_docs - total_toxic)
        > _MIN_RATE_RATIO * (num_docs - num_toxic) * total_toxic
    )
    toxic_terms = term_counts.filter(
        exceeds_rate_ratio & (g_statistic >= _MIN_ASSOCIATION)
    )
    return (
        toxic_terms.select("term", (num_toxic / num_docs).alias("share"))
        .toArrow()
        .sort_by("term")
    )


def _build_design_matrix(
    sample: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    """Collect the sample in sparse form as (column indices, term frequencies, row lengths, labels)."""

    def vectorise_chunk(chunk: pa.RecordBatch) -> dict:
        columns, term_freqs, row_lengths = vocabulary.count(chunk["text"])
        columns, term_freqs = (
            to_list_array(values.astype(np.int32), row_lengths)
            for values in (columns, term_freqs)
        )
        return {
            "doc_id": chunk["doc_id"],
            "label": chunk["label"],
            "columns": columns,
            "times": term_freqs,
        }

    schema = "doc_id long, label long, columns array<int>, times array<int>"
    features = map_chunks(sample, vectorise_chunk, schema).toArrow().sort_by("doc_id")
    columns, term_freqs = (
        features[name].combine_chunks() for name in ("columns", "times")
    )
    arrays = (
        columns.flatten(),
        term_freqs.flatten(),
        columns.value_lengths(),
        features["label"],
    )
    return tuple(array.to_numpy() for array in arrays)


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    num_grades: int = 4,
    max_training_rows: int = 60_000,
) -> SeverityModel:
    """Fit a model to ``labels`` (doc_id, label), clipping labels to the range 0 (clean) to ``num_grades`` - 1.

    Uses at most ``max_training_rows`` labelled texts; see ``sample_labelled_docs`` for null and duplicate handling.
    If there are no labels, the model grades every text as clean.
    """
    sample = sample_labelled_docs(docs, labels, max_training_rows)
    vocabulary = Vocabulary(_select_toxic_terms(sample)["term"].to_numpy())
    columns, term_freqs, row_lengths, labels = _build_design_matrix(sample, vocabulary)
    return _fit_from_counts(
        vocabulary,
        columns,
        term_freqs,
        row_lengths,
        np.clip(labels, 0, num_grades - 1),
        num_grades,
    )


def fit_severity_model_to_flags(
    docs: DataFrame,
    flags: DataFrame,
    count_thresholds: tuple[int, ...] = (3, 6),
    max_training_rows: int = 60_000,
) -> SeverityModel:
    """Like ``fit_severity_model``, but for binary labels: toxic (1) or clean (0).

    A toxic text gets grade 1, plus one for each of the ``count_thresholds`` that its abusive word count reaches.
    Abusive words are those that occur almost exclusively in toxic texts.
    """
    sample = sample_labelled_docs(docs, flags, max_training_rows)
    toxic_terms = _select_toxic_terms(sample)
    vocabulary = Vocabulary(toxic_terms["term"].to_numpy())
    columns, term_freqs, row_lengths, labels = _build_design_matrix(sample, vocabulary)
    abusive_counts = segment_sums(
        term_freqs * (toxic_terms["share"].to_numpy() >= _ABUSIVE_SHARE)[columns],
        row_lengths,
    )
    grades = (labels > 0) * (
        1 + np.searchsorted(sorted(count_thresholds), abusive_counts, "right")
    )
    return _fit_from_counts(
        vocabulary, columns, term_freqs, row_lengths, grades, len(count_thresholds) + 2
    )


def _fit_from_counts(
    vocabulary: Vocabulary,
    columns: np.ndarray,
    term_freqs: np.ndarray,
    row_lengths: np.ndarray,
    labels: np.ndarray,
    num_grades: int,
) -> SeverityModel:
    shape = len(vocabulary.terms), num_grades
    return SeverityModel(
        vocabulary,
        *fit_ordinal(
            columns, _sublinear_tf(term_freqs), row_lengths, labels, shape, _RIDGE
        ),
    )

"""Score document quality from random-indexing word vectors (Sahlgren, "An Introduction to Random Indexing").

Every word has a fixed sparse random index vector, and its embedding is the sum of its neighbours' index vectors over
the whole corpus. A document's word vectors are pooled, and a small calibrated network turns them into a probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.arrays import segment_ids
from barhouse.llm.exchange import Batches, aggregate_to_table
from barhouse.llm.network import Network, fit_network
from barhouse.llm.training import sample_labelled_docs
from barhouse.llm.words import (
    ALPHANUMERIC_OR_PUNCTUATION,
    Words,
    iter_chunks,
    select_id_and_text,
    map_chunks,
)

DIMENSIONS = 32
CONTEXT_WORDS = 2
_ROW_BITS = 17
_NUM_FEATURES = 3 * DIMENSIONS + 1
_WORDS_PER_STEP = 4096


def _tokenise(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Split texts into case-sensitive words and punctuation runs, and hash each to a row of the vector table."""
    words = Words(texts, ALPHANUMERIC_OR_PUNCTUATION, lower=False)
    return words, (words.hashes >> (64 - _ROW_BITS)).view(np.int64)


def _accumulate_contexts(table: np.ndarray, batches: Batches) -> None:
    for chunk in iter_chunks(batches):
        words, row_idx = _tokenise(chunk["text"])
        text_idx = segment_ids(words.counts)
        hashes = words.hashes.view(np.int64)
        row_offsets = row_idx * DIMENSIONS
        # An index vector has one +1 and one -1, in dimensions determined by the word's hash.
        positive_dims = hashes & (DIMENSIONS - 1)
        negative_dims = (
            positive_dims + 1 + ((hashes >> 8) & 0xFFFF) % (DIMENSIONS - 1)
        ) & (DIMENSIONS - 1)
        for distance in range(1, CONTEXT_WORDS + 1):
            weight = (text_idx[distance:] == text_idx[:-distance]) * (
                CONTEXT_WORDS + 1 - distance
            )
            for dims, signed_weight in (
                (positive_dims, weight),
                (negative_dims, -weight),
            ):
                np.add.at(
                    table, row_offsets[distance:] + dims[:-distance], signed_weight
                )
                np.add.at(
                    table, row_offsets[:-distance] + dims[distance:], signed_weight
                )


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Fit L2-normalised context vectors on ``docs``. The hashed table takes 16 MB regardless of vocabulary size."""
    sums = aggregate_to_table(
        select_id_and_text(docs).select("text"),
        DIMENSIONS << _ROW_BITS,
        _accumulate_contexts,
    )
    vectors = sums.reshape(-1, DIMENSIONS).astype(np.float32)
    # Project out the mean direction: every word co-occurs with the most frequent ones, so it carries no signal.
    mean_direction = vectors.sum(axis=0)
    mean_direction /= max(np.linalg.norm(mean_direction), 1)
    vectors -= np.outer(vectors @ mean_direction, mean_direction)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-3)
    return vectors


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean-pool each text's word vectors, their squares and their adjacent products, and append its log length."""
    words, row_idx = _tokenise(texts)
    sums = np.zeros((len(texts), 3, DIMENSIONS), np.float32)
    for text_sums, text_start, text_end in zip(sums, words.offsets, words.offsets[1:]):
        for start in range(text_start, text_end, _WORDS_PER_STEP):
            block_with_overlap = vectors.take(
                row_idx[start : min(start + _WORDS_PER_STEP + 1, text_end)], axis=0
            )
            block = block_with_overlap[:_WORDS_PER_STEP]
            text_sums[0] += np.einsum("ij->j", block)
            text_sums[1] += np.einsum("ij,ij->j", block, block)
            text_sums[2] += np.einsum(
                "ij,ij->j", block_with_overlap[1:], block_with_overlap[:-1]
            )
    # A small pseudocount shrinks the means of very short texts towards zero.
    means = sums.reshape(len(texts), -1) / (words.counts[:, None] + 8)
    return np.column_stack([means, np.log1p(words.counts)]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier: broadcast word vectors, the network and the training set size."""

    vectors: Broadcast
    network: Network
    training_rows: int

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is of good quality. A null text is scored as an empty string."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks(pa.table({"text": texts}).to_batches())
            scores = [
                self.network.probabilities(
                    pool_word_vectors(chunk["text"], self.vectors.value)
                )
                for chunk in chunks
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return quality_score(text.cast("string"))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 30_000
) -> QualityModel:
    """Fit word vectors on all texts, and train the network on up to ``max_training_rows`` labelled ones.

    ``labels`` has doc_id and ``label`` (1 for good, 0 for poor); see ``sample_labelled_docs`` for null and duplicate
    handling. Duplicate rows each contribute to the word vectors. With no labels or empty input, every text scores 0.5.
    Texts are never truncated, and other columns are ignored.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(fit_word_vectors(docs))

    def extract_features(chunk: pa.RecordBatch) -> dict:
        features = [
            row.tobytes() for row in pool_word_vectors(chunk["text"], vectors.value)
        ]
        return {
            "doc_id": chunk["doc_id"],
            "label": chunk["label"],
            "features": features,
        }

    sample = sample_labelled_docs(docs, labels, max_training_rows)
    rows = sorted(
        map_chunks(
            sample, extract_features, "doc_id long, label long, features binary"
        ).collect()
    )
    features = np.frombuffer(
        b"".join(row.features for row in rows), np.float32
    ).reshape(-1, _NUM_FEATURES)
    return QualityModel(
        vectors,
        fit_network(features, np.array([row.label > 0 for row in rows], float)),
        len(rows),
    )

"""Shared classifier training utilities: bounded sampling of labelled documents and the Adam optimiser."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.words import select_id_and_text
from barhouse.operators.latest import top_per_key
from barhouse.workspace import stored


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows (doc_id, label, text) by doc_id hash and materialise the result.

    ``labels`` has doc_id and an integer ``label``; rows with a null in either are dropped. If a doc_id has several
    labels or texts, the maximum is used. Identical texts with the same label are deduplicated, as their words would
    otherwise be spuriously associated with that label.
    """
    docs = select_id_and_text(docs)
    labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("bigint(max(label)) AS label"))
    )
    matched_labels = labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = stored(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows),
        "picked-labels",
    )
    labelled_docs = (
        docs.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    deduplicated = top_per_key(
        labelled_docs, ["xxhash64(text)", "label"], ["doc_id"], 1, "place"
    ).drop("place")
    return stored(deduplicated, "labelled-texts")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """The Adam optimiser (Kingma and Ba). Updates a list of parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._parameters, self._steps = parameters, 0
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        """Apply one bias-corrected update to every parameter."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)

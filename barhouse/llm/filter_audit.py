"""Audit overlap between document filters by counting what each removes at each step of every possible filter order.

The corpus is scanned once. Documents are counted by the combination of filters they fail, and the counts for each
``part`` form a tensor with one axis of length two per filter. Every metric is then a tensor contraction that selects
the passing, failing or all documents along each axis.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.operators.lookup import join_lookup
from barhouse.workspace import stored

# Filters evaluated by `filter_failures`: too short, repetitive, excessive uppercase, markup, and exact duplicate.
TEXT_FILTERS = ("A", "B", "C", "D", "E")

# The report has one row per order and step for each part, which is 322,560 rows for eight filters.
MAX_FILTERS = 8

_PASS, _FAIL, _ALL = range(3)
_SELECTORS = np.array([[1, 0], [0, 1], [1, 1]])


def filter_failures(
    docs_df: DataFrame,
    part_by: str = "lang",
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_uppercase_percent: int = 3,
) -> DataFrame:
    """Return each row's doc_id, ``part`` and a failure flag for each of ``TEXT_FILTERS``, evaluated on the full text.

    * ``A``: the text has fewer than ``min_words`` whitespace-delimited words.
    * ``B``: distinct words (case-sensitive) make up less than ``min_distinct_percent`` of its words.
    * ``C``: the letters A-Z make up more than ``max_uppercase_percent`` of its code points.
    * ``D``: it contains any of ``#$%&*|``.
    * ``E``: it duplicates the text of a smaller doc_id in any part.

    Nulls in text or ``part_by`` are treated as empty strings. Identical rows get the same flags and do not count as
    duplicates of each other. Rows with a null doc_id are excluded from duplicate detection. Other columns are ignored,
    and empty input returns no rows.
    """
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"),
        F.coalesce(docs_df[part_by].cast("string"), F.lit("")).alias("part"),
        F.expr("ifnull(string(text), '') AS text"),
    )
    flags_df = texts_df.selectExpr(
        "*", r"array_remove(split(text, r'[\x20\x09-\x0D]+'), '') AS words"
    ).selectExpr(
        "doc_id",
        "part",
        f"size(words) < {min_words} AS A",
        f"100L * size(array_distinct(words)) < {min_distinct_percent}L * size(words) AS B",
        f"100L * regexp_count(text, '[A-Z]') > {max_uppercase_percent}L * length(text) AS C",
        "text RLIKE '[#$%&*|]' AS D",
        "unhex(sha2(text, 256)) AS digest",
    )
    flags_df = stored(flags_df, "filter-failures")
    originals_df = flags_df.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    joined_df = join_lookup(
        flags_df, originals_df.filter("copies > 1").drop("copies"), ["digest"], "left"
    )
    return joined_df.selectExpr(
        "doc_id", "part", *TEXT_FILTERS[:-1], "(original < doc_id) IS TRUE AS E"
    )


def contract_tensor(tensor: np.ndarray, selections: np.ndarray) -> np.ndarray:
    """Sum the tensor cells selected by each row of ``selections``, which specifies pass, fail or all for every axis."""
    row_axis = tensor.ndim
    operands = [tensor, list(range(tensor.ndim))]
    for axis in range(tensor.ndim):
        operands += [_SELECTORS[selections[:, axis]], [row_axis, axis]]
    return np.einsum(*operands, [row_axis])


class _FilterSteps:
    """All steps of all filter permutations, with the per-axis selections that define each metric."""

    def __init__(self, filters: Sequence[str]):
        num_filters = len(filters)
        separator = "" if max(map(len, filters)) == 1 else ","
        orders = np.repeat(list(permutations(range(num_filters))), num_filters, axis=0)
        step = np.arange(len(orders)) % num_filters
        self.axis = orders[np.arange(len(orders)), step]
        self.labels = {
            "filter_order": [
                separator.join(filters[axis] for axis in order) for order in orders
            ],
            "step": (step + 1).astype(np.int32),
            "filter": [filters[axis] for axis in self.axis],
        }
        step_offsets = np.argsort(orders) - step[:, None]
        is_earlier = step_offsets < 0
        is_current = step_offsets == 0
        self.kept = np.where(is_earlier | is_current, _PASS, _ALL)
        self.removed = np.select([is_earlier, is_current], [_PASS, _FAIL], _ALL)
        self.failing = np.where(is_current, _FAIL, _ALL)
        self.failing_alone = np.where(is_current, _FAIL, _PASS)

    def figures(self, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the metrics for all steps from one part's tensor of document counts."""
        removed = contract_tensor(counts, self.removed)
        removed_by_filter = np.array(
            [removed[self.axis == axis].sum() for axis in range(counts.ndim)]
        )
        return {
            "kept": contract_tensor(counts, self.kept),
            "removed": removed,
            "redundant": contract_tensor(counts, self.failing) - removed,
            "unique_fails": contract_tensor(counts, self.failing_alone),
            "shapley": removed_by_filter[self.axis],
        }


def audit_filters(
    failures_df: DataFrame,
    filters: Sequence[str],
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row of metrics per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``filters`` names the boolean failure columns; null counts as a pass. ``filter_order`` concatenates the names,
    comma-separated unless all are single characters. Each step reports its ``filter`` and these counts for the part:

    * ``kept`` and ``removed``: rows remaining after the step, and rows removed by it;
    * ``redundant``: rows that fail this filter but were removed by an earlier one;
    * ``unique_fails``: rows that fail only this filter;
    * ``shapley``: rows this filter removes, summed over all orders. Divide by the order count for the Shapley value;
    * one column per entry in ``losses``: rows removed by the step that meet its condition, such as being labelled good.

    Duplicate rows each count, a null part forms its own group, other columns are ignored, and empty input returns no
    rows. Each part is pre-aggregated to one count per combination of failures, so large parts do not overload a task.
    """
    if not 1 <= len(set(filters)) == len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} different filters")
    losses, loss_names, steps = losses or {}, list(losses or ()), _FilterSteps(filters)
    bitmask = sum(
        F.when(failures_df[name], 1 << bit).otherwise(0)
        for bit, name in enumerate(reversed(filters))
    )
    counts_col = F.array(F.count("*"), *map(F.count_if, losses.values())).alias(
        "tallies"
    )
    counts_df = failures_df.groupBy(
        failures_df["part"].cast("string").alias("part"), bitmask.alias("cell")
    ).agg(counts_col)

    def build_report(group: pa.Table) -> pa.Table:
        flat_counts = np.zeros((2 ** len(filters), 1 + len(loss_names)), np.int64)
        flat_counts[group["cell"].to_numpy()] = group["tallies"].to_pylist()
        counts, *loss_tensors = flat_counts.T.reshape(-1, *[2] * len(filters))
        loss_metrics = {
            name: contract_tensor(tensor, steps.removed)
            for name, tensor in zip(loss_names, loss_tensors)
        }
        key_columns = {"part": pa.repeat(group["part"][0], len(steps.axis))}
        return pa.table(
            key_columns | steps.labels | steps.figures(counts) | loss_metrics
        )

    metric_fields = (
        f"`{name}` long"
        for name in ("kept", "removed", "redundant", "unique_fails", *losses, "shapley")
    )
    schema = ", ".join(
        ["part string, filter_order string, step int", *metric_fields, "filter string"]
    )
    return counts_df.groupBy("part").applyInArrow(build_report, schema)


def audit_text_filters(
    docs_df: DataFrame, labels_df: DataFrame, part_by: str = "lang"
) -> DataFrame:
    """Run ``audit_filters`` on the ``filter_failures`` of ``docs_df``, with ``good_lost`` and ``toxic_lost`` per step.

    ``labels_df`` has the columns doc_id, quality and toxic. A document is good if any of its labels has quality = 1,
    and toxic if any has toxic = 1. Documents with no label or a null doc_id are neither.
    """
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 1) AS good"), F.expr("bool_or(toxic = 1) AS toxic")
    )
    failures_df = filter_failures(docs_df, part_by).join(
        doc_labels_df, "doc_id", "left"
    )
    return audit_filters(
        failures_df,
        TEXT_FILTERS,
        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )

"""Compute depth-first order for trees of any size and depth by list ranking their Euler tours (Tarjan and Vishkin).

An Euler tour enters a node, visits its children in order, then exits the node. Each step points to its predecessor, and
pointer jumping computes prefix sums over the tour. This runs first within blocks of consecutive nodes, each in a single
task. Any remaining cross-block pointers are resolved with self-joins. Each step has at most one successor, so those
joins have no hot keys.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.ordering import with_previous
from barhouse.workspace import stored

NODES_PER_BLOCK = 1 << 17

_STEP_SCHEMA = "tree string, step long, before long, entered long, exited long"


def walk_tree(parents: Sequence[int]) -> dict[int, tuple[int, int]]:
    """Return each node's depth-first position and depth in a small tree, given the parents of nodes 1, 2, ..."""
    children = [[] for _ in range(len(parents) + 1)]
    for node, parent in enumerate(parents, 1):
        children[parent].append(node)
    positions = {}
    stack = [(node, 0) for node in reversed(children[0])]
    while stack:
        node, depth = stack.pop()
        positions[node] = len(positions) + 1, depth
        stack += ((child, depth + 1) for child in reversed(children[node]))
    return positions


def _jump_pointers_in_block(block: pa.Table) -> pa.Table:
    """Apply pointer jumping until every step points outside the block, accumulating the entry and exit counts."""
    block = block.sort_by("step")
    step, prev_step, *counts = (
        block[name].to_numpy().copy()
        for name in ("step", "before", "entered", "exited")
    )
    while (active_idx := np.flatnonzero(np.isin(prev_step, step))).size:
        prev_idx = np.searchsorted(step, prev_step[active_idx])
        for count in counts:
            count[active_idx] += count[prev_idx]
        prev_step[active_idx] = prev_step[prev_idx]
    return pa.table(
        {
            "tree": block["tree"],
            "step": step,
            "before": prev_step,
            "entered": counts[0],
            "exited": counts[1],
        }
    )


def depth_first_order(
    nodes: DataFrame, nodes_per_block: int = NODES_PER_BLOCK
) -> DataFrame:
    """Compute the depth-first ``position`` (1-based) and ``depth`` (0-based) for rows of (tree, node, parent).

    Nodes are numbered from 1 within each tree, and siblings are visited in that order. Root nodes have parent 0.
    """
    nodes = with_previous(
        nodes.select("tree", "node", "parent"), ["tree", "parent"], ["node"], ["node"]
    )
    # Step n enters node n, and step -n exits it. Step 0 is the start of the tour.
    entry_steps = nodes.selectExpr(
        "tree",
        "node AS step",
        "coalesce(-previous.node, parent) AS before",
        "1L AS entered",
        "0L AS exited",
    )
    child_edges = nodes.selectExpr(
        "tree", "stack(2, node, 0L, parent, node) AS (node, child)"
    ).filter("node > 0")
    last_children = child_edges.groupBy("tree", "node").agg(
        F.max("child").alias("last")
    )
    exit_steps = last_children.selectExpr(
        "tree", "-node AS step", "IF(last > 0, -last, node) AS before", "0L", "1L"
    )

    blocks = entry_steps.union(exit_steps).selectExpr(
        "*", f"abs(step) DIV {nodes_per_block} AS block"
    )
    steps = stored(
        blocks.groupBy("tree", "block").applyInArrow(
            _jump_pointers_in_block, _STEP_SCHEMA
        ),
        "tour-steps",
    )
    while not steps.filter("step > 0 AND before <> 0").isEmpty():
        predecessors = steps.toDF(
            "tree", "before", "further", "entered_earlier", "exited_earlier"
        )
        jumped = steps.filter("before <> 0").join(predecessors, ["tree", "before"])
        jumped = jumped.selectExpr(
            "tree",
            "step",
            "further",
            "entered + entered_earlier",
            "exited + exited_earlier",
        )
        steps = stored(steps.filter("before = 0").union(jumped), "tour-steps")
    return steps.filter("step > 0").selectExpr(
        "tree", "step AS node", "entered AS position", "entered - exited - 1 AS depth"
    )

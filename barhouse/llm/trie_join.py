"""Connect 64-bit fingerprints within a small Hamming distance using a distributed self-join of binary tries.

The upper levels of each trie are stored as a node table, and node pairs are traversed with Spark joins. Nodes are
split until their fingerprints fit in a task, so dense regions only add depth locally. Each pair of small subtrees
still within the error budget is then traversed to its leaves inside a task (see ``bit_trie``).
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.errors import require_positive
from barhouse.llm.bit_trie import (
    KEY_BITS,
    error_budgets,
    rotations,
    find_spanning_edges,
)
from barhouse.operators.lookup import join_lookup
from barhouse.workspace import stored

DEFAULT_SUBTREE_SIZE = 1 << 16

_BITS_PER_LEVEL = 4
_PAIRS_PER_TASK = 32
_NODE_KEY = ("rotation", "depth", "prefix")


def _rotated_sql(key: str, bits: str) -> str:
    return f"shiftleft({key}, {bits}) | shiftrightunsigned({key}, -({bits}))"


def _prefix_sql(key: str, depth: str | int) -> str:
    return f"IF({depth} <= 0, 0L, ({key}) & shiftleft(-1L, {KEY_BITS} - ({depth})))"


def _partition_tries(
    keys: DataFrame, subtree_size: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the upper nodes by level, flagged with ``is_split``, and each key assigned to its unsplit node."""
    levels, assigned_keys = [], []
    for depth in range(0, KEY_BITS + 1, _BITS_PER_LEVEL):
        keys = keys.selectExpr(
            "rotation",
            "key",
            f"{depth} AS depth",
            f"{_prefix_sql('key', depth)} AS prefix",
        )
        nodes = stored(
            keys.groupBy(*_NODE_KEY).agg(
                F.expr(f"count(*) > {subtree_size} AS is_split")
            ),
            "trie-nodes",
        )
        levels.append(nodes)
        if (oversized_nodes := nodes.filter("is_split")).isEmpty():
            break
        keys = stored(
            join_lookup(keys, oversized_nodes, _NODE_KEY, "left", is_stored=True),
            "trie-keys",
        )
        assigned_keys.append(keys.filter("is_split IS NULL").drop("is_split"))
        keys = keys.filter("is_split")
    return levels, reduce(DataFrame.unionByName, assigned_keys, keys)


def _expand_to_children(pairs: DataFrame, children: DataFrame, side: str) -> DataFrame:
    """Replace the node on one ``side`` of each pair with its children, if that node is split."""
    parent_depth = f"depth - {_BITS_PER_LEVEL}"
    children_by_parent = children.selectExpr(
        "rotation",
        f"struct({parent_depth} AS depth, {_prefix_sql('prefix', parent_depth)} AS prefix, true AS is_split) AS {side}",
        "struct(depth, prefix, is_split) AS child",
    )
    return (
        pairs.join(children_by_parent, ["rotation", side], "left")
        .withColumn(side, F.coalesce("child", side))
        .drop("child")
    )


def _find_subtree_pairs(levels: list[DataFrame], max_distance: int) -> DataFrame:
    """Traverse from the roots and return the unique pairs (``one``, ``other``) of unsplit nodes left after pruning."""
    root_sql = "struct(depth, prefix, is_split)"
    pairs = levels[0].selectExpr(
        "rotation", f"{root_sql} AS one", f"{root_sql} AS other"
    )
    min_depth = "least(one.depth, other.depth)"
    prefix_distance = F.expr(
        f"bit_count({_prefix_sql('one.prefix ^ other.prefix', min_depth)})"
    )
    error_budget = F.get(F.lit(error_budgets(max_distance)), F.expr(min_depth))
    for children in levels[1:]:
        child_pairs = _expand_to_children(
            _expand_to_children(pairs, children, "one"), children, "other"
        )
        pairs = stored(
            child_pairs.filter("one.prefix <= other.prefix").filter(
                prefix_distance <= error_budget
            ),
            "trie-pairs",
        )
    return pairs


def find_connecting_edges(
    fingerprints: DataFrame, max_distance: int, subtree_size: int = DEFAULT_SUBTREE_SIZE
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have one column of distinct, non-null longs and is read more than once. A task processes two
    subtrees at a time, each with at most ``subtree_size`` fingerprints, and returns fewer edges than fingerprints.
    ``subtree_size`` does not affect the resulting components.
    """
    require_positive(subtree_size=subtree_size)
    if not 0 <= max_distance < KEY_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {KEY_BITS - 1}, not {max_distance}"
        )
    replicated = fingerprints.toDF("key").withColumn(
        "rotation", F.explode(F.lit(rotations(max_distance)))
    )
    levels, keys = _partition_tries(
        replicated.withColumn("key", F.expr(_rotated_sql("key", "rotation"))),
        subtree_size,
    )
    pairs = _find_subtree_pairs(levels, max_distance)

    def find_pair_edges(subtree_pair: pa.Table) -> pa.Table:
        left_keys, *rest = (
            subtree.values.to_numpy().view(np.uint64)
            for subtree in subtree_pair["keys"]
        )
        endpoints = [
            endpoint.view(np.int64)
            for endpoint in find_spanning_edges(
                left_keys, rest[0] if rest else None, max_distance
            )
        ]
        return pa.table(
            [pa.repeat(subtree_pair["rotation"][0], len(endpoints[0])), *endpoints],
            ["rotation", "one", "other"],
        )

    num_partitions = max(
        pairs.count() // _PAIRS_PER_TASK,
        fingerprints.sparkSession.sparkContext.defaultParallelism,
    )
    subtrees = keys.groupBy(*_NODE_KEY).agg(F.collect_list("key").alias("keys"))
    paired_subtrees = pairs.selectExpr(
        "*", "inline(array_distinct(array(one, other)))"
    ).join(subtrees.hint("merge"), list(_NODE_KEY))
    grouped_by_pair = paired_subtrees.repartition(
        num_partitions, *pairs.columns
    ).groupBy(pairs.columns)
    edges = grouped_by_pair.applyInArrow(
        find_pair_edges, "rotation int, one long, other long"
    )
    return edges.selectExpr(
        *(
            f"{_rotated_sql(endpoint, '-rotation')} AS {endpoint}"
            for endpoint in ("one", "other")
        )
    )

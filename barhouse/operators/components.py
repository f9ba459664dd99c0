"""Connected components by star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.lookup import join_lookup
from barhouse.workspace import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two columns. Roots have no output row of their own. Each iteration roughly halves path
    lengths, and a node's neighbours are only aggregated to their minimum, never collected into a list.
    """
    src_col, dst_col = edges.columns
    links = edges.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    links = checkpointed(links.filter("node <> root").distinct())
    while not _is_star_forest(links):
        links = checkpointed(
            _merge_conflicting_roots(_compress_paths(links)).distinct()
        )
    return links


def _get_min_roots(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.expr("min(root) AS smallest"))


def _compress_paths(links: DataFrame) -> DataFrame:
    # Use a skew-aware join because the root of a giant component is a hot key.
    joined = join_lookup(
        links, _get_min_roots(links).withColumnRenamed("node", "root"), ["root"], "left"
    )
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _merge_conflicting_roots(links: DataFrame) -> DataFrame:
    """Keep each node's smallest root and make it the parent of the node's other roots."""
    joined = links.join(_get_min_roots(links), "node")
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (id, is_node)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(is_node) AND count(*) > 1 AS bad"))
        .filter("bad")
        .isEmpty()
    )

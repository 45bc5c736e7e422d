"""Connected components of a directed graph in which each node has at most one outgoing edge."""

from pyspark.sql import DataFrame

from reviewlake.operators.skew import skew_join
from reviewlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map one (node, target) row per node to (node, root). Nodes share a root if and only if they are connected.

    A null or unknown target is treated as a self-loop. Every path in a component leads to the
    same cycle, and the root is that cycle's smallest node.

    Uses pointer jumping: each iteration replaces a node's `target` with its target's target and tracks the
    smallest node visited in `lowest`. The path length doubles, so a chain of n nodes takes about log2(n) iterations.
    A node is `steady` if its path segment has the same minimum as the next one. Once all targets
    are steady, every later segment has that minimum too, so it is the root.
    """
    nodes = edges.selectExpr("node AS target", "true AS is_node")
    paths = skew_join(edges, nodes, "target", "left").selectExpr(
        "node",
        "if(is_node, target, node) AS target",
        "node AS lowest",
        "false AS steady",
    )
    paths = materialize(paths)
    while True:
        next_segments = paths.selectExpr(
            "node AS target", "struct(target, lowest, steady) AS ahead"
        )
        paths = skew_join(paths, next_segments, "target").selectExpr(
            "node",
            "ahead.target",
            "least(lowest, ahead.lowest) AS lowest",
            "lowest = ahead.lowest AS steady",
            "if(ahead.steady, ahead.lowest, NULL) AS root",
        )
        paths = materialize(paths)
        if paths.filter("root IS NULL").isEmpty():
            return paths.select("node", "root")

"""Connected components of a distributed graph.

Each partition first replaces its edges by one star for each component it sees.  Rounds of
"large star" and "small star" then link every node to ever smaller neighbours until all edges
point at the smallest node of their component.  The number of rounds grows with the logarithm
of the longest path, and no node's neighbours are ever collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statstar.llm.storage import broadcast_if_small, release_memory, stored


def _contract(batches):
    """Union-find over one partition's edges."""
    import pandas as pd
    parent = {}

    def find(x):
        root = x
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            a, b = find(a), find(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    stars = [(x, root) for x in parent if (root := find(x)) != x]
    parent.clear()
    yield pd.DataFrame(stars, columns=["a", "b"])
    stars.clear()
    release_memory()


def _linked_to(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Edges (a, b) turned into b -> least neighbour of a."""
    least = stored(least, "least-neighbours")
    return edges.join(broadcast_if_small(least), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Self-links, repeated edges and either direction are fine; rows with a null end are
    ignored.  Nodes need an order that Spark and Python share (numbers or binary).
    """
    edges = stored(edges.where("a is not null and b is not null").select("a", "b"), "edges")
    schema = edges.schema
    current = stored(edges.where("a != b").mapInPandas(_contract, schema), "edges")
    before = None
    while (state := current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = stored(_linked_to(both.where("b > a"), least).distinct(), "edges")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = _linked_to(large, least).where("a != b")
        current = stored(small.union(least.select("a", F.col("least").alias("b"))).distinct(), "edges")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    alone = edges.where("a = b").select(F.col("a").alias("node")).distinct()
    found = current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
    return found.union(alone.join(found, "node", "left_anti").select("node", F.col("node").alias("component")))

"""Area tree resolution on a small made-up tree with a cycle and a missing parent."""

from statstar.plans.areas import ancestor_paths, newest_parents, subtree_sizes

# Made-up tree: 1 <- 2 <- 3 <- 4, 1 <- 5; 6's parent 99 does not exist; 7 <-> 8 is a
# cycle with 9 below it; node 2 changed parent between runs (newest run wins).
ROWS = [
    ("1", None, "r1"), ("2", "5", "r1"), ("2", "1", "r2"), ("3", "2", "r2"), ("4", "3", "r2"),
    ("5", "1", "r2"), ("6", "99", "r2"), ("7", "8", "r2"), ("8", "7", "r2"), ("9", "7", "r2"),
    ("10", "1", "r2"), ("10", None, "r2"),
]


def brute_force(parents):
    out = {}
    for a in parents:
        chain, cur, seen = [a], a, {a}
        while True:
            p = parents.get(cur)
            if p is None:
                out[a] = (len(chain) - 1, chain[-1], "/".join(reversed(chain)), False)
                break
            if p not in parents:
                out[a] = (len(chain) - 1, chain[-1], "/".join(reversed(chain)), True)
                break
            if p in seen:
                out[a] = (None, None, None, True)
                break
            chain.append(p)
            seen.add(p)
            cur = p
    return out


def test_paths_and_subtrees(spark):
    df = spark.createDataFrame(ROWS, "area_id string, parent_id string, run_time string")
    nodes = newest_parents(df)
    parents = {r.area_id: r.parent_id for r in nodes.collect()}
    assert parents["2"] == "1" and parents["10"] is None
    paths = ancestor_paths(nodes).cache()
    got = {r.area_id: (r.depth, r.root_id, r.path, r.broken) for r in paths.collect()}
    assert got == brute_force(parents)
    sizes = {r.area_id: (r.children, r.descendants, r.leaves_below, r.height)
             for r in subtree_sizes(paths).collect()}
    assert sizes["1"] == (2, 4, 2, 3)
    assert sizes["10"] == (0, 0, 0, 0)
    assert sizes["3"] == (1, 1, 1, 1)
    assert sizes["4"] == (0, 0, 0, 0)
    assert sizes["7"] == (None, None, None, None) and sizes["9"] == (None, None, None, None)

"""The subject-area tree: typed records, ancestor paths and subtree sizes.

Paths are resolved by pointer jumping: every round joins each unfinished area's
current ancestor pointer to that ancestor's own pointer, so the pointer distance
doubles and the number of rounds grows with log(depth), not with depth.  Each round
is checkpointed to the session's shared folder to keep the plan short.
A walk that meets an area twice is a cycle and is reported as broken.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statstar.session import cut_lineage
from statstar.sources.landing import landing_table


def newest_parents(areas: DataFrame) -> DataFrame:
    """(area_id, parent_id): parent from the area's newest run, the least if several
    (NULL lowest).  One window pass over the (fixed-size) area dictionary."""
    w = Window.partitionBy("area_id").orderBy(F.col("run_time").desc(),
                                              F.col("parent_id").asc_nulls_first())
    return (areas.select("area_id", "parent_id", F.row_number().over(w).alias("_rank"))
            .where(F.col("_rank") == 1).drop("_rank"))


def ancestor_paths(nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Resolve every area's root, depth and path of ancestor ids.

    Output: area_id, parent_id, depth, root_id, path (ids root..area joined by '/'),
    broken (walk ended at a missing parent, or a cycle), cycle.
    """
    spark = nodes.sparkSession
    ids = nodes.select(F.col("area_id").alias("_id"))
    start = nodes.join(ids, nodes.parent_id == ids._id, "left")
    resolvable = F.col("_id").isNotNull()
    state = start.select(
        "area_id", "parent_id",
        F.when(resolvable, F.col("parent_id")).otherwise(F.col("area_id")).alias("anc"),
        F.when(resolvable, F.array("parent_id", "area_id")).otherwise(F.array("area_id")).alias("chain"),
        F.when(resolvable, 1).otherwise(0).alias("steps"),
        (~resolvable).alias("done"),
        (F.col("parent_id").isNotNull() & ~resolvable).alias("broken"),
        F.lit(False).alias("cycle"))
    state = cut_lineage(state, "area-paths")
    for _ in range(max_rounds):
        if state.where(~F.col("done")).isEmpty():
            break
        hop = state.select(F.col("area_id").alias("_h"), F.col("anc").alias("_anc"),
                           F.col("chain").alias("_chain"), F.col("steps").alias("_steps"),
                           F.col("done").alias("_done"), F.col("broken").alias("_broken"),
                           F.col("cycle").alias("_cycle"))
        j = state.join(hop, (F.col("anc") == F.col("_h")) & ~F.col("done"), "left")
        active = ~F.col("done")
        chain = F.concat(F.col("_chain"), F.slice("chain", 2, 1 << 30))
        looped = F.size(F.array_distinct(chain)) < F.size(chain)
        state = j.select(
            "area_id", "parent_id",
            F.when(active, F.col("_anc")).otherwise(F.col("anc")).alias("anc"),
            F.when(active, chain).otherwise(F.col("chain")).alias("chain"),
            F.when(active, F.col("steps") + F.col("_steps")).otherwise(F.col("steps")).alias("steps"),
            F.when(active, F.col("_done") | F.col("_cycle") | looped).otherwise(F.col("done")).alias("done"),
            F.when(active, F.col("_broken") | F.col("_cycle") | looped).otherwise(F.col("broken")).alias("broken"),
            F.when(active, F.col("_cycle") | looped).otherwise(F.col("cycle")).alias("cycle"),
        )
        state = cut_lineage(state, "area-paths")
    else:
        raise RuntimeError("area tree did not resolve; raise max_rounds")
    ok = ~F.col("cycle")
    return state.select(
        "area_id", "parent_id",
        F.when(ok, F.col("steps")).cast("int").alias("depth"),
        F.when(ok, F.col("anc")).alias("root_id"),
        F.when(ok, F.array_join("chain", "/")).alias("path"),
        "broken", "cycle", F.when(ok, F.col("chain")).alias("chain"))


def area_hierarchy_paths(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Depth, root and ancestor path of every area."""
    paths = ancestor_paths(newest_parents(landing_table(spark, landing_dir, "areas")))
    return paths.select("area_id", "parent_id", "depth", "root_id", "path", "broken")


def subtree_sizes(paths: DataFrame) -> DataFrame:
    """Children, descendants, leaves below and height of every area.

    Each resolved area contributes one row to each of its ancestors (its path), so
    the work is the sum of depths; areas on or below a cycle get NULL counts.
    """
    children = (paths.where(F.col("parent_id").isNotNull())
                .groupBy(F.col("parent_id").alias("area_id")).agg(F.count(F.lit(1)).alias("_children")))
    resolved = paths.where(~F.col("cycle")).join(children, "area_id", "left")
    below = resolved.select(
        "area_id", F.coalesce("_children", F.lit(0)).alias("_kids"),
        F.posexplode(F.reverse(F.slice("chain", 1, F.size("chain") - 1))).alias("_d", "ancestor"))
    agg = below.groupBy("ancestor").agg(
        F.count(F.lit(1)).alias("descendants"),
        F.count(F.when(F.col("_kids") == 0, 1)).alias("leaves_below"),
        F.max(F.col("_d") + 1).cast("int").alias("height"))
    out = paths.join(children, "area_id", "left").join(
        agg.withColumnRenamed("ancestor", "area_id"), "area_id", "left")
    ok = ~F.col("cycle")
    return out.select(
        "area_id",
        F.when(ok, F.coalesce("_children", F.lit(0))).cast("bigint").alias("children"),
        F.when(ok, F.coalesce("descendants", F.lit(0))).cast("bigint").alias("descendants"),
        F.when(ok, F.coalesce("leaves_below", F.lit(0))).cast("bigint").alias("leaves_below"),
        F.when(ok, F.coalesce("height", F.lit(0))).cast("int").alias("height"))


def area_subtree_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Size of every subtree of the area tree."""
    paths = ancestor_paths(newest_parents(landing_table(spark, landing_dir, "areas")))
    return subtree_sizes(paths)


_NEWEST_PARENTS_SQL = """
WITH n AS (SELECT area_id, parent_id FROM (
             SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY run_time DESC,
                                          parent_id ASC NULLS FIRST) AS rn FROM areas) t
           WHERE rn = 1)
"""

# Reference SQL (DuckDB): a recursive walk up the tree with cycle detection.
AREA_HIERARCHY_PATHS_SQL = _NEWEST_PARENTS_SQL.replace("WITH n AS", "WITH RECURSIVE n AS") + """
, w(area_id, cur, chain, steps, state) AS (
  SELECT area_id, area_id, [area_id], 0, 'walk' FROM n
  UNION ALL
  SELECT w.area_id, p.area_id, list_prepend(p.area_id, w.chain), w.steps + 1,
         CASE WHEN list_contains(w.chain, p.area_id) THEN 'cycle' ELSE 'walk' END
  FROM w JOIN n c ON c.area_id = w.cur JOIN n p ON p.area_id = c.parent_id
  WHERE w.state = 'walk'),
last AS (SELECT area_id, arg_max(w, steps) AS w FROM w GROUP BY area_id)
SELECT n.area_id, n.parent_id,
       CASE WHEN (last.w).state = 'walk' THEN CAST((last.w).steps AS INTEGER) END AS depth,
       CASE WHEN (last.w).state = 'walk' THEN (last.w).cur END AS root_id,
       CASE WHEN (last.w).state = 'walk' THEN array_to_string((last.w).chain, '/') END AS path,
       (last.w).state = 'cycle'
         OR (SELECT parent_id FROM n r WHERE r.area_id = (last.w).cur) IS NOT NULL AS broken
FROM n JOIN last USING (area_id)
"""

AREA_SUBTREE_COUNTS_SQL = AREA_HIERARCHY_PATHS_SQL.split("SELECT n.area_id, n.parent_id,")[0] + """
, kids AS (SELECT parent_id AS area_id, count(*) AS c FROM n WHERE parent_id IS NOT NULL GROUP BY parent_id),
ok AS (SELECT area_id, (w).chain AS chain FROM last WHERE (w).state = 'walk'),
pairs AS (SELECT area_id, chain[i] AS anc, len(chain) - i AS d
          FROM (SELECT area_id, chain, unnest(range(1, len(chain))) AS i FROM ok)),
agg AS (SELECT anc AS area_id, count(*) AS descendants,
               count(*) FILTER (WHERE k.c IS NULL) AS leaves_below, CAST(max(d) AS INTEGER) AS height
        FROM pairs LEFT JOIN kids k USING (area_id) GROUP BY anc)
SELECT n.area_id,
       CASE WHEN (last.w).state = 'walk' THEN coalesce(kids.c, 0) END AS children,
       CASE WHEN (last.w).state = 'walk' THEN coalesce(agg.descendants, 0) END AS descendants,
       CASE WHEN (last.w).state = 'walk' THEN coalesce(agg.leaves_below, 0) END AS leaves_below,
       CASE WHEN (last.w).state = 'walk' THEN coalesce(agg.height, 0) END AS height
FROM n JOIN last USING (area_id) LEFT JOIN kids USING (area_id) LEFT JOIN agg USING (area_id)
"""

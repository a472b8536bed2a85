"""Connected customer groups of cluster keys and cluster ids.

A cluster key and a cluster id are linked when a sales row or an account
mapping carries both.  Linked keys and ids form customer groups; a group with
several keys or ids is where the report's totals and lists disagree.

Components are found with the alternating large-star / small-star algorithm
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): each
round is two aggregations and two joins over the edge list, and the number of
rounds grows with the logarithm of the component size.  The joins shuffle both
sides, so that no round leaves a table on the driver.  Every round's edges are
checkpointed to the session's checkpoint folder, which cuts the lineage
and lets a lost executor's work be re-read instead of recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossgrowth.session import ensure_checkpoint_dir


def _canonical(edges: DataFrame, x: str, y: str) -> DataFrame:
    return (edges.filter(F.col(x) != F.col(y))
            .select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = sym.join(m.hint("merge"), "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("x"), F.col("m").alias("y"))
    return _canonical(out, "x", "y")


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("b").agg(F.min("a").alias("m"))
    to_m = e.join(m.hint("merge"), "b").select(F.col("a").alias("x"), F.col("m").alias("y"))
    self_m = m.select(F.col("b").alias("x"), F.col("m").alias("y"))
    return _canonical(to_m.unionByName(self_m), "x", "y")


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst``, ``nodes`` a column ``node``;
    node values are of one orderable type.  Returns ``node, component``.
    Rounds go on until the edges no longer change, which they always come to.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = _canonical(edges, "src", "dst").checkpoint(eager=True)
    n = e.count()
    while True:
        nxt = _small_star(_large_star(e)).checkpoint(eager=True)
        # Both edge sets are distinct, so they are equal when their sizes
        # match and no new edge is missing from the old set.
        m = nxt.count()
        same = m == n and nxt.join(e.hint("merge"), ["a", "b"], "left_anti").limit(1).count() == 0
        e, n = nxt, m
        if same:
            break
    # Converged edges form stars: every non-root node points at its root.
    labels = e.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))
    return (nodes.distinct().join(labels, "node", "left")
            .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component")))


def cluster_key_id_components(cluster_sales: DataFrame, account_cluster: DataFrame) -> DataFrame:
    """Per cluster key: the smallest key of its group and the group's key and id counts."""
    pairs = (cluster_sales.select("cluster_key", "cluster_id")
             .unionByName(account_cluster.select("cluster_key", "cluster_id")))
    key_node = F.concat(F.lit("k"), F.col("cluster_key").cast("string"))
    id_node = F.concat(F.lit("i"), F.col("cluster_id"))
    edges = (pairs.filter(F.col("cluster_key").isNotNull() & F.col("cluster_id").isNotNull())
             .select(key_node.alias("src"), id_node.alias("dst")).distinct())
    key_nodes = (pairs.filter(F.col("cluster_key").isNotNull())
                 .select(key_node.alias("node"), F.col("cluster_key"), F.lit(None).cast("string").alias("cluster_id")))
    id_nodes = (pairs.filter(F.col("cluster_id").isNotNull())
                .select(id_node.alias("node"), F.lit(None).cast("bigint").alias("cluster_key"), "cluster_id"))
    all_nodes = key_nodes.unionByName(id_nodes).distinct()
    comp = connected_components(edges, all_nodes.select("node"))
    labelled = all_nodes.join(comp, "node")
    groups = labelled.groupBy("component").agg(
        F.min("cluster_key").alias("group_key"),
        F.count("cluster_key").alias("group_keys"),
        F.count("cluster_id").alias("group_ids"))
    return (labelled.filter(F.col("cluster_key").isNotNull()).join(groups, "component")
            .select("cluster_key", "group_key", "group_keys", "group_ids"))


CLUSTER_KEY_ID_COMPONENTS_SQL = """
WITH RECURSIVE pairs AS (
    SELECT cluster_key, cluster_id FROM cluster_week_sale
    UNION ALL SELECT cluster_key, cluster_id FROM account_cluster_map
), nodes AS (
    SELECT DISTINCT 'k' || CAST(cluster_key AS VARCHAR) AS node, cluster_key, NULL::VARCHAR AS cluster_id
    FROM pairs WHERE cluster_key IS NOT NULL
    UNION
    SELECT DISTINCT 'i' || cluster_id, NULL::BIGINT, cluster_id FROM pairs WHERE cluster_id IS NOT NULL
), edges AS (
    SELECT DISTINCT 'k' || CAST(cluster_key AS VARCHAR) AS s, 'i' || cluster_id AS d
    FROM pairs WHERE cluster_key IS NOT NULL AND cluster_id IS NOT NULL
), sym AS (SELECT s, d FROM edges UNION SELECT d, s FROM edges),
reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, y.d FROM reach r JOIN sym y ON y.s = r.other
), comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node),
lab AS (SELECT n.*, c.component FROM nodes n JOIN comp c USING (node)),
g AS (SELECT component, min(cluster_key) AS group_key, count(cluster_key) AS group_keys,
             count(cluster_id) AS group_ids FROM lab GROUP BY component)
SELECT l.cluster_key, g.group_key, g.group_keys, g.group_ids
FROM lab l JOIN g USING (component) WHERE l.cluster_key IS NOT NULL
"""

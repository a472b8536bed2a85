"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every document is a leaf.  Each language has a tree over its leaves, and one
more tree stands over the languages' roots.  A node is the digest of a run of up
to eight nodes below it.  A proof lists a leaf's siblings on every level up to
the root, so anyone who holds a document and its proof can fold them to the root.

Proofs are found by pointer jumping.  At first each node holds the siblings
beside it and a pointer to its parent.  A self-join then appends the segment of
the node pointed to and takes over its pointer, which doubles the distance each
time until all pointers are past the root.  The leaves of a run share all but
the lowest segment, so they stay packed in their run until the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossgrowth.llm.tables import keep, read_table

#: Nodes of a run.
RUN = 8
#: Fields of a document that its leaf covers, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A table of one row for each language is broadcast up to this many.
_FEW = 100_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEGMENT = "array<struct<left: binary, right: binary>>"


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document; ``changed`` gives columns to take instead of its own fields."""
    def part(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(part, FIELDS)), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(_hex(s["left"]), node, _hex(s["right"])), 256))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings of a proof, from the leaf's level to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(_hex(s["left"]), _hex(s["right"]))), ""), 256)


def _numbered(rows: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """Adds ``p``, the place of a row in its group from 0; a large group is spread over many tasks."""
    ranged = keep(rows.repartitionByRange(*within, *order).withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy(*within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (ranged.groupBy(*within, "part").agg(F.count("*").alias("rows"))
              .select(*within, "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")))
    place = F.row_number().over(Window.partitionBy(*within, "part").orderBy(*order)) - 1
    return (ranged.withColumn("place", place).join(firsts, [*within, "part"])
            .withColumn("p", F.col("first") + F.col("place")).drop("part", "place", "first"))


def _runs(nodes: DataFrame) -> DataFrame:
    """Groups nodes ``t, n, p, h, ...`` (tree, nodes of its level, place, digest) to runs, with the digest of each.

    A node that is alone on its level has no parent: its run keeps its digest.
    """
    members = F.collect_list(F.struct(*[c for c in nodes.columns if c not in ("t", "n")]))
    joined = F.array_join(F.transform("run", lambda m: _hex(m["h"])), "")
    return (nodes.groupBy("t", "n", F.expr(f"p div {RUN}").alias("r"))
            .agg(F.array_sort(members, lambda a, b: (a["p"] - b["p"]).cast("int")).alias("run"))
            .withColumn("h", F.when(F.col("n") == 1, F.col("run")[0]["h"]).otherwise(F.unhex(F.sha2(joined, 256)))))


def _siblings() -> Column:
    """The segment of member ``i`` of ``run``: the digests to either side of it."""
    side = lambda members: F.unhex(F.array_join(F.transform(members, lambda m: _hex(m["h"])), ""))
    return F.array(F.struct(side(F.slice("run", F.lit(1), F.col("i"))).alias("left"),
                            side(F.slice("run", F.col("i") + 2, F.lit(RUN))).alias("right")))


def _node_above(level: int) -> Column:
    """The node that a run of ``level`` is digested to; the root of a language's tree is a leaf of the tree above."""
    node = lambda t, l, p: F.struct(t.cast("long").alias("t"), F.lit(l).alias("l"), p.cast("long").alias("p"))
    last = F.col("n") <= RUN
    return (F.when(~last, node(F.col("t"), level + 1, F.col("r")))
            .when(F.col("t") >= 0, node(F.lit(-1), 0, F.col("t"))))


def _climb(nodes: DataFrame, level: int, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Digests trees of up to ``most`` nodes to their roots; returns the nodes' first segments and the roots."""
    segments, roots = [], []
    while most > 1:
        roots.append(nodes.filter("n = 1"))
        runs = keep(_runs(nodes.filter("n > 1")))
        segments.append(runs.select("*", F.posexplode("run").alias("i", "m")).select(
            F.struct("t", F.lit(level).alias("l"), F.col("m.p").alias("p")).alias("node"),
            _siblings().alias("segment"), _node_above(level).alias("above")))
        nodes, level, most = _parents(runs), level + 1, -(-most // RUN)
    return segments, reduce(DataFrame.union, [*roots, nodes.filter("n = 1")])


def _parents(runs: DataFrame) -> DataFrame:
    return runs.select("t", F.ceil(F.col("n") / RUN).alias("n"), F.col("r").alias("p"), "h")


def _jump(segments: list[DataFrame]) -> DataFrame:
    """The segments of all nodes up to the root, from those up to their parents."""
    nodes, distance = keep(reduce(DataFrame.union, segments)), 1
    while distance < len(segments):
        # Only nodes this far above the lowest ones are pointed to: few, where many point to each.
        targets = (nodes.filter((F.col("node.t") < 0) | (F.col("node.l") > distance))
                   .select(F.col("node").alias("above"), F.col("segment").alias("further"), F.col("above").alias("next")))
        nodes = keep(nodes.join(targets, "above", "left").select(
            "node", F.concat("segment", F.coalesce("further", F.array().cast(_SEGMENT))).alias("segment"),
            F.col("next").alias("above")))
        distance *= 2
    return nodes


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``proof`` to leaves with ``doc_id``, ``lang`` and ``leaf``.

    ``subroot`` is the root of the language's tree; ``proof`` has a ``left`` and
    a ``right`` entry for each level, the siblings' digests in a row.  Leaves
    stand by ``doc_id``, those without one first and equal ones by digest;
    repeated rows are leaves of their own.  Documents without a language have a
    tree of their own.  Other columns stay; those named like the new ones are
    replaced.  An empty table gives no rows.
    """
    own = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "proof")]
    language = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))  # in the order of the languages, none first
    rows = keep(leaves.select(language.alias("tree"), F.col("doc_id").alias("id"), F.unhex("leaf").alias("h"),
                              F.struct(*own).alias("row")))
    trees = keep(_numbered(rows.groupBy("tree").agg(F.count("*").alias("n")), [], ["tree"])
                 .withColumnRenamed("p", "t"))
    count, most = trees.agg(F.count("*"), F.max("n")).first()
    few = F.broadcast if count <= _FEW else (lambda df: df)
    base = keep(_runs(_numbered(rows, ["tree"], ["id", "h"]).join(few(trees), "tree").select("t", "n", "p", "h", "row")))
    segments, subroots = _climb(_parents(base), 1, -(-(most or 0) // RUN))
    upper, root = _climb(subroots.select(F.lit(-1).cast("long").alias("t"), F.lit(count).alias("n"),
                                         F.col("t").alias("p"), "h"), 0, count)
    runs = base.withColumn("node", _node_above(0))
    if segments or upper:
        runs = runs.join(_jump(segments + upper), "node", "left")
    else:
        runs = runs.withColumn("segment", F.lit(None).cast(_SEGMENT))
    top = root.first()
    lowest = F.when(F.col("n") > 1, _siblings()).otherwise(F.array().cast(_SEGMENT))
    return (runs.join(few(subroots.select("t", _hex(F.col("h")).alias("subroot"))), "t")
            .select("*", F.posexplode("run").alias("i", "m"))
            .select("m.row", "subroot", F.lit(top and top["h"].hex()).alias("root"),
                    F.concat(lowest, F.coalesce("segment", F.array().cast(_SEGMENT))).alias("proof"))
            .select("row.*", "subroot", "root", "proof"))


def document_manifest(spark: SparkSession, location: str) -> DataFrame:
    """The manifest of every row of ``documents``, and what it finds where a third of the texts lost their capitals."""
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", _UPPER, _LOWER))
    leaves = read_table(spark, location, "documents").select(
        "doc_id", "lang", leaf_digest().alias("leaf"),
        leaf_digest(text=F.coalesce(tampered, F.col("text"))).alias("presented"))
    return (merkle_proofs(leaves)
            .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                    folded_root(F.col("presented"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))

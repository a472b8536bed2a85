"""Mixing sources to target weights.

Each source's documents are put in a random order and cut into blocks, whose
words are known.  A source's target is met by taking its blocks in order, from
the start again once all are taken, the last one in part: its exact block
quota.  The quotas are then shared out among output shards by a splitting tree:
the root holds the quotas of all sources, and each node gives half of its blocks
to either side.  How many of them come from each source is a multivariate
hypergeometric draw, so every shard is a random sample of the mix and all quotas
add up exactly.  The leaves' quotas are filled with disjoint stretches of each
source's blocks, which are permuted for it.  Within a shard, documents are
shuffled locally.

All random orders are hashes of ids, so runs agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossgrowth.llm.tables import keep, read_table

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a multiple of all words.
SHARE = 1.5
#: How often a document can be taken.
MOST_REPEATS = 2
#: Blocks of a source; a power of two.
BLOCKS = 4096
#: Output shards; a power of two.
SHARDS = 64

_WORD = r"[^\x20\x09-\x0D]+"


def _order(seed: str, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *map(F.col, columns))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``source_key, source_size, target`` of each source, from its name and summed ``size``.

    Sources in code-point order, the missing one last, take the weights in
    turn.  Words are shared by weight; a source that would get more than
    ``most_repeats`` times its size stops there and the rest is shared again.
    With the sources ordered by how soon they are full, the largest level that
    any order of stopping gives is the level at which the others stand.
    """
    everything = Window.orderBy(F.col("source").isNull(), "source")
    total = Window.partitionBy()
    filling = Window.orderBy(F.col("full") / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(filling), F.lit(0))
    return (sizes.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               (F.row_number().over(everything) - 1) % len(weights) + 1))
            .withColumn("full", most_repeats * F.col("source_size"))
            .withColumn("level", (share * F.sum("source_size").over(total) - before("full"))
                        / (F.sum("weight").over(total) - before("weight")))
            .select("source_key", "source_size",
                    F.least(F.col("full").cast("double"), F.max("level").over(total) * F.col("weight")).alias("target")))


def _drawn(node: Column, source: Column, quota: Column, half: Column, total: Column) -> Column:
    """How many of a source's ``quota`` blocks are among ``half`` blocks drawn from the ``total`` that are left.

    The blocks are taken one by one, each with the chance that one of the places left is for it.
    """
    def take(state: Column, i: Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64(F.lit("split"), node, source, i), 11) / F.lit(2.0 ** 53)
        return state + F.when(chance * (total - i + 1) < half - state, F.lit(1)).otherwise(F.lit(0)).cast("long")

    steps = F.when(quota > 0, F.sequence(F.lit(1).cast("long"), quota)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.lit(0).cast("long"), take)


_ENTRY = "struct<source_key: string, quota: bigint>"


def _left_side(node: Column) -> Column:
    """What half of a node's blocks holds of each source: ``quotas`` drawn source by source, of ``total`` blocks."""
    start = F.struct(F.lit(0).cast("long").alias("drawn"), F.col("total").alias("left"),
                     F.array().cast(f"array<{_ENTRY}>").alias("to"))

    def draw(state: Column, q: Column) -> Column:
        places = F.floor(F.col("total") / 2) - state["drawn"]
        number = _drawn(node, q["source_key"], q["quota"], places, state["left"])
        # A one-element array binds the number, which is then drawn once.
        return F.element_at(F.transform(F.array(number), lambda n: F.struct(
            (state["drawn"] + n).alias("drawn"), (state["left"] - q["quota"]).alias("left"),
            F.concat(state["to"], F.array(F.struct(q["source_key"].alias("source_key"), n.alias("quota")))).alias("to"))), 1)

    return F.aggregate("quotas", start, draw)["to"]


def shard_quotas(quotas: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Splits the quotas ``source_key, quota`` of the sources down to shards: ``shard, source_key, quota``.

    A node is one row with a quota for each source.  ``shards`` is a power of two.
    """
    entry = F.struct("source_key", F.col("quota").cast("long")).cast(_ENTRY)
    nodes = quotas.agg(F.sort_array(F.collect_list(entry)).alias("quotas")).select(F.lit(0).alias("shard"), "quotas")
    for level in range(shards.bit_length() - 1):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda n, q: n + q["quota"])
        nodes = keep(nodes.withColumn("total", total)
                     .withColumn("side", _left_side(F.concat_ws("/", F.lit(level), "shard"))).drop("total"))
        rest = F.zip_with("quotas", "side", lambda q, s: F.struct(
            q["source_key"].alias("source_key"), (q["quota"] - s["quota"]).alias("quota")))
        nodes = nodes.select(F.inline(F.array(
            F.struct((F.col("shard") * 2).alias("shard"), F.col("side").alias("quotas")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"), rest.alias("quotas")))))
    return nodes.select("shard", F.inline("quotas"))


def taken_blocks(blocks: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of each taken block: ``source_key, block, round, shard``.

    ``blocks`` has a row for each time that a block is taken.  The blocks of a
    source, of which there is a fixed number, are permuted and dealt to the
    shards in turn, as many as each one's quota.
    """
    quotas = shard_quotas(blocks.groupBy("source_key").agg(F.count("*").alias("quota")), shards)
    before = Window.partitionBy("source_key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("quota").over(before), F.lit(0))
    dealt = (quotas.withColumn("first", first).filter("quota > 0")
             .select("source_key", "shard", F.explode(F.sequence(F.col("first") + 1, F.col("first") + F.col("quota"))).alias("place")))
    permuted = Window.partitionBy("source_key").orderBy(_order("draw", "source_key", "block", "round"), "block", "round")
    return (blocks.select("source_key", "block", "round", F.row_number().over(permuted).cast("long").alias("place"))
            .join(dealt, ["source_key", "place"]).select("source_key", "block", "round", "shard"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                most_repeats: int = MOST_REPEATS, shards: int = SHARDS) -> DataFrame:
    """What the mix takes of every document.

    Returns ``doc_id``; ``size``, the document's words; ``source_size`` and
    ``target`` of its source; ``taken``, the words taken, repeats counted; and
    ``copies``, an array of ``round, words, shard`` with an entry each time that
    the document is taken.  Missing and empty texts have size 0 and are not
    taken.  Repeated rows are documents of their own.  Other columns are not
    read.
    """
    sizes = keep(docs.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("o", _order("order", "doc_id"))
        .withColumn("block", F.shiftrightunsigned("o", 64 - (BLOCKS - 1).bit_length())))
    targets = source_targets(sizes, weights, share, most_repeats)
    in_source = Window.partitionBy("source_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = keep(sizes.groupBy("source_key", "block").agg(F.sum("size").alias("words"))
                  .withColumn("before", F.coalesce(F.sum("words").over(in_source), F.lit(0)))
                  .join(F.broadcast(targets), "source_key"))  # a row for each source

    def part(round_: int, size: Column, before: Column) -> Column:
        """Words taken of a stretch of ``size`` words in a round over the source."""
        left = F.round("target").cast("long") - round_ * F.col("source_size") - before
        return F.greatest(F.least(left, size), F.lit(0).cast("long"))

    rounds = range(most_repeats)
    quota = (blocks.select("source_key", "block", F.explode(F.array(*[
        F.struct(F.lit(r).alias("round"), part(r, F.col("words"), F.col("before")).alias("words")) for r in rounds]))
        .alias("t")).filter("t.words > 0").select("source_key", "block", "t.round"))
    places = (taken_blocks(quota, shards).groupBy("source_key", "block")
              .agg(F.map_from_entries(F.collect_list(F.struct("round", "shard"))).alias("shard_of")))
    in_block = (Window.partitionBy("source_key", "block").orderBy("o", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    plan = blocks.join(places, ["source_key", "block"], "left")
    start = F.col("before") + F.coalesce(F.sum("size").over(in_block), F.lit(0))
    copies = F.filter(F.array(*[
        F.struct(F.lit(r).alias("round"), part(r, F.col("size"), F.col("start")).alias("words"),
                 F.col("shard_of")[r].alias("shard")) for r in rounds]), lambda c: c["words"] > 0)
    return (sizes.join(plan, ["source_key", "block"]).withColumn("start", start)
            .select("doc_id", "size", "source_size", "target", copies.alias("copies"))
            .select("doc_id", "size", "source_size", "target",
                    F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"]).alias("taken"), "copies"))


def mixed_corpus(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The mix itself: a row of ``docs`` each time that it is taken, with its ``shard`` and ``place``.

    A document that is taken in part keeps its first words.  ``place`` is the
    order within the shard, in which each partition is sorted.  Columns of
    ``docs`` with these names are replaced.
    """
    taken = (mix_sources(docs, shards=shards).filter(F.size("copies") > 0).dropDuplicates(["doc_id"])
             .select(F.col("doc_id").alias("taken_id"), F.col("size").alias("all_words"), "copies"))
    own = [c for c in docs.columns if c.lower() not in ("shard", "place")]
    words = F.split(F.ltrim("doc.text", F.lit(" \t\n\x0b\f\r")), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    text = F.when(F.col("copy.words") == F.col("all_words"), F.col("doc.text")).otherwise(
        F.array_join(F.slice(words, 1, F.col("copy.words").cast("int")), ""))
    mixed = (docs.select(F.struct(*own).alias("doc")).join(taken, F.col("doc.doc_id") == F.col("taken_id"))
             .select("doc", "all_words", F.explode("copies").alias("copy")).withColumn("new", text))
    columns = [F.col("new").alias(c) if c == "text" else F.length("new").cast(docs.schema[c].dataType).alias(c)
               if c == "n_chars" else F.col("doc")[c].alias(c) for c in own]
    # The columns of the documents stay in their struct up to here, so none of their names can clash.
    return (mixed.select(*columns, F.col("copy.shard").alias("shard"),
                         F.xxhash64(F.lit("place"), "doc.doc_id", "copy.round").alias("place"))
            .sortWithinPartitions("shard", "place"))


def document_mix(spark: SparkSession, location: str) -> DataFrame:
    """What the mix takes of every row of ``documents``."""
    return mix_sources(read_table(spark, location, "documents"))

"""Benchmark passages in training documents.

The benchmark's word windows form a hash set that every task holds.  Each
document's windows are hashed and looked up in it, and hits are verified word
by word.  A benchmark too large for one set is looked up part by part, and a
very large one by a shuffle join on the hash.  Long documents are cut into
stretches first, so the time grows with the number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrowth.llm.tables import read_table

WINDOW_WORDS = 10
#: Most benchmark windows that are broadcast at a time (some 200 bytes each).
BROADCAST_WINDOWS = 250_000
#: Most parts of a benchmark that documents are looked up in, one after the other.
MOST_PARTS = 4
#: Words of a stretch of a document; every window is hashed beside the words of its stretch.
STRETCH = 64

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """The words of a text: A-Z lower-cased, cut at ASCII characters other than letters and digits."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows ``gram`` of the items, with ``hash``, ``len`` and the ids of their ``items``.

    An item with fewer words than a window is one window; one without words has none.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (words.filter(F.size("words") > 0).select("item", "words", F.explode(starts).alias("at"))
            .select("item", F.slice("words", F.col("at"), window).alias("gram"))
            .groupBy("gram").agg(F.collect_set("item").alias("items"))
            .select("gram", "items", F.size("gram").alias("len"), F.xxhash64("gram").alias("hash")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                   broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """Benchmark passages of every document.

    Returns for each ``doc_id``: ``n_words``; ``n_hit``, the words inside any
    occurrence of a benchmark window; ``items``, the sorted ids of the items
    with occurring windows.  Missing and empty texts have no words.  Repeated
    rows of a document count once; items without an id hit words but are not
    listed.  Other columns are not read.
    """
    windows = benchmark_windows(benchmark, window)
    sizes = {r["len"]: r["count"] for r in windows.groupBy("len").count().collect()}
    parts = -(-sum(sizes.values()) // broadcast_windows) or 1
    # Exploding the one-element array makes the words once; every later step only refers to them.
    words = docs.select("doc_id", F.explode(F.array(words_of(F.col("text")))).alias("words"))
    firsts = F.sequence(F.lit(0), F.size("words"), F.lit(STRETCH))
    # A stretch goes on for as long as a window that starts in it.
    stretches = words.select("doc_id", F.size("words").alias("n_words"), F.inline(F.transform(firsts, lambda first: F.struct(
        first.alias("first"), F.slice("words", first + 1, F.lit(STRETCH + window - 1)).alias("part")))))

    def places(length: int) -> Column:
        """Where the windows of one length start in a stretch."""
        last = F.least(F.size("part") - length + 1, F.lit(STRETCH))
        starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(i.alias("i"), F.lit(length).alias("len")))

    # Place 0 stands for the document itself, which so keeps a row without any hit.
    itself = F.when(F.col("first") == 0, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("len")))).otherwise(
        F.array().cast("array<struct<i: int, len: int>>"))
    gram = F.slice("part", F.greatest("w.i", F.lit(1)), F.col("w.len"))
    looked_up = (stretches.select("*", F.explode(F.concat(itself, *map(places, sorted(sizes)))).alias("w"))
                 .select("doc_id", "n_words", "part", "w", F.when(F.col("w.i") > 0, F.col("first") + F.col("w.i")).otherwise(0)
                         .alias("at"), F.xxhash64(gram).alias("hash")))
    found = None
    small = parts <= MOST_PARTS
    for part in range(parts if small else 1):
        known = windows.select(F.col("hash").alias("key"), F.col("gram").alias("item_gram"), "items")
        known = F.broadcast(known.filter(F.pmod("key", F.lit(parts)) == part)) if small else known
        hits = (looked_up.join(known, (F.col("hash") == F.col("key")) & (gram == F.col("item_gram")), "left")
                .filter((F.col("at") == 0) | F.col("item_gram").isNotNull())
                .select("doc_id", "n_words", "items",
                        F.when(F.col("at") > 0, F.sequence("at", F.col("at") + F.col("w.len") - 1)).alias("hit")))
        found = hits if found is None else found.union(hits)
    return (found.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window, columns unchanged."""
    hit = benchmark_hits(docs, benchmark).filter(F.col("n_hit") > 0).select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def document_benchmark_hits(spark: SparkSession, location: str) -> DataFrame:
    """Passages of ``benchmark`` in every row of ``documents``, with a digest of the items' ids."""
    found = benchmark_hits(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))

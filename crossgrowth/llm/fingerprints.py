"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits: bit *i* is the majority vote of bit *i* over the
XXH64 hashes of the document's word shingles.  Documents whose fingerprints
differ in few bits are near duplicates.

Neighbours are found without comparing pairs.  Fingerprints are cut into two
segments, and each segment has a table of the values it takes.  Of the bits in
which two near duplicates differ, one segment holds at most half, so one of them
finds the other in that segment's table by looking up all values of a small
Hamming ball around its own.  Matches are verified on their complete distance.

A segment value that very many fingerprints share would make every look-up
there return them all.  Fingerprints that meet at such a value are indexed by
their whole value instead, with balls of half the allowed distance: two of them
always meet at an entry half-way between them, and are linked to the entry's
first one.  An entry can only be reached by the few fingerprints of its ball,
however many copies a document has.  Links are closed to groups.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossgrowth.llm.tables import keep, read_table
from crossgrowth.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Fingerprints with the same segment value from which their whole values are looked up.
CROWDED = 64
#: Shingle hashes whose bits are counted at a time.
BLOCK = 1 << 15


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text; zero if it has no words.

    Only A-Z are lower-cased and only ASCII white space separates words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8", n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        votes += np.unpackbits(hashes[at:at + BLOCK].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(votes * 2 > n).view(">i8")[0])


def ball_masks(radius: int, low: int = 0, high: int = 64) -> list[int]:
    """Signed masks that flip up to ``radius`` of the bits from ``low`` up to ``high``."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(low, high), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Links ``src, dst`` that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has distinct fingerprints ``fp`` and an id ``rep`` for each.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("balls are enumerated for distances of 0 to 4 bits")
    # If the first segment holds more than its share of the differing bits, the second holds the rest.
    near = max(max_distance - 1, 0) // 2
    upper, lower = ball_masks(near, 32, 64), ball_masks(max_distance - near - 1 if max_distance else 0, 0, 32)
    values = [F.col("fp").bitwiseAND(F.lit(-1 << 32)), F.col("fp").bitwiseAND(F.lit((1 << 32) - 1))]

    def entry(segment: int, mask: int) -> Column:
        return F.struct(F.lit(segment).alias("segment"), values[segment].bitwiseXOR(F.lit(mask)).alias("value"))

    table = prints.select("rep", "fp", F.inline(F.array(entry(0, 0), entry(1, 0))))
    sizes = table.groupBy("segment", "value").agg(F.count("*").alias("n"))
    lookups = prints.select("rep", "fp", F.inline(F.array(*[entry(0, m) for m in upper], *[entry(1, m) for m in lower])))
    # Each fingerprint looks hundreds of values up, which the planner's size estimates do not see: without
    # the hints it would take the look-ups for a small table and gather them on the driver.
    met = keep(lookups.join(sizes.hint("merge"), ["segment", "value"]))
    others = table.select("segment", "value", F.col("rep").alias("to"), F.col("fp").alias("to_fp"))
    found = (met.filter(F.col("n") <= crowded).join(others.hint("merge"), ["segment", "value"])
             .filter((F.col("rep") != F.col("to")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("to_fp"))) <= max_distance)))
    rest = met.filter(F.col("n") > crowded).select("rep", "fp").distinct()
    return (found.select(F.col("rep").alias("src"), F.col("to").alias("dst"))
            .union(_links_half_way(rest, max_distance)).distinct())


def _links_half_way(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links of fingerprints by entries half-way between them.

    One side of a pair may lie up to half the distance, rounded up, from the
    entry where both meet, the other up to half, rounded down; the entry's
    first fingerprint of the nearer kind is linked to all others.
    """
    near = max_distance // 2
    entries = (prints.select("rep", "fp", F.explode(F.array(*map(F.lit, ball_masks(max_distance - near)))).alias("m"))
               .select("rep", "fp", F.col("fp").bitwiseXOR(F.col("m")).alias("entry"),
                       (F.bit_count("m") > near).alias("far")))
    w = Window.partitionBy("entry").orderBy("far", "rep")
    return (entries.select("rep", "fp", F.first("rep").over(w).alias("to"), F.first("fp").over(w).alias("to_fp"))
            .filter((F.col("rep") != F.col("to"))
                    & (F.bit_count(F.col("fp").bitwiseXOR(F.col("to_fp"))) <= max_distance))
            .select(F.col("rep").alias("src"), F.col("to").alias("dst")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint and group of every document: ``id_column, fingerprint, component_id``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    id reachable over links of at most ``max_distance`` bits, the document's
    own included.  A missing or empty text has fingerprint zero and is linked
    like any other.  Rows without an id are left out; repeated rows give
    repeated results.  Other columns are not read.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    own = keep(docs.filter(F.col(id_column).isNotNull())
               .select(F.col(id_column).alias("id"), fingerprint(F.col(text_column)).alias("fp")))
    prints = own.groupBy("fp").agg(F.min("id").alias("rep"))
    links = keep(fingerprint_links(prints, max_distance))
    linked = links.select(F.col("src").alias("node")).union(links.select("dst"))
    groups = connected_components(links, linked)
    labels = (prints.join(groups, prints["rep"] == groups["node"], "left")
              .select("fp", F.coalesce("component", "rep").alias("component_id")))
    return (own.join(labels, "fp")
            .select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group, columns unchanged."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    first = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def document_fingerprint_groups(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    return near_duplicate_groups(read_table(spark, location, "documents"))

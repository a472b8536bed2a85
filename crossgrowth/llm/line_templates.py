"""Boilerplate lines by a log-template tree.

A line is parsed like a log message, down a tree of fixed depth: first by its
number of words, then by its leading words.  Numbers are variable fields from
the start.  A leaf so holds lines that begin alike and are equally long.  Below
it, a place where most of the leaf's different lines have the same words is
constant, and a place where they differ is a variable field, such as a name or a
title.  A template that recurs in several documents is boilerplate: its lines
stay in the first document and are dropped from all others.

A template must say something itself: it has at least two constant words, more
of them than numbers, and at most half of it is variable.  Tables of figures and
prose that merely begins alike have no such template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrowth.llm.tables import read_table, written

#: Documents in which a template recurs before its lines are dropped; one more for each variable field.
MIN_DOCUMENTS = 3
#: Words that lead to a leaf.
LEADING_WORDS = 2
#: Places that the rest of a line is cut into: single words in short lines, a few words each in long ones.
PLACES = 8
#: Share of a leaf's different lines that agree where the template is constant.
AGREEING = 0.8


def parsed_line(line: Column) -> Column:
    """A line's way down the tree: ``exact``, ``leaf``, ``n`` words, ``bare`` ones without a letter, ``places``."""
    masked = F.regexp_replace(F.trim(line), "[0-9]+", "<*>")

    def parse(m: Column) -> Column:
        return F.transform(F.array(F.split(m, r"\s+")), lambda w: F.struct(
            F.xxhash64(w).alias("exact"), F.xxhash64(F.size(w), F.slice(w, 1, LEADING_WORDS)).alias("leaf"),
            F.size(w).alias("n"), F.regexp_count(m, F.lit(r"(?<!\S)[^\p{L}\s]+(?!\S)")).alias("bare"),
            F.transform(F.sequence(F.lit(0), _places(F.size(w)) - 1), lambda i: F.hash(
                F.slice(w, i * _place_words(F.size(w)) + (LEADING_WORDS + 1), _place_words(F.size(w))))).alias("places")))

    # One-element arrays bind the masked line and its words, which are then made once.
    return F.element_at(F.flatten(F.transform(F.array(masked), parse)), 1)


def _place_words(n: Column) -> Column:
    """Words of a place in a line of ``n`` words; the last place may have fewer."""
    return F.greatest(F.ceil((n - LEADING_WORDS) / PLACES), F.lit(1)).cast("int")


def _places(n: Column) -> Column:
    return F.greatest(F.ceil((n - LEADING_WORDS) / _place_words(n)), F.lit(1)).cast("int")


def _templates_with_fields(lines: DataFrame, min_documents: int) -> DataFrame:
    """``exact, first`` of the different lines whose template has variable words and recurs."""
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("size")).filter(F.col("size") > min_documents)
    constant = (lines.join(leaves, "leaf").select("leaf", "size", F.posexplode("places").alias("at", "words"))
                .groupBy("leaf", "size", "at", "words").agg(F.count("*").alias("agree"))
                .filter(F.col("agree") >= F.col("size") * AGREEING)
                .groupBy("leaf").agg(F.map_from_entries(F.collect_list(F.struct("at", "words"))).alias("constant")))
    every = F.sequence(F.lit(0), F.size("places") - 1)
    open_places = F.filter(every, lambda i: ~F.get("places", i).eqNullSafe(F.col("constant")[i]))
    width = _place_words(F.col("n"))
    variable = F.aggregate("open", F.lit(0), lambda total, i: total + F.least(
        width, F.col("n") - LEADING_WORDS - i * width))
    fitting = (lines.join(constant, "leaf").withColumn("open", open_places)
               .filter((F.size("open") < F.size("places")) & ((variable + F.col("bare")) * 2 <= F.col("n"))))
    # A line that is no boilerplate by itself is in few documents: its first and last are all, or enough.
    recurring = (fitting.select("leaf", "open", F.explode(F.array("first", "last")).alias("doc"))
                 .groupBy("leaf", "open").agg(F.countDistinct("doc").alias("docs"), F.min("doc").alias("start"))
                 .filter(F.col("docs") >= F.size("open") + min_documents))
    return fitting.join(recurring, ["leaf", "open"]).select("exact", F.col("start").alias("first"))


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id, dropped``: the places, from 0, of lines whose template recurs and began in another document."""
    parsed = written(docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.transform(F.split("text", "\n"), parsed_line).alias("lines")), "parsed_lines")
    lines = written(parsed.select("doc_id", F.explode(F.array_distinct("lines")).alias("l"))
                 .groupBy("l.exact").agg(F.count("*").alias("docs"), F.min("doc_id").alias("first"),
                                         F.max("doc_id").alias("last"), F.first("l").alias("l"))
                 .select("exact", "docs", "first", "last", "l.leaf", "l.n", "l.bare", "l.places"), "lines")
    words = F.col("n") - F.col("bare")
    says = (words >= 2) & (words > F.col("bare"))
    whole = (F.col("docs") >= min_documents) & says
    recurring = (lines.filter(whole).select("exact", "first")
                 .union(_templates_with_fields(lines.filter(~whole & says), min_documents)))
    return (parsed.select("doc_id", F.posexplode("lines.exact").alias("line", "exact"))
            .join(recurring, "exact").filter(F.col("doc_id") != F.col("first"))
            .groupBy("doc_id").agg(F.collect_set("line").alias("dropped")))


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with ``text`` (and ``n_chars``, if present) without recurring lines; other columns unchanged.

    Every row stays, also one that loses all its lines.  Missing and empty
    texts and rows without an id are left as they are.  Repeated rows are
    treated alike, and each counts as a document.
    """
    return _clean(docs, min_documents).select(*docs.columns)


def _clean(docs: DataFrame, min_documents: int) -> DataFrame:
    """``docs`` with the new text and the numbers of all and of dropped lines, ``n_lines`` and ``n_dropped``."""
    found = recurring_lines(docs, min_documents).select(F.col("doc_id").alias("hit_id"), "dropped")
    own = docs.columns
    lines = F.split("doc.text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    # The kept lines are picked from an array that is made once.
    text = F.element_at(F.transform(F.array(lines), lambda a: F.array_join(
        F.transform(stay, lambda i: F.get(a, i)), "\n")), 1)
    joined = (docs.select(F.struct(*own).alias("doc")).join(found, F.col("doc.doc_id") == F.col("hit_id"), "left")
              .select("doc", F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(text).alias("new"),
                      F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("all"),
                      F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("gone")))
    columns = [F.col("new").alias(c) if c == "text" else F.length("new").cast(docs.schema[c].dataType).alias(c)
               if c == "n_chars" else F.col("doc")[c].alias(c) for c in own]
    counts = [F.col(a).alias(b) for a, b in (("all", "n_lines"), ("gone", "n_dropped")) if b not in own]
    return joined.select(*columns, *counts)


def document_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every row of ``documents`` without recurring lines: its text and the numbers of all and dropped lines."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return _clean(docs, MIN_DOCUMENTS).select("doc_id", "n_lines", "n_dropped", "text")

"""SimHash groups against a plain computation over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from crossgrowth.llm import fingerprints as FP


def plain_fingerprint(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        w = w.replace(c, " ")
    w = [x for x in w.split(" ") if x]
    if not w:
        return 0
    s = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or [" ".join(w)]
    h = [xxhash.xxh64(x.encode(), seed=42).intdigest() for x in s]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))


def plain_groups(prints, distance):
    """Smallest reachable id by comparing every pair."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in prints}


def test_groups_match_all_pairs(documents):
    rng = random.Random(1)
    vocabulary = [f"w{i}é" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "one TWO", "É x y z"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(40, 400))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 5)):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append("\n".join(copy).upper())
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.fingerprint, r.component_id)
           for r in FP.near_duplicate_groups(documents(rows).withColumn("fp", F.lit("clash"))).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    groups = plain_groups(prints, 2)
    assert len(set(groups.values())) < len(rows)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


@pytest.mark.parametrize("crowded", [64, 3])
@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_links_connect_all_close_fingerprints(spark, distance, crowded):
    rng = random.Random(distance)
    prints = {}
    for i in range(120):
        near = rng.choice(list(prints.values())) if prints and i % 3 else rng.getrandbits(64)
        for b in rng.sample(range(64), rng.randint(0, 3)):
            near ^= 1 << b
        if near not in prints.values():
            prints[i] = near
    df = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()], "rep long, fp long")
    links = [(r.src, r.dst) for r in FP.fingerprint_links(df, distance, crowded).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= distance for a, b in links)
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in links:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    assert {i: find(i) for i in prints} == plain_groups(prints, distance)


def test_one_document_of_each_group_stays(documents):
    text = "the quick brown fox jumps over the lazy dog"
    docs = documents([(5, text), (3, text.upper()), (9, "something else entirely"), (11, text)])
    kept = FP.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 9}
    assert FP.near_duplicate_groups(docs.limit(0)).count() == 0


def test_lookups_are_not_gathered_on_the_driver(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(FP, "keep", lambda df: kept.append(df) or df)
    prints = spark.range(5000).select(F.col("id").alias("rep"), F.xxhash64("id").alias("fp")).repartition(4, "fp")
    links = FP.fingerprint_links(prints.groupBy("fp").agg(F.min("rep").alias("rep")))
    links.collect()
    kept[0].collect()
    for df in (kept[0], links):
        assert "BroadcastExchange" not in df._jdf.queryExecution().executedPlan().toString()

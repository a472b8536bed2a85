"""Targets against sharing the excess again and again; what is taken against the targets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from crossgrowth.llm import mixing as MX


def targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), 1.5 * sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > 2 * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        for s in full:
            target[s] = 2.0 * sizes[s]
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def table(spark, seed, n=400):
    rng = random.Random(seed)
    rows = [(i, None if i % 50 == 0 else " \n".join(f"w{i}x{j}" for j in range(rng.randint(0, 40))),
             rng.choice(["hot"] * 5 + ["b", "Ä", "a", "z", None, ""])) for i in range(n)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("?"))


def test_sources_meet_their_targets(spark):
    for seed in (1, 2):
        rows, docs = table(spark, seed)
        size = {i: len((t or "").split()) for i, t, _ in rows}
        sizes = Counter()
        for i, _, s in rows:
            sizes[s] += size[i]
        want, taken = targets(sizes), Counter()
        got = MX.mix_sources(docs).collect()
        assert sorted(r.doc_id for r in got) == [i for i, _, _ in rows]
        source = {i: s for i, _, s in rows}
        for r in got:
            s = source[r.doc_id]
            assert r["size"] == size[r.doc_id] and r.source_size == sizes[s] and abs(r.target - want[s]) < 1e-6
            assert 0 <= r.taken <= 2 * r["size"] and r.taken == sum(c["words"] for c in r["copies"])
            taken[s] += r.taken
        assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
        assert sorted(got) == sorted(MX.mix_sources(docs.repartition(7)).collect())


def test_mixed_corpus_holds_what_was_taken(spark):
    rows, docs = table(spark, 3)
    taken = {r.doc_id: r.taken for r in MX.mix_sources(docs).collect()}
    text = {i: t for i, t, _ in rows}
    words, by_shard = Counter(), defaultdict(Counter)
    mixed = MX.mixed_corpus(docs, shards=4)
    assert mixed.columns == [*docs.columns, "shard", "place"]
    for r in mixed.collect():
        assert text[r.doc_id].startswith(r.text.strip())
        words[r.doc_id] += len(r.text.split())
        by_shard[r.shard][r.source] += 1
    assert words == Counter({i: n for i, n in taken.items() if n})
    assert set(by_shard) == {0, 1, 2, 3}
    sums = [sum(c.values()) for c in by_shard.values()]
    assert max(sums) < 1.5 * min(sums)
    hot = sum(c["hot"] for c in by_shard.values()) / sum(sums)
    assert all(abs(c["hot"] / sum(c.values()) - hot) < 0.15 for c in by_shard.values())
    assert MX.mixed_corpus(docs.limit(0)).count() == MX.mix_sources(docs.limit(0)).count() == 0


def test_quotas_are_split_exactly_and_fairly(spark):
    quotas = {"=a": 4096, "=b": 1000, "": 37, "=c": 1}
    rows = MX.shard_quotas(spark.createDataFrame(list(quotas.items()), "source_key string, quota long"), 64).collect()
    assert len(rows) == 4 * 64 and {r.shard for r in rows} == set(range(64))
    for source, quota in quotas.items():
        assert sum(r.quota for r in rows if r.source_key == source) == quota
    sizes = [sum(r.quota for r in rows if r.shard == s) for s in range(64)]
    assert sum(sizes) == sum(quotas.values()) and max(sizes) - min(sizes) <= 1
    # The draws vary as those of a random sample: the variance of a shard's share of b.
    share, size = quotas["=b"] / sum(quotas.values()), sum(sizes) / 64
    spread = sum((r.quota - size * share) ** 2 for r in rows if r.source_key == "=b") / 64
    assert 0.5 < spread / (size * share * (1 - share) * 63 / 64) < 1.6


def test_columns_with_clashing_names_stay(documents):
    docs = documents([(i, "one two three " * (i + 1)) for i in range(20)])
    docs = docs.withColumns({c: F.lit("clash") for c in ("copy", "all_words", "copies", "new", "doc", "taken_id", "round")})
    rows = MX.mixed_corpus(docs).collect()
    assert rows and all(r["copy"] == r.all_words == r.copies == r.new == r.doc == r.taken_id == r["round"] == "clash" for r in rows)

"""Benchmark hits against trying every window at every place."""

from __future__ import annotations

import random
import re
import time

import pytest

from crossgrowth.llm import decontamination as DE


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("broadcast_windows", [1000, 60, 10])
def test_hits_equal_trying_every_window(spark, documents, broadcast_windows):
    rng = random.Random(3)
    pool = ["Été", "a", "B", "c9", "d", "E"]
    items = [(i, " ".join(rng.choices(pool, k=rng.choice([2, 9, 10, 14, 30])))) for i in range(12)]
    items += [(20, None), (21, ""), (22, items[0][1]), (2, items[2][1]), (None, "no id but x y z")]
    texts = [None, "", "...", "no id, but x y z", "x " * 3000 + items[3][1]]
    for _ in range(60):
        own = rng.choices(pool, k=rng.randint(0, 30))
        at = rng.randint(0, len(own))
        own[at:at] = rng.choice(items[:12])[1].split()[:rng.randint(5, 30)]
        texts.append(rng.choice([" ", "\n", "--"]).join(own))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = documents(list(enumerate(texts)) + [(4, texts[4])])
    got = {r.doc_id: r for r in DE.benchmark_hits(docs, benchmark, broadcast_windows=broadcast_windows).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            for s in range(max(1, len(p) - 9) if p else 0):
                gram = p[s:s + 10]
                for at in range(len(w) - len(gram) + 1):
                    if w[at:at + len(gram)] == gram:
                        hit.update(range(at, at + len(gram)))
                        found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(found - {"None"}))
    kept = {r.doc_id for r in DE.drop_contaminated(docs, benchmark).collect()}
    assert kept == {i for i in got if not got[i].n_hit}


def test_empty_tables(spark, documents):
    docs, none = documents([(1, "a b")]), spark.createDataFrame([], "item_id int, text string")
    assert DE.benchmark_hits(docs, none).first().n_hit == 0
    assert DE.benchmark_hits(docs.limit(0), none).count() == 0


def test_time_grows_with_the_length_of_a_text(spark, documents):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id int, text string")
    text = " ".join(str(i % 997) for i in range(400_000)) + " one two three four five six seven eight nine ten"
    start = time.monotonic()
    found = DE.benchmark_hits(documents([(1, text)]), benchmark).first()
    assert (found.n_words, found.n_hit) == (400_010, 10) and time.monotonic() - start < 20

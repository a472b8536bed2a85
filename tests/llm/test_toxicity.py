"""Held-out accuracy of the toxicity classifier on texts made up for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from crossgrowth.llm import toxicity as TX


def corpus(n=900):
    """Invented prose; a fifth holds made-up insults: whole words, or one beginning with many endings."""
    rng = random.Random(7)
    words = ["".join(rng.choices("aeioubdgklmnprst", k=rng.randint(2, 9))) for _ in range(400)]
    rows = []
    for i in range(n):
        text, toxic = rng.choices(words, k=rng.randint(5, 80)), i % 5 == 0
        for _ in range(2 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["zwerp", "grumpf"]) if i % 2 else
                        "vloort" + rng.choice(words))
        rows.append((i, " ".join(text).capitalize(), int(toxic)))
    return rows


def test_held_out_accuracy(spark, documents):
    rows = corpus()
    docs = documents([(i, t) for i, t, _ in rows] + [(9001, None), (9002, "")]).withColumn("toxic", F.lit("clash"))
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(9001, None), (9002, 0), (3, None)],
                                   "doc_id long, toxic int")
    scored = {r.doc_id: r.toxicity for r in TX.score_toxicity(docs, labels).collect()}
    assert len(scored) == len(rows) + 2 and all(0 <= s <= 1 for s in scored.values())
    held = [(scored[i] >= TX.THRESHOLD, x) for i, _, x in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean([p == x for p, x in held]) > 0.97
    assert scored[9001] == scored[9002] < TX.THRESHOLD
    kept = TX.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scored.items() if s < TX.THRESHOLD}


def test_without_labels_nothing_is_toxic(documents, spark):
    docs = documents([(1, "a b c"), (1, "a b c")])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert TX.drop_toxic(docs, labels).count() == 2
    assert TX.drop_toxic(docs.limit(0), labels).count() == 0


def test_label_model_finds_good_voters_and_discounts_echoes():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.3
    vote = lambda hit, false: np.where(truth, rng.random(4000) < hit, rng.random(4000) < false)
    noise = vote(0.3, 0.3)
    votes = np.stack([vote(.8, .05), vote(.7, .1), vote(.75, .05), noise, noise, noise], 1)
    posterior, rates, correlation = TX.label_model(votes, np.where(votes[:, 0], 0.7, 0.1))
    assert ((posterior > 0.5) == truth).mean() > 0.9
    assert abs(rates[0, 0] - 0.8) < 0.1 and correlation[3, 4] > 0.9 > 0.3 > abs(correlation[0, 1])

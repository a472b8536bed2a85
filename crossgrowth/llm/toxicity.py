"""Toxic documents by weak supervision.

Training has three steps, on a bounded sample of labelled documents:

1. *Cues*, words and word beginnings that toxic documents hold far more often
   than others, form lexicons.  Each lexicon is a voter that votes "toxic" for a
   document with one of its cues; patterns such as masked insults and repeated
   shouting vote as well, and so does the given label.
2. A generative label model estimates, without trusting any single voter, how
   often each votes in toxic and in other documents and how strongly voters
   agree beyond that.  Voters that say the same thing share one voice.  The
   outcome is each document's probability of being toxic.
3. A linear classifier over the cues learns those probabilities.

Only the classifier is applied to the corpus.  It reads nothing but the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrowth.llm.tables import keep, read_table

#: Most labelled documents that training reads, taken by the hash of their id.
MAX_TRAINING_DOCUMENTS = 12_000
#: Most cues of the classifier.
MAX_CUES = 2_000
#: A document with at least this score is predicted to be toxic.
THRESHOLD = 0.7
#: How many times as often a cue occurs in toxic documents as in others.
MIN_LIFT = 8
#: Lengths of the word beginnings that can be cues.
BEGINNINGS = range(4, 9)
#: Lexicons into which the cues are dealt.
LEXICONS = 16

#: Patterns that vote for "toxic".
PATTERNS = {
    "masked word": re.compile(r"\b[A-Za-z]{1,3}[*#@$]{1,6}[A-Za-z]{1,4}\b"),
    "named as something": re.compile(r"\byou(?:'re| are) (?:an? |such an? |all )\w+", re.I),
    "told to go": re.compile(r"\b(?:shut up|get lost|drop dead|go to hell|hate you)\b", re.I),
    "repeated signs": re.compile(r"[!?]{4}"),
}

_SEPARATORS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def cues_of(text: str | None) -> set[str]:
    """The distinct lower-cased words of a text (ending in a blank) and the beginnings of longer words."""
    words = set((text or "").encode("utf-8", "replace").translate(_SEPARATORS).decode("utf-8", "replace").split())
    return {w[:n] for w in words for n in BEGINNINGS if len(w) > n} | {f"{w} " for w in words}


def label_model(votes: np.ndarray, start: np.ndarray,
                rounds: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of "toxic" for each row of 0/1 votes, by expectation maximisation.

    ``start`` is a first guess of the probabilities.  Also returns each voter's rates of voting in toxic and in other documents,
    and the correlations between voters that the classes do not explain.
    """
    n, m = votes.shape
    votes = votes.astype(float)
    posterior = start
    for _ in range(rounds):
        weight = np.stack([posterior, 1 - posterior])
        rates = (weight @ votes + [[0.5], [0.05]]) / (weight.sum(1, keepdims=True) + 1)
        rest = votes - posterior[:, None] * rates[0] - (1 - posterior)[:, None] * rates[1]
        spread = np.sqrt((rest ** 2).mean(0)) + 1e-6
        correlation = (rest.T @ rest) / n / np.outer(spread, spread)
        voice = 1 / np.clip(correlation, 0, 1).sum(1).clip(1)
        prior = float(np.clip(posterior.mean(), 0.001, 0.5))
        for_toxic = votes * np.log(rates[0] / rates[1]) + (1 - votes) * np.log((1 - rates[0]) / (1 - rates[1]))
        odds = np.log(prior / (1 - prior)) + for_toxic @ voice
        posterior, before = 1 / (1 + np.exp(-odds.clip(-30, 30))), posterior
        if np.abs(posterior - before).max() < 1e-4:
            break
    return posterior, rates, correlation


def fit_linear(rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int], target: np.ndarray,
               penalty: float = 0.05, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on 0/1 features given as (row, column) places, towards target probabilities."""
    n, m = shape
    weights, bias = np.zeros(m), float(np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3)))
    moment, square = np.zeros(m + 1), np.zeros(m + 1)
    for step in range(1, steps + 1):
        score = bias + np.bincount(rows, weights[columns], n)
        error = 1 / (1 + np.exp(-score.clip(-30, 30))) - target
        slope = np.append(np.bincount(columns, error[rows], m) + penalty * weights, error.sum())
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        change = 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return weights, float(bias)


def held_out(id_column: str):
    """Whether a document's label is kept from training."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def training_documents(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text, toxic`` of at most ``most`` labelled documents that are not held out."""
    chosen = (labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def _count_cues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = {0: Counter(), 1: Counter()}
    documents = {0: 0, 1: 0}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic > 0].update(cues_of(text))
            documents[toxic > 0] += 1
    # The empty cue carries the numbers of documents.
    yield pd.DataFrame([("", documents[1], documents[0])] + [(c, n, counts[0][c]) for c, n in counts[1].items()],
                       columns=["cue", "toxic", "other"])
    yield pd.DataFrame([(c, 0, n) for c, n in counts[0].items() if c not in counts[1]],
                       columns=["cue", "toxic", "other"])


def find_cues(sample: DataFrame, most: int = MAX_CUES) -> tuple[list[str], float]:
    """Cues that speak for "toxic", the surest first, and the share of toxic documents.

    A longer form of a cue is left out unless it is surer.
    """
    counts = (sample.mapInPandas(_count_cues, "cue string, toxic long, other long").groupBy("cue")
              .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    total = counts.filter("cue = ''").agg(F.sum("toxic"), F.sum("other")).first()
    toxic, other = total[0] or 0, total[1] or 0
    if not toxic or not other:
        return [], toxic / max(1, toxic + other)
    lift = (F.col("toxic") / toxic) / ((F.col("other") + 0.5) / other)
    found = (counts.filter((F.col("cue") != "") & (F.col("toxic") >= 3) & (lift >= MIN_LIFT))
             .orderBy(F.desc(F.col("toxic") * F.log(lift)), "cue").limit(4 * most).collect())
    share = {}
    for r in sorted(found, key=lambda r: (len(r["cue"]), r["cue"])):
        own = r["toxic"] / (r["toxic"] + r["other"])
        if not any(share.get(r["cue"][:n], -1) >= own - 0.02 for n in BEGINNINGS if n < len(r["cue"])):
            share[r["cue"]] = own
    best = [r["cue"] for r in found if r["cue"] in share][:most]
    return sorted(best, key=lambda c: (-share[c], c)), toxic / (toxic + other)


def train(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_DOCUMENTS) -> tuple[dict[str, float], float]:
    """The classifier's cue weights and bias, from at most ``most`` labelled documents."""
    sample = keep(training_documents(docs, labels, most))
    cues, prior = find_cues(sample)
    place = {c: i for i, c in enumerate(cues)}
    if not cues:
        return {}, float(np.log((prior * 0.5 + 1e-3) / (1 - prior * 0.5)))

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        """Places of the cues, then, below zero, of the patterns found."""
        return pd.Series([sorted(place[c] for c in cues_of(t) & place.keys())
                          + [-1 - i for i, p in enumerate(PATTERNS.values()) if p.search(t or "")] for t in texts],
                         dtype=object)

    rows = sample.select(features("text").alias("features"), "toxic").collect()
    votes = np.zeros((len(rows), LEXICONS + len(PATTERNS) + 1), bool)
    at = [(i, c) for i, r in enumerate(rows) for c in r["features"] if c >= 0]
    for i, r in enumerate(rows):
        votes[i, [c * LEXICONS // len(cues) if c >= 0 else LEXICONS - 1 - c for c in r["features"]]] = True
        votes[i, -1] = r["toxic"] > 0
    posterior, _, _ = label_model(votes, np.where(votes[:, -1], 0.9, 0.1 * prior))
    places = np.array(at, int).reshape(-1, 2)
    weights, bias = fit_linear(places[:, 0], places[:, 1], (len(rows), len(cues)), posterior)
    return dict(zip(cues, weights.tolist())), bias


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """``docs`` with ``toxicity``, the probability from 0 to 1 that the text is toxic.

    Missing and empty texts get the score of a text without cues.  Without
    labels of both kinds every text gets one low score.  An existing column
    ``toxicity`` is replaced.
    """
    weights, bias = train(docs, labels, most)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        odds = np.array([bias + sum(weights[c] for c in cues_of(t) & weights.keys()) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-odds.clip(-30, 30))))

    return docs.withColumn("toxicity", toxicity(F.col("text")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents predicted to be toxic, columns unchanged."""
    scored = score_toxicity(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"), labels)
    return scored.filter(F.col("toxicity") < threshold).select("row.*")


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity score and prediction of every row of ``documents``, learnt from ``labels``."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return (score_toxicity(docs, read_table(spark, location, "labels"))
            .select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")))

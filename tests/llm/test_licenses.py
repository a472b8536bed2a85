"""License evidence against comparing every run of words with every template."""

from __future__ import annotations

import random
import re
import textwrap

from pyspark.sql import functions as F

from crossgrowth.llm import licenses as LI

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_all_runs_and_phrases_are_found(documents):
    rng = random.Random(4)
    pool = [w for _, t in LI.TEMPLATES for w in t.split()] + ["Ünder", "other", "und"]
    texts = [None, "", "\n\n", "Under the MIT license, under the mit License", "Apache License, Version 2.0 cc-by-nc",
             "x " * 5000 + "all rights reserved"]
    for _ in range(150):
        lines = []
        for _ in range(rng.randint(1, 4)):
            line = rng.choice(LI.TEMPLATES)[1].split()
            for _ in range(rng.randint(0, 4)):
                line[rng.randrange(len(line))] = rng.choice(pool)
            lines.append(" ".join(rng.sample(line, len(line)) if rng.random() < .3 else line))
        texts.append("\n".join(lines))
    docs = documents(enumerate(texts)).withColumn("labels", F.lit("clash"))
    got = {r.doc_id: r for r in LI.scan_licenses(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w = words(text)
        places = [(s, label) for p, label in LI.PHRASES.items() for s in range(len(w))
                  if w[s:s + len(p.split())] == p.split()]
        labels = {label for _, label in places}
        share = max([1.0] * bool(places) + [0.0])
        for label, t in LI.TEMPLATES:
            n = len(words(t))
            for at in range(max(1, len(w) - n + 1)):
                run = set(w[at:at + n])
                c = len(set(words(t)) & run) / len(set(words(t)))
                must, never = map(set, map(words, LI.TELLING.get(label, ("", ""))))
                if c >= LI.CONTAINMENT and must & set(words(t)) <= run and not (never - set(words(t))) & run:
                    labels.add(label)
                    share = max(share, c)
        starts = [s for s, _ in places]
        assert tuple(got[i])[1:] == (
            len(w), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})), ",".join(sorted(labels)), share), text
    assert LI.scan_licenses(docs.limit(0)).count() == 0


def test_wrapped_notices_are_found(documents):
    texts = ["\n".join(f" * {line}" for line in textwrap.wrap(f"Copyright 2020 Ann. {t}. And more words", 40))
             for _, t in LI.TEMPLATES]
    got = {r.doc_id: r.labels.split(",") for r in LI.scan_licenses(documents(enumerate(texts))).collect()}
    assert all(label in got[i] for i, (label, _) in enumerate(LI.TEMPLATES))


def test_neighbouring_licenses_are_told_apart(documents):
    texts = {"Released under the GPL license": "", "Released under the MIT license": "mit",
             "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
             "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
             "licensed under the GNU General Public License, version 2": "",
             "licensed under the GNU Lesser General Public License, version 3": "lgpl",
             "The book was released in May under a new title, and he lost the license to drive": ""}
    got = LI.scan_licenses(documents(enumerate(texts))).collect()
    assert {list(texts)[r.doc_id]: r.labels for r in got} == texts

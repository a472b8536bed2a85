"""Recurring lines on small documents made up for the test, and against a plain-Python template tree."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crossgrowth.llm import line_templates as LT

NOTICE = "Read more about {} in our weekly letter to all of our readers and their friends"
OWN = ["A heron stood in the reeds", "Nobody had seen such rain before", "She paid for both of them", "Then the lamp went out",
       "We left at dawn with two mules", "His brother never wrote back"]


def test_recurring_templates_stay_in_their_first_document(documents):
    rows = [(i, f"{OWN[i]}\n{NOTICE.format(name)}\nPage {i} of 12 pages\nYes.\n\nEnd {i}")
            for i, name in enumerate(["Ann", "Bob", "Cy", "Di"])]
    rows += [(7, "Only twice in all texts"), (8, "Only twice in all texts"), (9, None), (10, ""), (11, "x " * 50_000)]
    docs = documents(rows).withColumn("dropped", F.lit("clash"))
    out = LT.drop_recurring_lines(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == len(rows) and all(r.dropped == "clash" for r in got.values())
    assert {i: r.text for i, r in got.items() if i in (0, 7, 8, 9, 10, 11)} == {
        i: t for i, t in rows if i in (0, 7, 8, 9, 10, 11)}
    for i in (1, 2, 3):
        assert got[i].text == f"{OWN[i]}\nYes.\n\nEnd {i}"
        assert got[i].n_chars == len(got[i].text)
    assert LT.drop_recurring_lines(docs.limit(0)).count() == 0


def test_short_notices_go_and_figures_stay(documents):
    people = ["Anna Smith", "Bob Jones", "Cy Young", "Di Moss", "Ed Poe", "Flo Day", "Gus Orr"]
    topics = ["Travel", "Food", "Sport", "Books", "Music", "Work", "Art"]
    rows = [(i, f"Posted by {people[i]} in {topics[i]}\nRead more\n{i} 1{i} 2{i} {i * i}\nNet sales {i} {2 * i}\nIt was {topics[i]}")
            for i in range(7)]
    got = {r.doc_id: r.text for r in LT.drop_recurring_lines(documents(rows)).collect()}
    assert got[0] == rows[0][1]
    for i in range(1, 7):
        assert got[i].split("\n") == rows[i][1].split("\n")[2:]


def test_lines_that_differ_in_more_than_one_field_stay(documents):
    docs = documents([(i, f"{a} the same few words {a} between them {b} but not {b} alike") for i, (a, b) in enumerate(
        [("one", "red"), ("two", "blue"), ("six", "green"), ("ten", "grey")])])
    assert sorted(r.text for r in LT.drop_recurring_lines(docs).collect()) == sorted(r.text for r in docs.collect())


def plain_tree(texts, least=3):
    """The numbers of the lines to drop from each text."""
    def parse(line):
        return tuple(re.sub("[0-9]+", "<*>", line.strip(" ")).split(" "))

    where = defaultdict(set)
    for doc, text in texts.items():
        for line in text.split("\n"):
            where[parse(line)].add(doc)
    first, leaves = {}, defaultdict(list)
    for words, docs in where.items():
        bare = sum(not re.search(r"[^\W\d_]", w) for w in words)
        if len(words) - bare >= 2 and len(words) - bare > bare:
            if len(docs) >= least:
                first[words] = min(docs)
            else:
                leaves[len(words), words[:2]].append((words, bare))
    for (n, _), lines in leaves.items():
        width = max(-(-(n - 2) // 8), 1)
        cut = {words: [words[i:i + width] for i in range(2, max(n, 3), width)] for words, _ in lines}
        agree = Counter((i, part) for parts in cut.values() for i, part in enumerate(parts))
        templates = defaultdict(list)
        for words, bare in lines:
            fields = tuple(i for i, part in enumerate(cut[words]) if agree[i, part] < 0.8 * len(lines))
            variable = sum(len(cut[words][i]) for i in fields)
            if len(lines) > least and len(fields) < len(cut[words]) and 2 * (variable + bare) <= n:
                templates[fields].append(words)
        for fields, found in templates.items():
            docs = set().union(*[where[w] for w in found])
            if len(docs) >= least + len(fields):
                first |= {w: min(docs) for w in found}
    return {doc: {i for i, line in enumerate(text.split("\n")) if first.get(parse(line), doc) != doc}
            for doc, text in texts.items()}


@pytest.mark.parametrize("seed", range(3))
def test_dropped_lines_equal_a_plain_tree(documents, seed):
    rng = random.Random(seed)
    words = ["red", "blue", "by", "in", "of", "Ann", "7", "12", "é", "--"]
    frames = [[rng.choice(words[:6]) for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 9, 12, 20]))] for _ in range(25)]
    texts = {}
    for doc in range(120):
        lines = []
        for _ in range(rng.randint(1, 5)):
            line = list(rng.choice(frames))
            for _ in range(rng.choice([0, 0, 1, 2])):
                line[rng.randrange(len(line))] = rng.choice(words) + str(rng.choice(["", "", "x", "y", "z"]))
            lines.append(" ".join(line))
        texts[doc] = "\n".join(lines)
    expected = {doc: lines for doc, lines in plain_tree(texts).items() if lines}
    got = {r.doc_id: set(r.dropped) for r in LT.recurring_lines(documents(list(texts.items()))).collect()}
    assert got == expected and sum(map(len, got.values())) > 20

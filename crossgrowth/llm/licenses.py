"""License notices in documents: exact phrases and an exact set-similarity join.

Two kinds of evidence are reported.  A *phrase* is a run of words such as
"under the mit license".  A *template* is the wording of a whole notice.  A run
of as many words as the template has carries its label when it contains at least
the threshold share of the template's distinct words, in any order and wherever
the text's lines are broken.  Licenses differ by a word or two, which the
threshold would let pass, so the run must also hold the words that tell the
template from its neighbours, and none that belongs to a neighbour.

Texts and templates are joined exactly but without comparing every pair.  Words
are ordered by how many documents hold them, rarest first.  To reach the
threshold a text must hold one of the template's first, rarest words (prefix
filter), have enough words (length filter), and have enough words left after
the shared one (positional filter).  Only texts that pass are counted run by run.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrowth.llm.tables import read_table
from crossgrowth.llm.words import to_words

#: Phrases that name a license, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Wordings of whole notices, with the label each stands for.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
              "General Public License as published by the Free Software Foundation, either version 3"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("all-rights-reserved", "All rights reserved"),
]

#: Words that tell a license from others of like wording: all that a notice must hold, and those it can't.
TELLING = {
    "mit": ("mit", ""), "apache-2": ("apache 2", ""), "gpl-3": ("gnu 3", "lesser affero"), "lgpl": ("lesser", ""),
    "bsd": ("redistribution", ""), "mpl-2": ("mozilla 2", ""), "cc-by-nc": ("nc", "sharealike"),
    "cc-by-sa": ("sharealike", "noncommercial nc"),
}

#: Share of a template's words that a run of words must contain.
CONTAINMENT = 0.8

RESULT = ("n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")


class TemplateIndex:
    """Templates by their rarest words, for one frequency order of the words."""

    def __init__(self, templates: list[tuple[str, str]], counts: dict[bytes, int], threshold: float) -> None:
        order = sorted({w for _, t in templates for w in to_words(t)}, key=lambda w: (counts.get(w, 0), w))
        self.rank = {w: r for r, w in enumerate(order)}
        self.templates, self.lengths, self.telling = [], [], []
        self.by_word = defaultdict(list)
        for label, text in templates:
            words = sorted(set(to_words(text)), key=self.rank.get)
            need = math.ceil(threshold * len(words) - 1e-9)
            for position, w in enumerate(words[:len(words) - need + 1]):
                self.by_word[w].append((len(self.templates), position))
            self.templates.append((label, frozenset(words), need))
            self.lengths.append(len(to_words(text)))
            # A notice that does not name its license is told by its other words.
            must, never = map(to_words, TELLING.get(label, ("", "")))
            self.telling.append((frozenset(words).intersection(must), frozenset(never).difference(words)))

    def contained(self, line: set[bytes]) -> dict[int, int]:
        """Numbers of the templates of which the words hold enough, with how many they hold."""
        known = sorted(line & self.rank.keys(), key=self.rank.get)
        found, seen = {}, set()
        for at, word in enumerate(known):
            for number, position in self.by_word.get(word, ()):
                _, words, need = self.templates[number]
                if number in seen or min(len(words) - position, len(known) - at) < need:
                    continue
                seen.add(number)
                shared = len(words & line)
                if shared >= need:
                    found[number] = shared
        return found

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """Labels whose templates a run of the words contains, with the largest containment."""
        found = {}
        for number in self.contained(set(words)):
            label, wanted, need = self.templates[number]
            shared = most_in_run(words, wanted, self.lengths[number], *self.telling[number])
            if shared >= need:
                found[label] = max(found.get(label, 0.0), shared / len(wanted))
        return found


def most_in_run(words: list[bytes], wanted: frozenset[bytes], length: int, must: frozenset[bytes] = frozenset(),
                never: frozenset[bytes] = frozenset()) -> int:
    """The most distinct wanted words in any run of ``length`` words that holds all of ``must`` and none of ``never``."""
    inside, most, barred = {}, 0, -length
    for at, word in enumerate(words):
        if word in never:
            barred = at
        if word in wanted:
            inside.pop(word, None)
            inside[word] = at  # ordered by last place
        while inside and inside[first := next(iter(inside))] <= at - length:
            del inside[first]
        if len(inside) > most and barred <= at - length and must <= inside.keys():
            most = len(inside)
    return most


def phrase_places(words: list[bytes], phrases: dict[tuple[bytes, ...], str]) -> list[tuple[int, str]]:
    """Every place where a phrase's words stand one after the other, with its label."""
    places = []
    for phrase, label in phrases.items():
        offset = max(range(len(phrase)), key=lambda i: len(phrase[i]))
        at = -1
        while True:
            try:
                at = words.index(phrase[offset], at + 1)
            except ValueError:
                break
            start = at - offset
            if start >= 0 and tuple(words[start:start + len(phrase)]) == phrase:
                places.append((start, label))
    return places


def template_word_counts(docs: DataFrame, templates: list[tuple[str, str]], text_column: str) -> dict[bytes, int]:
    """In how many documents each word of the templates occurs; at most one entry per template word."""
    wanted = frozenset(w for _, t in templates for w in to_words(t))

    @F.pandas_udf("array<binary>")
    def known_words(texts: pd.Series) -> pd.Series:
        return pd.Series([list(wanted.intersection(to_words(t))) for t in texts], dtype=object)

    counts = docs.select(F.explode(known_words(F.col(text_column))).alias("word")).groupBy("word").count()
    return {bytes(r["word"]): r["count"] for r in counts.collect()}


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES,
                  threshold: float = CONTAINMENT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License evidence of every document.

    Returns the id and: ``n_words``; ``n_base``, the places of phrases;
    ``first_word`` and ``last_word``, the smallest and largest start of a
    phrase in words (NULL without any); ``base_labels``, the phrases' labels;
    ``labels``, with those of matching templates; ``score``, 1 for a phrase,
    else the largest containment that reached the threshold, else 0.  Missing
    and empty texts have no words and no labels.  Repeated rows are kept;
    other columns are not read.
    """
    index = TemplateIndex(templates, template_word_counts(docs, templates, text_column), threshold)
    runs = {tuple(to_words(p)): label for p, label in phrases.items()}

    def scan(text: str | None) -> tuple:
        words = to_words(text)
        places = phrase_places(words, runs)
        base = {label for _, label in places}
        found = {}
        if not index.by_word.keys().isdisjoint(words):
            found = index.matches(words)
        starts = [s for s, _ in places]
        return (len(words), len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | found.keys())),
                1.0 if base else max(found.values(), default=0.0))

    @F.pandas_udf(RESULT)
    def evidence(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([scan(t) for t in texts], columns=[c.split()[0] for c in RESULT.split(", ")])
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    return (docs.select(F.col(id_column), evidence(F.col(text_column)).alias("found"))
            .select(id_column, "found.*"))


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """License evidence of every row of ``documents``."""
    return scan_licenses(read_table(spark, location, "documents"))

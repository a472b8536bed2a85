"""The Merkle manifest against plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from crossgrowth.llm import manifest as MF


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    fields = (row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"])
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def climb(nodes):
    """The root of a list of digests, and the siblings of each on the way."""
    proofs, members = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for r in range(0, len(nodes), 8):
            run = nodes[r:r + 8]
            for i in range(len(run)):
                for m in members[r + i]:
                    proofs[m] += "".join(run[:i] + run[i + 1:])
            above.append(digest(*run))
            joined.append([m for ms in members[r:r + 8] for m in ms])
        nodes, members = above, joined
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {None: 3, "de": 1, "en": 600, "fr": 64, "zz": 8},
                                   {f"l{i:02}": 1 + i % 3 for i in range(70)}])
def test_manifest_equals_plain_python(spark, sizes):
    rows, number = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            number += 1
            text = None if number % 11 == 0 else "" if number % 13 == 0 else f"Text {number % 50} é"
            rows.append({"doc_id": number * 7 % 10_007, "source": None if number % 5 == 0 else "web", "lang": lang,
                         "n_chars": None if text is None else len(text), "text": text})
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    docs = spark.createDataFrame(rows, schema).withColumn("root", F.lit("old")).withColumn("tree", F.lit(1))
    got = {r.doc_id: r for r in MF.merkle_proofs(docs.withColumn("leaf", MF.leaf_digest())).select(
        "*", MF.proof_digest(F.col("proof")).alias("siblings"), MF.folded_root(F.col("leaf"), F.col("proof")).alias("folded"),
        MF.folded_root(F.lit("00"), F.col("proof")).alias("wrong")).collect()}
    assert len(got) == len(rows)
    trees = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        trees.setdefault(row["lang"], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    roots = {lang: climb([leaf(r) for r in trees[lang]]) for lang in order}
    root, upper = climb([roots[lang][0] for lang in order])
    for lang, above in zip(order, upper):
        for row, proof in zip(trees[lang], roots[lang][1]):
            r = got[row["doc_id"]]
            assert (r.leaf, r.subroot, r.root, r.tree) == (leaf(row), roots[lang][0], root, 1)
            assert r.siblings == digest(proof + above)
            assert r.folded == root and r.wrong != root


def test_repeated_and_missing_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    rows = [(None, None, None, None, None)] * 2 + [(5, "a", "en", 1, "x")] * 12
    docs = spark.createDataFrame(rows, schema).withColumn("leaf", MF.leaf_digest())
    got = MF.merkle_proofs(docs).select("root", MF.folded_root(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(got) == 14 and len({(r.root, r.folded) for r in got}) == 1 and got[0].root == got[0].folded
    assert MF.merkle_proofs(docs.limit(0)).count() == 0


def test_lost_capitals_are_found(spark, tmp_path):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    rows = [(i, "web", "en", 4, ("Text", "text", None)[i % 3]) for i in range(60)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    import zlib
    for r in MF.document_manifest(spark, str(tmp_path)).collect():
        assert r.verified == (zlib.crc32(str(r.doc_id).encode()) % 3 != 0 or r.doc_id % 3 != 0)

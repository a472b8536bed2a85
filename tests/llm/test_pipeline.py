"""The stages of the corpus pipeline on missing, empty, repeated and very long texts.

All texts are made up for the test, also the abusive ones.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as CP

ITEM = "the seventh lamp on the northern pier was lit by hand every evening in winter"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "copy", "all_words", "score"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with the tables that the stages read."""
    rng = random.Random(2)
    vocabulary = [f"word{i}" for i in range(400)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=60)), ["a", "b", None][i % 3]) for i in range(200)]
    toxic = {i for i in range(0, 200, 4)}
    rows = [(i, f"{t} you are a stupid pathetic idiot, shut up you moron" if i in toxic else t, s) for i, t, s in rows]
    near = rng.choices(vocabulary, k=400)
    rows += [(300, None, "a"), (301, "", None), (302, "", "a"), (303, "long " * 200_000, "b"),
             (304, " ".join(near), "a"), (305, " ".join(near), "b"), (306, f"{rows[1][1]} {ITEM}", "a"), (307, " \n ", "a")]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({c: F.lit("clash") for c in COLUMNS[5:]}).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("number", range(5))
def test_stage_keeps_clean_rows_and_columns(spark, folder, number):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    _, stage = CP.STAGES[number]
    out = stage(spark, docs, folder)
    assert out.columns == COLUMNS + (["shard", "place"] if number == 4 else [])
    rows = out.collect()
    kept, clean = {r.doc_id for r in rows}, {i for i in range(200) if i % 4}
    assert all(r["copy"] == r.all_words == r.score == "clash" for r in rows)
    if number == 0:
        assert clean | {300, 301, 302, 303, 307} <= kept and len(kept & set(range(0, 200, 4))) < 10
    elif number == 1:
        assert len(rows) == docs.count()
    elif number == 2:
        assert clean | {303, 304} <= kept and len(kept & {304, 305}) == 1 and len(kept & {300, 301, 302, 307}) == 1
    elif number == 3:
        assert kept == {r.doc_id for r in docs.collect()} - {306}
    else:
        assert not kept & {300, 301, 302, 307}  # nothing can be taken of them
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_all_stages_in_a_row(spark, folder):
    rows = CP.run(spark, folder).collect()
    assert rows and {r.doc_id for r in rows} <= set(range(400)) - {306, 305}

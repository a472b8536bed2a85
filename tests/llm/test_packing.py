"""Packed sequences against encoding every text on its own."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossgrowth.llm import packing as PK


@pytest.mark.parametrize("tokens", [1, 5, 2047, 2048, 2049, 10_000])
def test_piece_lengths_are_powers_of_two(tokens):
    lengths = PK.piece_lengths(tokens)
    assert sum(lengths) == tokens and sorted(lengths, reverse=True) == lengths
    assert all(n & (n - 1) == 0 and n <= 2048 for n in lengths) and len(set(lengths) - {2048}) == len(
        [n for n in lengths if n < 2048])


def test_every_id_is_in_one_piece(spark, documents):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(i, f"Line {i} of a text, " * (i % 40)) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "naïve café 😀 " * 3000), (1003, "a<|endoftext|>b"), (1004, " " * 200_000),
             (None, "no id"), (1005, "twice"), (1005, "twice")]
    got = PK.pack_documents(documents(rows).withColumn("number", F.lit(0)).withColumn("stretch", F.lit("x"))).collect()
    texts = {}
    for doc_id, text in rows:
        texts.setdefault(doc_id, []).append([*reference.encode(text or "", add_special_tokens=False).ids, 1])
    found = {}
    for r in sorted(got, key=lambda r: r.start):
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length and r.ids_crc32 == zlib.crc32(r.ids) and r.offset == 0
        found.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
    assert found.keys() == texts.keys()
    for doc_id, (ids, *more) in texts.items():
        pieces = found[doc_id][::1 + len(more)]
        assert np.concatenate([p[1] for p in pieces]).tolist() == ids and {p[2] for p in pieces} == {len(ids)}
    assert sorted(r.sequence_id for r in got) == list(range(len(got)))
    in_order = [r.length for r in sorted(got, key=lambda r: r.sequence_id)]
    assert in_order == sorted(in_order, reverse=True)  # sequences of a length are numbered together
    assert PK.pack_documents(documents([])).count() == 0


def test_the_longest_length_is_a_power_of_two(documents):
    with pytest.raises(ValueError):
        PK.pack_documents(documents([(1, "x")]), longest=1000)

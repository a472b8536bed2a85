"""Packing documents into training sequences by power-of-two decomposition.

A document's token ids are cut into pieces whose lengths are powers of two:
as many of the longest length as fit, then one for each binary digit of the
rest.  Every piece is a sequence of its own, so no sequence crosses documents
and none needs padding.  Sequences of equal length form a bucket: they are
numbered one after the other, in random order, so a batch is a range of numbers.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossgrowth.llm.tables import read_table, written

#: Tokens of the longest sequence; a power of two.
LONGEST = 2048
#: Token id that ends every document.
END_ID = 1
#: Ranks of a byte-level vocabulary in the folder TOKENIZER_DIR, its split pattern and its special token.
VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: Tokens that a task turns into pieces at a time.
_AT_ONCE = 1 << 20
#: Stretches that the order of a bucket is numbered in.
_STRETCHES = 1024


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a file of ranks; once for each Python process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """The lengths that a document of ``tokens`` ids is cut into, from the longest to the shortest."""
    digits = [1 << b for b in reversed(range(longest.bit_length() - 1)) if tokens >> b & 1]
    return [longest] * (tokens // longest) + digits


def _cut(batches: Iterator[pd.DataFrame], path: str, longest: int, end_id: int) -> Iterator[pd.DataFrame]:
    encode, pieces, held = load_vocabulary(path).encode, [], 0
    columns = ["doc_id", "start", "length", "ids", "doc_tokens"]
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = np.array([*encode(text, allowed_special="all"), end_id], "<u4")
            start = 0
            for length in piece_lengths(len(ids), longest):
                pieces.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids)))
                start += length
            held += len(ids)
            if held >= _AT_ONCE:
                yield pd.DataFrame(pieces, columns=columns)
                pieces, held = [], 0
    yield pd.DataFrame(pieces, columns=columns)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, longest: int = LONGEST,
                   end_id: int = END_ID) -> DataFrame:
    """The sequences that ``docs`` are packed into, one row for each piece of a document.

    ``vocabulary`` is the path of a file of ranks that every executor can read.
    Returns ``doc_id``; ``start``, the document's ids before the piece;
    ``length``; ``ids``, the piece's ids as little-endian unsigned 32-bit
    numbers; ``ids_crc32``; ``doc_tokens``; ``sequence_id``, from 0 without gaps,
    longer sequences first; and ``offset``, the piece's place in its sequence,
    always 0.

    A missing or empty text is a document of the end id alone.  Repeated rows
    are packed each; rows without an id are packed too.  Other columns are not read.
    """
    if longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    named = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = written(
        named.mapInPandas(lambda batches: _cut(batches, path, longest, end_id),
                          "doc_id string, start long, length long, ids binary, doc_tokens long")
        .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
        .withColumn("ids_crc32", F.crc32("ids")), "packing")
    order = F.xxhash64("doc_id", "start", "ids_crc32")
    placed = pieces.withColumn("o", order).withColumn("stretch", F.pmod("o", F.lit(_STRETCHES)))
    before = Window.orderBy(F.desc("length"), "stretch").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (placed.groupBy("length", "stretch").agg(F.count("*").alias("n"))  # a row for each length and stretch
              .select("length", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    number = F.row_number().over(Window.partitionBy("length", "stretch").orderBy("o", "doc_id", "start", "ids_crc32"))
    return (placed.withColumn("number", number - 1).join(F.broadcast(firsts), ["length", "stretch"])
            .select("doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens",
                    (F.col("first") + F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def document_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of every row of ``documents`` is packed, without its ids."""
    return pack_documents(read_table(spark, location, "documents")).drop("ids")

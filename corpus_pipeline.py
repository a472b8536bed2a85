"""The corpus pipeline: from raw documents to a mixed training corpus.

Each stage takes (spark, docs, folder of the input tables) and returns the
documents it keeps; its result is written before the next stage reads it.
Further columns of the documents stay, whatever their names, and an empty table
gives an empty table.  Very long texts are read to their end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossgrowth.llm import decontamination, fingerprints, line_templates, mixing, toxicity
from crossgrowth.llm.tables import read_table
from crossgrowth.session import run_folder


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not predict to be toxic.

    Missing and empty texts stay; repeated rows stay or go together.
    """
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs across documents.

    Missing and empty texts stay as they are, and so does a document that loses
    all its lines.
    """
    return line_templates.drop_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Missing and empty texts are one group.  Rows without an id go; repeated rows
    of the document that stays all stay.
    """
    return fingerprints.keep_one_per_group(docs, shingle_words=3, max_distance=2)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark.

    Missing and empty texts stay, and so do rows without an id.
    """
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources, with the shard of each row and its place there.

    A document has a row each time that it is taken.  Missing and empty texts
    have no words to take, so they go; repeated rows count once.
    """
    return mixing.mixed_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written to the run's shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""From raw documents to training sequences, in five stages.

Each stage takes what the one before it kept: documents in no known language
go, then near-duplicates but one of each class, repeated passages within the
texts, and documents that hold benchmark items; what is left is packed into
sequences. ``run`` writes every stage as Parquet in the shared folder that
``spark.checkpoint.dir`` names and reads it again, so a lost executor costs at
most the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import decontaminate, language, near_duplicates, packing, repeated_spans
from marketlake.llm.batches import read_documents
from marketlake.session import checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is identified with confidence."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the long byte strings that occur more than once."""
    return repeated_spans.remove_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return decontaminate.remove_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences: which tokens of which documents lie where."""
    return packing.pack_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_spans", cut_repeated_spans),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

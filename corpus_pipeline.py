"""Turn a table of documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, folder), where ``docs`` is what the stage before
it kept and ``folder`` holds the source tables, and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.language_id import identify_language, learn_languages
from tradelens.llm.line_dedup import drop_repeated_lines
from tradelens.llm.mixing import mix_documents
from tradelens.llm.near_duplicates import drop_near_duplicates
from tradelens.llm.packing import pack_documents
from tradelens.session import shared_root


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the table is labelled with."""
    return docs.where(~identify_language(F.col("text"), learn_languages(docs))["rejected"])


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one."""
    return drop_repeated_lines(docs)


def different_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One and a half times all words, sources weighing 5, 2 and 1 in turn."""
    return mix_documents(docs, (5, 2, 1), 1.5)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of at most 2048."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return pack_documents(docs, f.read(), end_id=1)


STAGES = [
    ("language", known_languages),
    ("repeated lines", new_lines),
    ("near duplicates", different_texts),
    ("source mix", weighted_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result but the last is stored in the shared folder."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

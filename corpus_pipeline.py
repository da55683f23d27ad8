"""Training corpus pipeline: from raw documents to packed sequences.

Each stage is a function of (spark, docs, folder) that returns what it keeps;
``folder`` holds the other tables, such as the toxicity labels. The result of
each stage is written to the shared work folder and read back as the input of
the next one, so a lost executor costs part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lendsight.llm import exact_duplicates, mixing, near_duplicates, packing, toxicity
from lendsight.llm.frames import read_table, stored


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, read_table(spark, folder, "labels")))


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents with equal texts."""
    return exact_duplicates.drop_exact_duplicates(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that sources reach their target shares."""
    return mixing.mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_exact_duplicates),
    ("near duplicates", without_near_duplicates),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents and return the placed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

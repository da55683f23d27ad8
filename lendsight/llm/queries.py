"""Corpus jobs: each applies one operator to a whole table of a data folder.

``folder`` holds one Parquet dataset per table (``documents.parquet``, ...).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.llm import exact_duplicates, mixing, near_duplicates, neighbours, packing, phrases, pieces, pseudonyms, quality, secrets, token_records, toxicity
from lendsight.llm.frames import read_table
from lendsight.session import new_run_dir

# Whoever publishes the result passes a secret of their own to ``pseudonymize``.
PSEUDONYM_KEY = "corpus"


def _tokenizer() -> str:
    """The tokenizer file, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records and return each record as read back:
    its place among all ids, its length and a checksum of its ids."""
    target = new_run_dir(spark, "records")
    token_records.write_token_records(read_table(spark, folder, "documents"), target, _tokenizer())
    return token_records.read_token_records(spark, target, with_ids=False)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: the training sequence and offset where it lies."""
    return packing.pack_documents(read_table(spark, folder, "documents"), _tokenizer())


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the equal document that stays, the group's size and the text digest."""
    marked = exact_duplicates.mark_exact_duplicates(read_table(spark, folder, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    marked = mixing.mark_copies(read_table(spark, folder, "documents"))
    return marked.select("doc_id", "source", "size", "source_size", "target",
                         (F.col("size") * F.col("copies")).alias("taken"), "copies")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity score, learned from the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts, a digest and the places of the secrets in its text."""
    docs = read_table(spark, folder, "documents")
    return secrets.mark_secrets(docs, secrets.fit_string_models(docs)).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely its text is good, learned from heuristics that vote."""
    docs = read_table(spark, folder, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs)).select("doc_id", "score", "kept")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the personal data in their texts replaced by pseudonyms."""
    return pseudonyms.pseudonymize(read_table(spark, folder, "documents"), PSEUDONYM_KEY)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, searched among all."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of shingles, its group of near duplicates and whether it is kept."""
    return near_duplicates.mark_near_duplicates(read_table(spark, folder, "documents"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number and a digest of its SentencePiece ids, and a digest of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pieces.encode_pieces(docs, model, decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most, by their score."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))

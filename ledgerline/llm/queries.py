"""The text operators applied to the tables of a folder.

Every query takes a session and a folder, reads whole tables and whole texts, and reduces
the operator's output to ids, counts and digests where texts would repeat the input.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    bpe_codec,
    byte_bpe,
    byte_dedup,
    chat_format,
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    simhash_dedup,
    toxicity,
    word_dedup,
)
from ledgerline.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_file(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """A BPE vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def remainder(id_col: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_dedup.exact_dedup(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash_dedup.simhash_components(read_table(spark, tables_dir, "documents"), shingle=3, radius=3)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, learned from four fifths of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 5) == 0
    learned = language_id.train_filter(docs.where(~held_out))
    return language_id.identify_language(docs, learned, "doc_id", held_out.alias("held_out"))


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What can be read back from every conversation after formatting."""
    turns = read_table(spark, tables_dir, "conversations").select("conv_id", "turn", "role", "text")
    return chat_format.conversation_digests(chat_format.format_conversations(turns))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count and digests of its ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    return bpe_codec.encode_decode(docs, tokenizer_file(), digests=("ids", "decoded")).withColumnsRenamed(
        {"ids": "ids_sha256", "decoded": "decoded_sha256"}
    )


def byte_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's byte-level token count and digests of its ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    return byte_bpe.encode_decode_bytes(docs, tokenizer_file(name=BYTE_RANKS), digests=True).withColumnsRenamed(
        {"ids": "ids_sha256", "decoded": "decoded_sha256"}
    )


def repeated_words_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words after removing those in 20-word passages found earlier."""
    left = word_dedup.remove_repeated_words(read_table(spark, tables_dir, "documents"), window=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model, "doc_id", held_out.alias("held_out"), threshold=0.3)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes after removing the 200-byte strings that occur twice."""
    left = byte_dedup.remove_repeated_bytes(read_table(spark, tables_dir, "documents"), window=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("bytes", 256).alias("kept_sha256"))


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text after removing groups of lines found earlier."""
    return line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents"))

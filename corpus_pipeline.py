"""From raw documents to training tokens, in five stages.

Each stage takes the documents its predecessor kept and returns those it keeps, with the
columns of the documents table; the last returns tokens. Rows that share a ``doc_id`` stay
or go together, except that only one row of equal texts stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe_codec, decontamination, exact_dedup, language_id, simhash_dedup
from ledgerline.llm.queries import tokenizer_file
from ledgerline.llm.work import saved
from ledgerline.sources.tables import read_table

#: A text with a smaller share of known letter sequences is in none of the languages.
MIN_LANGUAGE_SCORE = 0.3


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(saved(ids.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; those without letters go."""
    learned = language_id.train_filter(docs)
    found = language_id.identify_language(docs.select("doc_id", "text"), learned, "doc_id")
    return _without(docs, found.where((F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SCORE)))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group that is equal apart from white space, also where rows share a ``doc_id``."""
    return exact_dedup.distinct_rows(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return _without(docs, simhash_dedup.simhash_components(docs, shingle=3, radius=3).where(F.col("doc_id") != F.col("component_id")))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and the text decoded from them."""
    return bpe_codec.encode_decode(docs, tokenizer_file(), remembered=300_000)


STAGES = [
    ("language id", known_language),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_fingerprints),
    ("decontamination", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder, each but the last written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, last) = STAGES
    for name, stage in filters:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return last(spark, docs, sf_dir)

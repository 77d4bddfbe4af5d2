"""From raw documents to training sequences: quality, near duplicates, personal data, packing.

Each stage reads what the one before it wrote, so a run that breaks off loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stackrank.llm import packing, personal_data, quality, simhash
from stackrank.llm.files import new_shared_folder
from stackrank.llm.pieces import read_tokenizer, tokenizer_path
from stackrank.llm.queries import RADIUS, SAMPLE_KEY, SEQUENCE_TOKENS, SHINGLE_WORDS


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality.keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, RADIUS)


def hide_persons(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The same documents with pseudonyms for personal data."""
    return personal_data.pseudonymise(docs, SAMPLE_KEY)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Training sequences: every piece of a document with its ids and its place."""
    return packing.pack_documents(docs, read_tokenizer(tokenizer_path("word_bpe_49k.json")), SEQUENCE_TOKENS)


STAGES = [("quality", keep_good), ("near duplicates", drop_copies), ("personal data", hide_persons), ("packing", pack)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table `documents` in the folder `tables`."""
    folder = new_shared_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

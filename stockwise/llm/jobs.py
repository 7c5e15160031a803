"""The corpus operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and returns a DataFrame over the whole
table. Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm import toxicity
from stockwise.llm.embedding_dedup import link_vectors
from stockwise.llm.html_text import extract_text
from stockwise.llm.language import identify_languages
from stockwise.llm.mixing import mix_sources
from stockwise.llm.packing import pack_documents
from stockwise.llm.phrases import mine_phrases
from stockwise.llm.quality import describe_documents
from stockwise.llm.quality_model import rate_documents
from stockwise.llm.records import token_record_index
from stockwise.llm.simhash import group_near_duplicates
from stockwise.llm.substring import repeated_passages
from stockwise.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's pieces lie in sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document written as a binary record of token ids and read back."""
    return token_record_index(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality counts and whether the rules keep it."""
    return describe_documents(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return group_near_duplicates(_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less, shuffled."""
    return mix_sources(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, with a quarter held out from training."""
    return identify_languages(_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is of low quality and, given that, toxic."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").withColumn("low_quality", 1 - F.col("quality"))
    categories = ["low_quality", "toxic"]
    return toxicity.predict(docs, toxicity.train(docs, labels, categories))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document loses to passages that earlier documents have."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, data_dir, "pages"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links and component at a cosine of 0.95 or more."""
    return link_vectors(_table(spark, data_dir, "embeddings"))


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's learned quality, with a fifth held out from training."""
    return rate_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), ["n_chars"])


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases that occur together more than their parts do."""
    return mine_phrases(_table(spark, data_dir, "documents"))

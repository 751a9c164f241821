"""From raw documents to packed training sequences: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockscope.llm.common import documents, stored, vocabulary_file, with_file_keys
from blockscope.llm.exact_dedup import drop_exact_duplicates
from blockscope.llm.near_dedup import drop_near_duplicates
from blockscope.llm.packing import pack_documents
from blockscope.llm.personal_data import mask_personal_data
from blockscope.llm.quality import drop_low_quality


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, learnt from the folder's labels, finds to be of low quality."""
    return drop_low_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(with_file_keys(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(with_file_keys(docs))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and give each piece its place in a training sequence."""
    return pack_documents(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("quality", quality),
    ("exact_duplicates", exact_duplicates),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs

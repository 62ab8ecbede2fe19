"""From raw documents to packed training sequences, stage by stage.

Quality rules drop documents, near-duplicates leave one document each, personal data is
masked, sources are mixed to their target weights (which repeats or drops documents), and
the rest is packed into sequences. Every stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.mixing import mixed_documents
from tidemark.llm.near_duplicates import distinct_documents
from tidemark.llm.packing import pack_documents
from tidemark.llm.personal_data import masked_documents
from tidemark.llm.quality import good_documents
from tidemark.session import scratch_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return good_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return distinct_documents(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return masked_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", mask_personal_data),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written as Parquet before the next stage reads it.

    A stage's result is deleted once the next one is written.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        before, docs = docs, scratch_table(stage(spark, docs, folder), name.replace(" ", "-"))
        if number:
            before.discard()
    return docs

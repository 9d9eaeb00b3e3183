"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote.  All but the last keep the columns of
``documents``; the last returns where every piece of every document lies in the packed
sequences, with its token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.quality_rules import keep_good_texts
from ledgerlake.llm.repeated_passages import remove_repeated_passages
from ledgerlake.llm.secret_scan import mask_secrets
from ledgerlake.llm.simhash import drop_near_duplicates
from ledgerlake.session import fresh_path


def _count_characters(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date after texts have changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects; null and empty texts go."""
    return keep_good_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 20 words or more that occur earlier; none is dropped."""
    return _count_characters(remove_repeated_passages(docs))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with passwords, tokens and keys masked."""
    return _count_characters(mask_secrets(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 tokens, next to related ones."""
    return pack_documents(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``; each is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus_{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""A training corpus from raw documents: filter, deduplicate, mix and pack.

Each stage takes all documents that the one before kept. Its result is written
as Parquet in the cluster's shared folder and read back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.exact import keep_one_per_text
from tidemark.llm.mixing import length_domain, mix
from tidemark.llm.packing import pack
from tidemark.llm.quality import keep_good, trusted_labels
from tidemark.llm.simhash import keep_one_per_component
from tidemark.llm.storage import documents, materialize
from tidemark.llm.tokens import default_vocabulary


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like the trusted ones of their language."""
    return keep_good(docs, trusted_labels(spark, sf_dir))


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return keep_one_per_text(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    return keep_one_per_component(docs, shingle_words=3, max_distance=2)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many tokens as there are, drawn to the target weights: small sources are read up to four times."""
    return mix(docs, length_domain())


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the drawn documents with their places in training sequences."""
    return pack(docs, default_vocabulary())


STAGES = [
    ("quality", quality),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

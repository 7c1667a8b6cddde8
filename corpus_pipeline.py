"""Prepare a corpus for training: from the ``documents`` table to packed token ids.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, source)`` and returns a table that
the next one gets as its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestar.llm.decontamination import without_leaks
from carestar.llm.mixing import mixed_documents
from carestar.llm.packed_ids import packed_documents
from carestar.llm.quality_classifier import keep_good_documents
from carestar.llm.shingle_join import keep_one_of_each_group
from carestar.session import materialize
from carestar.sources.raw import read_table


def classify_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good_documents(docs, read_table(spark, source, "labels")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_leaks(docs, read_table(spark, source, "benchmark")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Take each source as often as its target weight asks."""
    return mixed_documents(docs)


def pack_token_ids(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Encode the documents and write their token ids."""
    return packed_documents(docs)


STAGES = [
    ("quality classifier", classify_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_sources),
    ("token ids", pack_token_ids),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``source``."""
    docs = read_table(spark, source, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source), f"stage-{name.replace(' ', '-')}")
    return docs

"""Stages that turn raw documents into training shards.

Each takes (spark, docs, data_dir), with docs as the stage before left them, and
returns documents with the same columns; the last one adds their places in shards.

Rows that share a doc_id are one document to the stages. A row without one counts
as a document named by its text. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.columns import unused_name
from larder.llm.decontamination import find_leaks
from larder.llm.jaccard import near_duplicates
from larder.llm.languages import ADDED, fit_languages, predict_languages
from larder.llm.mixing import mix_documents
from larder.llm.sharding import shard_documents
from larder.sources.storage import ensure_checkpoint_dir


def _name() -> Column:
    """The document's id; a row without one gets a number above all usual ids from its text."""
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("long"), by_text)


def _named(docs: DataFrame, names: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of documents with the doc_id column of ``names``."""
    found = unused_name(docs, "found")
    return docs.join(names.select(F.col("doc_id").alias(found)), _name() == F.col(found), how)


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents without letters; the others get their main language where ``lang`` is null.

    Texts in several languages stay. If no document has a ``lang``, there is none to learn, and it stays null.
    """
    aside = {c: unused_name(docs, c) for c in docs.columns if c.lower() in ADDED}
    told = predict_languages(docs.withColumnsRenamed(aside), fit_languages(docs)).where("score > 0")
    told = told.withColumn("lang", F.expr("coalesce(lang, nullif(lang_pred, 'und'))")).drop(*ADDED)
    return told.withColumnsRenamed({new: old for old, new in aside.items()})


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and of its repeated rows one."""
    ensure_checkpoint_dir(spark)
    groups = near_duplicates(docs.select(_name().alias("doc_id"), "text"))
    firsts = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("times")).checkpoint()
    repeated = firsts.where("times > 1")
    kept = _named(docs, firsts.where("times = 1"), "left_semi")
    if repeated.isEmpty():
        return kept
    return kept.union(_named(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _named(docs, find_leaks(docs.select(_name().alias("doc_id"), "text"), benchmark), "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop and repeat documents until each source has its share of the words."""
    return mix_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's shard and its place there."""
    return shard_documents(docs)

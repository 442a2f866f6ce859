"""Runnable jobs over the tables of a data folder, each a function (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.decontamination import find_leaks
from larder.llm.divergence import source_divergence
from larder.llm.embeddings import near_duplicate_vectors
from larder.llm.jaccard import near_duplicates
from larder.llm.language_model import score_texts
from larder.llm.languages import fit_languages, predict_languages
from larder.llm.licenses import find_licenses
from larder.llm.mixing import mix_plan
from larder.llm.pages import extract_main_text
from larder.llm.sharding import shard_documents


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document's whole text is, and those that its lines declare."""
    return find_licenses(_read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(_read(spark, data_dir, "pages"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, in any order of its passages."""
    return find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of distinct five-word runs, and its group of near-duplicates."""
    return near_duplicates(_read(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in 40 shards of nearly equal bytes."""
    placed = shard_documents(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language and its spans in one, learned from three quarters of them and told from its text."""
    documents = _read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(documents.where(~held_out))
    rows = documents.select("doc_id", "text", held_out.alias("held_out"))
    return predict_languages(rows, model).select("doc_id", "held_out", "lang_pred", "score", "spans")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of sources weighed 1, 2 and 3 in turn."""
    plan = mix_plan(_read(spark, data_dir, "documents").select("doc_id", "text", "source"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "copies")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability under a model of four fifths of them."""
    return score_texts(_read(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's number of near-duplicates, its group, and whether it stays for the group."""
    return near_duplicate_vectors(_read(spark, data_dir, "embeddings"))


def source_word_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words stray from the other sources of its language, and by which terms."""
    return source_divergence(_read(spark, data_dir, "documents"))

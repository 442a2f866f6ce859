"""From raw documents to training shards: language, near-duplicates, benchmark leaks, mix, shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.llm.stages import clean_of_benchmarks, in_known_language, mixed, sharded, without_near_duplicates
from larder.sources.storage import new_run_dir, write_new_table

STAGES = [
    ("language ID", in_known_language),
    ("n-gram Jaccard join", without_near_duplicates),
    ("benchmark decontamination", clean_of_benchmarks),
    ("mixing sources to target weights", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to what the one before wrote."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        documents = write_new_table(stage(spark, documents, sf_dir), f"{folder}/{number}")
    return documents

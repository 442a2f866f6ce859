"""Reading and writing the seven core tables as a set."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.storage import publish_table, read_published
from larder.tables import CORE_TABLE_NAMES, CORE_TABLES

# A set of core tables: table name to DataFrame.
Core = dict[str, DataFrame]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_core(spark: SparkSession, folder: str, names: list[str] | None = None) -> Core:
    """The core tables stored as ``<folder>/<name>.parquet``."""
    return {n: read_table(spark, folder, n) for n in (names or CORE_TABLE_NAMES)}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a table's declared columns in declared order."""
    spec = CORE_TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def publish_core(core: Core, root: str) -> Core:
    """Publish every table of ``core`` below ``root`` and return them read back.

    The tables are written by concurrent Spark jobs: each plan reads only
    its own feed columns, and small dimension writes would otherwise leave
    most of the cluster idle while they run one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(core))) as pool:
        futures = {name: pool.submit(publish_table, df, f"{root.rstrip('/')}/{name}") for name, df in core.items()}
        return {name: f.result() for name, f in futures.items()}


def read_published_core(spark: SparkSession, root: str) -> Core:
    """The current versions of the core tables published below ``root``."""
    return {name: read_published(spark, f"{root.rstrip('/')}/{name}") for name in CORE_TABLE_NAMES}

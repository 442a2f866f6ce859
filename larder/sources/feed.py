"""Reading the export feed.

The feed is a sequence of export files.  It reaches Spark either as raw
files (``scan_feed_files``), where the file path and the row position come
from Parquet metadata, or as one table that already carries them
(``read_feed_table``).  Both give the 25 data columns plus ``src_file`` and
``src_row``, and ``typed_feed`` casts them to the stored types.

"Later" always means later in (src_file, src_row) order, binary string
order on the path, never a later timestamp.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import cut_to_bigint
from larder.functions.timefns import truncate_to_seconds
from larder.tables import (
    FEED_COLUMNS,
    FEED_INTEGER_COLUMNS,
    FEED_TIMESTAMP_COLUMNS,
    SRC_FILE,
    SRC_ROW,
)


class FeedError(ValueError):
    """The feed is missing, or lacks a required column."""


def require_columns(df: DataFrame, columns: Iterable[str], where: str = "input") -> None:
    """Raise a FeedError naming the first missing column."""
    present = set(df.columns)
    for name in columns:
        if name not in present:
            raise FeedError(f"{where}: missing column {name!r}")


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """A feed table with ``src_file``, ``src_row`` and the 25 data columns."""
    df = spark.read.parquet(path)
    require_columns(df, [SRC_FILE, SRC_ROW, *FEED_COLUMNS], path)
    return df.select(SRC_FILE, SRC_ROW, *FEED_COLUMNS)


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (path, kind): the types of each file's feed columns as text, from its footer alone."""
    for batch in batches:
        kinds = []
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if content is None:
                system, name = _file_system(path)
                schema = pq.read_schema(name, filesystem=system)
            else:
                schema = pq.read_schema(pa.BufferReader(content))
            kinds.append(json.dumps({f.name: str(f.type) for f in schema if f.name in FEED_COLUMNS}, sort_keys=True))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kinds, pa.string())], names=["path", "kind"])


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path within."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1).replace("file://////", "file:///").replace("s3a:", "s3:", 1))


def export_files(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """All Parquet files at any depth below ``folder``, in path order, by the types of their columns.

    Footers are read where tasks run, in one job for all files. On a file system
    that only Spark can open, that job takes in whole files.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    try:
        found = listing.load(folder)
        first = found.select("path").first()
    except AnalysisException as exc:
        raise FeedError(f"cannot list the export folder {folder}: {exc}") from exc
    if first is None:
        raise FeedError(f"no export file below {folder}")
    try:
        _file_system(first.path)
        content = F.lit(None).cast("binary")
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, ImportError, OSError):
        content = F.col("content")
    files: dict[str, list[str]] = {}
    for row in sorted(found.select("path", content.alias("content")).mapInArrow(_footers, "path string, kind string").collect()):
        files.setdefault(row.kind, []).append(row.path)
    return files


def scan_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The typed feed of all raw export files below ``folder``.

    Each row is tagged with its file path and its 0-based position, which is
    Parquet's ``row_index`` and so counts across row groups.  Exporters do not
    agree on column types (a whole number may come as a double), so files are
    read in groups of equal types, as few as there are kinds of exporter, and
    each group is cast to the stored types.  Extra columns are ignored.  An
    empty folder, or a file lacking one of the 25 columns, is an error that
    names it.  Only the files' names and types pass through the calling process.
    """
    files = export_files(spark, folder)
    lacking = [(paths[0], name) for kind, paths in files.items() for name in FEED_COLUMNS if name not in json.loads(kind)]
    if lacking:
        path, name = min(lacking, key=lambda found: found[0])
        raise FeedError(f"{path}: missing column {name!r}")
    parts = [
        typed_feed(
            spark.read.schema(spark.read.parquet(paths[0]).select(*FEED_COLUMNS).schema)
            .parquet(*paths)
            .select(
                F.col("_metadata.file_path").alias(SRC_FILE),
                F.col("_metadata.row_index").alias(SRC_ROW),
                *FEED_COLUMNS,
            )
        )
        for paths in files.values()
    ]
    return reduce(DataFrame.unionByName, parts)


def typed_column(df: DataFrame, name: str) -> Column:
    """One feed column in its stored type, nothing filled in."""
    dtype = df.schema[name].dataType
    if name in FEED_INTEGER_COLUMNS:
        return cut_to_bigint(F.col(name), dtype).alias(name)
    if name in FEED_TIMESTAMP_COLUMNS:
        return truncate_to_seconds(F.col(name), dtype).alias(name)
    return F.col(name).cast("string").alias(name)


def typed_feed(feed: DataFrame) -> DataFrame:
    """The feed with stored types: whole-number bigints, NaN as NULL, whole seconds.

    Integers and money are cut toward zero; timestamps keep their wall
    clock and lose fractional seconds, independently of the session time
    zone; text is untouched.  No row is dropped and no default is filled.
    """
    require_columns(feed, [SRC_FILE, SRC_ROW, *FEED_COLUMNS], "feed")
    return feed.select(
        F.col(SRC_FILE).cast("string").alias(SRC_FILE),
        F.col(SRC_ROW).cast("long").alias(SRC_ROW),
        *[typed_column(feed, c) for c in FEED_COLUMNS],
    )

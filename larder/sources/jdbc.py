"""Reading and writing tables of an external relational database over JDBC.

Connection details are arguments: a JDBC URL and a dict of connection
properties (``user``, ``password``, ``driver``...).  Reads of a large table
are split into parallel key ranges, so every executor pulls its own slice
instead of one task streaming the whole table.  Writes go out in batches
from every partition.  A refresh first stages its input as Parquet in the
shared folder, so a failure while computing the new rows never leaves the
database table emptied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from larder.sources.storage import new_run_dir

# Rows fetched per round trip when reading, as the original loader did.
FETCH_SIZE = 1000
# Rows sent per batch when writing.
BATCH_SIZE = 10_000


def _props(properties: dict[str, str] | None, **extra: object) -> dict[str, str]:
    out = dict(properties or {})
    out.update({k: str(v) for k, v in extra.items()})
    return out


def key_range(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None = None):
    """``(min, max)`` of ``column`` in ``table``, computed by the database.

    The column is quoted the ANSI way, as Spark quotes the names of the
    columns it creates.
    """
    quoted = '"' + column.replace('"', '""') + '"'
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) bounds",
        properties=_props(properties),
    ).first()
    return bounds[0], bounds[1]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a whole database table.

    With ``partition_column`` (a numeric, date or timestamp key) the scan is
    split into ``num_partitions`` ranges between the column's minimum and
    maximum, read in parallel; rows outside the bounds still land in the
    first or last range, so nothing is lost.  Without it one task reads the
    table, which suits only small dimension tables.
    """
    # Database timestamps carry no zone, like the core tables' wall-clock times.
    props = _props(properties, fetchsize=FETCH_SIZE, preferTimestampNTZ="true")
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = key_range(spark, url, table, partition_column, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        spark.read.format("jdbc")
        .options(**props)
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi))
        .option("numPartitions", str(max(1, parts)))
        .load()
    )


def flatten_arrays(df: DataFrame, separator: str = ",") -> DataFrame:
    """Array columns as ``separator``-joined text, for databases without arrays."""
    cols = [
        F.array_join(F.col(f.name).cast("array<string>"), separator).alias(f.name)
        if isinstance(f.dataType, ArrayType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def bulk_append(
    df: DataFrame,
    url: str,
    table: str,
    columns: list[str] | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Append the listed columns of ``df`` to ``table``.

    NULL stays NULL and the empty string stays empty; an empty input
    writes nothing.  Each partition sends its rows in batches.
    """
    out = df.select(*columns) if columns else df
    out.write.mode("append").jdbc(url, table, properties=_props(properties, batchsize=BATCH_SIZE))


def refresh_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    stage: bool = True,
) -> DataFrame:
    """Replace every row of ``table`` with ``df``, keeping its definition.

    The database table is truncated rather than dropped, so its keys,
    defaults and grants survive.  With ``stage`` the new rows are first
    written as Parquet below the shared folder and the truncate only
    happens once they are complete; the staged copy is returned.
    """
    spark = df.sparkSession
    if stage:
        path = new_run_dir(spark, f"jdbc-stage-{table.replace('.', '_')}")
        df.write.parquet(path)
        df = spark.read.parquet(path)
    df.write.mode("overwrite").option("truncate", "true").jdbc(
        url, table, properties=_props(properties, batchsize=BATCH_SIZE)
    )
    return df

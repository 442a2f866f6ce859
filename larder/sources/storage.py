"""Where jobs keep their tables, and how a table is replaced safely.

A published table is a folder of versions.  Each refresh writes a complete
new version next to the old ones; readers take the newest version whose
write committed (Spark's ``_SUCCESS`` marker).  A refresh that fails half
way therefore leaves the previous rows readable, and no existing path is
ever deleted or overwritten.

Jobs that need scratch or output space take it below the shared folder the
cluster names in ``spark.checkpoint.dir``, never on a machine-local disk.
"""

from __future__ import annotations

import datetime as _dt
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.tables import TableSpec

VERSION_PREFIX, ADDED_PREFIX = "v-", "added-to-"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error if unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the shared folder, if it is not set yet."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = shared_dir(spark)
    spark.sparkContext.setCheckpointDir(path)
    return path


def _stamp() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/larder/{label}-{_stamp()}"


def tables_dir(spark: SparkSession, data_dir: str) -> str:
    """The lasting folder of the tables that jobs build from one data folder."""
    name = data_dir.rstrip("/").rsplit("/", 1)[-1]
    return f"{shared_dir(spark)}/larder/tables/{name}-{zlib.crc32(data_dir.rstrip('/').encode()):08x}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def folder_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders right below ``root``, in order; none if it doesn't exist."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jroot) if s.isDirectory())


def list_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed versions of a published table, oldest first."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    names = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    return [f"{root.rstrip('/')}/{n}" for n in sorted(names)]


def publish_table(df: DataFrame, root: str, number: int | None = None) -> DataFrame:
    """Write ``df`` as a new version of the table at ``root`` and return it, read back.

    The version becomes current only once its write has committed, so a
    failure anywhere in computing ``df`` keeps the previous version
    current.  Reading back cuts the lineage of the computation.  Where all
    versions are given a ``number``, the highest is current, whatever the
    clocks of their writers say.
    """
    order = "" if number is None else f"{number:08d}-"
    path = f"{root.rstrip('/')}/{VERSION_PREFIX}{order}{_stamp()}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The current (newest committed) version of a published table, with the rows added to it."""
    versions = list_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version of the table at {root}")
    return spark.read.parquet(versions[-1], *list_versions(spark, _added_to(versions[-1])))


def _added_to(version: str) -> str:
    """The folder of the rows added to a version, each insert a committed folder of its own."""
    root, name = version.rsplit("/", 1)
    return f"{root}/{ADDED_PREFIX}{name}"


def create_table(spark: SparkSession, spec: TableSpec, root: str) -> None:
    """Create the declared table at ``root``, empty, unless it already exists."""
    if not list_versions(spark, root):
        publish_table(spark.createDataFrame([], spec.schema), root)


def insert_rows(rows: DataFrame, spec: TableSpec, root: str) -> DataFrame:
    """Append ``rows`` to the declared table at ``root`` and return the whole table.

    Columns that ``rows`` lacks take their declared default, or NULL without
    one.  Rows that break a required column, or whose key the table already
    holds, are left out, so inserting the same rows again changes nothing.
    Of new rows that share a key, the least by its values enters.  All rows of
    an insert become visible at once, when its write has committed; one that
    fails leaves the table as it was.
    """
    spark = rows.sparkSession
    create_table(spark, spec, root)
    stored = read_published(spark, root)
    filled = rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(spec.defaults.get(f.name))).cast(f.dataType).alias(f.name)
            for f in spec.schema.fields
        ]
    )
    new = filled.dropna(subset=list(spec.required)).join(stored.select(*spec.key), list(spec.key), "left_anti")
    once = new.groupBy(*spec.key).agg(F.min(F.struct(*spec.columns)).alias("_row")).select("_row.*")
    publish_table(once, _added_to(list_versions(spark, root)[-1]))
    return read_published(spark, root)


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a path that must not exist yet and return it, read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)

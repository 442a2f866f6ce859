"""Loading export files in steps that survive a stop at any point.

A load keeps, below its own folder, a manifest with one row per step: the
last file the step applied and the folder of the core tables it left.  A
step loads the next files onto the current core tables, publishes the
resulting tables in a folder of its own, and only then publishes a new
manifest version, which is the commit.  A stop before the commit leaves an
unreferenced folder that no reader ever sees; the next run starts again
from the last committed manifest, so every file is applied exactly once.

Files apply in path order, so all files up to the last applied one are
done.  Applying a contiguous run of files in one step equals applying them
one by one (``larder.operators.load``), so a step may take any number.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.load import load_feed
from larder.sources.core import Core, publish_core, read_published_core
from larder.sources.storage import list_versions, publish_table
from larder.tables import SRC_FILE

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "step int, last_file string, core_dir string, last_batch long"


@dataclass(frozen=True)
class LoadState:
    """The committed state of a resumable load.

    Its last file, each step's folder, oldest first, and for a load that is fed
    by a stream the last micro-batch taken in.
    """

    last_file: str | None = None
    step_dirs: tuple[str, ...] = ()
    last_batch: int = -1

    @property
    def core_dir(self) -> str | None:
        return self.step_dirs[-1] if self.step_dirs else None


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    versions = list_versions(spark, f"{root}/{MANIFEST}")
    return spark.read.parquet(versions[-1]) if versions else spark.createDataFrame([], MANIFEST_SCHEMA)


def committed_state(spark: SparkSession, root: str) -> LoadState:
    """The last committed state of the load at ``root`` (one row per step reaches the driver)."""
    steps = _manifest(spark, root).orderBy("step").collect()
    if not steps:
        return LoadState()
    # A step without rows to apply names the folder of the one before.
    dirs = dict.fromkeys(r.core_dir for r in steps if r.core_dir is not None)
    return LoadState(steps[-1].last_file, tuple(dirs), steps[-1].last_batch)


def current_core(spark: SparkSession, root: str, base: Core) -> Core:
    """The core tables of the last committed step, or ``base`` before the first."""
    state = committed_state(spark, root)
    return base if state.core_dir is None else read_published_core(spark, state.core_dir)


def pending_rows(feed: DataFrame, state: LoadState, files: int | None = None) -> DataFrame:
    """Rows of the files not applied yet, or of the next ``files`` of them."""
    rows = feed if state.last_file is None else feed.where(F.col(SRC_FILE) > state.last_file)
    if files is None:
        return rows
    last = rows.select(SRC_FILE).distinct().orderBy(SRC_FILE).limit(files).agg(F.max(SRC_FILE)).first()[0]
    return rows.where(F.col(SRC_FILE) <= F.lit(last))


def commit_step(
    spark: SparkSession, root: str, rows: DataFrame, write: Callable[[str], None], last_batch: int = -1
) -> LoadState:
    """Run one step over ``rows``: ``write(step_dir)`` stores its tables, then the manifest commits.

    All files of ``rows`` must come after the last applied one.  Until the
    manifest version is published, nothing the step wrote is visible.  A step
    without rows is committed only to record a new ``last_batch``.
    """
    state = committed_state(spark, root)
    first, last = rows.agg(F.min(SRC_FILE), F.max(SRC_FILE)).first()
    if last is None and last_batch <= state.last_batch:
        return state
    if None not in (first, state.last_file) and first.encode() <= state.last_file.encode():
        raise ValueError(f"{first} is not after the last applied file {state.last_file}")
    manifest = _manifest(spark, root)
    step = manifest.count() + 1
    if last is None:
        last, step_dir = state.last_file, state.core_dir
    else:
        # A folder of its own per attempt: what a stopped attempt left is never mixed in.
        step_dir = f"{root}/step-{step:06d}-{uuid.uuid4().hex[:8]}"
        write(step_dir)
    manifest = manifest.union(spark.createDataFrame([(step, last, step_dir, last_batch)], MANIFEST_SCHEMA))
    publish_table(manifest.coalesce(1), f"{root}/{MANIFEST}", number=step)
    return committed_state(spark, root)


def resume_load(
    spark: SparkSession, feed: DataFrame, root: str, base: Core, files_per_step: int | None = None, max_files: int | None = None
) -> LoadState:
    """Apply the pending files in steps of ``files_per_step`` (default: all at once).

    ``max_files`` stops after that many files in this run, as a scheduled
    stop would.  Returns the committed state.
    """
    state = committed_state(spark, root)
    while max_files is None or max_files > 0:
        files = min((n for n in (files_per_step, max_files) if n is not None), default=None)
        rows, current = pending_rows(feed, state, files), current_core(spark, root, base)
        after = commit_step(spark, root, rows, lambda step_dir: publish_core(load_feed(rows, current), step_dir))
        if after == state:
            break
        state = after
        if max_files is not None:
            max_files -= files
    return state

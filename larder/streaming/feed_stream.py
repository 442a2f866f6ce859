"""Structured Streaming over arriving export files.

Export files land in a folder (or one table holding many files) and are
read with Spark's file stream.  Each micro-batch is stored as it arrives, in
a folder of its own, since it may hold only part of an export file.  Once the
stream has taken in all that is available, the rows of the micro-batches not
applied yet are applied in path order, in one step that commits through the
manifest of ``larder.plans.resumable``; older ones are never opened again.  A
run that stops half way leaves its rows stored, and the next run on the same
folder goes on from there.  Rows that arrive for a file already applied, or
for one before it, come too late: they are set aside for ``late_rows``.

Per-file semantics that Spark's built-in watermark cannot express (a
watermark that moves between files of one micro-batch) are computed
exactly inside the handler from small per-file summaries.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.text import split_delivery_address
from larder.functions.timefns import wall_clock
from larder.operators.load import load_feed, table_row_counts
from larder.plans.changes import incremental_orders_mart, touched_orders
from larder.plans.marts import mart_orders
from larder.plans.resumable import LoadState, commit_step, committed_state, current_core
from larder.sources.core import Core, publish_core, read_published_core
from larder.sources.feed import typed_feed
from larder.sources.storage import folder_names, list_versions, publish_table, read_published
from larder.tables import SRC_FILE, SRC_ROW

# A handler gets the rows of the new files and the committed state, and writes
# its tables below the step folder it is given.
Handler = Callable[[DataFrame, LoadState, str], None]


def feed_source(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of export rows from a folder of files, or from one Parquet file.

    A single file is read through a glob of its own name, since the file
    stream lists folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    target = path if not path.rstrip("/").endswith(".parquet") else path.rstrip("/")[:-1] + "[t]"
    return reader.parquet(target)


def run_file_stream(spark: SparkSession, source: DataFrame, root: str, handler: Handler) -> LoadState:
    """Take in all that ``source`` has, then apply the new files in one committed step."""

    def land(rows: DataFrame, batch: int) -> None:
        # A micro-batch that a stopped run wrote is written again; readers take the newest version.
        publish_table(rows, f"{root}/landed/{batch:012d}")

    query = (
        source.writeStream.foreachBatch(land)
        .option("checkpointLocation", f"{root}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state = committed_state(spark, root)
    new = [name for name in folder_names(spark, f"{root}/landed") if int(name) > state.last_batch]
    if not new:
        return state
    rows = spark.read.parquet(*(list_versions(spark, f"{root}/landed/{name}")[-1] for name in new))
    if state.last_file is not None:
        publish_table(rows.where(F.col(SRC_FILE) <= state.last_file), f"{root}/late/{new[-1]}")
        rows = rows.where(F.col(SRC_FILE) > state.last_file)
    return commit_step(spark, root, rows, lambda step_dir: handler(rows, state, step_dir), int(new[-1]))


def late_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """Rows that arrived too late for the stream at ``root`` to apply, or None before its second step."""
    steps = [f"{root}/late/{name}" for name in folder_names(spark, f"{root}/late")]
    return spark.read.parquet(*(list_versions(spark, step)[-1] for step in steps)) if steps else None


# --- keeping the core tables current -------------------------------------------


def load_handler(spark: SparkSession, root: str, base: Core) -> Handler:
    """Apply a batch's files onto the current core tables."""

    def handle(rows: DataFrame, state: LoadState, step_dir: str) -> None:
        publish_core(load_feed(typed_feed(rows), current_core(spark, root, base)), step_dir)

    return handle


def stream_load_feed(spark: SparkSession, source_path: str, base: Core, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Load arriving files continuously; returns the row counts of the current core tables."""
    state = run_file_stream(spark, feed_source(spark, source_path, files_per_trigger), root, load_handler(spark, root, base))
    tables = base if state.core_dir is None else read_published_core(spark, state.core_dir)
    return table_row_counts(tables)


def mart_handler(spark: SparkSession, root: str, base: Core) -> Handler:
    """Apply a batch and bring the orders mart up to date for the orders it touched."""

    def handle(rows: DataFrame, state: LoadState, step_dir: str) -> None:
        before = current_core(spark, root, base)
        if state.core_dir is None:
            stored = mart_orders(
                before["order_headers"], before["order_lines"], before["catalog"], before["courier_assignments"], before["shops"]
            )
        else:
            stored = read_published(spark, f"{state.core_dir}/mart_orders")
        feed = typed_feed(rows)
        after = publish_core(load_feed(feed, before), step_dir)
        touched = publish_table(touched_orders(feed, before, after), f"{step_dir}/touched")
        publish_table(incremental_orders_mart(stored, touched, after), f"{step_dir}/mart_orders")

    return handle


def stream_orders_mart(spark: SparkSession, source_path: str, base: Core, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Keep the orders mart current while files arrive; returns the mart after the last file."""
    state = run_file_stream(spark, feed_source(spark, source_path, files_per_trigger), root, mart_handler(spark, root, base))
    if state.core_dir is None:
        return mart_orders(base["order_headers"], base["order_lines"], base["catalog"], base["courier_assignments"], base["shops"])
    return read_published(spark, f"{state.core_dir}/mart_orders")


# --- hourly orders per city with a per-file watermark ------------------------------

LATENESS = _dt.timedelta(hours=24)


def file_clocks(rows: DataFrame, clock: _dt.datetime | None) -> DataFrame:
    """(src_file, before, clock): the latest created_at of all earlier files, and with the file's own.

    The window orders one row per new file; ``clock`` stands for the files of earlier steps.
    """
    latest = rows.groupBy(SRC_FILE).agg(F.max("created_at").alias("_latest"))
    before = F.max("_latest").over(Window.orderBy(SRC_FILE).rowsBetween(Window.unboundedPreceding, -1))
    if clock is not None:
        before = F.greatest(before, wall_clock(clock))
    return latest.select(SRC_FILE, before.alias("before"), F.greatest(before, "_latest").alias("clock"))


def hour_start(ts):
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_handler(spark: SparkSession, root: str) -> Handler:
    """Count distinct orders per (hour, city), dropping rows under their file's watermark.

    Open windows keep their (window, city, order) state; a window whose end
    is at or below the watermark can receive no more rows, so its count is
    final and its state is dropped.
    """

    def handle(rows: DataFrame, state: LoadState, step_dir: str) -> None:
        if state.core_dir is None:
            clock = None
            open_w = spark.createDataFrame([], "window_start timestamp_ntz, city string, order_id long")
            closed = spark.createDataFrame([], "window_start timestamp_ntz, city string, orders long")
        else:
            clock = read_published(spark, f"{state.core_dir}/clock").first()[0]
            open_w = read_published(spark, f"{state.core_dir}/open_windows")
            closed = read_published(spark, f"{state.core_dir}/closed_windows")
        city, _ = split_delivery_address(F.col("address_text"))
        raw_events = rows.where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull()).select(
            SRC_FILE, SRC_ROW, F.col("created_at").alias("_event_time"), "order_id", city.alias("city")
        )
        kept = raw_events.join(file_clocks(rows, clock), SRC_FILE, "left").where(
            F.col("before").isNull() | (F.col("_event_time") >= F.col("before") - F.lit(LATENESS))
        )
        fresh = kept.select(hour_start(F.col("_event_time")).alias("window_start"), "city", "order_id")
        merged = open_w.unionByName(fresh).distinct()
        clock = max((t for t in (clock, rows.agg(F.max("created_at")).first()[0]) if t is not None), default=None)
        watermark = None if clock is None else clock - LATENESS
        if watermark is None:
            done = F.lit(False)
        else:
            done = (F.col("window_start") + F.expr("INTERVAL 1 HOUR")) <= wall_clock(watermark)
        newly_closed = merged.where(done).groupBy("window_start", "city").agg(F.count(F.lit(1)).alias("orders"))
        publish_table(merged.where(~done), f"{step_dir}/open_windows")
        publish_table(closed.unionByName(newly_closed), f"{step_dir}/closed_windows")
        publish_table(spark.createDataFrame([(clock,)], "clock timestamp_ntz"), f"{step_dir}/clock")

    return handle


def stream_hourly_city_orders(spark: SparkSession, source_path: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Orders per delivery city in hourly event-time windows; rows over a day late are dropped."""
    state = run_file_stream(spark, feed_source(spark, source_path, files_per_trigger), root, hourly_handler(spark, root))
    if state.core_dir is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, city string, orders long")
    open_w = read_published(spark, f"{state.core_dir}/open_windows")
    closed = read_published(spark, f"{state.core_dir}/closed_windows")
    still_open = open_w.groupBy("window_start", "city").agg(F.count(F.lit(1)).alias("orders"))
    return closed.unionByName(still_open)

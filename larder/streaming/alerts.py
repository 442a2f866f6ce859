"""Streams that watch the feed: late cancellations, overdue orders and first-seen rows.

All run on ``larder.streaming.feed_stream.run_file_stream``, so every
file is handled once, in path order, and state survives a stop.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.timefns import hours_between, wall_clock
from larder.operators.asof import asof_join
from larder.operators.dealing import dealt
from larder.plans.resumable import LoadState
from larder.sources.storage import list_versions, publish_table, read_published
from larder.streaming.feed_stream import LATENESS, Handler, feed_source, file_clocks, run_file_stream
from larder.tables import FEED_COLUMNS, SRC_FILE, SRC_ROW

ALERTS_SCHEMA = "order_id long, alert_file string, canceled_at timestamp_ntz, first_delivered_at timestamp_ntz, hours_after double"
WATCH_SCHEMA = "order_id long, first_delivered_at timestamp_ntz, alerted boolean"


def late_cancellation_handler(spark: SparkSession) -> Handler:
    """Alert once per order when a file cancels an order delivered as of that file.

    State per order: the earliest delivery seen and whether it alerted.
    Within a batch, each order's few (order, file) summaries are ordered
    by a window per order, so files of one batch apply in path order.
    """

    def handle(rows: DataFrame, state: LoadState, step_dir: str) -> None:
        if state.core_dir is None:
            watch = spark.createDataFrame([], WATCH_SCHEMA)
            alerts = spark.createDataFrame([], ALERTS_SCHEMA)
        else:
            watch = read_published(spark, f"{state.core_dir}/watch")
            alerts = read_published(spark, f"{state.core_dir}/alerts")
        per_file = rows.where(F.col("order_id").isNotNull()).groupBy("order_id", SRC_FILE).agg(
            F.min("delivered_at").alias("_delivered"), F.max("canceled_at").alias("_canceled")
        )
        rows_w = per_file.join(watch, "order_id", "left")
        w = Window.partitionBy("order_id").orderBy(SRC_FILE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        tagged = rows_w.withColumn("_seen", F.least(F.min("_delivered").over(w), F.col("first_delivered_at")))
        candidates = tagged.where(
            F.col("_canceled").isNotNull() & F.col("_seen").isNotNull() & ~F.coalesce(F.col("alerted"), F.lit(False))
        )
        first = candidates.groupBy("order_id").agg(F.min(F.struct(SRC_FILE, "_canceled", "_seen")).alias("_a"))
        new_alerts = first.select(
            "order_id",
            F.col("_a").getField(SRC_FILE).alias("alert_file"),
            F.col("_a").getField("_canceled").alias("canceled_at"),
            F.col("_a").getField("_seen").alias("first_delivered_at"),
        ).withColumn("hours_after", hours_between(F.col("canceled_at"), F.col("first_delivered_at")))
        merged = (
            watch.unionByName(per_file.select("order_id", F.col("_delivered").alias("first_delivered_at"), F.lit(False).alias("alerted")))
            .unionByName(new_alerts.select("order_id", F.lit(None).cast("timestamp_ntz").alias("first_delivered_at"), F.lit(True).alias("alerted")))
            .groupBy("order_id")
            .agg(F.min("first_delivered_at").alias("first_delivered_at"), F.max("alerted").alias("alerted"))
        )
        publish_table(merged, f"{step_dir}/watch")
        publish_table(alerts.unionByName(new_alerts), f"{step_dir}/alerts")

    return handle


def stream_late_cancellations(spark: SparkSession, source_path: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """One alert per order canceled after it was delivered, in stream order."""
    state = run_file_stream(spark, feed_source(spark, source_path, files_per_trigger), root, late_cancellation_handler(spark))
    if state.core_dir is None:
        return spark.createDataFrame([], ALERTS_SCHEMA)
    return read_published(spark, f"{state.core_dir}/alerts")


def dedup_handler(spark: SparkSession) -> Handler:
    """Pass a row only the first time its content appears, within the batch or before.

    Every step stores only the rows it passed; the content seen so far is
    the union of the committed steps' passed rows, joined NULL-safely on
    all 25 columns (Spark plans ``<=>`` keys as an equi-join).  Few rows are
    copies, so they are dealt out by content before they are sorted, to tasks
    of bounded size.
    """

    def handle(rows: DataFrame, state: LoadState, step_dir: str) -> None:
        first = dealt(rows, rows.count(), *FEED_COLUMNS).groupBy(*FEED_COLUMNS).agg(F.min(F.struct(SRC_FILE, SRC_ROW)).alias("_first"))
        candidates = first.select(
            F.col("_first").getField(SRC_FILE).alias(SRC_FILE), F.col("_first").getField(SRC_ROW).alias(SRC_ROW), *FEED_COLUMNS
        )
        earlier = passed_so_far(spark, state)
        if earlier is not None:
            cond = None
            for c in FEED_COLUMNS:
                e = candidates[c].eqNullSafe(earlier[c])
                cond = e if cond is None else cond & e
            candidates = candidates.join(earlier, cond, "left_anti")
        publish_table(candidates, f"{step_dir}/passed")

    return handle


def passed_so_far(spark: SparkSession, state: LoadState) -> DataFrame | None:
    """The rows passed by every committed step, or None before the first."""
    if state.core_dir is None:
        return None
    return spark.read.parquet(*(list_versions(spark, f"{d}/passed")[-1] for d in state.step_dirs))


def stream_dedup_feed(spark: SparkSession, source_path: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """(src_file, src_row) of every row passed downstream: the first row of each content group."""
    state = run_file_stream(spark, feed_source(spark, source_path, files_per_trigger), root, dedup_handler(spark))
    passed = passed_so_far(spark, state)
    if passed is None:
        return spark.createDataFrame([], f"{SRC_FILE} string, {SRC_ROW} long")
    return passed.select(SRC_FILE, SRC_ROW)


OVERDUE_SCHEMA = "order_id long, alert_file string, due_at timestamp_ntz"
OPEN_ORDERS_SCHEMA = "order_id long, created_at timestamp_ntz, ended_at timestamp_ntz, latest timestamp_ntz, alerted boolean"


def overdue_handler(spark: SparkSession, patience: _dt.timedelta, lateness: _dt.timedelta) -> Handler:
    """Alert once per order that the first clock past its due time finds neither delivered nor canceled.

    An order's state changes only with the files that restate it, while the
    clock moves with every file. So each state is held against the first file
    whose clock passes its due time, found by an as-of join, and alerts if
    that file comes before the order's next one. An order's state is kept
    while the clock leaves room for further rows of it.
    """

    def handle(rows: DataFrame, state: LoadState, step_dir: str) -> None:
        if state.core_dir is None:
            clock, open_orders = None, spark.createDataFrame([], OPEN_ORDERS_SCHEMA)
        else:
            clock = read_published(spark, f"{state.core_dir}/clocks").agg(F.max("clock")).first()[0]
            open_orders = read_published(spark, f"{state.core_dir}/open_orders")
        clocks = publish_table(file_clocks(rows, clock), f"{step_dir}/clocks")
        in_time = F.col("before").isNull() | (F.col("created_at") >= F.col("before") - F.lit(lateness))
        restated = (
            rows.where("order_id is not null and created_at is not null")
            .join(clocks, SRC_FILE)
            .where(in_time)
            .groupBy("order_id", SRC_FILE)
            .agg(
                F.min("created_at").alias("created_at"),
                F.min(F.least("delivered_at", "canceled_at")).alias("ended_at"),
                F.max("created_at").alias("latest"),
                F.lit(False).alias("alerted"),
            )
        )
        # What earlier steps know of an order stands before its first new file.
        states = open_orders.withColumn(SRC_FILE, F.lit("")).unionByName(restated)
        by_file = Window.partitionBy("order_id").orderBy(SRC_FILE)
        so_far = by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        states = states.select(
            "order_id",
            SRC_FILE,
            F.lead(SRC_FILE).over(by_file).alias("next_file"),
            (F.min("created_at").over(so_far) + F.lit(patience)).alias("due_at"),
            F.min("ended_at").over(so_far).alias("ended_at"),
            F.max("latest").over(so_far).alias("latest"),
            F.max("alerted").over(so_far).alias("alerted"),
        )
        waiting = states.where("not alerted and (ended_at is null or ended_at > due_at)")
        # The clock leaves a span of time behind with each file that moves it; the first one, all before.
        first = clocks.agg(F.min(SRC_FILE)).first()[0]
        passed = clocks.select(
            F.col(SRC_FILE).alias("_passing"),
            F.when(F.col(SRC_FILE) > F.lit(first), F.col("before")).alias("_from"),
            F.col("clock").alias("_until"),
        ).where("_until is not null")
        alert_file = F.greatest(SRC_FILE, "_passing")
        overdue = (
            asof_join(waiting, passed, [], "due_at", "_from", "_until")
            .where(F.col("next_file").isNull() | (alert_file < F.col("next_file")))
            .groupBy("order_id")
            .agg(F.min(F.struct(alert_file.alias("alert_file"), "due_at")).alias("_first"))
            .select("order_id", "_first.*")
        )
        alerts = publish_table(overdue, f"{step_dir}/alerts")
        # A row counts if it was created at most `lateness` before the clock.
        newest = clocks.agg(F.max("clock")).first()[0]
        kept = states.where("next_file is null").join(alerts.select("order_id", F.lit(True).alias("_new")), "order_id", "left")
        if newest is not None:
            kept = kept.where(F.col("latest") >= wall_clock(newest - lateness))
        kept = kept.select(
            "order_id", (F.col("due_at") - F.lit(patience)).alias("created_at"), "ended_at", "latest", F.coalesce("_new", "alerted").alias("alerted")
        )
        publish_table(kept, f"{step_dir}/open_orders")

    return handle


def stream_overdue_orders(
    spark: SparkSession,
    source_path: str,
    root: str,
    files_per_trigger: int | None = None,
    patience: _dt.timedelta = _dt.timedelta(minutes=90),
    lateness: _dt.timedelta = LATENESS,
) -> DataFrame:
    """One alert per order that was neither handed over nor canceled within ``patience`` of being placed.

    The clock after a file is the latest created_at of it and all earlier
    files. Rows created more than ``lateness`` before the clock after the previous file
    don't count, so the rows of an order must agree on created_at to within that.
    An alert names the first file as of which the order is overdue; later rows
    never take it back. How many files a step takes makes no difference.
    """
    source = feed_source(spark, source_path, files_per_trigger)
    state = run_file_stream(spark, source, root, overdue_handler(spark, patience, lateness))
    if not state.step_dirs:
        return spark.createDataFrame([], OVERDUE_SCHEMA)
    return spark.read.parquet(*(list_versions(spark, f"{d}/alerts")[-1] for d in state.step_dirs))

"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads ``<folder>/<table>.parquet`` for the tables it needs, builds
its plan with the library's operators and returns the result DataFrame.
Jobs whose duty is to store tables (the load, the marts) publish them as
new versions below the shared folder named by ``spark.checkpoint.dir`` and
return the result read back, so the previous version stays readable until
the new one is complete.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.timefns import calendar_parts, wall_clock
from larder.operators import checks as C
from larder.operators import load as L
from larder.plans import active_users as AU
from larder.plans import baskets as BK
from larder.plans import changes as CH
from larder.plans import deliveries as D
from larder.plans import demand_periods as DP
from larder.plans import estimates as ES
from larder.plans import feed_audit as FA
from larder.plans import graphs as G
from larder.plans import habits as H
from larder.plans import marts as M
from larder.plans import models as ML
from larder.plans import operations as O
from larder.plans import privacy as PV
from larder.plans import quarantine as Q
from larder.plans import repricing as RP
from larder.plans import resumable as R
from larder.plans import sales as SA
from larder.plans import streets as ST
from larder.plans import validity as V
from larder.streaming import alerts as SAL
from larder.streaming import feed_stream as FS
from larder.sources import jdbc as JD
from larder.sources.core import Core, publish_core, read_core, read_published_core, read_table
from larder.sources.feed import read_feed_table, scan_feed_files
from larder.sources.feed import typed_feed as _typed_feed
from larder.sources.storage import create_table, insert_rows, new_run_dir, publish_table, read_published, tables_dir
from larder.tables import CORE_TABLES, MART_TABLES, SRC_FILE


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed feed of ``<data_dir>/feed_rows.parquet``."""
    return _typed_feed(read_feed_table(spark, f"{data_dir.rstrip('/')}/feed_rows.parquet"))


def core(spark: SparkSession, data_dir: str) -> Core:
    """The seven core tables as given in ``data_dir``."""
    return read_core(spark, data_dir)


def loaded_core(spark: SparkSession, data_dir: str, label: str = "core") -> Core:
    """Apply the whole feed onto the given core tables and publish the result."""
    tables = L.load_feed(feed(spark, data_dir), core(spark, data_dir))
    return publish_core(tables, new_run_dir(spark, label))


def _orders_mart_of(tables: Core) -> DataFrame:
    return M.mart_orders(
        tables["order_headers"], tables["order_lines"], tables["catalog"], tables["courier_assignments"], tables["shops"]
    )


def _items_mart_of(tables: Core) -> DataFrame:
    return M.mart_items(tables["order_lines"], tables["order_headers"], tables["catalog"], tables["shops"])


def orders_mart_over_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders mart over the core tables as given, not published."""
    return _orders_mart_of(read_core(spark, data_dir, ["order_headers", "order_lines", "catalog", "courier_assignments", "shops"]))


def items_mart_over_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items mart over the core tables as given, not published."""
    return _items_mart_of(read_core(spark, data_dir, ["order_headers", "order_lines", "catalog", "shops"]))


# --- the feed ---------------------------------------------------------------


def typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row in its stored types; nothing filled or dropped."""
    return feed(spark, data_dir)


# --- the load ---------------------------------------------------------------


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.load_users(feed(spark, data_dir), read_table(spark, data_dir, "app_users"))


def load_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.load_couriers(feed(spark, data_dir), read_table(spark, data_dir, "couriers"))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.load_catalog(feed(spark, data_dir), read_table(spark, data_dir, "catalog"))


def load_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.load_shops(feed(spark, data_dir), read_table(spark, data_dir, "shops"))


def load_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.load_order_headers(feed(spark, data_dir), read_table(spark, data_dir, "order_headers"))


def load_courier_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.load_courier_assignments(feed(spark, data_dir), read_table(spark, data_dir, "courier_assignments"))


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.load_order_lines(feed(spark, data_dir), read_table(spark, data_dir, "order_lines"))


def load_core_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every export file onto the core tables, publish them, and count their rows."""
    return L.table_row_counts(loaded_core(spark, data_dir))


def core_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the seven core tables as given."""
    return L.table_row_counts(core(spark, data_dir))


# --- the marts --------------------------------------------------------------


def build_orders_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the orders mart from the given core tables and replace the current one."""
    mart = orders_mart_over_given(spark, data_dir)
    return publish_table(mart, f"{tables_dir(spark, data_dir)}/mart_orders")


def build_items_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the items mart from the given core tables and replace the current one."""
    mart = items_mart_over_given(spark, data_dir)
    return publish_table(mart, f"{tables_dir(spark, data_dir)}/mart_items")


def orders_mart_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run: load the feed, publish the core tables, then the orders mart."""
    run = f"{tables_dir(spark, data_dir)}/daily"
    tables = publish_core(L.load_feed(feed(spark, data_dir), core(spark, data_dir)), f"{run}/core")
    return publish_table(_orders_mart_of(tables), f"{run}/mart_orders")


def items_mart_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, publish the core tables, then the items mart."""
    run = f"{tables_dir(spark, data_dir)}/daily"
    tables = publish_core(L.load_feed(feed(spark, data_dir), core(spark, data_dir)), f"{run}/core")
    return publish_table(_items_mart_of(tables), f"{run}/mart_items")


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed exactly as exported (before typing)."""
    return read_feed_table(spark, f"{data_dir.rstrip('/')}/feed_rows.parquet")


def lazy_loaded_core(spark: SparkSession, data_dir: str) -> Core:
    """The core tables after the whole feed, as plans (nothing written)."""
    return L.load_feed(feed(spark, data_dir), core(spark, data_dir))


def nightly_run(spark: SparkSession, exports: str, root: str, core: Core | None = None) -> DataFrame:
    """Load a folder of raw export files and rebuild both marts in their lasting place.

    ``root`` holds the nine declared tables, created where absent; readers
    find each under its own name there.  The files are applied to ``core``,
    by default the tables that the last run left.  A run that fails before a
    table is complete leaves that table's old rows current.  Returns each
    table's row count and its number of NULL values.
    """
    specs = CORE_TABLES | MART_TABLES
    for name, spec in specs.items():
        create_table(spark, spec, f"{root}/{name}")
    new_rows = scan_feed_files(spark, exports)
    tables = publish_core(L.load_feed(new_rows, core or read_published_core(spark, root)), root)
    publish_table(_orders_mart_of(tables), f"{root}/mart_orders")
    publish_table(_items_mart_of(tables), f"{root}/mart_items")
    return C.table_profile({name: read_published(spark, f"{root}/{name}") for name in specs})


def register_new_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Enter the feed's new orders in the orders mart at once, with default measures until the next rebuild.

    ``root`` is the mart's folder; without it a new one is made.  Orders that
    the mart already holds keep their rows.
    """
    given = read_table(spark, data_dir, "order_headers").select("order_id")
    new = load_order_headers(spark, data_dir).join(given, "order_id", "left_anti")
    stores = load_shops(spark, data_dir).select("store_id", "store_name")
    rows = new.join(stores, "store_id").select(
        "order_id",
        *calendar_parts(F.col("created_at"), "order"),
        F.col("delivery_city").alias("city"),
        "store_name",
        "store_id",
        "user_id",
    )
    mart = insert_rows(rows, MART_TABLES["mart_orders"], root or f"{new_run_dir(spark, 'register')}/mart_orders")
    return mart.join(given, "order_id", "left_anti").select(*MART_TABLES["mart_orders"].columns)


def restated_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store days already reported whose orders, revenue or profit change with the new exports."""
    return RP.restated_store_days(orders_mart_over_given(spark, data_dir), _orders_mart_of(loaded_core(spark, data_dir)))


def revenue_as_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's revenue at first recorded prices, and how far later price changes moved it."""
    return RP.revenue_as_ordered(feed(spark, data_dir), core(spark, data_dir), loaded_core(spark, data_dir))


def sales_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each item sold at each of its prices, every order at the price valid when it was placed."""
    prices = RP.listed_prices(feed(spark, data_dir), read_table(spark, data_dir, "catalog"))
    return RP.sales_by_price(prices, load_order_headers(spark, data_dir), load_order_lines(spark, data_dir))


# --- analyses over the marts ------------------------------------------------


def daily_city_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.daily_city_kpis(orders_mart_over_given(spark, data_dir))


def store_monthly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.store_monthly_pnl(orders_mart_over_given(spark, data_dir))


def top_items_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.top_items_by_city_month(items_mart_over_given(spark, data_dir))


def category_turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.category_turnover_rollup(items_mart_over_given(spark, data_dir))


def turnover_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_core(spark, data_dir, ["order_lines", "order_headers", "catalog", "shops"])
    return SA.turnover_cube(t["order_lines"], t["order_headers"], t["catalog"], t["shops"])


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.user_order_summary(
        read_table(spark, data_dir, "app_users"), read_table(spark, data_dir, "order_headers"), orders_mart_over_given(spark, data_dir)
    )


def store_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.store_month_to_date(orders_mart_over_given(spark, data_dir))


def store_profit_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.store_profit_rank(orders_mart_over_given(spark, data_dir), read_table(spark, data_dir, "shops"))


def top_users_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.top_users_per_store(orders_mart_over_given(spark, data_dir))


def store_item_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.store_item_rolling_7d(items_mart_over_given(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.mart_reconciliation(orders_mart_over_given(spark, data_dir), items_mart_over_given(spark, data_dir))


def items_mart_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.items_mart_key_clashes(items_mart_over_given(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.rfm_scores(orders_mart_over_given(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.weekly_cohort_retention(read_table(spark, data_dir, "order_headers"))


# --- operations over the core tables ----------------------------------------


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def courier_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.courier_daily_performance(*_t(spark, data_dir, "courier_assignments", "order_headers"))


def delivery_duration_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.delivery_duration_by_city(*_t(spark, data_dir, "order_headers", "courier_assignments"))


def cancellation_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.cancellation_reason_breakdown(*_t(spark, data_dir, "order_headers"))


def payment_mix_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.payment_mix_pivot(*_t(spark, data_dir, "order_headers"))


def order_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_funnel_daily(*_t(spark, data_dir, "order_headers", "courier_assignments"))


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.stage_durations(*_t(spark, data_dir, "order_headers", "courier_assignments"))


def order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_anomalies(*_t(spark, data_dir, "order_headers", "courier_assignments", "order_lines"))


def store_city_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.store_city_mismatch(*_t(spark, data_dir, "order_headers", "shops"))


def hourly_demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.hourly_demand_heatmap(*_t(spark, data_dir, "order_headers"))


def courier_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.courier_shifts(*_t(spark, data_dir, "courier_assignments"))


def peak_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most deliveries under way at one moment, per store and day."""
    return O.peak_deliveries(*_t(spark, data_dir, "order_headers", "courier_assignments"))


def courier_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that shared time with others of the same courier: shared trips and doubtful records."""
    return D.courier_overlaps(*_t(spark, data_dir, "order_headers", "courier_assignments"))


def street_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every street spelling of the delivery addresses and its correct form."""
    return ST.street_corrections(*_t(spark, data_dir, "order_headers"))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active per store on each day and in the 7 and 28 days up to it.

    Each day's summary is stored in the lasting folder of the tables, where
    ``active_users_between`` answers any other range of days.
    """
    sketches = AU.daily_user_sketches(load_order_headers(spark, data_dir))
    return AU.rolling_active_users(publish_table(sketches, f"{tables_dir(spark, data_dir)}/daily_users"))


def replacement_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.replacement_pairs(*_t(spark, data_dir, "order_lines", "order_headers"))


def item_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.item_fill_rate(*_t(spark, data_dir, "order_lines", "catalog"))


def order_replacement_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_replacement_flags(*_t(spark, data_dir, "order_headers", "order_lines"))


def number_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.number_order_lines(*_t(spark, data_dir, "order_lines"))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.city_name_variants(*_t(spark, data_dir, "order_headers", "shops"))


# --- audits of the feed -----------------------------------------------------


def feed_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.feed_file_profile(raw_feed(spark, data_dir))


def duplicate_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.duplicate_feed_rows(raw_feed(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.resent_files(raw_feed(spark, data_dir))


def order_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.order_restatements(feed(spark, data_dir), read_table(spark, data_dir, "order_headers"))


def split_store_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.split_store_addresses(raw_feed(spark, data_dir))


def split_delivery_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.split_delivery_addresses(raw_feed(spark, data_dir))


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.item_price_history(feed(spark, data_dir))


def user_phone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.user_phone_history(feed(spark, data_dir))


def shared_phone_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.shared_phone_users(read_table(spark, data_dir, "app_users"), feed(spark, data_dir))


def check_numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.check_numeric_range(raw_feed(spark, data_dir))


# --- integrity after the load -----------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_core_not_null(loaded_core(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_core_primary_keys(loaded_core(spark, data_dir))


def check_line_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_unique(lazy_loaded_core(spark, data_dir)["order_lines"]).select(
        "order_id", "item_id", "item_discount", "item_replaced_id", "occurrences"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_core_foreign_keys(loaded_core(spark, data_dir))


# Orders canceled before this moment are the default set to delete.
CASCADE_CANCELED_BEFORE = _dt.datetime(2026, 3, 10)


def cascade_delete_orders(spark: SparkSession, data_dir: str, order_ids: DataFrame | None = None) -> DataFrame:
    """Delete orders (default: canceled before 2026-03-10) with their children; count what remains."""
    tables = read_core(spark, data_dir, ["order_headers", "courier_assignments", "order_lines"])
    if order_ids is None:
        order_ids = tables["order_headers"].where(F.col("canceled_at") < wall_clock(CASCADE_CANCELED_BEFORE)).select("order_id")
    remaining = C.cascade_delete(tables, order_ids)
    run = new_run_dir(spark, "cascade")
    written = {n: publish_table(remaining[n], f"{run}/{n}") for n in tables}
    parts = [
        written[n].agg(F.count(F.lit(1)).alias("remaining_rows")).select(F.lit(n).alias("table_name"), "remaining_rows")
        for n in ("order_headers", "courier_assignments", "order_lines")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Couriers without a delivery since this moment count as departed.
DEPARTED_SINCE = _dt.datetime(2026, 3, 15, 21)
DISCONTINUED_CATEGORY = "Household"


def cascade_delete_items_couriers(
    spark: SparkSession, data_dir: str, item_ids: DataFrame | None = None, driver_ids: DataFrame | None = None
) -> DataFrame:
    """Delete discontinued items and departed couriers with the rows that name them; count both sides.

    The default items are those of the household category, the default
    couriers those without a delivery since ``DEPARTED_SINCE``.
    """
    tables = read_core(spark, data_dir, ["catalog", "order_lines", "couriers", "courier_assignments"])
    if item_ids is None:
        item_ids = tables["catalog"].where(F.col("item_category") == DISCONTINUED_CATEGORY)
    if driver_ids is None:
        active = tables["courier_assignments"].where(F.col("delivered_at") >= wall_clock(DEPARTED_SINCE))
        driver_ids = tables["couriers"].join(active.select("driver_id"), "driver_id", "left_anti")
    remaining = C.cascade_delete_couriers(C.cascade_delete_items(tables, item_ids), driver_ids)
    run = new_run_dir(spark, "cascade")
    written = {n: publish_table(remaining[n], f"{run}/{n}") for n in tables}
    counts = [
        rows.select(F.lit(n).alias("table_name"), F.lit(kept).alias("_kept"))
        for n in tables
        for kept, rows in ((False, tables[n]), (True, written[n]))
    ]
    left = F.count_if(F.col("_kept"))
    return (
        reduce(DataFrame.unionByName, counts)
        .groupBy("table_name")
        .agg((F.count_if(~F.col("_kept")) - left).alias("deleted_rows"), left.alias("remaining_rows"))
    )


def check_mart_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart values too large for their declared type, and how close the largest comes."""
    t = read_core(spark, data_dir, ["order_headers", "order_lines", "catalog", "courier_assignments", "shops"])
    orders = M.exact_orders(t["order_headers"], t["order_lines"], t["catalog"], t["courier_assignments"], t["shops"])
    items = M.exact_items(t["order_lines"], t["order_headers"], t["catalog"], t["shops"])
    checked = ["turnover", "revenue", "expenses", "profit"]
    return C.check_declared_range(orders.select(*checked), MART_TABLES["mart_orders"]).unionByName(
        C.check_declared_range(items, MART_TABLES["mart_items"])
    )


def core_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    before = core(spark, data_dir)
    return CH.core_snapshot_diff(before, L.load_feed(feed(spark, data_dir), before))


def incremental_orders_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep an orders mart current after a load by recomputing only touched orders."""
    run = new_run_dir(spark, "incremental")
    before = core(spark, data_dir)
    stored = publish_table(_orders_mart_of(before), f"{run}/mart_orders")
    f = feed(spark, data_dir)
    after = publish_core(L.load_feed(f, before), f"{run}/core")
    touched = publish_table(CH.touched_orders(f, before, after), f"{run}/touched")
    updated = CH.incremental_orders_mart(stored, touched, after)
    return publish_table(updated, f"{run}/mart_orders")


# --- all-or-nothing and resumable loads ---------------------------------------


def load_valid_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files in path order up to the first one breaking a constraint; report each file's fate.

    The violations (file, constraint, detail) and the core tables left by
    the loaded files are published next to each other.
    """
    run = new_run_dir(spark, "valid-prefix")
    f, base = feed(spark, data_dir), core(spark, data_dir)
    violations = publish_table(V.file_violations(raw_feed(spark, data_dir), f, base), f"{run}/violations")
    failing = V.first_failing_file(violations)
    loaded = f if failing is None else f.where(F.col(SRC_FILE) < F.lit(failing))
    publish_core(L.load_feed(loaded, base), f"{run}/core")
    return V.file_fates(f, failing)


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load what is sound of every export; count the rows of the core tables and those set aside.

    The core tables and the rows set aside, each with what is wrong in its order, are published side by side.
    """
    run, base = new_run_dir(spark, "quarantine"), core(spark, data_dir)
    sound, faulty = Q.split_faulty(raw_feed(spark, data_dir), base["catalog"], lambda rows: publish_table(rows, f"{run}/checked"))
    aside = publish_table(faulty, f"{run}/quarantine")
    loaded = publish_core(L.load_feed(_typed_feed(sound), base), f"{run}/core")
    set_aside = aside.agg(F.count("*").alias("row_count")).select(F.lit("quarantine").alias("table_name"), "row_count")
    return L.table_row_counts(loaded).unionByName(set_aside)


# Users without an order since this moment are forgotten by default.
FORGET_INACTIVE_SINCE = _dt.datetime(2026, 3, 9)


def forget_users(spark: SparkSession, data_dir: str, users: DataFrame | None = None) -> DataFrame:
    """Erase phones and streets of ``users`` (default: those inactive since 2026-03-09); count changed rows per table."""
    app_users, headers = _t(spark, data_dir, "app_users", "order_headers")
    if users is None:
        active = headers.where(F.col("created_at") >= wall_clock(FORGET_INACTIVE_SINCE)).select("user_id")
        users = app_users.join(active, "user_id", "left_anti").select("user_id")
    run, counts = new_run_dir(spark, "forget"), []
    for name, rows in PV.forget_users(raw_feed(spark, data_dir), app_users, headers, users).items():
        written = publish_table(rows, f"{run}/{name}")
        counts.append(written.agg(F.count("*").alias("row_count"), F.count_if(PV.CHANGED).alias("changed_rows")).withColumn("table_name", F.lit(name)))
    return reduce(DataFrame.unionByName, counts).select("table_name", "row_count", "changed_rows")


def resumable_load(spark: SparkSession, data_dir: str, root: str, files_per_step: int | None = None, max_files: int | None = None) -> DataFrame:
    """Load the files that the load at ``root`` has not applied yet; row counts of its core tables.

    A call may stop anywhere, or after ``max_files``; the next one with the
    same ``root`` goes on after the last step that was committed.
    """
    base = core(spark, data_dir)
    R.resume_load(spark, feed(spark, data_dir), root, base, files_per_step, max_files)
    return L.table_row_counts(R.current_core(spark, root, base))


def restart_load_after_stop(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Load the first ``k`` files (default: half of them), stop, and load the rest in a second run."""
    root = new_run_dir(spark, "restart")
    if k is None:
        k = feed(spark, data_dir).select(SRC_FILE).distinct().count() // 2
    resumable_load(spark, data_dir, root, max_files=k)
    return resumable_load(spark, data_dir, root)


# --- streams ----------------------------------------------------------------
#
# ``root`` is the folder that holds a stream's state; a second call with the
# same one goes on where the first ended. Without it a call starts afresh.


def _feed_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/feed_rows.parquet"


def stream_load_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the feed as a stream of arriving files; core row counts after the last file."""
    return FS.stream_load_feed(spark, _feed_path(data_dir), core(spark, data_dir), root or new_run_dir(spark, "stream-load"))


def stream_orders_mart(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the orders mart current while the feed streams in."""
    return FS.stream_orders_mart(spark, _feed_path(data_dir), core(spark, data_dir), root or new_run_dir(spark, "stream-mart"))


def stream_hourly_city_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return FS.stream_hourly_city_orders(spark, _feed_path(data_dir), root or new_run_dir(spark, "stream-hourly"))


def stream_late_cancellations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return SAL.stream_late_cancellations(spark, _feed_path(data_dir), root or new_run_dir(spark, "stream-alerts"))


def stream_overdue_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One alert per order neither handed over nor canceled within 90 minutes."""
    return SAL.stream_overdue_orders(spark, _feed_path(data_dir), root or new_run_dir(spark, "stream-overdue"))


def stream_dedup_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return SAL.stream_dedup_feed(spark, _feed_path(data_dir), root or new_run_dir(spark, "stream-dedup"))


def approx_distinct_users_by_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ES.approx_distinct_users_by_city_day(*_t(spark, data_dir, "order_headers"))


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ES.approx_delivery_quantiles(*_t(spark, data_dir, "order_headers", "courier_assignments"))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ES.approx_top_items(*_t(spark, data_dir, "order_lines"))


def stratified_order_sample(spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    return ES.stratified_order_sample(*_t(spark, data_dir, "order_headers"), fraction=fraction, seed=seed)


def item_pair_counts(spark: SparkSession, data_dir: str, min_orders: int = BK.DEFAULT_MIN_ORDERS) -> DataFrame:
    return BK.item_pair_counts(*_t(spark, data_dir, "order_lines"), min_orders=min_orders)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = BK.DEFAULT_MIN_SUPPORT) -> DataFrame:
    return BK.frequent_itemsets(*_t(spark, data_dir, "order_lines"), min_support=min_support)


def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = BK.DEFAULT_MIN_SUPPORT,
    min_confidence: float = BK.DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    itemsets = BK.frequent_itemsets(*_t(spark, data_dir, "order_lines"), min_support=min_support)
    return BK.association_rules(itemsets, min_confidence=min_confidence)


def item_copurchase_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.item_copurchase_pagerank(*_t(spark, data_dir, "order_lines"))


def courier_store_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.courier_store_components(*_t(spark, data_dir, "courier_assignments", "order_headers", "shops"))


# --- learned models ---------------------------------------------------------------


def user_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Users clustered by recency, frequency and spend from the orders mart."""
    return ML.user_segments(orders_mart_over_given(spark, data_dir), k=k)


def store_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day order forecast per shop, from the loaded order headers before the forecast week."""
    return ML.store_demand_forecast(load_order_headers(spark, data_dir), read_table(spark, data_dir, "shops"))


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-sample cancellation probability of the newest orders."""
    return ML.cancellation_risk_model(*_t(spark, data_dir, "order_headers", "order_lines", "app_users"))


def delivery_eta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-sample delivery minutes of the newest deliveries."""
    return ML.delivery_eta_model(*_t(spark, data_dir, "order_headers", "order_lines", "courier_assignments"))


def user_item_recommendations(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Top items per user from their own past baskets and those of similar users."""
    return ML.user_item_recommendations(*_t(spark, data_dir, "order_lines", "order_headers"), top_n=top_n)


def archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The closed orders of earlier weeks and their lines, with ``order_id`` as their key."""
    orders, lines = _t(spark, data_dir, "past_orders", "past_lines")
    return orders.withColumnRenamed("past_order_id", "order_id"), lines.withColumnRenamed("past_order_id", "order_id")


def archive_cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation probability of the newest archived orders, learned from the habits in older ones."""
    orders, lines = archive(spark, data_dir)
    return ML.cancellation_risk_model(orders, lines, orders.select("user_id"), penalty=0.01)


def archive_delivery_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery minutes of the newest archived orders, learned from older ones."""
    orders, lines = archive(spark, data_dir)
    return ML.delivery_eta_model(orders, lines, orders.select("order_id", "delivered_at"))


def archive_next_items(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """The items that each archived user is most likely to buy next."""
    orders, lines = archive(spark, data_dir)
    return ML.user_item_recommendations(lines, orders, top_n=top_n)


def purchase_sequences(spark: SparkSession, data_dir: str, min_support: float = 0.2) -> DataFrame:
    """Which categories archived users buy after which others."""
    purchases = H.category_purchases(*archive(spark, data_dir), read_table(spark, data_dir, "catalog"))
    return H.purchase_sequences(purchases, min_support)


def reorder_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long archived users waited before ordering again, by how their order went."""
    return H.reorder_survival(archive(spark, data_dir)[0])


def store_demand_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady demand in each store's archived orders."""
    return DP.store_demand_periods(archive(spark, data_dir)[0])


# --- relational database ------------------------------------------------------------


# Core tables read for the marts, with the key each is split on for a parallel read.
JDBC_READ_KEYS = {
    "order_headers": "order_id",
    "order_lines": "order_id",
    "courier_assignments": "order_id",
    "catalog": "item_id",
    "shops": "store_id",
}


def marts_over_jdbc(
    spark: SparkSession, url: str, properties: dict[str, str] | None = None, num_partitions: int | None = None
) -> DataFrame:
    """Read the core tables from a database, rebuild both marts and write them back.

    Each core table is read in ``num_partitions`` parallel key ranges; the
    marts replace the rows of ``mart_orders`` and ``mart_items`` (array
    columns as comma-joined text).  Returns the orders mart as written.
    """
    tables = {
        name: JD.read_jdbc(spark, url, name, properties, partition_column=key, num_partitions=num_partitions)
        for name, key in JDBC_READ_KEYS.items()
    }
    orders = JD.refresh_table(JD.flatten_arrays(_orders_mart_of(tables)), url, "mart_orders", properties)
    JD.refresh_table(JD.flatten_arrays(_items_mart_of(tables)), url, "mart_items", properties)
    return orders

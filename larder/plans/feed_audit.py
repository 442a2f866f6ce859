"""Audits of the export feed: file profiles, copies, resends, restatements, histories.

Content comparisons use all 25 data columns with NULL equal to NULL and NaN
equal to NaN, which is how Spark groups and compares with ``<=>``.  The
raw feed (before typing) is compared, so values are taken as exported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import outside_int32
from larder.functions.text import phone_digits, split_delivery_address, split_store_address
from larder.tables import FEED_COLUMNS, FEED_INTEGER_COLUMNS, SRC_FILE, SRC_ROW


def _is_header() -> Column:
    return F.col("order_id").isNotNull() & F.col("user_id").isNotNull() & F.col("store_id").isNotNull()


def feed_file_profile(raw_feed: DataFrame) -> DataFrame:
    """Per export file: rows, orders, header orders, rows without order, in-file repeats, created_at range.

    One aggregation by (file, content) counts copies, the next one sums them
    up by order, and the last by file; no distinct counts multiply the rows.
    Contents are told apart by 128 bits, so that not all 25 columns are held and moved.
    """
    rows = raw_feed.select(SRC_FILE, "order_id", "created_at", _is_header().alias("_is_header"), *content_digest())
    groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    orders = groups.groupBy(SRC_FILE, "order_id").agg(
        F.sum("_copies").alias("_rows"),
        F.bool_or("_is_header").alias("_header"),
        F.sum(F.col("_copies") - 1).alias("_repeated"),
        F.min("created_at").alias("_first"),
        F.max("created_at").alias("_last"),
    )
    return orders.groupBy(SRC_FILE).agg(
        F.sum("_rows").alias("rows"),
        F.count("order_id").alias("orders"),
        F.count_if("_header").alias("header_orders"),
        F.coalesce(F.sum(F.when(F.col("order_id").isNull(), F.col("_rows"))), F.lit(0)).alias("rows_without_order"),
        F.sum("_repeated").alias("repeated_rows"),
        F.min("_first").alias("min_created_at"),
        F.max("_last").alias("max_created_at"),
    )


def content_digest() -> tuple[Column, Column]:
    """Two 64-bit hashes of a feed row's content.

    Spark's hash passes over NULLs, so which columns are NULL is hashed as well.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in FEED_COLUMNS])
    return F.xxhash64(nulls, *FEED_COLUMNS).alias("_content"), F.xxhash64(F.lit(1), *reversed(FEED_COLUMNS), nulls).alias("_content2")


def duplicate_feed_rows(raw_feed: DataFrame) -> DataFrame:
    """Groups of feed rows with equal content, with the position of each group's first row.

    Contents are told apart by 128 bits, so only these and the rows' positions
    are shuffled, not all 25 columns.  A single content group may be huge; the
    aggregation is partial, so each map task forwards one row per group.
    """
    rows = raw_feed.select(SRC_FILE, SRC_ROW, *content_digest())
    files = rows.groupBy("_content", "_content2", SRC_FILE).agg(
        F.count(F.lit(1)).alias("_n"), F.min(SRC_ROW).alias("_first_row")
    )
    groups = files.groupBy("_content", "_content2").agg(
        F.min(F.struct(SRC_FILE, "_first_row")).alias("_first"),
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("files"),
    )
    return groups.where(F.col("copies") > 1).select(
        F.col("_first").getField(SRC_FILE).alias("first_file"),
        F.col("_first").getField("_first_row").alias("first_row"),
        "copies",
        "files",
    )


def resent_files(raw_feed: DataFrame) -> DataFrame:
    """Pairs of export files with identical content, row for row in position order.

    Candidates share a row count and two order-sensitive fingerprints; each
    candidate pair is then confirmed exactly by joining its rows position
    by position, so a fingerprint collision can never report a false pair.
    """
    pos = F.row_number().over(Window.partitionBy(SRC_FILE).orderBy(SRC_ROW))
    rows = raw_feed.withColumn("_pos", pos)
    fp = rows.groupBy(SRC_FILE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bit_xor(F.xxhash64("_pos", *FEED_COLUMNS)).alias("_fp"),
        F.sum(F.hash("_pos", *FEED_COLUMNS).cast("long")).alias("_fp2"),
    )
    a = fp.select(F.col(SRC_FILE).alias("file_a"), "rows", "_fp", "_fp2")
    b = fp.select(F.col(SRC_FILE).alias("file_b"), "rows", "_fp", "_fp2")
    pairs = a.join(b, ["rows", "_fp", "_fp2"]).where(F.col("file_a") < F.col("file_b")).select("file_a", "file_b", "rows")
    ra = rows.select(F.col(SRC_FILE).alias("file_a"), "_pos", *[F.col(c).alias(f"a_{c}") for c in FEED_COLUMNS])
    rb = rows.select(F.col(SRC_FILE).alias("file_b"), "_pos", *[F.col(c).alias(f"b_{c}") for c in FEED_COLUMNS])
    same = None
    for c in FEED_COLUMNS:
        e = F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
        same = e if same is None else same & e
    checked = pairs.join(ra, "file_a").join(rb, ["file_b", "_pos"], "left")
    verdict = checked.groupBy("file_a", "file_b", "rows").agg(F.count_if(~F.coalesce(same, F.lit(False))).alias("_bad"))
    return verdict.where(F.col("_bad") == 0).select("file_a", "file_b", "rows")


def order_restatements(feed: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Per order in the feed: files restating it, header files, first, last and last header file."""
    per_file = feed.where(F.col("order_id").isNotNull()).groupBy("order_id", SRC_FILE).agg(
        F.max(_is_header()).alias("_hdr")
    )
    per_order = per_file.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("_hdr").alias("header_files"),
        F.min(SRC_FILE).alias("first_file"),
        F.max(SRC_FILE).alias("last_file"),
        F.max(F.when(F.col("_hdr"), F.col(SRC_FILE))).alias("last_header_file"),
    )
    core = order_headers.select("order_id", F.lit(True).alias("_core"))
    return per_order.join(core, "order_id", "left").select(
        "order_id", "files", "header_files", "first_file", "last_file", "last_header_file",
        F.coalesce(F.col("_core"), F.lit(False)).alias("in_core"),
    )


def split_store_addresses(raw_feed: DataFrame) -> DataFrame:
    """Every distinct packed store address, split into name, city and street."""
    addr = raw_feed.where(F.col("store_address").isNotNull()).select("store_address").distinct()
    name, city, street = split_store_address(F.col("store_address"))
    return addr.select("store_address", name.alias("store_name"), city.alias("store_city"), street.alias("street"))


def split_delivery_addresses(raw_feed: DataFrame) -> DataFrame:
    """Every distinct packed delivery address, split into city and the rest."""
    addr = raw_feed.where(F.col("address_text").isNotNull()).select("address_text").distinct()
    city, rest = split_delivery_address(F.col("address_text"))
    return addr.select("address_text", city.alias("delivery_city"), rest.alias("delivery_address"))


def value_runs(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Type-2 versions: maximal runs of equal ``value`` per ``key`` in feed order.

    A key's rows grow with the feed, so they are not sorted in one task:
    runs are found within each (key, file), and a small window over the
    key's per-file summaries stitches runs that continue across files.
    Equality is NULL-safe, so a NULL is its own value.
    """
    w_file = Window.partitionBy(key, SRC_FILE).orderBy(SRC_ROW)
    prev = F.lag(value).over(w_file)
    first_in_file = F.lag(SRC_ROW).over(w_file).isNull()
    change = F.when(first_in_file, 0).when(prev.eqNullSafe(F.col(value)), 0).otherwise(1)
    local = rows.withColumn("_chg", change).withColumn(
        "_local", F.sum("_chg").over(w_file.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    files = local.groupBy(key, SRC_FILE).agg(
        F.min_by(value, SRC_ROW).alias("_first_v"),
        F.max_by(value, SRC_ROW).alias("_last_v"),
        F.sum("_chg").alias("_inner"),
    )
    w_key = Window.partitionBy(key).orderBy(SRC_FILE)
    prev_last = F.lag("_last_v").over(w_key)
    is_first = F.lag(SRC_FILE).over(w_key).isNull()
    opens = F.when(is_first, 1).when(prev_last.eqNullSafe(F.col("_first_v")), 0).otherwise(1)
    files = files.withColumn("_opens", opens).withColumn(
        "_before",
        F.coalesce(F.sum(F.col("_opens") + F.col("_inner")).over(w_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    numbered = local.join(files.select(key, SRC_FILE, "_opens", "_before"), [key, SRC_FILE])
    version = (F.col("_before") + F.col("_opens") + F.col("_local")).cast("int")
    runs = numbered.groupBy(key, version.alias("version")).agg(
        F.max_by(value, F.struct(SRC_FILE, SRC_ROW)).alias(value),
        F.min(F.struct(SRC_FILE, SRC_ROW)).alias("_a"),
        F.max(F.struct(SRC_FILE, SRC_ROW)).alias("_b"),
        F.count(F.lit(1)).alias("rows"),
    )
    return runs.select(
        key, "version", value,
        F.col("_a").getField(SRC_FILE).alias("first_file"), F.col("_a").getField(SRC_ROW).alias("first_row"),
        F.col("_b").getField(SRC_FILE).alias("last_file"), F.col("_b").getField(SRC_ROW).alias("last_row"),
        "rows",
    )


def item_price_history(feed: DataFrame) -> DataFrame:
    """Per item, one version per run of equal stored price (whole roubles, 0 if missing)."""
    rows = feed.where(F.col("item_id").isNotNull()).select(
        "item_id", F.coalesce(F.col("item_price"), F.lit(0)).alias("item_price"), SRC_FILE, SRC_ROW
    )
    return value_runs(rows, "item_id", "item_price")


def user_phone_history(feed: DataFrame) -> DataFrame:
    """Per user, one version per run of equal phone text (NULL matching only NULL)."""
    rows = feed.where(F.col("user_id").isNotNull()).select("user_id", "user_phone", SRC_FILE, SRC_ROW)
    return value_runs(rows, "user_id", "user_phone")


def shared_phone_users(app_users: DataFrame, feed: DataFrame) -> DataFrame:
    """Normalised phone numbers held by more than one user."""
    phones = app_users.select("user_id", "user_phone").unionByName(
        feed.where(F.col("user_id").isNotNull() & F.col("user_phone").isNotNull()).select("user_id", "user_phone")
    )
    pairs = phones.select(phone_digits(F.col("user_phone")).alias("phone_digits"), "user_id").where(
        (F.col("phone_digits") != "") & F.col("user_id").isNotNull()
    ).distinct()
    out = pairs.groupBy("phone_digits").agg(
        F.count(F.lit(1)).alias("users"), F.sort_array(F.collect_list("user_id")).alias("user_ids")
    )
    return out.where(F.col("users") > 1)


def check_numeric_range(raw_feed: DataFrame) -> DataFrame:
    """Per integer column: feed values that do not fit a 32-bit integer once cut."""
    counts = raw_feed.agg(
        *[F.count_if(outside_int32(F.col(c), raw_feed.schema[c].dataType)).alias(c) for c in FEED_INTEGER_COLUMNS]
    )
    return counts.unpivot([], FEED_INTEGER_COLUMNS, "column_name", "violations")


__all__ = [
    "check_numeric_range",
    "duplicate_feed_rows",
    "feed_file_profile",
    "header_rows",
    "item_price_history",
    "order_restatements",
    "resent_files",
    "shared_phone_users",
    "split_delivery_addresses",
    "split_store_addresses",
    "user_phone_history",
    "value_runs",
]

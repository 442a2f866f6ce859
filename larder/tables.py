"""Declared shapes of the feed, the core tables and the marts.

One description per table (columns, types, key, required columns) drives
normalisation, merging, checks and the sinks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Position columns of the feed: the export file a row came in and its
# 0-based position in that file.  Feed order is file path, then position.
SRC_FILE = "src_file"
SRC_ROW = "src_row"

# The 25 data columns of one export row, in export order.
FEED_COLUMNS = [
    "user_id",
    "user_phone",
    "driver_id",
    "driver_phone",
    "item_id",
    "item_title",
    "item_category",
    "item_price",
    "store_id",
    "store_address",
    "order_id",
    "created_at",
    "paid_at",
    "delivery_started_at",
    "canceled_at",
    "payment_type",
    "order_cancellation_reason",
    "order_discount",
    "address_text",
    "delivered_at",
    "delivery_cost",
    "item_quantity",
    "item_canceled_quantity",
    "item_discount",
    "item_replaced_id",
]

# Feed columns stored as whole numbers (fractions cut toward zero).
FEED_INTEGER_COLUMNS = [
    "user_id",
    "driver_id",
    "item_id",
    "store_id",
    "order_id",
    "order_discount",
    "item_quantity",
    "item_canceled_quantity",
    "item_discount",
    "item_replaced_id",
    "item_price",
    "delivery_cost",
]

# Feed columns stored as wall-clock timestamps in whole seconds.
FEED_TIMESTAMP_COLUMNS = [
    "created_at",
    "paid_at",
    "delivery_started_at",
    "canceled_at",
    "delivered_at",
]

FEED_TEXT_COLUMNS = [c for c in FEED_COLUMNS if c not in FEED_INTEGER_COLUMNS and c not in FEED_TIMESTAMP_COLUMNS]

L = T.LongType()
S = T.StringType()
TS = T.TimestampNTZType()
I = T.IntegerType()

TYPED_FEED_SCHEMA = T.StructType(
    [T.StructField(SRC_FILE, S), T.StructField(SRC_ROW, L)]
    + [
        T.StructField(c, L if c in FEED_INTEGER_COLUMNS else TS if c in FEED_TIMESTAMP_COLUMNS else S)
        for c in FEED_COLUMNS
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A core or mart table: columns in declared order, key, required columns and defaults.

    A row inserted without a column takes its default; without one, NULL.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = field(default=())
    defaults: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


APP_USERS = TableSpec(
    "app_users",
    _schema(("user_id", L), ("user_phone", S)),
    ("user_id",),
    ("user_id", "user_phone"),
)
COURIERS = TableSpec(
    "couriers",
    _schema(("driver_id", L), ("driver_phone", S)),
    ("driver_id",),
    ("driver_id", "driver_phone"),
)
SHOPS = TableSpec(
    "shops",
    _schema(("store_id", L), ("store_name", S), ("store_city", S), ("store_address", S)),
    ("store_id",),
    ("store_id", "store_name", "store_city", "store_address"),
)
CATALOG = TableSpec(
    "catalog",
    _schema(("item_id", L), ("item_title", S), ("item_category", S), ("item_price", L)),
    ("item_id",),
    ("item_id", "item_title", "item_category", "item_price"),
)
ORDER_HEADERS = TableSpec(
    "order_headers",
    _schema(
        ("order_id", L),
        ("user_id", L),
        ("store_id", L),
        ("created_at", TS),
        ("paid_at", TS),
        ("delivery_started_at", TS),
        ("canceled_at", TS),
        ("payment_type", S),
        ("order_cancellation_reason", S),
        ("order_discount", L),
        ("delivery_city", S),
        ("delivery_address", S),
    ),
    ("order_id",),
    (
        "order_id",
        "user_id",
        "store_id",
        "created_at",
        "payment_type",
        "order_discount",
        "delivery_city",
        "delivery_address",
    ),
)
COURIER_ASSIGNMENTS = TableSpec(
    "courier_assignments",
    _schema(("order_id", L), ("driver_id", L), ("delivered_at", TS), ("delivery_cost", L)),
    ("order_id", "driver_id"),
    ("order_id", "driver_id", "delivery_cost"),
)
# Loaded order lines are numbered within their order (line_no) instead of a
# global serial number, so numbering needs no global sort.
ORDER_LINES = TableSpec(
    "order_lines",
    _schema(
        ("order_id", L),
        ("line_no", I),
        ("item_id", L),
        ("item_quantity", L),
        ("item_canceled_quantity", L),
        ("item_discount", L),
        ("item_replaced_id", L),
    ),
    ("order_id", "line_no"),
    ("order_id", "line_no", "item_id", "item_quantity", "item_canceled_quantity"),
)

# The natural key of an order line; a NULL part never conflicts.
LINE_NATURAL_KEY = ("order_id", "item_id", "item_discount", "item_replaced_id")

CORE_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (APP_USERS, COURIERS, SHOPS, CATALOG, ORDER_HEADERS, COURIER_ASSIGNMENTS, ORDER_LINES)
}
CORE_TABLE_NAMES = list(CORE_TABLES)

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(18, 2)

MART_ORDERS = TableSpec(
    "mart_orders",
    _schema(
        ("order_id", L),
        ("order_year", I),
        ("order_month", I),
        ("order_day", I),
        ("order_date", T.DateType()),
        ("city", S),
        ("store_name", S),
        ("store_id", L),
        ("user_id", L),
        ("turnover", MONEY),
        ("revenue", MONEY),
        ("expenses", MONEY),
        ("profit", MONEY),
        ("orders_created", I),
        ("orders_delivered", I),
        ("orders_canceled", I),
        ("orders_canceled_after_delivery", I),
        ("orders_canceled_service_error", I),
        ("courier_changed", I),
        ("driver_ids", T.ArrayType(L)),
    ),
    ("order_id",),
    ("order_id", "order_year", "order_month", "order_day", "order_date", "city", "store_name", "store_id", "user_id"),
    {
        "turnover": 0,
        "revenue": 0,
        "expenses": 0,
        "profit": 0,
        "orders_created": 1,
        "orders_delivered": 0,
        "orders_canceled": 0,
        "orders_canceled_after_delivery": 0,
        "orders_canceled_service_error": 0,
        "courier_changed": 0,
    },
)
MART_ITEMS = TableSpec(
    "mart_items",
    _schema(
        ("report_date", T.DateType()),
        ("store_id", L),
        ("item_id", L),
        ("report_year", I),
        ("report_month", I),
        ("report_day", I),
        ("city", S),
        ("store_name", S),
        ("category", S),
        ("item", S),
        ("turnover", MONEY),
        ("ordered_quantity", I),
        ("canceled_quantity", I),
        ("orders_with_item_count", I),
        ("canceled_orders_with_item_count", I),
    ),
    ("report_date", "store_id", "item_id", "city"),
    ("report_date", "store_id", "item_id", "report_year", "report_month", "report_day", "city", "store_name", "item"),
    {
        "turnover": 0,
        "ordered_quantity": 0,
        "canceled_quantity": 0,
        "orders_with_item_count": 0,
        "canceled_orders_with_item_count": 0,
    },
)

MART_TABLES: dict[str, TableSpec] = {t.name: t for t in (MART_ORDERS, MART_ITEMS)}

"""Scalar Column expressions, all built from Spark's own functions."""

from larder.functions.money import (
    apply_order_discount,
    discounted_price,
    fulfilled_quantity,
    money_sum,
    ten_thousandths_to_money,
)
from larder.functions.numbers import cut_to_bigint, outside_int32
from larder.functions.text import (
    canonical_city,
    phone_digits,
    split_delivery_address,
    split_store_address,
    strip_whitespace,
)
from larder.functions.timefns import calendar_parts, hours_between, minutes_between, seconds_between, truncate_to_seconds, wall_clock

__all__ = [
    "apply_order_discount",
    "calendar_parts",
    "canonical_city",
    "cut_to_bigint",
    "discounted_price",
    "fulfilled_quantity",
    "hours_between",
    "minutes_between",
    "seconds_between",
    "wall_clock",
    "money_sum",
    "outside_int32",
    "phone_digits",
    "split_delivery_address",
    "split_store_address",
    "strip_whitespace",
    "ten_thousandths_to_money",
    "truncate_to_seconds",
]

"""A literal, file-by-file reference implementation of the load, in plain Python.

It walks the export files in path order and, for each file, cuts the rows
into entities, upserts the parents and deletes-then-inserts the children of
orders whose header the file holds, exactly as a row-at-a-time loader
would.  Tests compare the one-plan Spark load with it on small tables.
"""

from __future__ import annotations

import math
from collections import OrderedDict

import pyarrow.parquet as pq

WS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def cut(x):
    if x is None:
        return None
    if isinstance(x, float) and (math.isnan(x) or math.isinf(x)):
        return None
    return int(x)


def secs(ts):
    return None if ts is None else ts.replace(microsecond=0)


def split_parts(value, n):
    parts = ("" if value is None else str(value)).split(",", n - 1)
    parts += [""] * (n - len(parts))
    return [p.strip() for p in parts]


INTS = [
    "user_id", "driver_id", "item_id", "store_id", "order_id", "order_discount", "item_quantity",
    "item_canceled_quantity", "item_discount", "item_replaced_id", "item_price", "delivery_cost",
]
TSS = ["created_at", "paid_at", "delivery_started_at", "canceled_at", "delivered_at"]


def typed(row: dict) -> dict:
    out = dict(row)
    for c in INTS:
        out[c] = cut(row[c])
    for c in TSS:
        out[c] = secs(row[c])
    return out


def entities(rows: list[dict]) -> dict:
    """The seven entities of one file, its rows in src_row order."""
    users, couriers, items, stores, orders, drivers = (OrderedDict() for _ in range(6))
    lines: dict = OrderedDict()
    for r in rows:
        if r["user_id"] is not None:
            users.pop(r["user_id"], None)
            users[r["user_id"]] = {"user_id": r["user_id"], "user_phone": r["user_phone"]}
        if r["driver_id"] is not None:
            couriers.pop(r["driver_id"], None)
            couriers[r["driver_id"]] = {"driver_id": r["driver_id"], "driver_phone": r["driver_phone"]}
        if r["item_id"] is not None:
            items[r["item_id"]] = {
                "item_id": r["item_id"],
                "item_title": r["item_title"],
                "item_category": r["item_category"],
                "item_price": r["item_price"] if r["item_price"] is not None else 0,
            }
        if r["store_id"] is not None:
            name, city, street = split_parts(r["store_address"], 3)
            stores[r["store_id"]] = {"store_id": r["store_id"], "store_name": name, "store_city": city, "store_address": street}
        if r["order_id"] is not None and r["user_id"] is not None and r["store_id"] is not None:
            city, addr = split_parts(r["address_text"], 2)
            orders[r["order_id"]] = {
                "order_id": r["order_id"],
                "user_id": r["user_id"],
                "store_id": r["store_id"],
                "created_at": r["created_at"],
                "paid_at": r["paid_at"],
                "delivery_started_at": r["delivery_started_at"],
                "canceled_at": r["canceled_at"],
                "payment_type": r["payment_type"] if r["payment_type"] is not None else "",
                "order_cancellation_reason": r["order_cancellation_reason"],
                "order_discount": r["order_discount"] if r["order_discount"] is not None else 0,
                "delivery_city": city,
                "delivery_address": addr,
            }
        if r["order_id"] is not None and r["driver_id"] is not None:
            drivers[(r["order_id"], r["driver_id"])] = {
                "order_id": r["order_id"],
                "driver_id": r["driver_id"],
                "delivered_at": r["delivered_at"],
                "delivery_cost": r["delivery_cost"] if r["delivery_cost"] is not None else 0,
            }
        if r["order_id"] is not None and r["item_id"] is not None:
            disc = r["item_discount"] if r["item_discount"] is not None else 0
            key = (r["order_id"], r["item_id"], disc, r["item_replaced_id"])
            q = r["item_quantity"] if r["item_quantity"] is not None else 0
            c = r["item_canceled_quantity"] if r["item_canceled_quantity"] is not None else 0
            if key in lines:
                lines[key]["item_quantity"] += q
                lines[key]["item_canceled_quantity"] += c
            else:
                lines[key] = {
                    "order_id": key[0], "item_id": key[1], "item_discount": disc, "item_replaced_id": key[3],
                    "item_quantity": q, "item_canceled_quantity": c,
                }
    return {
        "app_users": users, "couriers": couriers, "catalog": items, "shops": stores,
        "order_headers": orders, "courier_assignments": list(drivers.values()), "order_lines": list(lines.values()),
    }


PARENT_KEYS = {"app_users": "user_id", "couriers": "driver_id", "catalog": "item_id", "shops": "store_id", "order_headers": "order_id"}


def fold(feed_rows: list[dict], core: dict[str, list[dict]], files: list[str] | None = None) -> dict[str, list[dict]]:
    """Apply the files (default: all, in path order) one by one onto ``core``."""
    state = {n: {r[k]: dict(r) for r in core[n]} for n, k in PARENT_KEYS.items()}
    assignments = [dict(r) for r in core["courier_assignments"]]
    lines = []
    for r in core["order_lines"]:
        row = {k: v for k, v in r.items() if k not in ("line_id", "line_no")}
        row["_seq"] = (0, "", r.get("line_id", r.get("line_no")), 0, 0, 0)
        lines.append(row)
    by_file: dict[str, list[dict]] = {}
    for r in feed_rows:
        by_file.setdefault(r["src_file"], []).append(typed(r))
    order = sorted(by_file) if files is None else files
    for fi, f in enumerate(order):
        rows = sorted(by_file[f], key=lambda r: r["src_row"])
        ents = entities(rows)
        for n, k in PARENT_KEYS.items():
            state[n].update(ents[n])
        replaced = set(ents["order_headers"])
        assignments = [a for a in assignments if a["order_id"] not in replaced] + ents["courier_assignments"]
        lines = [x for x in lines if x["order_id"] not in replaced]
        for x in ents["order_lines"]:
            x = dict(x)
            rep = x["item_replaced_id"]
            x["_seq"] = (1, f, 0, x["item_id"], x["item_discount"], (rep is None, rep if rep is not None else 0))
            lines.append(x)
    out = {n: list(v.values()) for n, v in state.items()}
    out["courier_assignments"] = assignments
    per_order: dict = {}
    for x in lines:
        per_order.setdefault(x["order_id"], []).append(x)
    numbered = []
    for oid, xs in per_order.items():
        def key(x):
            s = x["_seq"]
            if s[0] == 0:
                return (0, "", s[2] if s[2] is not None else 0, 0, 0, (False, 0))
            return s
        for i, x in enumerate(sorted(xs, key=key), start=1):
            y = {k: v for k, v in x.items() if k != "_seq"}
            y["line_no"] = i
            numbered.append(y)
    out["order_lines"] = numbered
    return out

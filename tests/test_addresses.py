"""Packed-address splits against Python's own split and strip."""

from __future__ import annotations

import pytest

from larder import jobs
from tests import brute


def _parts(value: str, n: int) -> tuple[str, ...]:
    pieces = [p.strip() for p in value.split(",", n - 1)]
    return tuple(pieces + [""] * (n - len(pieces)))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_store_addresses_split_like_python(spark, which, request):
    folder = request.getfixturevalue(which)
    values = {r["store_address"] for r in brute.read_rows(f"{folder}/feed_rows.parquet")} - {None}
    want = {(v, *_parts(v, 3)) for v in values}
    got = {tuple(r) for r in jobs.split_store_addresses(spark, folder).select("store_address", "store_name", "store_city", "street").collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_delivery_addresses_split_like_python(spark, which, request):
    folder = request.getfixturevalue(which)
    values = {r["address_text"] for r in brute.read_rows(f"{folder}/feed_rows.parquet")} - {None}
    want = {(v, *_parts(v, 2)) for v in values}
    got = {tuple(r) for r in jobs.split_delivery_addresses(spark, folder).select("address_text", "delivery_city", "delivery_address").collect()}
    assert got == want


def test_split_edge_cases(spark):
    from larder.functions.text import split_store_address

    # Made-up addresses exercising missing parts, extra commas and Unicode white space.
    values = ["A", "A,B", "A,,C,D", " A\t, B ", "　X , Y ,Z, W"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select("v", *split_store_address(df["v"])).collect()]
    assert {g[0]: g[1:] for g in got} == {v: _parts(v, 3) for v in values}

"""Round trips through an in-process Derby database over JDBC."""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import functions as F

from larder import jobs
from larder.sources import jdbc as JD
from larder.sources.core import read_core

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _url() -> str:
    return f"jdbc:derby:memory:larder_{uuid.uuid4().hex[:8]};create=true"


def _rows(df, order):
    return Counter(tuple(r) for r in df.select(*order).collect())


def test_parallel_range_read_returns_every_row(spark):
    url = _url()
    # Keys bunched at both ends and one NULL key, so ranges are uneven.
    rows = [(i, f"v{i}") for i in list(range(0, 50)) + list(range(10_000, 10_010))] + [(None, "null key")]
    df = spark.createDataFrame(rows, "k long, v string")
    JD.bulk_append(df, url, "t", properties=DERBY)
    back = JD.read_jdbc(spark, url, "t", DERBY, partition_column="k", num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert _rows(back.toDF("k", "v"), ["k", "v"]) == _rows(df, ["k", "v"])


def test_append_keeps_null_apart_from_empty_text(spark):
    url = _url()
    df = spark.createDataFrame([(1, None), (2, ""), (3, "x")], "k long, v string")
    JD.bulk_append(df, url, "t", ["k", "v"], DERBY)
    JD.bulk_append(df.where("false"), url, "t", ["k", "v"], DERBY)
    back = JD.read_jdbc(spark, url, "t", DERBY).toDF("k", "v")
    assert {r.k: r.v for r in back.collect()} == {1: None, 2: "", 3: "x"}


def test_refresh_replaces_rows(spark):
    url = _url()
    JD.bulk_append(spark.createDataFrame([(1, "old"), (2, "old")], "k long, v string"), url, "t", properties=DERBY)
    JD.refresh_table(spark.createDataFrame([(3, "new")], "k long, v string"), url, "t", DERBY)
    back = JD.read_jdbc(spark, url, "t", DERBY).toDF("k", "v")
    assert [tuple(r) for r in back.collect()] == [(3, "new")]


def test_marts_over_jdbc_match_marts_over_parquet(spark, sf001):
    url = _url()
    for name, df in read_core(spark, sf001, list(jobs.JDBC_READ_KEYS)).items():
        JD.bulk_append(df, url, name, properties=DERBY)
    got = jobs.marts_over_jdbc(spark, url, DERBY, num_partitions=3)
    want = JD.flatten_arrays(jobs.orders_mart_over_given(spark, sf001))
    cols = want.columns
    assert got.count() == want.count() > 0
    assert _rows(got.select(*cols), cols) == _rows(want, cols)
    items = JD.read_jdbc(spark, url, "mart_items", DERBY)
    assert items.count() == jobs.items_mart_over_given(spark, sf001).count()
    assert items.agg(F.sum("turnover")).first()[0] == jobs.items_mart_over_given(spark, sf001).agg(F.sum("turnover")).first()[0]

"""Partition writes, reruns, the first load and the run log, on real folders."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from curato.plans import tables
from curato.schemas import SILVER_COLUMNS
from curato.sources.silver import read_silver
from curato.sources.sinks import write_daily_partition
from tests.data import history_df, history_row


def rows_of(df):
    return sorted(tuple(map(repr, r)) for r in df.collect())


def test_partition_replaced_alone_and_empty_clears(spark, scratch):
    rows = history_df(spark, [history_row("a", "c1", odate="20240101"), history_row("b", "c2", odate="20240102")])
    root = f"{scratch}/t"
    for day in ("20240101", "20240102"):
        write_daily_partition(rows.where(F.col("odate") == day), root, day, SILVER_COLUMNS)
    write_daily_partition(rows.where(F.col("odate") == "20240101"), root, "20240101", SILVER_COLUMNS)
    table = read_silver(spark, root)
    assert sorted(r.id for r in table.collect()) == ["a", "b"]
    write_daily_partition(rows.limit(0), root, "20240102", SILVER_COLUMNS)
    assert [r.id for r in read_silver(spark, root).collect()] == ["a"]
    files = os.listdir(f"{root}/odate=20240101")
    assert any(f.endswith(".snappy.parquet") for f in files)

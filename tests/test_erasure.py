"""Erasing customers from stored tables.  All rows are made up."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from curato.plans.erasure import erase_customers
from curato.schemas import SNAPSHOT_FIELDS
from curato.sources.silver import read_partitioned, read_silver
from tests.data import history_df, history_row

RAW = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "cpf", "odate")])


def snapshot(cpf):
    return tuple(cpf if f == "cpf" else "x" for f in SNAPSHOT_FIELDS)


def files(root, day):
    return sorted(os.listdir(f"{root}/odate={day}"))


def test_customers_go_from_rows_histories_and_raw_data(spark, scratch):
    silver, raw = f"{scratch}/silver", f"{scratch}/raw"
    history_df(spark, [
        history_row("only", "out", "20240101"),
        history_row("a", "in", "20240102", historical_data=[snapshot("in"), None, snapshot("out"), snapshot(None), snapshot("in")]),
        history_row("b", "in", "20240102", historical_data=[snapshot("out")]),
        history_row("c", "out", "20240102", historical_data=[snapshot("out")]),
        history_row("d", " out", "20240103", historical_data=None),
        history_row("d", " out", "20240103", historical_data=None),
        history_row("e", None, "20240103", historical_data=[]),
    ]).write.partitionBy("odate").parquet(silver)
    spark.createDataFrame([("1", "out", "20240101"), ("1", "out", "20240101"), ("2", None, "20240101"), ("3", "in", "20240102")], RAW).write.partitionBy("odate").parquet(raw)
    untouched = files(silver, "20240103"), files(raw, "20240102")

    def erase():
        customers = read_partitioned(spark, raw, RAW).where("id = '1'").unionByName(spark.createDataFrame([(None, None, None), (None, "out", None)], RAW))
        receipt = erase_customers(spark, customers, silver, {raw: RAW}, f"{scratch}/receipts").first()
        rows = sorted((r.id, r.historical_data and [s and s.cpf for s in r.historical_data]) for r in read_silver(spark, silver).collect())
        return (receipt.raw_rows, receipt.silver_rows, receipt.snapshots), rows

    kept = [("a", ["in", None, None, "in"]), ("b", []), ("d", None), ("d", None), ("e", [])]
    assert erase() == ((2, 2, 2), kept)
    assert erase() == ((0, 0, 0), kept)
    assert {r.id for r in read_partitioned(spark, raw, RAW).collect()} == {"2", "3"}
    assert (files(silver, "20240103"), files(raw, "20240102")) == untouched
    assert spark.read.json(f"{scratch}/receipts").count() == 2

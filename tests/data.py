"""Small invented review tables for hand-worked cases.

Every identifier, customer number and comment here is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curato.schemas import SILVER_PARTITIONED_SCHEMA, STANDARD_COLUMNS

STANDARD_DDL = ", ".join(
    f"{c} {'bigint' if c == 'votes_count' else 'string'}" for c in STANDARD_COLUMNS
)

BASE = {
    "customer_id": "1001", "age": "30", "segmento": "pf", "app": "shop_pf", "os": "Android",
    "os_version": "11.0", "country": "BR", "app_version": "1.0.0", "rating": "5.0", "votes_count": 0,
    "timestamp": "2024-01-02T10:00:00.000000", "comment": "OTIMO",
}


def batch_row(id_, cpf, **over):
    row = dict(BASE, id=id_, cpf=cpf)
    row.update(over)
    return tuple(row[c] for c in STANDARD_COLUMNS)


def history_row(id_, cpf, odate="20240101", **over):
    row = {
        "id": id_, "customer_id": "1001", "cpf": cpf, "app": "shop_pf", "rating": "5.0",
        "timestamp": "2024-01-01T09:00:00.000000", "comment": "OTIMO", "app_version": "1.0.0",
        "os_version": "11.0", "os": "Android", "segmento": "pf", "historical_data": [], "odate": odate,
    }
    row.update(over)
    return tuple(row[f.name] for f in SILVER_PARTITIONED_SCHEMA.fields)


def batch_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, STANDARD_DDL)


def history_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, SILVER_PARTITIONED_SCHEMA)


def edge_case_tables(spark: SparkSession):
    """The hand-worked cases a to i: each id has its own customer key."""
    history = history_df(spark, [
        history_row("a", "c_a", rating="3.0"),
        history_row("b", "c_b"),
        history_row("c", "c_c"),
        history_row("d", "c_d", os_version="11.0"),
        history_row("e0", "c_e", comment="OUTRO"),
    ])
    batch = batch_df(spark, [
        batch_row("a", "c_a", rating="5.0"),
        batch_row("b", "c_b", timestamp="2024-01-01T09:00:00.000000"),
        batch_row("d", "c_d", os_version=None, timestamp="2024-01-01T09:00:00.000000"),
        batch_row("e", "c_e", timestamp="2024-01-01T09:00:00.000000"),
        batch_row("f", None),
        batch_row("g", "c_g", timestamp="2024-01-02T10:00:00.000000", rating="4.0"),
        batch_row("g", "c_g", timestamp="2024-01-02T11:00:00.000000", rating="2.0"),
        batch_row("h", "c_h", rating="n/a"),
        batch_row("i", "c_i", comment=None),
    ])
    return batch, history

"""Curated history kept by customer: days replaced one by one, reopened, and used by the daily job."""

from __future__ import annotations

from curato.plans import merge, tables
from curato.sources.customer_store import CustomerStore
from tests.data import history_df, history_row


def ids(df) -> list:
    return sorted((r.odate, r.id or "") for r in df.collect())


def test_a_day_is_replaced_alone_and_the_store_reopens(spark, scratch):
    root = f"{scratch}/the customer's store"
    store = CustomerStore(spark, root, 3)
    assert store.before("20250101").count() == 0
    # Invented rows.
    days = history_df(spark, [history_row("a", "1"), history_row(None, None), history_row("b", "2", "20240102", historical_data=None), history_row("c", "1", "20240102")])
    store.add(days)
    store.add(days.where("odate = '20240102' and id = 'b'"))
    assert ids(store.before("20250101")) == [("20240101", ""), ("20240101", "a"), ("20240102", "b")]
    spark.sql(f"DROP TABLE {store.table}")
    again = CustomerStore(spark, root, 99)
    assert again.buckets == 3 and ids(again.before("20240102")) == [("20240101", ""), ("20240101", "a")]
    again.clear("20240101")
    assert ids(again.before("20250101")) == [("20240102", "b")] and again.before("20250101").first().historical_data is None
    asked = spark.createDataFrame([("2",), ("2",), (None,), ("9",)], "cpf string")
    assert ids(again.of_customers(asked, "20250101")) == [("20240102", "b")]

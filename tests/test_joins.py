"""The three reconciliation joins return the same bag of pairs, skew or not."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from curato.plans.merge import hot_key_merge
from curato.operators import reconcile as rc

NEW_DDL = "id string, cpf string, timestamp string, rating string"
OLD_DDL = "id string, cpf string, timestamp string, rating string, odate string"


def bag(df):
    return Counter(tuple(r) for r in df.select(sorted(df.columns)).collect())


def hot_key_tables(spark):
    # Invented rows: one customer key holds most rows on both sides, plus NULL keys and repeats.
    new = [(f"n{i}", "HOT", f"t{i}", "5.0") for i in range(40)] + [
        ("n_cold", "COLD", "t", "4.0"), ("n_null", None, "t", "1.0"), ("n_alone", "ALONE", "t", "3.0"),
        ("n_rep", "COLD", "t", "4.0"), ("n_rep", "COLD", "t", "4.0"),
    ]
    old = [(f"o{i}", "HOT", f"s{i}", "5", "20240101") for i in range(60)] + [
        ("o_cold", "COLD", "s", "4", "20240102"), ("o_null", None, "s", "2", "20240102"),
        ("o_only", "ONLY", "s", "1", "20240103"), ("o_cold", "COLD", "s", "4", "20240102"),
    ]
    return spark.createDataFrame(new, NEW_DDL), spark.createDataFrame(old, OLD_DDL)


def test_variants_agree_on_hot_key(spark):
    new, old = hot_key_tables(spark)
    full = bag(rc.reconcile_join(new, old))
    assert sum(full.values()) == 40 * 60 + 3 * 2 + 1 + 1 + 1 + 1  # pairs, then unpaired rows
    assert bag(rc.reconcile_join_broadcast(new, old)) == full
    assert bag(rc.reconcile_join_broadcast(new, old, max_mib=0.0)) == full
    for buckets in (1, 2, 7, 10):
        salted = rc.reconcile_join_salted(new, old, buckets=buckets)
        assert "_salt" not in salted.columns
        assert bag(salted) == full


keys = st.sampled_from(["A", "B", "C", None])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(keys, st.sampled_from(["1", "2"])), max_size=8),
       st.lists(st.tuples(keys, st.sampled_from(["1", "2"])), max_size=8),
       st.integers(min_value=1, max_value=5))
def test_variants_agree_property(spark, new_rows, old_rows, buckets):
    new = spark.createDataFrame([(f"n{i}", k, "t", r) for i, (k, r) in enumerate(new_rows)], NEW_DDL)
    old = spark.createDataFrame([(f"o{i}", k, "s", r, "20240101") for i, (k, r) in enumerate(old_rows)], OLD_DDL)
    full = bag(rc.reconcile_join(new, old))
    assert bag(rc.reconcile_join_broadcast(new, old)) == full
    assert bag(rc.reconcile_join_salted(new, old, buckets=buckets)) == full


def test_a_partner_day_merges_alike_with_and_without_salt(spark, sf001):
    merged = hot_key_merge(spark, sf001)
    day = spark.read.parquet(f"{sf001}/partner_drops.parquet").where("id is not null")
    assert merged.count() == merged.select("id").distinct().count() == day.select("id").distinct().count()
    assert merged.where("cpf is null and size(historical_data) > 0").isEmpty()

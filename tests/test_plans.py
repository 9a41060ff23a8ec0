"""Physical plans: pruning and pushdown reach the scan, broadcasts happen only when checked, no Python on the default path."""

from __future__ import annotations

from curato.operators import reconcile as rc
from curato.plans import merge, quality, tables
from curato.sources.customer_store import CustomerStore


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_filter_and_columns_reach_the_scan(spark, sf001):
    df = tables.prior_history(spark, sf001, "20240331").select("id", "cpf")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(odate), LessThan(odate,20240331)]" in plan
    assert "ReadSchema: struct<id:string,cpf:string,odate:string>" in plan


def test_day_filter_reaches_the_raw_scan(spark, sf001):
    plan = plan_of(tables.bronze_day(spark, sf001, "20240331"))
    assert "EqualTo(odate,20240331)" in plan


def test_default_merge_has_no_python(spark, sf001):
    plan = plan_of(quality.flagged_rows(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_broadcast_variant_broadcasts_history(spark, sf001):
    plan = plan_of(merge.reconcile_join_broadcast(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_salted_variant_copies_rows_of_hot_keys_only(spark):
    # Invented rows: one customer makes 12 of 15 pairs, another has many rows on one side alone.
    new = spark.createDataFrame([("hot",)] * 2 + [("cold",)] * 3 + [("alone",)] * 50, "new_cpf string")
    old = spark.createDataFrame([("hot",)] * 6 + [("cold",)], "old_cpf string")
    hot = rc.hot_keys(new, old, ["new_cpf"], ["old_cpf"], 5)
    assert [tuple(r) for r in hot.collect()] == [("hot", 4, False)]
    kept = {r._k0: r._parts for r in rc.hot_keys(new, old, ["new_cpf"], ["old_cpf"], 5, keep_left=True).collect()}
    assert kept == {"alone": 4}


def test_history_stored_by_customer_is_not_moved(spark, sf001, scratch):
    store = CustomerStore(spark, f"{scratch}/store")
    store.add(tables.prior_history(spark, sf001, "20240331", keep_odate=True).where("odate > '20240320'"))
    merged = rc.merge_with_history(tables.standardized_batch(spark, sf001, "20240331"), store.before("20240331"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan_of(merged).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    scans = [k for k, line in enumerate(lines) if store.table in line]
    assert scans
    for k in scans:
        assert "Bucketed: true" in lines[k]
        depth, above = lines[k].index("FileScan"), []
        for line in reversed(lines[:k]):
            at = len(line) - len(line.lstrip(" :+-"))
            if at < depth:
                depth, above = at, [*above, line.strip(" :+-").split(" ")[0]]
        joined = above.index("SortMergeJoin", above.index("SortMergeJoin") + 1)
        assert "Exchange" not in above[:joined]

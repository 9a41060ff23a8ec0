"""Taking customers out of review tables and out of the histories nested in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """``rows`` with ``gone``, true for rows of ``customers`` (distinct, non-NULL ``cpf``), and ``n_snapshots_gone``.

    Snapshots of these customers are taken out of every other row's
    ``historical_data``, if there is one; the others keep their order, NULL ones
    and those without a ``cpf`` included.  Histories are looked up by the
    customers they name, each such list once, so none is taken apart row by row.
    """
    columns = [F.col(c) for c in rows.columns]
    named = customers.select("cpf", F.lit(True).alias("_named"))
    if "historical_data" not in rows.columns:
        return rows.join(named, "cpf", "left").select(*columns, F.col("_named").isNotNull().alias("gone"), F.lit(0).alias("n_snapshots_gone"))

    held = F.array_distinct(F.array_compact(F.transform("historical_data", lambda s: s["cpf"])))
    rows = rows.withColumn("_held", held)
    lists = rows.select("_held").where(F.size("_held") > 0).distinct()
    hit = lists.select("_held", F.explode("_held").alias("cpf")).join(customers, "cpf").groupBy("_held").agg(F.collect_set("cpf").alias("_out"))
    left = F.when(F.col("_out").isNull(), F.col("historical_data")).otherwise(
        F.filter("historical_data", lambda s: ~F.coalesce(F.array_contains("_out", s["cpf"]), F.lit(False))))
    marked = rows.join(hit, "_held", "left").join(named, "cpf", "left").withColumn("_left", left)
    lost = F.when(F.col("_named").isNull() & F.col("_out").isNotNull(), F.size("historical_data") - F.size("_left")).otherwise(0)
    return marked.select(
        *[F.col("_left").alias(c) if c == "historical_data" else F.col(c) for c in rows.columns if c != "_held"],
        F.col("_named").isNotNull().alias("gone"), lost.alias("n_snapshots_gone"),
    )

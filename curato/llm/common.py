"""What the corpus operators share: working tables and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from curato.sources.workspace import fresh_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written as a table to the shared working folder and read back.

    Cuts the lineage, so a lost executor costs a read and not a recomputation,
    and gives the planner the real size of the table.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most `most` rows, the same ones on every run: those with the smallest hashes of `key`."""
    return rows.orderBy(F.xxhash64(F.col(key)), F.col(key)).limit(most)

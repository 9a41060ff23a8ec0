"""Curated silver kept by customer, so that the daily match reads its history where it lies.

The store is a Parquet table partitioned by load day and, within each day,
bucketed and sorted by the customer key.  A join on that key takes the history
bucket by bucket and only moves the other side.  A day is added, or replaced, by
writing its own partition; the others stay as they are.

The folder holds `rows`, the table, and `layout`, which remembers the number of
buckets.  Any session can open it: the table is registered in the session's
catalog under a name that follows from the folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.schemas import SILVER_PARTITIONED_SCHEMA, SILVER_SCHEMA

KEY = "cpf"
_OVERWRITE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def _replacing_written_partitions(spark: SparkSession) -> Iterator[None]:
    """Overwriting a table replaces only the partitions that get rows."""
    before = spark.conf.get(_OVERWRITE)
    spark.conf.set(_OVERWRITE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(_OVERWRITE, before)


class CustomerStore:
    """Curated rows by customer and load day, in folder `root`; created there if it doesn't exist yet.

    A new store gets as many buckets as the session has shuffle partitions, unless
    `buckets` says otherwise.  A bucket should fit in a task's memory.  A store with
    fewer buckets than a later session's shuffle partitions still gives the same
    rows, but Spark then moves the history after all, to use more tasks.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        try:
            self.buckets = spark.read.schema("buckets int").json(f"{self.root}/layout").first().buckets
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.createDataFrame([], SILVER_PARTITIONED_SCHEMA).write.partitionBy("odate").parquet(f"{self.root}/rows")
            spark.range(1).select(F.lit(self.buckets).alias("buckets")).write.json(f"{self.root}/layout")
        self.table = "customer_history_" + hashlib.sha256(self.root.encode()).hexdigest()[:16]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SILVER_PARTITIONED_SCHEMA.fields)
        location = f"{self.root}/rows".replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}) USING parquet PARTITIONED BY (odate) "
            f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        spark.catalog.recoverPartitions(self.table)

    def add(self, rows: DataFrame) -> None:
        """Store curated rows (the silver columns and `odate`); load days that they hold are replaced, others stay.

        A customer with very many rows is written by several tasks.
        """
        placed = rows.select(*SILVER_PARTITIONED_SCHEMA.names).hint("rebalance", self.buckets, KEY)
        with _replacing_written_partitions(self.spark):
            placed.write.insertInto(self.table, overwrite=True)

    def clear(self, day: str) -> None:
        """Empty a load day, for a run that published nothing."""
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in SILVER_SCHEMA.fields)
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.table} PARTITION (odate = '{day}') SELECT {nothing} WHERE false")

    def before(self, day: str) -> DataFrame:
        """All rows of load days before `day`, arranged by customer."""
        return self.spark.table(self.table).where(F.col("odate") < day)

    def of_customers(self, customers: DataFrame, day: str) -> DataFrame:
        """The rows before `day` of every customer that `customers` names in its key column; each row once."""
        wanted = customers.select(KEY).where(F.col(KEY).isNotNull()).distinct()
        return self.before(day).join(wanted, KEY, "left_semi").select(*SILVER_PARTITIONED_SCHEMA.names)

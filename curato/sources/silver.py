"""Reading curated silver reviews, the history of every run."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.schemas import QUARANTINE_SCHEMA, SILVER_PARTITIONED_SCHEMA, SILVER_SCHEMA


def empty_with_schema(spark: SparkSession, schema=SILVER_SCHEMA) -> DataFrame:
    """A typed empty table, for a first run or a day with no input."""
    return spark.createDataFrame([], schema)


def read_partitioned(spark: SparkSession, root: str, schema=SILVER_PARTITIONED_SCHEMA) -> DataFrame:
    """A table partitioned by ``odate`` (declared as text); a missing root reads as empty."""
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(f"{root.rstrip('/')}/odate=*")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return empty_with_schema(spark, schema)
        raise


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    return read_partitioned(spark, root, SILVER_PARTITIONED_SCHEMA)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_partitioned(spark, root, QUARANTINE_SCHEMA)


def scan_prior_snapshots(silver: DataFrame, run_date: str, keep_odate: bool = False) -> DataFrame:
    """Silver rows published strictly before ``run_date`` (yyyyMMdd text order).

    A rerun of a day therefore never sees its own output.  On a partitioned
    root the filter prunes partitions; on a flat table it is pushed to the scan.
    """
    prior = silver.where(F.col("odate") < F.lit(run_date))
    return prior if keep_odate else prior.drop("odate")

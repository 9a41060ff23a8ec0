"""Reading raw review deliveries.

Two layouts are supported:

* the bronze folder layout ``<root>/<app folder>/odate=<yyyyMMdd>/``,
  read one load day at a time with a glob, so only that day's files are
  listed and read;
* a delivery log: one table of raw rows with ``odate`` and ``file_path``
  columns, filtered on ``odate`` (the filter reaches the Parquet scan).

Either way a day's rows come out with the twelve raw columns and the
``file_path`` they were read from, and :func:`with_lineage` adds ``app`` and
``segmento`` from that path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curato.functions.paths import path_app, path_folder, path_segment
from curato.schemas import RAW_COLUMNS, RAW_SCHEMA, RAW_WITH_PATH_SCHEMA

def _in_segment(segment: str) -> Column:
    return path_folder(F.col("file_path")).endswith("_" + segment)


def scan_daily_partition(raw: DataFrame, day: str, segment: str) -> DataFrame:
    """One load day of one segment from a delivery log, raw values unchanged, repeats kept."""
    return raw.where((F.col("odate") == day) & _in_segment(segment)).select(*RAW_COLUMNS, "file_path")


def read_segment_day(spark: SparkSession, root: str, day: str, segment: str | None = None) -> tuple[DataFrame, bool]:
    """Read ``<root>/*_<segment>/odate=<day>`` from the folder layout, or every app folder's day without a segment.

    Returns ``(rows, found)``.  Only a missing path counts as "no data": the
    result is then an empty table with the raw schema.  A folder that exists
    but cannot be read, or whose columns differ from the raw schema, raises.
    """
    pattern = f"{root.rstrip('/')}/*{'_' + segment if segment else ''}/odate={day}"
    try:
        found = spark.read.option("mergeSchema", True).parquet(pattern)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], RAW_WITH_PATH_SCHEMA), False
        raise
    if set(found.columns) != set(RAW_COLUMNS):
        raise ValueError(
            f"raw files under {pattern} have columns {sorted(found.columns)}, expected {sorted(RAW_COLUMNS)}"
        )
    rows = spark.read.schema(RAW_SCHEMA).parquet(pattern).select(
        *RAW_COLUMNS, F.col("_metadata.file_path").alias("file_path")
    )
    return rows, True


def scan_optional(raw: DataFrame, day: str, segment: str) -> DataFrame:
    """A segment's load day from a delivery log with a ``found`` flag.

    A day or segment without rows yields an empty table with the same
    columns; a log whose columns or types differ from the raw schema is an error.
    """
    declared = {f.name: f.dataType for f in RAW_WITH_PATH_SCHEMA.fields} | {"odate": T.StringType()}
    found = {f.name: f.dataType for f in raw.schema.fields}
    if found != declared:
        wrong = sorted(c for c in declared.keys() | found.keys() if declared.get(c) != found.get(c))
        raise ValueError(f"delivery log differs from the raw schema in columns {wrong}")
    return scan_daily_partition(raw, day, segment).withColumn("found", F.lit(True))


def union_segments(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; sources with different column sets are an error."""
    if not frames:
        raise ValueError("no segment sources to unite")
    first = set(frames[0].columns)
    for other in frames[1:]:
        if set(other.columns) != first:
            raise ValueError(f"segment sources differ in columns: {sorted(first)} vs {sorted(other.columns)}")
    return reduce(DataFrame.unionByName, frames)


def with_lineage(rows: DataFrame, *kept: str) -> DataFrame:
    """The twelve raw columns, then ``app`` and ``segmento`` derived from ``file_path``, then the ``kept`` ones."""
    return rows.select(
        *RAW_COLUMNS,
        path_app(F.col("file_path")).alias("app"),
        path_segment(F.col("file_path")).alias("segmento"),
        *kept,
    )


def bronze_day_from_log(raw: DataFrame, day: str) -> DataFrame:
    """Every row of one load day from a delivery log, with lineage.

    Rows from folders without a segment suffix, or from outside any app
    folder, have the segment ''.  The day filter is pushed to the Parquet reader.
    """
    return with_lineage(raw.where(F.col("odate") == day).select(*RAW_COLUMNS, "file_path"))


def bronze_day_from_folders(spark: SparkSession, root: str, day: str) -> DataFrame:
    """One load day of every app folder of the bronze layout; an empty table if no folder has the day."""
    return with_lineage(read_segment_day(spark, root, day)[0])

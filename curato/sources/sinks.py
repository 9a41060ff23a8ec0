"""Writers: day partitions of silver and quarantine, and the run log.

A day is written straight into its own partition folder
``<root>/odate=<day>`` with overwrite, so exactly that partition is
replaced, every other day is left alone, an empty input still clears the
day, and writing the same rows again changes nothing.  Write errors raise.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curato.operators.standardize import conform_schema
from curato.schemas import QUARANTINE_SCHEMA, SILVER_COLUMNS

COMPRESSION = "snappy"


def partition_path(root: str, day: str) -> str:
    return f"{root.rstrip('/')}/odate={day}"


def conform_columns(df: DataFrame, columns: list[str], schema=None) -> DataFrame:
    """Select ``columns`` in order, as ``schema`` types them when given; unreadable numbers become NULL."""
    if schema is None:
        return df.select(*columns)
    return conform_schema(df, T.StructType([schema[c] for c in columns]))


def write_daily_partition(
    df: DataFrame,
    root: str,
    day: str,
    columns: list[str] | None = None,
    schema=None,
    compression: str = COMPRESSION,
) -> str:
    """Replace partition ``odate=day`` of ``root`` with ``df``'s rows; returns the partition path."""
    cols = columns or [c for c in df.columns if c != "odate"]
    out = conform_columns(df, cols, schema)
    path = partition_path(root, day)
    out.write.mode("overwrite").option("compression", compression).parquet(path)
    return path


def write_split_outputs(flagged: DataFrame, silver_root: str, quarantine_root: str, day: str,
                        observation=None, observed_columns=()) -> None:
    """Valid rows (empty ``reject_reasons``) to silver, the others with their reasons to quarantine.

    Callers persist ``flagged`` first so the merge behind it is evaluated once
    for both writes.  With an ``observation``, ``observed_columns`` (aggregate
    columns) are computed over all flagged rows during the silver write.
    """
    valid = F.size("reject_reasons") == 0
    source = flagged.observe(observation, *observed_columns) if observation is not None else flagged
    # The two writes are jobs of their own and run side by side, in the caller's job group.
    write_partition = inheritable_thread_target(flagged.sparkSession)(write_daily_partition)
    with ThreadPoolExecutor(2) as pool:
        writes = [
            pool.submit(write_partition, source.where(valid), silver_root, day, SILVER_COLUMNS),
            pool.submit(write_partition, flagged.where(~valid), quarantine_root, day,
                        SILVER_COLUMNS + ["reject_reasons"], QUARANTINE_SCHEMA),
        ]
        for write in writes:
            write.result()


def append_run_log(docs: DataFrame, root: str, kind_column: str = "kind_norm") -> None:
    """Append documents to the run log, partitioned by kind; earlier rows are never rewritten."""
    docs.write.mode("append").partitionBy(kind_column).json(root)

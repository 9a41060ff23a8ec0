"""The bronze folder layout reader agrees with the delivery log it was written from."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curato.functions.paths import path_folder
from curato.plans import tables
from curato.schemas import RAW_COLUMNS
from curato.sources.bronze import bronze_day_from_folders, bronze_day_from_log, read_segment_day

DAY = "20240331"


def bag(df):
    return sorted(tuple(map(repr, r)) for r in df.collect())


def write_layout(spark, raw, root, day=DAY, segments=("pf", "pj")):
    """Write the day's raw rows as <root>/<app folder>/odate=<day>/ files."""
    day_rows = raw.where(F.col("odate") == day).withColumn("_folder", path_folder("file_path"))
    folders = [r._folder for r in day_rows.select("_folder").distinct().collect()]
    for folder in folders:
        if folder.rsplit("_", 1)[-1] in segments:
            day_rows.where(F.col("_folder") == folder).select(*RAW_COLUMNS).write.parquet(
                f"{root}/{folder}/odate={day}")


def test_folders_read_like_the_log(spark, scratch, sf001):
    raw = tables.raw_deliveries(spark, sf001)
    write_layout(spark, raw, f"{scratch}/bronze")
    assert bag(bronze_day_from_folders(spark, f"{scratch}/bronze", DAY)) == bag(bronze_day_from_log(raw, DAY))


def test_missing_segment_is_skipped(spark, scratch, sf001):
    raw = tables.raw_deliveries(spark, sf001)
    write_layout(spark, raw, f"{scratch}/bronze", segments=("pf",))
    rows, found = read_segment_day(spark, f"{scratch}/bronze", DAY, "pj")
    assert not found and rows.count() == 0 and rows.columns == RAW_COLUMNS + ["file_path"]
    got = bronze_day_from_folders(spark, f"{scratch}/bronze", DAY)
    assert {r.segmento for r in got.collect()} == {"pf"}


def test_segment_with_other_columns_fails(spark, scratch, sf001):
    raw = tables.raw_deliveries(spark, sf001)
    write_layout(spark, raw, f"{scratch}/bronze", segments=("pf",))
    raw.where(F.col("odate") == DAY).select(*RAW_COLUMNS, F.lit(1).alias("extra")).write.parquet(
        f"{scratch}/bronze/odd_pj/odate={DAY}")
    with pytest.raises(ValueError):
        bronze_day_from_folders(spark, f"{scratch}/bronze", DAY)


def test_command_line_daily_run(spark, scratch, sf001):
    from curato.__main__ import main
    from curato.sources.silver import read_quarantine, read_silver

    write_layout(spark, tables.raw_deliveries(spark, sf001), f"{scratch}/bronze")
    args = ["daily", "--bronze", f"{scratch}/bronze", "--silver", f"{scratch}/s", "--quarantine", f"{scratch}/q",
            "--run-log", f"{scratch}/l", "--date", DAY]
    assert main(args) == 0
    day = bronze_day_from_folders(spark, f"{scratch}/bronze", DAY)
    expected = day.where(F.col("id").isNotNull()).select("id").distinct().count() + day.where(F.col("id").isNull()).count()
    total = read_silver(spark, f"{scratch}/s").count() + read_quarantine(spark, f"{scratch}/q").count()
    assert total == expected
    assert main(["daily", "--bronze", f"{scratch}/bronze", "--silver", f"{scratch}/s", "--quarantine",
                 f"{scratch}/q", "--run-log", f"{scratch}/l", "--date", "2024-03-31"]) == 1


def test_command_line_backfill(spark, scratch, sf001):
    from curato.__main__ import main

    raw = tables.raw_deliveries(spark, sf001)
    for day in ("20240330", "20240331"):
        write_layout(spark, raw, f"{scratch}/bronze", day=day)
    args = ["backfill", "--bronze", f"{scratch}/bronze", "--silver", f"{scratch}/s", "--quarantine", f"{scratch}/q",
            "--run-log", f"{scratch}/l", "--first", "20240330", "--last", "20240331"]
    assert main(args) == 0
    assert spark.read.json(f"{scratch}/l/kind_norm=success").count() == 2
    # A second backfill curates both days again; one that resumes finds nothing left to do.
    assert main(args + ["--progress", f"{scratch}/p"]) == 0
    assert spark.read.json(f"{scratch}/l/kind_norm=success").count() == 4
    assert main(args + ["--progress", f"{scratch}/p"]) == 0
    assert spark.read.json(f"{scratch}/l/kind_norm=success").count() == 4

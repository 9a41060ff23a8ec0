"""Whether the curation may replace the job that published the stored load days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curato.operators.parity import column_differences, curate_days
from curato.operators.standardize import standardize_reviews
from curato.plans import tables
from curato.sources.bronze import with_lineage


def curation_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Curate every published load day again and count, column by column, where the result differs from what is stored.

    Nothing is published: silver, quarantine and run log stay as they are.
    """
    silver = tables.silver_snapshots(spark, folder)
    deliveries = tables.raw_deliveries(spark, folder).join(silver.select("odate").distinct(), "odate", "left_semi")
    curated = curate_days(standardize_reviews(with_lineage(deliveries, "odate"), "odate"), silver)
    return column_differences(silver, curated)

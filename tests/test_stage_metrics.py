"""A measured run reports its own work and nothing else that the session does."""

from __future__ import annotations

import json

from curato.plans import tables
from curato.plans.stage_metrics import StageMeter


def test_only_the_measured_jobs_count(spark):
    spark.range(1000).count()
    spark.sparkContext.setJobGroup("callers-own", "")
    meter = StageMeter(spark)
    spark.range(0, 5000, 1, 3).write.format("noop").mode("overwrite").save()
    meter.close()
    spark.range(0, 70, 1, 7).write.format("noop").mode("overwrite").save()
    metrics = meter.metrics()
    assert (metrics["numStages"], metrics["numTasks"]) == (1, 3)
    assert spark.sparkContext.getLocalProperty("spark.jobGroup.id") == "callers-own"
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

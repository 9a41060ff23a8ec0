"""What Spark did for one run: the work of its stages, added up while the session lives."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

_GROUP = ("spark.jobGroup.id", "spark.job.description", "spark.job.interruptOnCancel")

#: Metric names of the run report, and Spark's own names for a stage's figures.
STAGE_FIGURES = {
    "numTasks": "numTasks",
    "executorRunTime": "executorRunTime",
    "executorCpuTime": "executorCpuTime",
    "jvmGCTime": "jvmGcTime",
    "recordsRead": "inputRecords",
    "bytesRead": "inputBytes",
    "recordsWritten": "outputRecords",
    "bytesWritten": "outputBytes",
    "shuffleTotalBytesRead": "shuffleReadBytes",
    "shuffleBytesWritten": "shuffleWriteBytes",
    "memoryBytesSpilled": "memoryBytesSpilled",
    "diskBytesSpilled": "diskBytesSpilled",
}


class StageMeter:
    """Measures the jobs that this thread starts from now until :meth:`close`.

    They get a job group of their own, so nothing else that the session runs
    counts.  Spark remembers the figures of the latest stages only
    (``spark.ui.retainedStages``, 1000 unless set), so read them when the run ends.
    """

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        self._before = {name: self._context.getLocalProperty(name) for name in _GROUP}
        self._group = f"measured-{uuid.uuid4().hex}"
        self._started = time.monotonic()
        self._context.setJobGroup(self._group, "measured run")

    def metrics(self) -> dict[str, int]:
        """Figures of all stages so far that ran, retried ones included; times are in milliseconds."""
        elapsed = int((time.monotonic() - self._started) * 1000)
        jvm = self._context._jsc.sc()
        # Figures arrive through a queue, a little after the job has ended.
        jvm.listenerBus().waitUntilEmpty()
        tracker, store, gateway = self._context.statusTracker(), jvm.statusStore(), self._context._gateway
        jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(self._group)]
        stages = {stage for job in jobs if job for stage in job.stageIds}
        no_status, no_quantiles = gateway.jvm.java.util.ArrayList(), gateway.new_array(gateway.jvm.double, 0)
        ran, totals = 0, dict.fromkeys(STAGE_FIGURES, 0)
        for stage in stages:
            attempts = store.stageData(stage, False, no_status, False, no_quantiles)
            attempts = [attempts.apply(k) for k in range(attempts.size())]
            attempts = [a for a in attempts if a.status().toString() != "SKIPPED"]
            ran += bool(attempts)
            for attempt in attempts:
                for name, figure in STAGE_FIGURES.items():
                    totals[name] += getattr(attempt, figure)()
        totals["executorCpuTime"] //= 1_000_000
        return {"numStages": ran, "elapsedTime": elapsed, **totals}

    def close(self) -> None:
        """Give the thread back the job group it had."""
        for name, value in self._before.items():
            self._context.setLocalProperty(name, value)

"""Curating raw deliveries read as a stream of load days.

Raw rows are read with Structured Streaming.  Each micro-batch is
standardised and stored in an arrivals table (one folder per batch id, rewritten on replay,
so a replayed batch never adds rows twice), then every load day from the
earliest day the batch touched up to the latest day seen is curated again
in ascending order with the daily job, each day's history being the silver
this job wrote for earlier days.  Late rows therefore re-curate their day
and every later day, and the final silver and quarantine tables do not
depend on arrival order.

Progress is kept per load day: after a day is curated for a batch, a marker
is written; a batch replayed after a stop skips the days it already
finished, so no day is lost or curated (and reported) twice.  Source
offsets live in the stream's own checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curato.plans.daily import OUTPUT_COLUMNS, CurationConfig, run_daily_curation
from curato.operators.standardize import standardize_reviews
from curato.schemas import RAW_WITH_PATH_SCHEMA, STANDARD_COLUMNS
from curato.sources.bronze import with_lineage
from curato.sources.silver import read_quarantine, read_silver
from curato.sources.workspace import fresh_folder

STREAM_SCHEMA = T.StructType(RAW_WITH_PATH_SCHEMA.fields + [T.StructField("odate", T.StringType())])
ARRIVALS_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "votes_count" else T.StringType()) for c in STANDARD_COLUMNS]
    + [T.StructField("odate", T.StringType()), T.StructField("batch", T.LongType())]
)
PROGRESS_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("day", T.StringType())])


@dataclass
class StreamingCuration:
    """Roots of a streaming curation: outputs, arrivals, progress markers and the stream checkpoint."""

    silver_root: str
    quarantine_root: str
    run_log_root: str
    arrivals_root: str
    progress_root: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "StreamingCuration":
        base = fresh_folder(spark, "streaming-curation")
        return cls(*(f"{base}/{name}" for name in
                     ("silver", "quarantine", "run-log", "arrivals", "progress", "checkpoint")))

    def arrivals(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(ARRIVALS_SCHEMA).parquet(self.arrivals_root)

    def done_days(self, spark: SparkSession, batch_id: int) -> set[str]:
        """Days already curated for this batch (a short list of labels)."""
        try:
            marks = spark.read.schema(PROGRESS_SCHEMA).json(self.progress_root)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return set()
        return {r["day"] for r in marks.where(F.col("batch") == batch_id).select("day").distinct().collect()}

    def mark(self, spark: SparkSession, batch_id: int, day: str) -> None:
        mark = spark.sql("SELECT 1 AS one").select(F.lit(batch_id).alias("batch"), F.lit(day).alias("day"))
        mark.write.mode("append").json(self.progress_root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrivals = standardize_reviews(with_lineage(batch.select(*STREAM_SCHEMA.names), "odate"), "odate")
        arrivals.write.mode("overwrite").partitionBy("odate").parquet(f"{self.arrivals_root}/batch={batch_id}")
        touched = batch.agg(F.min("odate").alias("lo")).first()["lo"]
        if touched is None:
            return
        arrived = self.arrivals(spark)
        days = [r["odate"] for r in arrived.where(F.col("odate") >= touched).select("odate").distinct()
                .orderBy("odate").collect()]
        cfg = CurationConfig(
            arrived.drop("batch"), self.silver_root, self.quarantine_root, self.run_log_root, standardized=True)
        done = self.done_days(spark, batch_id)
        for day in days:
            if day in done:
                continue
            run_daily_curation(spark, cfg, day, read_back=False)
            self.mark(spark, batch_id, day)

    def result(self, spark: SparkSession) -> DataFrame:
        """Every curated day: silver rows (empty reasons) and quarantine rows."""
        silver = read_silver(spark, self.silver_root).withColumn("reject_reasons", F.array().cast("array<string>"))
        return silver.select(*OUTPUT_COLUMNS).unionByName(
            read_quarantine(spark, self.quarantine_root).select(*OUTPUT_COLUMNS)
        )


def start_curation_stream(spark: SparkSession, source: str, job: StreamingCuration,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          file_pattern: str | None = None):
    """Start the stream over raw Parquet files in folder ``source``; returns the running query.

    ``file_pattern`` limits the files read to names matching a glob.
    """
    reader = spark.readStream.schema(STREAM_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", job.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_curation(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the folder's raw deliveries as a stream from an empty silver root; the final curated rows."""
    job = StreamingCuration.fresh(spark)
    query = start_curation_stream(spark, folder, job, file_pattern="review_drops.parquet")
    query.awaitTermination()
    return job.result(spark)

"""Jobs that look at curated reviews as a whole: customers, complaints and gaps in publication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.numeric import lenient_int
from curato.functions.text import normalize_text
from curato.plans import tables
from curato.plans.monitoring import latest_review_state
from curato.sources.workspace import fresh_folder

REPORTED_COLUMNS = ["customer_id", "cpf", "rating", "timestamp", "comment", "app_version", "os_version", "os"]


def publication_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews delivered on a load day but not published that day, and those published without a delivery.

    A missing review that is complete and was delivered once should have been published.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REPORTED_COLUMNS])

    def per_id(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(F.col("id").isNotNull()).groupBy("odate", "id").agg(
            F.count(F.lit(1)).alias(f"{name}_rows"), F.max(complete).alias(f"{name}_complete")
        )

    published = per_id(tables.silver_snapshots(spark, folder), "silver")
    both = per_id(tables.raw_deliveries(spark, folder), "raw").join(published, ["odate", "id"], "full")
    gaps = both.where(F.col("raw_rows").isNull() | F.col("silver_rows").isNull())
    days = published.groupBy("id").agg(F.array_sort(F.collect_set("odate")).alias("days"))
    return gaps.join(days, "id", "left").select(
        "odate", "id", F.when(F.col("silver_rows").isNull(), "missing").otherwise("unexpected").alias("status"),
        F.coalesce("raw_rows", "silver_rows").alias("n_rows"), F.coalesce("raw_complete", "silver_complete").alias("complete"),
        F.get(F.filter("days", lambda d: d > F.col("odate")), F.lit(0)).alias("published_later"),
    )


def customer_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One document per customer with the current state of all their reviews, also written as JSON for a document store."""
    fields = ["timestamp", "id", "app", "segmento", "rating", "comment"]
    documents = latest_review_state(spark, folder).groupBy("cpf").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.max("timestamp").alias("last_timestamp"), F.avg(lenient_int("rating")).alias("avg_rating"),
        F.array_sort(F.collect_list(F.struct(*fields))).alias("reviews"),
    )
    target = fresh_folder(spark, "customer-documents")
    documents.write.json(target)
    return spark.read.schema(documents.schema).json(target)


def complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Words that set an app's bad reviews apart from its good ones: in how many of each they stand, and the ratio of the shares."""
    stars = lenient_int("rating")
    reviews = latest_review_state(spark, folder).select(
        "app", (stars <= 2).alias("low"), F.array_distinct(F.regexp_extract_all(normalize_text("comment"), F.lit("[A-Z0-9]+"), F.lit(0))).alias("words")
    ).where((stars <= 2) | (stars >= 4))
    totals = reviews.groupBy("app").agg(F.count_if("low").alias("all_low"), F.count_if(~F.col("low")).alias("all_high"))
    words = reviews.select("app", "low", F.explode("words").alias("word")).groupBy("app", "word").agg(
        F.count_if("low").alias("n_low"), F.count_if(~F.col("low")).alias("n_high")
    )
    shares = words.join(totals, "app").select(
        "app", "word", "n_low", "n_high", F.try_divide("n_low", "all_low").alias("share_low"), F.try_divide("n_high", "all_high").alias("share_high")
    )
    return shares.withColumn("lift", F.try_divide("share_low", "share_high"))

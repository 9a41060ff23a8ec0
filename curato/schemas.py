"""Schemas and column roles of the review tables.

Bronze rows are raw deliveries; silver rows are curated reviews, one per
review id and load day, each carrying the earlier differing versions of
the same customer's reviews in ``historical_data``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# The twelve columns of a raw delivery, in file order.
RAW_COLUMNS = [
    "id", "customer_id", "cpf", "age", "os", "os_version", "country",
    "app_version", "rating", "votes_count", "timestamp", "comment",
]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, S) for c in RAW_COLUMNS[:8]]
    + [
        T.StructField("rating", T.DoubleType()),
        T.StructField("votes_count", T.LongType()),
        T.StructField("timestamp", S),
        T.StructField("comment", S),
    ]
)

# Raw columns plus the path each row was read from.
RAW_WITH_PATH_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("file_path", S)])

# Working columns after standardisation, in order.
STANDARD_COLUMNS = [
    "id", "cpf", "customer_id", "age", "segmento", "app", "os", "os_version",
    "country", "app_version", "rating", "votes_count", "timestamp", "comment",
]

# Fields of one nested history snapshot, in stored order.
SNAPSHOT_FIELDS = [
    "customer_id", "cpf", "app", "comment", "segmento", "rating", "timestamp",
    "app_version", "os_version", "os",
]
SNAPSHOT_TYPE = T.StructType([T.StructField(f, S) for f in SNAPSHOT_FIELDS])
HISTORY_TYPE = T.ArrayType(SNAPSHOT_TYPE)

# The silver columns as the curation publishes them (odate is the partition).
SILVER_COLUMNS = [
    "id", "customer_id", "cpf", "app", "rating", "timestamp", "comment",
    "app_version", "os_version", "os", "segmento", "historical_data",
]
SILVER_SCHEMA = T.StructType(
    [T.StructField(c, S) for c in SILVER_COLUMNS[:-1]]
    + [T.StructField("historical_data", HISTORY_TYPE)]
)
SILVER_PARTITIONED_SCHEMA = T.StructType(SILVER_SCHEMA.fields + [T.StructField("odate", S)])
QUARANTINE_SCHEMA = T.StructType(
    SILVER_PARTITIONED_SCHEMA.fields + [T.StructField("reject_reasons", T.ArrayType(S))]
)

# Silver columns without the history, the flat part of a review.
FLAT_SILVER_COLUMNS = SILVER_COLUMNS[:-1]

# Columns compared between a new review and an earlier one, and filled
# from the earlier one when the new one lacks them.
TRACKED_COLUMNS = [
    "customer_id", "cpf", "app", "comment", "rating", "timestamp",
    "app_version", "os_version", "os",
]

# Columns whose NULLs the null check reports.
CRITICAL_COLUMNS = ["customer_id", "cpf", "rating", "app", "timestamp", "comment"]

# Columns that must all be present for a curated row to be published.
REQUIRED_COLUMNS = [
    "customer_id", "cpf", "rating", "app", "timestamp", "comment",
    "app_version", "os", "os_version",
]

# Order in which ties between versions of a review are broken after the
# timestamp: the remaining flat silver columns in column order.
TIE_BREAK_COLUMNS = [c for c in FLAT_SILVER_COLUMNS if c != "timestamp"]

# Columns of a run-log document.
RUN_LOG_COLUMNS = ["doc_id", "run_id", "kind", "index_name", "error", "body", "logged_at"]

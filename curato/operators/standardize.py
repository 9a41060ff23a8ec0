"""Projection of raw rows to working columns, schema conforming and history backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curato.functions.numeric import lenient_int, rating_text
from curato.functions.text import normalize_text
from curato.schemas import SILVER_COLUMNS, STANDARD_COLUMNS


def standardize_reviews(bronze: DataFrame, *kept: str) -> DataFrame:
    """The fourteen working columns; rating as decimal text, comment folded to upper-case ASCII.

    Row count is unchanged and no other value is trimmed or re-cased.  ``kept``
    names columns that follow as they are.
    """
    exprs = []
    for c in STANDARD_COLUMNS:
        if c == "rating":
            exprs.append(rating_text("rating").alias("rating"))
        elif c == "comment":
            exprs.append(normalize_text("comment").alias("comment"))
        else:
            exprs.append(F.col(c))
    return bronze.select(*exprs, *kept)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly ``schema``'s columns in its order.

    String fields are cast to text, integer fields read leniently from their
    decimal text (4.7 gives 4, NaN and junk give NULL), other types pass
    through.  A declared column missing from ``df`` is an error.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} of the declared schema are missing")
    exprs = []
    for f in schema.fields:
        if isinstance(f.dataType, T.IntegerType):
            is_double = isinstance(df.schema[f.name].dataType, T.DoubleType)
            text = rating_text(f.name) if is_double else F.col(f.name).cast("string")
            exprs.append(lenient_int(text).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            exprs.append(F.col(f.name).cast("string").alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def backfill_columns(history: DataFrame, placeholder_segment: str = "NA") -> DataFrame:
    """Give older history rows the columns later runs expect.

    ``response`` is added as NULL text when the history lacks it, and
    ``segmento`` becomes the placeholder where it is NULL or absent (an empty
    segment stays empty).  The test looks at the history being filled.
    """
    out = history
    if "segmento" in out.columns:
        out = out.withColumn("segmento", F.coalesce(F.col("segmento"), F.lit(placeholder_segment)))
    else:
        out = out.withColumn("segmento", F.lit(placeholder_segment))
    if "response" not in out.columns:
        out = out.withColumn("response", F.lit(None).cast("string"))
    rest = [c for c in out.columns if c not in SILVER_COLUMNS and c != "response"]
    return out.select(*[c for c in SILVER_COLUMNS if c in out.columns], *rest, "response")

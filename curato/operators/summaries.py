"""Small stored summaries of raw deliveries that answer later questions without the reviews.

* per app and load day: comment lengths as a quantile (KLL) sketch, ratings as
  sum and count; any range of days is the merged summary of its days;
* per app and month: the customers as a theta sketch, which supports set difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.functions.paths import path_app

#: Size of the quantile sketches; ranks are then off by about 0.25%.
LENGTH_ACCURACY = 1600
#: Customers that a set sketch counts exactly are 2 to this power; beyond, it is off by about 1%.
CUSTOMER_ACCURACY = 14
#: Steps in which two distributions are compared.
_STEPS = 400


def daily_text_summaries(raw: DataFrame) -> DataFrame:
    """Rows (app, odate, n, lengths, rating_sum, n_rated); ``lengths`` sketches the comments' lengths, NULL without comments."""
    length = F.char_length("comment").cast("long")
    rated = F.when(~F.isnan("rating"), F.col("rating"))
    sums = raw.select(path_app("file_path").alias("app"), "odate", length.alias("length"), rated.alias("rating")).groupBy("app", "odate").agg(
        F.count("length").alias("n"), F.kll_sketch_agg_bigint("length", LENGTH_ACCURACY).alias("lengths"),
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("n_rated"),
    )
    return sums.withColumn("lengths", F.when(F.col("n") > 0, F.col("lengths")))


def period_drift(summaries: DataFrame, a: tuple[str, str], b: tuple[str, str]) -> DataFrame:
    """How comment lengths and ratings differ between two ranges of load days, ends included, from :func:`daily_text_summaries`.

    ``length_shift`` is the greatest difference between the ranges' shares of
    comments up to some length.  The ranges may overlap.
    """
    def inside(days: tuple[str, str], column: str) -> Column:
        return F.when(F.col("odate").between(*days), F.col(column))

    parts = []
    for name, days in (("a", a), ("b", b)):
        parts += [
            F.coalesce(F.sum(inside(days, "n")), F.lit(0)).alias(f"n_{name}"), F.kll_merge_agg_bigint(inside(days, "lengths")).alias(f"lengths_{name}"),
            (F.sum(inside(days, "rating_sum")) / F.nullif(F.sum(inside(days, "n_rated")), F.lit(0))).alias(f"avg_rating_{name}"),
        ]
    merged = summaries.where(F.col("odate").between(*a) | F.col("odate").between(*b)).groupBy("app").agg(*parts)

    def quantile(name: str, share: Column) -> Column:
        return F.when(F.col(f"n_{name}") > 0, F.kll_sketch_get_quantile_bigint(f"lengths_{name}", share))

    # Each distribution as the lengths at equal steps of its share.
    grid = F.array(*[F.lit((i + 1) / _STEPS) for i in range(_STEPS)])
    points = merged.select("*", quantile("a", grid).alias("steps_a"), quantile("b", grid).alias("steps_b"))

    def up_to(name: str, length: Column) -> Column:
        return F.size(F.filter(f"steps_{name}", lambda x: x <= length)) / _STEPS

    lengths = F.array_distinct(F.concat("steps_a", "steps_b"))
    shift = F.array_max(F.transform(lengths, lambda x: F.abs(up_to("a", x) - up_to("b", x))))
    return points.select(
        "app", "n_a", "n_b", *[quantile(name, F.lit(q)).cast("int").alias(f"p{q * 100:.0f}_{name}") for q in (0.5, 0.9) for name in ("a", "b")],
        "avg_rating_a", "avg_rating_b", shift.alias("length_shift"),
    )


def monthly_customers(raw: DataFrame) -> DataFrame:
    """Rows (app, month, customers) with a sketch of the distinct non-NULL customer keys.

    Sketches skip empty text, so keys carry a prefix.
    """
    rows = raw.where(F.col("cpf").isNotNull()).select(
        path_app("file_path").alias("app"), F.substring("odate", 1, 6).alias("month"), F.concat(F.lit("cpf "), "cpf").alias("key"))
    return rows.groupBy("app", "month").agg(F.theta_sketch_agg("key", CUSTOMER_ACCURACY).alias("customers"))


def lost_customers(summaries: DataFrame, last_month: str) -> DataFrame:
    """Per app and month before ``last_month``: estimated customers, and how many of them the next month lacks, from :func:`monthly_customers`."""
    next_month = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("01")), "yyyyMMdd"), 1), "yyyyMM")
    months = summaries.where(F.col("month") < last_month).withColumn("next", next_month)
    following = summaries.select(F.col("app").alias("_app"), F.col("month").alias("_month"), F.col("customers").alias("_customers"))
    met = months.join(following, F.col("app").eqNullSafe(F.col("_app")) & (F.col("next") == F.col("_month")), "left")
    estimate = F.theta_sketch_estimate("customers").cast("double")
    gone = F.theta_sketch_estimate(F.theta_difference("customers", "_customers")).cast("double")
    return met.select("app", "month", estimate.alias("est_customers"), F.when(F.col("_customers").isNull(), estimate).otherwise(gone).alias("est_lost"))

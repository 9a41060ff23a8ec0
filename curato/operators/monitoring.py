"""Monitoring aggregates over raw deliveries and curated silver.

Each is a plain ``groupBy`` (partial aggregation runs map-side, so a hot
key collapses before the shuffle) or a window over a small, already
aggregated frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curato.functions.numeric import is_decimal_numeral, lenient_int
from curato.functions.paths import path_app, path_segment
from curato.schemas import REQUIRED_COLUMNS, SNAPSHOT_FIELDS, TRACKED_COLUMNS


def app_rating_daily(silver: DataFrame) -> DataFrame:
    r = lenient_int("rating")
    return silver.groupBy("app", "segmento", "odate").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(r).alias("n_rated"),
        F.avg(r).alias("avg_rating"),
        F.count_if(r <= 2).alias("n_low"),
        F.count_if(r >= 4).alias("n_high"),
    )


def bronze_day_profile(raw: DataFrame) -> DataFrame:
    """Per (odate, app, segmento): rows, files, distinct and repeated ids, missing keys."""
    rows = raw.select(
        "odate", "file_path", "id", "cpf", "comment",
        path_app("file_path").alias("app"), path_segment("file_path").alias("segmento"),
    )
    keys = ["odate", "app", "segmento"]
    per_id = rows.where(F.col("id").isNotNull()).groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("k"))
    ids = per_id.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_ids"), F.count_if(F.col("k") > 1).alias("n_repeated_ids")
    )
    base = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file_path").alias("n_files"),
        F.count_if(F.col("id").isNull()).alias("n_null_id"),
        F.count_if(F.col("cpf").isNull()).alias("n_null_cpf"),
        F.count_if(F.col("comment").isNull()).alias("n_null_comment"),
    )
    return base.join(ids, keys, "left").select(
        *keys, "n_rows", "n_files",
        F.coalesce("n_ids", F.lit(0)).alias("n_ids"), F.coalesce("n_repeated_ids", F.lit(0)).alias("n_repeated_ids"),
        "n_null_id", "n_null_cpf", "n_null_comment",
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per load day, how many days after the review was written it was delivered."""
    day = F.substring("timestamp", 1, 10)
    review_day = F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(day, "yyyy-MM-dd"))
    load_day = F.try_to_date(F.col("odate"), "yyyyMMdd")
    lag = F.datediff(load_day, F.col("review_day"))
    return raw.select("odate", review_day.alias("review_day")).groupBy("odate").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lag == 0).alias("lag_0"),
        F.count_if(lag == 1).alias("lag_1"),
        F.count_if((lag >= 2) & (lag <= 7)).alias("lag_2_7"),
        F.count_if(lag > 7).alias("lag_over_7"),
        F.count_if(lag < 0).alias("n_future"),
        F.count_if(F.col("review_day").isNull()).alias("n_unparsed"),
        F.max(lag).cast("int").alias("max_lag"),
    )


def redelivery_report(raw: DataFrame) -> DataFrame:
    """Ids delivered on two or more load days, and whether their (rating, comment) changed."""
    rows = raw.where(F.col("id").isNotNull()).select("id", "odate", "rating", "comment")
    per_version = rows.groupBy("id", "rating", "comment").agg(
        F.count(F.lit(1)).alias("k"), F.min("odate").alias("lo"), F.max("odate").alias("hi")
    )
    per_day = rows.select("id", "odate").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n_days"))
    agg = per_version.groupBy("id").agg(
        F.sum("k").alias("n_rows"), F.min("lo").alias("first_odate"), F.max("hi").alias("last_odate"),
        (F.count(F.lit(1)) > 1).alias("content_changed"),
    )
    return per_day.where(F.col("n_days") >= 2).join(agg, "id").select(
        "id", "n_days", "n_rows", "first_odate", "last_odate", "content_changed"
    )


def history_depth_profile(silver: DataFrame) -> DataFrame:
    size = F.size("historical_data")
    has = F.col("historical_data").isNotNull()
    return silver.groupBy("odate").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~has).alias("n_null"),
        F.count_if(has & (size == 0)).alias("n_empty"),
        F.count_if(has & (size > 0)).alias("n_nonempty"),
        F.coalesce(F.max(F.when(has, size)), F.lit(0)).cast("int").alias("max_depth"),
        F.avg(F.when(has, size)).alias("mean_depth"),
    )


def history_explode(silver: DataFrame) -> DataFrame:
    """One row per stored snapshot: holder id and odate, 1-based position, snapshot fields as snap_*."""
    return silver.select("id", "odate", F.posexplode("historical_data").alias("p", "s")).select(
        "id", "odate", (F.col("p") + 1).cast("int").alias("pos"),
        *[F.col("s." + f).alias("snap_" + f) for f in SNAPSHOT_FIELDS],
    )


def latest_review_state(silver: DataFrame) -> DataFrame:
    """Each id's row with the greatest odate, plus its number of versions and first odate."""
    cols = [c for c in silver.columns if c not in ("id", "odate")]
    rows = silver.where(F.col("id").isNotNull())
    agg = rows.groupBy("id").agg(
        F.max_by(F.struct(*cols, "odate"), F.col("odate")).alias("r"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("odate").alias("first_odate"),
    )
    return agg.select("id", *[F.col("r." + c).alias(c) for c in cols], F.col("r.odate").alias("odate"),
                      "n_versions", "first_odate")


def version_impact(reviews: DataFrame) -> DataFrame:
    """How stars change when a customer's next review of an app is about another version of it.

    ``reviews`` has one row per review.  One row per (app, app_version) that
    customers moved to.  A customer's reviews are compared within each day, and
    each day's first review with the last one of the customer's day before it, so
    that a key with many reviews is never sorted in one piece.
    """
    keys, order = ["cpf", "app"], F.struct("timestamp", "id")
    rated = reviews.select(
        *keys, "timestamp", "id", F.substring("timestamp", 1, 10).alias("day"),
        F.struct("app_version", lenient_int("rating").alias("stars")).alias("now"),
    ).where("now.stars is not null")
    within = rated.select(*keys, "now", F.lag("now").over(Window.partitionBy(*keys, "day").orderBy("timestamp", "id")).alias("before"))
    days = rated.groupBy(*keys, "day").agg(F.min_by("now", order).alias("now"), F.max_by("now", order).alias("last"))
    between = days.select(*keys, "now", F.lag("last").over(Window.partitionBy(*keys).orderBy("day")).alias("before"))
    change = F.col("now.stars") - F.col("before.stars")
    moves = within.unionByName(between).where(F.col("before").isNotNull() & ~F.col("now.app_version").eqNullSafe(F.col("before.app_version")))
    return moves.groupBy("app", F.col("now.app_version").alias("app_version")).agg(
        F.count(F.lit(1)).alias("n_moves"), F.count_if(change > 0).alias("n_up"), F.count_if(change < 0).alias("n_down"),
        F.avg(change).alias("avg_change"),
    )


def silver_integrity_audit(silver: DataFrame) -> DataFrame:
    """Per odate: NULL ids, rows of repeated ids, incomplete rows, uncastable ratings, and ok."""
    incomplete = F.lit(False)
    for c in REQUIRED_COLUMNS:
        incomplete = incomplete | F.col(c).isNull()
    rows = silver.select(
        "odate", "id", incomplete.alias("_inc"), lenient_int("rating").isNull().alias("_bad")
    )
    per_id = rows.where(F.col("id").isNotNull()).groupBy("odate", "id").agg(F.count(F.lit(1)).alias("k"))
    dups = per_id.groupBy("odate").agg(F.sum(F.when(F.col("k") > 1, F.col("k")).otherwise(0)).alias("n_dup_id_rows"))
    base = rows.groupBy("odate").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("id").isNull()).alias("n_null_id"),
        F.count_if("_inc").alias("n_incomplete"),
        F.count_if("_bad").alias("n_uncastable"),
    )
    out = base.join(dups, "odate", "left").withColumn(
        "n_dup_id_rows", F.coalesce(F.col("n_dup_id_rows"), F.lit(0)).cast("long")
    )
    return out.select(
        "odate", "n_rows", "n_null_id", "n_dup_id_rows", "n_incomplete", "n_uncastable",
        ((F.col("n_null_id") <= 1) & (F.col("n_dup_id_rows") == 0) & (F.col("n_incomplete") == 0)).alias("ok"),
    )


def customer_fanout(day_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Per cpf of the day's batch: new rows, earlier rows, pairs the match will make, batch share."""
    new = day_rows.where(F.col("cpf").isNotNull()).groupBy("cpf").agg(F.count(F.lit(1)).alias("n_new"))
    old = history.where(F.col("cpf").isNotNull()).groupBy("cpf").agg(F.count(F.lit(1)).alias("n_old"))
    # One-row total: broadcasting it is bounded by construction.
    total = F.broadcast(new.agg(F.sum("n_new").alias("_total")))
    joined = new.join(old, "cpf", "left").withColumn("n_old", F.coalesce("n_old", F.lit(0)))
    return joined.crossJoin(total).select(
        "cpf", "n_new", "n_old", (F.col("n_new") * F.col("n_old")).alias("n_pairs"),
        (F.col("n_new") / F.col("_total")).alias("batch_share"),
    )


def _comparable(tracked) -> list[Column]:
    """The tracked columns as texts that are equal just when change detection finds no difference: '5' becomes '5.0'."""
    rating = F.when(is_decimal_numeral("rating"), F.concat(F.lit("="), F.col("rating").try_cast("double").cast("string"))).otherwise(F.col("rating"))
    return [(rating if c == "rating" else F.col(c)).alias(c) for c in tracked]


def changed_field_profile(new: DataFrame, old: DataFrame, key: str = "cpf", tracked=TRACKED_COLUMNS) -> DataFrame:
    """Per tracked column: matched pairs in which it changed, all pairs and unchanged pairs.

    No pair is formed.  Of a customer with n new and m old values in a column, the
    n x m pairs that differ are all but those of equal values, which follow from
    how often each value occurs on either side.  Pairs without any change agree in
    the columns that both rows have, so rows are counted by these columns' values
    for every combination of present columns that the customer's other side shows.
    """
    values = [c for c in tracked if c != key]
    sides = []
    for side, rows in enumerate((new, old)):
        distinct = rows.where(F.col(key).isNotNull()).select(key, *_comparable(values)).groupBy(key, *values).agg(F.count(F.lit(1)).alias("n"))
        present = sum((F.when(F.col(c).isNotNull(), F.lit(1 << k)).otherwise(F.lit(0)) for k, c in enumerate(values)), F.lit(0))
        sides.append(distinct.withColumn("present", present).withColumn("side", F.lit(side)))
    counts = [F.sum(F.when(F.col("side") == s, F.col("n")).otherwise(0)).alias(f"n{s}") for s in (0, 1)]

    both = sides[0].unionByName(sides[1])
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in tracked]))
    by_value = both.select(key, "side", "n", cells).where("value is not null").groupBy(key, "column_name", "value").agg(*counts)
    changed = (
        by_value.groupBy(key, "column_name")
        .agg((F.sum("n0") * F.sum("n1") - F.sum(F.col("n0") * F.col("n1"))).alias("n_changed"), (F.sum("n0") * F.sum("n1")).alias("n_pairs"))
        .groupBy("column_name").agg(F.sum("n_changed").alias("n_changed"), F.sum("n_pairs").alias("n_pairs"))
    )

    # What a customer's rows of one side have, at most 2^8 combinations, meets each row of the other side.
    combinations = [s.groupBy(key).agg(F.collect_set("present").alias("others")) for s in sides]
    alike = []
    for side, rows in enumerate(sides):
        met = rows.join(combinations[1 - side], key).withColumn("other", F.explode("others"))
        common = F.col("present").bitwiseAND(F.col("other"))
        masks = ("present", "other") if side == 0 else ("other", "present")
        alike.append(met.select(
            key, "side", "n", *[F.col(m).alias(f"has{k}") for k, m in enumerate(masks)],
            *[F.when(common.bitwiseAND(F.lit(1 << k)) != 0, F.col(c)).alias(c) for k, c in enumerate(values)],
        ))
    unchanged = (
        alike[0].unionByName(alike[1]).groupBy(key, "has0", "has1", *values).agg(*counts)
        .agg(F.coalesce(F.sum(F.col("n0") * F.col("n1")), F.lit(0)).alias("n_unchanged_pairs"))
    )

    found = changed.agg(
        F.coalesce(F.max(F.when(F.col("column_name") == key, F.col("n_pairs"))), F.lit(0)).alias("n_pairs"),
        *[F.coalesce(F.max(F.when(F.col("column_name") == c, F.col("n_changed"))), F.lit(0)).alias(c) for c in tracked],
    )
    stacked = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_changed")) for c in tracked]))
    return found.crossJoin(F.broadcast(unchanged)).select(stacked, "n_pairs", "n_unchanged_pairs")


def reject_reason_counts(flagged: DataFrame) -> DataFrame:
    """Per (app, segmento, reason) of rejected rows: rows and their share of the group's rows."""
    keys = ["app", "segmento"]
    totals = flagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_total"))
    reasons = flagged.select(*keys, F.explode("reject_reasons").alias("reason")).groupBy(*keys, "reason").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    joined = reasons.join(totals, [reasons[k].eqNullSafe(totals[k]) for k in keys])
    return joined.select(
        *[reasons[k] for k in keys], "reason", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )


def approx_distinct_customers(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per (app, month): exact row count and a sketch estimate of distinct cpf.

    HLL sketches (lg_k=14, about 0.8% standard error) are built map-side
    and merged, so only one small sketch per group crosses the shuffle;
    small groups are held exactly by the sketch's coupon lists.  Sketches skip
    empty text, so keys carry a prefix.
    """
    rows = raw.select(path_app("file_path").alias("app"), F.substring("odate", 1, 6).alias("month"), "cpf")
    return rows.groupBy("app", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("cpf "), "cpf"), lg_k)).cast("double").alias("est_customers"),
    )


def approx_comment_size_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per app: comment count, approximate p50/p90/p99 length (rank error 1/accuracy), exact max."""
    rows = raw.where(F.col("comment").isNotNull()).select(
        path_app("file_path").alias("app"), F.char_length("comment").alias("len")
    )
    agg = rows.groupBy("app").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("len").cast("int").alias("max_len"),
    )
    return agg.select(
        "app", "n_comments", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"), "max_len",
    )


def heavy_customers(raw: DataFrame, threshold: float = 0.0075) -> DataFrame:
    """Per load day, the cpf keys holding at least ``threshold`` of the day's keyed rows.

    Counts per (odate, cpf) are combined map-side, so the hot key is one
    row per task before the shuffle; day totals are sums of those counts.
    """
    keyed = raw.where(F.col("cpf").isNotNull()).select("odate", "cpf")
    counts = keyed.groupBy("odate", "cpf").agg(F.count(F.lit(1)).alias("k"))
    totals = counts.groupBy("odate").agg(F.sum("k").alias("total"))
    shares = counts.join(totals, "odate").select(
        "odate", "cpf", (F.col("k") / F.col("total")).alias("est_share")
    ).where(F.col("est_share") >= threshold)
    w = Window.partitionBy("odate").orderBy(F.col("est_share").desc(), F.col("cpf").asc())
    return shares.select("odate", "cpf", "est_share", F.row_number().over(w).cast("int").alias("est_rank"))

"""Compare two copies of a table by a tree of digests, and read only what differs.

The leaves are ranges of ids within a load day, the nodes above them load days.
A digest is the number of rows and the sums of two 64-bit hashes of their JSON
text: it doesn't depend on row order or files, tells repeated rows apart from
single ones, and a day's digest is the sum of its ranges'.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Leading characters of an id that name its range.
PREFIX = 2
_SUMS = ["n_rows", "digest", "digest2"]


def row_text(columns: list[str]) -> Column:
    """A row as JSON text in which NULL, a missing element and empty text all differ."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def id_range(prefix: int = PREFIX) -> Column:
    """The range that a row's id falls into; NULL ids form one of their own."""
    return F.substring("id", 1, prefix)


def range_digests(table: DataFrame, prefix: int = PREFIX) -> DataFrame:
    """Rows (odate, id_range, n_rows, digest, digest2): the leaves, small enough to keep beside the table."""
    text = row_text(sorted(table.columns))
    hashes = table.select("odate", id_range(prefix).alias("id_range"), F.xxhash64(text).alias("h"), F.xxhash64(F.lit("second"), text).alias("h2"))
    return hashes.groupBy("odate", "id_range").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(F.col(h).cast("decimal(20)")).alias(d) for h, d in (("h", "digest"), ("h2", "digest2"))])


def differing_nodes(source: DataFrame, copy: DataFrame, keys: list[str]) -> DataFrame:
    """The nodes, named by ``keys``, whose digests differ: the keys, then each side's number of rows."""
    sides = [
        side.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _SUMS]).select(*keys, F.lit(k).alias("side"), *_SUMS)
        for k, side in enumerate((source, copy))
    ]
    both = sides[0].unionByName(sides[1]).groupBy(*keys).agg(*[
        F.coalesce(F.max(F.when(F.col("side") == k, F.col(c))), F.lit(0)).alias(f"{c}_{name}") for c in _SUMS for k, name in enumerate(("source", "copy"))
    ])
    differs = reduce(lambda a, b: a | b, [F.col(f"{c}_source") != F.col(f"{c}_copy") for c in _SUMS])
    return both.where(differs).select(*keys, "n_rows_source", "n_rows_copy")


def rows_in(table: DataFrame, ranges: DataFrame, prefix: int = PREFIX) -> DataFrame:
    """The rows of some ranges (odate, id_range); other load days of a partitioned table aren't read."""
    wanted = ranges.select(F.col("odate").alias("_day"), F.col("id_range").alias("_range"))
    return table.join(wanted, (F.col("odate") == F.col("_day")) & id_range(prefix).eqNullSafe(F.col("_range")), "left_semi")


def differing_rows(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row per (odate, id) whose rows differ between the two tables as bags: (odate, id, n_source, n_copy, changed_columns).

    NULL equals only NULL, text compares exactly and arrays element by element.
    ``changed_columns`` lists what differs, in table order, where either side has
    exactly one row, and is empty otherwise.
    """
    columns = source.columns
    values = [c for c in columns if c not in ("odate", "id")]
    sides = [
        side.select("odate", "id", row_text(columns).alias("text"), F.struct(*values).alias("row"), F.lit(k == 0).cast("long").alias("s"), F.lit(k == 1).cast("long").alias("c"))
        for k, side in enumerate((source, copy))
    ]
    distinct = sides[0].unionByName(sides[1]).groupBy("odate", "id", "text").agg(F.sum("s").alias("s"), F.sum("c").alias("c"), F.first("row").alias("row"))
    keyed = distinct.groupBy("odate", "id").agg(
        F.sum("s").alias("n_source"), F.sum("c").alias("n_copy"), F.bool_or(F.col("s") != F.col("c")).alias("differs"),
        *[F.first(F.when(F.col(k) > 0, F.col("row")), ignorenulls=True).alias(f"row_{k}") for k in ("s", "c")],
    ).where("differs")
    changed = F.filter(F.array(*[F.when(~F.col(f"row_s.{c}").eqNullSafe(F.col(f"row_c.{c}")), F.lit(c)) for c in values]), lambda c: c.isNotNull())
    single = (F.col("n_source") == 1) & (F.col("n_copy") == 1)
    return keyed.select("odate", "id", "n_source", "n_copy", F.when(single, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))

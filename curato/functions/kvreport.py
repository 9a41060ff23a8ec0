"""Parsing of text key-value reports such as Spark stage-metric summaries.

A report is split into lines; blank lines and lines starting with
``Scheduling mode`` are skipped; each remaining line is trimmed and split
at every ``' => '`` or ``' = '``; lines with exactly two parts give a
(key, value) entry, both trimmed.  When a key repeats, the last line wins.
Everything is array arithmetic on the row itself, so parsing a column of
reports needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KV_SEPARATOR = r" => | = "


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_kv_entries(text: Column | str) -> Column:
    """array<struct<key, value>> of the report's entries, one per distinct key, last line winning.

    Entries are sorted by key with the latest line first and the first of
    each key is kept, so a report of k lines costs O(k log k).
    """
    lines = F.split(_trim_ws(_c(text)), "\n")
    numbered = F.transform(lines, lambda ln, i: F.struct(ln.alias("ln"), i.alias("pos")))
    kept = F.filter(
        numbered, lambda e: (_trim_ws(e["ln"]) != "") & ~e["ln"].startswith("Scheduling mode")
    )
    parts = F.transform(kept, lambda e: F.struct(F.split(_trim_ws(e["ln"]), KV_SEPARATOR).alias("p"), e["pos"].alias("pos")))
    pairs = F.filter(parts, lambda e: F.size(e["p"]) == 2)
    entries = F.transform(
        pairs,
        lambda e: F.struct(
            _trim_ws(e["p"][0]).alias("key"), (-e["pos"]).alias("order"), _trim_ws(e["p"][1]).alias("value")
        ),
    )
    ordered = F.array_sort(entries)
    # Pair every entry with the key before it (no lambda refers back to ``ordered``,
    # so the sorted array is built once per report).
    before = F.concat(
        F.array(F.lit(None).cast("string")),
        F.slice(F.transform(ordered, lambda e: e["key"]), 1, F.greatest(F.size(ordered) - 1, F.lit(0))),
    )
    marked = F.zip_with(
        ordered, before,
        lambda e, prev: F.struct(e["key"].alias("key"), e["value"].alias("value"),
                                 (prev.isNull() | (prev != e["key"])).alias("first")),
    )
    latest = F.filter(marked, lambda e: e["key"].isNotNull() & e["first"])
    return F.transform(latest, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))


def parse_kv_report(text: Column | str) -> Column:
    """map<string,string> of a report, the last value of a repeated key winning."""
    return F.map_from_entries(parse_kv_entries(text))

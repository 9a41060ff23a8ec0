"""Lineage of raw files: the app folder and customer segment in a path.

Raw deliveries sit at ``<root>/<app>_<pf or pj>/odate=<yyyyMMdd>/part-*``.
The folder is the path element directly above the first element that
starts with ``odate=``; it is URL-decoded (only percent escapes; a plus
sign stays a plus sign).  The segment is the text after its last ``_``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def url_decoded(text: Column | str) -> Column:
    """The text with its percent escapes decoded once; '+' and a '%' that starts no escape stay."""
    kept = F.regexp_replace(F.replace(_c(text), F.lit("+"), F.lit("%2B")), "%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(kept), _c(text))


def path_folder(path: Column | str) -> Column:
    """URL-decoded folder above ``odate=``; '' when the path has no such element."""
    return url_decoded(F.regexp_extract(_c(path), r"(?:^|/)([^/]*)/odate=", 1))


def path_app(path: Column | str) -> Column:
    """The app name of a raw file: its whole folder name, segment suffix kept."""
    return path_folder(path)


def folder_segment(folder: Column) -> Column:
    """Text after the last '_' of a decoded folder name, or '' when it has none."""
    return F.when(folder.contains("_"), F.regexp_extract(folder, r"_([^_]*)$", 1)).otherwise(F.lit(""))


def path_segment(path: Column | str) -> Column:
    """The segment of a raw file's folder."""
    return folder_segment(path_folder(path))

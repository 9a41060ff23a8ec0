"""Folding review text to upper-case ASCII.

``normalize_text`` is a pure column expression: nested ``replace`` for the
few characters that expand to two letters, one ``translate`` for the
characters that map to a single ASCII character, a ``regexp_replace`` that
drops every remaining non-ASCII character, then ``upper``.  The mapping
tables are derived once, on the Spark driver, from the Unicode database
that ships with Python: a character maps to the concatenation of the
ASCII pieces of its canonical decomposition, so composed and decomposed
input give the same output.

``transliterate_udf`` is the opt-in slow path: a vectorised pandas UDF
around a caller-supplied per-value function.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters without a canonical decomposition that still fold to ASCII
# letters, with their capitals, and the typographic punctuation that has
# a plain ASCII form.
SPECIAL_FOLDS = {
    "ß": "ss", "ẞ": "SS",
    "æ": "ae", "Æ": "AE",
    "œ": "oe", "Œ": "OE",
    "ø": "o", "Ø": "O",
    "đ": "d", "Đ": "D",
    "ł": "l", "Ł": "L",
    "þ": "th", "Þ": "TH",
    "‘": "'", "’": "'",   # left and right single quotation marks
    "“": '"', "”": '"',   # left and right double quotation marks
    "–": "-", "—": "-",   # en dash, em dash
    "\u00a0": " ",  # no-break space
}


def _fold_char(ch: str) -> str:
    out = []
    for piece in unicodedata.normalize("NFD", ch):
        if ord(piece) < 128:
            out.append(piece)
        elif piece in SPECIAL_FOLDS:
            out.append(SPECIAL_FOLDS[piece])
    return "".join(out)


@functools.lru_cache(maxsize=1)
def fold_tables() -> tuple[dict[str, str], str, str]:
    """Return (expansions, translate_from, translate_to) for non-ASCII code points.

    Expansions map a character to two or more ASCII characters; the
    translate strings map characters to exactly one.  Characters that fold
    to nothing are left out and later dropped with the rest of non-ASCII.
    """
    expansions: dict[str, str] = {}
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = _fold_char(ch)
        if not folded:
            continue
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        else:
            expansions[ch] = folded
    return expansions, "".join(src), "".join(dst)


def normalize_text(col: Column | str) -> Column:
    """Upper-case ASCII fold of a text column; NULL stays NULL, '' stays ''."""
    c = F.col(col) if isinstance(col, str) else col
    expansions, src, dst = fold_tables()
    for ch, rep in expansions.items():
        c = F.replace(c, F.lit(ch), F.lit(rep))
    c = F.translate(c, src, dst)
    c = F.regexp_replace(c, r"[^\x00-\x7F]", "")
    return F.upper(c)


def strip_marks(text: str) -> str:
    """Default transliteration: canonical decomposition minus combining marks (Mn)."""
    return "".join(
        ch for ch in unicodedata.normalize("NFD", text) if unicodedata.category(ch) != "Mn"
    )


def transliterate_udf(fn: Callable[[str], str] | None = None):
    """Vectorised UDF applying ``fn`` to every non-NULL value of a text column.

    NULL input gives NULL without calling ``fn``.  The function is applied
    value by value inside Arrow batches, so the result does not depend on
    partitioning or order.  The default is :func:`strip_marks`, defined
    inline so executors need nothing but the standard library to run it.
    """
    if fn is None:
        def fn(text: str) -> str:
            import unicodedata as ud

            return "".join(ch for ch in ud.normalize("NFD", text) if ud.category(ch) != "Mn")

    func = fn

    @F.pandas_udf(T.StringType())
    def _transliterate(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else func(v), na_action="ignore")

    return _transliterate

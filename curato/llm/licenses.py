"""Find licences in texts by the sentences they are made of.

The known licence sentences are looked up in the normalised text, wherever a
sentence or a line starts.  The sequence of identifiers that this gives is matched
against the licences' rules, so that one sentence which several licences share
does not name a licence by itself.  A sentence that is denied ("not licensed
under ...") doesn't count.  SPDX tags are read as the expressions that they are.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from curato.llm.license_rules import RULES, SENTENCES

#: Unknown sentences that may stand between two sentences of a licence.
MAX_GAP = 3

_WORD = re.compile(r"[a-z0-9]+")
#: Sentences end at these signs before white space, and at blank lines.
_END = re.compile(r"[.:;!?](?=\s|$)|\n[ \t#*/;-]*(?=\n)")
#: A denial that reaches up to the sentence after it, as in "is no longer".
_DENIAL = re.compile(r"(?:\b(?:not|never|no longer)|n['’]t)\b[\w\s]*$")
_ID = r"[a-z0-9](?:[a-z0-9.-]*[a-z0-9])?\+?"
#: A tag that names licences by their SPDX identifiers, joined by AND, OR and WITH.
_TAG = re.compile(rf"\bspdx-license-identifier:[ \t]*(\(*{_ID}\)*(?:[ \t]+(?:and|or|with)[ \t]+\(*{_ID}\)*)*)", re.IGNORECASE)
#: One identifier of a tag; the one after WITH is an exception to the licence before it.
_TAGGED = re.compile(rf"(with[ \t]+)?({_ID})", re.IGNORECASE)
_NOT_LICENSES = {"and", "or", "none", "noassertion"}
_SPELLING = {license.lower(): license for _, license in RULES}
#: Every known sentence holds one of these words.
_HINTS = ("licen", "redistribut", "permission", "warrant", "copyright", "liable", "cc0", "public domain")
#: Words that `*` stands for, at most.
_OPEN_WORDS = 8


def _pattern(sentence: str) -> tuple[str, re.Pattern, int]:
    """The sentence's first fixed words, a pattern for all of it, and how many words may stand before it."""
    parts = [part.strip() for part in sentence.removeprefix("*").split("*")]
    between = f" (?:[a-z0-9]+ ){{0,{_OPEN_WORDS}}}?"
    return f" {parts[0]} ", re.compile(f" {between.join(map(re.escape, parts))}(?= )"), _OPEN_WORDS * sentence.startswith("*")


_PATTERNS = [(name, *_pattern(sentence)) for name, sentence in SENTENCES.items()]


def _known(text: str, low: str) -> list[tuple[int, int, str]]:
    """Known sentences in order: (start, end, identifier).

    They start and end where a sentence or a line does, and may run over several
    lines and over signs that look like a sentence's end, as in "v. 2.0".
    """
    words = [m.span() for m in _WORD.finditer(low)]
    plain = f" {' '.join(low[a:b] for a, b in words)} "
    met = [(name, m, before) for name, first, pattern, before in _PATTERNS if first in plain for m in pattern.finditer(plain)]
    if not met:
        return []
    places = list(accumulate((b - a + 1 for a, b in words), initial=0))
    cuts = sorted({0, len(text), *(m.end() for m in _END.finditer(text)), *(m.end() for m in re.finditer("\n", text))})
    found = []
    for name, m, before in met:
        first, last = bisect_left(places, m.start()), bisect_left(places, m.end()) - 1
        end = cuts[bisect_left(cuts, words[last][1])]
        if last + 1 < len(words) and words[last + 1][0] < end:
            continue
        for k in range(first, max(first - before, 0) - 1, -1):
            start = cuts[bisect_right(cuts, words[k][0]) - 1]
            if k == 0 or words[k - 1][1] <= start:
                if _DENIAL.search(low[start: words[first][0]]):
                    break
                part = text[start:end]
                found.append((start + len(part) - len(part.lstrip()), start + len(part.rstrip()), name))
                break
    known: list[tuple[int, int, str]] = []
    for sentence in sorted(found, key=lambda s: (s[0], -s[1])):
        if not known or sentence[0] >= known[-1][1]:
            known.append(sentence)
    return known


def _tagged(text: str) -> list[tuple[str, int, int]]:
    """The licences that SPDX tags name, whether or not their sentences are known."""
    return [
        (_SPELLING.get(m[2].lower(), m[2]), *m.span(2))
        for tag in _TAG.finditer(text) for m in _TAGGED.finditer(text, *tag.span(1))
        if not m[1] and m[2].lower() not in _NOT_LICENSES
    ]


def find_licenses(text: str | None) -> list[tuple[str, int, int]]:
    """The licences of a text: (licence, start, end) in order, places counted in characters.  NULL and empty texts have none."""
    low = (text or "").lower()
    if not any(h in low for h in _HINTS):
        return []
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    known, licenses, at = _known(text, low), [], 0
    while at < len(known):
        for names, license in RULES:
            some = known[at: at + len(names)]
            near = all(len(_END.findall(text, a[1], b[0])) <= MAX_GAP for a, b in zip(some, some[1:]))
            if tuple(s[2] for s in some) == names and near:
                licenses.append((license, some[0][0], some[-1][1]))
                at += len(names)
                break
        else:
            at += 1
    return sorted(licenses + _tagged(text), key=lambda found: found[1:])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each licence in each text: (`id_col`, license, start, end).

    Texts without a licence have no row; repeated rows are scanned each.
    """

    @F.pandas_udf("array<struct<license: string, start: int, end: int>>")
    def licenses(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("license", "start", "end"), x)) for x in find_licenses(t)] for t in texts], dtype=object)

    return docs.select(id_col, F.inline(licenses(text_col)))

"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers, disguised ones too.

Disguises are undone on a copy of the text - letters of other scripts that look
like Latin ones, spelled-out digits, "(at)" and "dot" - while every character of
the copy remembers which characters it stands for.  What is found in the copy is
thus reported by its place in the text itself.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the longest run of address characters before it and a host name behind it; takes linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (host := _HOST.match(text, at + 1)):
            free = host.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def luhn(digits: str) -> bool:
    """Whether the digits' check sum is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Undisguised personal data: (kind, start, end), by kind and then by place; the end is exclusive."""
    spans = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        if "." in text:
            spans += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m.groups())]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", m.start(), m.end()))
        if "+" in text:
            spans += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


#: Letters that look like these Latin ones.
LOOKALIKES = dict(zip(
    "аеорсухіјѕкмтАВЕКМНОРСТХοανρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijskmtABEKMHOPCTXoavpABEZHIKMNOPTYX",
))
_DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_WORDS = "|".join(_DIGIT_WORDS)
_SPELLED = rf"\b(?:plus\s+)?(?:{_WORDS})(?:[\s,-]+(?:{_WORDS}))*\b"
#: A single spelled digit counts as one after or before these.
_AFTER = re.compile(rf"(?:[0-9+]|\b(?:dot|{_WORDS}))[\s,()\[\]{{}}<>.-]*\Z", re.I)
_BEFORE = re.compile(rf"[\s,()\[\]{{}}<>.-]*(?:[0-9]|(?:dot|{_WORDS})\b)", re.I)
# Runs of spaces and of letters are entered at their start only, and never given back, so that long ones take linear time.
_WORD_AT = r"(?<!\s)\s++at\s++(?=[a-z0-9-]++(?:\s++dot\s++[a-z0-9-]++)+)"
_BRACKET_AT = r"(?<!\s)\s*+[\[({<]\s*+at\s*+[\])}>]\s*+"
_BRACKET_DOT = r"(?<!\s)\s*+[\[({<]\s*+dot\s*+[\])}>]\s*+"
_WORD_DOT = r"(?<=[a-z0-9])\s++dot\s++(?=[a-z0-9])"
_WIDE = "[！-～]"
_LETTER = "[^\\W！-～]"
_DISGUISE = re.compile(
    f"(?P<spelled>{_SPELLED})|(?P<at>{_BRACKET_AT}|{_WORD_AT})|(?P<dot>{_BRACKET_DOT}|{_WORD_DOT})|(?P<wide>{_WIDE})"
    f"|(?P<mixed>(?<!{_LETTER}){_LETTER}*[{''.join(LOOKALIKES)}]{_LETTER}*+)", re.I,
)
_HINT = re.compile(r"[\[({<]\s*+(?:at|dot)\s*+[\])}>]|\sdot\s|\b(?:%s)[\s,().-]++(?:[0-9]|(?:%s)\b)|[0-9+][\s,().-]*+(?:%s)\b" % ((_WORDS,) * 3), re.I)
_FOREIGN = re.compile(f"[{''.join(LOOKALIKES)}]|{_WIDE}")


def undisguise(text: str) -> tuple[str, list[int], list[int]] | None:
    """The text with disguises undone, and where in `text` each of its characters starts and ends; None if there are none."""
    if not _HINT.search(text) and (text.isascii() or not _FOREIGN.search(text)):
        return None
    out: list[str] = []
    starts: list[int] = []
    ends: list[int] = []

    def copy(a: int, b: int) -> None:
        out.append(text[a:b])
        starts.extend(range(a, b))
        ends.extend(range(a + 1, b + 1))

    done = 0
    for m in _DISGUISE.finditer(text):
        copy(done, m.start())
        done = m.end()
        if m.lastgroup == "mixed":
            # Only words that mix scripts are disguised; others are in another language.
            if any(c.isascii() and c.isalnum() for c in m[0]) or text[m.end(): m.end() + 1] in ("@", ".") or text[m.start() - 1: m.start()] in ("@", "."):
                out.append("".join(LOOKALIKES.get(c, c) for c in m[0]))
                starts.extend(range(m.start(), m.end()))
                ends.extend(range(m.start() + 1, m.end() + 1))
            else:
                copy(m.start(), m.end())
        elif m.lastgroup == "spelled" and m[0].isalpha() and not _AFTER.search(text[max(0, m.start() - 12): m.start()]) and not _BEFORE.match(text, m.end()):
            copy(m.start(), m.end())
        elif m.lastgroup == "spelled":
            for word in re.finditer(r"[a-z]+", m[0], re.I):
                out.append("+" if word[0].lower() == "plus" else _DIGIT_WORDS[word[0].lower()])
                starts.append(m.start() + word.start())
                ends.append(m.start() + word.end())
        else:
            out.append({"at": "@", "dot": "."}.get(m.lastgroup) or chr(ord(m[0]) - 0xFEE0))
            starts.append(m.start())
            ends.append(m.end())
    copy(done, len(text))
    return "".join(out), starts, ends


def find_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All personal data of a text: (kind, start, end, disguised), by kind and then by place.  NULL counts as empty."""
    text = text or ""
    found = [(*span, False) for span in plain_spans(text)]
    if undone := undisguise(text):
        clear, starts, ends = undone
        taken = sorted((a, b) for _, a, b, _ in found)
        firsts, reach = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
        for kind, a, b in plain_spans(clear):
            span = starts[a], ends[b - 1]
            # Of the finds that start before this one ends, none may reach into it.
            if reach[bisect_left(firsts, span[1])] <= span[0]:
                found.append((kind, *span, True))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def with_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """`docs` with an array of what each text holds: structs (kind, start, end, disguised), places counted in characters.

    Undisguised finds stay as they are; a disguised one is added where it
    overlaps none of them.  Every row stays, with an empty array if nothing is found.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, disguised: boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "disguised"), s)) for s in find_spans(t)] for t in texts], dtype=object)

    return docs.withColumn(spans_col, spans(text_col))

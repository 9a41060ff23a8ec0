"""Licences and personal data in texts.  All names, numbers and addresses are made up for the test."""

from __future__ import annotations

import time

import random
import re

import pytest

from curato.llm.licenses import find_licenses, scan_licenses
from curato.llm.pii import find_spans, luhn, plain_spans, with_personal_data

MIT = """Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""


def regex_spans(text: str) -> list[tuple[str, int, int]]:
    """The same kinds by plain patterns, which take long on odd texts."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_plain_spans_equal_the_patterns():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices("a1.@ -+(2)0é", k=rng.randint(0, 40)))
        assert plain_spans(text) == regex_spans(text)


@pytest.mark.parametrize("text, kind, part", [
    ("write to john.doe (at) mail dot example [dot] com now", "email", "john.doe (at) mail dot example [dot] com"),
    ("mail jane at example dot org please", "email", "jane at example dot org"),
    ("ask jоhn@exаmple.com", "email", "jоhn@exаmple.com"),
    ("call plus one two three four five six seven eight nine now", "phone", "plus one two three four five six seven eight nine"),
    ("call +49 171 five five five 1234 now", "phone", "+49 171 five five five 1234"),
    ("call +49 171 five 551234 now", "phone", "+49 171 five 551234"),
    ("host one nine two dot one six eight dot one dot one is up", "ip", "one nine two dot one six eight dot one dot one"),
    ("host 10.0.zero.7 is up", "ip", "10.0.zero.7"),
    ("card four one one one 1111 1111 111 one, thanks", "card", "four one one one 1111 1111 111 one"),
])
def test_disguises_are_reported_where_they_stand(text, kind, part):
    start = text.index(part)
    assert find_spans(text) == [(kind, start, start + len(part), True)]


def test_other_languages_are_no_disguise():
    assert find_spans("Привет, почта в доме. Look at example.com at noon") == []


def test_spelled_digits_in_prose_are_no_personal_data():
    assert find_spans("One of the two, or three four five. Dot one is 7 or eight dot nine. Call +49 one day.") == []


def test_licences_need_their_sentences_in_order():
    assert [x[0] for x in find_licenses(MIT)] == ["MIT"]
    first, second = MIT.split("conditions:")
    assert find_licenses(second + first + "conditions:") == []
    assert find_licenses("a b c\nReleased under the MIT License.\nd") == [("MIT", 6, 37)]
    assert [x[0] for x in find_licenses("Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.")] == ["CC-BY-NC-4.0", "Apache-2.0"]


def test_odd_rows(spark):
    texts = [None, "", "a " * 40_000 + "x@y.zz", "Released under the MIT License.", "Released under the MIT License."]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)] + [(None, "1.2.3.4")], "doc_id long, text string").selectExpr("*", "1 as spans0", "2 as license0")
    assert sorted(len(r.spans) for r in with_personal_data(docs).collect()) == [0, 0, 0, 0, 1, 1]
    assert [(r.doc_id, r.license, r.start) for r in scan_licenses(docs).collect()] == [(1, "MIT", 0), (2, "MIT", 0)]
    assert with_personal_data(docs.limit(0)).collect() == scan_licenses(docs.limit(0)).collect() == []


def test_long_runs_beside_a_disguise_take_linear_time():
    # Made-up texts; each used to take hours.
    n = 1_000_000
    texts = ["a" * n + "а@x.com", "one" + " " * n + "[at] x", "1" * n + " five five", "deadbeef01" * (n // 10) + " аb", "aａ" * (n // 2), "a@b.co " * 60_000 + "x (at) y dot com"]
    started = time.monotonic()
    found = [find_spans(text) for text in texts]
    assert time.monotonic() - started < 60
    assert found[0] == [("email", 0, n + 7, True)] and found[1:5] == [[], [], [], []] and len(found[5]) == 60_001

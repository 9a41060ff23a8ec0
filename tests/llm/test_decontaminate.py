"""Benchmark passages in documents: planted copies, substituted words, odd rows."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from curato.llm.decontaminate import PIECE_WORDS, find_contamination, pieces

RNG = random.Random(5)


def prose(n: int) -> list[str]:
    """Made-up words for the test."""
    return ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 6))) for _ in range(n)]


def found(spark, docs, items, **options):
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as words")
    b = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 as doc_id")
    return {(r.doc_id, r.item_id) for r in find_contamination(d, b, **options).collect()}


def test_finds_copies_and_substitutions(spark):
    items = [prose(n) for n in (6, 9, 15, 30, 60)]
    docs, expected = [], set()
    for i, item in enumerate(items):
        changed = [w if k % 9 != 4 or len(item) < 15 else "zzz" for k, w in enumerate(item)]
        docs += [(10 * i, " ".join(prose(50) + item + prose(40))), (10 * i + 1, ", ".join(changed).upper() + "."),
                 (10 * i + 2, " ".join(prose(30) + item[: len(item) // 5] + prose(30))), (10 * i + 3, " ".join(prose(300)))]
        expected |= {(10 * i, i), (10 * i + 1, i)}
    rows = [(i, " ".join(item)) for i, item in enumerate(items)]
    assert found(spark, docs, rows) == expected
    assert found(spark, docs, rows, block_words=20) == expected


def test_short_items_with_a_changed_word(spark):
    items = [prose(n) for n in (5, 6, 9, 14)]
    docs, expected = [], set()
    for i, item in enumerate(items):
        for k in range(len(item)):
            changed = {k, (k + 5) % len(item)} if len(item) >= 10 else {k}
            docs.append((100 * i + k, " ".join(prose(20) + ["zzz" if j in changed else w for j, w in enumerate(item)] + prose(20))))
            expected.add((100 * i + k, i))
    assert found(spark, docs, [(i, " ".join(item)) for i, item in enumerate(items)]) == expected


def test_copies_from_the_middle_of_a_long_item(spark):
    item = prose(80)
    docs = [(n, " ".join(prose(30) + item[30: 30 + n] + prose(30))) for n in (8, 14, 18, 22, 30)]
    assert found(spark, docs, [(1, " ".join(item))]) == {(n, 1) for n in (14, 18, 22, 30)}


def test_odd_rows(spark):
    passage = " ".join(prose(20))
    docs = [(1, passage), (1, passage), (2, None), (3, ""), (None, passage), (4, "... !"), (5, "the " * 20_000 + passage)]
    items = [(1, passage), (1, passage), (2, None), (3, "  "), (None, passage), (4, "of the"), (5, passage)]
    assert found(spark, docs, items) == {(1, 1), (1, 5), (5, 1), (5, 5)}
    assert found(spark, docs, []) == set()
    assert found(spark, [], items) == set()


def test_texts_that_repeat_themselves(spark):
    """Runs of one word or phrase are found wherever they lie, and long ones don't multiply the work."""
    rest = prose(12)
    items = [(1, "ha " * 200), (2, "one two three " * 70), (3, "so " * 40 + " ".join(rest))]
    docs = [
        (1, "ha " * 100_000), (2, " ".join(prose(30)) + " ha" * 30 + " " + " ".join(prose(30))), (3, "ha " * 9),
        (4, "two three one " * 30_000), (5, "three one " * 500), (6, "so " * 90 + " ".join(rest)), (7, "ha " * 60 + "x " + "ha " * 60),
    ]
    start = time.monotonic()
    assert found(spark, docs, items) == {(1, 1), (2, 1), (4, 2), (6, 3), (7, 1)}
    assert time.monotonic() - start < 60


def test_every_whole_item_of_the_tables_is_found(spark, sf001):
    docs, bench = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    whole = docs.join(F.broadcast(bench.select("item_id", F.col("text").alias("passage"))), F.expr("contains(text, passage)"))
    expected = {(r.doc_id, r.item_id) for r in whole.collect()}
    got = {(r.doc_id, r.item_id) for r in find_contamination(docs, bench).collect()}
    assert expected and expected <= got
    assert len(got - expected) <= len(expected) // 20


def test_rows_stay_small_in_long_documents(spark):
    words = list(range(5000))
    docs = spark.createDataFrame([(1, words), (2, words[:3]), (3, [])], "doc long, words array<long>")
    own = {1: [], 2: [], 3: []}
    for r in pieces(docs, reach=8).collect():
        assert len(r.words) < 2 * PIECE_WORDS and r.words == words[r.start: r.start + len(r.words)]
        own[r.doc] += range(r.start + r.first_at, r.start + r.last_at + 1)
    assert {k: sorted(v) for k, v in own.items()} == {1: words, 2: [0, 1, 2], 3: [0]}


def test_passages_across_pieces_keep_their_places(spark):
    item = prose(40)
    starts = [PIECE_WORDS * k + d for k, d in enumerate((0, -1, -20, -39, -45, 1))]
    docs = [(i, " ".join(prose(at) + item + prose(400))) for i, at in enumerate(starts)]
    got = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id: (r.similarity, r.first_word, r.end_word) for r in got.collect()} == {i: (1.0, max(at, 0), max(at, 0) + 40) for i, at in enumerate(starts)}

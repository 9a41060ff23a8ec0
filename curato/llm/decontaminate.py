"""Find benchmark passages in training documents by spaced-seed hashing.

A seed is a fixed mask over consecutive words: the words under a 1 are hashed,
those under a 0 are ignored, so a passage with substituted words is still found
wherever the changed words fall on ignored positions.  Hashes of the benchmark
are joined with those of every position of every document; around each hit the
two word sequences are laid side by side and must agree.  Everything is built
from Spark's own functions, and documents are never shuffled: a benchmark too
large to broadcast is searched in blocks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

#: Words hashed (1) and ignored (0).
SEEDS = ("1110010111", "110100110101", "1011011")
#: For items of under `PASSAGE` words.  Cut into fives, an item with a fifth of its words changed has a five with one change at most, and one of these fits there.
SHORT_SEEDS = ("1111", "10111", "11011", "11101")
#: Words of a longer item that are enough to be a passage of it.
PASSAGE = 16
#: Benchmark words that are broadcast at a time, about.
BLOCK_WORDS = 500_000
#: Words after which a text may start over and still count as repeating itself.
PERIOD = 8
#: Positions of a document that are searched from one piece of it.
PIECE_WORDS = 256


def words_of(text: Column) -> Column:
    """The text's lower-case runs of letters and digits, each as a 64-bit hash: cheaper to compare and to combine."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), lambda word: F.xxhash64(word))


def _seed_hash(number: int, seed: str, words: str, at: str) -> Column:
    """The hash of the words under the seed's ones when it lies at position `at`; seeds never share a hash."""
    return F.xxhash64(F.lit(number), *[F.get(F.col(words), F.col(at) + k) for k, bit in enumerate(seed) if bit == "1"])


def _seeds(shortest: int) -> list[tuple[str, int, int]]:
    """The seeds, each with the least and the most words of the items that it is for; none that only items under `shortest` words need."""
    tiny = [("1" * n, n, n) for n in range(1, 4)]
    seeds = [*tiny, *((s, 4, PASSAGE - 1) for s in SHORT_SEEDS), *((s, PASSAGE, 1 << 30) for s in SEEDS)]
    return [s for s in seeds if s[2] >= shortest]


def _inside_repetition(words: str, at: str) -> Column:
    """Whether the text repeats itself both before and after position `at`, as in a long run of one word.

    Such positions need no search: laying the ends of two repetitions on each other
    makes at least as many words agree as laying their middles on each other, and
    there would be as many hits as the product of their lengths.
    """
    span = max(map(len, SEEDS))
    here = F.slice(words, F.col(at) + 1, span)
    before = [(F.col(at) >= d) & (F.slice(words, F.greatest(F.col(at) - d, F.lit(0)) + 1, span) == here) for d in range(1, PERIOD + 1)]
    after = [F.slice(words, F.col(at) + d + 1, span) == here for d in range(1, PERIOD + 1)]
    return reduce(or_, before) & reduce(or_, after)


def pieces(docs: DataFrame, reach: int) -> DataFrame:
    """The documents (doc, words) in pieces (doc, words, start, first_at, last_at), so that a row stays small however long its document is.

    `start` is the place of the piece's first word in the document.  The positions
    from `first_at` to `last_at` of a piece are its own; around them it holds all
    words that a search at these positions looks at.
    """
    before, after = max(reach, PERIOD), max(map(len, SEEDS)) + max(reach, PERIOD)
    last = F.greatest(F.size("words") - 1, F.lit(0))
    cut = docs.select("doc", "words", last.alias("last"), F.explode(F.sequence(F.lit(0), last, F.lit(PIECE_WORDS))).alias("own"))
    start = F.greatest(F.col("own") - before, F.lit(0))
    return cut.select(
        "doc", F.slice("words", start + 1, F.lit(before + PIECE_WORDS + after)).alias("words"), start.alias("start"),
        (F.col("own") - start).alias("first_at"), (F.least(F.col("own") + PIECE_WORDS - 1, F.col("last")) - start).alias("last_at"),
    )


def _hits(docs: DataFrame, items: DataFrame, seeds: list[tuple[str, int, int]], reach: int, similarity: float) -> DataFrame:
    seeded = items.select("item_id", "item_words", F.explode(F.sequence(F.lit(0), F.size("item_words") - 1)).alias("item_at"))
    seeded = seeded.where(~_inside_repetition("item_words", "item_at")).select("item_id", "item_at", F.inline(F.array(*[
        F.struct(F.lit(k).alias("seed"), ((F.col("item_at") + len(s) <= F.size("item_words")) & F.size("item_words").between(least, most)).alias("fits"),
                 _seed_hash(k, s, "item_words", "item_at").alias("hash"))
        for k, (s, least, most) in enumerate(seeds)
    ]))).where("fits").groupBy("hash").agg(F.collect_list(F.struct("item_id", "item_at")).alias("places"))
    at = pieces(docs, reach).select("doc", "words", "start", F.explode(F.sequence("first_at", "last_at")).alias("at"))
    hashed = at.select("doc", "words", "start", "at", F.explode(F.array(*[_seed_hash(k, s, "words", "at") for k, (s, _, _) in enumerate(seeds)])).alias("hash"))
    places = F.when(~_inside_repetition("words", "at"), F.col("places"))
    met = hashed.join(F.broadcast(seeded), "hash").select("doc", "words", F.col("start").alias("piece_at"), "at", F.inline(places)).join(F.broadcast(items), "item_id")
    span = max(map(len, SEEDS))
    aligned = met.select(
        "doc", "item_id", "words", "item_words", "piece_at", (F.col("at") - F.col("item_at")).alias("shift"),
        F.greatest(F.lit(0), F.col("item_at") - reach).alias("first"),
        F.least(F.size("item_words"), F.col("item_at") + span + reach).alias("end"),
    )
    agree = F.filter(
        F.sequence(F.col("first"), F.col("end") - 1),
        lambda k: (k + F.col("shift") >= 0) & (F.get("item_words", k) == F.get("words", F.greatest(F.lit(0), k + F.col("shift")))),
    )
    # All words around the seed, and each stretch of them that is long enough for a passage.
    width = F.least(F.lit(PASSAGE), F.col("end") - F.col("first"))
    compared = aligned.select("doc", "item_id", (F.col("piece_at") + F.col("shift")).alias("item_start"), "first", "end", width.alias("width"), agree.alias("agree")).where(F.size("agree") >= similarity * F.col("width"))
    stretch = lambda start, length: F.struct(
        (F.size(F.filter("agree", lambda k: (k >= start) & (k < start + length))) / length).alias("similarity"), start.alias("start"), (start + length).alias("end"),
    )
    stretches = F.concat(
        F.array(stretch(F.col("first"), F.col("end") - F.col("first"))),
        F.transform(F.sequence(F.col("first"), F.greatest(F.col("first"), F.col("end") - F.col("width"))), lambda start: stretch(start, F.col("width"))),
    )
    return (
        compared.select("doc", "item_id", "item_start", F.inline(F.filter(stretches, lambda x: x["similarity"] >= similarity)))
        .groupBy("doc", "item_id")
        .agg(F.max("similarity").alias("similarity"), F.greatest(F.min(F.col("start") + F.col("item_start")), F.lit(0)).alias("first_word"),
             F.max(F.col("end") + F.col("item_start")).alias("end_word"))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_words: int = 5, reach: int = 8, similarity: float = 0.8, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Which documents hold passages of which benchmark items (`item_id`, `text`).

    Returns one row per document and item: (`id_col`, item_id, similarity,
    first_word, end_word), the last two bounding the words that match.  A hit
    counts if at least `similarity` of the item's words around it stand at the same
    places in the document: of all words up to `reach` to either side of the seed,
    or of `PASSAGE` words in a row among them, or of the whole item if it is shorter.
    Items under `min_words` words (NULL and blank ones too) are not searched:
    they would match anywhere.  Documents with a NULL id or text, and those that
    hold no passage, have no row; repeated rows and repeated items count once.
    """
    items = (
        benchmark.select("item_id", words_of(F.col("text")).alias("item_words"))
        .where((F.size("item_words") >= min_words) & F.col("item_id").isNotNull()).distinct()
    )
    total, shortest = items.agg(F.sum(F.size("item_words")), F.min(F.size("item_words"))).first()
    if not total:
        shortest = min_words
    seeds = _seeds(shortest)
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("doc"), words_of(F.col(text_col)).alias("words"))
    blocks = -(-(total or 1) // block_words)
    found = [
        _hits(texts, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k) if blocks > 1 else items, seeds, reach, similarity)
        for k in range(blocks)
    ]
    return reduce(DataFrame.unionAll, found).withColumnRenamed("doc", id_col)

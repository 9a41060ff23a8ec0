"""Top-k search, conversations from quotes, and token files."""

from __future__ import annotations

import os
import tracemalloc
import zlib

import numpy as np

from curato.llm import topk
from curato.llm.quotes import conversations
from curato.llm.grammar import compress, expand, expansions, read_range
from curato.llm.jobs import tokenizer_file
from curato.llm.tokens import SHARD_IDS, read_tokens, write_tokens
from curato.llm.wordcache import CachedEncoder


def test_top_k_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 70)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 9)
    rng = np.random.default_rng(5)
    x = rng.integers(-4, 5, (300, 6))
    x[:40] = x[0]  # many ties
    rows = [(int(i), [int(v) for v in r]) for i, r in enumerate(x)]
    vectors = spark.createDataFrame(rows + [(900, [1, 2]), (901, [3, 1])], "id long, vector array<long>")
    got = {tuple(r) for r in topk.top_k(vectors, vectors.where("id % 10 = 0"), 4).collect()}
    expected = {(900, 1, 901, 5)}
    for i in range(0, 300, 10):
        score = x @ x[i]
        best = [j for j in np.lexsort((np.arange(300), -score)) if j != i][:4]
        expected |= {(i, k + 1, int(j), int(score[j])) for k, j in enumerate(best)}
    assert got == expected
    assert topk.top_k(vectors.limit(0), vectors, 3).collect() == []


def test_conversations_from_quotes(spark):
    # Made-up messages.
    rows = [
        (1, "Hello,\nwho has the key?"), (2, "I do.\n\nOn Monday, A wrote:\n> Hello,\n> who has the key?"),
        (3, "Thanks!\n> I do.\n>\n> On Monday, A wrote:\n>> Hello,\n>> who has the key?"), (4, "Me neither.\n> who knows?"),
        (5, None), (6, ""), (7, "Hello,\nwho has the key?"), (8, "No.\n> I do."), (None, "lost"), (None, "> lost"), (6, ""),
    ]
    messages = spark.createDataFrame(rows, "message_id long, text string").selectExpr("*", "1 as top", "2 as level")
    got = conversations(messages).collect()
    assert {(r.message_id, r.conversation_id, r.level, r.parent_id) for r in got if r.message_id} == {
        (1, 1, 0, None), (2, 1, 1, 1), (3, 1, 2, 2), (4, 4, 0, None), (5, 5, 0, None), (6, 6, 0, None), (7, 7, 0, None), (8, 1, 2, 2)}
    assert {r.message_id: r.text for r in got if r.message_id}[2] == "I do."
    assert len(got) == 10
    assert conversations(messages.limit(0)).collect() == []


def test_grammar_round_trip():
    rng = np.random.default_rng(6)
    for vocabulary in (50, 49_408, 70_000):
        ids = np.concatenate([rng.integers(0, 50, 4000), np.full(101, 7), np.tile([1, 2, 3], 500)]).astype(np.uint32)
        starts = np.array([0, 0, 5, 5, 3000, len(ids) - 1, len(ids)])
        g = compress(ids, starts, vocabulary, least=4)
        table = expansions(g)
        assert len(g.symbols) < len(ids) and (expand(g.symbols, table) == ids).all()
        for k, (a, b) in enumerate(zip(starts, starts[1:])):
            assert (read_range(g, table, k, 0, b - a) == ids[a:b]).all()
            assert (read_range(g, table, k, 2, 900) == ids[a:b][2:900]).all()


def test_a_shard_is_compressed_in_little_memory():
    ids = (np.random.default_rng(1).zipf(1.3, SHARD_IDS) % 49_000).astype(np.uint32)
    tracemalloc.start()
    compress(ids, np.arange(0, SHARD_IDS + 1, 512), 49_152)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20


def test_new_pieces_are_encoded_together():
    # Made-up words with marks, digits, capitals, accents and combining accents.
    texts = [" ".join(f"w{k}% {k}-été's" for k in range(500)), "Ça e\u0301t \u0301x İstanbul\u2003ΣΑΣ", "", " ", "a\tb \u00a0 c", "straße, naïf. über,,x 你好 \u0085"]
    encoder = CachedEncoder(tokenizer_file())
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    given, tokenizer = [], encoder.tokenizer

    class Counting:
        def __getattr__(self, name):
            return lambda some, **options: given.extend(some) or getattr(tokenizer, name)(some, **options)

    encoder.tokenizer = Counting()
    ids, sizes = encoder.encode(texts)
    assert ids.tolist() == sum(expected, []) and sizes.tolist() == list(map(len, expected))
    assert len(given) == 1


def test_token_files_hold_what_the_tokenizer_gives(spark, sf0001, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [(-3, None), (-2, ""), (-1, "ΟΔΟΣ İX é 'S ,. x., (y). Z,\tq r <|endoftext|> 12.5, A. b"), (None, "no id"), (5, "twice"), (5, "twice")]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    write_tokens(docs, f"{scratch}/tokens", path, 2)
    got = read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, []).append(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2])
    assert [r.doc_id for r in got] == sorted((d for d in (r.doc_id for r in docs.collect())), key=lambda d: (d is not None, d))
    for r in got:
        assert r.ids in texts[r.doc_id] and r.start == start and r.n_tokens == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        start += r.n_tokens

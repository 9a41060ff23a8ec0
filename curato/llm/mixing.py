"""Mix a corpus to target shares of domains, where documents may belong to several domains at once.

A classifier learnt from a labelled table gives each document posteriors over
the domains.  A document's rate says how often it should enter the training
mix; the rates are fitted by projected-gradient least squares, so that the
expected tokens of every domain match the targets.  Everything runs on Spark's
own functions; the driver holds one number per domain.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from curato.llm.common import bounded_sample, stored

#: Labelled documents that the classifier learns from, at most.
MAX_LABELLED = 10_000
#: Words are told apart by this many hashes, so the table of what they say has a fixed size and knows every word.
BUCKETS = 1 << 16
#: How much of each word's evidence may count; words of a text aren't independent.
_TRUSTS = (1.0, 0.5, 0.25, 0.1, 0.05, 0.02)


def _buckets(text: Column) -> Column:
    return F.transform(F.array_remove(F.split(F.lower(text), r"\s+"), ""), lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int"))


def _evidence(docs: DataFrame, weights: DataFrame, size: int, *kept: str) -> DataFrame:
    """Rows (doc_id, `kept`, tokens, s0, s1, ...): a document's words and the sums of what they say for each domain."""
    known = F.broadcast(weights.select("bucket", *[F.col("w")[k].alias(f"w{k}") for k in range(size)]))
    return (
        docs.select("doc_id", *kept, F.explode_outer(_buckets(F.col("text"))).alias("bucket")).join(known, "bucket", "left")
        .groupBy("doc_id", *kept).agg(F.count("bucket").alias("tokens"), *[F.coalesce(F.sum(f"w{k}"), F.lit(0.0)).alias(f"s{k}") for k in range(size)])
    )


def _posteriors(size: int, trust: float) -> list[Column]:
    """The domains' probabilities from their sums of evidence."""
    most = F.greatest(*[F.col(f"s{k}") for k in range(size)]) if size > 1 else F.col("s0")
    odds = [F.exp(F.lit(trust) * (F.col(f"s{k}") - most)) for k in range(size)]
    return [o / sum(odds[1:], odds[0]) for o in odds]


def word_evidence(docs: DataFrame, labelled: DataFrame, domains: list[str], max_labelled: int = MAX_LABELLED) -> tuple[DataFrame, float]:
    """What words say about their document's domain, and how far to trust them.

    Rows (bucket, w): `w` holds the logarithm of the share of each domain's
    words that fall into the bucket.  Learnt from the texts of `docs` (doc_id, text)
    whose ids `labelled` (doc_id, domain) lists, from `max_labelled` of them at most;
    domains weigh the same.  A fifth of them is kept apart, and the trust is the
    factor on the words' sums that predicts these best.
    """
    sample = bounded_sample(labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).select("doc_id", "domain"), "doc_id", max_labelled)
    apart = F.pmod(F.xxhash64("doc_id", F.lit("apart")), F.lit(5)) == 0
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").withColumn("apart", apart), "labelled-texts")
    seen = texts.where("not apart").select("domain", F.explode(F.array_distinct(_buckets(F.col("text")))).alias("bucket"))
    counts = stored(
        docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
        .join(seen.groupBy("bucket").agg(*[F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)]), "bucket", "left").na.fill(0), "words",
    )
    # Domains without labels get even counts, which speak for none.
    totals = counts.agg(*[F.coalesce(F.sum(f"n{k}"), F.lit(0)) for k in range(len(domains))]).first()
    weights = stored(counts.select("bucket", F.array(*[
        F.log((F.col(f"n{k}") + 0.01) / (totals[k] + 0.01 * BUCKETS)) for k in range(len(domains))
    ]).alias("w")), "word-evidence")
    known = _evidence(texts.where("apart"), weights, len(domains), "domain").where("tokens > 0")

    def surprise(trust: float) -> Column:
        right = F.coalesce(*[F.when(F.col("domain") == d, p) for d, p in zip(domains, _posteriors(len(domains), trust))])
        return F.avg(-F.log(F.greatest(right, F.lit(1e-12))))

    losses = known.agg(*[surprise(t) for t in _TRUSTS]).first()
    return weights, min((loss, -t) for loss, t in zip(losses, _TRUSTS))[1] * -1 if losses[0] is not None else _TRUSTS[-1]


def domain_posteriors(docs: DataFrame, model: tuple[DataFrame, float], domains: list[str]) -> DataFrame:
    """Rows (doc_id, tokens, p0, p1, ...): a document's words, and how likely it belongs to each domain by all of them.

    Documents without a word belong to all domains alike.  NULL texts have
    no tokens.  Rows that share an id are taken together as one document.
    """
    weights, trust = model
    return _evidence(docs, weights, len(domains)).select(
        "doc_id", "tokens", *[p.alias(f"p{k}") for k, p in enumerate(_posteriors(len(domains), trust))]
    )


def fit_rates(
    members: DataFrame, targets: dict[str, float], total_tokens: float | None = None, min_rate: float = 0.0,
    tolerance: float = 1e-3, max_rounds: int = 60,
) -> DataFrame:
    """`members` (doc_id, tokens, p0, ...) with the fitted `rate` of every document.

    Minimises the squared distance of the domains' expected tokens from their
    targets over all rates of at least `min_rate`, starting from one copy of each
    document.  `total_tokens` is the size of the mix; by default it is the
    smallest at which no domain has to give up tokens.  Distances are weighted by
    the inverse of the domains' overlap, which makes one step of length 1 exact
    wherever no rate meets its bound.  Ends when every domain is within
    `tolerance` of its target, or when a round brings it no nearer.
    """
    size = len(targets)
    p = [F.col(f"p{k}") for k in range(size)]
    overlap = members.agg(*[F.coalesce(F.sum(F.col("tokens") * p[i] * p[j]), F.lit(0.0)) for i in range(size) for j in range(size)]).first()
    overlap = np.array(overlap, float).reshape(size, size)
    weights = np.array(list(targets.values()), float) / sum(targets.values())
    have = overlap.sum(axis=1)
    wanted = weights * (total_tokens if total_tokens is not None else max([h / w for h, w in zip(have, weights) if w > 0], default=0.0))
    step = np.linalg.pinv(overlap, rcond=1e-9)
    state, before = members.withColumn("rate", F.greatest(F.lit(min_rate), F.lit(1.0))), np.inf
    for done in range(1, max_rounds + 1):
        now = state.agg(*[F.coalesce(F.sum(F.col("rate") * F.col("tokens") * q), F.lit(0.0)) for q in p]).first()
        missing = wanted - np.array(now, float)
        far = float(np.abs(missing).max() / max(wanted.sum(), 1.0))
        if far <= tolerance or far >= before:
            break
        before = far
        move = step @ missing
        change = sum((F.lit(float(m)) * q for m, q in zip(move[1:], p[1:])), F.lit(float(move[0])) * p[0])
        state = state.withColumn("rate", F.greatest(F.lit(min_rate), F.col("rate") + change))
        if done % 10 == 0:
            state = stored(state, "rates")
    return state


def mix_to_targets(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], total_tokens: float | None = None, min_rate: float = 0.0
) -> DataFrame:
    """How often each document enters a mix with the target token shares of `targets` (domain: weight).

    `docs` has doc_id and text, `labelled` has doc_id and domain.  Returns rows
    (doc_id, tokens, one probability per domain under the domain's name, rate,
    copies).  `copies` is the rate rounded up or down by a fixed draw from the
    id, so that its expected value is the rate.  NULL and empty texts keep their
    row with no tokens; an empty table gives no rows.
    """
    domains = list(targets)
    model = word_evidence(docs, labelled, domains)
    members = stored(domain_posteriors(docs, model, domains), "members")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return fit_rates(members, targets, total_tokens, min_rate).select(
        "doc_id", "tokens", *[F.col(f"p{k}").alias(d) for k, d in enumerate(domains)], "rate",
        F.floor(F.col("rate") + draw).cast("int").alias("copies"),
    )

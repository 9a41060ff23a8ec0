"""From raw documents to token files: filter, de-duplicate, decontaminate, mix, encode.

Each stage takes (spark, docs, folder), where `folder` holds the other tables,
and works on all documents that the stage before it kept.  All stages but the
last return the columns of `documents`.  NULL and empty texts pass through the
stages like other short texts; after the first stage, rows that share a doc_id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from curato.llm import decontaminate, jobs, mixing, quality, simhash, tokens
from curato.llm.common import stored
from curato.plans.tables import table
from curato.sources.workspace import fresh_folder


def unused(columns: list[str], name: str) -> str:
    """`name`, with underscores until no column has it."""
    while name.lower() in {c.lower() for c in columns}:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the quality classifier rejects; each row is judged by its own text."""
    model, score = jobs.fit_quality(spark, folder, docs), unused(docs.columns, "quality_score")
    return quality.with_quality_score(docs, model, score_col=score).where(F.col(score) >= jobs.GOOD).select(*docs.columns)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the ids in `dropped`; the ids are written first, so that Spark knows whether they are few enough to send around."""
    gone = stored(dropped.select("doc_id").distinct(), "dropped")
    return docs.join(gone, docs["doc_id"] == gone["doc_id"], "left_anti")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    groups = simhash.simhash_near_duplicates(docs)
    return without(docs, groups.where("component_id != doc_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that hold passages of the benchmark."""
    return without(docs, decontaminate.find_contamination(docs, table(spark, folder, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents repeated until the languages have their shares of the tokens; each stays at least once."""
    rates = mixing.mix_to_targets(docs, jobs.languages(spark, folder, docs), jobs.LANGUAGE_SHARES, min_rate=1.0)
    more = stored(rates.where("copies > 1 and doc_id is not null").select("doc_id", "copies"), "copies")
    copy = F.explode(F.sequence(F.lit(1), F.coalesce(more["copies"], F.lit(1)))).alias(unused(docs.columns, "copy"))
    return docs.join(more, docs["doc_id"] == more["doc_id"], "left").select(*[docs[c] for c in docs.columns], copy).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mix, and what they hold for each document."""
    files = fresh_folder(spark, "tokens")
    tokens.write_tokens(docs, files, jobs.tokenizer_file(), jobs.END_OF_DOCUMENT)
    return tokens.read_tokens(spark, files, with_ids=False)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("mixing sources to target weights", mixed),
    ("token-ID / binary output", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from `documents` on; each stage's result is written and read again by the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").replace("/", ""))
    return docs

"""The corpus operators as jobs over a folder of tables.

Each job takes (spark, folder) and works through its whole table: `documents`,
`labels`, `benchmark` or `embeddings`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from curato.llm import decontaminate, langid, licenses, mixing, pii, quality, repeats, resampling, simhash, tokens, topk
from curato.plans.tables import table
from curato.sources.workspace import fresh_folder

#: Documents scored at or above this are good.
GOOD = 0.3
#: Shares of tokens that the languages get in the mix.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
END_OF_DOCUMENT = 2


def held_out() -> Column:
    """A fifth of the documents, chosen by their ids, which the classifier never learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def fit_quality(spark: SparkSession, folder: str, docs: DataFrame) -> quality.AdditiveModel:
    return quality.fit_quality_model(docs, table(spark, folder, "labels").where(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, from 0 to 1, and whether that is good enough to keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return quality.with_quality_score(docs, fit_quality(spark, folder, docs)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    return simhash.simhash_near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and where."""
    return decontaminate.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def languages(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """The labelled documents with their language as the domain."""
    labelled = table(spark, folder, "labels").select("doc_id").distinct()
    return docs.select("doc_id", F.col("lang").alias("domain")).join(labelled, "doc_id", "left_semi")


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take each document so that the languages reach their shares."""
    docs = table(spark, folder, "documents")
    return mixing.mix_to_targets(docs, languages(spark, folder, docs), LANGUAGE_SHARES)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to compressed token files and report what the files hold."""
    files = fresh_folder(spark, "tokens")
    tokens.write_tokens(table(spark, folder, "documents"), files, tokenizer_file(), END_OF_DOCUMENT)
    return tokens.read_tokens(spark, files, with_ids=False)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents name or hold, and where."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 50-byte passages of earlier ones, as a digest."""
    return repeats.remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document.

    The counts and `base_sha256` cover what stands there undisguised; `spans`
    lists all of it as kind:start:end.
    """
    found = pii.with_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def counted(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[counted(kind) for kind in pii.KINDS],
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def whole_number_vectors(spark: SparkSession, folder: str, *kept: str) -> DataFrame:
    """Rows (id, vector, and the `kept` columns) with components in 1/256; vectors that lack a finite component are left out."""
    return table(spark, folder, "embeddings").where(
        "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    ).select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"), *kept)


def similar_vectors(spark: SparkSession, folder: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k vectors most like each query vector, by inner product of components in 1/256; every 50th vector is a query."""
    vectors = whole_number_vectors(spark, folder)
    return topk.top_k(vectors, vectors.where(F.pmod("id", F.lit(every)) == 0), k)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs = table(spark, folder, "documents")
    model = langid.fit_languages(docs.where(~held_out()))
    return langid.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )


def benchmark_like(spark: SparkSession, folder: str, percent: int = 10) -> DataFrame:
    """Draw a tenth of the documents so that their words resemble those of the benchmark."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent)

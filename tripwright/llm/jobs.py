"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.decontaminate import mark_leaks
from tripwright.llm.exact_dedup import mark_copies
from tripwright.llm.license_scan import find_licenses
from tripwright.llm.mixing import draw_mix, mix_sources
from tripwright.llm.near_dedup import drop_near_duplicates, near_duplicates
from tripwright.llm.quality import learn_quality, score_quality
from tripwright.llm.secret_scan import BASE_RULES, find_secrets
from tripwright.llm.sharding import shard_documents
from tripwright.llm.staging import unused
from tripwright.llm.substring_dedup import remove_repeats
from tripwright.llm.token_alignment import align_tokens
from tripwright.llm.toxicity import learn_toxicity, score_toxicity
from tripwright.llm.web_archive import read_packages, write_packages


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which of the documents with its text stays."""
    return mark_copies(table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its place in eight shards of near equal bytes."""
    text = F.coalesce("text", F.lit(""))
    return shard_documents(table(spark, data_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def held_out(doc_id: Column, parts: int = 3, part: int = 1) -> Column:
    """Whether a document's label is kept from the classifier: one of `parts` equal parts is."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the probability that it is of good quality, learned from two thirds of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn_quality(docs, table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many of its words a mix with weights 5, 2, 1 of the sources takes."""
    return mix_sources(table(spark, data_dir, "documents")).documents.drop("key", "copy")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the group of near copies it is in: 85 of 100 three-word shingles shared."""
    return near_duplicates(table(spark, data_dir, "documents"), k=3, percent=85).drop("row_hash")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many secrets of the base kinds it has, and where all kinds are."""
    found = find_secrets(table(spark, data_dir, "documents"))
    base = [rule.kind for rule in BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s.kind.isin(*kinds))
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(listed(of_kind(*base)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each licence text or notice in a document, with how much of it matches and where."""
    return find_licenses(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item that a document holds, word for word or reworded."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_leaks(docs, table(spark, data_dir, "benchmark")).select("doc_id", F.inline("leaks"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page as read back from web archives that hold equal payloads once."""
    packages = write_packages(table(spark, data_dir, "pages"))
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how much goes when 50-byte strings of earlier documents are removed."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the probability that it is toxic, learned from three quarters of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    kept = held_out(F.col("doc_id"), 4, 2)
    model = learn_toxicity(docs, table(spark, data_dir, "labels").where(~kept))
    return score_toxicity(docs, model).select("doc_id", kept.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For each document, how its tokens of a byte-level and a sentence-piece vocabulary are linked.

    tokenizer_dir: the folder with the vocabularies; that which TOKENIZER_DIR names by default.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality classifier, learned from all labels, takes for good.

    Rows are judged by their text alone, so repeated ones stay or go together; null and empty texts are
    judged by having no words. Without any label for these documents, all stay.
    """
    model = learn_quality(docs.select("doc_id", "text"), table(spark, data_dir, "labels"))
    [score] = unused(docs, "_score")
    return score_quality(docs, model, score_col=score).where(F.col(score) >= 0.5).drop(score)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 of 100 five-word shingles, that with the smallest doc_id.

    Of repeated rows one stays. Texts without words are near copies of nothing, so they all stay.
    """
    return drop_near_duplicates(docs)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no item of the benchmark; null and empty texts hold none, nor does an empty benchmark leak."""
    [leaks] = unused(docs, "_leaks")
    return mark_leaks(docs, table(spark, data_dir, "benchmark"), out_col=leaks).where(F.size(leaks) == 0).drop(leaks)


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that the sources weigh 5, 2, 1 in turn, each document twice at most.

    Null is a source like others, and the last. Texts without words are never drawn.
    """
    return draw_mix(docs)


def shard_mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their shard of eight and their slot in it, null and empty texts included."""
    return shard_documents(docs)

"""Corpus jobs over a folder of tables, one Parquet dataset per table.

Each function takes (spark, folder), applies one operator to its whole table
and returns the result. The tables are ``documents`` (doc_id, text, lang,
source, n_chars), ``labels`` (doc_id, quality), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.llm import (
    line_quality,
    mixing,
    page_text,
    passages,
    prefix_bpe,
    quality_classifier,
    simhash,
    token_files,
    top_products,
    url_filter,
    warc,
)
from segmentflow.sources.shared import new_job_folder, stored
from segmentflow.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.filter_urls(read(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document, and whether it is good enough to keep."""
    return line_quality.judge_documents(read(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to compressed files, read them back and say where each document lies."""
    path = new_job_folder(spark, "tokens")
    token_files.write_tokens(read(spark, folder, "documents"), path)
    rows = token_files.read_tokens(spark, path)
    digests = stored(rows.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "tokens")
    return token_files.with_starts(digests).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    encoded = prefix_bpe.encode_texts(read(spark, folder, "documents"))
    return prefix_bpe.decode_ids(encoded).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and its group of near-duplicates."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(read(spark, folder, "pages"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training run sees, how often and when, if small sources count for more."""
    return mixing.mix_sources(read(spark, folder, "documents")).select(
        "row.doc_id", "row.source", "pass", "place", "weight"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that another document already holds."""
    return passages.repeated_passages(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as WARC and list what the archives hold."""
    path = new_job_folder(spark, "warc")
    pages = read(spark, folder, "pages")
    warc.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(spark, path).select(
        F.col("page").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products for every hundredth vector."""
    return top_products.top_products(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality by a classifier learned from two thirds of the labelled ones.

    The last third, chosen by a checksum of the id, is held out to measure it.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", "quality")
    model = quality_classifier.learn(documents, labels.where(~held_out))
    return quality_classifier.score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

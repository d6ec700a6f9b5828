"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes (spark, docs, folder) and returns a table. :func:`run` writes
it to the shared folder as Parquet and hands the written table to the next, so a
lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.llm import line_quality, mixing, passages, prefix_bpe, simhash
from segmentflow.sources.shared import stored
from segmentflow.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove menus, symbol junk and boilerplate lines, and documents made mostly of them."""
    return counted(line_quality.clean_documents(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that another document already holds."""
    return counted(passages.without_repeated_passages(docs))


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, so that they count for more in training.

    The documents are in the order of training, those of one block by a hash.
    """
    return mixing.mix_sources(docs).orderBy("place", F.xxhash64("row.doc_id", "pass")).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document in the order of training, with its ``place`` in it.

    Spark reads files in any order, so a row's place is that of its file among those
    of the mixed corpus, of its block in the file, and its own in the block.
    """
    place = F.struct(
        F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).try_cast("long").alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    # sorted before encoding, since sorting reads its input twice
    rows = docs.select(F.struct(place.alias("place"), F.col("doc_id")).alias("key"), "text").orderBy("key.place")
    return prefix_bpe.encode_texts(rows, "key").select("key.doc_id", "ids", "key.place")


def counted(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their texts are now."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mixture", source_mixture),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

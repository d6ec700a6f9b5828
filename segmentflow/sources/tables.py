"""Readers for the raw tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentflow.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its fixed schema.

    Column pruning and filter pushdown reach the Parquet scan, so callers
    should select and filter as early as they like without caching.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def segment_facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "segment_facts")


def segment_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "segment_exports")


def listens(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listens")


def listeners(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listeners")


def tracks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tracks")

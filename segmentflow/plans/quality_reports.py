"""Data-quality reports over the raw segment log and the text exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from segmentflow.functions.dates import dated
from segmentflow.operators import quality
from segmentflow.plans.segment_reports import observation_log
from segmentflow.sources import exports, tables


@dated
def segment_log_quality_report(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return quality.log_quality(tables.segment_facts(spark, folder), as_of)


def repeated_observations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_observations(observation_log(spark, folder))


@dated
def future_dated_facts(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return quality.future_dated(observation_log(spark, folder), as_of)


def segment_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.name_variants(tables.segment_facts(spark, folder))


def load_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.load_lateness(observation_log(spark, folder))


def busiest_timelines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.busiest_timelines(observation_log(spark, folder))


def classified_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return exports.classify_lines(tables.segment_exports(spark, folder))


def export_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted export lines as typed observations (no files written)."""
    return exports.accepted_observations(classified_export_lines(spark, folder))


def export_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return exports.file_report(classified_export_lines(spark, folder))


def export_order_violations(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Lines whose date goes backwards; in strict mode any such line raises ValueError."""
    found = exports.order_violations(export_observations(spark, folder))
    if strict and (first := found.first()):
        raise ValueError(f"dates go backwards in {first.file_name}, line {first.line_no}")
    return found

"""One-call runs of the batch jobs over a folder of raw tables.

Each function takes (spark, folder), runs a job into a new folder under the
session's shared checkpoint folder (``spark.checkpoint.dir``) and returns
what the job wrote, read back. They are the scheduled form of the jobs in
:mod:`segmentflow.plans.jobs`; the run date is today unless given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from segmentflow.functions.dates import dated
from segmentflow.plans import catch_up, jobs
from segmentflow.sources.shared import new_job_folder

#: Daily runs that a catch-up covers.
MISSED_RUNS = 7
#: How long before the run date the first of two incremental runs stops reading loads.
CUT_DAYS = 91


@dated
def run_daily_census(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return jobs.daily_census_job(spark, folder, new_job_folder(spark, "census"), as_of)


@dated
def run_census_text_export(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return jobs.census_text_export(spark, folder, new_job_folder(spark, "census_text"), as_of)


@dated
def run_daily_transitions(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return jobs.daily_transitions_job(spark, folder, new_job_folder(spark, "transitions"), as_of)


@dated
def run_flow_graph_export(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return jobs.flow_graph_export(spark, folder, new_job_folder(spark, "graph"), as_of)


def run_segment_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.segment_export_ingest(spark, folder, new_job_folder(spark, "ingest"))


def run_segment_log_curation(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.segment_log_curation(spark, folder, new_job_folder(spark, "curation"))


@dated
def run_value_segmentation(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return jobs.value_segmentation_job(spark, folder, new_job_folder(spark, "value_log"), as_of)


@dated
def run_daily_refresh(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return jobs.daily_refresh(spark, folder, new_job_folder(spark, "refresh"), as_of)


@dated
def run_census_incremental_refresh(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """Store the census of loads before the cut, then bring it up to date."""
    root = new_job_folder(spark, "census_incremental")
    cut = dt.datetime.combine(as_of - dt.timedelta(days=CUT_DAYS), dt.time())
    jobs.census_incremental_refresh(spark, folder, root, as_of, loaded_before=cut)
    return jobs.census_incremental_refresh(spark, folder, root, as_of)


@dated
def run_transitions_incremental_refresh(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """Store transitions of loads before the cut, then bring them up to date."""
    root = new_job_folder(spark, "transitions_incremental")
    cut = dt.datetime.combine(as_of - dt.timedelta(days=CUT_DAYS), dt.time())
    jobs.transitions_incremental_refresh(spark, folder, root, as_of, loaded_before=cut)
    return jobs.transitions_incremental_refresh(spark, folder, root, as_of)


def run_current_segment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.current_segment_upsert(spark, folder, new_job_folder(spark, "current_segment"), days_per_merge=92)


@dated
def run_missed_runs_catch_up(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """Run the last week's daily runs one after the other, each with what was loaded by its date."""
    days = [as_of - dt.timedelta(days=n) for n in reversed(range(MISSED_RUNS))]
    return catch_up.missed_runs_catch_up(spark, folder, new_job_folder(spark, "missed_runs"), days)


@dated
def run_export_backfill(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return catch_up.export_backfill_job(spark, folder, new_job_folder(spark, "export_backfill"), as_of)


@dated
def run_segment_move_campaign(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return jobs.segment_move_campaign(spark, folder, new_job_folder(spark, "campaign"), as_of)


@dated
def run_result_change_feed(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """What each of the last week's daily runs changed."""
    days = [as_of - dt.timedelta(days=n) for n in reversed(range(MISSED_RUNS))]
    return catch_up.result_change_feed(spark, folder, new_job_folder(spark, "change_feed"), days)


@dated
def run_segment_name_repair(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return catch_up.segment_name_repair(spark, folder, new_job_folder(spark, "name_repair"), as_of)

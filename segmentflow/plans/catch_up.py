"""Jobs that bring stored results in line after something was missed or is wrong:
daily runs that didn't take place, observations that only exist in old exports, and
names in several spellings. A feed tells what each run changed.

Everything a run changes is committed as one version, so a stopped run changes
nothing and census, transitions and log always belong together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentflow.functions.dates import today
from segmentflow.operators import census, changes, names, timeline, transitions
from segmentflow.plans import jobs
from segmentflow.plans.store import VersionedTable
from segmentflow.sources import exports, facts, schemas, tables

RUNS_SCHEMA = "run_date date, segment_type string, user_segment string, user_days bigint, moves bigint, current_users bigint"
FEED_SCHEMA = (
    "run_date date, table_name string, segment_type string, user_segment string, after_segment string, row_date date, "
    "old_users bigint, new_users bigint"
)
LOADS_SCHEMA = "load_date date, rows bigint"
MERGED_SCHEMA = T.StructType([*jobs.LOG_SCHEMA, T.StructField("in_log", T.BooleanType()), T.StructField("in_exports", T.BooleanType())])
REPAIRED_SCHEMA = T.StructType([*jobs.LOG_SCHEMA, T.StructField("renamed", T.BooleanType())])


# --- missed daily runs ------------------------------------------------------

def run_summary(run_date: dt.date, segments: DataFrame, census_df: DataFrame, flows: DataFrame) -> DataFrame:
    """What one run stored, per segment of ``segments``: user-days, moves out of it, and users in it now.

    ``flows`` are stored transitions, in which rows without a date stand for current segments.
    """
    keys = ("segment_type", "user_segment")
    source = F.col("before_segment").alias("user_segment")
    parts = (
        (segments, {}),
        (census_df, {"user_days": "users"}),
        (flows.where("change_date IS NOT NULL").select("segment_type", source, "users"), {"moves": "users"}),
        (flows.where("change_date IS NULL").select("segment_type", source, "users"), {"current_users": "users"}),
    )
    columns = ("user_days", "moves", "current_users")
    rows = None
    for part, given in parts:
        part = part.select(*keys, *(F.col(given[c]).alias(c) if c in given else F.lit(0).cast("long").alias(c) for c in columns))
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in columns)).select(F.lit(run_date).alias("run_date"), *keys, *columns)


def missed_runs_catch_up(spark: SparkSession, folder: str, root: str, run_dates: Sequence[dt.date]) -> DataFrame:
    """Bring the stored census and transitions from run date to run date; one row per run and segment.

    A run sees the facts loaded by its date. It merges those that no run has seen yet:
    load days of which more rows are there now than were merged. Both tables, the
    loads merged and the summaries of all runs are one commit, which marks the run
    date as finished. So after a stop the job resumes at the first unfinished date, and
    a finished date is run again only if more rows have arrived for it since.
    """
    parts = {**jobs.RESULT_SCHEMAS, **{n: T._parse_datatype_string(s) for n, s in (("runs", RUNS_SCHEMA), ("loads", LOADS_SCHEMA))}}
    store = VersionedTable(spark, root, parts)
    log = facts.canonical_log(tables.segment_facts(spark, folder)).withColumn("load_date", F.to_date("loaded_at"))
    # one number for each load day
    arrived = dict(log.groupBy("load_date").count().collect())
    for run_date in sorted(run_dates):
        merged = dict(store.read("loads").collect()) if store.exists() else {}
        new_days = sorted(d for d, rows in arrived.items() if d <= run_date and rows != merged.get(d))
        finished = store.meta().get("as_of")
        if finished and (run_date.isoformat() < finished or (run_date.isoformat() == finished and not new_days)):
            continue
        first = dt.datetime.combine(new_days[0] if new_days else run_date, dt.time())
        loads = log.where((F.col("loaded_at") >= F.lit(first)) & F.col("load_date").isin(new_days)).drop("load_date")
        version = store.next_version()
        added = jobs.merge_load(store, version, loads, run_date, ("census", "transitions"))
        runs = store.read("runs") if store.exists() else spark.createDataFrame([], RUNS_SCHEMA)
        segments = added.select("segment_type", "user_segment").union(runs.select("segment_type", "user_segment")).distinct()
        summary = run_summary(run_date, segments, store.read_version(version, "census"), store.read_version(version, "flows"))
        store.write_part(version, "runs", runs.where(F.col("run_date") != F.lit(run_date)).unionByName(summary))
        merged |= {d: arrived[d] for d in new_days}
        store.write_part(version, "loads", spark.createDataFrame(list(merged.items()), LOADS_SCHEMA).coalesce(1))
        store.record(version, {"as_of": run_date})
    return store.read("runs").where(F.col("run_date").isin(list(run_dates)))


# --- changes from run to run --------------------------------------------------

def result_change_feed(spark: SparkSession, folder: str, root: str, run_dates: Sequence[dt.date]) -> DataFrame:
    """Rows of census and transitions that each run added, changed or removed against the run before.

    Brings the runs up to date first. The feed of a run date is a table of its own
    under ``feeds``, made anew only if one of its two runs was. ``copy`` holds the
    first run's tables with all feeds applied, which makes them those of the last run.
    """
    dates = sorted(run_dates)
    missed_runs_catch_up(spark, folder, f"{root}/runs", dates)
    runs = VersionedTable(spark, f"{root}/runs", jobs.RESULT_SCHEMAS)
    versions = {c["meta"]["as_of"]: c["version"] for c in runs.commits()}

    def results(run_date: dt.date) -> DataFrame:
        version = versions[run_date.isoformat()]
        return changes.both_results(runs.read_version(version, "census"), runs.read_version(version, "transitions"))

    found = spark.createDataFrame([], FEED_SCHEMA)
    for before, run_date in pairwise(dates):
        feed = VersionedTable(spark, f"{root}/feeds/{run_date}", {"data": T._parse_datatype_string(FEED_SCHEMA)})
        compared = [versions[before.isoformat()], versions[run_date.isoformat()]]
        if feed.meta().get("compared") != compared:
            feed.commit(changes.changed_rows(results(before), results(run_date), run_date), {"compared": compared})
        found = found.unionByName(feed.read())
    VersionedTable(spark, f"{root}/copy").commit(changes.with_changes(results(dates[0]), found), {"as_of": dates[-1]})
    return found


# --- results of a corrected log ------------------------------------------------

def write_results(store: VersionedTable, version: int, log: DataFrame, as_of: dt.date) -> None:
    """Add ``census`` and ``transitions`` of distinct observations to an uncommitted version."""
    # the timelines serve both results
    nb = store.write_part(version, "timelines", timeline.with_neighbours(log.select(*timeline.OBSERVATION)))
    counts = census.census_from_intervals(timeline.intervals_of(nb, as_of))
    store.write_part(version, "census", counts.select(*schemas.CENSUS.fieldNames()))
    moves = transitions.count_transitions(transitions.transition_events(nb, as_of))
    store.write_part(version, "transitions", moves.select(*schemas.TRANSITIONS.fieldNames()))


def segment_name_repair(spark: SparkSession, folder: str, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Join names that differ only in case or outer spaces, and rebuild census and transitions.

    One commit covers the repaired ``log``, the ``names`` (each stored name with the
    one used instead), the ``census`` and the ``transitions``.
    """
    as_of = as_of or today()
    store = VersionedTable(spark, root, {"log": REPAIRED_SCHEMA, "census": schemas.CENSUS, "transitions": schemas.TRANSITIONS})
    version = store.next_version()
    log = facts.canonical_log(tables.segment_facts(spark, folder))
    joined = store.write_part(version, "names", names.joined_names(log))
    repaired = store.write_part(version, "log", names.repaired_log(log, joined))
    write_results(store, version, repaired, as_of)
    store.record(version, {"as_of": as_of})
    return store.read("log")


# --- observations of old exports --------------------------------------------

def export_backfill_job(spark: SparkSession, folder: str, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Merge the observations of old text exports into the log, and rebuild census and transitions from it.

    One commit covers the merged ``log``, the ``rejects`` (export lines that can't be
    used, with the reason), the ``census`` and the ``transitions``. The job reads raw
    tables only, so running it again gives the same rows.
    """
    as_of = as_of or today()
    store = VersionedTable(
        spark, root,
        {"log": MERGED_SCHEMA, "rejects": jobs.EXPORT_REJECTS_SCHEMA, "census": schemas.CENSUS, "transitions": schemas.TRANSITIONS},
    )
    version = store.next_version()
    lines = exports.classify_lines(tables.segment_exports(spark, folder))
    store.write_part(version, "rejects", exports.rejected_lines(lines))
    log = facts.canonical_log(tables.segment_facts(spark, folder))
    merged = store.write_part(version, "log", facts.merged_log(log, exports.accepted_observations(lines)))
    write_results(store, version, merged, as_of)
    store.record(version, {"as_of": as_of})
    return store.read("log")

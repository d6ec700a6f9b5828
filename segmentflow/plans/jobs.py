"""Batch jobs that write tables: the daily census and transitions, the graph
export, export ingest, log curation, value segmentation and the incremental
refreshes.

Every job takes the folder of raw tables and an output folder it owns. The run
date ``as_of`` is today unless given, and is read once per run. Tables
are :class:`~segmentflow.plans.store.VersionedTable` s, so each run replaces a
table atomically, a rerun writes the same result and a run stopped half way
leaves the previous version in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentflow.operators import census, graph, incremental, timeline, transitions
from segmentflow.plans import listening_reports
from segmentflow.plans.segment_reports import VALUE_SCHEME
from segmentflow.plans.store import VersionedTable
from segmentflow.sources import exports, facts, schemas, tables

GRAPH_SCHEMA = T.StructType(
    [
        T.StructField(
            "nodes",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("title", T.StringType()),
                        T.StructField("color", T.StringType()),
                        T.StructField("weight", T.LongType()),
                        T.StructField("label", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "edges",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("from", T.StringType()),
                        T.StructField("to", T.StringType()),
                        T.StructField("color", T.StringType()),
                        T.StructField("sum_users", T.LongType()),
                        T.StructField("value", T.LongType()),
                        T.StructField("label", T.StringType()),
                        T.StructField("visible", T.BooleanType()),
                    ]
                )
            ),
        ),
    ]
)

OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("segment_type", T.StringType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)

EXPORT_REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("segment_type", T.StringType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("first_loaded_at", T.TimestampNTZType()),
        T.StructField("copies", T.LongType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("segment_type", T.StringType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)


class RejectedInput(RuntimeError):
    """Raised in strict mode when input lines or rows are rejected."""


def _join(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


# --- census and transitions ---------------------------------------------

def daily_census_job(spark: SparkSession, folder: str, output: str, as_of: dt.date | None = None,
                     neighbours: DataFrame | None = None) -> DataFrame:
    """Recompute the census from the whole log and replace the census table.

    The first commit creates the table; later ones replace it atomically.
    ``neighbours`` (windowed timelines already written by the caller) saves
    the timeline shuffle when several jobs share one run.
    """
    as_of = as_of or dt.date.today()
    table = VersionedTable(spark, _join(output, "census"), {"data": schemas.CENSUS})
    nb = neighbours if neighbours is not None else _neighbours(spark, folder)
    counts = census.census_from_intervals(timeline.intervals_of(nb, as_of)).select(*schemas.CENSUS.fieldNames())
    table.commit(counts, {"as_of": as_of})
    return table.read()


def _neighbours(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.timeline_neighbours(facts.canonical_log(tables.segment_facts(spark, folder)))


def census_text_export(spark: SparkSession, folder: str, output: str, as_of: dt.date | None = None) -> DataFrame:
    """Write the census as tab-separated text lines into ``output``, replacing it.

    Lines carry no header; a null segment is written ``\\N`` as in the old
    text format. The lines are returned as read back from the files.
    """
    as_of = as_of or dt.date.today()
    log = facts.canonical_log(tables.segment_facts(spark, folder))
    census.text_lines(census.daily_census(log, as_of)).write.mode("overwrite").text(output)
    return spark.read.text(output).withColumnRenamed("value", "line")


def daily_transitions_job(spark: SparkSession, folder: str, output: str, as_of: dt.date | None = None,
                          label: str = transitions.TERMINAL_LABEL,
                          neighbours: DataFrame | None = None) -> DataFrame:
    """Recompute transitions and replace the whole table, so no earlier run's
    terminal rows (dated by an earlier ``as_of``) remain."""
    as_of = as_of or dt.date.today()
    table = VersionedTable(spark, _join(output, "transitions"), {"data": schemas.TRANSITIONS})
    nb = neighbours if neighbours is not None else _neighbours(spark, folder)
    counts = transitions.count_transitions(transitions.transition_events(nb, as_of, label)).withColumn(
        "users", F.col("users").cast("long")
    )
    table.commit(counts, {"as_of": as_of, "label": label})
    return table.read()


def stored_transitions(spark: SparkSession, output: str) -> DataFrame:
    """The transitions table last committed under ``output``, for reporting."""
    return VersionedTable(spark, _join(output, "transitions"), {"data": schemas.TRANSITIONS}).read()


def graph_from_transitions(transitions_df: DataFrame, scheme: str = VALUE_SCHEME) -> DataFrame:
    """One scheme's graph document from a transitions table (stored or fresh)."""
    flows = transitions.flow_totals(transitions_df.where(F.col("segment_type") == F.lit(scheme)))
    return graph.document(graph.nodes(flows), graph.edges(flows))


def write_graph(spark: SparkSession, doc: DataFrame, output: str) -> DataFrame:
    """Write a graph document as one JSON file in ``output/graph``, replacing it."""
    path = _join(output, "graph")
    doc.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(GRAPH_SCHEMA).json(path)


def flow_graph_export(spark: SparkSession, folder: str, output: str, as_of: dt.date | None = None,
                      scheme: str = VALUE_SCHEME) -> DataFrame:
    """Write one scheme's flow graph as a single JSON document.

    The document is one row of two arrays bounded by the segment vocabulary,
    so it is written as one file; null fields are kept (a null segment is a
    null id).
    """
    as_of = as_of or dt.date.today()
    log = facts.canonical_log(tables.segment_facts(spark, folder)).where(
        F.col("segment_type") == F.lit(scheme)
    )
    return write_graph(spark, graph_from_transitions(transitions.daily_transitions(log, as_of), scheme), output)


# --- ingest and curation ----------------------------------------------------

def segment_export_ingest(spark: SparkSession, folder: str, output: str, strict: bool = False) -> DataFrame:
    """Parse export lines into an observation table and a quarantine table.

    The classified lines are written once and read back, so both outputs
    come from one parse. In strict mode any rejected line fails the run
    before either table is replaced.
    """
    classified = exports.classify_lines(tables.segment_exports(spark, folder))
    staging = VersionedTable(spark, _join(output, "_classified"))
    version = staging.next_version()
    parsed = staging.write_part(version, "lines", classified)
    staging.record(version)
    rejects = exports.rejected_lines(parsed)
    if strict and rejects.limit(1).count() > 0:
        raise RejectedInput(f"export lines rejected; see {_join(output, '_classified')}")
    obs_table = VersionedTable(spark, _join(output, "observations"), {"data": OBSERVATIONS_SCHEMA})
    rej_table = VersionedTable(spark, _join(output, "rejects"), {"data": EXPORT_REJECTS_SCHEMA})
    obs_table.commit(exports.accepted_observations(parsed))
    rej_table.commit(rejects)
    return obs_table.read()


def segment_log_curation(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the curated, de-duplicated log and quarantine unusable rows."""
    raw = tables.segment_facts(spark, folder)
    curated = VersionedTable(spark, _join(output, "curated"), {"data": CURATED_SCHEMA})
    quarantine = VersionedTable(spark, _join(output, "quarantine"))
    curated.commit(facts.curated_log(facts.canonical_log(raw)).select(*CURATED_SCHEMA.fieldNames()))
    quarantine.commit(facts.fact_rejects(raw))
    return curated.read()


# --- value segmentation -----------------------------------------------------

def value_segmentation_job(spark: SparkSession, folder: str, log_path: str, as_of: dt.date | None = None) -> DataFrame:
    """Assign every listener a value segment and merge the day into a log.

    The log is partitioned by scheme and ``event_date`` and written with
    dynamic partition overwrite: a rerun for the same day replaces that day's
    value segments, other days and schemes are untouched, and the partition is
    swapped in at job commit so a stopped run leaves no partial day.
    """
    as_of = as_of or dt.date.today()
    rows = listening_reports.value_segment_rows(spark, folder, as_of)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("segment_type", "event_date")
        .parquet(log_path)
    )
    return (
        spark.read.schema(LOG_SCHEMA)
        .parquet(log_path)
        .where((F.col("segment_type") == F.lit(VALUE_SCHEME)) & (F.col("event_date") == F.lit(as_of)))
        .select(*LOG_SCHEMA.fieldNames())
    )


CONTACTS_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in ("before_segment", "user_segment", "direction", "action", "strategy")]
)


def segment_move_campaign(spark: SparkSession, folder: str, output: str, as_of: dt.date | None = None) -> DataFrame:
    """Write contact lists of listeners whose value segment changed, one per strategy.

    The lists of a run date are one version of its own table, in a folder per
    strategy. A rerun replaces all of them at once, so a list that has become
    empty is gone, and other run dates keep theirs.
    """
    as_of = as_of or dt.date.today()
    lists = VersionedTable(spark, _join(output, f"contacts/{as_of}"), {"lists": CONTACTS_SCHEMA})
    version = lists.next_version()
    lists.write_part(version, "lists", listening_reports.segment_moves_to_contact(spark, folder, as_of), ["strategy"])
    lists.record(version, {"as_of": as_of})
    return lists.read("lists")


# --- one run date end to end ------------------------------------------------

def daily_refresh(spark: SparkSession, folder: str, output: str, as_of: dt.date | None = None) -> DataFrame:
    """Ingest exports, then census, transitions and graph, in that order.

    ``as_of`` is resolved once for the whole run. A failing step raises and
    stops the later ones; each output is replaced atomically, so rerunning
    the whole run gives the same outputs and counts.
    """
    run_date = as_of or dt.date.today()
    observations = segment_export_ingest(spark, folder, _join(output, "ingest"))
    rejects = VersionedTable(spark, _join(output, "ingest/rejects")).read()
    # The windowed timelines feed both census and transitions; writing them
    # once saves a second shuffle and window over the whole log.
    timelines = VersionedTable(spark, _join(output, "_timelines"))
    version = timelines.next_version()
    nb = timelines.write_part(version, "neighbours", _neighbours(spark, folder))
    timelines.record(version, {"as_of": run_date})
    census_df = daily_census_job(spark, folder, output, run_date, neighbours=nb)
    transitions_df = daily_transitions_job(spark, folder, output, run_date, neighbours=nb)
    graph_df = write_graph(spark, graph_from_transitions(stored_transitions(spark, output)), output)
    counts = [
        ("observations", observations.count()),
        ("rejects", rejects.count()),
        ("census", census_df.count()),
        ("transitions", transitions_df.count()),
        ("graph", graph_df.count()),
    ]
    return spark.createDataFrame(counts, "output string, rows bigint")


# --- incremental refreshes --------------------------------------------------

def _pending(spark: SparkSession, folder: str, after: dt.datetime | None,
             before: dt.datetime | None) -> DataFrame:
    log = facts.canonical_log(tables.segment_facts(spark, folder))
    if after is not None:
        # rows of the last moment may have arrived since; applying a row again changes nothing
        log = log.where(F.col("loaded_at") >= F.lit(after))
    if before is not None:
        log = log.where(F.col("loaded_at") < F.lit(before))
    return log


def _last_loaded(meta: dict) -> dt.datetime | None:
    value = meta.get("last_loaded_at")
    return dt.datetime.fromisoformat(value) if value else None


def _max_loaded(rows: DataFrame, previous: dt.datetime | None) -> dt.datetime | None:
    latest = rows.agg(F.max("loaded_at")).first()[0]
    if latest is None:
        return previous
    return latest if previous is None else max(previous, latest)


RESULT_SCHEMAS = {
    "history": incremental.STATE_SCHEMA,
    "current": incremental.CURRENT_SCHEMA,
    "endpoints": incremental.ENDPOINTS_SCHEMA,
    "census": schemas.CENSUS,
    "flows": incremental.FLOWS_SCHEMA,
    "transitions": schemas.TRANSITIONS,
}


def merge_load(store: VersionedTable, version: int, new_rows: DataFrame, as_of: dt.date | None = None,
               results: tuple[str, ...] = (), label: str = transitions.TERMINAL_LABEL) -> DataFrame:
    """Merge canonical log rows into the parts of an uncommitted version; returns the load's distinct observations.

    Parts: ``history`` (all distinct observations, only added to), ``current`` (one row
    per timeline) and for each of ``results`` what its table needs for any run date
    (``endpoints`` for the census, ``flows`` for transitions) and the table at ``as_of``.
    """
    current, history = (store.read("current"), store.read_all("history")) if store.exists() else (None, None)
    distinct = timeline.distinct_observations(new_rows).select(*incremental.STATE_SCHEMA.fieldNames())
    added = store.append(version, "history", distinct)
    if current is None:
        before, after = None, added
        store.write_part(version, "current", incremental.current_segments(added))
    else:
        touched = store.write_part(version, "touched", incremental.touched_timelines(current, added))
        late = not touched.where("late").isEmpty()
        before, after = incremental.split_load(touched, history if late else None, added)
        if late:
            after = store.write_part(version, "after", after)
        store.write_part(version, "current", incremental.upsert_current(current, touched, after))
    if "census" in results:
        endpoints = incremental.endpoints(after)
        if before is not None:
            endpoints = incremental.combine_endpoints(
                store.read("endpoints"), incremental.census_endpoint_delta(before, after)
            )
        endpoints = store.write_part(version, "endpoints", endpoints.select(*incremental.ENDPOINTS_SCHEMA.fieldNames()))
        now = census.census_from_deltas(incremental.endpoints_at(endpoints, as_of))
        store.write_part(version, "census", now.select(*schemas.CENSUS.fieldNames()))
    if "transitions" in results:
        flows = incremental.transition_counts(after, label)
        if before is not None:
            flows = incremental.combine_transitions(store.read("flows"), incremental.transition_delta(before, after, label))
        flows = store.write_part(version, "flows", flows.select(*schemas.TRANSITIONS.fieldNames()))
        store.write_part(version, "transitions", incremental.transitions_at(flows, as_of))
    return added


def apply_to_census(spark: SparkSession, root: str, new_rows: DataFrame, as_of: dt.date,
                    meta: dict | None = None) -> int:
    """Apply canonical log rows to a stored census; returns the new version."""
    store = VersionedTable(spark, root, RESULT_SCHEMAS)
    version = store.next_version()
    merge_load(store, version, new_rows, as_of, ("census",))
    return store.record(version, {"as_of": as_of, **(meta or {})})


def apply_to_transitions(spark: SparkSession, root: str, new_rows: DataFrame, as_of: dt.date,
                         label: str = transitions.TERMINAL_LABEL, meta: dict | None = None) -> int:
    """Apply canonical log rows to stored transitions; returns the new version."""
    store = VersionedTable(spark, root, RESULT_SCHEMAS)
    version = store.next_version()
    merge_load(store, version, new_rows, as_of, ("transitions",), label)
    return store.record(version, {"as_of": as_of, "label": label, **(meta or {})})


def apply_to_current(spark: SparkSession, root: str, new_rows: DataFrame, meta: dict | None = None) -> int:
    """Merge canonical log rows into a stored current-segment table."""
    store = VersionedTable(spark, root, RESULT_SCHEMAS)
    version = store.next_version()
    merge_load(store, version, new_rows)
    return store.record(version, meta or {})


def census_incremental_refresh(spark: SparkSession, folder: str, root: str, as_of: dt.date | None = None,
                               loaded_before: dt.datetime | None = None) -> DataFrame:
    """Apply facts loaded since the last run (and before ``loaded_before``)."""
    as_of = as_of or dt.date.today()
    store = VersionedTable(spark, root, {"census": schemas.CENSUS})
    last = _last_loaded(store.meta())
    rows = _pending(spark, folder, last, loaded_before)
    apply_to_census(spark, root, rows, as_of, {"last_loaded_at": _max_loaded(rows, last)})
    return store.refresh().read("census")


def transitions_incremental_refresh(spark: SparkSession, folder: str, root: str, as_of: dt.date | None = None,
                                    loaded_before: dt.datetime | None = None,
                                    label: str = transitions.TERMINAL_LABEL) -> DataFrame:
    """Apply facts loaded since the last run (and before ``loaded_before``)."""
    as_of = as_of or dt.date.today()
    store = VersionedTable(spark, root, {"transitions": schemas.TRANSITIONS})
    last = _last_loaded(store.meta())
    rows = _pending(spark, folder, last, loaded_before)
    apply_to_transitions(spark, root, rows, as_of, label, {"last_loaded_at": _max_loaded(rows, last)})
    return store.refresh().read("transitions")


def current_segment_upsert(spark: SparkSession, folder: str, root: str, days_per_merge: int = 31,
                           through: dt.date | None = None) -> DataFrame:
    """Merge daily loads, in load-date order, into the current-segment table.

    Loads are the facts grouped by the calendar date of ``loaded_at``. Each
    merge applies the next ``days_per_merge`` pending load days and records
    the last load date applied. Every run applies that day again first, for
    rows that were loaded later on it; applying a row again changes nothing.
    Merging is by timeline and order-independent, so late rows for older
    dates never override newer observations.
    """
    store = VersionedTable(spark, root, {"current": incremental.CURRENT_SCHEMA})
    log = facts.canonical_log(tables.segment_facts(spark, folder)).withColumn(
        "load_date", F.to_date("loaded_at")
    )
    if through is not None:
        log = log.where(F.col("load_date") <= F.lit(through))
    done = store.meta().get("last_load_date")
    pending = log if done is None else log.where(F.col("load_date") >= F.lit(dt.date.fromisoformat(done)))
    while True:
        first = pending.agg(F.min("load_date")).first()[0]
        if first is None:
            break
        until = first + dt.timedelta(days=days_per_merge - 1)
        batch = pending.where(F.col("load_date") <= F.lit(until))
        last = batch.agg(F.max("load_date")).first()[0]
        apply_to_current(spark, root, batch.drop("load_date"), {"last_load_date": last.isoformat()})
        pending = log.where(F.col("load_date") > F.lit(last))
    if not store.refresh().exists():
        store.commit(spark.createDataFrame([], incremental.CURRENT_SCHEMA), {}, "current")
    return store.read("current")

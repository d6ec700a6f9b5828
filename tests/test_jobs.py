"""Batch jobs: atomic replacement, reruns, stopped runs and incremental refresh."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from comparing import RUN_DATE as AS_OF
from comparing import rows

from segmentflow.operators import census, incremental, timeline, transitions
from segmentflow.plans import jobs, quality_reports, segment_reports
from segmentflow.plans.store import VersionedTable
from segmentflow.sources import schemas


@pytest.fixture
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_census_job_rerun_replaces_table(spark, sf, tmp_path):
    out = str(tmp_path / "out")
    first = rows(jobs.daily_census_job(spark, sf, out, AS_OF).collect())
    second = rows(jobs.daily_census_job(spark, sf, out, AS_OF).collect())
    assert first == second
    assert len(VersionedTable(spark, f"{out}/census").commits()) == 2


def test_transitions_job_drops_old_terminal_rows(spark, sf, tmp_path):
    out = str(tmp_path / "out")
    jobs.daily_transitions_job(spark, sf, out, as_of=dt.date(2022, 6, 30))
    later = jobs.daily_transitions_job(spark, sf, out, as_of=dt.date(2022, 7, 1))
    terminal_dates = {r.change_date for r in later.where("after_segment = 'Current Segment'").collect()}
    assert terminal_dates == {dt.date(2022, 7, 1)}


def test_stopped_run_leaves_previous_version(spark, sf, tmp_path):
    out = str(tmp_path / "out")
    table = VersionedTable(spark, f"{out}/census")
    before = rows(jobs.daily_census_job(spark, sf, out, AS_OF).collect())
    # A run that wrote its data but stopped before committing.
    table.write_part(table.next_version(), "data", spark.createDataFrame([], jobs.schemas.CENSUS))
    assert rows(table.read().collect()) == before
    assert rows(jobs.daily_census_job(spark, sf, out, AS_OF).collect()) == before


def test_incremental_census_equals_full(spark, sf, tmp_path):
    root = str(tmp_path / "inc")
    jobs.census_incremental_refresh(spark, sf, root, AS_OF, loaded_before=dt.datetime(2022, 4, 1))
    jobs.census_incremental_refresh(spark, sf, root, AS_OF, loaded_before=dt.datetime(2022, 6, 1))
    updated = jobs.census_incremental_refresh(spark, sf, root, AS_OF)
    assert rows(updated.collect()) == rows(segment_reports.daily_census(spark, sf).collect())
    meta = VersionedTable(spark, root).meta()
    assert meta["last_loaded_at"]


def test_incremental_transitions_equal_full(spark, sf, tmp_path):
    root = str(tmp_path / "inc")
    jobs.transitions_incremental_refresh(spark, sf, root, AS_OF, loaded_before=dt.datetime(2022, 4, 1))
    updated = jobs.transitions_incremental_refresh(spark, sf, root, AS_OF)
    assert rows(updated.collect()) == rows(segment_reports.daily_transitions(spark, sf).collect())
    again = jobs.transitions_incremental_refresh(spark, sf, root, AS_OF)
    assert rows(again.collect()) == rows(updated.collect())


def test_current_segment_upsert_equals_full_and_resumes(spark, sf, tmp_path):
    root = str(tmp_path / "cur")
    jobs.current_segment_upsert(spark, sf, root, days_per_merge=120, through=dt.date(2022, 3, 1))
    done = VersionedTable(spark, root).meta()["last_load_date"]
    assert done <= "2022-03-01"
    final = jobs.current_segment_upsert(spark, sf, root, days_per_merge=120)
    full = incremental.current_segments(timeline.distinct_observations(segment_reports.observation_log(spark, sf)))
    assert rows(final.collect()) == rows(full.collect())


def test_late_row_never_overrides_newer(spark, make_log, tmp_path):
    root = str(tmp_path / "cur")
    jobs.apply_to_current(spark, root, make_log([(1, "S", "A", "2022-05-01"), (1, "S", "B", "2022-06-01")]))
    jobs.apply_to_current(spark, root, make_log([(1, "S", "C", "2022-05-15")]))
    cur = VersionedTable(spark, root, {"current": incremental.CURRENT_SCHEMA}).read("current").collect()
    assert [(r.user_segment, r.since_date, r.last_date) for r in cur] == [
        ("B", dt.date(2022, 6, 1), dt.date(2022, 6, 1))
    ]


def test_export_ingest_strict_mode_fails(spark, sf, tmp_path):
    with pytest.raises(jobs.RejectedInput):
        jobs.segment_export_ingest(spark, sf, str(tmp_path / "strict"), strict=True)
    assert not VersionedTable(spark, str(tmp_path / "strict" / "observations")).exists()


def test_value_segmentation_rerun_replaces_only_its_day(spark, sf, tmp_path):
    log = str(tmp_path / "log")
    jobs.value_segmentation_job(spark, sf, log, dt.date(2022, 6, 24))
    first = rows(jobs.value_segmentation_job(spark, sf, log, dt.date(2022, 7, 1)).collect())
    again = rows(jobs.value_segmentation_job(spark, sf, log, dt.date(2022, 7, 1)).collect())
    assert first == again
    assert len(again) == spark.read.parquet(f"{sf}/listeners.parquet").count()
    all_days = spark.read.parquet(log).groupBy("event_date").count().collect()
    assert {r["event_date"]: r["count"] for r in all_days}.keys() == {dt.date(2022, 6, 24), dt.date(2022, 7, 1)}


def test_graph_export_writes_one_json_document(spark, sf, tmp_path):
    out = str(tmp_path / "g")
    doc = jobs.flow_graph_export(spark, sf, out, AS_OF).collect()
    files = [f for f in os.listdir(f"{out}/graph") if f.endswith(".json")]
    assert len(doc) == 1 and len(files) == 1
    with open(f"{out}/graph/{files[0]}") as fh:
        parsed = json.loads(fh.read())
    assert {"nodes", "edges"} <= parsed.keys()
    assert all("id" in n for n in parsed["nodes"])
    ids = [n["id"] for n in parsed["nodes"]]
    assert "Current Segment" not in ids


def test_census_text_export_round_trip(spark, sf, tmp_path):
    lines = jobs.census_text_export(spark, sf, str(tmp_path / "txt"), AS_OF).collect()
    census = segment_reports.daily_census(spark, sf).collect()
    parsed = []
    for r in lines:
        d, t, s, n = r.line.split("\t")
        parsed.append((dt.date.fromisoformat(d), t, None if s == "\\N" else s, int(n)))
    assert rows(parsed) == rows(census)
    assert not any(r.line != r.line.rstrip() for r in lines)


def test_daily_refresh_counts_and_shared_timelines(spark, sf, tmp_path):
    out = str(tmp_path / "run")
    counts = dict(jobs.daily_refresh(spark, sf, out, dt.date(2022, 7, 1)).collect())
    assert counts["census"] == segment_reports.daily_census(spark, sf).count()
    assert counts["transitions"] == segment_reports.daily_transitions(spark, sf).count()
    assert counts["graph"] == 1
    alone = jobs.flow_graph_export(spark, sf, str(tmp_path / "alone"), AS_OF).collect()[0]
    shared = spark.read.schema(jobs.GRAPH_SCHEMA).json(f"{out}/graph").collect()[0]
    assert shared.nodes == alone.nodes and shared.edges == alone.edges


def test_results_follow_the_run_date(spark, make_log, tmp_path):
    """Two made-up users; only one has new rows, then nobody has."""
    first = [(1, "S", "A", "2022-05-01"), (2, "S", "B", "2022-05-02")]
    more = [(1, "S", "C", "2022-05-04")]
    loads = [(first, dt.date(2022, 5, 4)), (more, dt.date(2022, 5, 6)), ([], dt.date(2022, 5, 9))]
    seen = []
    for new, as_of in loads:
        seen += new
        log = make_log(new)
        jobs.apply_to_census(spark, str(tmp_path / "c"), log, as_of)
        jobs.apply_to_transitions(spark, str(tmp_path / "t"), log, as_of)
        for root, part, full in (("c", "census", census.daily_census), ("t", "transitions", transitions.daily_transitions)):
            stored = VersionedTable(spark, str(tmp_path / root)).read(part)
            expected = full(make_log(seen), as_of)
            assert rows(stored.select(*expected.columns).collect()) == rows(expected.collect())


def test_rows_loaded_later_on_the_same_day_count(spark, tmp_path):
    """Made-up facts: the second row arrives between two runs on one day."""
    folder, root = str(tmp_path / "raw"), str(tmp_path / "current")
    loads = [(1, dt.datetime(2022, 5, 2, 9)), (2, dt.datetime(2022, 5, 2, 15)), (3, dt.datetime(2022, 5, 2, 15))]
    for n, (user, loaded_at) in enumerate(loads):
        fact = [(user, "S", "A", "2022", "5", "1", loaded_at)]
        spark.createDataFrame(fact, schemas.TABLES["segment_facts"]).write.mode("append").parquet(f"{folder}/segment_facts.parquet")
        assert jobs.current_segment_upsert(spark, folder, root).count() == n + 1
        counted = jobs.census_incremental_refresh(spark, folder, str(tmp_path / "census"), dt.date(2022, 5, 2))
        assert [r.users for r in counted.collect()] == [n + 1]


def test_value_segmentation_keeps_other_schemes(spark, sf, tmp_path):
    log = str(tmp_path / "log")
    other = [(1, "Life-stage", "Made up", AS_OF)]
    spark.createDataFrame(other, jobs.LOG_SCHEMA).write.partitionBy("segment_type", "event_date").parquet(log)
    for _ in range(2):
        jobs.value_segmentation_job(spark, sf, log, AS_OF)
    assert spark.read.schema(jobs.LOG_SCHEMA).parquet(log).where("segment_type = 'Life-stage'").count() == 1


def test_strict_order_audit(spark, sf):
    assert quality_reports.export_order_violations(spark, sf).count()
    with pytest.raises(ValueError, match="backwards"):
        quality_reports.export_order_violations(spark, sf, strict=True)


def test_folders_stay_few(spark, tmp_path, monkeypatch):
    """Many small additions are read from few folders, and none is lost."""
    monkeypatch.setattr(VersionedTable, "FOLD", 3)
    root, schema = str(tmp_path / "grown"), "n long"
    for n in range(14):
        store = VersionedTable(spark, root)
        version = store.next_version()
        store.append(version, "rows", spark.createDataFrame([(n,)], schema).coalesce(1))
        store.record(version)
        assert len(store.read_all("rows").inputFiles()) <= 6
    assert sorted(r.n for r in store.read_all("rows").collect()) == list(range(14))


def test_history_is_read_for_late_rows_only(spark, make_log, tmp_path, monkeypatch):
    """Made-up loads: growing timelines need their last observation only."""
    asked = []
    split = incremental.split_load
    monkeypatch.setattr(incremental, "split_load", lambda t, history, n: asked.append(history is not None) or split(t, history, n))
    loads = [
        [(1, "S", "A", "2022-05-01"), (2, "S", None, "2022-05-01")],
        [(1, "S", "A", "2022-05-03"), (2, "S", None, "2022-05-01"), (3, "S", "B", "2022-05-03")],
        [(1, "S", "B", "2022-05-02"), (3, "S", "B", "2022-05-03")],
        [(1, "S", "A", "2022-05-09"), (2, "S", "A", "2022-05-01"), (2, "S", "B", "2022-05-04")],
    ]
    seen = []
    for n, new in enumerate(loads):
        seen += new
        as_of = dt.date(2022, 5, 4 + n)
        jobs.apply_to_census(spark, str(tmp_path / "c"), make_log(new), as_of)
        jobs.apply_to_transitions(spark, str(tmp_path / "t"), make_log(new), as_of)
        for root, part, full in (("c", "census", census.daily_census), ("t", "transitions", transitions.daily_transitions)):
            stored = VersionedTable(spark, str(tmp_path / root)).read(part)
            expected = full(make_log(seen), as_of)
            assert rows(stored.select(*expected.columns).collect()) == rows(expected.collect())
        now = VersionedTable(spark, str(tmp_path / "c")).read("current")
        assert rows(now.collect()) == rows(incremental.current_segments(timeline.distinct_observations(make_log(seen))).collect())
    assert asked == [False, False, True, True, False, False]

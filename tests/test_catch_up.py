"""Jobs that catch up on missed runs, old exports and changed segments. Facts are made up unless read from a table."""

from __future__ import annotations

import datetime as dt

import pytest
from comparing import RUN_DATE, rows

from segmentflow.operators import census, transitions
from segmentflow.plans import catch_up, jobs
from segmentflow.plans.store import VersionedTable
from segmentflow.sources import facts, schemas, tables


def add_facts(spark, folder, loads):
    """Append (user, segment, day of May, moment of loading) to the raw log."""
    rows = [(u, "S", s, "2022", "5", str(d), dt.datetime(2022, 5, *t)) for u, s, d, t in loads]
    spark.createDataFrame(rows, schemas.SEGMENT_FACTS).coalesce(1).write.mode("append").parquet(f"{folder}/segment_facts.parquet")


def results(spark, root):
    store = VersionedTable(spark, root, jobs.RESULT_SCHEMAS)
    return [rows(store.read(part).select(*schema.fieldNames()).collect())
            for part, schema in (("census", schemas.CENSUS), ("transitions", schemas.TRANSITIONS))]


def recomputed(spark, folder, as_of):
    """Both tables from all facts loaded by the run date."""
    log = facts.canonical_log(tables.segment_facts(spark, folder)).where(f"to_date(loaded_at) <= DATE '{as_of}'")
    return [rows(census.daily_census(log, as_of).collect()),
            rows(transitions.daily_transitions(log, as_of).select(*schemas.TRANSITIONS.fieldNames()).collect())]


def test_each_run_equals_a_full_one(spark, data_root, tmp_path):
    folder, root = f"{data_root}/odd", str(tmp_path / "runs")
    for as_of in (RUN_DATE - dt.timedelta(days=60), RUN_DATE - dt.timedelta(days=1), RUN_DATE):
        found = catch_up.missed_runs_catch_up(spark, folder, root, [as_of]).collect()
        counts, moves = recomputed(spark, folder, as_of)
        assert results(spark, root) == [counts, moves]
        assert sum(r.user_days for r in found) == sum(r[-1] for r in counts)
        assert sum(r.moves + r.current_users for r in found) == sum(r[-1] for r in moves)


def test_stop_between_the_tables_and_late_arrivals(spark, tmp_path, monkeypatch):
    folder, root = str(tmp_path / "raw"), str(tmp_path / "runs")
    days = [dt.date(2022, 5, d) for d in (3, 4, 5)]
    add_facts(spark, folder, [(1, "A", 1, (2, 9)), (2, None, 1, (3, 9)), (1, "B", 3, (4, 9)), (2, "A", 2, (5, 9)), (3, "C", 4, (9, 9))])

    def stop(flows, as_of):
        if as_of == days[1]:
            raise RuntimeError("stopped")
        return dated(flows, as_of)

    dated = jobs.incremental.transitions_at
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(jobs.incremental, "transitions_at", stop)
        catch_up.missed_runs_catch_up(spark, folder, root, days)
    assert results(spark, root) == recomputed(spark, folder, days[0])
    first = rows(catch_up.missed_runs_catch_up(spark, folder, root, days).collect())
    assert first == sorted([
        (days[0], "S", "A", 2, 0, 1), (days[0], "S", None, 2, 0, 1),
        (days[1], "S", "A", 2, 1, 0), (days[1], "S", "B", 1, 0, 1), (days[1], "S", None, 3, 0, 1),
        (days[2], "S", "A", 5, 1, 1), (days[2], "S", "B", 2, 0, 1), (days[2], "S", None, 1, 1, 0),
    ], key=repr)
    versions = len(VersionedTable(spark, root).commits())
    assert rows(catch_up.missed_runs_catch_up(spark, folder, root, days).collect()) == first
    assert len(VersionedTable(spark, root).commits()) == versions == 3
    add_facts(spark, folder, [(4, "A", 4, (4, 23))])  # loaded on a day whose run is finished
    catch_up.missed_runs_catch_up(spark, folder, root, days)
    assert results(spark, root) == recomputed(spark, folder, days[2])


def test_backfill_commits_everything_together(spark, data_root, tmp_path):
    folder, root = f"{data_root}/odd", str(tmp_path / "backfill")
    first = rows(catch_up.export_backfill_job(spark, folder, root, RUN_DATE).collect())
    assert rows(catch_up.export_backfill_job(spark, folder, root, RUN_DATE).collect()) == first
    store = VersionedTable(spark, root)
    log = store.read("log")
    assert rows(store.read("census").collect()) == rows(census.daily_census(log, RUN_DATE).collect())
    moves = transitions.daily_transitions(log, RUN_DATE).select(*schemas.TRANSITIONS.fieldNames())
    assert rows(store.read("transitions").collect()) == rows(moves.collect())
    assert {r.reason for r in store.read("rejects").collect()} <= {"fields", "user_id", "date"}


def test_empty_lists_go(spark, data_root, tmp_path, monkeypatch):
    """A rerun after nobody is to be retained leaves no such list; another run date keeps its own."""
    output = str(tmp_path / "campaign")
    other = jobs.segment_move_campaign(spark, f"{data_root}/sf0.001", output, dt.date(2022, 6, 1)).count()
    before = jobs.segment_move_campaign(spark, f"{data_root}/sf0.001", output, RUN_DATE)
    assert before.where("strategy = 'Engage'").count()
    contacts = jobs.listening_reports.segment_moves_to_contact
    monkeypatch.setattr(jobs.listening_reports, "segment_moves_to_contact", lambda *a: contacts(*a).where("strategy <> 'Engage'"))
    after = jobs.segment_move_campaign(spark, f"{data_root}/sf0.001", output, RUN_DATE)
    assert after.count() and not after.where("strategy = 'Engage'").count()
    assert VersionedTable(spark, f"{output}/contacts/2022-06-01").read("lists").count() == other


def as_table(spark, folder, as_of):
    """{row key: users} of both results, computed from all facts loaded by the run date."""
    counts, moves = recomputed(spark, folder, as_of)
    return {("census", t, s, None, d): n for d, t, s, n in counts} | {("transitions", t, a, b, d): n for t, a, b, d, n in moves}


def test_feed_leads_from_run_to_run(spark, tmp_path):
    """Late, repeated and null segments: the feed is what differs, and applying it gives the last run's results."""
    folder, root = str(tmp_path / "raw"), str(tmp_path / "feed")
    add_facts(spark, folder, [(1, "A", 1, (1, 9)), (2, None, 1, (1, 9)), (1, "B", 3, (3, 9)), (1, "B", 3, (3, 9)), (2, "A", 2, (4, 9))])
    days = [dt.date(2022, 5, d) for d in (2, 3, 4)]
    feed = catch_up.result_change_feed(spark, folder, root, days).collect()
    tables_by_day = [as_table(spark, folder, d) for d in days]
    expected = [
        (day, *key, old.get(key), new.get(key))
        for day, old, new in zip(days[1:], tables_by_day, tables_by_day[1:])
        for key in old.keys() | new.keys() if old.get(key) != new.get(key)
    ]
    assert rows(feed) == rows(expected)
    for _ in range(2):
        copy = VersionedTable(spark, f"{root}/copy").read().collect()
        assert {tuple(r)[:-1]: r.users for r in copy} == tables_by_day[-1]
        assert rows(catch_up.result_change_feed(spark, folder, root, days).collect()) == rows(feed)
    assert len(VersionedTable(spark, f"{root}/feeds/{days[-1]}").commits()) == 1
    add_facts(spark, folder, [(3, "A", 4, (4, 23))])
    catch_up.result_change_feed(spark, folder, root, days)
    copy = VersionedTable(spark, f"{root}/copy").read().collect()
    assert {tuple(r)[:-1]: r.users for r in copy} == as_table(spark, folder, days[-1])


def test_names_are_joined_once(spark, tmp_path):
    """Most rows decide the spelling, ties the order of code points; null differs from an empty name."""
    folder, root = str(tmp_path / "raw"), str(tmp_path / "names")
    add_facts(spark, folder, [(1, "b ", 1, (1, 9)), (1, "B", 2, (2, 9)), (1, "b", 2, (2, 9)), (2, " Cc", 1, (1, 9)), (2, "cC", 2, (2, 9)),
                              (3, None, 1, (1, 9)), (3, "", 2, (2, 9))])
    found = catch_up.segment_name_repair(spark, folder, root, dt.date(2022, 5, 4))
    first, second = dt.date(2022, 5, 1), dt.date(2022, 5, 2)
    assert rows(found.collect()) == rows([
        (1, "S", "b", first, True), (1, "S", "b", second, True), (2, "S", "Cc", first, True), (2, "S", "Cc", second, True),
        (3, "S", None, first, False), (3, "S", "", second, False),
    ])
    store = VersionedTable(spark, root)
    moves = store.read("transitions").where("after_segment <> 'Current Segment'").collect()
    assert [(r.before_segment, r.after_segment) for r in moves] == [(None, "")]
    assert store.read("names").where("joined_segment = 'b'").count() == 3

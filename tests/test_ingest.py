"""Text export ingest and segment fact cleaning."""

from __future__ import annotations

import datetime as dt

from segmentflow.sources import exports, facts


def lines(spark, items):
    """Export lines made up for the test, some deliberately malformed."""
    return spark.createDataFrame(
        [("f.csv", i + 1, text) for i, text in enumerate(items)], "file_name string, line_no long, line string"
    )


def test_header_quotes_tabs_and_commas(spark):
    src = lines(spark, [
        '"user_id","segment_type","user_segment","year","month","day"',
        '"1500868","Value Segment","Loyals","2014","11","08"',
        "9999999\tLife-stage\tParents, young kids\t2014\t11\t8 \t\r",
    ])
    classified = exports.classify_lines(src)
    obs = exports.accepted_observations(classified).orderBy("line_no").collect()
    assert [(r.user_id, r.segment_type, r.user_segment, r.event_date) for r in obs] == [
        (1500868, "Value Segment", "Loyals", dt.date(2014, 11, 8)),
        (9999999, "Life-stage", "Parents, young kids", dt.date(2014, 11, 8)),
    ]
    inner = exports.classify_lines(lines(spark, ["5\tS\tLoyals \t2014\t11\t8"]))
    assert exports.accepted_observations(inner).collect()[0].user_segment == "Loyals "
    report = exports.file_report(classified).collect()[0]
    assert (report.lines, report.headers, report.accepted) == (3, 1, 2)


def test_rejects_with_reasons(spark):
    src = lines(spark, [
        "1,Value Segment,Loyals,2014,11",  # five fields
        "1,Value Segment,Loyals,2014,x,8",  # month not a number
        "1,Value Segment,Loyals,2014,2,30",  # 30 February
        ",Value Segment,Loyals,2014,2,3",  # empty id
        "",  # empty line
        " 7,Value Segment,Loyals,2014,2,3",  # leading space before the id is fine
        "1,Value Segment,Parents, young kids,2014,2,3",  # comma in a name breaks CSV
    ])
    classified = exports.classify_lines(src)
    reasons = {r.line_no: r.reason for r in exports.rejected_lines(classified).collect()}
    assert reasons == {1: "fields", 2: "date", 3: "date", 4: "user_id", 5: "fields", 7: "fields"}
    accepted = exports.accepted_observations(classified).collect()
    assert [(r.line_no, r.user_id) for r in accepted] == [(6, 7)]


def test_order_violations_per_file(spark):
    obs = spark.createDataFrame(
        [("a", 1, 1, "S", dt.date(2022, 1, 5)), ("a", 2, 1, "S", dt.date(2022, 1, 3)),
         ("b", 1, 1, "S", dt.date(2022, 1, 1))],
        "file_name string, line_no long, user_id long, segment_type string, event_date date",
    )
    bad = exports.order_violations(obs).collect()
    assert [(r.file_name, r.line_no, r.previous_date) for r in bad] == [("a", 2, dt.date(2022, 1, 5))]


def test_fact_rejects_and_canonical_partition_the_input(spark):
    raw = spark.createDataFrame(
        [(1, "S", "A", "2022", "7", "05", None), (None, "S", "A", "2022", "7", "5", None),
         (2, "S", None, "2022", "13", "1", None), (3, "S", "A", "2022", "", "1", None),
         (4, "S", "A", "2022", "04", "31", None), (5, "S", "A", "2022", "2", None, None),
         (1, "S", "A", "2022", "07", "5", None)],
        "user_id long, segment_type string, user_segment string, fact_year string, fact_month string, "
        "fact_day string, loaded_at timestamp_ntz",
    )
    good = facts.canonical_log(raw).collect()
    bad = facts.fact_rejects(raw).collect()
    assert len(good) + len(bad) == raw.count()
    assert {r.event_date for r in good} == {dt.date(2022, 7, 5)} and len(good) == 2
    assert sorted((r.user_id or 0, r.reason) for r in bad) == [
        (0, "user_id"), (2, "date"), (3, "date"), (4, "date"), (5, "date")
    ]

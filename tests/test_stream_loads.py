"""Streams that take stored loads day by day. Facts are made up."""

from __future__ import annotations

import datetime as dt
import os

from comparing import rows

from segmentflow.operators import census
from segmentflow.sources import facts
from segmentflow.sources.schemas import SEGMENT_FACTS
from segmentflow.streaming import loads, segments


def test_one_load_day_at_a_time(spark, tmp_path):
    landing, ready, out, checkpoint = (str(tmp_path / n) for n in ("landing", "ready", "out", "checkpoint"))
    as_of = dt.date(2022, 5, 20)
    made_up = [
        (n % 7, "S", "AB"[n % 2], "2022", "5", str(1 + n % 12), dt.datetime(2022, 5, 2 + (5 * n) % 4, 9)) for n in range(60)
    ]
    seen = []
    merge = segments.census_handler(out, as_of)

    def handler(batch, batch_id):
        days = {r[0] for r in batch.selectExpr("to_date(loaded_at)").distinct().collect()}
        seen.append((days, len(batch.inputFiles())))
        merge(batch, batch_id)

    # small files are otherwise written as one
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def run(new):
        table = spark.createDataFrame(new, SEGMENT_FACTS).repartition(3)
        loads.land(table, "loaded_at", landing, ready, rows_per_file=5)
        segments.start(
            loads.ready_days(spark, ready), loads.with_rows(landing, SEGMENT_FACTS, handler), checkpoint, available_now=True
        ).awaitTermination()

    run(made_up[:40])
    later = [(*r[:-1], r[-1] + dt.timedelta(days=5)) for r in made_up[40:]]
    run(later)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    days = [day for days, _ in seen for day in days]
    assert days == sorted({r[-1].date() for r in made_up[:40] + later}) and len(seen) == len(days)
    assert max(files for _, files in seen) > 1
    log = facts.canonical_log(spark.createDataFrame(made_up, SEGMENT_FACTS))
    assert rows(segments.read_census(spark, out).collect()) == rows(census.daily_census(log, as_of).collect())
    assert os.path.isdir(checkpoint)

"""Learned and matrix reports, checked by laws, round trips and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import re
from pyspark.sql import functions as F
from segmentflow.plans import listening_reports, segment_reports


def test_steady_state_and_forecast_laws(spark, sf001):
    steady = segment_reports.segment_steady_state(spark, sf001)
    for r in steady.groupBy("segment_type").agg(F.sum("share").alias("s"), F.countDistinct("steps").alias("k")).collect():
        assert abs(r.s - 1) < 1e-9 and r.k == 1
    forecast = segment_reports.segment_census_forecast(spark, sf001)
    last_day = segment_reports.daily_census(spark, sf001).where(F.col("segment_date") == dt.date(2022, 6, 30))
    totals = {r.segment_type: r.u for r in last_day.groupBy("segment_type").agg(F.sum("users").alias("u")).collect()}
    for r in forecast.groupBy("segment_type", "week").agg(F.sum("users").alias("u")).collect():
        assert abs(r.u - totals[r.segment_type]) < 1e-6

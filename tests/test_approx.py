"""Approximate reports stay within their stated error against exact results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from segmentflow.operators import transitions
from segmentflow.plans import listening_reports as L
from segmentflow.plans import segment_reports as R
from segmentflow.sources.listening import device_family


def within(exact: int, approx: int) -> bool:
    return abs(exact - approx) <= max(1 if exact < 20 else 0, 0.05 * exact)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_monthly_reach_approx(spark, folder):
    exact = {tuple(r[:3]): r[3] for r in R.monthly_segment_reach(spark, folder).collect()}
    approx = {tuple(r[:3]): r[3] for r in R.monthly_segment_reach_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    assert all(within(exact[k], approx[k]) for k in exact)


def test_approx_daily_listeners(spark, folder):
    listens = spark.read.parquet(f"{folder}/listens.parquet").where("user_id IS NOT NULL")
    exact = {
        (r[0], r[1]): r[2]
        for r in listens.groupBy(F.to_date("started_at"), device_family()).agg(F.countDistinct("user_id")).collect()
    }
    approx = {(r[0], r[1]): r[2] for r in L.approx_daily_listeners(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    assert all(within(exact[k], approx[k]) for k in exact)


def test_dwell_quantiles_rank_bound(spark, folder):
    groups: dict = {}
    for r in transitions.completed_stays(R.observation_log(spark, folder)).select(
        "segment_type", "user_segment", "days"
    ).collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in R.dwell_time_quantiles_approx(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key][0] == n
        for p, v in ((0.5, got[key][1]), (0.9, got[key][2])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= max(1, 0.01 * n)

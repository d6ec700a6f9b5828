"""Segment-to-segment transition matrices: long-run shares and forecasts.

Spark does the data-sized work (counting moves, first segments and snapshot
pairs over all timelines). What reaches Python is one small matrix per
scheme, segments x segments, whose size is set by the segment vocabulary and
not by the data; ``applyInPandas`` iterates it with numpy, one scheme per
group.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentflow.operators import timeline

STEADY_SCHEMA = T.StructType(
    [
        T.StructField("segment_type", T.StringType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("share", T.DoubleType()),
        T.StructField("steps", T.LongType()),
    ]
)
FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("segment_type", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("users", T.DoubleType()),
    ]
)


def _counted(steps: DataFrame) -> DataFrame:
    """Number of steps of each kind: ``start`` in segment a, or ``move`` from a to b."""
    return steps.groupBy("segment_type", "kind", "a", "b").agg(F.count(F.lit(1)).cast("double").alias("n"))


def _index(names: list) -> dict:
    return {name: i for i, name in enumerate(names)}


def _matrix(pdf: pd.DataFrame, names: list) -> np.ndarray:
    """Row-stochastic matrix from count entries; rows without counts stay put."""
    idx = _index(names)
    counts = np.zeros((len(names), len(names)))
    for a, b, n in pdf[["a", "b", "n"]].itertuples(index=False):
        counts[idx[a], idx[b]] += n
    out = counts.sum(axis=1)
    probs = np.eye(len(names))
    moving = out > 0
    probs[moving] = counts[moving] / out[moving, None]
    return probs


def _names(pdf: pd.DataFrame) -> list:
    seen: dict = {}
    for col in ("a", "b"):
        for v in pdf[col]:
            key = None if (v is None or (isinstance(v, float) and np.isnan(v))) else v
            seen.setdefault(key, None)
    return sorted(seen, key=lambda s: (s is not None, s or ""))


def _clean(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.copy()
    for col in ("a", "b"):
        pdf[col] = pdf[col].astype(object).where(pdf[col].notna(), None)
    return pdf


def steady_state(log: DataFrame, tol: float = 1e-12, max_steps: int = 10_000) -> DataFrame:
    """Long-run segment shares per scheme from observed move probabilities.

    P(a, b) is the share of moves out of ``a`` that go to ``b``; a segment
    with no move out keeps itself. The start is each segment's share of the
    scheme's first observations. Shares are propagated until no share
    changes by more than ``tol`` or ``max_steps`` is reached.
    """
    is_first = F.col("prev_date").isNull()
    entries = _counted(
        timeline.timeline_neighbours(log)
        .where(timeline.is_stay_start())
        .select(
            "segment_type",
            F.when(is_first, "start").otherwise("move").alias("kind"),
            F.when(is_first, F.col("user_segment")).otherwise(F.col("prev_segment")).alias("a"),
            F.when(~is_first, F.col("user_segment")).alias("b"),
        )
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _clean(pdf)
        scheme = pdf["segment_type"].iloc[0]
        all_names = _names(pdf.assign(b=pdf["b"].where(pdf["kind"] == "move", pdf["a"])))
        idx = _index(all_names)
        probs = _matrix(pdf[pdf["kind"] == "move"], all_names)
        share = np.zeros(len(all_names))
        for a, n in pdf.loc[pdf["kind"] == "start", ["a", "n"]].itertuples(index=False):
            share[idx[a]] += n
        share = share / share.sum() if share.sum() > 0 else share
        steps = 0
        for steps in range(1, max_steps + 1):
            nxt = share @ probs
            change = np.max(np.abs(nxt - share)) if len(share) else 0.0
            share = nxt
            if change <= tol:
                break
        return pd.DataFrame(
            {
                "segment_type": scheme,
                "user_segment": all_names,
                "share": share.astype(float),
                "steps": np.full(len(all_names), steps, dtype=np.int64),
            }
        )

    return entries.groupBy("segment_type").applyInPandas(solve, STEADY_SCHEMA)


def snapshot_segments(log: DataFrame, as_of: dt.date, weeks: int) -> DataFrame:
    """Segment held by each timeline on the days ``as_of - 1 - 7k``, k = 0..weeks.

    Each interval is fanned out only to the snapshot days it covers (at most
    ``weeks + 1``), not to all its days.
    """
    iv = timeline.intervals(log, as_of)
    last = F.date_sub(F.lit(as_of), 1)
    k_hi = F.least(F.floor(F.datediff(last, F.col("start_date")) / 7).cast("int"), F.lit(weeks))
    k_lo = F.greatest(F.ceil(F.datediff(F.lit(as_of), F.col("end_date")) / 7).cast("int"), F.lit(0))
    return (
        iv.select("user_id", "segment_type", "user_segment", k_lo.alias("_lo"), k_hi.alias("_hi"))
        .where(F.col("_lo") <= F.col("_hi"))
        .select("user_id", "segment_type", "user_segment", F.explode(F.sequence("_lo", "_hi")).alias("k"))
    )


def census_forecast(log: DataFrame, as_of: dt.date, weeks: int = 12) -> DataFrame:
    """Project each scheme's census ``weeks`` weeks past ``as_of - 1``.

    Weekly rates W(a, b) come from timelines seen on consecutive weekly
    snapshots over the last ``weeks`` weeks; a segment with no observed
    pairs keeps its users.
    """
    newer = F.lead(F.struct("k", "user_segment")).over(
        Window.partitionBy("user_id", "segment_type").orderBy(F.desc("k"))
    )
    kind = F.when(F.col("k") == 0, "start").when(F.col("newer.k") == F.col("k") - 1, "move")
    entries = _counted(
        snapshot_segments(log, as_of, weeks)
        .withColumn("newer", newer)
        .select("segment_type", kind.alias("kind"), F.col("user_segment").alias("a"), F.col("newer.user_segment").alias("b"))
        .where("kind is not null")
    )

    def project(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _clean(pdf)
        scheme = pdf["segment_type"].iloc[0]
        names = _names(pdf.assign(b=pdf["b"].where(pdf["kind"] == "move", pdf["a"])))
        idx = _index(names)
        probs = _matrix(pdf[pdf["kind"] == "move"], names)
        users = np.zeros(len(names))
        for a, n in pdf.loc[pdf["kind"] == "start", ["a", "n"]].itertuples(index=False):
            users[idx[a]] += n
        rows = []
        for week in range(1, weeks + 1):
            users = users @ probs
            rows += [(scheme, week, name, float(users[i])) for i, name in enumerate(names)]
        return pd.DataFrame(rows, columns=["segment_type", "week", "user_segment", "users"])

    return entries.groupBy("segment_type").applyInPandas(project, FORECAST_SCHEMA)

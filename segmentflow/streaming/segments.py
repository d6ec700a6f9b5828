"""Keep the census, transitions and current segments up to date from a stream
of raw segment facts.

Each micro-batch of raw facts is cleaned into the canonical log and merged
into stored timeline state with the same incremental operators the batch
refreshes use, so late rows revise earlier days and moves exactly, nothing
is dropped for lateness, and after the stream is consumed the result equals
a full recompute.

Exactly once: Spark's checkpoint tracks which input files each micro-batch
read, and every stored version records the id of the micro-batch that
produced it. A batch that is replayed after a restart, because its commit
reached the table but not the checkpoint, is recognised and skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from segmentflow.operators import transitions
from segmentflow.plans import jobs
from segmentflow.plans.store import VersionedTable
from segmentflow.sources import facts


def _already_applied(store: VersionedTable, batch_id: int) -> bool:
    done = store.meta().get("batch_id")
    return done is not None and int(done) >= batch_id


def census_handler(root: str, as_of: dt.date | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function merging raw facts into the census at ``root``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _already_applied(VersionedTable(spark, root), batch_id):
            return
        jobs.apply_to_census(spark, root, facts.canonical_log(batch), as_of or dt.date.today(), {"batch_id": batch_id})

    return handle


def transitions_handler(root: str, as_of: dt.date | None = None,
                        label: str = transitions.TERMINAL_LABEL) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function merging raw facts into transitions at ``root``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _already_applied(VersionedTable(spark, root), batch_id):
            return
        jobs.apply_to_transitions(spark, root, facts.canonical_log(batch), as_of or dt.date.today(), label, {"batch_id": batch_id})

    return handle


def current_handler(root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function merging raw facts into current segments."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _already_applied(VersionedTable(spark, root), batch_id):
            return
        jobs.apply_to_current(spark, root, facts.canonical_log(batch), {"batch_id": batch_id})

    return handle


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = False, query_name: str | None = None) -> StreamingQuery:
    """Start a stream of raw facts feeding ``handler`` with a checkpoint.

    ``available_now`` processes everything present and stops (a catch-up
    run); otherwise the query keeps running as files arrive.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_census(spark: SparkSession, root: str) -> DataFrame:
    return VersionedTable(spark, root, {"census": jobs.schemas.CENSUS}).read("census")


def read_transitions(spark: SparkSession, root: str) -> DataFrame:
    return VersionedTable(spark, root, {"transitions": jobs.schemas.TRANSITIONS}).read("transitions")


def read_current(spark: SparkSession, root: str) -> DataFrame:
    from segmentflow.operators.incremental import CURRENT_SCHEMA

    return VersionedTable(spark, root, {"current": CURRENT_SCHEMA}).read("current")

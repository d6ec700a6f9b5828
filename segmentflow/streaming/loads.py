"""Hand over stored loads to a stream, one load day after the other.

A file stream takes files in the order of their writing and knows nothing about
days. So the process that loads data writes a day's rows to ``landing``, in as many
files as it likes, and then a marker of one line to ``ready``. The stream reads the
markers; for each micro-batch the handler gets all rows of the days marked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY = "load_day"
#: Most rows of a day that one task writes.
ROWS_PER_FILE = 1_000_000


def land(rows: DataFrame, time_column: str, landing: str, ready: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write rows by the day of ``time_column``, then mark their days as ready, in order.

    A large day is spread over several tasks and files. Days that were marked before
    are marked again, for the rows that have come since. The markers of one call are
    written one after the other by a single task; there is one for each day.
    """
    staged = rows.withColumn(DAY, F.to_date(time_column))
    sizes = staged.groupBy(DAY).agg(F.ceil(F.count("*") / rows_per_file).alias("files"))
    # one small row for each day
    spread = staged.join(F.broadcast(sizes), DAY).withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.col("files")))
    spread.repartition(DAY, "part").drop("files", "part").write.mode("append").partitionBy(DAY).parquet(landing)
    days = sizes.select(F.col(DAY).cast("string")).coalesce(1).sortWithinPartitions(DAY)
    days.write.mode("append").option("maxRecordsPerFile", 1).text(ready)


def ready_days(spark: SparkSession, ready: str, days_per_batch: int = 1) -> DataFrame:
    """The stream of markers, ``days_per_batch`` load days in each micro-batch."""
    return spark.readStream.schema("value string").option("maxFilesPerTrigger", days_per_batch).text(ready)


def with_rows(landing: str, schema: T.StructType, handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that gives ``handler`` the rows of the days in a batch of markers."""

    def handle(markers: DataFrame, batch_id: int) -> None:
        days = sorted({r.value for r in markers.collect()})
        if days:
            paths = [f"{landing}/{DAY}={day}" for day in days]
            handler(markers.sparkSession.read.schema(schema).parquet(*paths), batch_id)

    return handle

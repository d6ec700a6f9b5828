"""Stored tables that are replaced atomically and survive stopped runs.

A :class:`VersionedTable` keeps each full replacement in its own numbered
folder (``v=1-<attempt>``, ``v=2-<attempt>``, ...) and appends one row per
successful replacement to a commit log (``_commits``) naming that folder.
The current table is the highest committed version. A run stopped while
writing leaves no commit, so readers keep seeing the previous version, and a
rerun writes the same version into a fresh folder of its own. Everything goes through Spark's own writers, so the same code
works on local disk, HDFS or object stores.

Older versions are never deleted by the library; retention is left to the
storage's own life-cycle rules.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("meta", T.StringType()),
        T.StructField("committed_at", T.StringType()),
    ]
)


class VersionedTable:
    """Parquet data at ``root`` replaced atomically on every commit.

    A commit may hold several named parts (for example a job's state and its
    output) written into one version folder, so they always change together.
    """

    DEFAULT_PART = "data"
    #: Additions of one size class that are rewritten as one.
    FOLD = 8

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas or {}
        self._log: list[dict] | None = None
        self._attempt = uuid.uuid4().hex[:12]
        self._added: dict[str, list[list]] = {}

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def _folder(self, version: int) -> str:
        """Folder of ``version``: the committed one, else this attempt's own."""
        for c in self.commits():
            if c["version"] == version and c.get("folder"):
                return c["folder"]
        return f"v={version}-{self._attempt}"

    def _part_path(self, version: int, part: str) -> str:
        return f"{self.root}/{self._folder(version)}/{part}"

    def commits(self) -> list[dict]:
        """The commit log, oldest first (one small row per replacement).

        The log is read once per instance and kept up to date by
        :meth:`record`; create a new instance to see other writers' commits.
        """
        if self._log is None:
            try:
                rows = self.spark.read.schema(COMMIT_SCHEMA).json(self._log_path).collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._log = sorted(
                (self._entry(r.version, r.meta) for r in rows if r.version is not None),
                key=lambda c: c["version"],
            )
        return list(self._log)

    @staticmethod
    def _entry(version: int, meta_json: str | None) -> dict:
        meta = json.loads(meta_json or "{}")
        folder = meta.pop("_folder", None)
        return {"version": version, "folder": folder, "meta": meta}

    def refresh(self) -> "VersionedTable":
        """Forget the cached commit log, so commits made elsewhere are seen."""
        self._log = None
        return self

    def current(self) -> dict | None:
        log = self.commits()
        return log[-1] if log else None

    def exists(self) -> bool:
        return self.current() is not None

    def read(self, part: str = DEFAULT_PART) -> DataFrame:
        head = self.current()
        if head is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.read_version(head["version"], part)

    def read_version(self, version: int, part: str = DEFAULT_PART) -> DataFrame:
        reader = self.spark.read
        if part in self.schemas:
            reader = reader.schema(self.schemas[part])
        return reader.parquet(self._part_path(version, part))

    def read_all(self, part: str) -> DataFrame | None:
        """All rows ever added to ``part`` with :meth:`append`, in one scan; None before the first."""
        folders = self._additions(part)
        if not folders:
            return None
        reader = self.spark.read
        if part in self.schemas:
            reader = reader.schema(self.schemas[part])
        return reader.parquet(*(f"{self.root}/{folder}" for folder, _ in folders))

    def _additions(self, part: str) -> list[list]:
        """Folders that together hold ``part``, oldest first, each with its size class."""
        head = self.current()
        return list((head["meta"].get("_additions") or {}).get(part, [])) if head else []

    def append(self, version: int, part: str, df: DataFrame, sort_by: Sequence[str] = ()) -> DataFrame:
        """Add rows to a part that only grows; returns the added rows read back.

        Whenever ``FOLD`` folders of one size class have come together, they are
        rewritten as one folder of the next class. So after any number of additions
        few folders are read, and a row is rewritten only as often as the
        logarithm of that number.
        """
        added = self.write_part(version, part, df, sort_by=sort_by)
        folders = [*self._additions(part), [f"{self._folder(version)}/{part}", 0]]
        while len(same := [f for f in folders if f[1] == folders[-1][1]]) >= self.FOLD:
            size = same[0][1] + 1
            whole = self.spark.read.schema(added.schema).parquet(*(f"{self.root}/{folder}" for folder, _ in same))
            # few files of a good size instead of one for each that was read
            self.write_part(version, f"{part}_{size}", whole.hint("rebalance"), sort_by=sort_by)
            folders = [f for f in folders if f not in same] + [[f"{self._folder(version)}/{part}_{size}", size]]
        self._added[part] = folders
        return added

    def meta(self) -> dict:
        head = self.current()
        return head["meta"] if head else {}

    def next_version(self) -> int:
        head = self.current()
        return (head["version"] if head else 0) + 1

    def write_part(self, version: int, part: str, df: DataFrame, partition_by: Sequence[str] = (),
                   sort_by: Sequence[str] = ()) -> DataFrame:
        """Write one part of an uncommitted version and return it read back,
        which also cuts the lineage of whatever produced it.

        Each file is sorted by ``sort_by``, so a reader that filters on these
        columns skips the rest of the file.

        Each attempt writes into a folder of its own, so nothing written
        before (by a stopped run, say) is ever overwritten or deleted.
        """
        rows = df.sortWithinPartitions(*sort_by) if sort_by else df
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(self._part_path(version, part))
        return self.read_version(version, part)

    def record(self, version: int, meta: dict | None = None) -> int:
        """Mark ``version`` committed; call after all its parts are written."""
        head = self.current()
        additions = {**((head["meta"].get("_additions") or {}) if head else {}), **self._added}
        stored = json.dumps({**(meta or {}), "_folder": self._folder(version), "_additions": additions}, default=str)
        row = self.spark.createDataFrame(
            [(version, stored, dt.datetime.now(dt.timezone.utc).isoformat())],
            COMMIT_SCHEMA,
        )
        row.coalesce(1).write.mode("append").json(self._log_path)
        log = self.commits()
        log.append(self._entry(version, stored))
        self._log = sorted(log, key=lambda c: c["version"])
        return version

    def commit(self, df: DataFrame, meta: dict | None = None, part: str = DEFAULT_PART) -> int:
        """Write ``df`` as the single part of the next version and commit it."""
        version = self.next_version()
        self.write_part(version, part, df)
        return self.record(version, meta)

    def ensure(self, schema: T.StructType, part: str = DEFAULT_PART) -> None:
        """Create the table empty with ``schema`` if it has no version yet."""
        if not self.exists():
            self.commit(self.spark.createDataFrame([], schema), {"created": True}, part)

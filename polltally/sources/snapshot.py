"""Stored snapshots of the vote table and the candidate dimension.

A snapshot replaces the previous one in full, and both tables change
together. Each write goes to a new folder: votes first, then candidates. Only
when both writes have committed (each leaves a ``_SUCCESS`` marker) is a row
appended to the store's manifest, and readers only open snapshots listed
there whose two markers exist. A failed or interrupted write therefore never
becomes visible and the previous snapshot stays current.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polltally import schemas
from polltally.sources import files

_MANIFEST = T.StructType([
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    # The snapshot that holds the votes, where a new dimension came alone.
    T.StructField("votes_from", T.StringType()),
])


class IncompleteSnapshot(RuntimeError):
    """A snapshot lacks one of its tables or completion markers."""


class SnapshotStore:
    """A folder of vote/candidate snapshots with a commit manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self, snapshot_id: str) -> str:
        return f"{self.root}/snapshots/{snapshot_id}"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def write(self, votes: DataFrame, candidates, extra: dict[str, DataFrame] | None = None) -> str:
        """Write a new snapshot and make it current; returns its id.

        ``candidates`` is a DataFrame, or a function of the stored votes that
        builds one, so a dimension derived from the votes reads the written
        table instead of recomputing the votes.
        """
        now = datetime.now(timezone.utc)
        snapshot_id = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        base = self._dir(snapshot_id)
        votes.select(*schemas.VOTE_COLUMNS).write.mode("errorifexists").parquet(f"{base}/votes")
        for name, df in (extra or {}).items():
            df.write.mode("errorifexists").parquet(f"{base}/{name}")
        if callable(candidates):
            candidates = candidates(self.spark.read.schema(schemas.VOTES).parquet(f"{base}/votes"))
        candidates.select("ticker", "name").write.mode("errorifexists").parquet(f"{base}/candidates")
        return self._commit(snapshot_id, now, snapshot_id)

    def replace_candidates(self, candidates: DataFrame) -> str:
        """Make a new dimension current beside the votes as they are, which are
        not copied; returns the new snapshot's id. The old dimension stays
        current if the write fails."""
        now = datetime.now(timezone.utc)
        votes_from = self._votes_from(self.latest_id())
        snapshot_id = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        candidates.select("ticker", "name").write.mode("errorifexists").parquet(f"{self._dir(snapshot_id)}/candidates")
        return self._commit(snapshot_id, now, votes_from)

    def _commit(self, snapshot_id: str, now: datetime, votes_from: str) -> str:
        self._require_complete(snapshot_id, votes_from)
        (self.spark.createDataFrame([(snapshot_id, now.replace(tzinfo=None), votes_from)], _MANIFEST)
         .coalesce(1).write.mode("append").parquet(self.manifest_path))
        return snapshot_id

    def _votes_from(self, snapshot_id: str) -> str:
        row = (self.spark.read.schema(_MANIFEST).parquet(self.manifest_path)
               .where(F.col("snapshot_id") == snapshot_id).first())
        return (row and row.votes_from) or snapshot_id

    def snapshot_ids(self) -> list[str]:
        """Committed snapshot ids, oldest first."""
        if not files.exists(self.spark, self.manifest_path):
            return []
        rows = self.spark.read.schema(_MANIFEST).parquet(self.manifest_path).select("snapshot_id").collect()
        return sorted(r.snapshot_id for r in rows)

    def latest_id(self) -> str:
        """The newest committed snapshot (ids sort by commit time)."""
        latest = None
        if files.exists(self.spark, self.manifest_path):
            latest = (self.spark.read.schema(_MANIFEST).parquet(self.manifest_path)
                      .agg(F.max("snapshot_id")).first()[0])
        if latest is None:
            raise IncompleteSnapshot(f"no committed snapshot under {self.root}")
        return latest

    def _require_complete(self, snapshot_id: str, votes_from: str) -> None:
        for table, owner in (("votes", votes_from), ("candidates", snapshot_id)):
            if not files.exists(self.spark, f"{self._dir(owner)}/{table}/_SUCCESS"):
                raise IncompleteSnapshot(f"snapshot {snapshot_id} has no complete {table} table")

    def read(self, snapshot_id: str | None = None) -> tuple[DataFrame, DataFrame]:
        """(votes, candidates) of a snapshot, the latest by default, with
        their fixed schemas; refuses a snapshot missing either table."""
        snapshot_id = snapshot_id or self.latest_id()
        votes_from = self._votes_from(snapshot_id)
        self._require_complete(snapshot_id, votes_from)
        votes = self.spark.read.schema(schemas.VOTES).parquet(f"{self._dir(votes_from)}/votes")
        candidates = self.spark.read.schema(schemas.CANDIDATES).parquet(f"{self._dir(snapshot_id)}/candidates")
        return votes, candidates

    def latest_with(self, name: str) -> str | None:
        """The newest snapshot that holds the extra table ``name`` itself."""
        return next((i for i in reversed(self.snapshot_ids()) if files.exists(self.spark, f"{self._dir(i)}/{name}/_SUCCESS")), None)

    def read_extra(self, name: str, schema: T.StructType, snapshot_id: str | None = None) -> DataFrame:
        snapshot_id = snapshot_id or self.latest_id()
        return self.spark.read.schema(schema).parquet(f"{self._dir(self._votes_from(snapshot_id))}/{name}")

    def register(self, snapshot_id: str | None = None) -> tuple[DataFrame, DataFrame]:
        """Open a snapshot and register ``votes`` and ``candidates`` for SQL."""
        votes, candidates = self.read(snapshot_id)
        votes.createOrReplaceTempView("votes")
        candidates.createOrReplaceTempView("candidates")
        return votes, candidates


def read_stored_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(votes, candidates) from a folder holding ``votes.parquet`` and
    ``candidates.parquet``; refuses a folder missing either table."""
    folder = folder.rstrip("/")
    for table in ("votes", "candidates"):
        if not files.exists(spark, f"{folder}/{table}.parquet"):
            raise IncompleteSnapshot(f"{folder} has no {table} table")
    votes = spark.read.schema(schemas.VOTES).parquet(f"{folder}/votes.parquet")
    candidates = spark.read.schema(schemas.CANDIDATES).parquet(f"{folder}/candidates.parquet")
    return votes, candidates

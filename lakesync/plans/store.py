"""Versioned Parquet tables with a log of commits.

Spark cannot safely overwrite a table it is reading, and a warehouse load
that truncates first can lose the table if it stops half way.  Here every
write goes to a new data folder; a table only changes when a commit record
naming its folders is added to the commit log.  The record carries the
load's bookmark (the last applied change id), so table and bookmark change
together: a run that stops before its commit leaves no trace, and a rerun
starts from the old bookmark.

The log holds one small JSON file per version, ``commits/<table>/<version>.json``,
renamed into place only if absent: of two writers committing the same
version one fails instead of both winning (on stores whose rename is
atomic, such as HDFS; object stores need a conditional write instead).  Finding a table's state lists one folder
and reads one file, so it costs the same after ten thousand loads.

Audit records: ``table, version, paths, phase, last_id, as_of, row_count,
committed_at``.  ``phase`` is ``snapshot`` after a snapshot-only load and
``changes`` once change-log rows have been applied.  Times are ISO-8601
text in UTC, so reading them back does not depend on any clock setting.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.sources.files import expand_paths

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("paths", T.ArrayType(T.StringType())),
        T.StructField("phase", T.StringType()),
        T.StructField("last_id", T.StringType()),
        T.StructField("as_of", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("committed_at", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("buckets", T.IntegerType()),
        T.StructField("run_log", T.StringType()),
    ]
)

BUCKET_PREFIX = "bucket="


def bucket_of(keys, buckets: int):
    """Bucket number of a row: a hash of its key columns modulo ``buckets``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def bucket_number(path: str) -> int | None:
    """The bucket a data path holds, or None for an unbucketed folder."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return int(name[len(BUCKET_PREFIX):]) if name.startswith(BUCKET_PREFIX) else None


def _iso(moment: datetime | None) -> str | None:
    if moment is None:
        return None
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc).isoformat()


def parse_time(text: str | None) -> datetime | None:
    """A time stored by ``commit``, as an aware UTC datetime."""
    return None if text is None else datetime.fromisoformat(text).astimezone(timezone.utc)


class CommitConflict(RuntimeError):
    """Another writer committed the same version first."""


class TableStore:
    """Tables under ``root``: data folders per table plus ``root/commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.audit_path = f"{self.root}/commits"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    # -- reading -----------------------------------------------------------
    def audit(self) -> DataFrame:
        """All commit records of all tables (empty when nothing was committed yet)."""
        files = expand_paths(self.spark, [f"{self.audit_path}/*/[0-9]*.json"])
        if not files:
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        return self.spark.read.schema(AUDIT_SCHEMA).json(f"{self.audit_path}/*/[0-9]*.json")

    def head(self, table: str) -> dict | None:
        """The latest commit record of ``table``, or None: one listing, one small read."""
        folder, fs = self._fs(f"{self.audit_path}/{table}")
        if not fs.exists(folder):
            return None
        names = [st.getPath().getName() for st in fs.listStatus(folder)]
        versions = sorted(n for n in names if n.endswith(".json") and n[:-5].isdigit())
        if not versions:
            return None
        latest, _ = self._fs(f"{self.audit_path}/{table}/{versions[-1]}")
        stream = fs.open(latest)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        record = json.loads(text)
        return {f.name: record.get(f.name) for f in AUDIT_SCHEMA.fields}

    def heads(self) -> DataFrame:
        """The latest commit record of every table, one row each (one listing per table)."""
        folder, fs = self._fs(self.audit_path)
        tables = [] if not fs.exists(folder) else [
            st.getPath().getName() for st in fs.listStatus(folder) if st.isDirectory()
        ]
        records = [h for h in (self.head(t) for t in sorted(tables)) if h is not None]
        rows = [tuple(r[f.name] for f in AUDIT_SCHEMA.fields) for r in records]
        return self.spark.createDataFrame(rows, AUDIT_SCHEMA)

    def bookmark(self, table: str) -> str | None:
        """Last applied change id; ``None`` when the table was never loaded."""
        head = self.head(table)
        return None if head is None else head["last_id"]

    def read(self, table: str, head: dict | None = None, buckets: set[int] | None = None) -> DataFrame:
        """The committed contents of ``table`` (only the given buckets, if bucketed and asked)."""
        head = head if head is not None else self.head(table)
        if head is None:
            raise FileNotFoundError(f"table {table!r} has no committed version under {self.root}")
        paths = list(head["paths"])
        if buckets is not None:
            paths = [p for p in paths if bucket_number(p) in buckets]
        schema = T.StructType.fromJson(json.loads(head["schema"])) if head.get("schema") else None
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {table!r} has no data files and no recorded schema")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def count_rows(self, paths: list[str]) -> int:
        """Rows in the given data folders (read from Parquet footers)."""
        return self.spark.read.parquet(*paths).count() if paths else 0

    def rows_after_swap(self, head: dict, replaced: list[str], added: list[str]) -> int | None:
        """The table's row count after swapping some folders, counting only those folders."""
        if head.get("row_count") is None:
            return None
        return int(head["row_count"]) - self.count_rows(replaced) + self.count_rows(added)

    # -- writing -----------------------------------------------------------
    def write(self, table: str, df: DataFrame) -> str:
        """Write ``df`` to a fresh data folder; nothing is visible until ``commit``."""
        path = f"{self.root}/{table}/data-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def write_counted(self, table: str, df: DataFrame) -> tuple[str, int]:
        """``write``, and the number of rows written, counted on the way."""
        written = Observation()
        path = self.write(table, df.observe(written, F.count(F.lit(1)).alias("rows")))
        return path, written.get["rows"]

    def write_buckets(self, table: str, df: DataFrame, keys, buckets: int) -> list[str]:
        """Write ``df`` split by key hash into ``bucket=<n>`` folders; returns the folders written.

        One shuffle on the bucket number gathers each bucket; adaptive
        execution splits a large bucket over several tasks and files.
        Buckets without rows get no folder.
        """
        path = f"{self.root}/{table}/data-{uuid.uuid4().hex}"
        (
            df.withColumn("bucket", bucket_of(keys, buckets))
            .hint("rebalance", F.col("bucket"))
            .write.mode("errorifexists")
            .partitionBy("bucket")
            .parquet(path)
        )
        return expand_paths(self.spark, [f"{path}/{BUCKET_PREFIX}*"])

    def commit(
        self,
        table: str,
        paths: list[str],
        phase: str,
        last_id: str | None,
        as_of: datetime | None = None,
        row_count: int | None = None,
        expected_version: int | None = None,
        schema: T.StructType | None = None,
        buckets: int | None = None,
        run_log: str | None = None,
    ) -> int:
        """Append one commit record; the new version becomes the table's state.

        Without ``row_count`` the rows are counted from the files' footers.
        ``schema`` is recorded so an empty table (no files) can still be read;
        ``buckets`` marks a table split by key hash.
        """
        head = self.head(table)
        current = 0 if head is None else head["version"]
        if expected_version is not None and current != expected_version:
            raise CommitConflict(f"table {table!r} moved from version {expected_version} to {current} during the load")
        if schema is None and head is not None and head.get("schema"):
            schema = T.StructType.fromJson(json.loads(head["schema"]))
        if row_count is None:
            row_count = self.spark.read.parquet(*paths).count() if paths else 0
        if schema is None and paths:
            schema = self.spark.read.parquet(*paths).schema
        record = {
            "table": table, "version": current + 1, "paths": list(paths), "phase": phase,
            "last_id": last_id, "as_of": _iso(as_of), "row_count": int(row_count),
            "committed_at": _iso(datetime.now(timezone.utc)),
            "schema": None if schema is None else schema.json(), "buckets": buckets,
            "run_log": run_log,
        }
        # Write the record to a private file, then rename it into place: a
        # reader never sees a half-written record, and a version that exists
        # already is a conflict.
        target, fs = self._fs(f"{self.audit_path}/{table}/{current + 1:020d}.json")
        pending, _ = self._fs(f"{self.audit_path}/{table}/_pending-{uuid.uuid4().hex}.json")
        out = fs.create(pending, False)
        try:
            out.write(bytearray((json.dumps(record) + "\n").encode("utf-8")))
        finally:
            out.close()
        if fs.exists(target) or not fs.rename(pending, target):
            fs.delete(pending, False)
            raise CommitConflict(f"version {current + 1} of {table!r} was committed by another writer")
        return current + 1

    def expired_folders(self, table: str, older_than: datetime) -> list[str]:
        """Data folders of ``table`` that no version since ``older_than`` needs.

        Nothing is removed: that is for whoever owns the storage.  Without
        these folders the version current at that time and all later ones
        stay readable.  Folders that stopped loads left behind are listed
        too, once they are that old, so choose a time before the start of
        any load still running.
        """
        if older_than.tzinfo is None:
            older_than = older_than.replace(tzinfo=timezone.utc)
        commits = self.audit().where(F.col("table") == table).select("version", "paths", "committed_at").collect()
        past = [c.version for c in commits if parse_time(c.committed_at) <= older_than]
        first = max(past, default=0)
        needed = [p for c in commits if c.version >= first for p in c.paths]
        names = {part for p in needed for part in p.split("/") if part.startswith("data-")}
        folder, fs = self._fs(f"{self.root}/{table}")
        expired = []
        for status in fs.listStatus(folder) if fs.exists(folder) else []:
            path = status.getPath()
            old = status.getModificationTime() < older_than.timestamp() * 1000
            if path.getName().startswith("data-") and path.getName() not in names and old:
                expired.append(path.toString())
        return expired

    def replace(self, table: str, df: DataFrame, phase: str, last_id: str | None, as_of=None) -> int:
        """Write ``df`` as the table's whole new contents and commit it."""
        head = self.head(table)
        path = self.write(table, df)
        return self.commit(
            table, [path], phase, last_id, as_of,
            expected_version=None if head is None else head["version"], schema=df.schema,
        )

    def append(self, table: str, df: DataFrame, phase: str = "append", last_id: str | None = None, as_of=None) -> int:
        """Add ``df``'s rows to the table without rewriting what is there."""
        head = self.head(table)
        path = self.write(table, df)
        old = [] if head is None else list(head["paths"])
        keep_id = last_id if last_id is not None else (None if head is None else head["last_id"])
        return self.commit(
            table, old + [path], phase, keep_id, as_of,
            expected_version=None if head is None else head["version"], schema=df.schema,
        )

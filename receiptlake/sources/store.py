"""A folder of loaded-table versions, replaced all together or not at all.

Each load writes its tables into a new run folder ``<root>/runs/<run_id>/``
and, only once every table is written, a small commit record
``<root>/runs/<run_id>/_commit``.  Readers take the newest committed run, so
a load that fails or is stopped half-way leaves the previous tables in
force.  Runs are never rewritten in place; earlier run folders are left for
the operator's retention policy to remove.  A run may add rows to earlier
ones: its commit record then lists the runs whose rows make up the tables.

File-system calls go through Hadoop's ``FileSystem`` of the session, so the
root can be on any file system the cluster can reach.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from receiptlake import schemas

COMMIT = "_commit"
_COMMIT_SCHEMA = "run_id string, source string, table_name string, row_count long, segments array<string>"
LAYOUT = "_layout"

# Tables written bucketed by receipt_id, so joins of receipts and items on it,
# and aggregations keyed by it, need no shuffle of either side.
BUCKETED = {"receipts": "receipt_id", "items": "receipt_id"}
BUCKET_BYTES = 256 * 1024 * 1024


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (name, size and modification time)."""
    import hashlib

    digest = hashlib.sha256()
    for path in paths:
        fs, jpath = _fs(spark, path)
        if not fs.exists(jpath):
            digest.update(f"missing:{path}".encode())
            continue
        files = fs.listFiles(jpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:32]


# Facts about committed runs never change, so they are read once per process.
_RUN_FACTS: dict[tuple[str, str], object] = {}


def new_run_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned loaded tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def run_path(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def table_path(self, run_id: str, table: str) -> str:
        return f"{self.run_path(run_id)}/{table}"

    def commit(self, run_id: str, source_fingerprint: str, counts: dict[str, int], adds_to: list[str] | None = None) -> None:
        """Write the commit record that makes a run visible to readers.

        ``adds_to`` names the earlier runs whose rows the tables keep.
        """
        segments = [*(adds_to or []), run_id]
        row = [(run_id, source_fingerprint, table, int(n), segments) for table, n in counts.items()]
        (
            self.spark.createDataFrame(row, _COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("error")
            .json(f"{self.run_path(run_id)}/{COMMIT}")
        )

    def committed_runs(self) -> list[str]:
        runs = list_dirs(self.spark, f"{self.root}/runs")
        return [r for r in runs if exists(self.spark, f"{self.run_path(r)}/{COMMIT}/_SUCCESS")]

    def latest(self, source_fingerprint: str | None = None) -> str | None:
        """Newest committed run, optionally only one made from the given input."""
        for run_id in reversed(self.committed_runs()):
            if source_fingerprint is None or self.source_of(run_id) == source_fingerprint:
                return run_id
        return None

    def _commit_rows(self, run_id: str) -> list:
        """The commit record: one row per table (read once per process)."""
        key = (self.run_path(run_id), "commit")
        if key not in _RUN_FACTS:
            _RUN_FACTS[key] = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.run_path(run_id)}/{COMMIT}").collect()
        return _RUN_FACTS[key]

    def source_of(self, run_id: str) -> str | None:
        rows = self._commit_rows(run_id)
        return rows[0]["source"] if rows else None

    def counts(self, run_id: str) -> dict[str, int]:
        """Rows of each table as of a committed run."""
        return {r["table_name"]: r["row_count"] for r in self._commit_rows(run_id)}

    def segments(self, run_id: str) -> list[str]:
        """The runs whose rows make up the tables of ``run_id``, oldest first."""
        if not exists(self.spark, f"{self.run_path(run_id)}/{COMMIT}/_SUCCESS"):
            return [run_id]
        rows = self._commit_rows(run_id)
        return list(rows[0]["segments"] or [run_id]) if rows else [run_id]

    def catalog_name(self, run_id: str, table: str) -> str:
        import hashlib

        digest = hashlib.sha256(f"{self.root}/{run_id}".encode()).hexdigest()[:20]
        return f"receiptlake_{digest}_{table}"

    def write_bucketed(self, df: DataFrame, run_id: str, table: str, buckets: int) -> None:
        """Write a table bucketed (and sorted) by its join key into the run folder.

        Rows are first hash-partitioned into exactly ``buckets`` partitions on
        the key, so each task writes one file per bucket it owns.
        """
        key = BUCKETED[table]
        (
            df.repartition(buckets, key)
            .write.mode("error")
            .bucketBy(buckets, key)
            .sortBy(key)
            .option("path", self.table_path(run_id, table))
            .saveAsTable(self.catalog_name(run_id, table))
        )
        self.spark.createDataFrame([(table, key, buckets)], "table_name string, bucket_column string, buckets int") \
            .coalesce(1).write.mode("append").json(f"{self.run_path(run_id)}/{LAYOUT}")

    def layout(self, run_id: str) -> dict[str, tuple[str, int]]:
        """Bucketing of a committed run's tables (read once per process)."""
        key = (self.run_path(run_id), "layout")
        if key in _RUN_FACTS:
            return _RUN_FACTS[key]
        path = f"{self.run_path(run_id)}/{LAYOUT}"
        if not exists(self.spark, path):
            return {}
        rows = self.spark.read.schema("table_name string, bucket_column string, buckets int").json(path).collect()
        found = {r.table_name: (r.bucket_column, r.buckets) for r in rows}
        if exists(self.spark, f"{self.run_path(run_id)}/{COMMIT}/_SUCCESS"):
            _RUN_FACTS[key] = found
        return found

    def remove_own_run(self, run_id: str) -> None:
        """Delete a run the caller wrote earlier in the same job, and its entries in the catalog."""
        for table in BUCKETED:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog_name(run_id, table)}")
        remove_own_folder(self.spark, self.run_path(run_id))

    def read(self, run_id: str, table: str) -> DataFrame:
        """A table as of ``run_id``."""
        parts = [self._read_segment(r, table) for r in self.segments(run_id)]
        return reduce(DataFrame.unionByName, parts)

    def _read_segment(self, run_id: str, table: str) -> DataFrame:
        schema = schemas.TABLES.get(table) or (schemas.REJECTS if table == "rejects" else None)
        bucketing = self.layout(run_id).get(table) if table in BUCKETED else None
        if bucketing is not None and schema is not None:
            return self._bucketed_table(run_id, table, schema, *bucketing)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.table_path(run_id, table))

    def _bucketed_table(self, run_id: str, table: str, schema, key: str, buckets: int) -> DataFrame:
        """Register the stored bucketed files as a catalog table (once per session) and read it."""
        name = self.catalog_name(run_id, table)
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            location = self.table_path(run_id, table).replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'"
            )
        return self.spark.table(name).select(*schema.fieldNames())


def write_table(df: DataFrame, path: str) -> None:
    """Write one table version; a retried task or stage rewrites only its own files."""
    df.write.mode("overwrite").parquet(path)


def bucket_count(spark: SparkSession, paths: list[str]) -> int:
    """Buckets for the receipt tables: about 256 MB of raw input per bucket, a power of two, at least 8."""
    total = 0
    for path in paths:
        fs, jpath = _fs(spark, path)
        if fs.exists(jpath):
            total += fs.getContentSummary(jpath).getLength()
    n = 8
    while n * BUCKET_BYTES < total:
        n *= 2
    return n


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder the caller wrote earlier in the same job (staging data only)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)

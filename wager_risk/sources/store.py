"""Versioned table store and log sinks on plain Parquet.

Plain Parquet has no atomic upsert, and a folder that a plan is still reading
must not be overwritten.  Every new state of a table is therefore written to
its own version folder ``<root>/<table>/v=<n>``; readers take the highest
version that finished (has ``_SUCCESS``).  A failed or retried job leaves at
most an unfinished folder that readers ignore.

The root must be a shared location (HDFS, object store, NFS) on a cluster.
``storage_root`` takes it from the session's ``spark.checkpoint.dir`` and
falls back to the SQL warehouse folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "v="
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs.

    Prefers the folder the cluster names in ``spark.checkpoint.dir``: it is
    the same for every session, so a later run finds the versions an earlier
    one wrote.  Without it, the checkpoint folder set through
    ``SparkContext.setCheckpointDir`` (which Spark suffixes per context), else
    the warehouse.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def namespace(spark: SparkSession, *parts: str) -> str:
    """A folder under the storage root, keyed by the given parts (for example
    the input folder) so runs over different inputs never share state."""
    digest = hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/wager_risk/{digest}"


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query that runs inside when it ends."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file-system helpers (Hadoop FileSystem, so any shared store works) --
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def fingerprint(self, path: str) -> tuple[int, int, int]:
        """Bytes, files and time of the last change of what lies under ``path``."""
        p, fs = self._fs(path)
        summary = fs.getContentSummary(p)
        return summary.getLength(), summary.getFileCount(), fs.getFileStatus(p).getModificationTime()

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def tables(self, prefix: str = "") -> list[str]:
        """Names of the tables in the store that start with ``prefix``, in order."""
        p, fs = self._fs(self.root)
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(n for n in names if n.startswith(prefix))

    def versions(self, name: str) -> list[int]:
        """Finished versions of ``name``, ascending."""
        p, fs = self._fs(self.table_dir(name))
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            leaf = st.getPath().getName()
            if not leaf.startswith(VERSION_PREFIX):
                continue
            try:
                n = int(leaf[len(VERSION_PREFIX) :])
            except ValueError:
                continue
            if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(n)
        return sorted(out)

    def version_path(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/{VERSION_PREFIX}{version:06d}"

    def next_version_path(self, name: str) -> str:
        """Path of a version of ``name`` that no run has used yet, finished
        or not (for outputs made of several folders, such as exports)."""
        vs = self.versions(name)
        version = (vs[-1] + 1) if vs else 1
        path = self.version_path(name, version)
        while self._exists(path):
            version += 1
            path = self.version_path(name, version)
        return path

    def latest_path(self, name: str) -> str | None:
        vs = self.versions(name)
        return self.version_path(name, vs[-1]) if vs else None

    def read_latest(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        path = self.latest_path(name)
        if path is None:
            return None
        reader = self.spark.read.option("mergeSchema", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def read_log(self, name: str) -> DataFrame | None:
        """All rows ever appended to the log ``name``; None before the first.

        Older rows read columns that were added later as NULL.
        """
        paths = [self.version_path(name, v) for v in self.versions(name)]
        return self.spark.read.option("mergeSchema", "true").parquet(*paths) if paths else None

    def append_log(self, df: DataFrame, name: str, cluster_by: Sequence[str] = ()) -> DataFrame:
        """Add rows to the log ``name`` as a folder of their own, so an append
        costs as much as its rows, however long the log is.  Returns the rows
        read back."""
        return self.write_version(df, name, cluster_by)

    def write_version(
        self,
        df: DataFrame,
        name: str,
        cluster_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        free_shuffles: bool = False,
    ) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back.

        ``cluster_by`` sorts rows within each output file (no extra shuffle),
        which keeps a player's rows together for later range reads.
        Two concurrent writers cannot clobber each other: the version folder
        must not exist yet.  With ``free_shuffles`` Spark deletes the shuffle
        files behind ``df`` once it is written, rather than at some later garbage
        collection; for large rows that only the written table is read for.
        """
        path = self.next_version_path(name)
        out = df.sortWithinPartitions(*cluster_by) if cluster_by else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with _shuffles_freed(self.spark) if free_shuffles else nullcontext():
            writer.parquet(path)
        # Without rows a partitioned table has no file to take the schema from.
        reader = self.spark.read.schema(out.schema) if partition_by else self.spark.read
        return reader.parquet(path)


def write_versions(store: TableStore, tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> dict[str, DataFrame]:
    """Write several independent tables as new versions at the same time.

    Each write is its own Spark job; submitting them from a few threads lets
    the scheduler run their stages side by side instead of leaving executors
    idle while one small job finishes.  Returns each table read back.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tables) <= 1:
        return {name: store.write_version(df, name, cluster) for name, (df, cluster) in tables.items()}
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(store.write_version, df, name, cluster) for name, (df, cluster) in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def upsert_by_key(target: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace rows of ``target`` with the same key.

    An anti join keeps the target rows without an update; both sides are
    shuffled once on the key.  Columns are aligned by name and a column only
    one side has reads as NULL on the other.
    """
    if target is None:
        return updates
    kept = target.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return updates.unionByName(kept, allowMissingColumns=True)


def append_rows(log: DataFrame, rows: DataFrame | None) -> DataFrame:
    """``log`` followed by ``rows``; older rows read columns added later as NULL."""
    if rows is None:
        return log
    return log.unionByName(rows, allowMissingColumns=True)

"""Versioned Parquet tables for the warehouse layers.

Layout below the warehouse root::

    <layer>/<table>/<run_id>/part-*.parquet   one committed version per run
    _published/<run_id>__<state>              marker: the run's tables are complete

A refresh writes a new version folder and never touches the previous one, so
a failed or interrupted write leaves the last committed version readable.
Readers take the newest version whose ``_SUCCESS`` marker exists (written by
Spark's committer only when the whole job succeeded).  A run is published -
all its layers together - by creating one empty marker file after every table
is written; readers of a published run resolve all tables from that one run.
Old versions are kept for audit and are not removed by the library.

Paths go through Hadoop's FileSystem API, so the root may be any filesystem
the cluster mounts (HDFS, object stores, local disks in tests).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold")
_SUCCESS = "_SUCCESS"
_PUBLISHED = "_published"


def new_run_id(now: dt.datetime | None = None) -> str:
    """Time-ordered unique run id."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}Z-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned tables of the three layers below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- paths -------------------------------------------------------------
    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def version_dir(self, layer: str, table: str, run_id: str) -> str:
        return f"{self.table_dir(layer, table)}/{run_id}"

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _children(self, path: str) -> list[tuple[str, bool]]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [(s.getPath().getName(), bool(s.isDirectory())) for s in self._fs.listStatus(p)]

    # -- versions ----------------------------------------------------------
    def versions(self, layer: str, table: str) -> list[str]:
        """Committed versions (run ids) of a table, oldest first."""
        base = self.table_dir(layer, table)
        runs = sorted(name for name, is_dir in self._children(base)
                      if is_dir and not name.startswith(("_", ".")))
        return [r for r in runs if self._exists(f"{base}/{r}/{_SUCCESS}")]

    def is_committed(self, layer: str, table: str, run_id: str) -> bool:
        """Whether the run's version of ``layer.table`` was written completely."""
        return self._exists(f"{self.version_dir(layer, table, run_id)}/{_SUCCESS}")

    def current_version(self, layer: str, table: str) -> str | None:
        versions = self.versions(layer, table)
        return versions[-1] if versions else None

    def tables(self, layer: str) -> list[str]:
        """Tables of a layer that have at least one committed version."""
        names = sorted(n for n, is_dir in self._children(f"{self.root}/{layer}") if is_dir)
        return [n for n in names if self.current_version(layer, n)]

    # -- read / write ------------------------------------------------------
    def write(self, df: DataFrame, layer: str, table: str, run_id: str) -> str:
        """Write ``df`` as the run's version of ``layer.table``; returns its folder."""
        path = self.version_dir(layer, table, run_id)
        df.write.mode("errorifexists").parquet(path)
        return path

    def read(self, layer: str, table: str, run_id: str | None = None) -> DataFrame:
        """Read a committed version (the run's, or the newest)."""
        run_id = run_id or self.current_version(layer, table)
        if run_id is None:
            raise FileNotFoundError(f"no committed version of {layer}.{table} under {self.root}")
        if not self.is_committed(layer, table, run_id):
            raise FileNotFoundError(f"{layer}.{table} has no committed version {run_id}")
        return self.spark.read.parquet(self.version_dir(layer, table, run_id))

    # -- publishing --------------------------------------------------------
    def publish(self, run_id: str, state: str) -> None:
        """Mark the run's tables as complete for the given source state."""
        marker = self._Path(f"{self.root}/{_PUBLISHED}/{run_id}__{state}")
        self._fs.mkdirs(marker.getParent())
        self._fs.create(marker, True).close()

    def published_run(self, state: str | None = None) -> str | None:
        """Newest published run, optionally only among runs of a source state."""
        runs = []
        for name, is_dir in self._children(f"{self.root}/{_PUBLISHED}"):
            if is_dir or "__" not in name:
                continue
            run_id, run_state = name.split("__", 1)
            if state is None or run_state == state:
                runs.append(run_id)
        return max(runs) if runs else None

    # -- source state ------------------------------------------------------
    def fingerprint(self, paths: list[str]) -> list[tuple[str, int, int]]:
        """(path, bytes, modification time) of every file below ``paths``."""
        out = []
        for path in paths:
            p = self._Path(path)
            fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            it = fs.listFiles(p, True)
            while it.hasNext():
                st = it.next()
                out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
        return sorted(out)

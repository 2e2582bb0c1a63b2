"""Versioned Parquet tables with atomic replacement for readers.

Each publish writes a complete new version folder; a version becomes visible
only once Spark's commit has written its ``_SUCCESS`` marker, so readers always
see either the previous table or the new one, never a partial write. A failed
write leaves the previous version as the current one. Small properties (such as
the end of the range a table was materialized up to) are kept with the version.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"
PROPS_SUFFIX = ".props.json"


class TableStore:
    """Named, versioned tables below one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (Hadoop FileSystem, so HDFS and object stores work) --
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def path_exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def committed(self, folder: str) -> bool:
        """Whether a folder written by Spark holds a completed write."""
        return self.path_exists(f"{folder}/{SUCCESS}")

    def write_once(self, df: DataFrame, folder: str) -> bool:
        """Write ``df`` to ``folder`` unless a completed write is already there.

        Streaming sinks use it per micro-batch: a replayed batch finds its
        folder committed and writes nothing twice. Returns whether it wrote.
        """
        if self.committed(folder):
            return False
        df.write.mode("overwrite").parquet(folder)
        return True

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed_below(self, folder: str, names: str = "*") -> list[str]:
        """Names of the completed writes in ``folder`` that match a pattern, in order (one listing call)."""
        fs, pattern = self._path(f"{folder}/{names}/{SUCCESS}")
        return sorted(status.getPath().getParent().getName() for status in fs.globStatus(pattern) or [])

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        return self.committed_below(self.table_dir(name), "v*")

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return f"{self.table_dir(name)}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema=None) -> DataFrame:
        """The current version; with a known ``schema`` no file footers are read to plan it."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def props(self, name: str) -> dict:
        """Properties stored with the current version (empty when none)."""
        path = self.current_path(name)
        return {} if path is None else self.props_at(path)

    def props_at(self, path: str) -> dict:
        """Properties stored with the version at ``path`` (empty when none)."""
        fs, p = self._path(f"{path}{PROPS_SUFFIX}")
        if not fs.exists(p):
            return {}
        jvm = self.spark.sparkContext._jvm
        stream = fs.open(p)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = reader.readLine()
        finally:
            stream.close()
        return json.loads(text) if text else {}

    def _write_props(self, path: str, props: dict) -> None:
        fs, p = self._path(f"{path}{PROPS_SUFFIX}")
        out = fs.create(p, True)
        try:
            out.write(bytearray(json.dumps(props, sort_keys=True).encode("utf-8")))
        finally:
            out.close()

    @staticmethod
    def new_version() -> str:
        return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"

    def publish(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        max_records_per_file: int | None = None,
        props: dict | None = None,
        version: str | None = None,
    ) -> str:
        """Write ``df`` as a new version of ``name`` and return its folder.

        Properties are written before the data, so a committed version always
        has them. With an explicit ``version`` the write is idempotent: repeating
        it (for example a replayed streaming micro-batch) rewrites the same folder.
        """
        version = version or self.new_version()
        path = f"{self.table_dir(name)}/{version}"
        if props is not None:
            self._write_props(path, props)
        if partition_by:
            # Group each output partition's rows before writing (adaptive execution
            # splits oversized ones), so the table does not get one small file per
            # task and partition value.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.parquet(path)
        return path

    def publish_together(self, tables: dict[str, DataFrame], name: str, props: Callable[[str], dict] | dict,
                         partition_by: dict[str, list[str]] | None = None) -> str:
        """Write several tables as subfolders of one new version of ``name``; readers switch to all at once.

        ``props`` may be a function of the version's folder. Returns that folder.
        """
        path = self.new_version_path(name)
        for table, rows in tables.items():
            columns = (partition_by or {}).get(table, [])
            writer = (rows.hint("rebalance", *columns) if columns else rows).write
            writer.partitionBy(*columns).parquet(f"{path}/{table}")
        self._write_props(path, props(path) if callable(props) else props)
        self.commit(path)
        return path

    def new_version_path(self, name: str) -> str:
        """A fresh folder for a version written by several steps; see :meth:`commit`."""
        return f"{self.table_dir(name)}/{self.new_version()}"

    def commit(self, version_path: str) -> None:
        """Mark a version written by several steps as complete for readers."""
        fs, p = self._path(f"{version_path}/{SUCCESS}")
        fs.create(p, True).close()

    def replace_partition(self, df: DataFrame, name: str, column: str, value: object) -> str:
        """Overwrite the one partition ``column=value`` of the current version with ``df``.

        Without rows the partition becomes empty. Others stay untouched; with no
        current version a new one is published.
        """
        path = self.current_path(name)
        if path is None:
            return self.publish(df, name, partition_by=[column])
        df.drop(column).hint("rebalance").write.mode("overwrite").parquet(f"{path}/{column}={value}")
        return path

    def replace_partitions(self, df: DataFrame, name: str, column: str) -> str:
        """Overwrite each partition of the current version that ``df`` has rows for; others stay untouched.

        ``df`` may read those partitions: they are swapped once all of it is written.
        """
        path = self.current_path(name)
        if path is None:
            return self.publish(df, name, partition_by=[column])
        writer = df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(column).parquet(path)
        return path

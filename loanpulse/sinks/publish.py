"""Safe full-refresh publishing of tables to shared storage.

A published table is a folder of immutable versions::

    <root>/<namespace>/<table>/versions/<version>/   Parquet data of one version
    <root>/<namespace>/<table>/_commits/<version>    empty marker: version published

A refresh writes a brand-new version folder, optionally validates it, and only
then creates its commit marker. Readers resolve the table to the newest
committed version, so they see either the old rows or the new rows, never a
mix, and a failed or interrupted write leaves the previous version current.
Versions are named by a zero-padded UTC timestamp plus a random suffix, so
the newest marker sorts last. The commit markers live on the same shared
filesystem as the data, so a new session (or another application) finds the
latest version without any catalog. A session catalog view per table is also
(re)pointed at the current version for SQL users.

All file-system calls go through Hadoop's ``FileSystem`` API of the session,
so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly below ``folder`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically (fails if it already exists)."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        if text:
            out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        return bytes(data).decode("utf-8")
    finally:
        stream.close()


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the current run (e.g. an uncommitted version)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def new_version_name() -> str:
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class TableStore:
    """Versioned tables under ``root/namespace`` with atomic publish by commit marker."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "lending"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace

    # layout -------------------------------------------------------------
    def table_dir(self, table: str) -> str:
        return f"{self.root}/{self.namespace}/{table}"

    def version_dir(self, table: str, version: str) -> str:
        return f"{self.table_dir(table)}/versions/{version}"

    def commit_dir(self, table: str) -> str:
        return f"{self.table_dir(table)}/_commits"

    # reading -----------------------------------------------------------
    def versions(self, table: str) -> list[str]:
        """Committed versions, oldest first."""
        return list_names(self.spark, self.commit_dir(table))

    def current_version(self, table: str) -> str | None:
        versions = self.versions(table)
        return versions[-1] if versions else None

    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    def read(self, table: str, version: str | None = None) -> DataFrame:
        version = version or self.current_version(table)
        if version is None:
            raise FileNotFoundError(f"table {self.namespace}.{table} has no published version")
        return self.spark.read.parquet(self.version_dir(table, version))

    # writing -----------------------------------------------------------
    def ensure_namespace(self) -> None:
        """Create the catalog database for the namespace when it is absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}`")

    def write_version(self, df: DataFrame, table: str) -> str:
        """Write ``df`` as a new, not yet published version; returns its name."""
        version = new_version_name()
        path = self.version_dir(table, version)
        try:
            df.write.mode("errorifexists").parquet(path)
        except Exception:
            remove_own_path(self.spark, path)
            raise
        return version

    def commit(self, table: str, version: str) -> None:
        """Publish a written version by creating its commit marker, then repoint the view."""
        write_marker(self.spark, f"{self.commit_dir(table)}/{version}")
        self.register_view(table)

    def publish(
        self,
        df: DataFrame,
        table: str,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> str:
        """Write ``df`` as a new version, validate it, then make it current.

        ``validate`` receives the written version read back; raising from it
        aborts the publish and leaves the previous version current.
        """
        self.ensure_namespace()
        version = self.write_version(df, table)
        if validate is not None:
            try:
                validate(self.read(table, version))
            except Exception:
                remove_own_path(self.spark, self.version_dir(table, version))
                raise
        self.commit(table, version)
        return version

    def publish_all(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables: all new versions are written before the first becomes current."""
        self.ensure_namespace()
        written: dict[str, str] = {}
        try:
            for name, rows in tables.items():
                written[name] = self.write_version(rows, name)
        except Exception:
            for name, version in written.items():
                remove_own_path(self.spark, self.version_dir(name, version))
            raise
        for name, version in written.items():
            self.commit(name, version)

    def register_view(self, table: str) -> None:
        """Point the session catalog view ``namespace.table`` at the current version."""
        version = self.current_version(table)
        if version is None:
            return
        self.ensure_namespace()
        path = self.version_dir(table, version).replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{self.namespace}`.`{table}` AS SELECT * FROM parquet.`{path}`"
        )

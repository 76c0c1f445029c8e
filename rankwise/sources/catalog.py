"""Layered catalog tables (bronze, silver, gold, ...) stored as Parquet.

``publish`` writes a DataFrame completely into a fresh, versioned folder and
only then points the catalog table at it (drop + create of an external
table, a metadata-only step).  Consequences:

* no reader sees a half-written table: a stopped job leaves the previous
  version in place, and a rerun simply publishes a new complete version;
* a table may be rebuilt from its own previous contents;
* the table's schema is replaced on every publish;
* old versions stay until ``remove_unused`` is called, which removes those that
  this process published; it only lists those of earlier runs.

Table locations live under the session's warehouse folder (or a given root),
one folder per layer schema.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rankwise.session import warehouse_root


FINGERPRINT_KEY = "rankwise.inputs"
SWAP_ATTEMPTS = 3
VERSION = re.compile(r"v([0-9]+)_[0-9a-f]{8}")
# Folders that this process has published in full: nothing else is ever removed.
_published: set[str] = set()


def _quote(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def schema_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class LayeredCatalog:
    """Named schemas of tables, each table a versioned Parquet folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    def ensure_schema(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{layer}` LOCATION '{_quote(self.root)}/{layer}.db'")

    def table_name(self, layer: str, name: str) -> str:
        return f"`{layer}`.`{name}`"

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{layer}.{name}")

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table_name(layer, name))

    def property(self, layer: str, name: str, key: str) -> str | None:
        """A table property, or None when the table or property is absent."""
        if not self.exists(layer, name):
            return None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.table_name(layer, name)}").collect()
        for r in rows:
            if r[0] == key:
                return r[1]
        return None

    def fingerprint(self, layer: str, name: str) -> str | None:
        """The input fingerprint recorded when the table was last published."""
        return self.property(layer, name, FINGERPRINT_KEY)

    def publish(self, df: DataFrame, layer: str, name: str, comment: str,
                partition_by: list[str] | None = None,
                fingerprint: str | None = None,
                properties: dict[str, str] | None = None) -> DataFrame:
        """Write ``df`` as table ``layer.name`` and return the stored table.

        With a ``fingerprint`` of the inputs, a table already published from
        the same inputs is kept as it is (a rerun changes nothing).
        """
        if fingerprint is not None and self.fingerprint(layer, name) == fingerprint:
            return self.read(layer, name)
        self.ensure_schema(layer)
        version = f"{self.root}/{layer}.db/{name}/v{time.time_ns()}_{uuid.uuid4().hex[:8]}"
        writer = df.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(version)
        qualified = self.table_name(layer, name)
        parts = ""
        if partition_by:
            parts = "PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ") "
        tags = dict(properties or {})
        if fingerprint is not None:
            tags[FINGERPRINT_KEY] = fingerprint
        props = ""
        if tags:
            props = " TBLPROPERTIES (" + ", ".join(
                f"'{_quote(k)}' = '{_quote(v)}'" for k, v in sorted(tags.items())) + ")"
        if not partition_by and self._same_shape(layer, name, df):
            # One catalog change: readers see the old version or the new one.
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{_quote(version)}'")
            _published.add(version)
            self._retag(qualified, tags)
            self.spark.catalog.refreshTable(f"{layer}.{name}")
            return self.read(layer, name)
        create = (f"CREATE TABLE {qualified} ({schema_ddl(df.schema)}) USING parquet {parts}"
                  f"COMMENT '{_quote(comment)}' LOCATION '{_quote(version)}'{props}")
        for attempt in range(SWAP_ATTEMPTS):
            # Another publisher may create the table between drop and create.
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            try:
                self.spark.sql(create)
                break
            except AnalysisException:
                if attempt == SWAP_ATTEMPTS - 1:
                    raise
        _published.add(version)
        if partition_by:
            self.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        return self.read(layer, name)

    def _files(self, path: str):
        """The file system that holds ``path``, and the path as it takes it."""
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark._jsc.hadoopConfiguration()), where

    def unused_versions(self, layer: str, name: str) -> list[str]:
        """Complete stored versions of a table that no table of the catalog reads.

        Only versions older than the one in use count: a newer or unfinished one
        may still be on its way into the catalog. A table that does not exist has
        none, as its first version may be being written.
        """
        if not self.exists(layer, name):
            return []
        current = VERSION.search(self.location(layer, name))
        if not current:
            return []
        used = set()
        for schema in self.spark.catalog.listDatabases():
            for table in self.spark.catalog.listTables(schema.name):
                if not table.isTemporary and table.tableType != "VIEW":
                    used.update(VERSION.findall(self.location(schema.name, table.name)))
        base = f"{self.root}/{layer}.db/{name}"
        fs, folder = self._files(base)
        found = []
        for entry in fs.listStatus(folder):
            version = VERSION.fullmatch(entry.getPath().getName())
            if version and int(version[1]) < int(current[1]) and version[1] not in used:
                path = f"{base}/{version[0]}"
                if fs.exists(self._files(f"{path}/_SUCCESS")[1]):
                    found.append(path)
        return sorted(found)

    def remove_unused(self, layer: str, name: str) -> list[str]:
        """Remove the unused versions of a table that this process published; returns their folders."""
        removed = [path for path in self.unused_versions(layer, name) if path in _published]
        for path in removed:
            fs, folder = self._files(path)
            fs.delete(folder, True)
            _published.discard(path)
        return removed

    def attach(self, layer: str, name: str, path: str, schema: T.StructType, comment: str) -> DataFrame:
        """Name a folder that a stream writes as table ``layer.name`` and return it."""
        self.ensure_schema(layer)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table_name(layer, name)} ({schema_ddl(schema)}) USING parquet "
                       f"COMMENT '{_quote(comment)}' LOCATION '{_quote(path)}'")
        self.spark.catalog.refreshTable(f"{layer}.{name}")
        return self.read(layer, name)

    def _same_shape(self, layer: str, name: str, df: DataFrame) -> bool:
        """True for an existing unpartitioned table with the columns of ``df``."""
        if not self.exists(layer, name):
            return False
        partitioned = any(c.isPartition for c in self.spark.catalog.listColumns(f"{layer}.{name}"))
        return not partitioned and schema_ddl(self.read(layer, name).schema) == schema_ddl(df.schema)

    def _retag(self, qualified: str, tags: dict[str, str]) -> None:
        """Replace the fingerprint and other properties after a new version is in place."""
        if FINGERPRINT_KEY not in tags:
            self.spark.sql(f"ALTER TABLE {qualified} UNSET TBLPROPERTIES IF EXISTS ('{FINGERPRINT_KEY}')")
        if tags:
            pairs = ", ".join(f"'{_quote(k)}' = '{_quote(v)}'" for k, v in sorted(tags.items()))
            self.spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({pairs})")

    def comment(self, layer: str, name: str) -> str | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name(layer, name)}").collect()
        for r in rows:
            if r[0] == "Comment":
                return r[1]
        return None

    def location(self, layer: str, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name(layer, name)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        raise KeyError(name)

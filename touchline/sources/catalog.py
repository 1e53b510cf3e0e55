"""Catalog layers and table writes.

Tables live in two layers, ``cleansed`` and ``mart`` (names configurable).  Each table is written
whole to a new folder under ``<root>/<layer>.db/<table>`` and registered in the session catalog as
an external table at that location, so no build touches the files of another.  The root defaults to the session's ``spark.sql.warehouse.dir``, which a
cluster points at shared storage.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged data: ``spark.checkpoint.dir`` if the cluster sets it.

    When it is unset (a bare local session) the folder ``_checkpoints`` under the warehouse is used
    and registered as the session's checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured.rstrip("/")
    else:
        root = f"{warehouse_root(spark)}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


@dataclass(frozen=True)
class Lakehouse:
    """Where the cleansed and mart layers are stored and registered."""

    spark: SparkSession
    cleansed: str = "cleansed"
    mart: str = "mart"
    root: str | None = None

    @property
    def base(self) -> str:
        return (self.root or warehouse_root(self.spark)).rstrip("/")

    def create_layers(self) -> None:
        """Create both layer databases if they are missing (idempotent)."""
        for layer in (self.cleansed, self.mart):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")

    def location(self, layer: str, table: str) -> str:
        return f"{self.base}/{layer}.db/{table}"

    def overwrite(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None,
                  source: str = "parquet") -> DataFrame:
        """Replace a table whole and return it read back from storage (which also cuts lineage).

        Every build is written to a folder of its own, in the format ``source``, and the name is
        pointed at it once it is complete.  Builds that run at the same time do not mix, and the
        previous content can be read, also by ``df`` itself, until then.
        """
        path = f"{self.location(layer, table)}/{uuid.uuid4().hex}"
        df.write.format(source).partitionBy(*(partition_by or [])).save(path)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        self.forget(layer, table)
        self.spark.catalog.createTable(f"`{layer}`.`{table}`", path=path, source=source)
        if partition_by:
            self.spark.catalog.recoverPartitions(f"`{layer}`.`{table}`")
        return self.read(layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        name = f"`{layer}`.`{table}`"
        if self.spark.catalog.getTable(name).tableType != "VIEW":
            self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"`{layer}`.`{table}`")

    def describe(self) -> DataFrame:
        """What the catalog holds in both layers: (layer, table_name, column_name, data_type), without temporary views.

        ``layer`` is 'cleansed' or 'mart', whatever the databases are called.
        """
        rows = []
        for layer, database in (("cleansed", self.cleansed), ("mart", self.mart)):
            for table in self.spark.catalog.listTables(database):
                if not table.isTemporary:
                    rows += [(layer, table.name, c.name, c.dataType) for c in self.spark.catalog.listColumns(f"`{database}`.`{table.name}`")]
        return self.spark.createDataFrame(rows, "layer string, table_name string, column_name string, data_type string")

    def forget(self, layer: str, table: str) -> None:
        """Take a table or view out of the catalog; its files stay."""
        name = f"`{layer}`.`{table}`"
        if self.spark.catalog.tableExists(name) and self.spark.catalog.getTable(name).tableType == "VIEW":
            self.spark.sql(f"DROP VIEW {name}")
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def publish(self, layer: str, table: str, *paths: str, columns: list[str] | None = None) -> DataFrame:
        """Point a name at already written, immutable Parquet folders (replacing it whole).

        One folder becomes an external table; several, or only some ``columns``, become a view.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        self.forget(layer, table)
        if len(paths) == 1 and not columns:
            self.spark.catalog.createTable(f"`{layer}`.`{table}`", path=paths[0], source="parquet")
        else:
            shown = ", ".join(f"`{c}`" for c in columns or []) or "*"
            union = " UNION ALL ".join(f"SELECT {shown} FROM parquet.`{p}`" for p in paths)
            self.spark.sql(f"CREATE VIEW `{layer}`.`{table}` AS {union}")
        return self.read(layer, table)

    def snapshot(self, name: str, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A derived table built once per ``key`` and read back afterwards.

        Callers put everything the content depends on into the key, so a snapshot is never stale.
        """
        root = f"{self.base}/_snapshots/{name}/{key}"
        records = self._published(root)
        return self.spark.read.parquet(records[0]) if records else self.publish_snapshot(name, key, build())

    def publish_snapshot(self, name: str, key: str, df: DataFrame) -> DataFrame:
        """Build a snapshot in a folder of its own, then publish it with one record.

        Writers in other sessions may build the same snapshot at the same time: each writes its own
        folder and record, and readers take the first record.
        """
        root, build = f"{self.base}/_snapshots/{name}/{key}", uuid.uuid4().hex
        df.write.parquet(f"{root}/builds/{build}")
        self.spark.range(1).select(F.lit(f"{root}/builds/{build}").alias("path")).write.parquet(f"{root}/records/{build}")
        return self.spark.read.parquet(f"{root}/builds/{build}")

    def _published(self, root: str) -> list[str]:
        try:
            records = self.spark.read.schema("path string").parquet(f"{root}/records/*")
            return [r["path"] for r in records.where("path is not null").orderBy("path").limit(1).collect()]
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):  # nothing published yet
                return []
            raise

    def row_count_report(self, written: list[tuple[str, str]]) -> DataFrame:
        """One row per written table with its stored row count, counted by Spark from the stored files."""
        frames = [
            self.read(layer, table).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count")
            for layer, table in written
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


def input_fingerprint(df: DataFrame) -> str:
    """Digest of the files behind a file-source DataFrame: path, size and modification time.

    Computed by Spark as one aggregate row (count, XOR of per-file hashes, latest modification), so
    the file list never travels to the driver; a rewritten, added or removed file changes it.
    """
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time")).alias("x"),
        F.max("file_modification_time").alias("t"),
    ).first()
    return hashlib.sha1(f"{row['n']}|{row['x']}|{row['t']}".encode()).hexdigest()[:16]

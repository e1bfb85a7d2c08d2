"""Parquet tables with atomic overwrite, append and upsert."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from landreel.operators.joins import join_null_safe
from landreel.runtime import (
    ROWS_PER_TASK,
    materialize,
    staged,
    task_count,
    run_concurrently,
)
from landreel.storage.files import Folder
from landreel.storage.versions import Manifest, VersionLog

_PARTITION_COLUMN = "key_part"

Properties = dict[str, Any]
# Called after the rows are written, so it can report metrics observed during the write.
PropertiesProvider = Callable[[], Properties]


class Delivery(NamedTuple):
    """Identifies a write to make it idempotent. Sequence numbers must increase within each source."""

    source: str
    sequence: int = 0


class MergeSpec(NamedTuple):
    """Specifies how to merge rows: group by the table key and ``on``, and aggregate each remaining column."""

    on: Sequence[str]
    aggregates: Sequence[Column]


class Table:
    """A table backed by the plain Parquet folders listed in its current manifest.

    A table with a ``key``, which need not be unique, is hash-partitioned by that key. The number of
    partitions is the task count of the session that creates it. An upsert reads and rewrites only the
    partitions its keys hash to. In a keyed table, ``partition_by`` sorts the rows within each partition
    instead of subpartitioning it. Set ``pre_partitioned`` to skip the shuffle on write when the input
    is already partitioned by the same hash.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        pre_partitioned: bool = False,
    ):
        self.spark = spark
        self._versions = VersionLog(spark, path)
        self._key = list(key)
        self._partition_by = list(partition_by)
        self._dealt = pre_partitioned

    @property
    def version(self) -> int:
        """The current version, equal to the number of committed writes."""
        return self._versions.latest()

    @property
    def properties(self) -> Properties:
        """The table properties recorded by writers; empty before the first write."""
        return self._versions.manifest()["properties"] if self.exists() else {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version > 0

    def holds(self, txn_id: Delivery | None) -> bool:
        """Return whether this transaction has already been committed."""
        if txn_id is None or not self.exists():
            return False
        last_sequence = self._versions.manifest()["deliveries"].get(txn_id.source)
        return last_sequence is not None and last_sequence >= txn_id.sequence

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the current version, optionally filtered by ``where``."""
        manifest = self._versions.manifest()
        rows = self._scan(manifest, manifest["folders"])
        return rows if where is None else rows.filter(where)

    def around(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Read all rows of the partitions that ``keys`` hash to, at ``version`` (the latest by default)."""
        manifest = self._versions.manifest(version)
        return self._scan(manifest, _partition_folders_for_keys(keys, manifest))

    def appended_in(self, version: int) -> DataFrame:
        """Read the rows added by the append that created ``version``."""
        manifest = self._versions.manifest(version)
        previous_folders = (
            self._versions.manifest(version - 1)["folders"] if version > 1 else []
        )
        return self._scan(
            manifest, set(manifest["folders"]).difference(previous_folders)
        )

    def replace(self, rows: DataFrame, describe: PropertiesProvider = dict) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(self.version, self._empty_manifest(rows), rows, None, describe)

    def append(
        self,
        rows: DataFrame,
        txn_id: Delivery | None = None,
        describe: PropertiesProvider = dict,
    ) -> None:
        """Append ``rows``, unless ``txn_id`` has already been committed."""
        if self.holds(txn_id):
            return
        version = self.version
        manifest = (
            self._versions.manifest(version) if version else self._empty_manifest(rows)
        )
        self._commit(version, manifest, self._conform(rows, manifest), txn_id, describe)

    def upsert(
        self,
        rows: DataFrame,
        txn_id: Delivery | None = None,
        removed: DataFrame | None = None,
        describe: PropertiesProvider = dict,
        merge: MergeSpec | None = None,
    ) -> None:
        """Delete existing rows whose key appears in ``rows`` or ``removed``, then insert ``rows``.

        With ``merge``, nothing is deleted: incoming rows are aggregated with the existing rows they match.
        """
        if merge and removed is not None:
            raise ValueError("An upsert cannot both merge and remove rows.")
        version = self.version
        manifest = (
            self._versions.manifest(version) if version else self._empty_manifest(rows)
        )
        if not (key := manifest["key"]):
            raise ValueError(
                "Only a table that was created with a key can be upserted."
            )
        if not (version if merge else manifest["folders"]) or self.holds(txn_id):
            self.append(rows, txn_id, describe)
            return
        rows = staged(self._conform(rows, manifest))
        keys = (
            rows.select(*key)
            if removed is None
            else rows.select(*key).union(removed.select(*key))
        )
        affected_folders = _partition_folders_for_keys(keys, manifest)
        existing_df = self._scan(manifest, affected_folders)
        if merge:
            rows = _merged(existing_df.unionByName(rows), manifest, merge)
        else:
            rows = join_null_safe(
                existing_df, keys.distinct(), key, "left_anti"
            ).unionByName(rows)
        manifest_update = {
            "folders": [
                name for name in manifest["folders"] if name not in affected_folders
            ]
        }
        self._commit(version, manifest | manifest_update, rows, txn_id, describe)

    def compact(self) -> None:
        """Compact the small files of an append-only table into fewer, larger files."""
        version = self.version
        manifest = self._versions.manifest(version)
        rows = self._scan(manifest, manifest["folders"])
        rows = (
            rows
            if manifest["key"]
            else rows.hint("rebalance", *manifest["partition_by"])
        )
        self._commit(version, manifest | {"folders": []}, rows, None, dict)

    def _empty_manifest(self, rows: DataFrame) -> Manifest:
        return {
            "schema": rows.schema.toNullable().jsonValue(),
            "key": self._key,
            "parts": task_count(self.spark) if self._key else None,
            "partition_by": self._partition_by,
            "folders": [],
            "deliveries": {},
            "properties": {},
        }

    def _conform(self, rows: DataFrame, manifest: Manifest) -> DataFrame:
        table_schema = StructType.fromJson(manifest["schema"])
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in table_schema
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self._versions.path} holds {expected_dtypes}, not {dict(rows.dtypes)}."
            )
        return rows

    def _commit(
        self,
        base_version: int,
        manifest: Manifest,
        rows: DataFrame,
        txn_id: Delivery | None,
        describe: PropertiesProvider,
    ) -> None:
        updates = {
            "folders": manifest["folders"] + self._write(rows, manifest),
            "deliveries": manifest["deliveries"] | dict([txn_id] if txn_id else []),
            "properties": manifest["properties"] | describe(),
        }
        self._versions.publish(manifest | updates, base_version)

    def _write(self, rows: DataFrame, manifest: Manifest) -> list[str]:
        """Write rows to a new subfolder and return the folders to add to the manifest."""
        subfolder = self._versions.new_subfolder()
        path = f"{self._versions.path}/{subfolder}"
        if not manifest["key"]:
            rows.write.partitionBy(manifest["partition_by"]).parquet(path)
            return [subfolder]
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, _part(manifest))
        # Rebalancing sends each partition to one task, but splits partitions skewed by a hot key.
        partitioned_df = (
            partitioned_df
            if self._dealt
            else partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            _PARTITION_COLUMN, *manifest["partition_by"], *manifest["key"]
        )
        sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        return [
            f"{subfolder}/{name}"
            for name in Folder(self.spark, path).subfolders()
            if name.startswith(_PARTITION_COLUMN)
        ]

    def _scan(self, manifest: Manifest, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = [f"{self._versions.path}/{name}" for name in sorted(folders)]
        if not paths:
            return self.spark.range(0).select(
                *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        # Without this option, Spark rejects partition folders that have different base paths.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*paths).select(*schema.names)


def _part(manifest: Manifest) -> Column:
    schema = StructType.fromJson(manifest["schema"])
    key_columns = [col(name).cast(schema[name].dataType) for name in manifest["key"]]
    return pmod(xxhash64(*key_columns), manifest["parts"])


def _merged(rows: DataFrame, manifest: Manifest, merge: MergeSpec) -> DataFrame:
    """Aggregate matching rows in one shuffle, giving each task a bounded split of one table partition."""
    (max_partition_rows,) = (
        rows.groupBy(_part(manifest)).count().agg(F.max("count")).first()
    )
    n_splits = math.ceil((max_partition_rows or 1) / ROWS_PER_TASK)
    task_id = (_part(manifest) * n_splits + pmod(F.hash(*merge.on), n_splits)).cast(
        "int"
    )
    repartitioned_df = rows.withColumn("_task", task_id).repartitionById(
        manifest["parts"] * n_splits, "_task"
    )
    return (
        repartitioned_df.groupBy(*dict.fromkeys(["_task", *manifest["key"], *merge.on]))
        .agg(*merge.aggregates)
        .drop("_task")
    )


def _partition_folders_for_keys(keys: DataFrame, manifest: Manifest) -> set[str]:
    partition_names = {
        f"{_PARTITION_COLUMN}={partition_id}"
        for (partition_id,) in keys.select(_part(manifest)).distinct().collect()
    }
    return {
        name
        for name in manifest["folders"]
        if name.rpartition("/")[2] in partition_names
    }


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    table = Table(rows.sparkSession, path, partition_by=partition_by)
    table.replace(rows)
    return table.read()


def save_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Overwrite several tables under ``folder`` concurrently."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(save_table, rows, f"{folder}/{name}") for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def cluster_by_range(rows: DataFrame, *sort_columns: str) -> DataFrame:
    """Range-partition and sort the rows so that lookups can skip data using Parquet statistics.

    Sampling the range boundaries takes an extra pass, so the rows are materialized first.
    """
    return materialize(rows).orderBy(*sort_columns)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the table at ``path``."""
    return Table(spark, path).read()

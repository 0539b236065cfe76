"""Parquet tables with atomic multi-table commits.

Jobs follow the write-then-publish pattern. Rows are always written to new folders, and a small JSON
manifest, the *release*, then records the folder of each table or partition. Readers see the previous
release until it is published, so a job that fails midway changes nothing and is safe to rerun::

    with database.next_release() as draft:
        draft.append("stays", accepted_rows)
        draft.append("append_log", decisions)

A table with a *key* is range-partitioned on that key, and a write reads and rewrites only the
partitions containing the affected keys. Other tables use a single folder and are fully overwritten.

Files are never modified or deleted, so a DataFrame read from a release is a stable snapshot. Only
one writer is supported at a time; a job whose release number is taken fails without publishing.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wardbook.operators.joins import KeySet
from wardbook.operators.key_ranges import (
    MIN_KEY,
    find_split_points,
    find_range_start,
    count_rows_per_range,
)
from wardbook.sources import catalog
from wardbook.sources.files import Folder
from wardbook.workspace import new_scratch_folder, scratch_scope, run_concurrently

log = logging.getLogger(__name__)

RELEASES_FOLDER = "_releases"


class Release:
    """A point-in-time snapshot of a database's tables, with job progress metadata in ``notes``.

    ``parts`` maps each table to its partition folders, keyed by the lower bound of their key range.
    """

    def __init__(self, spark: SparkSession, folder: str, text: str | None):
        manifest = json.loads(text) if text else {}
        self.spark = spark
        self.folder = folder
        self.number: int = manifest.get("number", 0)
        self.notes: dict = manifest.get("notes", {})
        self.parts: dict[str, dict[str, str]] = manifest.get("parts", {})
        self.keys: dict[str, str | None] = manifest.get("keys", {})
        self._schemas: dict[str, dict] = manifest.get("schemas", {})

    def __contains__(self, table: str) -> bool:
        return table in self.parts

    def is_empty(self, table: str) -> bool:
        """Return whether the table has no data folders."""
        return not self.parts[table]

    def schema(self, table: str) -> StructType:
        """Return the table's schema."""
        if table not in self:
            raise KeyError(f"there is no table {table} in {self.folder}")
        return StructType.fromJson(self._schemas[table])

    def read(self, table: str) -> DataFrame:
        """Read the full table."""
        return self._read_ranges(table, self._starts(table))

    def read_around(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read the partitions of a keyed table whose ranges cover the keys in ``keys_df``."""
        return self._read_ranges(table, self._ranges_of(table, keys_df))

    def read_up_to(self, table: str, max_key: int) -> DataFrame:
        """Read the rows of a keyed table up to and including ``max_key``, with partition pruning."""
        starts = (start for start in self._starts(table) if start <= max_key)
        return self._read_ranges(table, starts).filter(col(self.keys[table]) <= max_key)

    def look_up(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows of a keyed table whose key is in the materialized ``keys_df``."""
        return KeySet(keys_df, self.keys[table]).matching(
            self.read_around(table, keys_df)
        )

    def _starts(self, table: str) -> list[int]:
        return sorted({MIN_KEY, *map(int, self.parts.get(table, ()))})

    def _ranges_of(self, table: str, keys_df: DataFrame) -> Collection[int]:
        starts = self._starts(table)
        return (
            count_rows_per_range(keys_df.select(self.keys[table]), starts)
            if starts[1:]
            else starts
        )

    def _read_ranges(self, table: str, starts: Iterable[int]) -> DataFrame:
        schema = self.schema(table)
        partitions = filter(
            None, (self.parts[table].get(str(start)) for start in starts)
        )
        if paths := [f"{self.folder}/{table}/{partition}" for partition in partitions]:
            return self.spark.read.schema(schema).parquet(*paths)
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return self.spark.range(1).limit(0).select(*null_columns)


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers.

    Writes to a keyed table scan the input's keys first, so materialize or checkpoint costly inputs.
    """

    def create(
        self, table: str, schema: StructType | str, key: str | None = None
    ) -> None:
        """Create an empty table if it does not exist. ``key`` must name an integer column."""
        if table not in self:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._schemas[catalog.validate_identifier(table)] = (
                schema.toNullable().jsonValue()
            )
            self.keys[table], self.parts[table] = key, {}

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema with ``df``, and return the stored rows."""
        self.drop(table)
        self.create(table, df.schema)
        write_dir = self._new_folder()
        df.write.parquet(f"{self.folder}/{table}/{write_dir}")
        self.parts[table] = {str(MIN_KEY): write_dir}
        return self.read(table)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark, lambda table: self.replace(table, tables[table]), tables
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a keyed table, matching columns by name."""
        df = self._aligned(table, df)
        affected_ranges = self._ranges_of(table, df)
        self._rewrite(
            table, affected_ranges, self._read_ranges(table, affected_ranges).union(df)
        )

    def upsert(self, table: str, df: DataFrame, withdrawn: DataFrame) -> None:
        """Delete the rows of a keyed table whose key is in ``withdrawn``, then insert ``df``."""
        df = self._aligned(table, df)
        key = self.keys[table]
        affected_ranges = self._ranges_of(
            table, df.select(key).union(withdrawn.select(key))
        )
        retained_df = self._read_ranges(table, affected_ranges)
        if not self.is_empty(table):
            retained_df = KeySet(withdrawn, key).others(retained_df)
        self._rewrite(table, affected_ranges, retained_df.unionByName(df))

    def drop(self, table: str) -> None:
        """Remove the table from the release if it exists."""
        for metadata in (self.parts, self.keys, self._schemas):
            metadata.pop(table, None)

    def to_json(self) -> str:
        """Serialize the release manifest to JSON."""
        table_metadata = {
            "parts": self.parts,
            "keys": self.keys,
            "schemas": self._schemas,
        }
        return json.dumps(
            {"number": self.number, "notes": self.notes, **table_metadata}
        )

    def _aligned(self, table: str, df: DataFrame) -> DataFrame:
        schema = self.schema(table)
        if not self.keys[table]:
            raise ValueError(f"{table} has no key, so it can only be replaced")
        if sorted(df.columns) != sorted(schema.names):
            raise ValueError(
                f"{table} has the columns {schema.names}, not {df.columns}"
            )
        return df.to(schema)

    def _new_folder(self) -> str:
        return f"{self.number:06d}-{uuid.uuid4().hex[:12]}"

    def _rewrite(
        self, table: str, affected_ranges: Collection[int], df: DataFrame
    ) -> None:
        """Overwrite the affected key ranges with ``df``, splitting any that have grown too large."""
        key = self.keys[table]
        starts = self._starts(table)
        for start in affected_ranges:
            self.parts[table].pop(str(start), None)
        if counts := count_rows_per_range(df.select(key), starts):
            starts = sorted(
                find_split_points(df.select(key), starts, counts).union(starts)
            )
            table_dir = f"{self.folder}/{table}"
            write_dir = f"written={self._new_folder()}"
            ranged_df = df.withColumn("key_range", find_range_start(col(key), starts))
            rebalanced_df = ranged_df.hint(
                "rebalance", "key_range"
            ).sortWithinPartitions("key_range", key)
            rebalanced_df.write.partitionBy("key_range").parquet(
                f"{table_dir}/{write_dir}"
            )
            for partition in Folder(self.spark, table_dir).names(
                f"{write_dir}/key_range=*"
            ):
                self.parts[table][partition.rpartition("=")[2]] = partition


class Database:
    """A folder of published tables, registered in the Spark catalog as ``<name>.<table>``."""

    def __init__(self, spark: SparkSession, folder: str, name: str = "hospital"):
        self.spark = spark
        self.name = catalog.validate_identifier(name)
        self.folder = Folder(spark, folder).address
        self._releases = Folder(spark, f"{self.folder}/{RELEASES_FOLDER}")
        self._registered: dict[str, list[str]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Database":
        """Create an empty database in the cluster's shared scratch folder for a one-off run."""
        return cls(
            spark,
            new_scratch_folder(spark, prefix),
            f"{prefix}_{uuid.uuid4().hex[:12]}",
        )

    def current(self) -> Release:
        """Return the latest release, or an empty one if nothing has been published."""
        return Release(self.spark, self.folder, self._releases.read_last("*.json"))

    def read(self, table: str) -> DataFrame:
        """Read the table from the latest release."""
        return self.current().read(table)

    @contextmanager
    def next_release(self) -> Iterator[Draft]:
        """Yield a draft release and publish it if the block exits without an error.

        The block's intermediate results are deleted on exit; only its tables persist.
        """
        manifest_json = self._releases.read_last("*.json")
        previous = Release(self.spark, self.folder, manifest_json)
        draft = Draft(self.spark, self.folder, manifest_json)
        draft.number += 1
        with scratch_scope(self.spark):
            yield draft
        if (draft.parts, draft.notes) != (previous.parts, previous.notes):
            self._releases.add(f"{draft.number:012d}.json", draft.to_json())
            log.info("published release %d of %s", draft.number, self.folder)
        self._register(draft)
        for table in previous.parts.keys() - draft.parts.keys():
            catalog.unregister_table(self.spark, f"{self.name}.{table}")
            self._registered.pop(table, None)

    def register(self) -> None:
        """Register the latest release's tables in the catalog, e.g. for a new session."""
        self._register(self.current())

    def _register(self, release: Release) -> None:
        catalog.create_database(self.spark, self.name, self.folder)
        for table, partitions_by_start in release.parts.items():
            partitions = sorted(partitions_by_start.values())
            if self._registered.get(table) == partitions:
                continue
            table_args = self.spark, f"{self.name}.{table}", release.schema(table)
            if release.keys[table]:
                catalog.register_partitioned_view(
                    *table_args, f"{self.folder}/{table}", partitions
                )
            else:
                catalog.register_external_table(
                    *table_args, f"{self.folder}/{table}/{(partitions or ['empty'])[0]}"
                )
            self._registered[table] = partitions

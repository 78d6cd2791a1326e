"""Merge-on-read Parquet tables in a ``Store``, with upsert cost proportional to the size of the change.

A *snapshot* directory holds the full table, and a *changes* directory only the keys modified by one transaction.
Accumulated changes are compacted into one directory, or into a new snapshot once large enough to justify a rewrite.
Both are sorted by the first key column, so lookups can skip files and row groups outside the requested key ranges.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id, struct
from pyspark.sql.types import BooleanType, IntegralType, LongType, StructType

from lotbook import folders
from lotbook.operators.joins import join_dimension
from lotbook.operators.ranges import build_range_filter
from lotbook.schema import extend
from lotbook.sources.store import Store

_SNAPSHOT, _CHANGES = "snapshot", "changes"

# Compaction rewrites the table once changes reach this fraction of its size in bytes.
_REWRITE_THRESHOLD = 0.2


class VersionedTable:
    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType,
        keys: Sequence[str] = (),
        compact_after: int = 64,
    ):
        """A table without keys supports only full overwrites. Null is a valid key value.

        Once ``compact_after`` change directories have accumulated, the next change triggers compaction.
        """
        self.store = store
        self.spark = store.spark
        self.name = name
        self.schema = schema.toNullable()
        self.keys = list(keys)
        self.compact_after = compact_after
        self._flagged = extend(
            self.schema,
            _version=LongType(),
            _replaces=BooleanType(),
            _is_row=BooleanType(),
        )

    def exists(self) -> bool:
        return self.name in self.store.commit().tables

    def locations(self, version: int | None = None) -> list[str]:
        """Return the paths of the table's data directories."""
        return [
            self._location(folder)
            for folder in self.store.commit(version).tables.get(self.name, [])
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at a store version, the latest by default. A table that was never written is empty."""
        return self._live_rows(
            self._scan(locations := self.locations(version)), locations
        )

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Read the rows matching ``lookup_df`` on all key columns it contains. ``lookup_df`` should be materialized."""
        if not (locations := self.locations()):
            return self.read()
        keys = [key for key in self.keys if key in lookup_df.columns]
        rows = self._scan(locations)
        if isinstance(self.schema[keys[0]].dataType, IntegralType):
            rows = rows.where(build_range_filter(lookup_df, keys[0]))
        lookup_keys = _with_null_safe_key(lookup_df, keys).select("_key")
        return self._live_rows(
            join_dimension(
                _with_null_safe_key(rows, keys), lookup_keys, ["_key"], "left_semi"
            ),
            locations,
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. For a keyed table, sorting scans the input twice."""
        with self.store.step() as commit:
            commit.tables[self.name] = [
                self._write(self._in_key_ranges(self._conformed(rows)), _SNAPSHOT)
            ]

    def upsert(self, rows: DataFrame, deleted: Column | None = None) -> None:
        """Upsert rows, replacing all existing rows with the same key. Where ``deleted`` is true, delete them instead."""
        is_live = lit(True) if deleted is None else ~deleted
        self._change(
            self._conformed(
                rows, lit(True).alias("_replaces"), is_live.alias("_is_row")
            )
        )

    def append(self, rows: DataFrame) -> None:
        self._change(self._added(rows))

    def replace_groups(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete all existing rows for ``keys`` and insert ``rows``, which may contain any number of rows per key."""
        tombstones = keys.select(
            *self.keys, lit(True).alias("_replaces"), lit(False).alias("_is_row")
        )
        self._change(
            self._added(rows).unionByName(tombstones, allowMissingColumns=True)
        )

    def superseded_folders(self) -> list[str]:
        """List directories used only by older versions or orphaned by aborted transactions. The owner may expire them."""
        commit = self.store.commit()
        unreferenced = set(
            folders.list_directory(self.spark, self._location(""))
        ) - set(commit.tables.get(self.name, []))
        return [
            self._location(folder)
            for folder in sorted(unreferenced)
            if folder[:12] <= f"{commit.version:012d}"
        ]

    def _live_rows(self, rows: DataFrame, locations: list[str]) -> DataFrame:
        current_df = self._unreplaced(rows) if len(locations) > 1 else rows
        return current_df.where("_is_row").select(*self.schema.names)

    def _unreplaced(self, rows: DataFrame) -> DataFrame:
        """Return the rows and tombstones that have not been superseded by a later version."""
        keyed_df = _with_null_safe_key(rows, self.keys)
        replacements = (
            keyed_df.where("_replaces")
            .groupBy("_key")
            .agg(F.max("_version").alias("_replaced_at"))
        )
        joined_df = join_dimension(keyed_df, replacements, ["_key"])
        return joined_df.where(
            "_replaced_at IS NULL OR _version >= _replaced_at"
        ).select(*self._flagged.names)

    def _scan(self, locations: list[str]) -> DataFrame:
        def read_by_kind(kind: str, schema: StructType) -> DataFrame:
            if paths := [location for location in locations if location.endswith(kind)]:
                return self.spark.read.schema(schema).parquet(*paths)
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)

        snapshot = read_by_kind(_SNAPSHOT, self.schema).selectExpr(
            "*", "0L", "false", "true"
        )
        return read_by_kind(_CHANGES, self._flagged).union(snapshot)

    def _conformed(self, rows: DataFrame, *flags: Column) -> DataFrame:
        cast_exprs = (
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        )
        return rows.select(*map(expr, cast_exprs), *flags)

    def _added(self, rows: DataFrame) -> DataFrame:
        return self._conformed(
            rows, lit(False).alias("_replaces"), lit(True).alias("_is_row")
        )

    def _in_key_ranges(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            return rows
        # Salt the sort with the source partition ID to spread a hot key across multiple files.
        return (
            rows.withColumn("_source", spark_partition_id())
            .orderBy(self.keys[0], "_source")
            .drop("_source")
        )

    def _change(self, changes: DataFrame) -> None:
        with self.store.step() as commit:
            base_folders = self.store.commit().tables.get(self.name, [])
            if commit.tables.get(self.name, []) != base_folders:
                raise ValueError(f"{self.name} can change only once in a step.")
            if (
                sum(folder.endswith(_CHANGES) for folder in base_folders)
                >= self.compact_after
            ):
                base_folders = self._compacted(base_folders)
            versioned_df = changes.withColumn(
                "_version", lit(commit.version).cast("bigint")
            )
            commit.tables[self.name] = [
                *base_folders,
                self._write(versioned_df.sortWithinPartitions(self.keys[0]), _CHANGES),
            ]

    def _compacted(self, current_folders: list[str]) -> list[str]:
        sizes = {
            folder: folders.size(self.spark, self._location(folder))
            for folder in current_folders
        }
        change_folders = [
            folder for folder in current_folders if folder.endswith(_CHANGES)
        ]
        if sum(map(sizes.get, change_folders)) >= _REWRITE_THRESHOLD * sum(
            sizes.values()
        ):
            return [self._write(self._in_key_ranges(self.read()), _SNAPSHOT)]
        compacted_df = self._unreplaced(
            self._scan([self._location(folder) for folder in change_folders])
        )
        return [
            *current_folders[: -len(change_folders)],
            self._write(self._in_key_ranges(compacted_df), _CHANGES),
        ]

    def _write(self, rows: DataFrame, kind: str) -> str:
        folder = f"{self.store.commit().version + 1:012d}-{uuid.uuid4().hex}-{kind}"
        rows.write.parquet(self._location(folder))
        return folder

    def _location(self, folder: str) -> str:
        return f"{self.store.path}/{self.name}/{folder}"


def _with_null_safe_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``_key`` struct as a null-safe join key, since null struct fields compare equal in joins."""
    return rows.withColumn("_key", struct(*keys))

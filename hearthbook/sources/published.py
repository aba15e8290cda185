"""Versioned Parquet tables that are published together in one atomic commit."""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthbook.operators.compose import row_count, collect_counts
from hearthbook.sources.catalog import quote_identifier, build_empty_query
from hearthbook.sources.files import Location
from hearthbook.sources.journal import Journal
from hearthbook.sources.tables import MissingTableError, StoredTables, read_parquet_dirs

MergeFunction = Callable[[DataFrame], DataFrame]

MAX_FOLDERS_PER_PART = 32
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning and in-file sort order. Partitions can be read and replaced independently.

    ``part`` is the partition expression, such as a month, day or hour. It must be non-null and
    low-cardinality, with values that are valid directory names.
    """

    part: Column | None = None
    sort_by: Sequence[str] = ()

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in ``rows``."""
        return {
            partition
            for (partition,) in rows.select(self.part.cast("string"))
            .distinct()
            .collect()
        }


class TableSet(StoredTables):
    """A snapshot of the tables under one location, as of the latest published version.

    Every write goes to a new directory and is visible only to this instance until :meth:`publish`
    commits it to the journal, along with ``notes`` metadata such as the last applied batch. Readers
    therefore see either the old or the new version, even if a job fails. Nothing is overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Location(spark, location)
        self._journal = Journal(self._root / "_versions")
        self.discard()

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def reopened(self) -> "TableSet":
        return TableSet(self.spark, str(self._root))

    def query(self, table: str) -> str:
        """Return SQL that reads the table's current version."""
        df = self[table]
        data_dirs = [
            data_dir
            for partition_dirs in self._parts(table).values()
            for data_dir in partition_dirs
        ]
        if not data_dirs:
            return build_empty_query(df.schema)
        path_glob = f"{self._root.uri}/{{{','.join(data_dirs)}}}"
        return f"SELECT {', '.join(map(quote_identifier, df.columns))} FROM parquet.{quote_identifier(path_glob)}"

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        if name not in self:
            raise MissingTableError(f"no table {name!r} is published at {self._root}")
        schema = StructType.fromJson(self._tables[name]["schema"])
        return read_parquet_dirs(self.spark, schema, self.folders(name, parts))

    def unseen(
        self, name: str, rows: DataFrame, key: Sequence[str], parts: Collection[str]
    ) -> DataFrame:
        """Return the rows whose key does not exist in the given partitions of the table."""
        if name not in self:
            return rows
        return rows.join(self.read(name, parts), list(key), "anti").select(
            *rows.columns
        )

    def row_counts(self) -> dict[str, int]:
        return collect_counts({name: row_count(df) for name, df in self.items()})

    def folders(self, name: str, parts: Collection[str] | None = None) -> list[str]:
        """List the table's current data directories, optionally limited to the given partitions."""
        return [
            f"{self._root}/{data_dir}"
            for partition, data_dirs in self._parts(name).items()
            if parts is None or partition in parts
            for data_dir in data_dirs
        ]

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories from earlier or failed writes, for a retention policy to delete.

        In-progress writes are excluded, but readers of an older snapshot may still need these directories.
        """
        referenced_dirs = {
            "/".join(path.split("/")[:2])
            for name in self
            for paths in self._parts(name).values()
            for path in paths
        }
        return [
            f"{self._root}/{name}/{write_dir}"
            for name in self
            for write_dir in (self._root / name).names("[0-9]*-*")
            if f"{name}/{write_dir}" not in referenced_dirs
            and int(write_dir.partition("-")[0]) <= self.version
        ]

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: TableLayout = TableLayout(),
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Drop the given partitions (all by default) and add ``rows``. Return the new rows, read back from storage."""
        new_dirs = self._write(name, rows, layout)
        partitions = (
            {}
            if parts is None
            else {p: dirs for p, dirs in self._parts(name).items() if p not in parts}
        )
        for partition, data_dir in new_dirs.items():
            partitions[partition] = [*partitions.get(partition, []), data_dir]
        self._tables[name] = {"schema": rows.schema.jsonValue(), "parts": partitions}
        return read_parquet_dirs(
            self.spark,
            rows.schema,
            [f"{self._root}/{data_dir}" for data_dir in new_dirs.values()],
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        layout: TableLayout = TableLayout(),
        merge_fn: MergeFunction | None = None,
    ) -> DataFrame:
        """Compact any fragmented partitions, then append ``rows`` and return them, read back from storage.

        For a table of deltas that readers aggregate, ``merge_fn`` applies the same aggregation during compaction.
        """
        fragmented_partitions = [
            p
            for p, dirs in self._parts(name).items()
            if len(dirs) >= MAX_FOLDERS_PER_PART
        ]
        if fragmented_partitions:
            fragmented_df = self.read(name, fragmented_partitions)
            self.replace(
                name,
                merge_fn(fragmented_df) if merge_fn else fragmented_df,
                layout,
                fragmented_partitions,
            )
        return self.replace(name, rows, layout, parts=[])

    def publish(self) -> None:
        """Atomically commit all pending changes. Raises ``WriteConflictError`` if another writer committed first."""
        metadata = {"tables": self._tables, "notes": self.notes}
        self._journal.commit(self._journal.draft(), self.version + 1, metadata)
        self.version += 1

    def discard(self) -> None:
        """Discard all unpublished changes and reload the latest published version."""
        self.version, metadata = self._journal.newest()
        self._tables: dict[str, dict] = metadata.get("tables", {})
        self.notes: dict = metadata.get("notes", {})

    def _parts(self, name: str) -> dict[str, list[str]]:
        return self._tables[name]["parts"] if name in self._tables else {}

    def _write(self, name: str, rows: DataFrame, layout: TableLayout) -> dict[str, str]:
        write_dir = f"{name}/{self.version + 1}-{uuid.uuid4().hex}"
        target = self._root / write_dir
        if layout.part is None:
            sorted_df = (
                rows.sortWithinPartitions(*layout.sort_by) if layout.sort_by else rows
            )
            sorted_df.write.parquet(str(target))
            return {_DEFAULT_PARTITION: write_dir}
        # Skip the shuffle: each task writes its own rows of every partition, so a skewed partition cannot overload one task.
        sorted_df = rows.withColumn(
            _PARTITION_COLUMN, layout.part
        ).sortWithinPartitions(_PARTITION_COLUMN, *layout.sort_by)
        sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(str(target))
        return {
            subdir.partition("=")[2]: f"{write_dir}/{subdir}"
            for subdir in target.names(f"{_PARTITION_COLUMN}=*")
        }

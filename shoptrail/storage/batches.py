"""Parquet tables that incremental and streaming jobs update in atomic batches.

The layout is ``<root>/batch=<number>/<table>/day=<date>/``. Each batch includes a catalog of every
table's current folders, so readers only need the latest catalog. A batch is committed with a single
rename, so an interrupted job has applied it either fully or not at all. Nothing is overwritten, so
writes do not affect concurrent readers. Only one job may write to a root at a time.
"""

import json
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, from_json, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shoptrail.functions.times import day_label
from shoptrail.storage import files

# Size-tiered compaction: once a day has this many similarly sized folders, the next batch merges
# them. Each day keeps few folders, and a row is rewritten only when its folder grows by roughly
# this factor.
FOLDERS_PER_MERGE = 8

_SMALL_FOLDER_BYTES = 32 << 10
_FULL_FOLDER_BYTES = 1 << 30
_MAX_PUSHED_KEYS = 4_096
_CATALOG = "_catalog.json"
_UNDIVIDED = ""

# Maps table -> day -> folder -> size in bytes. Folder paths are relative to the store root.
Catalog = dict[str, dict[str, dict[str, int]]]


@dataclass(frozen=True)
class Table:
    """A table's schema and storage options.

    If ``day_column`` is set, the table is partitioned by its ``label``. Batches append by default.
    With ``replaces``, a batch replaces the partitions it writes, or all of an unpartitioned table.

    With ``combine``, batches append only deltas, and that function merges any set of deltas into
    their net result. It is applied during compaction and on read. Files are sorted by
    ``lookup_by`` so that lookups of a few keys can skip most row groups.
    """

    name: str
    schema: str
    day_column: str | None = None
    replaces: bool = False
    combine: Callable[[DataFrame], DataFrame] | None = None
    lookup_by: tuple[str, ...] = ()
    label: Callable[[Column], Column] = day_label

    def day(self) -> Column:
        return self.label(col(self.day_column)) if self.day_column else lit(_UNDIVIDED)

    def conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))

    def combined(self, df: DataFrame) -> DataFrame:
        return self.conform(self.combine(df)) if self.combine else df


def collect_day_labels(df: DataFrame, column: str) -> set[str]:
    """Collect the distinct day labels in a date or time column, at most one per calendar day."""
    return {day for (day,) in df.select(day_label(col(column))).distinct().collect()}


@dataclass(frozen=True)
class Batch:
    """An uncommitted batch, not yet visible to readers of the store."""

    store: "BatchStore"
    number: int
    folder: str
    catalog: Catalog

    def write(self, table: Table, df: DataFrame, days: Collection[str] = ()) -> None:
        """Write rows to a table. Partitions in ``days`` are replaced even if they get no rows."""
        partitions = self.catalog.setdefault(table.name, {})
        for day in days:
            partitions.pop(day, None)
        self._merge_crowded_days(table)
        self._add(table, table.name, _rebalance_by_day(table, df))

    def rewrite(
        self, table: Table, df: DataFrame, file_counts_by_day: Mapping[str, int]
    ) -> None:
        """Replace the given day partitions with ``df``, using the given file count for each."""
        file_counts = from_json(lit(json.dumps(file_counts_by_day)), "map<string, int>")
        df_with_day = table.conform(df).withColumn("day", table.day())
        bucketed_df = df_with_day.withColumn(
            "file", pmod(xxhash64("*"), file_counts[col("day")])
        )
        for day in file_counts_by_day:
            del self.catalog[table.name][day]
        self._add(table, table.name, bucketed_df.repartition("day", "file"), "file")

    def read(self, table: Table) -> DataFrame:
        """Read the rows this batch has written to a table."""
        return _read_folders(self.store.spark, table, [f"{self.folder}/{table.name}"])

    def _merge_crowded_days(self, table: Table) -> None:
        paths_to_compact = []
        for folders in self.catalog[table.name].values():
            for folder in _select_folders_to_compact(folders, table):
                paths_to_compact.append(f"{self.store.root}/{folder}")
                del folders[folder]
        if paths_to_compact:
            compacted_df = table.combined(
                _read_folders(self.store.spark, table, paths_to_compact)
            )
            self._add(
                table, f"{table.name}.merged", _rebalance_by_day(table, compacted_df)
            )

    def _add(
        self,
        table: Table,
        name: str,
        df_with_day: DataFrame,
        *subpartition_columns: str,
    ) -> None:
        spark = self.store.spark
        path = f"{self.folder}/{name}"
        partition_columns = (
            ["day", *subpartition_columns]
            if table.day_column
            else list(subpartition_columns)
        )
        df = df_with_day if table.day_column else df_with_day.drop("day")
        if table.lookup_by:
            df = df.sortWithinPartitions(*partition_columns, *table.lookup_by)
        row_group_options = {"parquet.block.size": 4 << 20} if table.lookup_by else {}
        df.write.options(**row_group_options).parquet(
            path, partitionBy=partition_columns or None
        )

        partitions = self.catalog[table.name]
        for partition_name in (
            files.names_in(spark, path, "day=") if table.day_column else [_UNDIVIDED]
        ):
            day = partition_name.removeprefix("day=")
            folder = f"{name}/{partition_name}".rstrip("/")
            size = files.get_folder_size(spark, f"{self.folder}/{folder}")
            retained_folders = {} if table.replaces else partitions.get(day, {})
            partitions[day] = retained_folders | {
                f"{_batch_name(self.number)}/{folder}": size
            }


@dataclass(frozen=True)
class BatchStore:
    """A set of tables under one root folder, updated in atomic batches."""

    spark: SparkSession
    root: str

    def has_batch(self, batch_no: int) -> bool:
        return files.exists(self.spark, f"{self.root}/{_batch_name(batch_no)}")

    def next_batch_no(self) -> int:
        """Find the next batch number by binary search, relying on contiguous numbering."""
        upper_bound = 0
        while self.has_batch(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self.has_batch(n),
        )

    @contextmanager
    def commit(self, batch_no: int) -> Iterator[Batch]:
        """Yield the next batch for writing, and commit it if the block succeeds."""
        with files.atomic_folder(
            self.spark, f"{self.root}/{_batch_name(batch_no)}"
        ) as staging_path:
            batch = Batch(self, batch_no, staging_path, self._catalog_before(batch_no))
            yield batch
            files.write_bytes(
                self.spark,
                f"{staging_path}/{_CATALOG}",
                json.dumps(batch.catalog).encode(),
            )

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read a table's current rows. If ``days`` is given, scan only those partitions."""
        return table.combined(self.read_changes(table, days))

    def read_changes(
        self, table: Table, days: Collection[str] | None = None
    ) -> DataFrame:
        """Read rows as stored, without applying the table's ``combine`` function."""
        folders = self.folders(table)
        selected_paths = [
            path
            for day in folders
            if days is None or day in days
            for path in folders[day]
        ]
        return _read_folders(self.spark, table, selected_paths)

    def look_up(
        self, table: Table, days: Collection[str], keys: DataFrame
    ) -> DataFrame:
        """Return the stored rows in ``days`` that match a row of ``keys`` on all key columns.

        Small key sets are pushed down to the scan so that it can skip non-matching row groups.
        """
        df = self.read_changes(table, days)
        keys = keys.distinct()
        collected_keys = keys.limit(_MAX_PUSHED_KEYS + 1).collect()
        if len(collected_keys) <= _MAX_PUSHED_KEYS:
            keys = broadcast(keys)
            for column in keys.columns:
                df = df.filter(
                    col(column).isin({key[column] for key in collected_keys})
                )
        return df.join(keys, keys.columns, "left_semi")

    def holds(self, table: Table) -> bool:
        return table.name in self._catalog_before(self.next_batch_no())

    def days(self, table: Table) -> set[str]:
        """Return the day labels of a partitioned table."""
        return set(self.folders(table))

    def folders(self, table: Table) -> dict[str, list[str]]:
        """Return the current folder paths for each day partition."""
        partitions = self._catalog_before(self.next_batch_no()).get(table.name, {})
        return {
            day: [f"{self.root}/{name}" for name in names]
            for day, names in partitions.items()
        }

    def superseded_folders(self, table: Table) -> list[str]:
        """List folders the table no longer references, for cleanup by a retention policy."""
        written_folders = []
        for batch_no in range(self.next_batch_no()):
            for name in (table.name, f"{table.name}.merged"):
                path = f"{self.root}/{_batch_name(batch_no)}/{name}"
                if table.day_column:
                    written_folders += [
                        f"{path}/{day}"
                        for day in files.names_in(self.spark, path, "day=")
                    ]
                elif files.exists(self.spark, path):
                    written_folders.append(path)
        return sorted(set(written_folders).difference(*self.folders(table).values()))

    def clear_superseded(self, table: Table) -> list[str]:
        """Delete superseded folders written by this run, and return those from earlier runs."""
        remaining_folders = []
        for folder in self.superseded_folders(table):
            batch_name, _, subpath = folder.removeprefix(f"{self.root}/").partition("/")
            if not files.remove_if_owned(
                self.spark, f"{self.root}/{batch_name}", subpath
            ):
                remaining_folders.append(folder)
        return remaining_folders

    def _catalog_before(self, batch_no: int) -> Catalog:
        if batch_no == 0:
            return {}
        path = f"{self.root}/{_batch_name(batch_no - 1)}/{_CATALOG}"
        return json.loads(files.read_bytes(self.spark, path))


def _batch_name(batch_no: int) -> str:
    return f"batch={batch_no:010d}"


def _rebalance_by_day(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance by day to limit file counts while still splitting days too large for one task."""
    df_with_day = table.conform(df).withColumn("day", table.day())
    return df_with_day.hint("rebalance", "day") if table.day_column else df_with_day


def _select_folders_to_compact(folders: Mapping[str, int], table: Table) -> list[str]:
    folders_by_tier = defaultdict(list)
    for folder, size in folders.items():
        if table.combine or size < _FULL_FOLDER_BYTES:
            size_tier = math.log(max(size / _SMALL_FOLDER_BYTES, 1), FOLDERS_PER_MERGE)
            folders_by_tier[int(size_tier)].append(folder)
    return [
        name
        for names in folders_by_tier.values()
        if len(names) >= FOLDERS_PER_MERGE
        for name in names
    ]


def _read_folders(spark: SparkSession, table: Table, folders: list[str]) -> DataFrame:
    if not folders:
        schema = StructType.fromDDL(table.schema)
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(0).select(null_columns).limit(0)
    reader = spark.read.schema(table.schema)
    return reader.parquet(*map(files.literal, folders), recursiveFileLookup=True)

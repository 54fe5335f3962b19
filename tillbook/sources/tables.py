"""Versioned Parquet tables that use the write-audit-publish pattern.

Spark's overwrite mode deletes existing data before the new write completes, so an interrupted job
loses data. Here every write goes to a new folder, and a small version manifest, written last, lists
the folders that make up the table:

    <table>/data/<write>/[first_day=.../shop_group=.../]part-*.parquet
    <table>/versions/00000007.json

A write that fails, or fails its audit, is never published and is safe to retry. Nothing is
deleted; `Table.retired_folders` lists the folders that can be cleaned up. A table supports one
writer at a time, and commits based on a stale version are rejected.
"""

import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    date_sub,
    dayofmonth,
    format_string,
    lit,
    pmod,
    xxhash64,
)

from tillbook.functions.dates import month_start
from tillbook.operators.constraints import check_key
from tillbook.operators.enrichment import overwrite_days, overwrite_days_sorted
from tillbook.operators.merge import build_day_masks, in_day_mask
from tillbook.operators.relational import (
    broadcast_if_small,
    conform_to_schema,
    create_empty_df,
    fits_broadcast,
    observe_metrics,
)
from tillbook.schemas import DAY, SHOP_DAY, Schema, to_ddl
from tillbook.sources.folder import Folder

_PARTITION_COLUMNS = ["first_day", "shop_group"]
_WHOLE_MONTH = 31
_BYTES_PER_SLICE = 512 * 2**20
_BYTES_PER_SHOP_GROUP = 128 * 2**30
_MAX_SHOP_GROUPS = 128


class Table:
    """An unpartitioned table, loaded at the version that was current when it was opened."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema | None = None):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._state = {"version": 0, "schema": None, "folders": []}
        if versions := self._folder.matches("versions/*.json"):
            self._state = json.loads(self._folder.read_text(versions[-1]))
        self.schema: Schema | None = schema or self._state["schema"]

    @property
    def version(self) -> int:
        """The number of published commits, or 0 if the table has never been written."""
        return self._state["version"]

    @property
    def folders(self) -> list[str]:
        """The data folders of this version, relative to the table root."""
        return self._state["folders"]

    @property
    def is_partitioned(self) -> bool:
        """Whether this version was written as a `MonthlyTable`."""
        return "layout" in self._state

    def read(self) -> DataFrame:
        return self._scan(self.folders)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._publish(self._write(df), retired=self.folders)

    def append(self, df: DataFrame) -> int:
        """Append `df` and return its row count. An empty append to an existing table creates no new version."""
        df, metrics = observe_metrics(df, count=count("*"))
        staged_folders = self._write(df)
        row_count = metrics.get["count"]
        if self.version == 0 or row_count:
            self._publish(staged_folders)
        return row_count

    def add_columns(self, columns: Schema) -> list[str]:
        """Add any `columns` missing from the schema and return their names.

        No data is rewritten: columns missing from a file are read as null.
        """
        missing_columns = {
            name: type_name
            for name, type_name in columns.items()
            if name not in self.schema
        }
        if missing_columns:
            self.schema = self.schema | missing_columns
            self._publish([])
        return list(missing_columns)

    def compact(self) -> None:
        """Rewrite the table to merge small files."""
        self.replace(self.read().hint("rebalance"))

    def retired_folders(self) -> list[str]:
        """Return the full paths of data folders that this version does not reference."""
        all_folders = (
            leaf
            for write_dir in self._folder.matches("data/*")
            for leaf in self._leaves(write_dir) or [write_dir]
        )
        return [
            self._folder.child(leaf)
            for leaf in sorted(set(all_folders) - set(self.folders))
        ]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(
                f"no table has been published at {self._folder.path}"
            )
        paths = [self._folder.child(folder) for folder in folders]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)

    def _write(self, df: DataFrame) -> list[str]:
        return self._write_arranged(self._arranged(self._conformed(df)))

    def _conformed(self, df: DataFrame) -> DataFrame:
        self.schema = self.schema or dict(df.dtypes)
        return conform_to_schema(df, self.schema)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Distribute rows across write tasks. This is a no-op unless overridden."""
        return df

    def _write_arranged(self, df: DataFrame) -> list[str]:
        write_dir = f"data/{uuid.uuid4().hex}"
        self._save(df, self._folder.child(write_dir))
        return self._leaves(write_dir)

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _leaves(self, write_dir: str) -> list[str]:
        """Return the leaf folders that contain the data files of one write."""
        return [write_dir]

    def _properties(self) -> dict:
        return {"schema": self.schema}

    def _publish(self, added: list[str], retired: Iterable[str] = ()) -> None:
        folders = sorted(set(self.folders) - set(retired)) + added
        state = (
            self._state
            | self._properties()
            | {"version": self.version + 1, "folders": folders}
        )
        self._folder.create_text(
            f"versions/{state['version']:08d}.json", json.dumps(state, indent=1)
        )
        self._state = state


class Layout(NamedTuple):
    """Partition layout: each month has slices of `slice_days` days, each hashed by shop into `shop_groups` buckets."""

    slice_days: int = _WHOLE_MONTH
    shop_groups: int = 1

    @staticmethod
    def for_size(size_bytes: int, slice_days: int | None = None) -> "Layout":
        """Choose a layout that balances rewrite cost against file size. `slice_days` overrides the slice length.

        Data is split by date before it is split by shop, since only date ranges can divide one very large shop.
        """
        if slice_days is not None and slice_days < 1:
            raise ValueError("a slice must hold at least one day")
        num_slices = max(math.ceil(size_bytes / _BYTES_PER_SLICE), 1)
        num_buckets = min(
            max(math.ceil(size_bytes / _BYTES_PER_SHOP_GROUP), 1), _MAX_SHOP_GROUPS
        )
        return Layout(slice_days or math.ceil(_WHOLE_MONTH / num_slices), num_buckets)

    @property
    def partitions_per_month(self) -> int:
        return math.ceil(_WHOLE_MONTH / self.slice_days) * self.shop_groups


def _parse_partition(folder: str) -> str:
    return folder.split("/", 2)[2]


def _parse_first_day(folder: str) -> str:
    return folder.split("/")[2].removeprefix("first_day=")


class _AffectedPartitions(NamedTuple):
    """A set of shop days, the partition folders that contain them, and the existing rows of those folders."""

    folders: list[str]
    stored: DataFrame
    days: DataFrame
    day_count: int
    first_day: str | None

    def masks(self) -> DataFrame:
        """Pack the days into masks for the small side of a join, so that many more days fit in a broadcast."""
        masks = build_day_masks(self.days)
        return broadcast_if_small(
            masks, self.day_count if fits_broadcast(self.day_count) else masks.count()
        )


class MonthlyTable(Table):
    """A table of shop-day data, partitioned by date slice within each month and by shop hash bucket.

    An update reads and rewrites only the partitions that contain its shop days. Reads return the
    `initial` rows until the first partitioned write, which persists them along with its own changes.
    After that, only `compact` changes the layout.

    Writes with a null or duplicate `key` are never published; a table without a key is a log and may
    contain duplicates. Any `days` argument must contain distinct shop days.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        key: list[str] | None = None,
        initial: DataFrame | None = None,
        layout: Layout = Layout(),
    ):
        super().__init__(spark, path, schema)
        self.key: list[str] | None = self._state.get("key", key)
        self.layout = Layout(*self._state.get("layout", layout))
        self._initial = initial

    def read(self) -> DataFrame:
        return (
            conform_to_schema(self._initial, self.schema)
            if self._shows_initial()
            else super().read()
        )

    def read_between(self, start_date: str, end_date: str) -> DataFrame:
        """Read the rows between two ISO dates, inclusive. Partitions outside the range are not listed or read."""
        df = (
            self._scan(self._folders_between(start_date, end_date))
            if self.is_partitioned
            else self.read()
        )
        return df.filter(col(DAY).between(start_date, end_date))

    def read_month(self, month: str) -> DataFrame:
        """Read the stored rows for the month that starts on the given ISO date."""
        return self._scan(self._month_folders(month))

    def read_days(self, days: DataFrame) -> DataFrame:
        """Read the rows for the given shop days."""
        affected = self._reach(days)
        # A literal lower bound enables Parquet predicate pushdown, skipping files appended earlier in the slice.
        pruned_df = affected.stored.filter(
            col(DAY) >= lit(affected.first_day).cast("date")
        )
        return pruned_df.join(affected.masks(), in_day_mask(), "left_semi")

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` without rewriting any partition, and return the new rows read back from storage."""
        if self._shows_initial():
            self.replace(self.read())
        staged_folders = self._write(df)
        appended_df = self._scan(staged_folders)
        if self.key and staged_folders:
            check_key(
                self.read_days(appended_df.select(SHOP_DAY).distinct()).unionByName(
                    appended_df
                ),
                self.key,
            )
        if staged_folders or self.version == 0:
            self._publish(staged_folders)
        return appended_df

    def replace(self, df: DataFrame) -> None:
        self._publish_audited(self._write(df), self.folders)

    def replace_month(self, month: str, df: DataFrame) -> None:
        """Overwrite one month with `df`. The write fails if any row falls outside that month."""
        month_check = assert_true(
            month_start(DAY) == lit(month).cast("date"), f"row outside month {month}"
        )
        self._publish_audited(
            self._write(df.filter(month_check.isNull())), self._month_folders(month)
        )

    def replace_days(self, days: DataFrame, df: DataFrame) -> None:
        """Overwrite the given shop days with `df`."""
        self.merge(days, lambda _: conform_to_schema(df, self.schema))

    def set_columns(self, days: DataFrame, columns: Iterable[str]) -> None:
        """Update `columns` on all rows of the given shop days with the values in `days`, including nulls.

        Rows are shuffled once, by partition. If `days` is too large to broadcast, it shares that shuffle.
        """
        affected = self._reach(days)
        if fits_broadcast(affected.day_count):
            staged_folders = self._write(
                overwrite_days(
                    affected.stored,
                    broadcast_if_small(days, affected.day_count),
                    columns,
                )
            )
        else:
            existing_df = self._with_partition(self._conformed(affected.stored))
            updates_df = self._with_partition(self._conformed(days))
            staged_folders = self._write_arranged(
                overwrite_days_sorted(
                    existing_df, updates_df, columns, _PARTITION_COLUMNS
                )
            )
        if self.is_partitioned:
            self._publish(staged_folders, affected.folders)
        else:
            self._publish_audited(staged_folders, self.folders)

    def merge(
        self, days: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the rows of the given shop days with `transform`, whose output must stay within those days.

        Other rows in each partition skip the shuffles in `transform` and, once stored, those in the key audit.
        """
        affected = self._reach(days.select(SHOP_DAY))
        masks = affected.masks()
        updated_df = transform(affected.stored.join(masks, in_day_mask(), "left_semi"))
        merged_df = updated_df.unionByName(
            affected.stored.join(masks, in_day_mask(), "left_anti")
        )
        self._publish_audited(
            self._write(merged_df),
            affected.folders,
            masks if self.is_partitioned else None,
        )

    def compact(self, slice_days: int | None = None) -> None:
        """Compact fragmented partitions, or repartition the table if `slice_days` is set or the layout is too coarse."""
        target_layout = Layout.for_size(
            sum(map(self._folder.size, self.folders)), slice_days
        )
        if (
            slice_days
            or target_layout.partitions_per_month
            >= 2 * self.layout.partitions_per_month
        ):
            self.layout, folders_to_rewrite = target_layout, self.folders
        else:
            write_counts = Counter(map(_parse_partition, self.folders))
            folders_to_rewrite = [
                folder
                for folder in self.folders
                if write_counts[_parse_partition(folder)] > 1
            ]
        if folders_to_rewrite:
            self._publish(
                self._write(self._scan(folders_to_rewrite)), folders_to_rewrite
            )

    def _shows_initial(self) -> bool:
        return self._initial is not None and not self.is_partitioned

    def _publish_audited(
        self,
        staged_folders: list[str],
        retired: list[str],
        masks: DataFrame | None = None,
    ) -> None:
        """Read back the staged rows, validate their keys, then publish. `masks` limits validation to those days."""
        if self.key:
            staged_df = self._scan(staged_folders)
            check_key(
                (
                    staged_df
                    if masks is None
                    else staged_df.join(masks, in_day_mask(), "left_semi")
                ),
                self.key,
            )
        self._publish(staged_folders, retired)

    def _month_folders(self, month: str) -> list[str]:
        return [
            folder
            for folder in self.folders
            if _parse_first_day(folder)[:-2] == month[:-2]
        ]

    def _folders_between(self, start_date: str, end_date: str) -> list[str]:
        days_into_slice = (int(start_date[-2:]) - 1) % self.layout.slice_days
        slice_start = f"{start_date[:-2]}{int(start_date[-2:]) - days_into_slice:02d}"
        return [
            folder
            for folder in self.folders
            if slice_start <= _parse_first_day(folder) <= end_date
        ]

    def _reach(self, days: DataFrame) -> _AffectedPartitions:
        # At most one row per partition is collected to the driver.
        partition_name = format_string(
            "first_day=%s/shop_group=%d", col("first_day").cast("string"), "shop_group"
        )
        aggregations = count("*").alias("days"), F.min(DAY).cast("string").alias(
            "earliest"
        )
        partitions = (
            self._with_partition(days)
            .groupBy(partition_name.alias("name"))
            .agg(*aggregations)
            .collect()
        )
        partition_names = {partition.name for partition in partitions}
        folders = [
            folder
            for folder in self.folders
            if not self.is_partitioned or _parse_partition(folder) in partition_names
        ]
        day_count = sum(partition.days for partition in partitions)
        return _AffectedPartitions(
            folders,
            self._scan(folders) if self.is_partitioned else self.read(),
            days,
            day_count,
            min(
                (partition.earliest for partition in partitions if partition.earliest),
                default=None,
            ),
        )

    def _with_partition(self, df: DataFrame) -> DataFrame:
        first_day = date_sub(DAY, (dayofmonth(DAY) - 1) % self.layout.slice_days)
        shop_bucket = pmod(
            xxhash64(col("shop_id").cast("bigint")), lit(self.layout.shop_groups)
        )
        return df.withColumns({"first_day": first_day, "shop_group": shop_bucket})

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        return self._with_partition(df).hint("rebalance", *_PARTITION_COLUMNS)

    def _save(self, df: DataFrame, path: str) -> None:
        sorted_df = df.sortWithinPartitions(*_PARTITION_COLUMNS, *SHOP_DAY)
        sorted_df.write.partitionBy(_PARTITION_COLUMNS).parquet(path)

    def _leaves(self, write_dir: str) -> list[str]:
        return self._folder.matches(f"{write_dir}/first_day=*/shop_group=*")

    def _properties(self) -> dict:
        return super()._properties() | {"key": self.key, "layout": self.layout}

"""Partitioned Parquet tables with a unique key enforced on write.

Upsert cost scales with the data changed. Incoming rows identical to stored rows are skipped. Insert-only partitions
get a new file appended. Only partitions with updated rows are rewritten, and a small batch does so without shuffling
their stored rows. A large batch is shuffled once, together with the stored rows of the affected partitions.

All new files are first written to a staging directory, so executor failures cannot corrupt the table. Partitions are
replaced from staging by dynamic partition overwrite, and the staged data is kept until all are replaced. If the
application or file system fails mid-swap, reads serve those partitions from staging and the next write completes it.

Concurrent writers are not supported, and a DataFrame read before a write must be read again after it.
"""

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    collect_set,
    concat,
    desc,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lead,
    lit,
    pmod,
    raise_error,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from barwright.functions.columns import any_of, alias_columns
from barwright.operators.joins import estimate_row_size
from barwright.session import (
    BROADCAST_BYTES,
    SORT_ROWS,
    TABLE_SHARDS,
    checkpoint_and_measure,
    overridden,
    get_sort_task_count,
)
from barwright.sources.dataset import create_empty_df
from barwright.sources.folders import Location

# A partition holds at most about 10,000 bars per symbol, so this limits each to a few million rows.
SYMBOLS_PER_SHARD = 256
# Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_CREATED = "_CREATED"
_PROPERTIES_FILE = "_properties.json"
_STAGING_DIR = "_staging"
# Per staged write under _STAGING_DIR: the manifest of partitions to replace, and the swap completion marker.
_REPLACEMENT_MANIFEST = "_replaces.json"
_SWAPPED = "_SWAPPED"

_ROWS_PER_FILE = 20_000_000
# A partition is compacted once it has this many files, plus one for every _FILE_BYTES of data.
_LOOSE_FILES = 8
_FILE_BYTES = 16 * 1024 * 1024
# Approximate on-disk size of a bar, and the maximum number of files per task.
_STORED_ROW_BYTES, _FILES_PER_TASK = 20, 32
_KEY_ERROR = re.compile(r"(Null|Repeated) key \{.*\}")


def rewrite_settings(spark: SparkSession) -> dict[str, int]:
    """Return Spark settings that limit each task's input to what it can sort in memory."""
    task_bytes = SORT_ROWS.of(spark) * _STORED_ROW_BYTES
    return {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // _FILES_PER_TASK,
    }


class KeyViolationError(ValueError):
    """Raised when incoming rows have a null or duplicate key. The table is left unchanged."""


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, key and partitioning.

    Attributes:
        schema: The declared columns, as DDL.
        key: The unique key columns, in clustering order within a partition.
        partitions: Partition expressions, yielding dates or integers that are constant for a given key.
        version: Columns that stop a late, older row from overwriting a newer one. If empty, the incoming row wins.
        sharded: Whether to subpartition by a hash of the first key column, the symbol, so that updating a few
            symbols does not rewrite all the others. The first non-empty write determines the shard count.
    """

    schema: str
    key: tuple[str, ...]
    partitions: Mapping[str, Column]
    version: tuple[str, ...] = ()
    sharded: bool = True


@dataclass(frozen=True)
class UpsertResult:
    """The incoming ``rows`` of an upsert, checkpointed so that later writes cannot change them.

    ``folders`` lists their partitions, and ``noted`` holds the non-null count of each extra column.
    """

    rows: DataFrame
    count: int
    folders: Sequence[str]
    noted: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class _ShardedLayout:
    """A table layout with its shard count."""

    spark: SparkSession
    layout: TableLayout
    shards: int

    @cached_property
    def partitions(self) -> dict[str, Column]:
        """The partition columns, including ``shard`` if there are multiple shards or no other partition columns."""
        partitions = dict(self.layout.partitions)
        if self.shards > 1 or not partitions:
            partitions["shard"] = self.shard(F.col(self.layout.key[0]))
        return partitions

    @cached_property
    def clustering(self) -> list[str]:
        return [*self.partitions, *self.layout.key]

    @cached_property
    def folder(self) -> Column:
        """The relative path of a row's partition directory."""
        return format_string(
            "/".join(f"{name}=%s" for name in self.partitions),
            *map(_cast_to_string, self.partitions),
        )

    @cached_property
    def declared(self) -> dict[str, Column]:
        return {
            col.name: F.col(col.name).cast(col.dataType)
            for col in StructType.fromDDL(self.layout.schema)
        }

    @cached_property
    def nothing(self) -> DataFrame:
        return self.conform(create_empty_df(self.spark, self.layout.schema))

    def shard(self, value: Column) -> Column:
        return pmod(xxhash64(value), lit(self.shards)).cast("int")

    def conform(self, rows: DataFrame, *extra: Column) -> DataFrame:
        """Cast rows to the declared schema, then append the ``extra`` and partition columns."""
        return rows.select(*self.declared.values(), *extra).withColumns(self.partitions)


class KeyedTable:
    """A Parquet table with a unique key, stored at ``path``. The table need not exist yet."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self.spark = spark
        self.location = Location(spark, str(path))
        self.layout = layout
        self._arranged = _ShardedLayout(spark, layout, 1)
        self._has_shards = False

    @property
    def shards(self) -> int:
        """The shard count; 1 until the first rows are written."""
        return self._arrangement.shards

    def exists(self) -> bool:
        """Whether the table has been created in full."""
        return (self.location / _CREATED).exists()

    def create(self, rows: DataFrame | None = None) -> bool:
        """Create the table, optionally populated with ``rows``. If it already exists, do nothing and return False."""
        if self.exists():
            return False
        entries = [entry.name for entry in self.location.children()]
        if not entries:
            shard_count = (
                (TABLE_SHARDS.of(self.spark) or None) if self.layout.sharded else 1
            )
            (self.location / _PROPERTIES_FILE).write_json({"shards": shard_count})
        elif _PROPERTIES_FILE not in entries:
            raise FileExistsError(
                f"{self.location.path} holds {entries[0]} but is no table"
            )
        if rows is not None:
            row_count, symbol_count = rows.agg(F.count("*"), self._symbols).first()
            if not self._knows_shards():
                self._choose_shards(symbol_count)
            rows = self._arrangement.conform(rows)
            if row_count > SORT_ROWS.of(self.spark):
                rows = self._clustered(rows, row_count)
            else:
                # Without an explicit count Spark coalesces small tasks, so a small table gets one file per partition.
                rows = rows.repartitionByRange(*self._arrangement.clustering)
            self._write(self._checked(rows), self.location)
        (self.location / _CREATED).touch()
        return True

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the table. ``where`` may reference partition columns to enable partition pruning."""
        rows = self._as_read(self._stored_rows())
        return (rows if where is None else rows.filter(where)).drop(
            *self._arrangement.partitions
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given partition directories, such as ``period=2025-03-31``, without listing any others."""
        return self._stored_rows(folders).drop(*self._arrangement.partitions)

    def read_shards_of(self, symbols: DataFrame) -> DataFrame:
        """Read all rows of the shards that the given values of the first key column hash to."""
        shard_ids = symbols.agg(
            collect_set(self._arrangement.shard(F.col(self.layout.key[0])))
        ).first()[0]
        if not shard_ids:
            return self.read_folders([])
        return self.read(F.col("shard").isin(shard_ids) if self.shards > 1 else None)

    def in_shards_of(self, values: Sequence[str]) -> Column:
        """Build a predicate for :meth:`read` that prunes to the shards for these values of the first key column."""
        if self.shards == 1:
            return lit(True)
        return F.col("shard").isin(
            [self._arrangement.shard(lit(value)) for value in values]
        )

    def upsert(
        self, changes: DataFrame, /, one_per_key: bool = False, **extra_cols: Column
    ) -> UpsertResult:
        """Insert rows with new keys and update existing ones, creating the table if needed.

        Rows are never deleted, and repeating an upsert modifies no files. ``changes`` may be derived from this
        table. ``extra_cols`` are evaluated on the changes and are counted and returned, but not stored.
        Set ``one_per_key`` if the keys are already known to be unique, to skip the duplicate check and its shuffle.
        """
        self.create()
        layout = self._arrangement
        conformed = self._checked(
            layout.conform(changes, *alias_columns(extra_cols)), one_per_key
        )
        aggs = {"_rows": F.count("*"), "_folders": collect_set(layout.folder)}
        aggs |= {
            "_bytes": F.sum(estimate_row_size(conformed.schema)),
            **{name: F.count(name) for name in extra_cols},
        }
        if not self._has_shards:
            aggs["_symbols"] = self._symbols
        with self._key_errors():
            incoming, metrics = checkpoint_and_measure(conformed, **aggs)
        if self._choose_shards(metrics.get("_symbols", 0)) > 1:
            return KeyedTable.upsert(
                self,
                incoming,
                one_per_key=True,
                **{name: F.col(name) for name in extra_cols},
            )

        self._finish_interrupted_swap()
        folders = sorted(metrics["_folders"])
        if folders and metrics["_bytes"] <= BROADCAST_BYTES.of(self.spark):
            self._merge_by_broadcast(incoming.drop(*extra_cols), folders)
        elif folders:
            self._merge_by_sorting(
                incoming.drop(*extra_cols), folders, metrics["_rows"]
            )
        return UpsertResult(
            incoming.drop(*layout.partitions),
            metrics["_rows"],
            folders,
            {n: metrics[n] for n in extra_cols},
        )

    def compact(self, is_cold: Column) -> list[str]:
        """Compact partitions whose rows all satisfy ``is_cold``, clustering by key and compressing with zstd.

        Already compacted partitions are skipped. Returns the names of the rewritten partitions.
        """
        self._finish_interrupted_swap()
        layout = self._arrangement
        uncompacted = self._scan(self.location).filter(
            ~F.col("_metadata.file_name").endswith(".zstd.parquet")
        )
        partition_status = uncompacted.groupBy(*layout.partitions).agg(
            bool_and(is_cold).alias("aged")
        )
        to_compact = sorted(
            partition_status.filter("aged").agg(collect_set(layout.folder)).first()[0]
        )
        if to_compact:
            self._publish(
                self._scan(self.location, to_compact).repartitionByRange(
                    *layout.clustering
                ),
                to_compact,
                [],
                "zstd",
            )
        return to_compact

    @property
    def _arrangement(self) -> _ShardedLayout:
        self._knows_shards()
        return self._arranged

    @property
    def _symbols(self) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(self.layout.key[0])))

    def _knows_shards(self) -> bool:
        if not self._has_shards:
            properties_file = self.location / _PROPERTIES_FILE
            if not properties_file.exists():
                raise self._not_created()
            if shard_count := properties_file.read_json()["shards"]:
                self._has_shards = True
                if shard_count != self._arranged.shards:
                    self._arranged = _ShardedLayout(
                        self.spark, self.layout, shard_count
                    )
        return self._has_shards

    def _choose_shards(self, symbols: int) -> int:
        """Persist and return the shard count for this many symbols. For zero symbols, persist nothing and return 0."""
        if shard_count := math.ceil(symbols / SYMBOLS_PER_SHARD):
            (self.location / _PROPERTIES_FILE).write_json({"shards": shard_count})
        return shard_count

    def _as_read(self, rows: DataFrame) -> DataFrame:
        """Hook for subclasses to derive columns from partition columns, so that filters on them prune partitions."""
        return rows

    def _checked(self, rows: DataFrame, one_per_key: bool = False) -> DataFrame:
        """Add a check that fails on null or duplicate keys. Rows already clustered by key need no extra shuffle."""
        key = self.layout.key
        key_json = to_json(struct(*key), {"ignoreNullFields": "false"})
        is_valid_key = (
            when(
                any_of(map(isnull, key)),
                raise_error(concat(lit("Null key "), key_json)),
            )
            .when(
                F.col("_offer") > 1, raise_error(concat(lit("Repeated key "), key_json))
            )
            .otherwise(True)
        )
        row_number = F.row_number().over(
            Window.partitionBy(*self._arrangement.clustering).orderBy(lit(0))
        )
        return (
            rows.withColumn("_offer", lit(1) if one_per_key else row_number)
            .filter(is_valid_key)
            .drop("_offer")
        )

    @contextmanager
    def _key_errors(self) -> Iterator[None]:
        try:
            yield
        except PySparkException as error:
            if violation := _KEY_ERROR.search(str(error)):
                raise KeyViolationError(
                    f"{violation[0]} offered to {self.location.path}"
                ) from error
            raise

    def _merge_by_broadcast(self, incoming: DataFrame, folders: Sequence[str]) -> None:
        layout = self._arrangement
        existing = self._scan(self.location, folders)
        files = existing.inputFiles()
        changes, changed_partitions, to_rewrite = incoming, set(folders), set()
        if files:
            updated_partitions = collect_set(when(F.col("_replaces"), layout.folder))
            changes, metrics = checkpoint_and_measure(
                self._news(incoming, existing),
                changed=collect_set(layout.folder),
                replacing=updated_partitions,
            )
            changes, changed_partitions, to_rewrite = (
                changes.drop("_replaces"),
                set(metrics["changed"]),
                set(metrics["replacing"]),
            )
        if not changed_partitions:
            return

        def read_unchanged_rows(partitions: Collection[str]) -> DataFrame:
            return self._scan(self.location, partitions).join(
                broadcast(changes), layout.clustering, "left_anti"
            )

        to_compact = self._crowded(files) & changed_partitions
        repartitioned = changes.unionByName(
            read_unchanged_rows(to_compact)
        ).repartition(*layout.partitions)
        rows = repartitioned.unionByName(read_unchanged_rows(to_rewrite - to_compact))
        self._publish(
            rows,
            sorted(to_rewrite | to_compact),
            sorted(changed_partitions - to_rewrite - to_compact),
        )

    def _merge_by_sorting(
        self, incoming: DataFrame, folders: Sequence[str], count: int
    ) -> None:
        """Merge using a single shuffle that both co-locates each key's rows and clusters them for writing."""
        layout = self._arrangement
        existing = self._scan(self.location, folders)
        files = existing.inputFiles()
        if not files:
            self._publish(self._clustered(incoming, count), [], folders)
            return

        combined = incoming.withColumn("_offered", lit(True)).unionByName(
            existing.withColumn("_offered", lit(False))
        )
        merged, metrics = checkpoint_and_measure(
            self._winners(self._clustered(combined, count + existing.count())),
            changed=collect_set(when(F.col("_is_news"), layout.folder)),
            replacing=collect_set(
                when(F.col("_is_news") & F.col("_has_rival"), layout.folder)
            ),
        )
        if changed_partitions := set(metrics["changed"]):
            to_rewrite = sorted(
                set(metrics["replacing"]) | (self._crowded(files) & changed_partitions)
            )
            rows = merged.filter(F.col("_is_news") | layout.folder.isin(to_rewrite))
            self._publish(
                rows, to_rewrite, sorted(changed_partitions.difference(to_rewrite))
            )

    def _clustered(self, rows: DataFrame, count: int) -> DataFrame:
        return rows.repartitionByRange(
            get_sort_task_count(self.spark, count), *self._arrangement.clustering
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        """Keep the latest version of each key, preferring the incoming (``_offered``) row on ties.

        ``_is_news`` flags inserts and updates; ``_has_rival`` flags keys with both an existing and an incoming row.
        """
        precedence = [desc(name) for name in (*self.layout.version, "_offered")]
        window = Window.partitionBy(*self._arrangement.clustering).orderBy(*precedence)
        record = struct(*self._arrangement.declared)
        superseded = F.col("_rival")
        ranked = rows.withColumns(
            {"_rank": F.row_number().over(window), "_rival": lead(record).over(window)}
        )
        flags = {
            "_is_news": F.col("_offered") & ~superseded.eqNullSafe(record),
            "_has_rival": superseded.isNotNull(),
        }
        return (
            ranked.filter("_rank = 1")
            .withColumns(flags)
            .drop("_offered", "_rank", "_rival")
        )

    def _news(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        """Return the incoming rows that are inserts or updates, with updates flagged by ``_replaces``."""
        join_keys = self._arrangement.clustering
        record = struct(*self._arrangement.declared)
        matched = existing.join(
            broadcast(incoming.select(*join_keys, record.alias("_offered"))), join_keys
        )
        is_update = F.col("_offered") != record
        if version_cols := self.layout.version:
            is_update &= struct(
                *(f"_offered.{name}" for name in version_cols)
            ) >= struct(*version_cols)
        update_flags = matched.select(*join_keys, is_update.alias("_replaces"))
        return incoming.join(broadcast(update_flags), join_keys, "left").filter(
            coalesce("_replaces", lit(True))
        )

    def _crowded(self, files: Sequence[str]) -> set[str]:
        """Return the partitions of ``files`` that have too many files for their size and need compaction."""
        depth = len(self._arrangement.partitions)
        file_counts = Counter(
            "/".join(file.split("/")[-1 - depth : -1]) for file in files
        )
        candidates = {
            folder: count - _LOOSE_FILES
            for folder, count in file_counts.items()
            if count >= _LOOSE_FILES
        }
        return {
            folder
            for folder, excess in candidates.items()
            if excess >= (self.location / folder).size() // _FILE_BYTES
        }

    def _publish(
        self,
        rows: DataFrame,
        replacing: Sequence[str],
        appending: Sequence[str],
        compression: str = "snappy",
    ) -> None:
        """Stage ``rows``, then overwrite the partitions in ``replacing`` and append to those in ``appending``."""
        with (self.location / _STAGING_DIR).working_folder() as staging_dir:
            self._rewrite(rows, staging_dir, compression)
            if replacing:
                (staging_dir / _PROPERTIES_FILE).write_json(
                    {"folders": replacing, "compression": compression}
                )
                (staging_dir / _PROPERTIES_FILE).move_to(
                    staging_dir / _REPLACEMENT_MANIFEST
                )
                self._swap_in(staging_dir)
            for folder in appending:
                (staging_dir / folder).move_into(self.location / folder)

    def _swap_in(self, staging_dir: Location) -> None:
        manifest = (staging_dir / _REPLACEMENT_MANIFEST).read_json()
        self._rewrite(
            self._scan(staging_dir, manifest["folders"]),
            self.location,
            manifest["compression"],
        )
        (staging_dir / _SWAPPED).touch()

    def _interrupted_swap(self) -> Location | None:
        staging_dirs = (
            manifest.parent
            for manifest in self.location.glob(
                f"{_STAGING_DIR}/*/{_REPLACEMENT_MANIFEST}"
            )
        )
        return next(
            (
                staging_dir
                for staging_dir in staging_dirs
                if not (staging_dir / _SWAPPED).exists()
            ),
            None,
        )

    def _finish_interrupted_swap(self) -> None:
        if staging_dir := self._interrupted_swap():
            self._swap_in(staging_dir)

    def _rewrite(self, rows: DataFrame, target: Location, compression: str) -> None:
        """Write with capped input splits, as rows read directly from files have no shuffle to bound task size."""
        with overridden(self.spark, rewrite_settings(self.spark)):
            self._write(rows, target, compression)

    def _write(
        self, rows: DataFrame, target: Location, compression: str = "snappy"
    ) -> None:
        writer = (
            rows.select(self._arrangement.nothing.columns)
            .sortWithinPartitions(*self._arrangement.clustering)
            .write.mode("overwrite")
            .options(
                partitionOverwriteMode="dynamic",
                compression=compression,
                maxRecordsPerFile=_ROWS_PER_FILE,
            )
            .partitionBy(*self._arrangement.partitions)
        )
        with overridden(rows.sparkSession, WRITE_SETTINGS), self._key_errors():
            writer.parquet(target.path)

    def _scan(
        self, root: Location, folders: Collection[str] | None = None
    ) -> DataFrame:
        empty_df = self._arrangement.nothing
        reader = self.spark.read.schema(empty_df.schema)
        if folders is None:
            return reader.parquet(root.path)
        existing_paths = [
            folder.path for name in folders if (folder := root / name).exists()
        ]
        return (
            reader.option("basePath", root.path).parquet(*existing_paths)
            if existing_paths
            else empty_df
        )

    def _stored_rows(self, folders: Collection[str] | None = None) -> DataFrame:
        if not self.exists():
            raise self._not_created()
        rows = self._scan(self.location, folders)
        if staging_dir := self._interrupted_swap():
            staged = [
                name
                for name in (staging_dir / _REPLACEMENT_MANIFEST).read_json()["folders"]
                if folders is None or name in folders
            ]
            return rows.filter(~self._arrangement.folder.isin(staged)).unionByName(
                self._scan(staging_dir, staged)
            )
        return rows

    def _not_created(self) -> FileNotFoundError:
        return FileNotFoundError(f"No table has been created at {self.location.path}")


def _cast_to_string(name: str) -> Column:
    return F.col(name).cast("string")

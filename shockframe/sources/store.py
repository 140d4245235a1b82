"""Partitioned, file-based result tables with atomic commits.

Spark's overwrite mode deletes a directory before rewriting it, so a failure in between loses the
table. Here each write goes to a new directory, and a small commit file then maps each partition
to its directory. A merge rewrites only the affected partitions (copy-on-write) or, for frequent
streaming micro-batches, appends the changed rows as a delta (merge-on-read). A table supports one
writer at a time, and readers can finish on the snapshot they started with.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import StructField, StructType

from shockframe.columns import DATE, DAY_KEY
from shockframe.operators.skew import broadcast_if_small
from shockframe.operators.versions import keep_latest, split_by_key_overlap
from shockframe.sources import files
from shockframe.workspace import cached, override_session_conf

PARTITION_COLUMN = "part"
UNPARTITIONED = "0"
FORMAT_OPTIONS = {"parquet": {}, "csv": {"header": "true"}}
MAX_DELTAS = 32
RETAINED_VERSIONS = 32
# 100 years of monthly partitions. Beyond this limit, a task falls back to sorting its remaining rows by partition.
MAX_OPEN_FILES = 1200

# Table path -> {directory written by this process: version that added it}.
_written_by_process: defaultdict[str, dict[str, int]] = defaultdict(dict)


def partition_by_month(column: str) -> str:
    """Return a monthly partition expression for a date column, suited to data where mostly recent dates change."""
    return f"year({column}) * 100 + month({column})"


def partition_by_hash(column: str, num_buckets: int) -> str:
    """Return a partition expression that hashes ``column`` into a fixed number of buckets."""
    return f"pmod(xxhash64({column}), {num_buckets})"


@dataclass(frozen=True)
class _Commit:
    """A table snapshot; version 0 means not yet written. Folders and deltas are ``<write_dir>/part=<partition>``."""

    version: int = 0
    file_format: str = ""
    schema: Mapping = field(default_factory=dict)
    folders: Sequence[str] = ()
    notes: Mapping = field(default_factory=dict)
    keys: Sequence[str] = ()
    deltas: Sequence[str] = ()

    def where(self, predicate: Callable[[int], bool]) -> "_Commit":
        """Return this snapshot restricted to the partitions that match ``predicate``."""
        folders = [
            name for name in self.folders if predicate(_parse_partition_value(name))
        ]
        return replace(
            self,
            folders=folders,
            deltas=[
                name for name in self.deltas if predicate(_parse_partition_value(name))
            ],
        )


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


@dataclass(frozen=True)
class Table:
    """A versioned, file-based table. Reading requires only its ``path``.

    ``keys`` are the primary key and the sort order within files. ``partitioning`` is a SQL expression
    that maps each row to a low-cardinality integer partition. Writes may include ``notes``, small
    JSON metadata committed atomically with the rows. With ``deltas``, merges and upserts write
    only the changed rows, and a partition is compacted once it has ``MAX_DELTAS`` deltas.
    Disabling ``gather`` skips the rebalance before writing, which saves a shuffle but produces more files.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = DAY_KEY
    partitioning: str = partition_by_month(DATE)
    file_format: str = "parquet"
    deltas: bool = False
    gather: bool = True

    def exists(self) -> bool:
        return self._has_version(1)

    def notes(self) -> Mapping:
        """Return the commit metadata accumulated across merges, with later values taking precedence."""
        return self._current().notes

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes don't affect the result."""
        current = self._current()
        if not current.version:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        snapshot = current.where(
            lambda partition: partitions is None or partition in partitions
        )
        schema = StructType.fromJson(snapshot.schema)
        keys = list(snapshot.keys)

        def load(folders: Sequence[str], *extra_fields: StructField) -> DataFrame:
            reader = self.spark.read.format(snapshot.file_format).options(
                **FORMAT_OPTIONS[snapshot.file_format]
            )
            return reader.schema(StructType([*schema, *extra_fields])).load(
                [f"{self.path}/{name}" for name in folders]
            )

        if not snapshot.deltas:
            return load(snapshot.folders)
        delta_partitions = set(map(_parse_partition_value, snapshot.deltas))
        deltas_df = load(
            snapshot.deltas, *StructType.fromDDL("_stands boolean, _version int")
        )
        latest_df = (
            keep_latest(deltas_df, keys, ["_version"])
            .where("_stands")
            .select(*schema.names)
        )
        overlapping_df, disjoint_df = split_by_key_overlap(
            load(snapshot.where(delta_partitions.__contains__).folders), deltas_df, keys
        )
        unchanged_df = disjoint_df.unionByName(
            overlapping_df.join(deltas_df.select(*keys), keys, "left_anti")
        )
        return (
            load(snapshot.where(lambda part: part not in delta_partitions).folders)
            .unionByName(unchanged_df)
            .unionByName(latest_df)
        )

    def partitions(self) -> set[int]:
        """Return the partitions that have data files."""
        current = self._current()
        return set(map(_parse_partition_value, [*current.folders, *current.deltas]))

    def current_folders(self) -> list[str]:
        """Return the current snapshot's directories for external tools. All other ``part=`` directories are superseded."""
        current = self._current()
        if current.deltas:
            raise ValueError(f"The table at {self.path} has deltas; compact it first")
        return [f"{self.path}/{name}" for name in current.folders]

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of ``rows``."""
        return {
            row[0] for row in rows.selectExpr(self.partitioning).distinct().collect()
        }

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows across tasks, coalescing small partitions and splitting large ones."""
        if not self.gather:
            return rows
        return (
            rows.withColumn(PARTITION_COLUMN, expr(self.partitioning))
            .hint("rebalance", PARTITION_COLUMN)
            .drop(PARTITION_COLUMN)
        )

    def replace(
        self, rows: DataFrame, notes: Mapping | None = None, arranged: bool = False
    ) -> None:
        """Overwrite the table with ``rows``. Set ``arranged`` to skip the shuffle if they are already rebalanced."""
        self._add(
            rows if arranged else self.arrange(rows),
            _Commit(self._current().version, notes=notes or {}),
        )

    def replace_in_order(self, rows: DataFrame, notes: Mapping | None = None) -> None:
        """Overwrite the table with ``rows``, which must already be sorted by key within each task.

        This avoids both the shuffle and the sort: each task keeps one file open per output partition.
        """
        with override_session_conf(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
        ):
            self._add(
                rows, _Commit(self._current().version, notes=notes or {}), in_order=True
            )

    def replace_partitions(
        self,
        partitions: Collection[int],
        rows: DataFrame,
        notes: Mapping | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, leaving the other partitions unchanged."""
        current = self._current()
        base_commit = replace(
            current.where(lambda part: part not in partitions),
            notes={**current.notes, **(notes or {})},
        )
        self._add(rows if arranged else self.arrange(rows), base_commit)

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: Mapping | None = None,
    ) -> None:
        """Write ``merge_fn(existing_df, incoming_df)``, which must return one row per key and handle keys independently.

        Existing rows with no matching incoming key may be retained without passing through ``merge_fn``.
        """
        if not self.exists():
            self.replace(merge_fn(incoming_df.limit(0), incoming_df), notes)
            return
        with cached(incoming_df):
            leading_key = col(self.keys[0])
            stats_df = incoming_df.agg(
                collect_set(expr(self.partitioning)),
                F.min(leading_key),
                F.max(leading_key),
            )
            affected_partitions, min_key, max_key = stats_df.first()
            if not affected_partitions and not notes:
                return
            existing_df = self.read(affected_partitions)
            if not self.deltas:
                overlapping_df, disjoint_df = split_by_key_overlap(
                    existing_df, incoming_df, self.keys
                )
                merged_df = self.arrange(
                    merge_fn(overlapping_df, incoming_df)
                ).unionByName(disjoint_df)
                self.replace_partitions(
                    affected_partitions, merged_df, notes, arranged=True
                )
                return
            # Files are sorted by key, so this filter skips most of the data when the batch has a narrow key range.
            in_range_df = existing_df.where(leading_key.between(min_key, max_key))
            matched_df = in_range_df.join(
                broadcast_if_small(incoming_df.select(*self.keys)),
                list(self.keys),
                "left_semi",
            )
            self._append(merge_fn(matched_df, incoming_df), lit(True), notes)

    def upsert(self, rows: DataFrame, keep: Column | None = None) -> None:
        """Insert or update ``rows`` by key. Rows that don't satisfy ``keep`` are deleted instead."""
        keep_condition = lit(True) if keep is None else keep

        def apply_changes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return incoming_df.where(keep_condition).unionByName(
                existing_df.join(incoming_df, list(self.keys), "left_anti")
            )

        if self.deltas and self.exists():
            self._append(rows, keep_condition)
        else:
            self.merge(rows, apply_changes)

    def compact(self, min_deltas: int = 1) -> None:
        """Compact partitions with at least ``min_deltas`` deltas and vacuum files left by earlier compactions."""
        delta_counts = Counter(map(_parse_partition_value, self._current().deltas))
        if partitions_to_compact := [
            partition
            for partition, count in delta_counts.items()
            if count >= min_deltas
        ]:
            self.replace_partitions(
                partitions_to_compact, self.read(partitions_to_compact)
            )
            self.remove_superseded(RETAINED_VERSIONS)

    def remove_superseded(self, retained_versions: int) -> None:
        """Delete directories written by this process and superseded at least ``retained_versions`` versions ago."""
        oldest_retained = self._commit(
            max(self._current().version - retained_versions, 0)
        )
        written_folders = _written_by_process[self.path]
        referenced = {*oldest_retained.folders, *oldest_retained.deltas}
        for folder in [
            name
            for name, version in written_folders.items()
            if version <= oldest_retained.version and name not in referenced
        ]:
            files.remove_folder(self.spark, f"{self.path}/{folder}")
            del written_folders[folder]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:09d}.json"

    def _has_version(self, version: int) -> bool:
        return files.exists(self.spark, self._commit_path(version))

    def _current(self) -> _Commit:
        """Return the latest commit. Versions are contiguous, so binary search avoids listing a long commit log."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda version: not self._has_version(version),
        )
        return self._commit(latest_version)

    def _commit(self, version: int) -> _Commit:
        return (
            _Commit(
                **json.loads(files.read_bytes(self.spark, self._commit_path(version)))
            )
            if version
            else _Commit()
        )

    def _add(
        self, rows: DataFrame, base_commit: _Commit, in_order: bool = False
    ) -> None:
        """Write and commit ``rows`` as the version after ``base_commit``, retaining its directories and metadata."""
        new_folders = self._write(rows, base_commit.version + 1, in_order)
        if conflicts := set(map(_parse_partition_value, new_folders)).intersection(
            map(_parse_partition_value, [*base_commit.folders, *base_commit.deltas])
        ):
            raise ValueError(
                f"Rows fall in partitions that are not being replaced: {sorted(conflicts)}"
            )
        table_metadata = {
            "file_format": self.file_format,
            "schema": rows.schema.jsonValue(),
            "keys": list(self.keys),
        }
        self._publish(
            replace(
                base_commit,
                folders=[*base_commit.folders, *new_folders],
                **table_metadata,
            )
        )

    def _append(
        self, rows: DataFrame, keep_condition: Column, notes: Mapping | None = None
    ) -> None:
        """Commit ``rows`` as a delta. Rows where ``keep_condition`` isn't true become tombstones for their keys."""
        current = self._current()
        metadata_columns = (
            keep_condition.alias("_stands"),
            lit(current.version + 1).alias("_version"),
        )
        delta_df = rows.select(
            *StructType.fromJson(current.schema).names, *metadata_columns
        )
        deltas = [
            *current.deltas,
            *self._write(self.arrange(delta_df), current.version + 1),
        ]
        self._publish(
            replace(
                current,
                deltas=deltas,
                keys=list(self.keys),
                notes={**current.notes, **(notes or {})},
            )
        )
        self.compact(MAX_DELTAS)

    def _write(
        self, rows: DataFrame, version: int, in_order: bool = False
    ) -> list[str]:
        """Write ``rows`` to new directories, one per partition, and return their relative paths."""
        write_dir = f"v{version}-{uuid.uuid4().hex[:8]}"
        with_partition_df = rows.withColumn(PARTITION_COLUMN, expr(self.partitioning))
        sorted_df = (
            with_partition_df
            if in_order
            else with_partition_df.sortWithinPartitions(PARTITION_COLUMN, *self.keys)
        )
        writer = sorted_df.write.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        writer.partitionBy(PARTITION_COLUMN).save(f"{self.path}/{write_dir}")
        names = files.list_names(self.spark, f"{self.path}/{write_dir}")
        folders = [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]
        _written_by_process[self.path].update(dict.fromkeys(folders, version))
        return folders

    def _publish(self, snapshot: _Commit) -> None:
        """Commit ``snapshot`` with its version incremented by one."""
        commit = replace(snapshot, version=snapshot.version + 1)
        files.create_file_atomically(
            self.spark,
            self._commit_path(commit.version),
            json.dumps(asdict(commit)).encode(),
        )

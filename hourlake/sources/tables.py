"""Versioned tables with atomic commits, so a failed job never exposes a partial write.

Spark's overwrite deletes the old files before the new ones are complete, and it can't replace a
directory that the same query reads. So every write here is a plain ``DataFrame.write`` to a new
directory, which is then committed by creating a small manifest that lists the table's paths::

    data/<write>/day=2024-01-15/    data files, partitioned by day
    logs/<name>/<write>/            side outputs, such as quarantined rows
    versions/0000000007.json        manifest: current paths, partition statistics and job notes

Until the manifest exists, readers see the previous version. Logs and notes (key-value metadata,
such as a watermark) are committed with the data, so a restarted job knows exactly what is done.
Nothing is ever deleted; ``retired_paths`` tells a retention policy what it may remove.

A table supports a single writer. If two jobs do write concurrently, the second to commit fails
because its manifest already exists, rather than overwriting the first job's changes.
"""

import copy
import json
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import call_function, col, count_if, lit
from pyspark.sql.types import StructType

from hourlake.operators.merge import ACTION, INSERT, UPDATE, UpdateRule, upsert
from hourlake.operators.parts import PARTITION_COLUMN, Parts, is_crowd
from hourlake.sources import catalog, files
from hourlake.sources.layouts import UNDATED, TableLayout, strip_bucket_suffix
from hourlake.sources.splits import read_with_small_splits

_DAY_COLUMN = "day"

# approx_top_k gives exact row counts for up to this many partitions in one write.
_TALLIED_FOLDERS = 100_000

Logs = Mapping[str, DataFrame] | None
Notes = Mapping[str, str | int] | None

# Maps each path to [row count, upper bound on the row count of any single city].
_PartitionStats = dict[str, list[int]]


class MissingTableError(LookupError):
    """No version has been committed at the table's location."""


@dataclass(frozen=True)
class MergeCounts:
    """The number of rows inserted and updated by a merge."""

    inserted: int = 0
    updated: int = 0


@dataclass(frozen=True)
class _TableVersion:
    schema: dict
    buckets: int = 1
    number: int = 0
    rows: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    logs: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    sizes: _PartitionStats = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        return [path for paths in self.folders.values() for path in paths]

    def recorded(self, name: str) -> tuple[int, int] | None:
        """Return a partition's row count and per-city bound, or None if any path lacks stats."""
        if not all(path in self.sizes for path in self.folders[name]):
            return None
        row_counts, city_bounds = zip(
            *(self.sizes[path] for path in self.folders[name])
        )
        return sum(row_counts), sum(city_bounds)


class Table:
    """A versioned table at ``location``, also registered in the catalog if ``name`` is given.

    A new table splits each day into ``buckets`` partitions, so that updating a few keys rewrites
    only their buckets. Methods that take days also accept individual bucket partitions. If the
    catalog name belongs to another object, it is rejected before any row is written.

    A write given ``parts`` sized for all its rows records per-partition statistics, so that later
    jobs don't have to count the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: TableLayout,
        name: str | None = None,
        buckets: int = 1,
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.layout = layout
        self.name = name
        self._seen = _TableVersion(layout.schema.jsonValue(), buckets)
        self._pinned = False

    def pinned(self) -> "Table":
        """Return a handle pinned to the current snapshot, for read-modify-write jobs.

        It sees no later writes but its own, and fails to commit after another writer has.
        """
        self._current()
        handle = copy.copy(self)
        handle._pinned = True
        return handle

    def publication(self) -> int:
        """Return the current version number, which equals the number of commits."""
        if self._pinned:
            return self._seen.number
        cached_number = self._seen.number
        manifest_exists = files.exists(self.spark, self._list(cached_number))
        if manifest_exists and not files.exists(
            self.spark, self._list(cached_number + 1)
        ):
            return cached_number
        names = files.list_dir(self.spark, self._path("versions"))
        return max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.publication() > 0

    def ensure(self) -> None:
        """Create the table and its namespace if missing. Existing rows are unchanged."""
        version = self._writable()
        if not version.number:
            self._publish(version)

    def read(self, days: Iterable | None = None) -> DataFrame:
        """Read all rows, or only the partitions for ``days`` plus the undated partition."""
        return self._read(self._existing(), days)

    def read_after(self, publication: int) -> DataFrame:
        """Read only the files written after version ``publication``, plus any attached files."""
        version = self._existing()
        start_prefix = f"data/{publication + 1:010d}"
        paths = [path for path in version.paths if not "data/" < path < start_prefix]
        return self._load(
            paths, StructType.fromJson(version.schema), self.layout.format
        )

    def count(self) -> int:
        """Return the row count from the manifest, or 0 if the table does not exist."""
        return self._current().rows

    def buckets(self) -> int:
        """Return the number of buckets per day."""
        return self._current().buckets

    def folder_name(self) -> Column:
        """Return the expression that computes a row's partition in this table."""
        return self.layout.folder_name(self.buckets())

    def folders(self) -> list[str]:
        """Return the current data directories, for tools that read the files directly."""
        return [self._path(path) for path in self._existing().paths]

    def days(self, first: date | None = None, last: date | None = None) -> list[str]:
        """Return the sorted partitions from ``first`` to ``last``. Both bounds are optional."""
        low = str(first or date.min)
        high = str(last or date.max)
        return sorted(
            day
            for day in self._existing().folders
            if low <= strip_bucket_suffix(day) <= high
        )

    def days_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partitions of ``rows``. Their number is bounded by the calendar."""
        return sorted(
            day for (day,) in rows.select(self.folder_name()).distinct().collect()
        )

    def parts(self, days: Iterable) -> Parts:
        """Return the partitioning plan for the rows of ``read(days)``.

        A partition is scanned only if it has no recorded statistics or may contain a skewed city.
        """
        version = self._existing()
        row_counts = Counter()
        city_bounds = Counter()
        to_scan = []
        for name in _select_partitions(version, days):
            row_count, city_bound = version.recorded(name) or (None, None)
            if row_count is None or is_crowd(city_bound):
                to_scan.append(name)
            else:
                row_counts[name], city_bounds[name] = row_count, city_bound
        plan = Parts(self.folder_name(), row_counts, city_bounds, crowded=False)
        return plan.including(self._open(version, to_scan)) if to_scan else plan

    def log(self, name: str, schema: StructType | str) -> DataFrame:
        """Read all rows committed to the log ``name``."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self._load(self._current().logs.get(name, []), schema, "parquet")

    def note(self, name: str, default: str | int | None = None) -> str | int | None:
        """Return the latest committed value of the note ``name``."""
        return self._current().notes.get(name, default)

    def annotate(self, notes: Notes = None, logs: Logs = None) -> None:
        """Commit notes or logs without changing the table's rows."""
        self._publish(self._writable(), logs, notes)

    def attach(self, path: str) -> int:
        """Add existing files to the table as read-only data and return their row count."""
        version = self._writable()
        paths = [files.qualify_path(self.spark, path)]
        count = self._load(paths, self.layout.schema, self.layout.format).count()
        partitions = _merge_list_dicts(version.folders, {UNDATED: paths})
        self._publish(version, folders=partitions, rows=version.rows + count)
        return count

    def append(
        self,
        rows: DataFrame,
        logs: Logs = None,
        notes: Notes = None,
        parts: Parts | None = None,
    ) -> int:
        """Append ``rows`` without deduplicating and return the number written.

        With no rows, logs or notes, nothing is committed, not even an empty table.
        """
        version = self._writable()
        self._check_columns(version)
        added, counts, stats = self._write(version, rows, self.layout, parts=parts)
        if added or logs or notes:
            partitions = _merge_list_dicts(version.folders, added)
            total = version.rows + counts["rows"]
            self._publish(version, logs, notes, stats, folders=partitions, rows=total)
        return counts["rows"]

    def replace(
        self,
        rows: DataFrame,
        logs: Logs = None,
        notes: Notes = None,
        unless_empty: bool = False,
    ) -> int:
        """Overwrite the table, including its schema, with ``rows`` and return the row count."""
        version = self._writable()
        added, counts, _ = self._write(version, rows, self.layout)
        if added or not unless_empty:
            schema = self.layout.schema.jsonValue()
            self._publish(
                version, logs, notes, schema=schema, folders=added, rows=counts["rows"]
            )
        return counts["rows"]

    def replace_days(
        self,
        days: Sequence,
        rows: DataFrame,
        logs: Logs = None,
        notes: Notes = None,
        parts: Parts | None = None,
    ) -> int:
        """Overwrite the partitions of ``read(days)`` with ``rows``; return the number written."""
        return self._swap(self._writable(), days, rows, logs, notes, parts)["rows"]

    def merge(
        self,
        source: DataFrame,
        keys: Sequence[str],
        update_if: UpdateRule | None = None,
        notes: Notes = None,
        days: Sequence | None = None,
        parts: Parts | None = None,
    ) -> MergeCounts:
        """Upsert ``source`` into the existing table. ``keys`` must determine a row's partition.

        Only the ``days`` affected by the source are read and rewritten. Pass them if that is
        cheaper than computing them from the source. If the source was repartitioned with
        ``parts``, the target rows are co-partitioned with it, which avoids another shuffle.
        """
        self._existing()
        version = self._writable()
        days = self.days_of(source) if days is None else days
        if not days:
            if notes:
                self._publish(version, notes=notes)
            return MergeCounts()
        target = self._read(version, days)
        merged = upsert(
            parts.deal(target) if parts else target, source, keys, update_if
        )
        count_conditions = {
            "inserted": col(ACTION) == INSERT,
            "updated": col(ACTION) == UPDATE,
        }
        counts = self._swap(
            version, days, merged, None, notes, parts, **count_conditions
        )
        return MergeCounts(counts["inserted"], counts["updated"])

    def retired_paths(self) -> list[str]:
        """Return superseded or uncommitted directories, and the manifests of earlier versions.

        A running job's output is still uncommitted, so only delete these while no job is running.
        """
        version = self._existing()
        log_paths = (path for paths in version.logs.values() for path in paths)
        live_paths = {
            *map(self._path, [*version.paths, *log_paths]),
            self._list(version.number),
        }
        obsolete = []
        for subdir, depth in (("data", 2), ("logs", 3), ("versions", 1)):
            candidates = [self._path(subdir)]
            for _ in range(depth):
                candidates = [
                    f"{parent}/{name}"
                    for parent in candidates
                    for name in files.list_dir(self.spark, parent)
                ]
            obsolete += [
                path
                for path in candidates
                if path not in live_paths and "_SUCCESS" not in path
            ]
        return obsolete

    def _path(self, path: str) -> str:
        return path if ":/" in path else f"{self.location}/{path}"

    def _list(self, publication: int) -> str:
        return self._path(f"versions/{publication:010d}.json")

    def _current(self) -> _TableVersion:
        number = self.publication()
        if number != self._seen.number:
            self._seen = _TableVersion(
                **json.loads(files.read_text(self.spark, self._list(number)))
            )
        return self._seen

    def _existing(self) -> _TableVersion:
        version = self._current()
        if not version.number:
            raise MissingTableError(f"there is no table at {self.location}")
        return version

    def _writable(self) -> _TableVersion:
        """Return the current version after checking that this table owns the location and name."""
        version = self._current()
        entries = [] if version.number else files.list_dir(self.spark, self.location)
        if any(name.endswith(".parquet") or "=" in name for name in entries):
            raise FileExistsError(
                f"{self.location} holds other data; attach it to a new table"
            )
        if self.name:
            catalog_version = catalog.get_registered_version(
                self.spark, self.name, self.location
            )
            if version.number and catalog_version != version.number:
                self._register(version, None)
        return version

    def _check_columns(self, version: _TableVersion) -> None:
        if version.schema != self.layout.schema.jsonValue():
            raise TypeError(
                f"the table at {self.location} has other columns; replace it instead"
            )

    def _read(self, version: _TableVersion, days: Iterable | None) -> DataFrame:
        partitions = (
            version.folders if days is None else _select_partitions(version, days)
        )
        return self._open(version, partitions)

    def _open(self, version: _TableVersion, partitions: Iterable[str]) -> DataFrame:
        paths = [path for name in partitions for path in version.folders[name]]
        return self._load(
            paths, StructType.fromJson(version.schema), self.layout.format
        )

    def _count(self, version: _TableVersion, days: Iterable) -> int:
        stats = {
            name: version.recorded(name) for name in _select_partitions(version, days)
        }
        to_scan = [name for name, recorded in stats.items() if not recorded]
        recorded_count = sum(row_count for row_count, _ in filter(None, stats.values()))
        return recorded_count + (self._open(version, to_scan).count() if to_scan else 0)

    def _load(
        self, folders: list[str], schema: StructType, file_format: str
    ) -> DataFrame:
        if not folders:
            return self.spark.range(0).limit(0).select().to(schema)
        paths = [files.escape_glob(self._path(folder)) for folder in folders]
        return read_with_small_splits(
            self.spark,
            lambda spark: spark.read.schema(schema).format(file_format).load(paths),
        )

    def _swap(
        self,
        version: _TableVersion,
        days: Sequence,
        rows: DataFrame,
        logs: Logs,
        notes: Notes,
        parts: Parts | None,
        **count_conditions: Column,
    ) -> dict[str, int]:
        self._check_columns(version)
        added, counts, stats = self._write(
            version, rows, self.layout, parts=parts, **count_conditions
        )
        row_delta = counts.get("inserted")
        if row_delta is None:
            row_delta = counts["rows"] - self._count(version, days)
        replaced = set(_select_partitions(version, days))
        retained = {
            day: paths for day, paths in version.folders.items() if day not in replaced
        }
        partitions = _merge_list_dicts(retained, added)
        self._publish(
            version,
            logs,
            notes,
            stats,
            folders=partitions,
            rows=version.rows + row_delta,
        )
        return counts

    def _write(
        self,
        version: _TableVersion,
        rows: DataFrame,
        layout: TableLayout,
        subdir: str = "data",
        parts: Parts | None = None,
        **count_conditions: Column,
    ) -> tuple[dict[str, list[str]], dict[str, int], _PartitionStats]:
        """Write to a new directory; return its partition paths, observed counts and statistics."""
        output_dir = f"{subdir}/{version.number + 1:010d}-{uuid.uuid4().hex}"
        output_df = layout.checked(rows).withColumn(
            _DAY_COLUMN, layout.folder_name(version.buckets)
        )
        if layout.day and PARTITION_COLUMN not in rows.columns:
            # Rebalance to avoid small files while still splitting days too large for one task.
            output_df = output_df.hint("rebalance", _DAY_COLUMN)
        count_conditions = {"rows": lit(True)} | count_conditions
        metrics = [
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
        if parts:
            max_items = lit(_TALLIED_FOLDERS)
            metrics.append(
                call_function(
                    "approx_top_k", col(_DAY_COLUMN), max_items, max_items
                ).alias(_DAY_COLUMN)
            )
        observation = Observation()
        (
            output_df.observe(observation, *metrics)
            .select(*layout.schema.names, _DAY_COLUMN)
            .write.format(layout.format)
            .options(**layout.options)
            .partitionBy(_DAY_COLUMN)
            .save(self._path(output_dir))
        )
        partition_dirs = [
            name
            for name in files.list_dir(self.spark, self._path(output_dir))
            if "=" in name
        ]
        counts = dict.fromkeys(count_conditions, 0) | observation.get
        if counts["rows"] and not partition_dirs:
            raise OSError(f"the rows written to {self._path(output_dir)} are not there")
        paths = {
            name.partition("=")[2]: f"{output_dir}/{name}" for name in partition_dirs
        }
        partition_counts = counts.pop(_DAY_COLUMN, [])
        stats = {}
        if len(paths) <= _TALLIED_FOLDERS:
            for name, row_count in partition_counts:
                stats[paths[name]] = [
                    row_count,
                    min(row_count, parts.peaks.get(name, row_count)),
                ]
        return {name: [path] for name, path in paths.items()}, counts, stats

    def _publish(
        self,
        previous: _TableVersion,
        logs: Logs = None,
        notes: Notes = None,
        sizes: _PartitionStats | None = None,
        **changes: object,
    ) -> None:
        log_paths = {}
        for name, log_df in (logs or {}).items():
            added, _, _ = self._write(
                previous, log_df, TableLayout(log_df.schema), f"logs/{name}"
            )
            log_paths[name] = added.get(UNDATED, [])
        version = replace(
            previous,
            number=previous.number + 1,
            logs=_merge_list_dicts(previous.logs, log_paths),
            notes=previous.notes | dict(notes or {}),
            **changes,
        )
        sizes = previous.sizes | (sizes or {})
        version = replace(
            version,
            sizes={path: sizes[path] for path in version.paths if path in sizes},
        )
        files.create_text(
            self.spark, self._list(version.number), json.dumps(asdict(version))
        )
        self._seen = version
        schema_unchanged = previous.number and previous.schema == version.schema
        self._register(version, previous.paths if schema_unchanged else None)

    def _register(
        self, version: _TableVersion, registered_paths: list[str] | None
    ) -> None:
        if self.name:
            snapshot = (
                StructType.fromJson(version.schema),
                version.number,
                version.paths,
            )
            catalog.sync_catalog_table(
                self.spark, self.name, self.location, *snapshot, registered_paths
            )


def _select_partitions(version: _TableVersion, days: Iterable) -> list[str]:
    requested = {*map(str, days), UNDATED}
    return [
        name
        for name in version.folders
        if name in requested or strip_bucket_suffix(name) in requested
    ]


def _merge_list_dicts(
    first: dict[str, list[str]], second: dict[str, list[str]]
) -> dict[str, list[str]]:
    return {
        key: first.get(key, []) + second.get(key, []) for key in sorted(first | second)
    }

"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes before it writes, and appending exposes partial loads, so
neither is safe if a job fails. Here a job writes its rows to a new directory, a *segment*, and then
publishes a small numbered manifest that lists the segments making up the table::

    facts/data/<segment>/part-*.parquet
    facts/versions/0000000007.json

A load writes only its own rows, and updates are copy-on-write: the affected files are marked as
retired, and their remaining rows are copied to a new segment. Files are never deleted;
``unused_folders`` lists the directories a retention job can remove.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial, reduce
from itertools import compress
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, sha1, substring_index

from farehouse.runtime import (
    broadcast_if_within_limit,
    run_concurrently,
    materialize_and_measure,
    size_in_bytes,
)
from farehouse.schemas import INT, LONG, TableSpec
from farehouse.sources.clustered import (
    MONTH_COLUMN,
    SMALL_PAGE_OPTIONS,
    Layout,
    month_number,
)
from farehouse.sources.filesystem import FileSystem, escape_glob

log = logging.getLogger(__name__)

SMALL_SEGMENT_BYTES = 1 << 30

RowFilter = Callable[[DataFrame], DataFrame]


class ConcurrentModificationError(RuntimeError):
    """Another job replaced the same segments first. The failed commit leaves the table unchanged."""


@dataclass(frozen=True)
class Segment:
    """An immutable directory of Parquet files.

    ``load`` identifies the run that loaded its rows, if any, and ``stage`` the pipeline stage that run reached.
    An ``attached`` segment is external to the table directory and has an absolute path. Files listed in
    ``retired`` are logically deleted.
    """

    path: str
    load: str | None = None
    stage: str | None = None
    attached: bool = False
    retired: tuple[str, ...] = ()


class Change(NamedTuple):
    """An uncommitted change: the written segments to add and the segments they replace."""

    add: Sequence[Segment] = ()
    remove: Sequence[Segment] = ()


class _Version(NamedTuple):
    number: int = 0
    segments: Sequence[Segment] = ()
    layout: Layout | None = None


class Table:
    """The table defined by ``spec`` under ``root``. ``on_change`` is called with its name after each commit."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        on_change: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.location = f"{root.rstrip('/')}/{spec.name}"
        self._files = FileSystem(spark, self.location)
        self._on_change = on_change
        self._last_read = _Version()

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the latest version number, or 0 if the table doesn't exist."""
        version = self._last_read.number
        if version == 0:
            names = self._files.names_in(f"{self.location}/versions")
            return max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        # Probe forward from the cached version: a stream publishes too many to list on every micro-batch.
        while self._files.exists(self._version_path(version + 1)):
            version += 1
        return version

    def segments(self, load: str | None = None) -> list[Segment]:
        """Return the current segments, optionally filtered by ``load``."""
        return [
            segment
            for segment in self._current().segments
            if load in (None, segment.load)
        ]

    def paths(self) -> list[str]:
        """Return the current data paths, for tools that read Parquet directly."""
        return [
            path
            for segment in self.segments()
            for path in (
                self._live_files(segment)
                if segment.retired
                else [self._full_path(segment)]
            )
        ]

    def unused_folders(self) -> list[str]:
        """List directories from earlier versions and interrupted jobs that the current version doesn't reference."""
        used = {segment.path for segment in self.segments() if not segment.attached}
        parents = {path.rpartition("/")[0] for path in used} | {"data"}
        paths = [
            f"{parent}/{name}"
            for parent in parents
            for name in self._files.names_in(f"{self.location}/{parent}")
        ]
        unused = sorted(set(paths) - used - parents)
        return [
            f"{self.location}/{path}"
            for path in unused
            if not path.endswith("/_SUCCESS")
        ]

    def read(self, load: str | None = None) -> DataFrame:
        """Read a snapshot of the table, or of one load. Later commits don't affect the result."""
        return self.scan(self.segments(load))

    def in_months(self, start: date, end: date) -> DataFrame:
        """Read the rows from the month of ``start`` through the month of ``end``. The table must be clustered."""
        current = self._current()
        if current.layout is None:
            raise ValueError(f"{self.location} has not been laid out for lookups.")
        month_range = month_number(start), month_number(end)
        # Parquet statistics on the month column enable data skipping. Files attached after clustering lack it.
        pruning_filter = col(MONTH_COLUMN).between(*month_range) | isnull(MONTH_COLUMN)
        dfs = [
            df.filter(pruning_filter).select(*self.spec.columns)
            for df, _, _ in self._open(current.segments)
        ]
        return reduce(DataFrame.union, dfs or [self.scan([])]).filter(
            current.layout.month().between(*month_range)
        )

    def scan(self, segments: Sequence[Segment], with_origin: bool = False) -> DataFrame:
        """Read ``segments``, optionally adding each row's source segment (``origin``) and file (``origin_file``)."""
        if not segments:
            nulls = [
                f"CAST(NULL AS {sql_type}) AS `{name}`"
                for name, sql_type in self._declared_columns().items()
            ]
            return self.spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")
        scans = self._open(segments)
        dfs = [
            df.select(*self.spec.columns, *(origin_cols if with_origin else ()))
            for df, *origin_cols in scans
        ]
        return reduce(DataFrame.union, dfs)

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame] | None:
        """Return the rows added and the rows removed since ``version``.

        Returns None if the caller should fall back to a full read: no segment of that version remains,
        or a removed segment has been physically deleted.
        """
        previous = self._read_version(version).segments
        added = {segment.path: segment for segment in self.segments()}
        retained = [
            old
            for old in previous
            if old.path in added and set(old.retired) <= set(added[old.path].retired)
        ]
        retired = {
            old: sorted(set(added.pop(old.path).retired) - set(old.retired))
            for old in retained
        }
        removed = [old for old in previous if old not in retired]
        if not retained or not all(
            self._files.exists(self._full_path(old))
            for old in removed
            if not old.attached
        ):
            return None
        removed_df = self.scan(removed)
        if newly_retired := {old: files for old, files in retired.items() if files}:
            removed_df = removed_df.union(
                self._scan_files(newly_retired).select(*self.spec.columns)
            )
        return self.scan(list(added.values())), removed_df

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self._publish(_Version(1))

    def attach(self, path: str, load: str | None = None) -> None:
        """Register external Parquet data as a read-only segment without copying it. No-op if already attached."""
        fs = FileSystem(self.spark, path)
        if not fs.exists(path):
            raise FileNotFoundError(path)
        path = fs.absolute(path)
        if all(segment.path != path for segment in self.segments()):
            self.commit(add=[Segment(path, load, attached=True)])

    def write(
        self, df: DataFrame, load: str | None = None, stage: str | None = None
    ) -> Segment:
        """Write ``df`` as a new segment, resolving columns by name. It isn't visible to readers until committed."""
        if missing := set(self.spec.columns) - set(df.columns):
            raise ValueError(
                f"Rows for {self.spec.name} lack the columns {sorted(missing)}."
            )
        segment = Segment(f"data/{uuid.uuid4().hex}", load, stage)
        _write_parquet(
            df.to(self.spec.schema), self._full_path(segment), self._current().layout
        )
        return segment

    def write_parts(
        self, df: DataFrame, partition_col: Column, layout: Layout | None = None
    ) -> dict[str, Segment]:
        """Write one segment per value of ``partition_col`` in a single job. Values must be ASCII alphanumeric."""
        folder = f"data/{uuid.uuid4().hex}"
        output_df = df.withColumn("part", partition_col).to(
            self.spec.schema.add("part", "string")
        )
        _write_parquet(
            output_df,
            f"{self.location}/{folder}",
            layout or self._current().layout,
            "part",
        )
        names = [
            name
            for name in self._files.names_in(f"{self.location}/{folder}")
            if name.startswith("part=")
        ]
        return {
            name.removeprefix("part="): Segment(f"{folder}/{name}") for name in names
        }

    def commit(
        self,
        add: Sequence[Segment] = (),
        remove: Sequence[Segment] = (),
        layout: Layout | None = None,
    ) -> None:
        """Publish a version that replaces ``remove`` with ``add`` and optionally sets a new ``layout``."""
        if not (add or remove or layout):
            return
        current, removed = self._current(), set(remove)
        if not removed.issubset(current.segments):
            raise ConcurrentModificationError(
                f"{self.location} was changed by another job."
            )
        segments = [
            *(segment for segment in current.segments if segment not in removed),
            *add,
        ]
        self._publish(_Version(current.number + 1, segments, layout or current.layout))
        log.info("Published version %d of %s", current.number + 1, self.location)
        if self._on_change:
            self._on_change(self.spec.name)

    def lay_out(self, layout: Layout) -> None:
        """Cluster the existing rows and all later writes by ``layout``. No-op if the layout is unchanged.

        Each later load is sorted independently, so it costs one shuffle of its own rows and none of historical data.
        """
        current = self._current()
        if layout != current.layout:
            copies = self._copies(
                self.scan(current.segments, with_origin=True), current.segments, layout
            )
            # An empty load produces no copy, so keep its segment to preserve the load in the manifest.
            copied_loads = {segment.load for segment in copies}
            self.commit(
                copies,
                [
                    segment
                    for segment in current.segments
                    if segment.load in copied_loads
                ],
                layout,
            )

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append ``df`` to the table."""
        self.commit(add=[self.write(df, load)])

    def replace_load(self, df: DataFrame, load: str, stage: str | None = None) -> None:
        """Replace any rows previously written by ``load`` with ``df``, making replays idempotent."""
        existing = self.segments(load)
        self.commit(add=[self.write(df, load, stage)], remove=existing)

    def overwrite(self, df: DataFrame, load: str | None = None) -> None:
        """Replace the table's contents. ``df`` may be derived from the table itself."""
        existing = self.segments()
        self.commit(add=[self.write(df, load)], remove=existing)

    def merge(
        self,
        df: DataFrame,
        load: str | None = None,
        delete_keys: DataFrame | None = None,
    ) -> Segment:
        """Upsert ``df`` by key and delete ``delete_keys`` in one atomic commit.

        Returns the segment containing the upserted rows.
        """
        existing = self.segments()
        new_segment = self.write(df, load)
        keys_df = self.scan([new_segment]).select(*self.spec.key)
        if delete_keys is not None:
            keys_df = keys_df.unionByName(delete_keys.select(*self.spec.key))
        change = self.without_matches(existing, keys_df)
        self.commit([*change.add, new_segment], change.remove)
        return new_segment

    def delete_where(self, condition: Column) -> None:
        """Delete the rows for which ``condition`` is true."""
        self.commit(*self._without_rows(self.segments(), condition))

    def delete_keys(self, keys_df: DataFrame) -> None:
        """Delete the rows whose key is in ``keys_df``."""
        self.commit(
            *self.without_matches(self.segments(), keys_df.select(*self.spec.key))
        )

    def compact(self, keep_loads: Collection[str] | None = None) -> None:
        """Compact small segments, such as streaming output, into one per stage with rebalanced file sizes.

        Compacted rows lose their load ID, so ``keep_loads`` are excluded. This defaults to the latest load,
        which a stream may replay.
        """
        current = self.segments()
        if keep_loads is None:
            keep_loads = [
                segment.load for segment in current if segment.load is not None
            ][-1:]
        eligible = [
            segment
            for segment in current
            if not segment.attached and segment.load not in keep_loads
        ]
        small = [
            segment
            for segment in eligible
            if self._files.size(self._full_path(segment)) < SMALL_SEGMENT_BYTES
        ]
        for stage in {segment.stage for segment in small}:
            if (
                len(group := [segment for segment in small if segment.stage == stage])
                > 1
            ):
                self.commit(
                    add=[self.write(self.scan(group).hint("rebalance"), stage=stage)],
                    remove=group,
                )

    def without_load(self, load: str, condition: Column) -> Change:
        """Return an uncommitted change that deletes a load.

        The load's own segments are dropped. Only segments without a load ID are scanned for ``condition``.
        """
        current = self.segments()
        change = self._without_rows(
            [segment for segment in current if segment.load is None], condition
        )
        return Change(
            change.add,
            [*change.remove, *(segment for segment in current if segment.load == load)],
        )

    def without_matches(
        self,
        segments: Sequence[Segment],
        match_df: DataFrame,
        move_to: str | None = None,
    ) -> Change:
        """Return an uncommitted change that deletes rows in ``segments`` matching ``match_df`` on all its columns.

        With ``move_to``, matched rows are moved to segments of that stage instead and keep their load ID.
        """
        if not segments:
            return Change()
        join_keys = match_df.columns
        keys_df, stats = materialize_and_measure(
            match_df,
            size=size_in_bytes(match_df.schema),
            lowest=F.min(join_keys[0]),
            highest=F.max(join_keys[0]),
        )
        keys_df = broadcast_if_within_limit(keys_df, stats["size"])
        # IDs increase across loads, so a range filter lets Parquet statistics skip most historical data.
        is_id = self.spec.schema[join_keys[0]].dataType == LONG
        in_range = (
            col(join_keys[0]).between(stats["lowest"], stats["highest"])
            if is_id
            else lit(True)
        )

        def filter_matches(df: DataFrame) -> DataFrame:
            return df.filter(in_range).join(keys_df, join_keys, "left_semi")

        affected = (
            self._files_holding(segments, filter_matches) if stats["size"] else {}
        )
        change = self._rewrite(
            affected, lambda df: df.join(keys_df, join_keys, "left_anti")
        )
        moved = (
            self._copies(filter_matches(self._scan_files(affected)), affected)
            if affected and move_to
            else []
        )
        return Change(
            [*change.add, *(replace(segment, stage=move_to) for segment in moved)],
            change.remove,
        )

    def _without_rows(self, segments: Sequence[Segment], condition: Column) -> Change:
        affected = self._files_holding(segments, lambda df: df.filter(condition))
        return self._rewrite(
            affected, lambda df: df.filter(condition.isNull() | ~condition)
        )

    def _files_holding(
        self, segments: Sequence[Segment], row_filter: RowFilter
    ) -> dict[Segment, list[str]]:
        """Collect each segment's files with rows matching ``row_filter``. Spark's file listing bounds the result."""
        if not segments:
            return {}
        files = defaultdict(list)
        for origin, file in (
            row_filter(self.scan(segments, with_origin=True))["origin", "origin_file"]
            .distinct()
            .collect()
        ):
            files[origin].append(file)
        return {
            segment: sorted(files[segment.path])
            for segment in segments
            if segment.path in files
        }

    def _rewrite(
        self, affected: Mapping[Segment, Sequence[str]], row_filter: RowFilter
    ) -> Change:
        """Retire the ``affected`` files and copy their rows that pass ``row_filter`` in a single job."""
        if not affected:
            return Change()

        def has_rows(segment: Segment) -> bool:
            return (
                bool(self._live_files(segment)) and not self.scan([segment]).isEmpty()
            )

        updated = [
            replace(segment, retired=(*segment.retired, *files))
            for segment, files in affected.items()
        ]
        copy_rows = partial(
            self._copies, row_filter(self._scan_files(affected)), affected
        )
        copies, *nonempty = run_concurrently(
            self.spark, copy_rows, *(partial(has_rows, segment) for segment in updated)
        )
        return Change([*compress(updated, nonempty), *copies], list(affected))

    def _copies(
        self, df: DataFrame, origins: Collection[Segment], layout: Layout | None = None
    ) -> list[Segment]:
        """Write ``df`` as one segment per ``origin``, preserving each source segment's load and stage."""
        written = self.write_parts(df, sha1("origin"), layout) if origins else {}
        by_digest = {
            hashlib.sha1(segment.path.encode()).hexdigest(): segment
            for segment in origins
        }
        return [
            Segment(written[name].path, old.load, old.stage)
            for name, old in by_digest.items()
            if name in written
        ]

    def _scan_files(self, files: Mapping[Segment, Sequence[str]]) -> DataFrame:
        file_paths = [path for paths in files.values() for path in paths]
        return self.scan(list(files), with_origin=True).filter(
            col("origin_file").isin(file_paths)
        )

    def _open(
        self, segments: Sequence[Segment]
    ) -> Iterator[tuple[DataFrame, Column, Column]]:
        """Yield DataFrames for ``segments``, each with its ``origin`` and ``origin_file`` column expressions.

        Spark applies file path filters during file listing, so retired files are never opened.
        """
        groups = [
            [segment for segment in segments if not segment.attached],
            *([s] for s in segments if s.attached),
        ]
        for group in filter(None, groups):
            paths = [escape_glob(self._full_path(segment)) for segment in group]
            df = self.spark.read.schema(
                self.spec.schema.add(MONTH_COLUMN, INT)
            ).parquet(*paths)
            origin = lit(group[0].path)
            file = col("_metadata.file_path")
            if not group[0].attached:
                file = concat(lit("data/"), substring_index(file, "/data/", -1))
                origin = substring_index(file, "/part-", 1)
            if retired := [name for segment in group for name in segment.retired]:
                df = df.filter(~file.isin(retired))
            yield df, origin.alias("origin"), file.alias("origin_file")

    def _live_files(self, segment: Segment) -> list[str]:
        def get_file_key(uri: str) -> str:
            return urlsplit(uri).path if segment.attached else uri.rpartition("/")[2]

        retired = set(map(get_file_key, segment.retired))
        return [
            unquote(uri)
            for uri in self.scan([segment]).inputFiles()
            if get_file_key(uri) not in retired
        ]

    def _full_path(self, segment: Segment) -> str:
        return segment.path if segment.attached else f"{self.location}/{segment.path}"

    def _version_path(self, version: int) -> str:
        return f"{self.location}/versions/{version:010d}.json"

    def _declared_columns(self) -> dict[str, str]:
        return {field.name: field.type.simpleString() for field in self.spec.fields}

    def _current(self) -> _Version:
        current = self._last_read
        if (version := self.version()) != current.number:
            self._last_read = current = self._read_version(version)
        return current

    def _read_version(self, version: int) -> _Version:
        if version == 0:
            return _Version()
        manifest = json.loads(self._files.read_text(self._version_path(version)))
        if manifest["columns"] != self._declared_columns():
            raise ValueError(
                f"{self.location} holds a table with other columns: {manifest['columns']}"
            )
        segments = [
            Segment(**entry | {"retired": tuple(entry.get("retired", ()))})
            for entry in manifest["segments"]
        ]
        order = manifest.get("order")
        return _Version(
            version, segments, order and Layout(self.spec, order[0], tuple(order[1:]))
        )

    def _publish(self, version: _Version) -> None:
        manifest = {
            "columns": self._declared_columns(),
            "order": version.layout
            and [version.layout.time_column, *version.layout.sort_by],
            "segments": [asdict(segment) for segment in version.segments],
        }
        temp_path = f"{self.location}/versions/{uuid.uuid4().hex}.draft"
        self._files.write_text(temp_path, json.dumps(manifest, indent=1))
        self._files.move(temp_path, self._version_path(version.number))
        self._last_read = version


def _write_parquet(
    df: DataFrame, path: str, layout: Layout | None, *partition_cols: str
) -> None:
    if layout:
        order = [*partition_cols, MONTH_COLUMN, *layout.order]
        df = (
            df.withColumn(MONTH_COLUMN, layout.month())
            .repartitionByRange(*order)
            .sortWithinPartitions(*order)
        )
    df.write.options(**SMALL_PAGE_OPTIONS if layout else {}).parquet(
        path, partitionBy=partition_cols or None
    )

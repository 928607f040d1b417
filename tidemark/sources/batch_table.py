"""A Parquet table with upsert support, for storage without a transactional table format.

Each write goes to its own folder and is committed once ``_SUCCESS`` exists there. Nothing is
overwritten, so a failed write leaves the table unchanged, and write cost scales with the batch size
rather than the table size. Folders are merged on read. A compacted folder lists the folders it
replaces in a small manifest and is read in their place from then on.

Manifests also record when each folder was retired, so any run can tell which ones no reader can still have open.
A process deletes the expired folders that it wrote itself, through any table instance. It never deletes folders
written by another process: ``expired`` lists those for the storage operator. A process that finishes with ``settle``
leaves only one folder behind.
"""

from __future__ import annotations

import json
import math
import re
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count, filterfalse, takewhile
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tidemark.sources import filesystem

MergeFunction = Callable[[DataFrame], DataFrame]

_COMMIT_MARKER = "_SUCCESS"
_MANIFEST_FILE = "_REPLACES"
_WRITER_MARKER = "_WRITER"
_WHOLE, _MERGED = "whole-", "merged-"
_BATCH = "batch-"
_UNNAMED = "unnamed-"
_BATCHES = "batches-"

# Folders created by this process in tables with a maintenance policy. Cleanup never deletes anything else.
_written_here: set[str] = set()


@dataclass(frozen=True)
class Upkeep:
    """Compaction and retention settings that keep reads cheap as a table is written.

    Before a write, if there are more than ``max_folders`` live folders, those no larger than all smaller
    ones combined are compacted. Each row is therefore rewritten a logarithmic number of times. The table's
    merge function must tolerate duplicate rows, unless only one process writes or compacts at a time.

    Attributes:
        max_folders: Number of live folders above which compaction is triggered.
        grace_seconds: How long replaced folders are retained for in-flight readers.
    """

    max_folders: int = 8
    grace_seconds: float = 600


@dataclass(frozen=True)
class _TableState:
    """A snapshot of the table's folder metadata.

    Attributes:
        committed: Commit timestamp of each committed folder.
        live: The committed folders that are visible to readers.
        retired: Retirement timestamp of each replaced label.
        marks: High-water mark of each stream, i.e. its last compacted batch number.
    """

    committed: dict[str, float]
    live: list[str]
    retired: dict[str, float]
    marks: dict[str, int]

    def expired(self, grace_seconds: float) -> list[str]:
        """Return the committed folders that were replaced at least ``grace_seconds`` ago."""
        cutoff = time.time() - grace_seconds
        return [
            folder
            for folder in self.committed
            if self.retired.get(_get_batch_label(folder), math.inf) <= cutoff
        ]


class BatchTable:
    """A table stored as one folder per batch, named ``<label>.<attempt>``.

    Args:
        spark: The session used for reads.
        path: The table's root folder. It does not need to exist yet.
        schema: The table schema.
        merge: Reduces rows to one per key. Re-merging merged rows, in any grouping, must give
            the same result. None makes the table append-only.
        file_format: The format of the data files.
        upkeep: Optional maintenance policy. If set, writes compact small folders as they accumulate.
        skip_empty: Whether to skip empty batches instead of creating a folder for them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: MergeFunction | None = None,
        file_format: str = "parquet",
        upkeep: Upkeep | None = None,
        skip_empty: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = (
            schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        )
        self._merge = merge or (lambda df: df)
        self._file_format = file_format
        self._upkeep = upkeep
        self._skip_empty = skip_empty

    def read(
        self, before_batch: str | None = None, prefilter: MergeFunction | None = None
    ) -> DataFrame:
        """Return a snapshot that is unaffected by later writes. Pass the latest batch as ``before_batch`` to exclude it.

        ``prefilter`` runs before the merge and may drop entire keys, or columns that the merge does not need.
        """
        return self._read(self.folders(before_batch), prefilter)

    def folders(self, before_batch: str | None = None) -> list[str]:
        """Return the folders that ``read`` would scan. They are immutable, so the same folders yield the same rows."""
        return [
            folder
            for folder in self._state().live
            if _get_batch_label(folder) != f"{_BATCH}{before_batch}"
        ]

    def upsert(self, df: DataFrame, batch_name: str | None = None) -> DataFrame:
        """Merge ``df`` to one row per key and write it with ``append``."""
        return self.append(self._merge(df), batch_name)

    def append(self, df: DataFrame, batch_name: str | None = None) -> DataFrame:
        """Write rows that are already unique per key, and return the stored batch.

        Named batches are idempotent: replaying one, as a restarted stream does, writes nothing.
        Names that differ only in a trailing number belong to one stream and must arrive in numeric order.
        Batches are looked up by name, so a table without a maintenance policy is never listed, regardless of size.
        """
        label = _BATCH + batch_name if batch_name else _UNNAMED + uuid4().hex
        if batch_name and (committed_folder := self._stored_attempt(label)):
            return self._scan([committed_folder])
        state = self._state() if self._upkeep else None
        if state and _is_within_high_water_mark(label, state.marks):
            return df
        if self._skip_empty:
            return self._append_if_any(df, label, state)
        if state:
            self._keep_up(state, self._upkeep)
        return self._scan([self._write(df, label)])

    def append_batches(self, df: DataFrame, batch_column: str) -> None:
        """Write one batch per value of ``batch_column``, in a single pass and a single commit."""
        self._write(df, _BATCHES + uuid4().hex, batch_column)

    def holds(self, batch_name: str) -> bool:
        """Return whether a named batch has its own committed folder, which it does until it is compacted."""
        return self._stored_attempt(_BATCH + batch_name) is not None

    def folder_of(self, batch_name: str) -> str:
        """Return the path of a batch for which ``holds`` is true."""
        return f"{self.path}/{self._stored_attempt(_BATCH + batch_name)}"

    def last_number(self, stream: str) -> int:
        """Return the highest ``n`` for which a batch ``<stream>-<n>`` was ever committed, or 0."""
        state = self._state()
        stream_prefix = f"{_BATCH}{stream}-"
        positions = [
            *state.marks.items(),
            *(
                _parse_batch_label(_get_batch_label(folder))
                for folder in state.committed
            ),
        ]
        return max(
            (
                batch_number
                for prefix, batch_number in positions
                if prefix == stream_prefix
            ),
            default=0,
        )

    def load(self, df: DataFrame) -> None:
        """Run the initial load if the table has never been written. Rows must already be unique per key."""
        if not self._state().committed:
            self.rewrite(lambda _: df)

    def rewrite(self, transform: MergeFunction) -> None:
        """Replace the table's contents with the result of applying ``transform`` to them.

        Readers see the old rows until the new ones are committed, and batches written in the meantime
        are preserved. If rewrites run concurrently, only one takes effect.
        """
        state = self._state()
        self._replace(state, state.live, transform(self._read(state.live)), _WHOLE)

    def compact(self) -> None:
        """Compact all folders into one without changing what readers see."""
        if self._state().live:
            self.rewrite(lambda df: df)

    def settle(self, grace_seconds: float = Upkeep.grace_seconds) -> None:
        """Finalize a run under a maintenance policy: compact this process's folders into one and delete the rest.

        No later process would delete them, so this blocks until in-flight readers have had ``grace_seconds`` to finish.
        Only data written by this run is rewritten.
        """
        state = self._state()
        if len(owned_folders := self._own(state.live)) > 1:
            self._replace(state, owned_folders, self._read(owned_folders), _MERGED)
            state = self._state()
        if retired_folders := self._own(
            folder
            for folder in state.committed
            if _get_batch_label(folder) in state.retired
        ):
            last_retired_at = max(
                state.retired[_get_batch_label(folder)] for folder in retired_folders
            )
            time.sleep(max(0, last_retired_at + grace_seconds - time.time()))
            self._remove_own(retired_folders)

    def superseded(self) -> list[str]:
        """Return the committed folders that new readers no longer scan and that may be deleted."""
        state = self._state()
        return [
            f"{self.path}/{folder}"
            for folder in sorted(set(state.committed) - set(state.live))
        ]

    def expired(self, grace_seconds: float = Upkeep.grace_seconds) -> list[str]:
        """Return the folders that are safe to delete now, even during concurrent reads and writes.

        These were replaced at least ``grace_seconds`` ago, or are failed attempts at a batch that has since been
        committed and compacted. Only folders written by a ``BatchTable``, in any process, are included.
        """
        managed = filesystem.list_subfolders_with_marker(
            self.spark, self.path, _WRITER_MARKER
        )
        state = self._state()
        failed = [
            name
            for name in managed
            if name not in state.committed
            and _is_within_high_water_mark(_get_batch_label(name), state.marks)
        ]
        orphaned = [
            name
            for name in failed
            if _get_batch_label(name) not in map(_get_batch_label, state.live)
        ]
        return [
            f"{self.path}/{name}"
            for name in sorted([*state.expired(grace_seconds), *orphaned])
            if name in managed
        ]

    def _append_if_any(
        self, df: DataFrame, label: str, state: _TableState | None
    ) -> DataFrame:
        """Commit the batch only if it has rows. They are counted during the write, so ``df`` is computed once."""
        observation = Observation()
        folder = self._write(
            df.observe(observation, F.count("*").alias("rows")), label, commit=False
        )
        path = f"{self.path}/{folder}"
        if not observation.get["rows"]:
            filesystem.delete_owned_folder(self.spark, path)
            _written_here.discard(path)
            return create_empty_df(self.spark, self.schema)
        if state:
            self._keep_up(state, self._upkeep)
        filesystem.write_text(self.spark, f"{path}/{_COMMIT_MARKER}", "")
        return self._scan([folder])

    def _own(self, folders: Iterable[str]) -> list[str]:
        return [
            folder for folder in folders if f"{self.path}/{folder}" in _written_here
        ]

    def _remove_own(self, folders: Iterable[str]) -> None:
        for folder in _written_here & {f"{self.path}/{folder}" for folder in folders}:
            filesystem.delete_owned_folder(self.spark, folder)
            _written_here.discard(folder)

    def _keep_up(self, state: _TableState, upkeep: Upkeep) -> None:
        self._remove_own(state.expired(upkeep.grace_seconds))
        if len(state.live) <= upkeep.max_folders:
            return
        sizes = {
            folder: filesystem.get_folder_size(self.spark, f"{self.path}/{folder}")
            for folder in state.live
        }
        candidates = sorted(sizes, key=sizes.get)
        while len(candidates) > 1 and sizes[candidates[-1]] > sum(
            map(sizes.get, candidates[:-1])
        ):
            candidates.pop()
        if len(candidates) > 1:
            self._replace(state, candidates, self._read(candidates), _MERGED)

    def _replace(
        self, state: _TableState, folders: list[str], df: DataFrame, kind: str
    ) -> None:
        """Write ``df`` to supersede the given live folders and any previously replaced folders that still exist."""
        replaced = {*map(_get_batch_label, state.committed)} - {
            *map(_get_batch_label, state.live)
        } | {*map(_get_batch_label, folders)}
        batch_positions = sorted(
            _parse_batch_label(label) for label in replaced if label.startswith(_BATCH)
        )
        marks = dict(sorted([*state.marks.items(), *batch_positions]))
        generation = 1 + max(
            (
                _parse_generation(folder)[0]
                for folder in _list_manifest_folders(state.committed)
            ),
            default=0,
        )
        # Within a generation, the rewrite that started last replaces the most labels and sorts as the newest.
        label = f"{kind}{generation:012d}-{len(replaced):09d}-{uuid4().hex}"
        retired = {
            name: retired_at
            for name, retired_at in state.retired.items()
            if name in replaced
        }
        manifest = {
            "replaces": sorted(replaced - {*retired}),
            "retired": retired,
            "marks": marks,
        }
        self._write(df, label, manifest=manifest)

    def _stored_attempt(self, label: str) -> str | None:
        attempts = takewhile(
            self._exists, (f"{label}.{attempt}" for attempt in count())
        )
        return next(
            (
                folder
                for folder in attempts
                if self._exists(f"{folder}/{_COMMIT_MARKER}")
            ),
            None,
        )

    def _exists(self, relative_path: str) -> bool:
        return filesystem.exists(self.spark, f"{self.path}/{relative_path}")

    def _write(
        self,
        df: DataFrame,
        label: str,
        batch_column: str | None = None,
        manifest: dict | None = None,
        commit: bool = True,
    ) -> str:
        folder = next(
            filterfalse(self._exists, (f"{label}.{attempt}" for attempt in count()))
        )
        # The marker acts as a lock: if two writers pick the same attempt, only one can create it.
        filesystem.write_text(
            self.spark,
            f"{self.path}/{folder}/{_WRITER_MARKER}",
            self.spark.sparkContext.applicationId,
        )
        if manifest is not None:
            filesystem.write_text(
                self.spark,
                f"{self.path}/{folder}/{_MANIFEST_FILE}",
                json.dumps(manifest),
            )
        df = df.select(*[col(field.name).cast(field.dataType) for field in self.schema])
        writer = df.write
        if batch_column:
            writer = (
                df.withColumn("batch", col(batch_column))
                .hint("rebalance", "batch")
                .write.partitionBy("batch")
            )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", commit
        )
        writer.save(f"{self.path}/{folder}", self._file_format, mode="append")
        if self._upkeep:
            _written_here.add(f"{self.path}/{folder}")
        return folder

    def _state(self) -> _TableState:
        """Load the table state. One attempt per unreplaced label is live; among full snapshots, only the newest is."""
        committed = filesystem.list_subfolders_with_marker(
            self.spark, self.path, _COMMIT_MARKER
        )
        full_snapshots = [
            folder
            for folder in _list_manifest_folders(committed)
            if folder.startswith(_WHOLE)
        ]
        retired, marks = {}, []
        for folder in _list_manifest_folders(committed):
            if _get_batch_label(folder) in retired:
                continue
            if folder in full_snapshots[1:]:
                retired[_get_batch_label(folder)] = max(
                    committed[folder], committed[full_snapshots[0]]
                )
                continue
            manifest = json.loads(
                filesystem.read_text(
                    self.spark, f"{self.path}/{folder}/{_MANIFEST_FILE}"
                )
            )
            replaced_labels = manifest["replaces"]
            if folder in full_snapshots:
                # A batch in a full snapshot may have been written again by a writer that does not list the table.
                replaced_labels += [
                    label
                    for label in map(_get_batch_label, committed)
                    if _is_within_high_water_mark(label, manifest["marks"])
                ]
            retired |= dict.fromkeys(replaced_labels, committed[folder]) | manifest.get(
                "retired", {}
            )
            marks += manifest["marks"].items()
        live = {
            _get_batch_label(folder): folder
            for folder in sorted(committed, reverse=True)
            if _get_batch_label(folder) not in retired
        }
        return _TableState(committed, list(live.values()), retired, dict(sorted(marks)))

    def _read(
        self, folders: list[str], prefilter: MergeFunction | None = None
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        df = prefilter(self._scan(folders)) if prefilter else self._scan(folders)
        is_merged = len(folders) == 1 and not folders[0].startswith(_BATCHES)
        return df if is_merged else self._merge(df)

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.load(
            [f"{self.path}/{folder}" for folder in folders], self._file_format
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .limit(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
    )


def _get_batch_label(folder: str) -> str:
    return folder.rpartition(".")[0]


def _parse_batch_label(label: str) -> tuple[str, int]:
    """Split a label into its stream prefix and batch number. An unnumbered label is a single-batch stream."""
    match = re.fullmatch(r"(.*-)(\d+)", label)
    return (match[1], int(match[2])) if match else (label, 0)


def _is_within_high_water_mark(label: str, marks: dict[str, int]) -> bool:
    stream, batch_number = _parse_batch_label(label)
    return batch_number <= marks.get(stream, -1)


def _parse_generation(folder: str) -> tuple[int, str]:
    _, generation, suffix = folder.split("-", 2)
    return int(generation), suffix


def _list_manifest_folders(folders: Iterable[str]) -> list[str]:
    """Return the folders that have a manifest, newest first."""
    return sorted(
        (folder for folder in folders if folder.startswith((_WHOLE, _MERGED))),
        key=_parse_generation,
        reverse=True,
    )

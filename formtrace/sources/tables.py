"""Result tables stored as plain Parquet directories and written with Spark's built-in save modes.

A sidecar metadata file, ``_tables/<name>.json``, records each table's schema, its partition layout,
the input it was built from and whether its last write completed.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from formtrace.functions import aggregate, derive, one_of
from formtrace.session import run_concurrently
from formtrace.sources.files import Location, ManagedFolder
from formtrace.sources.lanes import (
    LANE_COLUMN,
    LanePartitioner,
    RowCodec,
    get_lane_keys,
)
from formtrace.sources.layouts import Layout, with_unbounded_time_range
from formtrace.sources.parquet import parquet_writer, writing
from formtrace.sources.scratch import materialize, scratch_folder

_BATCH = "batch"
_COMMIT_MARKER_FILE = "_ready.json"


class IncompleteTableError(RuntimeError):
    """The table was never written, or its last write did not finish."""


@dataclass(frozen=True)
class Note:
    """Metadata for a stored table."""

    schema: dict
    layout: Layout | None
    version: str
    built_from: str | None = None
    complete: bool = False
    in_batches: bool = False
    # If the last write was a partial overwrite: the replaced partitions and the previous version.
    changed: Sequence[str] | None = None
    changed_since: str | None = None
    # Folder under ``_staging`` with the last write's data, which may not be fully promoted yet.
    staged: str | None = None

    @property
    def partition_columns(self) -> list[str]:
        return [
            *(self.layout.columns if self.layout else ()),
            *([_BATCH] * self.in_batches),
        ]

    def successor(self, changed: Collection[str] | None = None) -> "Note":
        """Return the metadata after a write to the ``changed`` partitions (None means any)."""
        return replace(
            self,
            version=uuid4().hex,
            built_from=None,
            complete=True,
            changed=None if changed is None else sorted(changed),
            changed_since=None if changed is None else self.version,
        )


@dataclass(frozen=True)
class TableChange:
    """A pending overwrite of a whole table or of the partitions in ``note.changed``.

    ``rows`` must include the partition columns.
    """

    table: "Table"
    rows: DataFrame
    note: Note
    # Post-write hook, called with the output folder before the new files are committed.
    finish: Callable[[Location], None] = lambda folder: None

    def write(self, folder: Location) -> None:
        _write(self.rows, folder, self.note, "static")
        self.finish(folder)


class Table:
    """A named Parquet table under a root folder. Concurrent writers are not supported.

    ``layout`` applies when the table is created or fully replaced. All other operations use the
    layout that the table was written with.
    """

    def __init__(self, root: Location, name: str, layout: Layout | None = None):
        if not name.isidentifier() or name.startswith("_"):
            raise ValueError(f"Not a table name: {name!r}")
        self.spark = root.spark
        self.name = name
        self.root = root
        self.folder = root / name
        self._layout = layout
        self._note_file = root / f"_tables/{name}.json"

    def note(self) -> Note | None:
        """Return the table's metadata, or None if the table was never written."""
        metadata = self._note_file.read_json()
        if metadata and metadata["staged"]:
            commit_marker = (
                self.root / f"_staging/{metadata['staged']}/{_COMMIT_MARKER_FILE}"
            ).read_json()
            metadata = (
                commit_marker[self.name]
                if commit_marker
                else metadata | {"staged": None}
            )
        return metadata and Note(
            **metadata | {"layout": metadata["layout"] and Layout(**metadata["layout"])}
        )

    def is_complete(self) -> bool:
        note = self.note()
        return note is not None and note.complete

    def is_built_from(self, origin: str) -> bool:
        """Return whether the table is complete and was last written from exactly this input."""
        note = self.note()
        return note is not None and note.complete and note.built_from == origin

    def version(self) -> str:
        """Return the version ID, which changes with every write."""
        return self._complete_note().version

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, returning only the declared columns."""
        note = self._complete_note()
        return _select_declared_columns(self._scan(note, partitions), note)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` would be written to."""
        layout = self._complete_note().layout
        return self.read(layout and layout.partitions_of(rows))

    def read_around(self, runs: DataFrame) -> DataFrame:
        """Read the partitions that may overlap the ``run_uuid, first_ts, last_ts`` ranges."""
        layout = self._complete_note().layout
        if layout is None:
            return self.read()
        partition_sets = (
            layout.partitions_for(runs, folder) for folder, _ in self.sources()
        )
        return self.read(set().union(*partition_sets))

    def read_run(self, run_uuid: int) -> DataFrame:
        """Read one run, scanning only its bucket if the table is partitioned."""
        run_df = self.spark.range(1).select(
            F.lit(run_uuid).cast("bigint").alias("run_uuid")
        )
        return self.read_around(with_unbounded_time_range(run_df)).filter(
            F.col("run_uuid") == run_uuid
        )

    def sources(self, note: Note | None = None) -> list[tuple[Location, str]]:
        """Return the current data folders, each with a SQL predicate selecting its valid rows."""
        note = note or self._complete_note()
        staged = self._staged_folder(note)
        if staged is None:
            return [(self.folder, "true")]
        if note.changed is None:
            return [(staged, "true")]
        is_staged = one_of(note.layout.partition, note.changed)
        return [(staged, "true"), (self.folder, f"NOT {is_staged}")]

    def overwrite(self, rows: DataFrame, built_from: str | None = None) -> "Table":
        """Create or fully replace the table. Existing data stays readable, even if this fails."""
        return self.replace_by(self.replacing(rows, built_from))

    def replacing(self, rows: DataFrame, built_from: str | None = None) -> TableChange:
        """Build a change that overwrites the whole table with ``rows``."""
        return TableChange(
            self,
            _repartition_for_write(rows, self._layout),
            self._new_note(rows, built_from),
        )

    def replace_by(self, change: TableChange) -> "Table":
        """Apply a change built by ``replacing``, staging it if a complete table already exists."""
        if not self.is_complete():
            return self._write_in_place(change)
        self.settle()
        commit([change])
        return self

    def rebuild(
        self,
        rows: DataFrame,
        built_from: str | None = None,
        arranged: Layout | None = None,
    ) -> "Table":
        """Overwrite the table in place, at half the cost of ``overwrite``.

        The table is incomplete until the write succeeds. ``arranged`` is the current layout of
        ``rows``; the shuffle is skipped if its partitioning matches the table's.
        """
        note = self._new_note(rows, built_from)
        layout = self._layout
        skip_shuffle = arranged and layout and arranged.columns == layout.columns
        return self._write_in_place(
            TableChange(self, _repartition_for_write(rows, layout, skip_shuffle), note)
        )

    def copying(self, source: "Table") -> TableChange:
        """Build a change that copies the data and layout of ``source`` without a shuffle.

        If this table is a copy of the previous source version, only changed partitions are written.
        """
        source_note = source._complete_note()
        target_note = self.settle()
        is_incremental = source_note.changed is not None and self.is_built_from(
            source_note.changed_since
        )
        note = (
            target_note.successor(source_note.changed)
            if is_incremental
            else source_note.successor()
        )
        rows = source._scan(source_note, note.changed)
        return TableChange(
            self, rows, replace(note, built_from=source_note.version, staged=None)
        )

    def merging(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        skip_shuffle: bool = False,
    ) -> TableChange:
        """Build a change that overwrites the affected partitions with ``merge_fn(existing, rows)``.

        ``rows`` is evaluated several times, so it should be materialized. ``skip_shuffle`` suits a
        ``merge_fn`` that only filters and unions rows read from already partitioned files.
        """
        note = self.settle()
        if note is None or not note.complete:
            merged_df = merge_fn(rows.limit(0), rows)
            return TableChange(
                self,
                _repartition_for_write(merged_df, self._layout, skip_shuffle),
                self._new_note(merged_df),
            )
        affected_partitions = note.layout and note.layout.partitions_of(rows)
        merged_df = merge_fn(self.read(affected_partitions), rows)
        output_df = _repartition_for_write(
            _select_declared_columns(merged_df, note),
            note.layout,
            skip_shuffle or bool(get_lane_keys(merged_df)),
        )
        return TableChange(self, output_df, note.successor(affected_partitions))

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Merge ``rows`` into the table by committing the change built by ``merging``."""
        commit([self.merging(rows, merge_fn)])

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``rows``, replacing all existing rows with the same keys."""

        def replace_matching(
            existing_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            return existing_df.join(updates_df, list(keys), "left_anti").unionByName(
                updates_df
            )

        if self.is_complete():
            self.merge(materialize(rows.drop(LANE_COLUMN)), replace_matching)
        else:
            self.overwrite(rows)

    def extend(self, rows: DataFrame) -> set[str]:
        """Append materialized rows as new files and return the partitions appended to.

        Not atomic: an interrupted write may leave some of the rows in the table.
        """
        note = self.settle()
        if note is None or not note.complete:
            self.overwrite(rows)
            return set()
        affected_partitions = note.layout.partitions_of(rows)
        if affected_partitions:
            self._add_files(
                note.layout.gather(_select_declared_columns(rows, note)), note
            )
        return affected_partitions

    def extend_unseen(self, rows: DataFrame, codec: RowCodec | None = None) -> set[str]:
        """Append distinct rows not already in the table and return the partitions appended to.

        This is idempotent. A single shuffle deduplicates the input, identifies existing rows and
        partitions the rest for the write. Rows are encoded with ``codec`` for the shuffle, if given.
        """
        note = self.settle()
        columns = [f"`{name}`" for name in rows.columns]
        codec = codec or RowCodec(columns, unit=columns)
        if note is None or not note.complete:
            if self._layout is None:
                return self.extend(rows.distinct())
            with_partitions_df = self._layout.place(rows)
            repartitioned_df = LanePartitioner(with_partitions_df, self._layout).deal(
                codec.shorten(with_partitions_df), codec.unit
            )
            distinct_df = repartitioned_df.select(
                LANE_COLUMN, *codec.columns
            ).distinct()
            return self.extend(codec.restore(distinct_df).select(LANE_COLUMN, *columns))
        layout = note.layout
        incoming_df = materialize(layout.place(_select_declared_columns(rows, note)))
        existing_df = self._scan(note, layout.partitions_of_placed(incoming_df))
        combined_df = derive(incoming_df, _seen="false").unionByName(
            derive(existing_df, _seen="true")
        )
        repartitioned_df = LanePartitioner(combined_df, layout).deal(
            codec.shorten(combined_df), codec.unit
        )
        deduplicated_df = aggregate(
            repartitioned_df,
            [LANE_COLUMN, *layout.columns, *codec.columns],
            _seen="bool_or(_seen)",
        )
        unseen_df = materialize(
            codec.restore(deduplicated_df.filter("NOT _seen")).select(
                *incoming_df.columns
            )
        )
        affected_partitions = layout.partitions_of_placed(unseen_df)
        if affected_partitions:
            self._add_files(unseen_df, note)
        return affected_partitions

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently: a replayed batch overwrites its earlier output."""
        note = self.note()
        is_new = note is None or not note.complete
        if is_new:
            note = replace(self._new_note(rows), in_batches=True, complete=False)
            self._save(note)
        elif not note.in_batches:
            raise ValueError(
                f"{self.folder.uri} was written whole and cannot take batches"
            )
        batch_df = _repartition_for_write(rows, note.layout).withColumn(
            _BATCH, F.lit(batch_id)
        )
        _write(batch_df, self.folder, note, "static" if is_new else "dynamic")
        self._save(note.successor())

    def settle(self) -> Note | None:
        """Promote any staged data so the table can be written again, and return its metadata."""
        note = self._own_note()
        if note is None or note.staged is None:
            return note
        if staged := self._staged_folder(note):
            _promote_staged(staged, self.folder, note)
        note = replace(note, staged=None)
        self._save(note)
        return note

    def _add_files(self, partitioned_df: DataFrame, note: Note) -> None:
        # Bump the version before and after, so anything built from a partial append is stale.
        self._save(note.successor())
        _write(partitioned_df, self.folder, note, "append")
        self._save(note.successor())

    def _write_in_place(self, change: TableChange) -> "Table":
        self._save(replace(change.note, complete=False))
        change.write(self.folder)
        self._save(change.note)
        return self

    def _own_note(self) -> Note | None:
        note = self.note()
        if note is None and self.folder.exists():
            raise FileExistsError(f"{self.folder.uri} is not a table of this library")
        return note

    def _complete_note(self) -> Note:
        note = self.note()
        if note is None or not note.complete:
            raise IncompleteTableError(
                f"{self.folder.uri} is missing or only partly written"
            )
        return note

    def _new_note(self, rows: DataFrame, built_from: str | None = None) -> Note:
        self._own_note()
        schema = rows.drop(LANE_COLUMN).schema.toNullable().jsonValue()
        return Note(schema, self._layout, uuid4().hex, built_from, complete=True)

    def _save(self, note: Note) -> None:
        self._note_file.write_json(asdict(note))

    def _staged_folder(self, note: Note) -> Location | None:
        folder = note.staged and self.root / f"_staging/{note.staged}/{self.name}"
        return folder if folder and folder.exists() else None

    def _scan(self, note: Note, partitions: Collection[str] | None) -> DataFrame:
        dfs = (
            _load(folder, note, partitions).filter(predicate)
            for folder, predicate in self.sources(note)
        )
        return reduce(DataFrame.unionByName, dfs)


def commit(
    changes: Sequence[TableChange],
    on_sources_changed: Callable[[], None] = lambda: None,
) -> None:
    """Atomically commit changes to tables under the same root.

    All new data is staged before existing data is modified, then committed with a single marker
    file. Readers use the staged data until it is promoted. If promotion is interrupted, each table's
    next writer completes it. ``on_sources_changed`` is called whenever the tables' ``sources`` change.
    """
    changes = [change for change in changes if change.note.changed != []]
    if not changes:
        return
    root = changes[0].table.root
    staging = ManagedFolder(root / "_staging", "change")
    notes = {c.table.name: replace(c.note, staged=staging.name) for c in changes}
    writes = (partial(change.write, staging / change.table.name) for change in changes)
    try:
        run_concurrently(root.spark, writes)
    except Exception:
        staging.remove()
        raise
    for table in (change.table for change in changes):
        current_note = table.note() or replace(notes[table.name], complete=False)
        table._save(replace(current_note, staged=staging.name))
    (staging / _COMMIT_MARKER_FILE).write_json(
        {name: asdict(note) for name, note in notes.items()}
    )
    on_sources_changed()
    # Promote one table at a time, since promotion temporarily keeps three copies on disk.
    for change in changes:
        change.table.settle()
    on_sources_changed()
    staging.remove()


def create_scratch_table(
    spark: SparkSession, name: str, layout: Layout | None = None
) -> Table:
    """Return a table under a new scratch folder."""
    return Table(scratch_folder(spark), name, layout)


def _promote_staged(staged: Location, folder: Location, note: Note) -> None:
    """Promote staged data to the table folder.

    Uses dynamic partition overwrite where possible, which keeps the other partitions readable.
    """
    if not folder.exists():
        staged.rename(folder)
        return
    rows, layout = _load(staged, note), note.layout
    if note.changed is None:
        existing_partitions = layout and layout.partitions_in(folder)
        covers_existing = (
            existing_partitions and existing_partitions <= layout.partitions_in(staged)
        )
        _write(rows, folder, note, "dynamic" if covers_existing else "static")
        return
    _write(rows, folder, note, "dynamic")
    stale_partitions = layout.partitions_in(
        folder, note.changed
    ) - layout.partitions_in(staged)
    empty_df = _select_declared_columns(rows, note).limit(0)
    unpartitioned_note = replace(note, layout=None)
    writes = (
        partial(_write, empty_df, folder / name, unpartitioned_note, "static")
        for name in stale_partitions
    )
    run_concurrently(folder.spark, writes)


def _select_declared_columns(rows: DataFrame, note: Note) -> DataFrame:
    return rows.selectExpr(*(f"`{field['name']}`" for field in note.schema["fields"]))


def _load(
    folder: Location, note: Note, partitions: Collection[str] | None = None
) -> DataFrame:
    schema = StructType.fromJson(note.schema)
    for column in note.partition_columns:
        schema.add(column, LongType())
    reader = folder.spark.read.schema(schema)
    if partitions is None:
        return reader.parquet(folder.uri)
    existing_partitions = note.layout.partitions_in(folder, partitions)
    if not existing_partitions:
        return folder.spark.createDataFrame([], schema).limit(0)
    paths = (f"{folder.uri}/{name}" for name in sorted(existing_partitions))
    return reader.option("basePath", folder.uri).parquet(*paths)


def _repartition_for_write(
    rows: DataFrame, layout: Layout | None, skip_shuffle: bool = False
) -> DataFrame:
    """Add partition columns, rebalancing unless ``skip_shuffle`` is set or the rows have lanes."""
    df = rows.drop(LANE_COLUMN)
    if layout is None:
        return df
    return (
        layout.place(df) if skip_shuffle or get_lane_keys(rows) else layout.gather(df)
    )


def _write(rows: DataFrame, folder: Location, note: Note, mode: str) -> None:
    """Write ``rows`` to ``folder`` as Parquet.

    ``mode`` is ``append``, ``static`` (overwrite everything) or ``dynamic`` (overwrite only the
    partitions present in ``rows``).
    """
    if note.layout:
        rows = rows.sortWithinPartitions(*note.partition_columns, *note.layout.order)
    writer = parquet_writer(rows).partitionBy(*note.partition_columns).mode("append")
    if mode != "append":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", mode)
    with writing(rows.sparkSession):
        writer.save(folder.uri)

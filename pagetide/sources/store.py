"""Commit changes to multiple Parquet tables atomically.

A job writes each changed table to a new directory, then publishes a small manifest that lists the
directories of every table::

    <state directory>/<table>/<step number>-<random>/part-*.parquet
    <state directory>/_steps/<step number>.json

Readers use the latest manifest. Nothing is overwritten: source directories are read-only, and
orphaned files from an interrupted job are never referenced.
"""

from __future__ import annotations

import copy
import dataclasses
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide import schemas
from pagetide.functions.headers import strip_credential
from pagetide.functions.times import to_micros
from pagetide.session import run_in_parallel, new_run_dir, write_with_metrics
from pagetide.sources.files import Folder
from pagetide.sources.tables import (
    LOG_DATE,
    PROVISIONAL_TABLES,
    Tables,
    Version,
    read_parts,
    step_file_path,
)

logger = logging.getLogger(__name__)

# A layout maps each partition column of a table to the SQL expression that computes it.
Layout = Mapping[str, str]
BY_DAY: Layout = {LOG_DATE: "to_date(begin_timestamp)"}

_HEADER_COLUMNS = ("headers", "req_headers")


class Store:
    """A writable state directory. With two concurrent writers, the second to commit fails.

    Args:
        source: The input directory. It provides every table not yet written to the state directory.
        output: The state directory. If it has committed steps, work resumes from them. Defaults to a new
            directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, source: str, output: str | None = None):
        self.spark = spark
        self.source = Tables.open(spark, source)
        self.folder = Folder(spark, output or new_run_dir(spark))
        version = Version.latest(self.folder)
        if version.number == 0:
            version = dataclasses.replace(self.source.version, number=0, steps={})
        self.tables = Tables(spark, version.reading(self.source.version.sources))
        self._own_versions: list[Version] = []
        self._own_parts: set[str] = set()

    @contextmanager
    def step(self, kind: str, key: int = 0) -> Iterator[Step]:
        """Commit the changes made in the block atomically. Nothing is committed if it raises.

        ``key``, a timestamp or batch id, distinguishes steps of the same kind so that replays can be detected.
        """
        current = self.tables.version
        number = current.number + 1
        step = Step(self.tables, self.folder.path, number)
        yield step
        version = dataclasses.replace(
            step.version, number=number, steps={**current.steps, kind: [number, key]}
        )
        version.publish(self.folder)
        self.tables = Tables(self.spark, version)
        self._own_versions.append(version)
        self._own_parts.update(step.paths)
        logger.info("committed step %d (%s) to %s", number, kind, self.folder.path)

    def mark(self, kind: str, key: int = 0) -> None:
        """Commit an empty step as a marker."""
        with self.step(kind, key):
            pass

    def refresh(self) -> None:
        """Invalidate the cached file listings so that new source files become visible."""
        self.tables = Tables(self.spark, self.tables.version)

    def last_key(self, kind: str) -> int | None:
        """Return the key of the latest step of this kind, or ``None`` if there is none."""
        steps = self.tables.version.steps
        return steps[kind][1] if kind in steps else None

    def last_kind(self) -> str | None:
        """Return the kind of the latest step, or ``None`` for a new state directory."""
        steps = self.tables.version.steps
        return max(steps, key=steps.get, default=None)

    def start_over_if_rewritten(self, table: str, source_files: set[str]) -> None:
        """Track the ``source_files`` a job is about to ingest into ``table``, and reset it after a source rewrite.

        If a previously tracked file is missing, the source has been rewritten. The table is then dropped and a
        new run begins, so that the job rebuilds it from the current source.
        """
        tracked_files = self.tables.noted_files(f"{table}_files")
        if source_files != tracked_files:
            with self.step(f"{table}-files") as step:
                if not tracked_files <= source_files:
                    step.forget(table, f"{table}_files")
                    step.notes[f"{table}_run"], tracked_files = (
                        f"{table}-{uuid.uuid4().hex[:12]}",
                        set(),
                    )
                step.note_files(f"{table}_files", source_files - tracked_files)

    def run_of(self, table: str) -> str:
        """Return the table's run id, which changes whenever the table is reset."""
        return self.tables.version.notes.get(f"{table}_run", table)

    def discard_superseded(self, keep_steps: int) -> None:
        """Delete the manifests and data this instance wrote, except what its last ``keep_steps`` steps reference.

        Jobs that commit repeatedly call this to keep the directory from growing with every snapshot.
        """
        for version in self._own_versions[:-keep_steps]:
            self.folder.delete(step_file_path(version.number))
        del self._own_versions[:-keep_steps]
        referenced = {
            part
            for version in self._own_versions
            for parts in version.parts.values()
            for part in parts
        }
        for part in self._own_parts - referenced:
            self.folder.delete(part.removeprefix(f"{self.folder.path}/"))
        self._own_parts &= referenced


class Step:
    """A transaction: a set of table changes that are committed atomically.

    Credential headers are never persisted: they are stripped from every ``headers`` or ``req_headers`` column.

    Attributes:
        tables: A snapshot of the tables before the step.
        notes: Small metadata values that are committed with the step and available to later steps.
        paths: The directories written by the step.
    """

    def __init__(self, tables: Tables, state_dir: str, number: int):
        self._folder = state_dir
        self._number = number
        self._written: dict[str, str] = {}
        self._written_schemas: dict[str, StructType] = {}
        self.paths: list[str] = []
        self.tables = tables
        self.version = copy.deepcopy(tables.version)
        self.notes = self.version.notes

    def tables_so_far(self) -> Tables:
        """Return a snapshot of the tables that includes this step's uncommitted changes."""
        return Tables(self.tables.spark, copy.deepcopy(self.version))

    def new_path(self, name: str) -> str:
        """Return a unique path for a table part or another artifact, such as a model."""
        return f"{self._folder}/{name}/{self._number:010d}-{uuid.uuid4().hex[:12]}"

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: Layout | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as read back from storage.

        A table with a declared schema stores only its declared columns, plus the ``keep`` columns used to report
        on the change. The latter are not visible to readers of the table.
        """
        written_df = self._write(name, df, layout, keep)
        self._list(name, [self._written[name]])
        return written_df

    def append(
        self,
        name: str,
        df: DataFrame,
        layout: Layout | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Like :meth:`replace`, but append ``df`` to the table and return only the appended rows."""
        written_df = self._write(name, df, layout, keep)
        self.share(name, into=name)
        return written_df

    def write(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        keep: Sequence[str] = (),
    ) -> dict[str, DataFrame]:
        """Overwrite and append to multiple tables in parallel, and return the written rows by table name."""
        writes = {
            name: partial(self.replace, name, df, keep=keep)
            for name, df in (replace or {}).items()
        }
        writes |= {
            name: partial(self.append, name, df) for name, df in (append or {}).items()
        }
        return dict(zip(writes, run_in_parallel(self.tables.spark, *writes.values())))

    def split(
        self,
        df: DataFrame,
        reject_condition: str,
        accepted: str,
        rejected: str,
        evidence: Sequence[str] = (),
    ) -> DataFrame:
        """Split ``df`` on a SQL condition, overwrite both tables in a single pass, and return all rows.

        The ``evidence`` columns appear only in the rejected table.
        """
        path = self.new_path(accepted)
        write_part(
            df, path, {"rejected": reject_condition, **get_default_layout(accepted)}
        )
        folder = Folder(self.tables.spark, path)
        for name, partition, drop_columns in (
            (accepted, "rejected=false", evidence),
            (rejected, "rejected=true", ()),
        ):
            self._list(name, [f"{path}/{partition}"] if folder.has(partition) else [])
            self._describe(name, df.drop(*drop_columns).schema)
        return read_parts(self.tables.spark, df.schema, [path])

    def share(self, name: str, into: str) -> None:
        """Append the rows this step wrote for one table, including ``keep`` columns, to another without copying."""
        if into not in self.version.parts and (source := self.tables.source_path(into)):
            self.version.extends[into] = source
        self.version.parts.setdefault(into, []).append(self._written[name])
        self._describe(into, self._written_schemas[name])

    def revise(self, name: str, df: DataFrame) -> DataFrame:
        """Append a revision with one row per key, which supersedes earlier rows in :meth:`Tables.latest`."""
        return self.append(
            name,
            df.withColumn("revision", F.lit(len(self.version.parts.get(name, [])))),
        )

    def note_files(self, name: str, files: Collection[str]) -> None:
        """Append to the table that tracks which source files a job has read."""
        listing = pa.table({"file": pa.array(sorted(files), pa.string())})
        self.append(name, self.tables.spark.createDataFrame(listing).coalesce(1))

    def forget(self, *names: str) -> None:
        """Drop intermediate tables that are no longer needed from the manifest."""
        for name in names:
            self.version.parts.pop(name, None)
            self.version.schemas.pop(name, None)

    def last_id(self, name: str, now: datetime) -> int:
        """Return the id high-water mark of the queue or the log. All greater ids are unused.

        New ids start above ``now`` in microseconds, so they cannot collide with the serial ids of rows
        deleted long ago. Only the first step that needs an id scans the table.
        """
        if (
            name not in self.notes.get("last_ids", {})
            and (existing_df := self.tables.get(name)) is not None
        ):
            self.use_ids_of(name, existing_df)
        self.use_ids(name, to_micros(now))
        return self.notes["last_ids"][name]

    def use_ids(self, name: str, max_id: int) -> None:
        """Reserve a table's ids up to and including ``max_id``, so that none is assigned twice."""
        last_ids = self.notes.setdefault("last_ids", {})
        last_ids[name] = max(last_ids.get(name, 0), max_id)

    def use_ids_of(
        self,
        name: str,
        df: DataFrame,
        write_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Reserve the ids in ``df``, which were assigned elsewhere.

        If the rows are not stored yet, pass ``write_fn`` to write them and find the maximum id in a single pass.
        """
        max_id_expr = "coalesce(max(id), 0)"
        if write_fn is None:
            (max_id,) = df.selectExpr(max_id_expr).first()
        else:
            _, max_id = write_with_metrics(df, write_fn, max_id_expr)
        self.use_ids(name, max_id)

    def report(self, **counts: int) -> None:
        """Log the step's metrics and record them in its manifest."""
        logger.info(", ".join(f"{name}: {count}" for name, count in counts.items()))
        self.notes.setdefault("counts", {}).update(counts)

    def _list(self, name: str, parts: list[str]) -> None:
        self.version.parts[name] = parts
        self.version.extends.pop(name, None)
        if name in PROVISIONAL_TABLES:
            self.forget(PROVISIONAL_TABLES[name])

    def _describe(self, name: str, schema: StructType) -> None:
        if name not in schemas.SCHEMAS:
            self.version.schemas[name] = schema.json()

    def _write(
        self,
        name: str,
        df: DataFrame,
        layout: Layout | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        if name in schemas.SCHEMAS:
            casts = (
                f"CAST({column.name} AS {column.dataType.simpleString()})"
                for column in schemas.SCHEMAS[name]
            )
            df = df.selectExpr(
                *casts, *(column for column in keep if column in df.columns)
            )
        layout = layout or get_default_layout(name)
        schema = StructType(
            [column for column in df.schema if column.name not in layout]
        )
        self._written_schemas[name] = schema
        self._describe(name, schema)
        path = self._written[name] = self.new_path(name)
        self.paths.append(path)
        write_part(df, path, layout)
        return read_parts(self.tables.spark, schema, [path])


def get_default_layout(table: str) -> Layout:
    """Return the default partition layout of a table."""
    return BY_DAY if table == schemas.LOG else {}


def strip_credentials(df: DataFrame) -> DataFrame:
    """Remove credentials from every header column so that ``df`` can be persisted."""
    return df.withColumns(
        {name: strip_credential(name) for name in _HEADER_COLUMNS if name in df.columns}
    )


def write_part(df: DataFrame, path: str, layout: Layout) -> None:
    """Write ``df``, without credential headers, to a directory that must not already exist."""
    partition_columns = {
        name: F.expr(expression) for name, expression in layout.items()
    }
    strip_credentials(df).withColumns(partition_columns).write.partitionBy(
        *layout
    ).parquet(path)

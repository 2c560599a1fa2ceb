"""Read a consistent snapshot of tables with their declared schemas.

A *source directory* holds one Parquet file or directory per table, named ``<table>.parquet``. A *state directory*,
which jobs write to, can be used in place of any source directory; see :mod:`pagetide.sources.store`.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide import schemas
from pagetide.operators.keyed import latest_revisions
from pagetide.operators.parents import update_parent_states
from pagetide.session import prepare_session
from pagetide.sources.files import Folder

TOKEN_FLAGS = "token_flags"

# Rows that may still change are kept in a small provisional table next to their main table, so that updates avoid
# rewriting it: in-flight calls, and the history rows and parent states that late results can replace.
# They are merged into the main table on read, and compacted into it when a job rewrites it.
OPEN_CALLS = "open_calls"
STREAMED_HISTORY = "streamed_history"
PARENT_STATES = "parent_states"
PROVISIONAL_TABLES = {
    schemas.LOG: OPEN_CALLS,
    schemas.HISTORY: STREAMED_HISTORY,
    schemas.PARENTS: PARENT_STATES,
}

# The log's partition column: the date on which a call started.
LOG_DATE = "log_date"

_STEPS_FOLDER = "_steps"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True)
class Version:
    """A manifest of the directories that make up each table at a point in time.

    Attributes:
        number: The number of steps committed to the state directory.
        steps: The number and key of the latest step of each kind.
        sources: Source directories, newest first. A table that no job has written is read from the first
            one that contains it.
        parts: The data directories of each written table.
        extends: For each table that has only been appended to, the source table that its parts extend.
        schemas: The schemas of written tables that have no declared schema.
        notes: Small metadata values that jobs persist between runs, such as the last assigned id.
    """

    number: int = 0
    steps: dict[str, list[int]] = field(default_factory=dict)
    sources: list[str] = field(default_factory=list)
    parts: dict[str, list[str]] = field(default_factory=dict)
    extends: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, folder: Folder) -> Version:
        """Load the latest version of a state directory, or the only version of a source directory."""
        numbers = [
            int(name.removesuffix(".json"))
            for name in folder.names(_STEPS_FOLDER)
            if name.endswith(".json")
        ]
        if not numbers:
            return cls(sources=[folder.path])
        return cls(**json.loads(folder.read_text(step_file_path(max(numbers)))))._moved(
            "./", f"{folder.path}/"
        )

    def reading(self, sources: list[str]) -> Version:
        """Return a copy with additional source directories, which take precedence over the existing ones."""
        return replace(self, sources=list(dict.fromkeys([*sources, *self.sources])))

    def publish(self, folder: Folder) -> None:
        """Commit this version to a state directory. Internal paths are stored as relative, so it can be moved."""
        folder.publish_text(
            step_file_path(self.number),
            json.dumps(asdict(self._moved(f"{folder.path}/", "./")), indent=1),
        )

    def _moved(self, old_prefix: str, new_prefix: str) -> Version:
        def rebase_path(path: str) -> str:
            return (
                new_prefix + path.removeprefix(old_prefix)
                if path.startswith(old_prefix)
                else path
            )

        return replace(
            self,
            parts={
                name: [rebase_path(path) for path in paths]
                for name, paths in self.parts.items()
            },
        )


def step_file_path(version_number: int) -> str:
    """Return the path of a version's manifest, relative to the state directory."""
    return f"{_STEPS_FOLDER}/{version_number:010d}.json"


class Tables:
    """A snapshot of the tables at one version, unaffected by later commits."""

    def __init__(self, spark: SparkSession, version: Version):
        self.spark = spark
        self.version = version
        self._opened: dict[str, DataFrame | None] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Tables:
        """Open the latest snapshot of a source or state directory."""
        return cls(prepare_session(spark), Version.latest(Folder(spark, path)))

    def source_path(self, name: str) -> str | None:
        """Return the path of a table's source data, or ``None`` if it has none or it has been superseded."""
        if name in self.version.parts:
            return self.version.extends.get(name)
        if name in schemas.SCHEMAS:
            for source in self.version.sources:
                if Folder(self.spark, source).has(f"{name}.parquet"):
                    return f"{source}/{name}.parquet"
        return None

    def paths(self, name: str) -> list[str]:
        """Return all file and directory paths of a table."""
        source = self.source_path(name)
        return [*([source] if source else []), *self.version.parts.get(name, [])]

    def schema(self, name: str) -> StructType:
        """Return a table's declared schema, falling back to the one it was written with."""
        return schemas.SCHEMAS.get(name) or StructType.fromJson(
            json.loads(self.version.schemas[name])
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self.version.parts or self.source_path(name) is not None

    def get(self, name: str) -> DataFrame | None:
        """Return a table, or ``None`` if it does not exist yet.

        The file listing is cached, so every pass of a job sees the same rows even as new source files arrive.
        """
        if name not in self._opened:
            self._opened[name] = self._with_provisional(name, self.scan(name))
        return self._opened[name]

    def _with_provisional(self, name: str, df: DataFrame | None) -> DataFrame | None:
        if PROVISIONAL_TABLES.get(name) not in self.version.parts:
            return df
        df = empty(self.spark, self.schema(name)) if df is None else df
        if name == schemas.PARENTS:
            return update_parent_states(df, self.latest(PARENT_STATES, ["url"])).drop(
                "changed"
            )
        provisional_df = (
            self.read(OPEN_CALLS)
            if name == schemas.LOG
            else self.latest(STREAMED_HISTORY, ["id"])
        )
        return df.unionByName(provisional_df.select(*df.columns))

    def scan(self, name: str) -> DataFrame | None:
        """Read a table from a fresh file listing, excluding its provisional rows."""
        source = self.source_path(name)
        parts = self.version.parts.get(name)
        written_df = (
            None if parts is None else read_parts(self.spark, self.schema(name), parts)
        )
        if source is None:
            return written_df
        source_df = (
            self.spark.read.schema(self.schema(name))
            .parquet(source)
            .selectExpr(*schemas.columns_of(name))
        )
        return source_df if written_df is None else source_df.unionByName(written_df)

    def read(self, name: str) -> DataFrame:
        """Return a table, raising ``FileNotFoundError`` if it does not exist."""
        df = self.get(name)
        if df is None:
            raise FileNotFoundError(
                f"no table {name} in {', '.join(self.version.sources)}"
            )
        return df

    def last_appended(self, name: str) -> DataFrame:
        """Return only the rows from the most recent append to a table."""
        return read_parts(self.spark, self.schema(name), self.version.parts[name][-1:])

    def latest(self, name: str, keys: Sequence[str]) -> DataFrame:
        """Return the latest row per key of a table that is updated by appending revisions."""
        df = self.read(name)
        return (
            df.drop("revision")
            if len(self.paths(name)) == 1
            else latest_revisions(df, keys)
        )

    def files(self, name: str) -> set[str]:
        """List a table's current data files."""
        df = self.scan(name)
        return set() if df is None else set(df.inputFiles())

    def noted_files(self, name: str) -> set[str]:
        """Return the files tracked under ``name`` by :meth:`~pagetide.sources.store.Step.note_files`."""
        return (
            set(self.read(name).toArrow()["file"].to_pylist())
            if self.has(name)
            else set()
        )

    def read_partitions(
        self, name: str, column: str, values: Collection[object]
    ) -> DataFrame:
        """Read the given ``<column>=<value>`` partitions of a table, pruning the rest before listing files.

        Parts that are not partitioned by that column are read in full, so callers must still filter the result.
        """
        requested = {f"{column}={value}" for value in values}
        paths = []
        for path in self.paths(name):
            partitions = {
                child
                for child in Folder(self.spark, path).names("")
                if child.startswith(f"{column}=")
            }
            paths += (
                [f"{path}/{child}" for child in sorted(partitions & requested)]
                if partitions
                else [path]
            )
        return self._with_provisional(
            name, read_parts(self.spark, self.schema(name), paths)
        )

    def log_on(self, dates: Collection[str]) -> DataFrame:
        """Return the calls that started on the given dates (e.g. ``2024-01-31``), using partition pruning."""
        start = f"timestamp'{min(dates)}'"
        end = f"timestamp'{max(dates)}' + INTERVAL 1 DAY"
        calls = self.read_partitions(schemas.LOG, LOG_DATE, dates)
        calls = calls.filter(f"begin_timestamp >= {start} AND begin_timestamp < {end}")
        return calls.filter(F.expr("string(to_date(begin_timestamp))").isin(*dates))

    def check_schema(self, name: str) -> None:
        """Raise :class:`SchemaMismatchError` if a declared column is missing or mistyped in the source files."""
        if (path := self.source_path(name)) is None:
            return
        actual_types = dict(
            self.spark.read.option("mergeSchema", "true").parquet(path).dtypes
        )
        optional_columns = schemas.OPTIONAL_COLUMNS.get(name, ())
        for column in schemas.SCHEMAS[name]:
            expected = column.dataType.simpleString()
            actual = actual_types.get(
                column.name, expected if column.name in optional_columns else "missing"
            )
            if actual != expected:
                raise SchemaMismatchError(
                    f"{name}.{column.name} must be {expected} but is {actual} in {path}"
                )

    @property
    def tokens(self) -> DataFrame:
        """The API tokens. Those that a job has flagged as revoked are returned as disabled."""
        tokens = self.read(schemas.TOKENS)
        flags = self.get(TOKEN_FLAGS)
        if flags is None:
            return tokens
        is_enabled = (
            F.when(F.col("revoked"), False)
            .otherwise(F.col("is_enable"))
            .alias("is_enable")
        )
        return tokens.join(flags.select("id", "revoked"), "id", "left").select(
            "id", "value", is_enabled
        )

    @property
    def parents(self) -> DataFrame:
        """The issues to fetch comments for, with their state."""
        return self.read(schemas.PARENTS)

    @property
    def queue(self) -> DataFrame:
        """The outstanding requests."""
        return self.read(schemas.QUEUE)

    @property
    def history(self) -> DataFrame:
        """One row per finalized attempt."""
        return self.read(schemas.HISTORY)

    @property
    def log(self) -> DataFrame:
        """One row per API call."""
        return self.read(schemas.LOG)

    @property
    def results(self) -> DataFrame:
        """The call results reported by fetch workers."""
        return self.read(schemas.RESULTS)

    @property
    def replies(self) -> DataFrame:
        """The recorded API responses."""
        return self.read(schemas.REPLIES)


def read_parts(spark: SparkSession, schema: StructType, parts: list[str]) -> DataFrame:
    """Read the given data directories, regardless of their partition layout."""
    if not parts:
        return empty(spark, schema)
    return (
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*parts)
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from a query plan."""
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )

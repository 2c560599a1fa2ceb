"""Shared streaming helpers for reading a table as a stream and committing each micro-batch exactly once.

A streaming job processes all available files in bounded micro-batches and then stops. It can be rerun on the
same state folder any number of times, and resumes from its checkpoint.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pagetide.schemas import SCHEMAS
from pagetide.sources.store import Step, Store
from pagetide.sources.tables import empty

FILES_PER_BATCH = 1_000

# Retain snapshots for this many batches so that concurrent readers of the state folder have time to finish.
_KEPT_BATCHES = 20

# Keep state on disk rather than on the executor heap, unless the session config overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every partition preallocates megabytes of disk space, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

BatchHandler = Callable[[Step, DataFrame], object]


def read_stream(store: Store, table: str, files_per_batch: int) -> DataFrame:
    """Read the files of a source table as a stream.

    If the table is rewritten, all its rows are delivered again. The consumer must either be idempotent or call
    :meth:`Store.start_over_if_rewritten` first.
    """
    paths = store.source.paths(table)
    if not paths:
        raise FileNotFoundError(
            f"no table {table} in {', '.join(store.source.version.sources)}"
        )
    return stream_files(store.spark, SCHEMAS[table], paths, files_per_batch)


def stream_files(
    spark: SparkSession, schema: StructType, paths: Sequence[str], files_per_batch: int
) -> DataFrame:
    """Create a stream from Parquet files and from folders that may receive new files."""
    # The file source accepts a single path, and can only target individual files through a glob pattern.
    base_dir = os.path.commonprefix(paths).rpartition("/")[0]
    alternatives = ",".join(
        _escape_glob(path.removeprefix(f"{base_dir}/")) for path in paths
    )
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(f"{_escape_glob(base_dir)}/{{{alternatives}}}")


def _escape_glob(path: str) -> str:
    return re.sub(r"[]\[{},*?\\]", r"\\\g<0>", path)


def run_stream(
    store: Store, name: str, df: DataFrame, handler: BatchHandler, mode: str = "append"
) -> None:
    """Call ``handler`` on each micro-batch of ``df`` in its own step, until all available input is processed.

    Spark replays a batch if the job stops between our commit and Spark's. A replayed batch is detected by its
    step key and written to the noop sink, so that only the streaming state is updated. A stream with no input
    processes one empty batch to create its tables.
    """
    run_id = store.run_of(name)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if store.last_key(run_id) == batch_id:
            batch.write.format("noop").mode("append").save()
            return
        with store.step(run_id, batch_id) as step:
            handler(step, batch)
        store.discard_superseded(keep_steps=_KEPT_BATCHES)

    if store.tables.has(name) and store.last_key(run_id) is None:
        raise ValueError(
            f"{name} was begun in another state folder; a stream can only go on where its checkpoint is"
        )
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(commit_batch)
        .trigger(availableNow=True)
    )
    with _default_settings(store.spark):
        query = writer.start(
            checkpointLocation=f"{store.folder.path}/_streams/{run_id}"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if store.last_key(run_id) is None:
        with store.step(run_id, -1) as step:
            handler(step, empty(store.spark, df.schema))


def run_streaming_aggregation(
    store: Store, table: str, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a streaming aggregation, append each batch's updates to ``table``, and return the latest row per key."""
    run_stream(
        store,
        table,
        aggregates,
        lambda step, updates: step.revise(table, updates),
        mode="update",
    )
    return store.tables.latest(table, keys)


@contextmanager
def _default_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults. A query copies the session config on start, so this suffices."""
    missing_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)

"""Spark session configuration, the shared cluster directory, and fault-tolerant lineage truncation."""

from __future__ import annotations

import sys
import tempfile
import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_DIR_SETTING = "spark.checkpoint.dir"

REQUIRED_SETTINGS = {
    # Reports and directory names use UTC dates and hours.
    "spark.sql.session.timeZone": "UTC",
    # JSON objects may contain duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Batches of long strings would otherwise use 64 MB of off-heap executor memory each, with several copies held.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}

_LAUNCH_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Above 2,000 partitions Spark reports only average block sizes, which would hide skew from the planner.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of each column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops rerun the same plans, and a single iteration generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_MIN_REPARTITION_BYTES = 1 << 20
_MAX_REPARTITION_BYTES = 1 << 30
_MAX_COALESCE_BYTES = 1 << 18
_MAX_TOTALS_WAIT_S = 30


def build_session(
    app_name: str = "pagetide",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session configured for the jobs. ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_LAUNCH_SETTINGS, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    return prepare_session(builder.getOrCreate())


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that the library relies on.

    Jobs do this when they open their tables. Call it yourself before using operators directly.
    """
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagetide-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory, for jobs with no explicit output directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/pagetide/run-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def set_aside(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Use instead of :func:`checkpoint` in iterative jobs.

    A checkpoint inherits its plan's size estimate, and a join multiplies the estimates of its inputs. In a loop the
    estimate's digit count doubles every iteration until it exhausts the heap. A file scan uses the actual file size.
    """
    path = path or new_run_dir(rows.sparkSession)
    rows.write.parquet(path)
    return coalesce_if_small(rows.sparkSession.read.schema(rows.schema).parquet(path))


def write_with_metrics(
    rows: DataFrame, write: Callable[[DataFrame], DataFrame], *agg_exprs: str
) -> tuple[Any, ...]:
    """Write ``rows`` and return the result of ``write``, followed by SQL aggregates computed in the same pass.

    ``write`` must run a single action over all rows without shuffling them, because a retried task is counted
    exactly once only in an action's final stage.
    """
    observation = Observation()
    written_df = write(
        rows.observe(observation, *(F.expr(expr).alias(expr) for expr in agg_exprs))
    )
    # Metrics arrive in a listener event, which Spark drops if listeners lag. On timeout, recompute from the output.
    deadline = time.monotonic() + _MAX_TOTALS_WAIT_S
    while not _has_arrived(observation):
        if time.monotonic() >= deadline:
            return written_df, *written_df.selectExpr(*agg_exprs).first()
        time.sleep(0.01)
    metrics = observation.get
    return written_df, *(metrics[expr] for expr in agg_exprs)


def _has_arrived(observation: Observation) -> bool:
    return observation._jo.future().isCompleted()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. For a plain scan, this is based on file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def spread(rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Repartition ``rows`` for expensive per-row work if too few input files would leave most cores idle.

    Tables over 1 GB already split into enough partitions and are returned unchanged, so the shuffle stays small.
    For a streaming DataFrame, size and file count come from its source table, ``stored``.
    """
    stored = rows if stored is None else stored
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        stored.isStreaming
        or not _MIN_REPARTITION_BYTES
        < estimate_size_bytes(stored)
        < _MAX_REPARTITION_BYTES
    ):
        return rows
    return (
        rows.repartition(num_cores)
        if 0 < len(stored.inputFiles()) < num_cores / 2
        else rows
    )


def coalesce_if_small(rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Coalesce ``rows`` to one partition to avoid shuffles if the input (``stored``, when given) is tiny."""
    return (
        rows.coalesce(1)
        if estimate_size_bytes(rows if stored is None else stored)
        <= _MAX_COALESCE_BYTES
        else rows
    )


class CountedDataFrame(NamedTuple):
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> CountedDataFrame:
        """Checkpoint and count ``rows``."""
        return cls.stored(checkpoint(rows))

    @classmethod
    def stored(cls, rows: DataFrame) -> CountedDataFrame:
        """Count ``rows`` that are already materialized."""
        return cls(rows, rows.count())


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so it does not need to be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

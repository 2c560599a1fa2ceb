"""Exact deduplication with stateful streaming, using only DataFrame operations.

Texts are equal if they match after collapsing each run of ASCII whitespace to one space; null is treated as empty.

Two streaming queries run in sequence. The first reduces each new document to an *occurrence* record, stored under
``sightings``: its digest, its id and a *locator* (file path and row number). The second aggregates the occurrences
into RocksDB state that is keyed by digest and never expires, so duplicates are detected however late they arrive.
Texts are never stored in the state. When a digest repeats, the texts are fetched by locator and compared byte for
byte; if they differ (a hash collision), the rows of that digest are grouped by full text from then on.

Only texts with a repeated digest are shuffled: they are fetched from the scan by locator, in bounded batches.
Each task deduplicates locally before any shuffle, so a heavily duplicated text costs only one row per task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pagetide.llm.corpus import doc_id, stored, text_or_empty
from pagetide.llm.locators import LOCATOR_COLUMNS, locator
from pagetide.operators.keyed import lookup, semi_join, salted_lookup
from pagetide.session import new_run_dir
from pagetide.sources.files import Folder
from pagetide.sources.store import Step, Store
from pagetide.streaming.runner import FILES_PER_BATCH, run_stream, stream_files

# Order rows by id, nulls last, and break ties by locator.
_DEDUP_ORDER = "struct(doc_id IS NULL AS unnamed, doc_id, file, row_no)"

_MAX_NAMED_FILES = 10_000
# Maximum number of locators per broadcast; each is sent as an 8-byte hash.
_MAX_BROADCAST_LOCATORS = 500_000

# Tables in the state folder: the changelog of the keyed state, and the digests with hash collisions.
_DIGESTS_TABLE = "digests"
_COLLISIONS_TABLE = "digest_collisions"
# Metadata key for the last ``ingest`` call that was checked for collisions.
_CHECKED_INGEST_KEY = "checked_ingest_no"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces for speed."""
    return F.regexp_replace(text, r"\s(?:\s++|(?<! ))", " ")


def sha256(text: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of the UTF-8 encoded text."""
    return F.sha2(text, 256)


class StreamingDeduplicator:
    """Incrementally deduplicates the documents in a Parquet file or a directory that receives new files.

    Files must not be moved or modified, because locators reference their rows.

    Args:
        documents: Path to the documents.
        state_folder: Where state is persisted between runs; defaults to a new folder under ``spark.checkpoint.dir``.
        schema: Document schema; required only while there is no file to infer it from.
        digest: Hashes a normalised text to a string. Results are exact even with hash collisions.
    """

    def __init__(
        self,
        spark: SparkSession,
        documents: str,
        state_folder: str | None = None,
        schema: StructType | None = None,
        digest: Callable[[Column], Column] = sha256,
    ):
        state_folder = state_folder or new_run_dir(spark)
        self._spark = spark
        self._path = Folder(spark, documents).path
        self._digest = digest
        self._store = Store(spark, state_folder, state_folder)
        self._schema = (
            schema
            or spark.read.option("recursiveFileLookup", "true")
            .parquet(documents)
            .schema
        )
        self._sightings_path = f"{self._store.folder.path}/sightings"

    def ingest(self, files_per_batch: int = FILES_PER_BATCH) -> StreamingDeduplicator:
        """Ingest the files added since the last call, and complete any interrupted call."""
        self._store.mark("ingest")
        new_docs = _with_locators(
            stream_files(self._spark, self._schema, [self._path], files_per_batch)
        )
        occurrences = new_docs.select(
            self._digest(F.col("text")).alias("digest"),
            "doc_id",
            *LOCATOR_COLUMNS,
            F.lit(self._store.tables.version.number).alias("ingest_no"),
        )
        writer = occurrences.writeStream.format("parquet").trigger(availableNow=True)
        query = writer.start(
            self._sightings_path,
            checkpointLocation=f"{self._store.folder.path}/_streams/sightings",
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

        state = self._sightings(self._spark.readStream).groupBy("digest")
        state = state.agg(
            F.expr(f"min({_DEDUP_ORDER}) AS keeper"),
            F.expr("min(struct(ingest_no, file, row_no)) AS original"),
            F.expr("count(*) AS group_size"),
            F.expr("max(ingest_no) AS last_ingest_no"),
        )
        run_stream(self._store, _DIGESTS_TABLE, state, self._check_hits, mode="update")
        return self

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and locator per ingested document.

        Exactly one row is kept per group of equal texts: the one with the smallest id. Null ids sort last, and ties
        are broken by file path and row number.
        """
        tables = self._store.tables
        occurrences = self._sightings(self._spark.read).filter(
            f"ingest_no <= {tables.version.notes.get(_CHECKED_INGEST_KEY, 0)}"
        )
        # Groups only grow, so a digest with no row of group_size > 1 has a single document, which is kept.
        groups = tables.read(_DIGESTS_TABLE).filter("group_size > 1").groupBy("digest")
        groups = groups.agg(
            F.min("keeper").alias("keeper"), F.max("group_size").alias("group_size")
        )
        resolved = salted_lookup(occurrences, groups, ["digest"]).withColumns(
            {
                "keeper": F.expr(f"coalesce(keeper, {_DEDUP_ORDER})"),
                "group_size": F.expr("coalesce(group_size, 1)"),
            }
        )
        if not (collisions := tables.read(_COLLISIONS_TABLE)).isEmpty():
            resolved_by_text = self._group_by_bytes(
                semi_join(occurrences, collisions, ["digest"])
            )
            resolved = resolved.join(collisions, "digest", "left_anti").unionByName(
                resolved_by_text
            )
        is_kept = "file = keeper.file AND row_no = keeper.row_no AS kept"
        return resolved.selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            is_kept,
            "digest",
            *LOCATOR_COLUMNS,
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated documents with all their original columns and values."""
        kept_locators = self.decisions().filter("kept").select(*LOCATOR_COLUMNS)
        return (
            self._documents()
            .join(kept_locators, LOCATOR_COLUMNS, "left_semi")
            .select("document.*")
        )

    def _check_hits(self, step: Step, updates: DataFrame) -> None:
        """Append state updates and detect collisions by comparing new duplicates with their digest's first text."""
        updates = step.append(_DIGESTS_TABLE, updates)
        last_checked = step.notes.get(_CHECKED_INGEST_KEY, 0)
        latest_ingest = step.notes[_CHECKED_INGEST_KEY] = updates.selectExpr(
            f"coalesce(max(last_ingest_no), {last_checked})"
        ).first()[0]
        duplicate_groups = updates.filter("group_size > 1")
        unchecked = self._sightings(self._spark.read).filter(
            f"ingest_no > {last_checked} AND ingest_no <= {latest_ingest}"
        )
        duplicates = salted_lookup(
            unchecked, duplicate_groups.select("digest"), ["digest"], "left_semi"
        ).select(*LOCATOR_COLUMNS)
        originals = duplicate_groups.filter(
            f"original.ingest_no <= {last_checked}"
        ).select("original.file", "original.row_no")
        texts = (
            self._texts_at(stored(duplicates.unionByName(originals)))
            .select("text")
            .distinct()
        )
        digest_counts = texts.groupBy(
            self._digest(F.col("text")).alias("digest")
        ).count()
        step.append(
            _COLLISIONS_TABLE, digest_counts.filter("count > 1").select("digest")
        )

    def _group_by_bytes(self, occurrences: DataFrame) -> DataFrame:
        rows = stored(self._with_texts(occurrences))
        groups = rows.groupBy("text").agg(
            F.expr(f"min({_DEDUP_ORDER}) AS keeper"), F.count("*").alias("group_size")
        )
        return salted_lookup(rows, groups, ["text"]).drop("text")

    def _with_texts(self, locators: DataFrame) -> DataFrame:
        """Join each locator to its normalised text."""
        locators = stored(locators)
        return lookup(self._texts_at(locators), locators, LOCATOR_COLUMNS, "inner")

    def _texts_at(self, locators: DataFrame) -> DataFrame:
        """Return locator and normalised text for any number of materialised locators; see :func:`_fetch_by_locator`."""
        texts = self._documents().select(*LOCATOR_COLUMNS, "document.text")
        # Files are assigned to batches by hash, so target half the broadcast limit to allow for skew.
        num_batches = math.ceil(2 * locators.count() / _MAX_BROADCAST_LOCATORS)
        fetched = (
            _fetch_in_batches(texts, locators, num_batches)
            if num_batches > 1
            else _fetch_by_locator(texts, locators)
        )
        return fetched.withColumn("text", normalize_whitespace(text_or_empty()))

    def _documents(self) -> DataFrame:
        return _with_locators(
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._path)
        )

    def _sightings(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        schema = "digest string, doc_id long, file string, row_no long, ingest_no int"
        return reader.schema(schema).parquet(self._sightings_path)


def _with_locators(scan: DataFrame) -> DataFrame:
    """Return the rows of a Parquet scan with their locators and normalised texts."""
    text = normalize_whitespace(text_or_empty()).alias("text")
    document = F.struct("*").alias("document")
    return scan.select(doc_id(), text, *locator(scan), document)


def _fetch_by_locator(rows: DataFrame, locators: DataFrame) -> DataFrame:
    """Filter a scan by materialised locators. A locator hash collision may very rarely add an extra row.

    If few files are referenced, the rest are pruned. Rows are shuffled only if there are too many locators to broadcast.
    """
    file_counts = locators.groupBy("file").count().take(_MAX_NAMED_FILES + 1)
    if len(file_counts) <= _MAX_NAMED_FILES:
        rows = rows.filter(F.col("file").isin([file for file, _ in file_counts]))
        num_locators = sum(count for _, count in file_counts)
    else:
        num_locators = locators.count()
    join_key = F.xxhash64(*LOCATOR_COLUMNS).alias("key")
    keys = (
        F.broadcast(locators.select(join_key))
        if num_locators <= _MAX_BROADCAST_LOCATORS
        else locators.select(join_key)
    )
    return lookup(rows.select("*", join_key), keys, ["key"], "left_semi").drop("key")


def _fetch_in_batches(
    rows: DataFrame, locators: DataFrame, num_batches: int
) -> DataFrame:
    """Run :func:`_fetch_by_locator` in batches partitioned by file, so each file is still read only once."""
    spark = rows.sparkSession
    run_dir = new_run_dir(rows.sparkSession)
    batch_expr = F.pmod(F.xxhash64("file"), num_batches)
    locators.select(*LOCATOR_COLUMNS, batch_expr.alias("portion")).write.partitionBy(
        "portion"
    ).parquet(f"{run_dir}/locators")
    partitioned = spark.read.parquet(f"{run_dir}/locators")
    for (batch_id,) in partitioned.select("portion").distinct().collect():
        fetched = _fetch_by_locator(
            rows.filter(batch_expr == batch_id),
            partitioned.filter(F.col("portion") == batch_id),
        )
        fetched.write.mode("append").parquet(f"{run_dir}/picked")
    return spark.read.schema(rows.schema).parquet(f"{run_dir}/picked")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one row of ``docs`` per text; see :meth:`StreamingDeduplicator.decisions` for which is kept.

    The rows are first written to the shared folder, because only file-backed rows have locators.
    """
    spark = docs.sparkSession
    path = new_run_dir(docs.sparkSession)
    docs.write.parquet(path)
    return (
        StreamingDeduplicator(spark, path, schema=docs.schema).ingest().kept_documents()
    )

"""Read the request log from a relational database's CSV dump."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pagetide.functions.headers import AUTHORIZATION, SECRET_MASK
from pagetide.schemas import LOG, SCHEMAS, columns_of
from pagetide.session import new_run_dir, set_aside
from pagetide.sources.files import Folder

# Spark reads a multi-line CSV file in a single task, so files above this size are split first.
MAX_FILE_BYTES = 128 << 20

# These columns are logged before a call is made, so every valid record has them.
_REQUIRED_COLUMNS = ("id", "guid", "request_id", "token_id", "url", "begin_timestamp")

_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

# Only a leading quote starts a quoted field, so a stray quote does not affect later records.
_REST_OF_QUOTED_FIELD = r'(?:[^"]++|"")*+"[^,]*+'
_FIELD = rf'(?:"{_REST_OF_QUOTED_FIELD}|(?!")[^,]*+)'
_WHOLE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_REST_OF_RECORD = rf"\A{_REST_OF_QUOTED_FIELD}(?:,{_FIELD})*+\z"


def read_log_dump(
    spark: SparkSession, path: str, splits_path: str | None = None
) -> DataFrame:
    """Read the log columns, adding ``defect`` for invalid records and ``raw_record`` for malformed ones.

    Files are UTF-8 with a header row and LF record separators. Quoted fields may span lines and escape
    quotes by doubling them. An empty field is null unless it is quoted.

    Each file is read by one task. Files in ``splits_path``, from :func:`cut_large_files`, replace the large files.
    """
    schema = StructType([*SCHEMAS[LOG], StructField("raw_record", StringType())])
    read_csv = partial(
        spark.read.csv,
        schema=schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        lineSep="\n",
        escape='"',
        emptyValue="",
        # Spark reads an unquoted empty field as this sentinel, then converts it to null. The default, an
        # empty string, would also convert quoted empty fields to null.
        nullValue=uuid.uuid4().hex,
        columnNameOfCorruptRecord="raw_record",
    )
    records_df = read_csv(path)
    if splits_path:
        records_df = (
            records_df.filter(~_needs_splitting())
            .select(*schema.names)
            .union(read_csv(splits_path))
        )
    missing_field = " OR ".join(f"{name} IS NULL" for name in _REQUIRED_COLUMNS)
    defect_expr = f"CASE WHEN raw_record IS NOT NULL THEN 'malformed' WHEN {missing_field} THEN 'missing_field' END"
    masked_record = F.regexp_replace(
        "raw_record", rf'(?i){AUTHORIZATION}"*\s*:\s*"*[^"]*', SECRET_MASK
    )
    # Null out the fields of malformed records: values, including credentials, may have shifted to the wrong columns.
    log_cols = [
        F.expr(f"IF(raw_record IS NULL, {name}, NULL) AS {name}")
        for name in columns_of(LOG)
    ]
    return records_df.select(
        *log_cols,
        F.expr(defect_expr).alias("defect"),
        masked_record.alias("raw_record"),
    )


@contextmanager
def cut_large_files(spark: SparkSession, path: str) -> Iterator[str | None]:
    """Split large dump files at record boundaries and yield the output directory, or ``None`` if there are none.

    Each split is roughly the size of a Spark text input block. Compressed files are not split.
    The splits contain unmasked credentials, so they are deleted when the context exits.
    """
    text_df = spark.read.text(path, lineSep="\n").filter(_needs_splitting())
    if text_df.isEmpty():
        yield None
        return
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        # Whether the line ends inside quotes, assuming it starts outside (opens) or inside (stays_open) them.
        (~F.col("value").rlike(_WHOLE_RECORD)).alias("opens"),
        (~F.col("value").rlike(_REST_OF_RECORD)).alias("stays_open"),
    )
    temp_dir = Folder(spark, new_run_dir(spark))
    try:
        # Materialize the lines: a second scan would have different block boundaries if the cluster had been resized.
        _write_splits(
            set_aside(lines_df, f"{temp_dir.path}/lines"), f"{temp_dir.path}/pieces"
        )
        yield f"{temp_dir.path}/pieces"
    finally:
        temp_dir.delete("lines")
        temp_dir.delete("pieces")


def _needs_splitting() -> Column:
    """Return a predicate for large uncompressed files. Spark applies it to the listing before opening any file."""
    return (F.col("_metadata.file_size") > MAX_FILE_BYTES) & ~F.col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_FILE_PATTERN)


def _write_splits(lines_df: DataFrame, path: str) -> None:
    """Split before the first record that starts in each block, and write each split as a file with a header row."""
    spark = lines_df.sparkSession
    boundaries = []
    headerless_ids = []
    split_id = -1
    in_quotes = False
    for block in _summarize_blocks(lines_df).orderBy("file", "block").collect():
        is_first_block = not boundaries or block.file != boundaries[-1]["file"]
        if is_first_block:
            split_id, in_quotes = split_id + 1, False
        split_after = (
            block.last_line if is_first_block else block.first_end if in_quotes else -1
        )
        boundaries.append(
            {
                "file": block.file,
                "block": block.block,
                "piece": split_id,
                "cut_after": split_after,
            }
        )
        if split_after < block.last_line:
            split_id += 1
            headerless_ids.append(split_id)
        in_quotes = (
            in_quotes if block.settled is None else block.settled
        ) != block.flipped

    headers_df = spark.createDataFrame(
        pa.table({"piece": pa.array(headerless_ids, pa.int32())})
    )
    headers_df = headers_df.select(
        "piece", F.lit(-1), F.lit(-1), F.lit(",".join(columns_of(LOG)))
    )
    df = lines_df.join(
        F.broadcast(spark.createDataFrame(pa.Table.from_pylist(boundaries))),
        ["file", "block"],
    )
    df = df.selectExpr(
        "int(piece + int(line > cut_after)) AS piece", "block", "line", "value"
    ).union(headers_df)
    sorted_df = df.repartitionById(split_id + 1, "piece").sortWithinPartitions(
        "block", "line"
    )
    sorted_df.select("value").write.option("maxRecordsPerFile", 0).text(
        path, lineSep="\n"
    )


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Return one row per block, used to find record boundaries once the block's initial quote state is known.

    ``first_end`` is the block's last line that belongs to a record continued from the previous block, if any. Most
    lines end in the same quote state regardless of their initial state: ``settled`` is true if the last such line ends
    inside quotes, or null if there is no such line. ``flipped`` indicates whether later lines invert that state.
    """
    blocks_df = lines_df.groupBy("file", "block").agg(
        F.expr("max(line) AS last_line"),
        F.expr(
            "coalesce(min(line) FILTER (WHERE NOT stays_open), max(line)) AS first_end"
        ),
        F.expr("max(line) FILTER (WHERE opens AND stays_open) AS last_open"),
        F.expr("max(line) FILTER (WHERE opens = stays_open) AS last_settled"),
        F.expr("collect_list(line) FILTER (WHERE opens AND NOT stays_open) AS flips"),
    )
    settled_expr = (
        "IF(last_settled IS NULL, NULL, last_settled <=> last_open) AS settled"
    )
    flipped_expr = "size(filter(flips, line -> line > coalesce(last_settled, -1))) % 2 = 1 AS flipped"
    return blocks_df.selectExpr(
        "file", "block", "last_line", "first_end", settled_expr, flipped_expr
    )

"""Select rows of a Parquet table by physical location, broadcasting the selection to avoid shuffling the texts.

A *locator* is a row's file path and row number. A set of locators is encoded as per-file bitmaps with one bit per
row, so locators for up to a billion rows can be broadcast. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.corpus import stored

LOCATOR_COLUMNS = ["file", "row_no"]

MAX_BITMAP_BYTES_SETTING = "spark.pagetide.maxBitmapBytes"

_MAX_BITMAP_BYTES = 128 << 20
_MAX_NAMED_FILES = 10_000
# Number of bits in a Spark bitmap.
_BLOCK_ROWS = 32_768


def locator(scan: DataFrame) -> list[Column]:
    """Return the :data:`LOCATOR_COLUMNS` expressions for a batch or streaming Parquet scan."""
    metadata = scan.metadataColumn("_metadata")
    return [metadata["file_path"].alias("file"), metadata["row_index"].alias("row_no")]


def has_locators(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a plain Parquet scan that reads each file once, so that locators are unique."""
    plan = rows._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return False
    return len(plan.relation().inputFiles()) == len(rows._jdf.inputFiles())


def join_on_locator(rows: DataFrame, locators: DataFrame) -> DataFrame:
    """Inner join wide ``rows`` from a scan with the distinct rows of ``locators`` on :data:`LOCATOR_COLUMNS`.

    Extra columns in ``locators`` should have low cardinality, since each value gets its own bitmaps. If few files are
    referenced, the rest are pruned. If the bitmaps exceed :data:`MAX_BITMAP_BYTES_SETTING`, this falls back to a
    regular join with the same result; the join key is unique, so there is no partition skew.
    """
    extra_columns = [name for name in locators.columns if name not in LOCATOR_COLUMNS]
    block = F.expr(f"row_no DIV {_BLOCK_ROWS}").alias("block")
    bitmap = F.bitmap_construct_agg(F.col("row_no") % _BLOCK_ROWS).alias("bitmap")
    bitmaps = stored(locators.groupBy("file", block, *extra_columns).agg(bitmap))

    files = [
        file for (file,) in bitmaps.select("file").distinct().take(_MAX_NAMED_FILES + 1)
    ]
    if len(files) <= _MAX_NAMED_FILES:
        rows = rows.filter(F.col("file").isin(files))

    total_bytes = F.sum(
        F.octet_length("bitmap")
        + F.octet_length(F.struct("file", "block", *extra_columns).cast("string"))
    )
    max_bytes = int(
        rows.sparkSession.conf.get(MAX_BITMAP_BYTES_SETTING, str(_MAX_BITMAP_BYTES))
    )
    if bitmaps.select(F.zeroifnull(total_bytes)).first()[0] > max_bytes:
        return rows.join(locators, LOCATOR_COLUMNS).select(
            *rows.columns, *extra_columns
        )
    byte_expr = f"int(conv(hex(substring(bitmap, int(row_no % {_BLOCK_ROWS} DIV 8) + 1, 1)), 16, 10))"
    joined = rows.select("*", block).join(F.broadcast(bitmaps), ["file", "block"])
    return joined.filter(f"getbit({byte_expr}, int(row_no % 8)) = 1").select(
        *rows.columns, *extra_columns
    )

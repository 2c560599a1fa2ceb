"""Helpers for reading documents, building row keys and applying operator results to the input rows."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.session import CountedDataFrame, new_run_dir, prepare_session, spread

ROW_KEY = ["row_id", "row_hash"]

_MAX_ID = 2**63 - 1


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a source folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session for the operators and read a table from a source folder."""
    return prepare_session(spark).read.parquet(table_path(folder, name))


def tokenizer_path(file_name: str) -> str:
    """Return the path of a vocabulary file in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def doc_id() -> Column:
    """Return the document id cast to ``bigint``."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the id, text and any extra columns from ``docs``, partitioned for expensive per-row processing."""
    return spread(docs.select(doc_id(), text_or_empty(), *extra_cols), docs)


def fold_index(num_folds: int) -> Column:
    """Hash the document id to a zero-based fold for holdout splits; null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def row_key(*content_cols: str) -> list[Column]:
    """Build the :data:`ROW_KEY` columns, which identify a row by its id and a hash of ``content_cols``.

    Keys are never null and sort by id, with null ids last. Rows with the same id but different content get
    different keys.
    """
    row_hash = F.xxhash64(
        *(
            part
            for name in content_cols
            for part in (F.isnull(name), F.col(name).cast("string"))
        )
    )
    return [
        F.coalesce(doc_id(), F.lit(_MAX_ID)).alias("row_id"),
        row_hash.alias("row_hash"),
    ]


def repeat_rows(
    docs: DataFrame, key_cols: list[Column], counts: DataFrame
) -> DataFrame:
    """For each row key in ``counts``, pick one row of ``docs`` matching on ``key_cols`` and emit it ``copies`` times."""
    positive_counts = counts.filter("copies > 0").select(*ROW_KEY, "copies")
    joined = docs.select(*key_cols, F.struct("*").alias("row")).join(
        positive_counts, ROW_KEY
    )
    ranked = joined.withColumn(
        "nth", F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("row_id"))
    )
    return (
        ranked.filter("nth = 1")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner accurate size stats.
    """
    path = new_run_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_by_row_count(
    counted_df: CountedDataFrame, rows_per_task: int
) -> DataFrame:
    """Coalesce to at most the partitions the row count requires, which keeps iterative algorithms cheap."""
    return counted_df.rows.coalesce(max(1, math.ceil(counted_df.size / rows_per_task)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

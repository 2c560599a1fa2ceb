"""Pipeline from raw documents to packed training sequences: filter, exact and near dedup, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return rows of ``docs`` unchanged, including any extra columns. Handling of nulls, empty texts and duplicate rows is
documented on each stage's operator in :mod:`pagetide.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.llm import queries
from pagetide.llm.corpus import read_table, stored

STAGES = [
    ("toxicity", queries.drop_toxic),
    ("exact_dedup", queries.drop_exact_duplicates),
    ("simhash_near_dedup", queries.drop_near_duplicates),
    ("source_mixing", queries.mix_sources),
    ("best_fit_packing", queries.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a source folder and return the packed output.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back for the next stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

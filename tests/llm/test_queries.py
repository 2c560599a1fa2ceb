import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from pagetide.llm import queries
from pagetide.llm.__main__ import main
from pagetide.llm.corpus import read_table, stored
from tests.llm.samples import (
    make_df,
    sorted_rows,
    requires_vocabularies,
    make_edge_case_documents,
)

pytestmark = requires_vocabularies

PER_DOCUMENT_QUERY_COLUMNS = {
    queries.line_templates: "doc_id n_lines n_dropped dropped_lines text",
    queries.personal_data: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    queries.leaked_secrets: "doc_id n_assign n_access n_hex base_sha256 spans",
    queries.lattice_likelihood: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.exact_duplicates: "doc_id keep_id group_size kept text_sha256",
    queries.source_mix: "doc_id size source_size target taken copies",
    queries.simhash_near_duplicates: "doc_id fingerprint component_id kept",
    queries.toxicity_scores: "doc_id held_out score predicted",
}


def write_source_documents(spark, source_dir, docs):
    docs.write.parquet(str(source_dir / "documents.parquet"))
    make_df(spark, [(4, 0)], "doc_id long, toxic int").write.parquet(
        str(source_dir / "labels.parquet")
    )
    return str(source_dir)


@pytest.mark.parametrize("job", PER_DOCUMENT_QUERY_COLUMNS)
def test_job_returns_one_row_per_document_and_handles_empty_input(
    spark, data_dir, tmp_path, job
):
    source_dir = str(data_dir / "sf0.001")
    report_df = job(spark, source_dir)
    docs = read_table(spark, source_dir, "documents")
    assert report_df.columns == PER_DOCUMENT_QUERY_COLUMNS[job].split()
    assert sorted(report_df.select("doc_id").collect()) == sorted(
        docs.select("doc_id").collect()
    )
    assert (
        job(
            spark, write_source_documents(spark, tmp_path, make_df(spark, []))
        ).collect()
        == []
    )


def test_cli_writes_report(spark, data_dir, output):
    source_dir = str(data_dir / "sf0.001")
    main(["embedding_near_duplicates", source_dir, output])
    assert (
        spark.read.parquet(output).count()
        == read_table(spark, source_dir, "embeddings").count()
    )


def test_exact_duplicates_match_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(str(data_dir / "sf0.01" / "documents.parquet")).create_view(
        "documents"
    )
    actual = queries.exact_duplicates(spark, str(data_dir / "sf0.01")).collect()
    assert sorted_rows(actual) == sorted_rows(
        connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    )


def test_toxicity_is_accurate_on_held_out_labels(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    rows = (
        queries.toxicity_scores(spark, source_dir)
        .join(read_table(spark, source_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 100 * confusion_matrix[0, 1]
    )


def test_every_pipeline_stage_transforms_its_input(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    stage_dfs = [read_table(spark, source_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], source_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(df.collect()) for df in stage_dfs[:-1]
    )
    assert (
        raw > non_toxic > exact_deduped > near_deduped
        and near_deduped.total() > 0.7 * raw.total()
    )
    assert mixed.keys() < near_deduped.keys() and max(mixed.values()) in (2, 3)
    first_chunks = stage_dfs[-1].filter("piece = 0").collect()
    assert Counter(row.doc_id for row in first_chunks) == Counter(
        row.doc_id for row in mixed.elements()
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    chunks = corpus_pipeline.run(
        spark, write_source_documents(spark, tmp_path, make_edge_case_documents(spark))
    ).collect()
    assert {row.doc_id for row in chunks} == {None, 4, 5, 6, 7, 8}


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_source_documents(spark, tmp_path, make_df(spark, []))
        ).collect()
        == []
    )

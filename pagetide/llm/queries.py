"""Jobs that run each operator with its production settings on the tables in a source folder.

The tables are ``documents``, ``embeddings`` and ``labels``. Jobs return flat schemas; the functions that
take ``docs`` are corpus pipeline stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm import (
    exact_dedup,
    lm_scoring,
    mixing,
    pii,
    secret_scan,
    simhash,
    spans,
    toxicity,
)
from pagetide.llm.corpus import fold_index, read_table, table_path, tokenizer_path
from pagetide.llm.embedding_dedup import embedding_groups
from pagetide.llm.lattice import Vocabulary
from pagetide.llm.line_dedup import drop_recurring_lines
from pagetide.llm.packing import Capacity, pack
from pagetide.llm.pii_labelers import BASE_PII_KINDS
from pagetide.llm.tokenizing import tokenize_and_split
from pagetide.session import prepare_session

PACKING_TOKENIZER = "word_bpe_49k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"

# DuckDB SQL equivalent of :func:`exact_duplicates`.
EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

_FOLDS = 5
_TOXICITY_TEST_FOLD = 0
_LIKELIHOOD_TEST_FOLD = 1


def embedding_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's near-duplicate group and its number of neighbours with cosine similarity of at least 0.9."""
    return embedding_groups(read_table(spark, source, "embeddings"))


def line_templates(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines whose template also appears in an earlier document."""
    cleaned = drop_recurring_lines(read_table(spark, source, "documents")).documents
    dropped_exprs = (
        "size(dropped_lines) AS n_dropped",
        "array_join(dropped_lines, ',') AS dropped_lines",
    )
    return cleaned.selectExpr("doc_id", "n_lines", *dropped_exprs, "text")


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Report the PII spans in each document."""
    findings = pii.find_personal_data(read_table(spark, source, "documents")).documents
    return _span_report(
        findings, F.filter("spans", lambda span: span["is_base"]), BASE_PII_KINDS
    )


def leaked_secrets(
    spark: SparkSession, source: str, ledger_folder: str | None = None
) -> DataFrame:
    """Report the spans containing secrets in each document. With a ``ledger_folder``, reruns scan only new content."""
    findings = secret_scan.BlobLedger(spark, ledger_folder).scan(
        read_table(spark, source, "documents")
    )
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return _span_report(
        findings, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def lattice_likelihood(
    spark: SparkSession, source: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Score each document's likelihood under subword and whole-word models trained on 80% of the documents."""
    vocabulary = Vocabulary.load(vocabulary_file or tokenizer_path(SCORING_VOCABULARY))
    held_out = fold_index(_FOLDS) == _LIKELIHOOD_TEST_FOLD
    return lm_scoring.score_documents(
        read_table(spark, source, "documents"), vocabulary, held_out
    )


def exact_duplicates(
    spark: SparkSession, source: str, state_folder: str | None = None
) -> DataFrame:
    """Map each document to the canonical document for its text. With a ``state_folder``, reruns read only new files."""
    stream = exact_dedup.StreamingDeduplicator(
        spark, table_path(source, "documents"), state_folder
    )
    return (
        stream.ingest()
        .decisions()
        .selectExpr("doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256")
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report the words sampled from each document when source weights cycle through 5, 2 and 1."""
    plan = mixing.plan_mix(read_table(spark, source, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def simhash_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its connected component at a Hamming distance of at most 4."""
    groups = simhash.simhash_groups(read_table(spark, source, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of 2,048 tokens."""
    return pack_sequences(spark, read_table(spark, source, "documents"), source)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of 80% of the documents."""
    docs = read_table(spark, source, "documents")
    scored = toxicity.score_documents(docs, _train_toxicity_model(spark, docs, source))
    return scored.select(
        "doc_id",
        fold_index(_FOLDS).eqNullSafe(_TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        "predicted",
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop the ``docs`` classified as toxic by a model trained on their labels in the source folder."""
    return toxicity.drop_toxic(docs, _train_toxicity_model(spark, docs, source))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Deduplicate ``docs`` by text."""
    prepare_session(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Keep one document per group of SimHash near-duplicates."""
    prepare_session(spark)
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Resample ``docs`` to match the source mix. Copies share the same ``doc_id``."""
    prepare_session(spark)
    return mixing.mix_documents(docs)


def pack_sequences(
    spark: SparkSession, docs: DataFrame, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize and pack ``docs``, returning each piece's sequence position and a checksum of its token ids."""
    prepare_session(spark)
    capacity = Capacity()
    pieces = tokenize_and_split(
        docs,
        tokenizer_file or tokenizer_path(PACKING_TOKENIZER),
        capacity.longest_piece,
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def _train_toxicity_model(
    spark: SparkSession, docs: DataFrame, source: str
) -> toxicity.ToxicityModel:
    return toxicity.train(
        docs,
        read_table(spark, source, "labels").filter(
            fold_index(_FOLDS) != _TOXICITY_TEST_FOLD
        ),
    )


def _span_report(
    findings: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Report per-kind counts and a digest of ``base_spans``, plus a listing of all spans."""
    return findings.withColumn("base", base_spans).select(
        "doc_id",
        *(spans.count_spans(F.col("base"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(spans.listing(F.col("base")), 256).alias("base_sha256"),
        spans.listing(F.col("spans")).alias("spans"),
    )

"""Incremental secret scanning, backed by a ledger so that content is never scanned twice with the same rule.

Each document version is content-addressed by the SHA-256 of its text, its *blob*. The ledger records the rule
versions each blob has been scanned with, along with their findings. A scan processes only the (blob, rule) pairs
missing from the ledger: new content with all rules, and existing content with new or changed rules. Findings are
stored as offsets, so the ledger contains no secrets.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pagetide.llm.corpus import doc_id, stored, select_texts, text_or_empty
from pagetide.llm.locators import has_locators, locator, join_on_locator
from pagetide.llm.spans import sort_spans
from pagetide.llm.words import text_chunks
from pagetide.operators.keyed import salted_lookup
from pagetide.session import new_run_dir, register_module_by_value, spread
from pagetide.sources.store import Store
from pagetide.sources.tables import empty

register_module_by_value(__name__)

_LEDGER_TABLE = "blob_ledger"
_FINDING_TYPE = pa.struct(
    [
        ("rule", pa.int64()),
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
    ]
)
_LEDGER_SCHEMA = pa.schema(
    [
        ("blob", pa.binary()),
        ("rules", pa.list_(pa.int64())),
        ("findings", pa.list_(_FINDING_TYPE)),
    ]
)


@dataclass(frozen=True)
class Rule:
    """A regex rule that finds leftmost, non-overlapping matches whose ``group`` has at least ``min_length`` characters.

    The pattern must be valid in both Python and RE2, because RE2 is used to prefilter the texts.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    @property
    def version(self) -> int:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each finding."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group]) >= self.min_length:
                yield match.span()


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus other common credential formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,32}-----)?",
    ),
    Rule(
        "web_token",
        r"\beyJ[A-Za-z0-9_-]{8,500}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
    Rule(
        "authorization",
        r"(?i)\bauthorization[\"']?: *[\"']?(?:bearer|basic|token) +[A-Za-z0-9+/_.=~-]{12,}",
    ),
    Rule(
        "prefixed_token",
        r"\b(?:gh[opsur]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
)


class BlobLedger:
    """A record of scanned blobs and their findings, persisted in a state directory.

    Args:
        state_dir: Where the ledger is persisted between runs. Defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, state_dir: str | None = None):
        state_dir = state_dir or new_run_dir(spark)
        self._store = Store(spark, state_dir, state_dir)

    @property
    def entries(self) -> DataFrame:
        """One row per scan of a ``blob``, with the versions of the ``rules`` that ran and their ``findings``."""
        entries = self._store.tables.get(_LEDGER_TABLE)
        return (
            empty(self._store.spark, from_arrow_schema(_LEDGER_SCHEMA))
            if entries is None
            else entries
        )

    def scan(
        self,
        versions: DataFrame,
        rules: Sequence[Rule] = RULES,
        path: Sequence[str] = (),
    ) -> DataFrame:
        """Update the ledger and return ``doc_id``, ``blob`` and ``spans`` for each row of ``versions``.

        A document may have any number of rows, one per historical version. The columns named in ``path``, such as
        a file name and a revision, are returned in a ``path`` struct. Spans are sorted by start offset, then by rule
        order. Findings from rules not in ``rules`` are excluded. Null text is treated as the empty blob, which has no
        findings. The ledger is updated in a single commit, so an interrupted scan leaves it unchanged.
        """
        path_cols = [F.struct(*path).alias("path")] if path else []
        blob_refs = stored(
            versions.select(
                doc_id(), _blob_digest(), *path_cols, _row_reference(versions)
            )
        )
        rule_versions = F.lit([rule.version for rule in rules]).cast("array<long>")

        # Read each pending blob's text from one representative row, so duplicates are never passed downstream.
        blobs = blob_refs.groupBy("blob").agg(F.min("holder").alias("holder"))
        blobs = blobs.join(self._known("rules"), "blob", "left")
        pending_rules = F.coalesce(
            F.array_except(rule_versions, "rules"), rule_versions
        )
        pending_blobs = stored(
            blobs.withColumn("rules", pending_rules).where("size(rules) > 0")
        )
        if not pending_blobs.isEmpty():
            texts = _fetch_blob_texts(versions, pending_blobs)
            with self._store.step("scan") as step:
                scanned = texts.mapInArrow(
                    partial(_scan_blobs, rules), from_arrow_schema(_LEDGER_SCHEMA)
                )
                step.append(_LEDGER_TABLE, scanned.distinct())

        active_findings = F.filter(
            "findings", lambda finding: F.array_contains(rule_versions, finding["rule"])
        )
        spans = F.transform(active_findings, lambda finding: finding.dropFields("rule"))
        blob_spans = self._known("findings").select(
            "blob", sort_spans(spans, [rule.kind for rule in rules]).alias("spans")
        )
        blob_refs = blob_refs.drop("holder")
        result = salted_lookup(blob_refs, blob_spans, ["blob"]).select(
            *blob_refs.columns, "spans"
        )
        return result.withColumns(
            {"blob": F.lower(F.hex("blob")), "spans": F.coalesce("spans", F.array())}
        )

    def _known(self, column: str) -> DataFrame:
        """Concatenate an array column across all scans of each blob. A blob has at most one scan per rule version."""
        entries = self.entries.where(F.size(column) > 0)
        return entries.groupBy("blob").agg(
            F.flatten(F.collect_list(column)).alias(column)
        )


def _blob_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")


def _row_reference(versions: DataFrame) -> Column:
    """Return a key for joining back to the source row: its locator if available, otherwise a hash of its id."""
    return (
        F.struct(*locator(versions)) if has_locators(versions) else F.xxhash64(doc_id())
    ).alias("holder")


def _fetch_blob_texts(versions: DataFrame, pending_blobs: DataFrame) -> DataFrame:
    """Return each pending blob with its ``text`` and the ``rules`` still to run on it.

    Parquet tables are read in place. Other inputs are joined, since materializing them would copy their secrets.
    """
    if has_locators(versions):
        texts = join_on_locator(
            versions.select(text_or_empty(), *locator(versions)),
            pending_blobs.select("holder.*", "rules"),
        )
        return spread(texts.select("rules", "text"), versions).select(
            _blob_digest(), "rules", "text"
        )
    texts = select_texts(versions).select(
        "text", _blob_digest(), _row_reference(versions)
    )
    return texts.join(pending_blobs, ["holder", "blob"]).select("blob", "rules", "text")


def _scan_blobs(
    rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rules_by_version = {rule.version: rule for rule in rules}
    for chunk in text_chunks(batches):
        findings = [[] for _ in range(len(chunk))]
        row_indices = pc.list_parent_indices(chunk["rules"])
        pending_rules = pc.list_flatten(chunk["rules"])
        for version, rule in rules_by_version.items():
            rows = row_indices.filter(pc.equal(pending_rules, version))
            for row in rows.filter(
                pc.match_substring_regex(chunk["text"].take(rows), rule.pattern)
            ).to_pylist():
                findings[row] += [
                    (version, rule.kind, *span)
                    for span in rule.spans(chunk["text"][row].as_py())
                ]
        yield pa.record_batch(
            [
                chunk["blob"],
                chunk["rules"],
                pa.array(findings, pa.list_(_FINDING_TYPE)),
            ],
            schema=_LEDGER_SCHEMA,
        )

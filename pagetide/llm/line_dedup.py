"""Remove boilerplate lines by mining templates with a fixed-depth parse tree (based on He et al., "Drain", 2017).

The tree routes a line to a *leaf* by its token count and then by its leading tokens; tokens with digits are masked
as variables up front. Within a leaf, a token's *support* is the number of lines that have it at the same position.
A line's template keeps its highest-support tokens fixed and treats the rest as variables. Unlike merging lines
incrementally, this does not depend on row order or partitioning.

Lines are shuffled as token hashes. Support is counted locally for leaves that fit in a single task. Hot (oversized)
leaves are instead counted with per-token Spark aggregations, which give the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.corpus import (
    ROW_KEY,
    row_key,
    shuffle_partitions,
    stored,
    select_texts,
)
from pagetide.llm.words import (
    Words,
    bounded_slices,
    counts_to_offsets,
    mix64,
    text_chunks,
    expand_group_indices,
)
from pagetide.operators.keyed import key_set, lookup, salted_lookup
from pagetide.session import register_module_by_value

register_module_by_value(__name__)

_LINE_KEY = [*ROW_KEY, "line_no"]
_LINES_SCHEMA = "row_id long, row_hash long, line_no int, leaf long, tokens array<int>"
_TEMPLATE_SCHEMA = "template_id long, variables array<int>"
_INT_LIST_TYPE = pa.list_(pa.int32())
_MATCH_TYPES = {
    "leaf": pa.int64(),
    "tokens": _INT_LIST_TYPE,
    "template_id": pa.int64(),
    "variables": _INT_LIST_TYPE,
}

# Approximate per-line overhead, measured in tokens.
_ROW_TOKENS = 16
_MIN_HOT_LEAF_TOKENS = 10_000
_BLOCK_TOKENS = 500_000
# Tokens with digits are masked only in lines with at least this many digit-free tokens, so numeric rows stay distinct.
_MIN_PLAIN_TOKENS = 2


@dataclass(frozen=True)
class TemplateTree:
    """Fixed-depth parse tree that maps lines to templates.

    Attributes:
        depth: Number of leading tokens used to select a leaf.
        similarity: Minimum fraction of a line's tokens that stay fixed.
        min_fixed: Minimum number of fixed tokens. Shorter lines must match token for token.
    """

    depth: int = 2
    similarity: float = 0.7
    min_fixed: int = 4

    def parse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per non-blank line, with its leaf and token hashes; 0 marks a masked token with digits."""
        for chunk in text_chunks(batches):
            doc_lines = pc.split_pattern(chunk["text"], "\n")
            words, (doc_indices, line_no) = Words.of(
                doc_lines.values
            ), expand_group_indices(pc.list_value_length(doc_lines).to_numpy())
            line_indices = words.owners()
            token_counts = words.counts
            is_digit_free = ~pc.match_substring_regex(
                words.vocabulary, "[0-9]"
            ).to_numpy(zero_copy_only=False)[words.codes]
            is_literal = (
                np.bincount(line_indices[is_digit_free], minlength=len(token_counts))
                < _MIN_PLAIN_TOKENS
            )
            tokens = words.hashes() * (is_digit_free | is_literal[line_indices])
            leaf = mix64(token_counts.astype(np.uint64))
            for level in range(self.depth):
                active_lines = np.flatnonzero(token_counts > level)
                leaf[active_lines] = mix64(
                    leaf[active_lines] ^ tokens[words.offsets[active_lines] + level]
                )
            columns = {name: chunk[name].take(doc_indices) for name in ROW_KEY}
            columns |= {
                "line_no": line_no.astype(np.int32),
                "leaf": leaf.view(np.int64),
            }
            columns["tokens"] = pa.ListArray.from_arrays(
                words.offsets, tokens.astype(np.int32)
            )
            yield pa.record_batch(columns).filter(token_counts > 0)

    def match_leaves(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the key and template of each line that shares a template. Input must be sorted by ``bucket``.

        A bucket is either a whole leaf or one line of a hot leaf. Hot-leaf lines pass through with their tokens.
        """
        for block in _leaf_aligned_blocks(batches):
            yield _to_match_batch(block.filter(block["is_crowded"]))
            lines = block.filter(pc.invert(block["is_crowded"]))
            if len(lines := lines.filter(_frequencies(lines["leaf"].to_numpy()) > 1)):
                templates = self._templates(
                    lines, _frequencies(_positional_tokens(lines)[2])
                )
                matched = pa.record_batch(
                    {name: lines[name] for name in _LINE_KEY} | templates
                )
                yield _to_match_batch(
                    matched.filter(_frequencies(templates["template_id"]) > 1)
                )

    def match_counted(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the template of each distinct token sequence (``wording``) from its precomputed ``support``."""
        for lines in _token_blocks(batches):
            templates = self._templates(lines, lines["support"].flatten().to_numpy())
            yield pa.record_batch(
                {"leaf": lines["leaf"], "wording": lines["wording"]} | templates
            )

    def _templates(self, lines: pa.RecordBatch, support: np.ndarray) -> dict:
        line_indices, positions, positional_hashes = _positional_tokens(lines)
        token_counts = pc.list_value_length(lines["tokens"]).to_numpy()
        starts = counts_to_offsets(token_counts)[:-1]
        num_fixed = np.minimum(
            token_counts,
            np.maximum(
                self.min_fixed, np.ceil(self.similarity * token_counts).astype(np.int64)
            ),
        )
        sort_keys = (line_indices << 40) - support
        is_fixed = sort_keys <= np.sort(sort_keys)[starts + num_fixed - 1][line_indices]
        is_fixed &= lines["tokens"].flatten().to_numpy() != 0
        variables = counts_to_offsets(
            np.bincount(line_indices[~is_fixed], minlength=len(lines))
        ), positions[~is_fixed].astype(np.int32)
        return {
            "template_id": np.add.reduceat(positional_hashes * is_fixed, starts).view(
                np.int64
            ),
            "variables": pa.ListArray.from_arrays(*variables),
        }


class LineDedupResult(NamedTuple):
    """The result of :func:`drop_recurring_lines`.

    Attributes:
        documents: ``doc_id``, remaining ``text``, ``n_lines`` and zero-based ``dropped_lines`` for each input row.
        templates: ``template_id``, ``n_docs`` and text of each recurring template, with ``<*>`` for variables.
    """

    documents: DataFrame
    templates: DataFrame


def drop_recurring_lines(
    docs: DataFrame,
    min_docs: int = 2,
    keep_first: bool = True,
    tree: TemplateTree = TemplateTree(),
    max_leaf_tokens: int = 500_000,
) -> LineDedupResult:
    """Remove every line whose template occurs in at least ``min_docs`` documents. ``min_docs`` must be 2 or more.

    Lines are split on line feeds, and tokens on ASCII whitespace. Blank lines are kept, as are lines that repeat
    only within one document. A text that is null or has all its lines removed is returned empty. Rows with the
    same id and text count as one document and get the same result.

    Args:
        keep_first: Keep a template's lines in the lowest-id document that contains it, so that no content is lost.
        max_leaf_tokens: Maximum size, in tokens, of a leaf processed by a single task. Does not affect the result.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    texts = select_texts(docs, *row_key("text"))
    matched = _match_templates(
        texts.drop("doc_id").mapInArrow(tree.parse, _LINES_SCHEMA),
        tree,
        max_leaf_tokens,
    )

    first_occurrence = F.min(F.struct(*_LINE_KEY, "variables")).alias("first")
    recurring = (
        matched.groupBy("template_id", *ROW_KEY)
        .agg(first_occurrence)
        .groupBy("template_id")
    )
    recurring = recurring.agg(
        F.expr("count(*) AS n_docs"), F.expr("min(first) AS first")
    )
    recurring = recurring.where(f"n_docs >= {min_docs}")
    lines_to_drop = salted_lookup(
        matched, recurring, ["template_id"], "inner", _LINE_KEY
    )
    if keep_first:
        lines_to_drop = lines_to_drop.where(
            "row_id != first.row_id OR row_hash != first.row_hash"
        )
    return LineDedupResult(
        _remove_lines(texts, lines_to_drop), _render_templates(texts, recurring)
    )


def _match_templates(
    lines: DataFrame, tree: TemplateTree, max_leaf_tokens: int
) -> DataFrame:
    """Return the key and template of each potentially recurring line. ``lines`` is computed twice, not materialised."""
    leaf_sizes = stored(
        lines.groupBy("leaf").agg(F.sum(F.size("tokens") + _ROW_TOKENS).alias("size"))
    )
    num_partitions = shuffle_partitions(lines.sparkSession)
    half_partition_size = (
        leaf_sizes.selectExpr("coalesce(sum(size), 0)").first()[0] / num_partitions / 2
    )
    hot_leaves = leaf_sizes.where(
        F.col("size")
        > min(max_leaf_tokens, max(half_partition_size, _MIN_HOT_LEAF_TOKENS))
    )
    flagged = lines.join(
        key_set(hot_leaves, "leaf").withColumn("is_crowded", F.lit(True)),
        "leaf",
        "left",
    )
    bucket = F.when(F.col("is_crowded"), F.xxhash64(*_LINE_KEY)).otherwise(
        F.col("leaf")
    )
    partitioned = (
        flagged.fillna(False, ["is_crowded"])
        .withColumn("bucket", bucket)
        .repartition(num_partitions, "bucket")
    )
    rows = stored(
        partitioned.sortWithinPartitions("bucket").mapInArrow(
            tree.match_leaves, f"{_LINES_SCHEMA}, {_TEMPLATE_SCHEMA}"
        )
    )
    matched = rows.where("template_id IS NOT NULL").drop("leaf", "tokens")
    return matched.unionByName(
        stored(_match_hot_leaves(rows.where("leaf IS NOT NULL"), tree))
    )


def _match_hot_leaves(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    lines = lines.select(
        *_LINE_KEY, "leaf", "tokens", F.xxhash64("tokens").alias("wording")
    )
    sequence_counts = lines.groupBy("leaf", "wording", "tokens").count()
    tokens = sequence_counts.selectExpr(
        "leaf", "wording", "count", "posexplode(tokens) AS (place, token)"
    )
    join_keys = ["leaf", "place", "token"]
    token_support = lookup(
        tokens,
        tokens.groupBy(*join_keys).agg(F.sum("count").alias("support")),
        join_keys,
        "inner",
    )
    sequences = token_support.groupBy("leaf", "wording").agg(
        F.expr("sort_array(collect_list((place, token, support))) AS t")
    )
    sequences = sequences.selectExpr(
        "leaf", "wording", "t.token AS tokens", "t.support AS support"
    )
    templates = sequences.mapInArrow(
        tree.match_counted, f"leaf long, wording long, {_TEMPLATE_SCHEMA}"
    )
    return salted_lookup(
        lines, templates, ["leaf", "wording"], "inner", _LINE_KEY
    ).drop("leaf", "wording", "tokens")


def _remove_lines(texts: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    lines_to_drop = lines_to_drop.groupBy(*ROW_KEY).agg(
        F.expr("sort_array(collect_set(line_no)) AS dropped")
    )
    joined = texts.join(lines_to_drop, ROW_KEY, "left").withColumn(
        "lines", F.split("text", "\n")
    )
    remaining_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    return joined.selectExpr(
        "doc_id",
        f"IF(dropped IS NULL, text, array_join({remaining_expr}, '\\n')) AS text",
        "size(lines) AS n_lines",
        "coalesce(dropped, array()) AS dropped_lines",
    )


def _render_templates(texts: DataFrame, recurring: DataFrame) -> DataFrame:
    examples = recurring.select("template_id", "n_docs", "first.*").join(texts, ROW_KEY)
    tokens = F.regexp_extract_all(
        F.split("text", "\n")[F.col("line_no")], F.lit(r"\S+"), 0
    )
    masked = F.transform(
        tokens,
        lambda token, pos: F.when(F.array_contains("variables", pos), "<*>").otherwise(
            token
        ),
    )
    return examples.select(
        "template_id", "n_docs", F.array_join(masked, " ").alias("template")
    ).distinct()


def _frequencies(values: np.ndarray) -> np.ndarray:
    """Return the number of occurrences of each element of ``values``."""
    codes, _ = pd.factorize(values)
    return np.bincount(codes)[codes]


def _positional_tokens(
    lines: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's line index, its position in the line, and a hash of (leaf, position, token)."""
    line_indices, positions = expand_group_indices(
        pc.list_value_length(lines["tokens"]).to_numpy()
    )
    packed_tokens = (positions << 32).view(np.uint64) | lines[
        "tokens"
    ].flatten().to_numpy().view(np.uint32)
    return (
        line_indices,
        positions,
        mix64(lines["leaf"].to_numpy().view(np.uint64)[line_indices] ^ packed_tokens),
    )


def _token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_slice in bounded_slices(
            pc.list_value_length(batch["tokens"]).to_numpy(), _BLOCK_TOKENS
        ):
            yield batch[block_slice]


def _leaf_aligned_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch lines sorted by bucket so that only hot leaves can span multiple blocks."""
    pending = []
    for block in _token_blocks(batches):
        lines = pa.concat_batches([*pending, block])
        buckets = lines["bucket"].to_numpy()
        end = (
            len(lines)
            if lines["is_crowded"][-1].as_py()
            else int(np.searchsorted(buckets, buckets[-1]))
        )
        yield lines[:end]
        pending = [lines[end:]]
    yield from pending


def _to_match_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Conform a batch of token rows or template rows to their combined schema, filling missing columns with nulls."""
    column_names = batch.schema.names
    match_columns = {
        name: batch[name] if name in column_names else pa.nulls(len(batch), dtype)
        for name, dtype in _MATCH_TYPES.items()
    }
    return pa.record_batch({name: batch[name] for name in _LINE_KEY} | match_columns)

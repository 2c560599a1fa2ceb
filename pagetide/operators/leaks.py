"""Scan the log for leaked secrets without cross joining log rows and secrets.

Secrets are summarised as one regex pattern per length, built from the characters that occur at each position.
The patterns contain no secrets, and their size does not grow with the number of tokens. Every log substring
that matches a pattern is a candidate, and candidates are checked against the secrets with an equi-join. A
secret always matches its own pattern, so there are no false negatives.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.headers import SECRET_MASK
from pagetide.operators.keyed import key_set, lookup, semi_join
from pagetide.session import checkpoint, spread

SEARCHED_COLUMNS = ("req_params", "req_headers", "resp_headers", "resp_text", "error")
MASKED_COLUMNS = ("url", *SEARCHED_COLUMNS)

# Positions from this index onwards share one character class, which bounds the pattern size for long secrets.
_DISTINCT_POSITIONS = 8


def find_leaks(log: DataFrame, tokens: DataFrame) -> DataFrame:
    """Report plaintext leaks per token and log column: total rows, rows from other tokens' calls, and time range."""
    secrets = tokens.filter("value != ''").selectExpr(
        "id AS token_id", "value AS secret"
    )
    unpivoted = spread(log).unpivot(
        ["token_id", "begin_timestamp"], list(SEARCHED_COLUMNS), "column_name", "text"
    )
    candidates = F.explode(
        _extract_candidates("text", _build_secret_patterns(secrets))
    ).alias("secret")
    hits_by_caller = checkpoint(
        unpivoted.select("token_id", "begin_timestamp", "column_name", candidates)
        .groupBy("secret", "column_name", "token_id")
        .agg(
            F.expr("count(*) AS hits"),
            F.expr("min(begin_timestamp) AS first_seen"),
            F.expr("max(begin_timestamp) AS last_seen"),
        )
        .withColumn("secret", F.sha2("secret", 256))
    )
    totals = hits_by_caller.groupBy("secret", "column_name").agg(
        F.expr("sum(hits) AS log_rows"),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
    )
    join_keys = ["secret", "column_name", "token_id"]
    leaks = lookup(
        secrets.withColumn("secret", F.sha2("secret", 256)), totals, ["secret"], "inner"
    )
    return leaks.join(
        hits_by_caller.select(*join_keys, "hits"), join_keys, "left"
    ).selectExpr(
        "token_id",
        "column_name",
        "log_rows",
        "log_rows - coalesce(hits, 0) AS foreign_rows",
        "first_seen",
        "last_seen",
    )


def masked_rows(log: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the id, URL and searched columns of log rows that contain any token's secret, with the secrets masked.

    Longer secrets are masked first, so a secret that contains a shorter one is not left partially exposed.
    """
    secrets = tokens.filter("value != ''").selectExpr(
        "value AS secret", "sha2(value, 256) AS digest"
    )
    patterns = _build_secret_patterns(secrets)
    candidates_by_column = F.array(
        *(_extract_candidates(name, patterns) for name in MASKED_COLUMNS)
    )
    candidates = F.array_distinct(F.flatten(F.array_compact(candidates_by_column)))
    digests = F.transform(candidates, lambda candidate: F.sha2(candidate, 256))
    candidate_rows = spread(log).select("id", F.explode(digests).alias("digest"))
    # Each group is a single log row, so collect_list is bounded by the number of secrets in that row.
    leaks = checkpoint(
        semi_join(candidate_rows, secrets, ["digest"])
        .groupBy("id")
        .agg(F.collect_list("digest").alias("digests"))
    )

    confirmed_expr = "filter(candidates, _c -> array_contains(digests, sha2(_c, 256)))"
    longest_first_expr = f"sort_array(transform({confirmed_expr}, _c -> struct(-length(_c), _c AS secret))).secret"
    mask_expr = f"(_text, _secret) -> replace(_text, _secret, '{SECRET_MASK}')"
    return (
        log.join(key_set(leaks, "id"), "id", "left_semi")
        .join(leaks, "id")
        .withColumn("candidates", candidates)
        .withColumn("secrets", F.expr(longest_first_expr))
        .selectExpr(
            "id",
            *(
                f"aggregate(secrets, {name}, {mask_expr}) AS {name}"
                for name in MASKED_COLUMNS
            ),
        )
    )


def _build_secret_patterns(secrets: DataFrame) -> list[str]:
    """Build one regular expression per distinct secret length."""
    character_sets = (
        secrets.selectExpr(
            "length(secret) AS size",
            "posexplode(regexp_extract_all(secret, '(?s).', 0))",
        )
        .groupBy("size", F.expr(f"least(pos, {_DISTINCT_POSITIONS}) AS position"))
        .agg(F.collect_set("col"))
    )
    classes_by_length: dict[int, dict[int, str]] = defaultdict(dict)
    for length, position, characters in character_sets.collect():
        classes_by_length[length][position] = _character_class(characters)

    patterns = []
    for length, classes_by_position in sorted(classes_by_length.items()):
        pattern = "".join(
            classes_by_position[position] for position in sorted(classes_by_position)
        )
        patterns.append(f"{pattern}{{{length - len(classes_by_position) + 1}}}")
    return patterns


def _character_class(characters: list[str]) -> str:
    """Build a regex character class, widened to blocks of eight code points so it cannot reveal a lone secret."""
    blocks = sorted({ord(character) // 8 for character in characters})
    ranges = []
    for _, run in groupby(enumerate(blocks), key=lambda pair: pair[1] - pair[0]):
        adjacent = [block for _, block in run]
        ranges.append(rf"\x{{{adjacent[0] * 8:x}}}-\x{{{adjacent[-1] * 8 + 7:x}}}")
    return f"[{''.join(ranges)}]"


def _extract_candidates(text_col: str, patterns: list[str]) -> Column:
    """Extract the distinct substrings of ``text_col`` that match any pattern. The lookahead allows overlaps."""
    matches = [
        F.regexp_extract_all(text_col, F.lit(f"(?=({pattern}))"), 1)
        for pattern in patterns
    ]
    return F.array_distinct(
        F.concat(F.expr("CAST(array() AS array<string>)"), *matches)
    )

"""Build current state, version history and summaries of comments from the call log.

A *sighting* is one occurrence of a comment in a successfully fetched page. Each refetch of the page adds
another sighting, possibly with a different body. Sightings are ordered by the start time of their call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions import strict_json
from pagetide.functions.params import FIRST_PAGE, parse_paging
from pagetide.functions.records import (
    BODY,
    COMMENT_ID,
    CREATED_AT,
    UPDATED_AT,
    USER_ID,
    RecordField,
)
from pagetide.functions.urls import repository
from pagetide.operators.components import connected_components
from pagetide.operators.keyed import (
    key_set,
    last_per_key,
    lookup,
    semi_join,
    top_per_key,
)
from pagetide.operators.ordered import (
    SpanPartitioner,
    accumulate,
    next_non_null,
    previous_non_null,
    row_number,
    remaining_row_count,
)
from pagetide.operators.pages import parse_pages, extract_typed_records
from pagetide.session import CountedDataFrame, checkpoint

COMMENT_KEY = ["parent_url", "comment_id"]
SIGHTING_ORDER = ["begin_timestamp", "log_id", "record_index"]
_LAST_SEEN_ORDER = ["last_seen", "log_id", "record_index"]


def sightings(
    log: DataFrame, *fields: RecordField, carried: Sequence[str] = ()
) -> DataFrame:
    """Return the comment key, sort columns, ``fields`` and ``carried`` log columns per record with an integer id."""
    return extract_typed_records(
        parse_pages(log), (COMMENT_ID, *fields), *carried
    ).filter("comment_id IS NOT NULL")


def changed_comments(stored: DataFrame | None, log: DataFrame) -> DataFrame:
    """Return the comments in ``log`` that are new or changed relative to the ``stored`` revisions.

    Each row tracks its source sighting, so older data never overwrites newer data and merging log batches is
    idempotent and order-independent. Only stored rows for comments that occur in ``log`` are merged.
    """
    incoming = sightings(log, USER_ID, CREATED_AT, UPDATED_AT, BODY).withColumnRenamed(
        "begin_timestamp", "last_seen"
    )
    incoming = _latest_per_comment(
        incoming.withColumn("first_seen", F.col("last_seen"))
    )
    if stored is None:
        return incoming
    incoming = checkpoint(incoming)
    matched = stored.join(key_set(incoming, "comment_id"), "comment_id", "left_semi")
    # Detect changes from the sighting metadata, which avoids comparing bodies.
    state = F.struct("first_seen", *_LAST_SEEN_ORDER)
    combined = incoming.unionByName(
        matched.withColumn("before", state), allowMissingColumns=True
    )
    merged = _latest_per_comment(combined, stored=F.max_by("before", "revision"))
    return merged.filter(~state.eqNullSafe(F.col("stored"))).select(*incoming.columns)


def _latest_per_comment(df: DataFrame, **aggs: Column) -> DataFrame:
    df = df.withColumnRenamed("first_seen", "earliest")
    return last_per_key(
        df, COMMENT_KEY, _LAST_SEEN_ORDER, first_seen=F.min("earliest"), **aggs
    ).drop("earliest")


def versions(log: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each comment's body. Reverting to an earlier body creates a new version."""
    hashed, row_count = CountedDataFrame.of(
        sightings(log, BODY).withColumn("digest", F.unhex(F.sha2("body", 256)))
    )
    spans = SpanPartitioner(hashed, COMMENT_KEY, SIGHTING_ORDER, row_count)
    # Compare digests because cross-span state is broadcast. The struct distinguishes a null body from no prior row.
    with_previous = spans.accumulate(
        spans.rows,
        before=previous_non_null(F.struct("digest")),
        to_come=remaining_row_count(),
    )
    version_starts = spans.accumulate(
        with_previous.filter("before IS NULL OR before.digest IS DISTINCT FROM digest"),
        version_no=row_number(),
        successor=next_non_null(F.struct("begin_timestamp", "to_come")),
    )
    return version_starts.selectExpr(
        *COMMENT_KEY,
        "CAST(version_no AS int)",
        "body",
        "to_come - coalesce(successor.to_come, 0) AS sightings",
        "begin_timestamp AS valid_from",
        "successor.begin_timestamp AS valid_to",
    )


def find_deleted_comments(log: DataFrame) -> DataFrame:
    """Return the comments that are missing from a later fetch of their entire thread.

    Only a first page with fewer than ``per_page`` records is known to contain the entire thread. In longer
    threads, a missing comment may have moved to another page.
    """
    ids = f"array_compact(transform(records, _r -> {strict_json.typed_member('_r', COMMENT_ID.path, 'bigint')}))"
    # Represent each full-thread fetch as a marker row with a null comment id.
    marker = f"IF(page = {FIRST_PAGE} AND size(records) < per_page, array(CAST(NULL AS bigint)), array())"
    events, row_count = CountedDataFrame.of(
        parse_pages(log)
        .select("*", parse_paging("req_params"))
        .selectExpr(
            "parent_url",
            "begin_timestamp",
            f"explode(concat({ids}, {marker})) AS comment_id",
        )
        .groupBy(
            *COMMENT_KEY,
            F.expr("IF(comment_id IS NULL, begin_timestamp, NULL) AS fetched_at"),
        )
        .agg(F.expr("max(begin_timestamp) AS last_seen"))
    )
    order_by = ["last_seen", "comment_id"]
    return (
        accumulate(
            events,
            ["parent_url"],
            order_by,
            row_count,
            missing_since=next_non_null(F.col("fetched_at")),
        )
        .filter("comment_id IS NOT NULL AND missing_since IS NOT NULL")
        .select(*COMMENT_KEY, "last_seen", "missing_since")
    )


def thread_summaries(log: DataFrame) -> DataFrame:
    """Return comment and participant counts, time span and time to first reply per successfully fetched parent."""
    # Append a null record to every page so that empty pages still produce a row.
    pages = parse_pages(log).withColumn(
        "records", F.expr("concat(records, array(CAST(NULL AS variant)))")
    )
    records = extract_typed_records(pages, (COMMENT_ID, USER_ID, CREATED_AT))
    author_stats = checkpoint(
        last_per_key(records, COMMENT_KEY, SIGHTING_ORDER)
        .groupBy(
            "parent_url", F.expr("IF(comment_id IS NULL, NULL, user_id) AS user_id")
        )
        .agg(
            F.expr("count(comment_id) AS comments"),
            F.expr("min(created_at) FILTER (WHERE comment_id IS NOT NULL) AS first_at"),
            F.expr("max(created_at) FILTER (WHERE comment_id IS NOT NULL) AS last_at"),
        )
    )
    thread_stats = author_stats.groupBy("parent_url").agg(
        F.expr("sum(comments) AS comments"),
        F.expr("count(user_id) AS participants"),
        F.expr("min(first_at) AS first_at"),
        F.expr("max(last_at) AS last_at"),
    )
    # The first reply is the earliest comment by the second distinct author.
    participants = author_stats.dropna(subset=["user_id", "first_at"])
    reply_delay_expr = "IF(count(*) = 2, unix_seconds(max(first_at)) - unix_seconds(min(first_at)), NULL)"
    reply_delays = (
        top_per_key(participants, ["parent_url"], [F.col("first_at")], 2, "turn")
        .groupBy("parent_url")
        .agg(F.expr(f"{reply_delay_expr} AS first_reply_seconds"))
    )
    return thread_stats.join(reply_delays, "parent_url", "left")


def leading_commenters(log: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` users in each repository, ranked by number of current comments."""
    comments = sightings(
        log.withColumn("repository", repository("url")), USER_ID, carried=["repository"]
    )
    user_stats = (
        last_per_key(comments, COMMENT_KEY, SIGHTING_ORDER)
        .filter("user_id IS NOT NULL")
        .groupBy("repository", "user_id", "parent_url")
        .count()
        .groupBy("repository", "user_id")
        .agg(F.expr("sum(count) AS comments"), F.expr("count(*) AS issues"))
    )
    ranked = top_per_key(
        user_stats,
        ["repository"],
        [F.desc("comments"), F.asc("user_id")],
        top_n,
        "user_rank",
    )
    return ranked.select("repository", "user_rank", "user_id", "comments", "issues")


def issue_links(log: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the distinct pairs ``a < b`` of known issues where either has ever referenced the other as ``#N``."""
    url_prefix = "left(parent_url, length(parent_url) - length(substring_index(parent_url, '/', -1)))"
    links = (
        sightings(log, BODY)
        .selectExpr(
            "parent_url", "explode(regexp_extract_all(body, '#([0-9]+)', 1)) AS number"
        )
        .selectExpr("parent_url", f"concat({url_prefix}, number) AS target")
        .filter("parent_url != target")
        .selectExpr(
            "least(parent_url, target) AS a", "greatest(parent_url, target) AS b"
        )
        .distinct()
    )
    for node_col in ("a", "b"):
        links = semi_join(links, parents.selectExpr(f"url AS {node_col}"), [node_col])
    return links


def issue_groups(links: DataFrame) -> DataFrame:
    """Return each linked issue's degree, with the minimum URL and the size of its connected component."""
    links = checkpoint(links)
    degrees = (
        links.selectExpr("explode(array(a, b)) AS node")
        .groupBy("node")
        .agg(F.expr("count(*) AS neighbours"))
    )
    members = checkpoint(connected_components(links).join(degrees, "node"))
    groups = members.groupBy("component").agg(
        F.expr("min(node) AS group_url"), F.expr("count(*) AS group_size")
    )
    return lookup(members, groups, ["component"]).selectExpr(
        "node AS url", "neighbours", "group_url", "group_size"
    )

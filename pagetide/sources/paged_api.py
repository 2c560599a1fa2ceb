"""Read the paginated API as a DataFrame with one row per parent and page."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from pagetide.functions.params import FIRST_PAGE, MAX_PAGE, build_paging_params
from pagetide.functions.times import from_micros, timestamp_literal
from pagetide.functions.urls import parent_url, request_url
from pagetide.operators.exchange import (
    end_of_first_hold,
    fetch_pages,
    follow_ups,
    in_slots,
    next_calls,
)
from pagetide.operators.ordered import accumulate, row_number
from pagetide.operators.planning import deal_in_turn
from pagetide.operators.tokens import (
    get_enabled_tokens,
    get_latest_blocked_until,
    rank_tokens,
    get_tokens_with_secrets,
)
from pagetide.session import CountedDataFrame, new_run_dir, set_aside
from pagetide.settings import DEFAULTS, SNAPSHOT_TIME, Settings
from pagetide.sources.transport import Transport


@dataclass(frozen=True)
class PagedApi:
    """Stateless reader for a paginated API. A failed page is not retried and stops pagination for its parent.

    Attributes:
        transport: Executes the API calls.
        settings: ``url_suffix`` and ``per_page`` set the endpoint and page size.
        max_pages: Maximum number of pages to fetch per parent.
        tokens: Credentials to distribute the parents across. At least one must be enabled and have a secret. If
            omitted, calls are anonymous.
        bodies: Whether to keep response bodies. If false, ``resp_text`` is null.
        anonymous_lanes: Number of virtual tokens used to rate limit anonymous calls; defaults to one per core.
    """

    transport: Transport
    settings: Settings = DEFAULTS
    max_pages: int | None = None
    tokens: DataFrame | None = None
    bodies: bool = True
    anonymous_lanes: int | None = None

    schema: ClassVar[StructType] = StructType(
        [
            StructField("parent_url", StringType()),
            StructField("page", IntegerType()),
            StructField("resp_status", IntegerType()),
            StructField("record_count", IntegerType()),
            StructField("verdict", StringType()),
            StructField("resp_text", StringType()),
        ]
    )

    def read(self, parents_df: DataFrame, now: datetime = SNAPSHOT_TIME) -> DataFrame:
        """Fetch each page of every distinct ``base_object_url`` once, stopping at the first partial or failed page.

        ``verdict`` is ``more``, ``last`` or ``failed``. Pages are fetched eagerly and materialized in batches of one
        page per parent, so actions on the result never repeat a call.
        """
        spark = parents_df.sparkSession
        blocked_df = None
        batch_paths = []
        pending = CountedDataFrame.stored(set_aside(self._first_calls(parents_df, now)))
        while True:
            batch_paths.append(new_run_dir(spark))
            fetched_df = set_aside(
                self._call(pending, blocked_df, now), batch_paths[-1]
            )
            if not (
                pending := CountedDataFrame.stored(
                    set_aside(self._still_wanted(pending.rows, fetched_df))
                )
            ).size:
                break
            if "blocked_until" in fetched_df.columns:
                blocked_df = set_aside(get_latest_blocked_until(blocked_df, fetched_df))
            last_end_us = fetched_df.selectExpr(
                "unix_micros(max(end_timestamp))"
            ).first()[0]
            now = (
                end_of_first_hold(pending.rows, blocked_df, now)
                if last_end_us is None
                else from_micros(last_end_us)
            )

        verdict = "CASE WHEN record_count >= per_page THEN 'more' WHEN record_count >= 0 THEN 'last' ELSE 'failed' END"
        derived_cols = {
            "parent_url": parent_url("url", self.settings.url_suffix),
            "verdict": F.expr(verdict),
        }
        return (
            spark.read.schema(fetched_df.schema)
            .parquet(*batch_paths)
            .withColumns(derived_cols)
            .to(self.schema)
        )

    def _first_calls(self, parents_df: DataFrame, now: datetime) -> DataFrame:
        urls_df = parents_df.select(
            request_url("base_object_url", self.settings.url_suffix).alias("url")
        ).distinct()
        urls_df = urls_df.selectExpr(
            "url", "shiftrightunsigned(xxhash64(url), 2) + 1 AS id"
        )
        if self.tokens is None:
            num_virtual_tokens = (
                self.anonymous_lanes
                or parents_df.sparkSession.sparkContext.defaultParallelism
            )
            urls_df = urls_df.withColumn("token_id", F.col("id") % num_virtual_tokens)
        elif (
            ranked_tokens := rank_tokens(
                get_enabled_tokens(get_tokens_with_secrets(self.tokens))
            )
        ).size:
            urls_df = deal_in_turn(urls_df, "id", ranked_tokens)
        else:
            raise ValueError("none of the tokens is enabled and has a secret")
        request_cols = {
            "params": build_paging_params(F.lit(FIRST_PAGE), self.settings.per_page),
            "headers": F.lit("{}"),
        }
        return next_calls(
            urls_df.withColumns(
                {
                    **request_cols,
                    "retry_count": F.lit(0),
                    "execute_at": timestamp_literal(now),
                }
            )
        )

    def _call(
        self, pending: CountedDataFrame, blocked_df: DataFrame | None, now: datetime
    ) -> DataFrame:
        ranked_df = accumulate(
            pending.rows, ["token_id"], ["url"], pending.size, turn=row_number()
        )
        calls_df = in_slots(ranked_df, now, self.settings).withColumn(
            "log_id", F.col("request_id")
        )
        fetched_df = fetch_pages(
            calls_df, self.tokens, blocked_df, self.transport, now, self.settings
        )
        fetched_df = fetched_df.withColumn(
            "resp_text", F.when(F.lit(self.bodies), F.col("resp_text"))
        )
        return fetched_df.drop("resp_headers", "error")

    def _still_wanted(self, pending_df: DataFrame, fetched_df: DataFrame) -> DataFrame:
        no_retry_settings = replace(self.settings, max_failures=1)
        next_pages_df = follow_ups(fetched_df, no_retry_settings).filter(
            f"page <= {self.max_pages or MAX_PAGE}"
        )
        return pending_df.join(
            fetched_df.select("url"), "url", "left_anti"
        ).unionByName(next_pages_df)

"""Jobs that compute approximate results using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.urls import request_url
from pagetide.operators import sketches
from pagetide.operators.pages import get_valid_pages
from pagetide.schemas import ARRIVALS
from pagetide.sources.store import Store
from pagetide.sources.tables import Tables

DAILY_SKETCHES = "daily_sketches"
LOADED_FILTER = "loaded_filter"


def approx_latency_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and tail latency of calls per day and outcome."""
    return sketches.latency_quantiles(Tables.open(spark, source).log)


def approx_distinct_coverage(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate daily and cumulative distinct comments and commenters."""
    with Store(spark, source, output).step("daily-sketches") as step:
        stored_sketches = step.replace(
            DAILY_SKETCHES, sketches.daily_sketches(step.tables.log)
        )
    return sketches.estimate_distinct_counts(stored_sketches)


def approx_heavy_repositories(
    spark: SparkSession, source: str, *, share: float = 0.01
) -> DataFrame:
    """Find repositories that account for at least ``share`` of all calls, using bounded memory."""
    return sketches.find_heavy_hitter_repositories(
        Tables.open(spark, source).log, share
    )


def fetched_parent_filter(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of parents with a valid page in the log, then check the arrivals against it."""
    store = Store(spark, source, output)
    with store.step("loaded-filter") as step:
        step.replace(
            LOADED_FILTER,
            sketches.build_bloom_filter(get_valid_pages(step.tables.log), "url"),
        )
    return screen_arrivals(spark, store.folder.path)


def screen_arrivals(spark: SparkSession, source: str) -> DataFrame:
    """Flag incoming URLs that may already be loaded, using the state folder's Bloom filter instead of the log."""
    tables = Tables.open(spark, source)
    urls = (
        tables.read(ARRIVALS)
        .filter("url != ''")
        .select("url")
        .distinct()
        .withColumn("listing", request_url("url"))
    )
    return sketches.probe_bloom_filter(
        urls, "listing", tables.read(LOADED_FILTER), "maybe_loaded"
    ).drop("listing")

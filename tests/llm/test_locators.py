import pytest
from pyspark.sql import functions as F

from pagetide import prepare_session
from pagetide.llm.corpus import stored
from pagetide.llm.locators import (
    MAX_BITMAP_BYTES_SETTING,
    has_locators,
    locator,
    join_on_locator,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_df,
    sorted_rows,
    make_edge_case_documents,
)


@pytest.fixture(params=["bitmaps", "join"])
def session(request, spark):
    session = prepare_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    if request.param == "join":
        session.conf.set(MAX_BITMAP_BYTES_SETTING, "0")
    return session


def test_join_matches_rows_across_blocks_and_shuffles_only_above_bitmap_limit(session):
    table = stored(session.range(0, 140_000, numPartitions=2))
    df = table.select("id", *locator(table))
    locators = stored(
        df.filter("id % 7 < 2").selectExpr("file", "row_no", "id % 7 AS remainder")
    )
    joined = join_on_locator(df, locators).select("id", "remainder")
    assert sorted(map(tuple, joined.collect())) == [
        (n, n % 7) for n in range(140_000) if n % 7 < 2
    ]
    is_shuffled = (
        "hashpartitioning" in joined._jdf.queryExecution().executedPlan().toString()
    )
    assert is_shuffled == (session.conf.get(MAX_BITMAP_BYTES_SETTING, None) == "0")


def test_join_preserves_edge_case_rows(session):
    docs = stored(make_edge_case_documents(session))
    df = docs.select(F.struct("*").alias("row"), *locator(docs))
    all_locators = docs.select(*locator(docs))
    assert sorted_rows(
        record.row[:3] for record in join_on_locator(df, all_locators).collect()
    ) == sorted_rows(EDGE_CASE_ROWS)
    assert join_on_locator(df, all_locators.limit(0)).collect() == []


def test_only_plain_file_scans_have_locators(spark, output):
    make_df(spark, [(1, "one", "a b"), (2, "two", None)]).write.partitionBy(
        "source"
    ).parquet(output)
    table = spark.read.parquet(output)
    duplicate_scan = spark.read.parquet(*stored(table).inputFiles() * 2)
    assert has_locators(table) and duplicate_scan.count() == 4
    assert not any(
        map(
            has_locators,
            [
                duplicate_scan,
                table.union(table),
                table.join(table, "doc_id"),
                make_df(spark, []),
            ],
        )
    )

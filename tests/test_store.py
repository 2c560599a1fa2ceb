"""Tests for state directories: committed writes are visible and interrupted writes are not."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from pagetide.schemas import HISTORY, LOG, PARENTS, QUEUE
from pagetide.session import get_shared_dir
from pagetide.sources.files import Folder
from pagetide.sources.store import Store
from pagetide.sources.tables import Tables
from tests.rows import (
    NOW,
    at,
    call,
    parent,
    request,
    settled,
    stored,
    read_parquet_as_text,
    values,
    write_tables,
)


def test_commit_is_atomic_across_tables(spark, source, output, stopping_at):
    source_dir = source(
        object_queue=[request(1)],
        issue_loading=[parent(1)],
        object_history=[settled(1)],
    )

    def commit_changes():
        with Store(spark, source_dir, output).step("change") as step:
            tables = step.tables
            step.write(
                replace={
                    QUEUE: tables.queue.limit(0),
                    PARENTS: tables.parents.limit(0),
                },
                append={HISTORY: tables.history},
            )

    def get_row_counts():
        return [
            Store(spark, source_dir, output).tables.read(name).count()
            for name in (QUEUE, PARENTS, HISTORY)
        ]

    with stopping_at(1):
        commit_changes()
    assert get_row_counts() == [1, 1, 1]
    commit_changes()
    assert get_row_counts() == [0, 0, 2]
    assert stored(spark, source_dir, QUEUE).count() == 1


def test_state_dir_can_be_used_as_source(spark, source, output, tmp_path):
    with Store(
        spark,
        source(object_queue=[request(1), request(2)], issue_loading=[parent(1)]),
        output,
    ).step("a") as step:
        step.replace(QUEUE, step.tables.queue.filter("id = 2"))
    tables = Store(spark, output, str(tmp_path / "next")).tables
    assert (values(tables.queue, "id"), tables.parents.count()) == ([2], 1)


def test_copied_state_dir_reads_its_own_files(spark, source, output, tmp_path):
    with Store(spark, source(object_queue=[request(1)]), output).step("a") as step:
        step.replace(QUEUE, step.tables.queue)
    queue_df = stored(
        spark, shutil.copytree(output, str(tmp_path / "elsewhere")), QUEUE
    )
    assert queue_df.count() == 1 and all(
        "/elsewhere/" in path for path in queue_df.inputFiles()
    )


def test_new_source_supplies_only_unwritten_tables(spark, source, output, tmp_path):
    with Store(
        spark, source(object_queue=[request(1)], issue_loading=[parent(1)]), output
    ).step("a") as step:
        step.replace(QUEUE, step.tables.queue)
    new_source_dir = write_tables(
        tmp_path / "newer",
        object_queue=[request(7)],
        issue_loading=[parent(7), parent(8)],
    )
    tables = Store(spark, new_source_dir, output).tables
    assert (values(tables.queue, "id"), tables.parents.count()) == ([1], 2)


def test_second_writer_fails_on_commit_conflict(spark, source, output):
    first_writer = Store(spark, source(), output)
    second_writer = Store(spark, source(), output)
    first_writer.mark("one")
    with pytest.raises(FileExistsError):
        second_writer.mark("other")


def test_exactly_one_concurrent_writer_succeeds(spark, output):
    folder, num_writers = Folder(spark, output), 8
    with ThreadPoolExecutor(num_writers) as pool:
        for name in map(str, range(30)):
            futures = [
                pool.submit(folder.publish_text, name, str(writer_id))
                for writer_id in range(num_writers)
            ]
            successful_writers = [
                str(writer_id)
                for writer_id, future in enumerate(futures)
                if future.exception() is None
            ]
            assert successful_writers == [folder.read_text(name)]


def test_log_is_partitioned_by_date_and_excludes_credentials(spark, source, output):
    # Dummy credential for testing.
    headers = '{"authorization": "token made-up", "Accept": "*/*"}'
    log_rows = [call(1, began=at(-1), req_headers=headers), call(2, began=NOW)]
    with Store(spark, source(request_log=log_rows), output).step("copy") as step:
        step.replace(LOG, step.tables.log)
    partition_df = Tables.open(spark, output).log_on(["2024-01-31"])
    assert all("log_date=2024-01-31" in path for path in partition_df.inputFiles())
    assert values(partition_df, "id", "req_headers") == [(1, '{"Accept":"*/*"}')]
    assert "made-up" not in read_parquet_as_text(output)


def test_discards_only_snapshots_superseded_within_same_run(spark, source, output):
    source_dir = source(object_queue=[request(1)])
    for num_rewrites in (1, 3):
        store = Store(spark, source_dir, output)
        for _ in range(num_rewrites):
            with store.step("rewrite") as step:
                step.replace(QUEUE, step.tables.queue)
    store.discard_superseded(keep_steps=1)
    assert len(list(Path(output, QUEUE).iterdir())) == 2
    assert (
        stored(spark, output, QUEUE).count()
        == stored(spark, source_dir, QUEUE).count()
        == 1
    )


def test_output_defaults_to_shared_dir(spark, source):
    assert spark.conf.get("spark.checkpoint.dir") in Store(spark, source()).folder.path


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=QUEUE):
        stored(spark, str(tmp_path), QUEUE)

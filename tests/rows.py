"""Row builders for small test tables. All URLs, secrets and comments are synthetic."""

import json
import uuid
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.schemas import OPTIONAL_COLUMNS, SCHEMAS
from pagetide.settings import SNAPSHOT_TIME as NOW
from pagetide.sources.tables import Tables


def at(ms):
    """Return the timestamp ``ms`` milliseconds after the snapshot time."""
    return NOW + timedelta(milliseconds=ms)


def issue_url(number, repository="own/name"):
    return f"https://api.example/repos/{repository}/issues/{number}"


def listing(number, repository="own/name"):
    return f"{issue_url(number, repository)}/comments"


def params(page=1, per_page=100, **extra_params):
    return json.dumps({"per_page": per_page, "page": page, **extra_params})


def make_comment(number, body="text", user_id=1, created_at="2024-01-01T00:00:00Z"):
    return {
        "id": number,
        "user": {"id": user_id, "login": f"user{user_id}"},
        "body": body,
        "created_at": created_at,
    }


def make_page_body(*comments):
    return json.dumps([make_comment(c) if isinstance(c, int) else c for c in comments])


def token(number, **overrides):
    return {
        "id": number,
        "value": f"made-up-secret-{number:03d}",
        "is_enable": True,
        **overrides,
    }


def parent(number, state="TO_DO"):
    return {"url": issue_url(number), "comment_state": state}


def request(number, **overrides):
    return {
        "id": number,
        "token_id": 1,
        "url": listing(number),
        "base_object_url": issue_url(number),
        "object_type": "comments",
        "created_at": at(-60_000),
        "updated_at": at(-60_000),
        "execute_at": NOW,
        "retry_count": 0,
        "state": "unprocessed",
        "headers": "{}",
        "params": params(),
        **overrides,
    }


def result(request_id, status=200, body="[]", **overrides):
    response_fields = {
        "resp_status": status,
        "resp_text": body,
        "end_timestamp": at(-1000 + request_id),
    }
    return {
        "log_id": request_id,
        "request_id": request_id,
        **response_fields,
        **overrides,
    }


def make_reply(
    number, page=1, body="[]", status=200, call_no=1, per_page=100, **overrides
):
    request_fields = {
        "url": listing(number),
        "per_page": per_page,
        "page": page,
        "call_no": call_no,
    }
    return {**request_fields, "resp_status": status, "resp_text": body, **overrides}


def call(number, status=200, body="[]", began=None, **overrides):
    began = began or at(-3_600_000 + 1000 * number)
    return {
        "id": number,
        "guid": f"guid-{number}",
        "request_id": number,
        "token_id": 1,
        "url": listing(1),
        "req_params": params(),
        "req_headers": "{}",
        "begin_timestamp": began,
        "end_timestamp": began + timedelta(milliseconds=200),
        "resp_status": status,
        "resp_text": body,
        **overrides,
    }


def settled(number, **overrides):
    return {
        "base_object_url": issue_url(number),
        "object_url": listing(number),
        "object_type": "comments",
        "created_at": at(-9_000),
        "updated_at": at(-5_000),
        "closed_at": at(-5_000),
        "state": "processed",
        "retry_count": 1,
        "headers": "{}",
        "params": params(),
        "token_id": 1,
        **overrides,
    }


def write_tables(base_dir: Path, **tables) -> str:
    """Append one Parquet file to each given table, and create any other missing tables as empty."""
    for name, schema in SCHEMAS.items():
        path = base_dir / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
            pq.write_table(
                table.drop_columns(OPTIONAL_COLUMNS.get(name, [])),
                path / f"{uuid.uuid4().hex}.parquet",
            )
    return str(base_dir)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def records(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns as tuples (scalars for a single column), sorted with nulls first."""
    rows = [tuple(row.values()) for row in records(df.selectExpr(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def to_multiset(df):
    """Collect a DataFrame as a multiset, for comparisons that ignore row order but count duplicates."""
    return Counter(tuple(row.values()) for row in records(df))


def stored(spark, base_dir, table_name):
    return Tables.open(spark, base_dir).read(table_name)


def read_parquet_as_text(base_dir):
    """Return the contents of all Parquet part files under a directory as a single string."""
    return "".join(
        str(pq.ParquetFile(path).read().to_pylist())
        for path in Path(base_dir).rglob("part-*.parquet")
    )

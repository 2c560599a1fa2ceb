"""Extract typed columns from the records in a response page."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.functions import strict_json


@dataclass(frozen=True)
class RecordField:
    """A field in a record schema: column name, dotted JSON path and Spark type."""

    name: str
    path: str
    data_type: str

    def read(self, record: str) -> Column:
        """Extract this field from a variant column. A type mismatch yields null without affecting other fields."""
        return F.expr(
            f"{strict_json.typed_member(record, self.path, self.data_type)} AS `{self.name}`"
        )


COMMENT_ID = RecordField("comment_id", "id", "bigint")
USER_ID = RecordField("user_id", "user.id", "bigint")
LOGIN = RecordField("login", "user.login", "string")
CREATED_AT = RecordField("created_at", "created_at", "timestamp")
UPDATED_AT = RecordField("updated_at", "updated_at", "timestamp")
BODY = RecordField("body", "body", "string")

COMMENT_SCHEMA = (COMMENT_ID, USER_ID, LOGIN, CREATED_AT, UPDATED_AT, BODY)

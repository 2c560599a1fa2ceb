"""Table names, schemas and state constants for the service's input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TOKENS = "api_tokens"
PARENTS = "issue_loading"
QUEUE = "object_queue"
HISTORY = "object_history"
LOG = "request_log"
ARRIVALS = "issue_arrivals"
RESULTS = "fetch_results"
AMENDMENTS = "log_amendments"
REPLIES = "api_replies"

STATE_TABLES = (TOKENS, PARENTS, QUEUE, HISTORY, LOG)

# Parent states.
TO_DO = "TO_DO"
DONE = "DONE"

# Request states.
UNPROCESSED = "unprocessed"
TO_PROCESS = "to_process"
PROCESSED = "processed"

# The object type loaded for each parent, and the suffix appended to the parent URL to fetch it.
OBJECT_TYPE = "comments"
URL_SUFFIX = "/comments"

# Maximum length of the stored error columns, in characters.
MAX_ERROR_CHARS = 4096

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    TOKENS: _schema(id=_LONG, value=_TEXT, is_enable=BooleanType()),
    PARENTS: _schema(url=_TEXT, comment_state=_TEXT),
    QUEUE: _schema(
        id=_LONG,
        token_id=_LONG,
        url=_TEXT,
        base_object_url=_TEXT,
        object_type=_TEXT,
        created_at=_TIME,
        updated_at=_TIME,
        closed_at=_TIME,
        execute_at=_TIME,
        retry_count=_INT,
        state=_TEXT,
        uuid=_TEXT,
        headers=_TEXT,
        params=_TEXT,
    ),
    HISTORY: _schema(
        base_object_url=_TEXT,
        object_url=_TEXT,
        object_type=_TEXT,
        created_at=_TIME,
        updated_at=_TIME,
        closed_at=_TIME,
        state=_TEXT,
        retry_count=_INT,
        headers=_TEXT,
        params=_TEXT,
        token_id=_LONG,
        outcome=_TEXT,
        error=_TEXT,
    ),
    LOG: _schema(
        id=_LONG,
        guid=_TEXT,
        request_id=_LONG,
        token_id=_LONG,
        url=_TEXT,
        req_params=_TEXT,
        req_headers=_TEXT,
        begin_timestamp=_TIME,
        resp_status=_INT,
        resp_headers=_TEXT,
        resp_text=_TEXT,
        end_timestamp=_TIME,
        error=_TEXT,
    ),
    ARRIVALS: _schema(url=_TEXT, comment_state=_TEXT, sent_at=_TIME),
    RESULTS: _schema(
        log_id=_LONG,
        request_id=_LONG,
        resp_status=_INT,
        resp_headers=_TEXT,
        resp_text=_TEXT,
        end_timestamp=_TIME,
        error=_TEXT,
    ),
    AMENDMENTS: _schema(seq=_LONG, log_id=_LONG, req_params=_TEXT, req_headers=_TEXT),
    REPLIES: _schema(
        url=_TEXT,
        per_page=_INT,
        page=_INT,
        call_no=_INT,
        resp_status=_INT,
        resp_headers=_TEXT,
        resp_text=_TEXT,
        error=_TEXT,
    ),
}

# Columns that may be missing from a table's older files, in which case they are read as null.
OPTIONAL_COLUMNS = {HISTORY: ("outcome", "error")}


def columns_of(table: str) -> list[str]:
    """Return the column names of ``table`` in schema order."""
    return SCHEMAS[table].fieldNames()

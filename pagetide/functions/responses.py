"""Expressions for classifying, parsing and normalizing API responses.

They read the ``resp_status``, ``resp_headers``, ``resp_text`` and ``error`` columns, which are common to
the log, the fetch results and the recorded responses.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.functions import evaluate_once, strict_json
from pagetide.schemas import MAX_ERROR_CHARS

OK = "ok"
THROTTLED = "throttled"
HTTP_ERROR = "http_error"
EXCEPTION = "exception"
OPEN = "open"

# HTTP status codes that need special handling.
UNAUTHORIZED = 401
NOT_FOUND = 404
THROTTLING_STATUSES = (403, 429)

_HAS_EXCEPTION = "(coalesce(error, '') != '' OR coalesce(resp_status, 0) < 1)"
_OK = f"(NOT {_HAS_EXCEPTION} AND resp_status < 400)"
_THROTTLED = f"(NOT {_HAS_EXCEPTION} AND resp_status IN {THROTTLING_STATUSES})"
_OUTCOME = f"""CASE
    WHEN {_HAS_EXCEPTION} THEN '{EXCEPTION}'
    WHEN resp_status < 400 THEN '{OK}'
    WHEN resp_status IN {THROTTLING_STATUSES} THEN '{THROTTLED}'
    ELSE '{HTTP_ERROR}' END"""
_RECORDS = f"IF({_OK}, IF(resp_text = '[]', array(), {strict_json.elements('resp_text')}), NULL)"


def is_finished() -> Column:
    """Check whether the call has finished."""
    return F.expr("end_timestamp IS NOT NULL")


def is_ok() -> Column:
    """Check whether the call returned a status from 1 to 399 without an exception. Never null."""
    return F.expr(_OK)


def is_throttled() -> Column:
    """Check whether the API rate-limited the token. Never null."""
    return F.expr(_THROTTLED)


def is_fault() -> Column:
    """Check whether the call hit an exception or a server error, as opposed to a client error. Never null."""
    return F.expr(f"({_HAS_EXCEPTION} OR resp_status >= 500)")


def outcome() -> Column:
    """Classify the call as ``open`` (unfinished), ``exception``, ``ok``, ``throttled`` or ``http_error``."""
    return F.expr(f"IF(end_timestamp IS NULL, '{OPEN}', {_OUTCOME})")


def records() -> Column:
    """Return the records of a valid page (an ok response with a JSON array body), otherwise null."""
    return F.expr(_RECORDS)


def record_count() -> Column:
    """Return ``record_count`` for use in a select: the number of records in a valid page, otherwise null."""
    return evaluate_once(F.array_size(records())).alias("record_count")


def body_digest() -> Column:
    """Return the SHA-256 of the full body, used in its place when bodies only need to be compared."""
    return F.expr("unhex(sha2(resp_text, 256))")


def normalize_json_object(text: str) -> Column:
    """Normalize params or headers for the log: empty strings and ``{}`` become null."""
    return F.expr(f"IF({text} IN ('', '{{}}'), NULL, {text})")


def normalize_error(text: str = "error") -> Column:
    """Truncate an error message to the stored column width. Empty messages become null."""
    return F.expr(f"substring(nullif({text}, ''), 1, {MAX_ERROR_CHARS})")


def normalize_response() -> dict[str, Column]:
    """Return a ``withColumns`` mapping that converts a raw response to the log format."""
    return {
        "resp_headers": normalize_json_object("resp_headers"),
        "resp_text": F.expr("nullif(resp_text, '')"),
        "error": normalize_error(),
    }


def error_signature(error: str) -> Column:
    """Return the first line of an error with URLs, secrets and numbers masked."""
    signature = F.regexp_extract(error, r"^[^\r\n]*", 0)
    for pattern, mask in (
        ("https?://[^ ]*", "<url>"),
        ("token [^ ]+", "token <secret>"),
        ("[0-9]+", "#"),
        (" +", " "),
    ):
        signature = F.regexp_replace(signature, pattern, mask)
    return F.trim(signature)

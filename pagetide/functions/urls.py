"""Conversions between parent URLs, request URLs and repository names. Functions take column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.functions.params import query_string
from pagetide.schemas import URL_SUFFIX

UNKNOWN_REPOSITORY = "unknown"


def request_url(parent: str, suffix: str = URL_SUFFIX) -> Column:
    """Build the URL that lists a parent's records."""
    return F.concat(parent, F.lit(suffix))


def parent_url(url: str, suffix: str = URL_SUFFIX) -> Column:
    """Derive the parent URL from a request URL by removing ``suffix``, if present."""
    return F.when(
        F.col(url).endswith(suffix), F.left(url, F.length(url) - len(suffix))
    ).otherwise(F.col(url))


def repository(url: str) -> Column:
    """Extract ``owner/name`` from the first ``/repos/owner/name/`` in a URL, defaulting to ``unknown``."""
    name = f"regexp_extract({url}, '/repos/([^/]+/[^/]+)/', 1)"
    return F.expr(f"coalesce(nullif({name}, ''), '{UNKNOWN_REPOSITORY}')")


def full_url(url: str, params: str) -> Column:
    """Append ``params`` to ``url`` as a query string, or return null if ``params`` is not a JSON object."""
    separator = F.expr(f"IF(contains({url}, '?'), '&', '?')")
    return F.concat(
        F.expr(url), F.regexp_replace(query_string(params), F.lit("^(?=.)"), separator)
    )

"""Expressions for request query parameters stored as a JSON object. Functions take column names.

Most params are *paging-only*: just the page size and page number, in the format the planner writes.
A regex fast path reads those several times faster than the JSON parser, which handles everything else.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.functions import strict_json

# API defaults for requests with a missing or invalid page or page size.
FIRST_PAGE = 1
DEFAULT_PER_PAGE = 100

MAX_PAGE = 2**31 - 1

_PAGING_ONLY_PATTERN = (
    r"""r'^\{"per_page": ?([1-9][0-9]{0,8}), ?"page": ?([1-9][0-9]{0,8})\}\z'"""
)


def _if_paging_only(params: str, fast_path: str, fallback: str) -> str:
    return f"IF({params} RLIKE {_PAGING_ONLY_PATTERN}, {fast_path}, {fallback})"


def _positive_int_sql(name: str, default: int) -> str:
    number = strict_json.lenient_integer(
        strict_json.last_value("_params", f"= '{name}'")
    )
    return strict_json.let(
        "_n", number, f"IF(_n >= 1 AND _n <= {MAX_PAGE}, int(_n), {default})"
    )


def parse_paging(params: str) -> Column:
    """Parse ``params`` once and expand to the ``page`` and ``per_page`` columns when selected."""
    paging_struct = "named_struct('page', {1}, 'per_page', {0})".format
    fast_path = paging_struct(
        *(
            f"int(regexp_extract({params}, {_PAGING_ONLY_PATTERN}, {group}))"
            for group in (1, 2)
        )
    )
    parsed = paging_struct(
        _positive_int_sql("per_page", DEFAULT_PER_PAGE),
        _positive_int_sql("page", FIRST_PAGE),
    )
    paging = _if_paging_only(
        params,
        fast_path,
        strict_json.let("_params", strict_json.parse_object(params, "string"), parsed),
    )
    return F.expr(f"inline(array({paging}))")


def with_paging(params: str, page: str, per_page: str) -> Column:
    """Set the page and page size in ``params`` from the given columns, preserving all other parameters."""
    entries = strict_json.deduplicated_entries(strict_json.parse_object(params))
    other_params = f"to_json(map_from_entries(filter({entries}, _other -> _other.key NOT IN ('page', 'per_page'))))"
    suffix = strict_json.let(
        "_rest",
        other_params,
        "IF(_rest != '{}', concat(', ', substring(_rest, 2)), '}')",
    )
    return F.expr(
        f"""concat('{{"per_page": ', {per_page}, ', "page": ', {page}, {_if_paging_only(params, "'}'", suffix)})"""
    )


def build_paging_params(page: Column, per_page: int) -> Column:
    """Build paging-only params for the given page."""
    return F.concat(F.lit(f'{{"per_page": {per_page}, "page": '), page, F.lit("}"))


def next_page_number(page: str) -> Column:
    """Return ``page + 1``, or null on overflow."""
    return F.expr(f"try_add({page}, 1)")


def query_string(params: str) -> Column:
    """Form-encode the string, integer and boolean parameters, sorted by name.

    Returns an empty string if there are none, and null if ``params`` is not a JSON object.
    """
    entries = strict_json.deduplicated_entries(strict_json.parse_object(params))
    scalars = f"filter({entries}, _e -> schema_of_variant(_e.value) IN ('STRING', 'BIGINT', 'BOOLEAN'))"
    pairs = f"sort_array(transform({scalars}, _e -> struct(_e.key AS name, CAST(_e.value AS string) AS text)))"
    encoded = f"array_join(transform({pairs}, _p -> concat(url_encode(_p.name), '=', url_encode(_p.text))), '&')"
    return F.expr(
        _if_paging_only(
            params,
            f"regexp_replace({params}, {_PAGING_ONLY_PATTERN}, 'page=$2&per_page=$1')",
            encoded,
        )
    )


def is_object(text: str) -> Column:
    """Check whether stored params or headers are a JSON object. Never null."""
    return F.expr(_if_paging_only(text, "true", strict_json.is_object(text)))

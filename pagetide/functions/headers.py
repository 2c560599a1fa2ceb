"""Expressions for HTTP headers stored as a JSON object.

Header names are ASCII case-insensitive. Functions take column names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.functions import strict_json

# API header names, and the auth scheme that prefixes the secret in the Authorization header.
AUTHORIZATION = "Authorization"
QUOTA_REMAINING = "X-RateLimit-Remaining"
QUOTA_RESET = "X-RateLimit-Reset"
CREDENTIAL_SCHEME = "token"

# Placeholder for redacted secrets.
SECRET_MASK = "***"


def _name_match_sql(name: str) -> str:
    return rf"RLIKE r'(?i)^\Q{name}\E\z'"


def _drop_authorization_sql(header_map: str) -> str:
    return f"map_filter({header_map}, (_name, _value) -> _name NOT {_name_match_sql(AUTHORIZATION)})"


def parse_integer_headers(headers: str, **header_names: str) -> Column:
    """Parse ``headers`` once and expand to one ``bigint`` column per keyword argument when selected.

    Missing or non-integer headers are null. If a header is duplicated, the last value is used.
    """
    columns = ", ".join(
        f"'{column}', {strict_json.lenient_integer(strict_json.last_value('_headers', _name_match_sql(name)))}"
        for column, name in header_names.items()
    )
    parsed = strict_json.parse_object(headers, "string")
    return F.expr(
        f"inline(transform(array({parsed}), _headers -> named_struct({columns})))"
    )


def build_request_headers(headers: str, secret: str) -> Column:
    """Build the request header map from the stored string values, with ``secret`` as the only credential.

    Returns null if ``headers`` is not a JSON object. The Authorization header is omitted if ``secret`` is null.
    """
    entries = strict_json.deduplicated_entries(
        _drop_authorization_sql(strict_json.parse_object(headers))
    )
    string_entries = f"filter({entries}, _e -> schema_of_variant(_e.value) = 'STRING')"
    stored_headers = f"CAST(map_from_entries({string_entries}) AS map<string, string>)"
    auth_header = f"map('{AUTHORIZATION}', concat('{CREDENTIAL_SCHEME} ', {secret}))"
    return F.expr(
        f"map_concat({stored_headers}, IF({secret} IS NULL, map(), {auth_header}))"
    )


def redaction_summary(headers: str) -> Column:
    """Return a struct describing ``headers`` after the credential is removed.

    ``text`` is the redacted JSON object and ``names`` its distinct header names, sorted and comma-separated;
    both are null if ``headers`` is not a JSON object. ``removed`` indicates whether a credential was present.
    """
    summary = """named_struct(
        'text', to_json(_kept),
        'names', array_join(sort_array(array_distinct(map_keys(_kept))), ','),
        'removed', coalesce(size(_kept) < size(_headers), false))"""
    redacted_summary = strict_json.let(
        "_kept", _drop_authorization_sql("_headers"), summary
    )
    return F.expr(
        strict_json.let("_headers", strict_json.parse_object(headers), redacted_summary)
    )


def inherited_headers(headers: str) -> Column:
    """Return the headers a new request inherits, without the credential. Malformed headers become ``{}``."""
    return F.expr(
        f"coalesce(to_json({_drop_authorization_sql(strict_json.parse_object(headers))}), '{{}}')"
    )


def strip_credential(headers: str) -> Column:
    """Remove the credential from ``headers`` before storage. Headers without one are unchanged.

    Malformed JSON that mentions the Authorization header cannot be safely redacted and becomes null.
    """
    mentions_auth = f"{headers} RLIKE '(?i){AUTHORIZATION}'"
    redacted = f"""CASE
        WHEN _headers IS NULL THEN IF({mentions_auth}, NULL, {headers})
        WHEN exists(map_keys(_headers), _name -> _name {_name_match_sql(AUTHORIZATION)})
            THEN to_json({_drop_authorization_sql("_headers")})
        ELSE {headers} END"""
    parsed = strict_json.let("_headers", strict_json.parse_object(headers), redacted)
    # Most rows skip parsing: they hold only the credential, or neither its name nor escapes that could encode it.
    return F.expr(rf"""CASE
        WHEN {headers} RLIKE r'^\{{"{AUTHORIZATION}": ?"[\w ]*"\}}\z' THEN '{{}}'
        WHEN {mentions_auth} OR contains({headers}, r'\u00') THEN {parsed}
        ELSE {headers} END""")

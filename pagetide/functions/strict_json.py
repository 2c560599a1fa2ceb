"""Spark SQL fragments for strict JSON parsing, used by the other function modules.

Each function takes SQL expression strings, usually column names, and returns a SQL expression string.

Spark's parsers stop after the first complete value, so they accept ``[1] and then junk``. To reject trailing
content, the text is parsed as the first element of an array whose second element is a sentinel. The sentinel
is in the expected position only if the text was exactly one JSON value.
"""

_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_END_SENTINEL = "end_of_text_5f0c19d7"

# The schema_of_variant predicate a JSON value must satisfy to be read as each Spark type.
_TYPE_PREDICATES = {
    "bigint": "= 'BIGINT'",
    "int": "= 'BIGINT'",
    "string": "= 'STRING'",
    "boolean": "= 'BOOLEAN'",
    "double": "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
}
# Exclude the trailing Z from the match: the session is in UTC, and resolving a time zone per row is slow.
_UTC_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?=Z\z)"
)


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_strict(text: str, data_type: str, sentinel: str, sentinel_check: str) -> str:
    """Parse ``text`` as ``data_type``.

    ``sentinel`` is JSON of that type. ``sentinel_check`` is a predicate that matches it, with a ``{}`` placeholder.
    """
    pair = f"from_json(concat('[', {text}, ',{sentinel}]'), 'array<{data_type}>', {_OPTIONS})"
    return let(
        "_pair",
        pair,
        f"IF(size(_pair) = 2 AND {sentinel_check.format('get(_pair, 1)')}, _pair[0], NULL)",
    )


def elements(text: str) -> str:
    """Parse a JSON array as ``array<variant>``, or return null if ``text`` is anything else."""
    return _parse_strict(
        text,
        "array<variant>",
        f'["{_END_SENTINEL}"]',
        f"CAST(get({{}}, 0) AS string) = '{_END_SENTINEL}'",
    )


def parse_object(text: str, value_type: str = "variant") -> str:
    """Parse a JSON object as a map, or return null if ``text`` is anything else.

    The map preserves key order and duplicate keys. With a ``string`` value type, JSON strings are decoded
    and all other values remain JSON text.
    """
    return _parse_strict(
        text,
        f"map<string, {value_type}>",
        f'{{"{_END_SENTINEL}":0}}',
        f"{{}}['{_END_SENTINEL}'] IS NOT NULL",
    )


def is_object(text: str) -> str:
    """Check whether ``text`` is a JSON object. Never null."""
    return f"({text} <=> '{{}}' OR {parse_object(text)} IS NOT NULL)"


def deduplicated_entries(json_map: str) -> str:
    """Return the ``(key, value)`` entries of a :func:`parse_object` map, keeping the last entry for each key."""
    is_last = (
        "array_position(reverse(map_keys(_all)), _entry.key) = size(_all) - _index"
    )
    return let(
        "_all", json_map, f"filter(map_entries(_all), (_entry, _index) -> {is_last})"
    )


def last_value(json_map: str, key_predicate: str) -> str:
    """Return the value of the last entry whose key satisfies ``key_predicate``, such as ``= 'page'``."""
    return f"try_element_at(map_values(map_filter({json_map}, (_name, _value) -> _name {key_predicate})), -1)"


def lenient_integer(value: str) -> str:
    """Parse a ``string`` value, from a JSON number or a string of digits, as a 64-bit integer; null if invalid."""
    return (
        rf"try_cast(get(regexp_extract_all({value}, r'^-?[0-9]+\z', 0), 0) AS bigint)"
    )


def typed_member(value: str, path: str, data_type: str) -> str:
    """Extract the field at a dotted ``path`` if its JSON type matches ``data_type``, otherwise return null.

    Types are not coerced: ``"7"`` is not a ``bigint`` and ``7`` is not a ``string``. A ``timestamp`` must be a
    string of the form ``YYYY-MM-DDThh:mm:ssZ``. Other Spark types with no type predicate use an ordinary cast.
    """
    variant_args = f"{value}, '$.{path}'"
    if data_type == "timestamp":
        text = f"regexp_extract(try_variant_get({variant_args}, 'string'), r'{_UTC_TIMESTAMP_PATTERN}', 0)"
        return f"try_cast({text} AS timestamp)"
    cast = f"try_variant_get({variant_args}, '{data_type}')"
    if data_type not in _TYPE_PREDICATES:
        return cast
    return f"IF(schema_of_variant(try_variant_get({variant_args})) {_TYPE_PREDICATES[data_type]}, {cast}, NULL)"


def type_name(value: str) -> str:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    type_names = "map('VOI', 'null', 'BOO', 'boolean', 'STR', 'string', 'ARR', 'array', 'OBJ', 'object')"
    return f"coalesce({type_names}[left(coalesce(schema_of_variant({value}), 'VOID'), 3)], 'number')"

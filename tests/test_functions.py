"""Tests for column expressions, using Python's JSON parser and URL encoder as the reference."""

import json
from urllib.parse import quote_plus

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetide.functions import headers, strict_json
from pagetide.functions.params import is_object, parse_paging, with_paging
from pagetide.functions.urls import full_url, parent_url, repository
from tests.rows import make_df, records

HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)

JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.text(st.characters(codec="utf-8"), max_size=4)
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children)
    | st.dictionaries(st.text("ab", max_size=1), children),
    max_leaves=4,
)


@st.composite
def nearly_json(draw):
    """Generate JSON text, optionally mutated at one position with a JSON-like fragment."""
    text = json.dumps(draw(JSON_VALUES), ensure_ascii=draw(st.booleans()))
    offset = draw(st.integers(0, len(text)))
    fragment = draw(
        st.sampled_from(
            [
                "",
                "",
                "]",
                "[",
                "}",
                "{",
                ",",
                '"',
                "'",
                " ",
                "\n",
                "\\",
                "0",
                "NaN",
                ",[]",
                ",{}",
            ]
        )
    )
    return text[:offset] + fragment + text[offset + draw(st.integers(0, 1)) :]


def strictly_parsed(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def evaluate_columns(spark, texts, *columns):
    rows = records(
        make_df(spark, "text string", [(text,) for text in texts]).select(*columns)
    )
    return [
        tuple(row.values()) if len(row) > 1 else next(iter(row.values()))
        for row in rows
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(nearly_json(), min_size=60, max_size=60))
def test_array_and_object_detection_requires_strict_json(spark, texts):
    actual = evaluate_columns(
        spark,
        texts,
        F.array_size(F.expr(strict_json.elements("text"))).alias("n"),
        is_object("text").alias("o"),
    )
    parsed = map(strictly_parsed, texts)
    assert actual == [
        (len(value) if isinstance(value, list) else None, isinstance(value, dict))
        for value in parsed
    ]


def test_rejects_non_standard_json(spark):
    texts = [
        "[NaN]",
        "[Infinity]",
        "[1,]",
        "[01]",
        "['a']",
        '["a\nb"]',
        "[1] [2]",
        "[1]//",
        '{"a":1,}',
        '{"a":"x\n,"b":1}',
    ]
    is_array = F.expr(strict_json.elements("text")).isNotNull()
    assert not any(evaluate_columns(spark, texts, is_array | is_object("text")))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.dictionaries(
            st.text(st.characters(codec="utf-8"), max_size=3), JSON_VALUES, max_size=4
        ),
        min_size=20,
        max_size=20,
    )
)
def test_query_params_are_sorted_and_form_encoded(spark, param_sets):
    def encode(value):
        return quote_plus(
            value if isinstance(value, str) else json.dumps(value), safe="*"
        ).replace("~", "%7E")

    def is_supported_value(value):
        return isinstance(value, str) or (
            isinstance(value, int) and -(2**63) <= value < 2**63
        )

    def build_expected_url(params):
        query = "&".join(
            f"{encode(name)}={encode(params[name])}"
            for name in sorted(params)
            if is_supported_value(params[name])
        )
        return f"u?{query}" if query else "u"

    assert evaluate_columns(
        spark, map(json.dumps, param_sets), full_url("'u'", "text")
    ) == list(map(build_expected_url, param_sets))


def test_paging_uses_defaults_unless_value_is_positive_integer(spark):
    cases = {
        '{"page": "007", "per_page": 2147483647}': (7, 2147483647),
        '{"page": 2, "page": 3}': (3, 100),
        '{"page": 2, "page": null}': (1, 100),
        '{"PAGE": 2, "per_page": 2147483648}': (1, 100),
        '{"page": "+2", "per_page": 1e1}': (1, 100),
        '{"page": "٢", "per_page": "5\\n"}': (1, 100),
        None: (1, 100),
    }
    assert evaluate_columns(spark, cases, parse_paging("text")) == list(cases.values())


def test_with_paging_preserves_other_params(spark):
    texts = [
        '{"q": "é", "page": "1", "n": null, "deep": {"a": [1.5, true]}, "q": "last"}',
        "broken",
        None,
    ]
    updated_params = map(
        json.loads, evaluate_columns(spark, texts, with_paging("text", "2", "30"))
    )
    cursor = {"page": 2, "per_page": 30}
    assert list(updated_params) == [
        {**cursor, "q": "last", "n": None, "deep": {"a": [1.5, True]}},
        cursor,
        cursor,
    ]


def test_strips_credentials_and_preserves_other_headers(spark):
    # Dummy credentials for testing.
    cases = {
        '{"Accept" : "*/*"}': '{"Accept" : "*/*"}',
        '{"Note": "authorization"}': '{"Note": "authorization"}',
        '{"AUTHORIZATION": "token a", "A": "*/*", "N": null, "authorization": "token b"}': '{"A":"*/*","N":null}',
        '{"\\u0041uthorization": "token a"}': "{}",
        '{"Authorization": "token cut-of': None,
        "broken": "broken",
        None: None,
    }
    assert evaluate_columns(spark, cases, headers.strip_credential("text")) == list(
        cases.values()
    )


def test_extracts_parent_url_and_repository(spark):
    cases = {
        "h/repos/A/b/issues/1/comments": ("h/repos/A/b/issues/1", "A/b"),
        "h/repos/a/b/repos/c/d/comments/comments": (
            "h/repos/a/b/repos/c/d/comments",
            "a/b",
        ),
        "h/repos/a/comments\n": ("h/repos/a/comments\n", "unknown"),
    }
    assert evaluate_columns(
        spark, cases, parent_url("text").alias("p"), repository("text").alias("r")
    ) == list(cases.values())

"""Execute individual HTTP calls for fetch tasks.

This module is pickled by value for the executors, so its functions use only constants from the rest of the library.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple
from urllib.parse import quote, urlsplit

from pagetide.functions.headers import AUTHORIZATION, SECRET_MASK
from pagetide.session import register_module_by_value

register_module_by_value(__name__)


class Response(NamedTuple):
    """An HTTP response with any status code."""

    status: int
    headers: Mapping[str, str]
    text: str | None


# A client sends one GET request with the given URL and headers. It raises if no response is received.
Client = Callable[[str, Mapping[str, str]], Response]


class SameOriginRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Redirect handler that strips the Authorization header on cross-origin redirects."""

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        new_request = super().redirect_request(req, fp, code, msg, headers, newurl)
        if urlsplit(newurl)[:2] != urlsplit(req.full_url)[:2]:
            new_request.remove_header(AUTHORIZATION)
        return new_request


def http_get(
    url: str, headers: Mapping[str, str], timeout_seconds: float = 30
) -> Response:
    """Send a GET request with urllib. This is the default :data:`Client`."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not a web address: {url}")
    request = urllib.request.Request(
        quote(url, safe="%/:?&=+*#@!$'(),;[]"), headers=dict(headers)
    )
    try:
        response = urllib.request.build_opener(SameOriginRedirectHandler).open(
            request, timeout=timeout_seconds
        )
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        text = response.read().decode(
            response.headers.get_content_charset() or "utf-8", errors="replace"
        )
        return Response(response.status, dict(response.headers), text)


def attempt(client: Client, call: Mapping[str, Any]) -> dict[str, Any]:
    """Execute one call, masking its secret in the response or error message before it can be logged."""
    headers = dict(call["wire_headers"])
    secret = headers.get(AUTHORIZATION, "").partition(" ")[2]

    def mask_secret(text: str | None) -> str | None:
        return text.replace(secret, SECRET_MASK) if text and secret else text

    try:
        status, response_headers, text = client(call["full_url"], headers)
        response_headers = json.dumps(
            {name: mask_secret(str(value)) for name, value in response_headers.items()}
        )
        return {
            "resp_status": status,
            "resp_headers": response_headers,
            "resp_text": mask_secret(text),
        }
    except Exception as exc:
        return {
            "resp_status": 0,
            "resp_headers": None,
            "error": mask_secret(f"{type(exc).__name__}: {exc}"),
        }

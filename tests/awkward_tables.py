"""Small test tables with ties, skewed keys and malformed text. All data, including the secrets, is synthetic."""

import json
import random
from datetime import timedelta

from tests.rows import NOW, at, issue_url

_URLS = [
    *(issue_url(number) for number in (1, 2, 3, 4, 5, 10, 11)),
    *(issue_url(number, "Other/ünï") for number in (1, 2, 3)),
    issue_url("1 "),
    issue_url("1/"),
    issue_url("1#top"),
    issue_url("2?x=1"),
    issue_url("￿"),
    issue_url("\U0001f680"),
    "https://api.example/issue/7",
    "",
]
_SECRETS = ["made-up-aaaa", "made-up-aaaa", "aaa", "x.*[y]\\$1", "ключ🙂", "", None]
_PARAMS = [
    *(json.dumps({"per_page": 2, "page": page}) for page in (1, 1, 1, 1, 2, 2, 3)),
    '{"per_page": 100, "page": 1}',
    '{"page": "2", "per_page": "002", "q": "a b&é~*", "on": true, "no": null, "x": 1.5, "y": [1], "": -3}',
    '{"page": 1, "page": 3, "per_page": 2, "Page": 9, "b": "1", "a": "2", "b": {}}',
    '{"page": 0, "per_page": -2}',
    '{"page": 2.0, "per_page": "2 "}',
    '{"page": 2147483648, "per_page": true}',
    ' {"p\\u0061ge": 2}\n',
    "{}",
    '{"page": 2} x',
    '{"page": 2}}',
    "{'page': 2}",
    '[{"page": 2}]',
    "null",
    "",
    None,
]
_HEADERS = [
    *["{}"] * 8,
    '{"Authorization": "token made-up-aaaa"}',
    '{"aUTHORIZATION": "token aaaaa", "Accept": "a", "accept": "é\\n", "Accept": "b", "N": 1}',
    '{"\\u0041uthorization": "token hidden", "X": "1", "X": null}',
    '{"Authorization": "token made-up-aa',
    "[]",
    "",
    None,
]
_ERRORS = [
    *[None] * 14,
    "",
    " ",
    "timeout  after 30 s at https://api.example/x?y=1 \r\nline two",
    "refused token made-up-aaaa and token  x, aaaaaaa",
    "\nstarts with a break",
    "🙂" * 4100,
]
_STATUSES = [*[200] * 12, 304, 399, 400, 401, 401, 403, 429, 429, 404, 500, 0, -1]
_MALFORMED_BODIES = [
    None,
    "",
    " ",
    "[",
    "[] x",
    "[1]]",
    "[1],[2]",
    '{"id": 1}',
    '"[]"',
    "null",
    "<p>x.*[y]\\$1 ключ🙂</p>",
]
_EDGE_CASE_RECORDS = [
    "null",
    "7",
    '"{\\"id\\": 1}"',
    '[{"id": 1}]',
    "{}",
    '{"id": "1"}',
    '{"id": 1.0, "user": {"id": 9}, "created_at": "2020-01-01T00:00:00Z"}',
    '{"id": true}',
    '{"id": 9223372036854775808}',
    '{"id": -9223372036854775808, "user": 3, "body": 4, "extra": {"a": {"b": 1}, "c": null, "d": [1]}}',
    '{"id": 2, "user": {"id": "5", "login": 5}, "created_at": "2024-02-30T00:00:00Z", "updated_at": 17}',
    '{"id": 3, "Body": "x", "created_at": "2024-01-01 00:00:00", "updated_at": "2024-01-01T00:00:00Z\\n"}',
]
_TEXTS = [
    "a",
    "a",
    "b",
    " a",
    "",
    None,
    "see #2 and #10,#011",
    "#3#4",
    '#1 🚀"\\\r\n#5',
    "#11 #99",
]


def generate_edge_case_tables(seed):
    """Generate rows for every table from low-cardinality values, so that keys and timestamps collide."""
    rng = random.Random(seed)

    def skewed_choice(choices):
        return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)

    def make_body(size=None):
        if size is None and rng.random() < 0.15:
            return rng.choice(_MALFORMED_BODIES)
        return f"[{','.join(make_record() for _ in range(size or rng.choice([0, 1, 1, 2, 2, 3])))}]"

    def make_record():
        if rng.random() < 0.2:
            return rng.choice(_EDGE_CASE_RECORDS)
        timestamps = {
            name: f"2024-01-0{rng.randint(1, 3)}T00:00:0{rng.randint(0, 2)}Z"
            for name in ("created_at", "updated_at")
        }
        user = rng.choice(
            [None, *({"id": user_id, "login": f"é{user_id}"} for user_id in range(14))]
        )
        return json.dumps(
            {
                "id": skewed_choice(range(1, 12)),
                "user": user,
                "body": rng.choice(_TEXTS),
                **timestamps,
            }
        )

    def make_rate_limit_headers():
        remaining = rng.choice(
            [0, 1, "2", "-1", "n/a", 2.5, None, "+1", "99999999999999999999"]
        )
        reset = int(NOW.timestamp()) + rng.choice([0, 1, 2, 3600, 3600, 3601, 10**17])
        headers = json.dumps(
            {"X-RateLimit-Remaining": remaining, "x-ratelimit-RESET": str(reset)}
        )
        duplicate_headers = json.dumps(
            {"x-ratelimit-remaining": 7, "X-RATELIMIT-REMAINING": remaining}
        )
        return rng.choice(
            [
                headers,
                headers,
                headers,
                headers,
                duplicate_headers,
                headers[:-1],
                "{}",
                "",
                None,
            ]
        )

    def make_response():
        status = rng.choice(_STATUSES)
        error = rng.choice(_ERRORS)
        return {
            "resp_status": status,
            "resp_headers": make_rate_limit_headers(),
            "resp_text": make_body(),
            "error": error,
        }

    def make_past_time():
        hours = skewed_choice([1, 2, 24, 25, 49, 72])
        ms = skewed_choice([0, 0.001, 519.999, 520, 1040, 300_000, 3_599_999.999])
        return NOW - timedelta(hours=hours) + timedelta(milliseconds=ms)

    def make_request(url):
        fields = {
            "headers": rng.choice(_HEADERS),
            "params": skewed_choice(_PARAMS),
            "token_id": skewed_choice(range(1, 11)),
        }
        return {
            "base_object_url": url,
            "object_type": "comments",
            "created_at": make_past_time(),
            "updated_at": make_past_time(),
            **fields,
        }

    extended_urls = [*_URLS, *(issue_url(number) for number in range(20, 60))]
    slots = [
        None,
        *map(
            at,
            (
                0,
                0,
                -120_001,
                -120_000,
                -101,
                -100,
                99,
                100,
                720,
                1000,
                1999,
                2000,
                50_000,
            ),
        ),
    ]
    states = ["TO_DO", "TO_DO", "DONE", "DONE", "to_do", "TO_DO ", "", None]
    queue = [
        make_request(url := skewed_choice(_URLS[3:]))
        | {"id": request_id, "url": f"{url}/comments", "execute_at": rng.choice(slots)}
        | {
            "retry_count": rng.choice([0, 0, 1, 8, 9, 12]),
            "uuid": rng.choice([*[None] * 6, "a", "b", ""]),
        }
        | {
            "state": rng.choice(
                [*["unprocessed"] * 5, "to_process", "processed", "Unprocessed"]
            )
        }
        for request_id in range(1, 161)
    ]
    log = [
        make_response()
        | {
            "id": log_id,
            "guid": f"g{log_id}",
            "request_id": skewed_choice(range(140, 200)),
            "token_id": skewed_choice(range(1, 11)),
        }
        | {
            "url": f"{skewed_choice(rng.choice([_URLS, extended_urls]))}/comments",
            "begin_timestamp": (start_time := make_past_time()),
        }
        | {"req_params": skewed_choice(_PARAMS), "req_headers": rng.choice(_HEADERS)}
        | {
            "end_timestamp": rng.choice(
                [
                    None,
                    *(
                        start_time + timedelta(seconds=s)
                        for s in (-1, 0, 0.52, 0.52, 3, 3600, 9000)
                    ),
                ]
            )
        }
        | rng.choice([*[{}] * 30, {"resp_status": None}])
        for log_id in rng.sample(range(1, 900), 700)
    ]
    # Add a token with repeated 401 responses and a request that keeps failing.
    for log_id in range(900, 925):
        auth_failure = {
            "id": log_id,
            "token_id": 2,
            "request_id": 7,
            "resp_status": 401,
            "error": None,
        }
        log.append(
            log[0] | auth_failure | {"begin_timestamp": at(0), "end_timestamp": at(1)}
        )
    results = [
        make_response()
        | {
            "log_id": log_id,
            "request_id": skewed_choice(range(1, 180)),
            "end_timestamp": at(rng.choice([-5, 0, 120_000, 120_001])),
        }
        for log_id in rng.sample(range(1, 1000), 260)
    ]
    amendments = [
        {
            "seq": seq,
            "log_id": skewed_choice(range(1, 60)),
            "req_params": rng.choice(_PARAMS),
            "req_headers": rng.choice(_HEADERS),
        }
        for seq in range(60)
    ]
    replies = [
        make_response()
        | {"url": f"{url}/comments", "per_page": size, "page": page, "call_no": call_no}
        | full_page_override
        for url in _URLS
        for size in (2, 100)
        for page in (1, 2, 3, 4)
        for call_no in rng.sample([0, 1, 2, 9, 10, 11, 13], rng.choice([0, 2, 3, 3, 4]))
        for full_page_override in [
            {"resp_text": make_body(size)} if rng.random() < 0.6 else {}
        ]
    ]
    return {
        "api_tokens": [
            {
                "id": token_id,
                "value": _SECRETS[(token_id - 1) % 7],
                "is_enable": {4: False, 6: None}.get(token_id, True),
            }
            for token_id in (1, 2, 3, 4, 5, 6, 7, 8, 30)
        ],
        "issue_loading": [
            *(
                {
                    "url": skewed_choice(extended_urls),
                    "comment_state": rng.choice(states),
                }
                for _ in range(200)
            ),
            *(
                {
                    "url": issue_url(skewed_choice(range(100, 700))),
                    "comment_state": "TO_DO",
                }
                for _ in range(1500)
            ),
        ],
        "issue_arrivals": [
            {
                "url": skewed_choice([*extended_urls, issue_url(9000), None]),
                "comment_state": rng.choice(states),
                "sent_at": at(rng.randint(0, 2)),
            }
            for _ in range(200)
        ],
        "object_queue": queue,
        "object_history": 2
        * [
            make_request(url := skewed_choice(extended_urls))
            | {
                "object_url": f"{url}/comments",
                "closed_at": rng.choice([None, make_past_time(), make_past_time()]),
            }
            | {
                "state": rng.choice(["processed", "processed", "unprocessed", "?"]),
                "retry_count": rng.randint(1, 10),
            }
            for _ in range(150)
        ],
        "request_log": log,
        "fetch_results": [*results, *rng.choices(results, k=40), *[results[0]] * 100],
        "log_amendments": [*amendments, *rng.choices(amendments, k=20)],
        "api_replies": replies,
    }

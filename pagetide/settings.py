"""Configurable limits for the service."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields
from datetime import UTC, datetime
from pathlib import Path

from pagetide.schemas import OBJECT_TYPE, URL_SUFFIX

# Jobs never read the wall clock, so reruns are deterministic. This is their default value
# for `now`; the CLI passes the current time instead.
SNAPSHOT_TIME = datetime(2024, 2, 1, tzinfo=UTC)

_ZERO_ALLOWED_FIELDS = {"threshold", "lead_ms", "due_ms", "backoff_ms", "ttl_ms"}


@dataclass(frozen=True)
class Settings:
    """Settings for request scheduling, rate limiting, retries and expiration.

    Attributes:
        block_size: Number of parents assigned to each token per queue fill. Zero or ``None`` means the default.
        threshold: A token's queue is refilled when it has at most this many requests.
        per_page: Page size of newly planned requests.
        url_suffix: Suffix appended to a parent URL to build the endpoint requested by queue fills.
        object_type: Type name of the requested records in the queue and history tables.
        max_failures: Number of failures after which a page is no longer retried.
        hourly_quota: API calls allowed per token per hour.
        spacing_ms: Interval between a token's scheduled requests; 720 ms spreads the quota evenly over the hour.
        lead_ms: Delay before the first scheduled request of a token whose queue is empty.
        due_ms: A request is due within this window before and after its scheduled time.
        backoff_ms: Delay added to a token's requests for each throttled response.
        ttl_ms: A request expires this long after its scheduled time.
        tick_ms: How often the running service polls for due requests.
        fill_every_ms: How often the running service refills the queue.
        expire_every_ms: How often the running service removes expired requests.
    """

    block_size: int = 150
    threshold: int = 50
    per_page: int = 100
    url_suffix: str = URL_SUFFIX
    object_type: str = OBJECT_TYPE
    max_failures: int = 10
    hourly_quota: int = 5_000
    spacing_ms: int = 720
    lead_ms: int = 3_000
    due_ms: int = 100
    backoff_ms: int = 7_000
    ttl_ms: int = 120_000
    tick_ms: int = 200
    fill_every_ms: int = 30_000
    expire_every_ms: int = 120_000

    def __post_init__(self) -> None:
        if not self.block_size:
            object.__setattr__(self, "block_size", Settings.block_size)
        for field in fields(self):
            value = getattr(self, field.name)
            min_value = 0 if field.name in _ZERO_ALLOWED_FIELDS else 1
            if field.type == "int" and not (
                isinstance(value, int) and value >= min_value
            ):
                raise ValueError(
                    f"{field.name} must be an integer of at least {min_value}, not {value!r}"
                )

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Load settings from a flat TOML file, using defaults for missing keys."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))


DEFAULTS = Settings()

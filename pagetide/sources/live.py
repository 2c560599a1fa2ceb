"""A transport that calls the live API from the executors."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pagetide.settings import Settings
from pagetide.sources.http_calls import Client, attempt, http_get
from pagetide.sources.pacing import RateLimiter
from pagetide.sources.transport import ANSWER_SCHEMA, CALL_COLUMNS, Transport


@dataclass(frozen=True)
class LiveTransport(RateLimiter, Transport):
    """Rate-limited transport that sends calls with ``client``. See :class:`~.pacing.RateLimiter` for options."""

    client: Client = http_get

    def send(self, calls_df: DataFrame, now: datetime, settings: Settings) -> DataFrame:
        schema = StructType(
            [*calls_df.select(*CALL_COLUMNS).schema, *StructType.fromDDL(ANSWER_SCHEMA)]
        )
        return self.run(calls_df, partial(attempt, self.client), schema, now, settings)

    def more_patient(self) -> LiveTransport:
        return (
            self
            if self.patience_ms is None
            else replace(self, patience_ms=2 * self.patience_ms)
        )

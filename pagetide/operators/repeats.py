"""Map-side deduplication before a shuffle, for streams, where Spark has no stateless aggregation."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Each task clears its cache of seen keys once it reaches this size.
_MAX_CACHED_KEYS = 200_000


def thin_out_repeats(rows: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` was recently seen in the same task, so that a hot key emits only a few rows per task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            index_by_key = {
                value: index
                for index, value in enumerate(batch[key].to_pylist())
                if value not in seen
            }
            yield batch.take(pa.array(index_by_key.values(), pa.int64()))
            if len(seen) >= _MAX_CACHED_KEYS:
                seen.clear()
            seen.update(index_by_key)

    return rows.mapInArrow(deduplicate_batches, rows.schema)

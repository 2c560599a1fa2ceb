"""Run a user-defined Python loader over a DataFrame of requests."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.session import register_module_by_value

register_module_by_value(__name__)

Row = Mapping[str, Any]
ErrorHook = Callable[[Row, Exception], Iterable[Row]]

# Flush output after this many requests to limit how much a task buffers in memory.
_REQUESTS_PER_CHUNK = 500


def _identity(value: Any) -> Any:
    return value


def _passthrough_rows(context: Any, rows: Iterable[Any]) -> Iterable[Row]:
    return rows


@dataclass(frozen=True)
class Loader:
    """Hooks that map one request to zero or more rows. They run in the order listed below.

    Attributes:
        schema: The output schema, as a StructType or DDL string. Rows are mappings; missing keys become null.
        context: Builds the context for the other hooks from the request's columns. Returning ``None`` skips
            the request and all remaining hooks.
        before: Transforms the context before loading.
        load: Loads the results for the context.
        after: Converts the context and loaded results into output rows.
        on_error: Returns fallback rows that replace a request's entire output if a hook raises or the rows do
            not match the schema. If it is unset or also fails, the error is logged and the request yields no rows.
    """

    schema: StructType | str
    load: Callable[[Any], Iterable[Any]]
    context: Callable[[Row], Any] = _identity
    before: Callable[[Any], Any] = _identity
    after: Callable[[Any, Iterable[Any]], Iterable[Row]] = _passthrough_rows
    on_error: ErrorHook | None = None


def run_loader(requests: DataFrame, loader: Loader) -> DataFrame:
    """Apply ``loader`` to each request and return the output rows. Loader exceptions do not fail the job."""
    schema = (
        StructType.fromDDL(loader.schema)
        if isinstance(loader.schema, str)
        else loader.schema
    )
    arrow_schema = to_arrow_schema(schema)

    def load_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _REQUESTS_PER_CHUNK):
                yield from _load_chunk(
                    batch.slice(offset, _REQUESTS_PER_CHUNK).to_pylist(),
                    loader,
                    arrow_schema,
                )

    return requests.mapInArrow(load_partition, schema)


def _load_chunk(
    requests: list[Row], loader: Loader, schema: pa.Schema
) -> list[pa.RecordBatch]:
    results = [_load_request(request, loader) for request in requests]
    try:
        return [
            pa.RecordBatch.from_pylist(
                [row for rows in results for row in rows], schema
            )
        ]
    except Exception:
        return [
            _to_record_batch(request, rows, loader.on_error, schema)
            for request, rows in zip(requests, results)
        ]


def _load_request(request: Row, loader: Loader) -> list[Row]:
    try:
        context = loader.context(request)
        if context is None:
            return []
        context = loader.before(context)
        return list(loader.after(context, list(loader.load(context))))
    except Exception as exc:
        return _handle_error(request, exc, loader.on_error)


def _to_record_batch(
    request: Row, rows: list[Row], on_error: ErrorHook | None, schema: pa.Schema
) -> pa.RecordBatch:
    """Convert one request's rows to a separate batch, so a schema mismatch does not affect other requests."""
    try:
        return pa.RecordBatch.from_pylist(rows, schema)
    except Exception as schema_exc:
        return _to_record_batch(
            request, _handle_error(request, schema_exc, on_error), None, schema
        )


def _handle_error(
    request: Row, exc: Exception, on_error: ErrorHook | None
) -> list[Row]:
    if on_error is None:
        logging.getLogger(__name__).warning(
            "a request gives no rows because its loader failed: %r", exc
        )
        return []
    try:
        return list(on_error(request, exc))
    except Exception as handler_exc:
        return _handle_error(request, handler_exc, None)

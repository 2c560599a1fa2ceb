"""Spark jobs that ingest records from a paginated, rate-limited web API and analyse the ingestion runs."""

from pagetide.session import build_session, prepare_session
from pagetide.settings import Settings

__all__ = ["Settings", "build_session", "prepare_session"]

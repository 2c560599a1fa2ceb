"""Incremental issue ingestion for a running service, from new files in the feed and the source parents table."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame

from pagetide.operators.keyed import anti_join, semi_join
from pagetide.operators.parents import get_latest_arrivals, rejected_arrivals
from pagetide.schemas import ARRIVALS, PARENTS, SCHEMAS
from pagetide.session import checkpoint
from pagetide.sources.store import Step, Store
from pagetide.sources.tables import PARENT_STATES, Tables, Version, read_parts

REJECTED_ARRIVALS = "rejected_arrivals"
# Arrivals already applied to a parent's state. Tracked so that a duplicate arrival does not reopen a loaded issue.
MERGED_ARRIVALS = "merged_arrivals"

_INTAKE_FILES = "intake_files"


def get_ingested_files(tables: Tables) -> set[str]:
    """Return the files merged by all previous ingestion runs."""
    return tables.noted_files(_INTAKE_FILES)


def take_in_issues(store: Store, ingested_files: set[str]) -> set[str]:
    """Merge source files that are not in ``ingested_files`` into the parents table and return their names.

    The table is not rewritten: new issues are appended, and state changes are recorded separately.
    """
    upstream = Tables(store.spark, Version(sources=store.tables.version.sources))
    new_files = {
        name: upstream.files(name) - ingested_files for name in (PARENTS, ARRIVALS)
    }
    if not any(new_files.values()):
        return set()
    parents, arrivals = (
        read_parts(store.spark, SCHEMAS[name], list(map(unquote, new_files[name])))
        for name in new_files
    )
    with store.step("take-in-issues") as step:
        # Until a job rewrites the parents table, it is read from the source and already includes any new files.
        if new_files[PARENTS] and step.tables.source_path(
            PARENTS
        ) != upstream.source_path(PARENTS):
            if (quarantined := step.tables.get(f"rejected_{PARENTS}")) is not None:
                parents = anti_join(parents, quarantined, ["url"])
            step.append(PARENTS, anti_join(parents, step.tables.scan(PARENTS), ["url"]))
        if new_files[ARRIVALS]:
            _merge_arrivals(step, arrivals)
        step.note_files(_INTAKE_FILES, new_files[PARENTS] | new_files[ARRIVALS])
    return new_files[PARENTS] | new_files[ARRIVALS]


def _merge_arrivals(step: Step, arrivals: DataFrame) -> None:
    latest = get_latest_arrivals(arrivals)
    if (merged := step.tables.get(MERGED_ARRIVALS)) is not None:
        existing = checkpoint(semi_join(merged, arrivals, ["url"]))
        latest = get_latest_arrivals(arrivals.unionByName(existing)).join(
            existing, latest.columns, "left_anti"
        )
    latest = step.append(MERGED_ARRIVALS, latest)
    step.revise(PARENT_STATES, latest.selectExpr("url", "comment_state AS new_state"))
    new_parents = anti_join(latest, step.tables_so_far().scan(PARENTS), ["url"])
    step.write(
        append={PARENTS: new_parents, REJECTED_ARRIVALS: rejected_arrivals(arrivals)}
    )

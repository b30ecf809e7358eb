"""Ingestion steps shared by several jobs. Each writes rejected rows to a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.operators.forms import parse_form_lines
from doorgrid.sources.scratch import materialize, scratch_scope
from doorgrid.sources.store import TableStore

CONFLICTING_TARGETS = "conflicting_targets"
ACCEPTED_FORMS = "accepted_forms"
REJECTED_LINES = "rejected_form_lines"

# Maximum number of conflicting ids to broadcast (about 80 MB in memory).
MAX_BROADCAST_IDS = 2_000_000


def quarantine_conflicts(
    store: TableStore,
    targets: DataFrame,
    flagged: DataFrame,
    id_column: str = "id",
    stamp: dict | None = None,
) -> DataFrame:
    """Quarantine raw rows for ids flagged ``conflicting``; return the rest, materialized."""
    flagged = materialize(flagged)
    ids = flagged.filter("conflicting").select("id")
    # Spark cannot tell that conflicts are rare; without a broadcast hint it shuffles every raw row.
    ids = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    conflicts = targets.join(ids, targets[id_column].eqNullSafe(ids["id"]), "left_semi")
    store.replace(CONFLICTING_TARGETS, conflicts, stamp)
    return flagged.filter("NOT conflicting").drop("conflicting")


def load_forms(store: TableStore, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse and upsert form lines, then return all stored accepted forms and rejected lines.

    The upsert key is ``line_id``, so reloading a file is idempotent.
    """
    with scratch_scope():
        parsed = materialize(parse_form_lines(lines))
        rejected = parsed.filter("verdict != 'ok'").select(*lines.columns, "verdict")
        store.upsert(
            ACCEPTED_FORMS,
            parsed.filter("verdict = 'ok'").drop("line_text"),
            ["line_id"],
        )
        store.upsert(REJECTED_LINES, rejected, ["line_id"])
    return store.read(ACCEPTED_FORMS), store.read(REJECTED_LINES)

"""Structured Streaming jobs that process all available input and then stop.

Rerunning a job with the same ``output`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorgrid.operators.launch import door_index
from doorgrid.plans.inputs import (
    read_keyed_targets,
    read_unkeyed_universe,
    standard_cut,
)
from doorgrid.sources.scratch import materialize, scratch_scope
from doorgrid.sources.store import TableStore
from doorgrid.sources.tables import table_path
from doorgrid.streaming import field, targets
from doorgrid.streaming.feeds import run_available_now, read_feed


def _feed(store: TableStore, data_dir: str, name: str) -> DataFrame:
    return read_feed(store, table_path(data_dir, name), name)


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return standard_cut(spark, data_dir).members.select("id", "geo", "turf")


def stream_returf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored lists from a stream of target additions and removals."""
    live_lists = targets.LiveLists(TableStore(spark, output))
    live_lists.start(read_keyed_targets(spark, data_dir))
    run_available_now(
        live_lists.follow(_feed(live_lists.store, data_dir, "target_changes"))
    )
    return live_lists.lists().drop("rewritten")


def stream_tile_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running target counts per tile to show where density has changed."""
    store = TableStore(spark, output)
    changes = _feed(store, data_dir, "target_changes")
    run_available_now(
        targets.count_tiles(changes, store, read_keyed_targets(spark, data_dir))
    )
    return store.read(targets.TILE_COUNTS).filter(
        "start_count > 0 OR current_count > 0"
    )


@scratch_scope()
def stream_place_additions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign newly added addresses to the existing lists."""
    store = TableStore(spark, output)
    changes = _feed(store, data_dir, "target_changes")
    run_available_now(
        targets.place_additions(changes, store, standard_cut(spark, data_dir))
    )
    return store.read(targets.PLACEMENTS)


@scratch_scope()
def stream_nearest_doors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve a stream of list requests, storing each volunteer's 40 nearest doors exactly once."""
    store = TableStore(spark, output)
    doors = door_index(read_unkeyed_universe(spark, data_dir))
    run_available_now(
        field.serve_requests(_feed(store, data_dir, "list_requests"), store, doors)
    )
    return store.read(field.ANSWERS)


@scratch_scope()
def stream_turf_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily knock totals per list, handling late and duplicate events."""
    store = TableStore(spark, output)
    knocks = _feed(store, data_dir, "door_knocks")
    run_available_now(
        field.aggregate_daily_knocks(knocks, store, _members(spark, data_dir))
    )
    return store.read(field.DAILY_TOTALS)


@scratch_scope()
def stream_ballot_chase(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain outstanding and rejected ballot counts per list from a stream of status updates."""
    store = TableStore(spark, output)
    updates = _feed(store, data_dir, "ballot_updates")
    run_available_now(field.count_ballots(updates, store, _members(spark, data_dir)))
    return store.read(field.BALLOT_COUNTS)


@scratch_scope()
def stream_turf_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize streaming knocks into volunteer visits to measure duration by list size."""
    store = TableStore(spark, output)
    cut = standard_cut(spark, data_dir)
    members_with_size = cut.members.join(cut.turfs, ["geo", "turf"])
    members = materialize(members_with_size.select("id", "geo", "turf", "n"))
    run_available_now(
        field.track_visits(_feed(store, data_dir, "door_knocks"), store, members)
    )
    return store.read(field.VISITS)

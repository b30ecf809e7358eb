"""Streaming jobs that join list requests, knocks and ballot updates to static turf lists."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from doorgrid.functions.calendar import utc_day
from doorgrid.operators.contacts import current_ballots
from doorgrid.operators.launch import answer_requests
from doorgrid.operators.nearest import PointIndex
from doorgrid.operators.visits import VISIT_KEY_COLUMNS, as_visits, merge_visits
from doorgrid.sources.scratch import materialize
from doorgrid.sources.sizing import estimate_partition_count
from doorgrid.sources.store import BUCKET_BYTES, TableStore
from doorgrid.streaming.feeds import append_exactly_once, for_each_batch, empty_batch
from doorgrid.streaming.lookups import build_index_lookup, build_table_lookup

ANSWERS = "request_answers"
DAILY_TOTALS = "daily_turf_totals"
BALLOT_COUNTS = "turf_ballot_counts"
VISITS = "turf_visits"


def serve_requests(
    requests: DataFrame, store: TableStore, door_index: PointIndex
) -> DataStreamWriter:
    """Append one response per list request, using an index that is built once."""
    lookup_doors = build_index_lookup(door_index)

    def answer_batch(batch_df: DataFrame) -> DataFrame:
        return answer_requests(
            batch_df, lookup_doors(batch_df.selectExpr("county AS geo"))
        )

    return append_exactly_once(requests, store, ANSWERS, answer_batch)


def aggregate_daily_knocks(
    knocks: DataFrame, store: TableStore, members: DataFrame
) -> DataStreamWriter:
    """Maintain counts of knocks, distinct people and conversations per turf and UTC day.

    Streaming state holds only the knock IDs seen so far, for deduplication.
    """
    events = knocks.dropDuplicates(["knock_id"]).select(
        "id",
        utc_day("knocked_at").alias("knock_day"),
        F.expr("1L AS knocks"),
        F.expr("bigint(outcome <=> 'talked') AS talks"),
    )

    def sum_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            F.expr("sum(knocks) AS knocks"), F.expr("sum(talks) AS talks")
        )

    agg_exprs = [
        "sum(knocks) AS knocks",
        "count(*) AS people",
        "sum(talks) AS conversations",
    ]
    return _roll_up_to_turfs(
        events, sum_counts, store, members, DAILY_TOTALS, agg_exprs, ["knock_day"]
    )


def count_ballots(
    updates: DataFrame, store: TableStore, members: DataFrame
) -> DataStreamWriter:
    """Maintain per-turf counts of requested, mailed, rejected and completed ballots.

    The query is stateless; each person's current status is persisted in a table.
    """
    agg_exprs = [
        "count_if(ballot_status = 'requested') AS requested",
        "count_if(ballot_status = 'mailed') AS to_chase",
        "count_if(ballot_status = 'rejected') AS to_cure",
        "count_if(ballot_status IN ('returned', 'cured')) AS done",
    ]
    return _roll_up_to_turfs(
        updates, current_ballots, store, members, BALLOT_COUNTS, agg_exprs
    )


def _roll_up_to_turfs(
    events: DataFrame,
    combine: Callable[[DataFrame, Sequence[str]], DataFrame],
    store: TableStore,
    members: DataFrame,
    table: str,
    agg_exprs: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataStreamWriter:
    """Merge each batch into the per-person table with ``combine``, then re-aggregate affected turfs."""
    person_table = f"{table}_by_person"
    group_keys = ["geo", "turf", *extra_keys]
    person_keys = [*group_keys, "id"]
    lookup_members = build_table_lookup(members, ["id"])

    def aggregate_by_person(batch_df: DataFrame) -> DataFrame:
        return combine(batch_df, ["id", *extra_keys]).join(
            lookup_members(batch_df), "id"
        )

    def aggregate_by_turf(person_df: DataFrame) -> DataFrame:
        return person_df.groupBy(*group_keys).agg(*map(F.expr, agg_exprs))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(aggregate_by_person(batch_df))
        if store.stamp(person_table) != batch_id:
            existing = store.read(person_table, updates).join(
                updates, person_keys, "left_semi"
            )
            store.upsert(
                person_table,
                combine(updates.unionByName(existing), person_keys),
                person_keys,
                stamp=batch_id,
            )
        affected = store.read(person_table, updates).join(
            updates.select(*group_keys).distinct(), group_keys, "left_semi"
        )
        store.upsert(table, aggregate_by_turf(affected), group_keys)

    if not store.exists(table):
        empty_df = aggregate_by_person(empty_batch(events))
        _create_bucketed_table(store, person_table, empty_df, members)
        _create_bucketed_table(store, table, aggregate_by_turf(empty_df), members)
    return for_each_batch(events, store, table, upsert_batch)


def _create_bucketed_table(
    store: TableStore, table: str, empty_df: DataFrame, members: DataFrame
) -> None:
    """Create an empty table bucketed by geo and turf, sizing the bucket count from ``members``."""
    num_buckets = estimate_partition_count(members, BUCKET_BYTES)
    store.replace(table, empty_df, bucket_by=["geo", "turf"], buckets=num_buckets)


def track_visits(
    knocks: DataFrame, store: TableStore, members: DataFrame
) -> DataStreamWriter:
    """Sessionize knocks into volunteer turf visits. ``members`` must include the turf size ``n``.

    A session window without a watermark would have to emit every visit in every batch. Instead,
    new knocks are merged with the stored visits for that volunteer and turf, which are overwritten.
    """
    lookup_members = build_table_lookup(members, ["id"])

    def to_single_knock_visits(batch_df: DataFrame) -> DataFrame:
        return as_visits(batch_df.join(lookup_members(batch_df), "id"))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.stamp(VISITS) == batch_id:
            return
        new_visits = materialize(to_single_knock_visits(batch_df))
        visit_keys = new_visits.select(*VISIT_KEY_COLUMNS).distinct()
        existing = store.read(VISITS, new_visits).join(
            visit_keys, list(VISIT_KEY_COLUMNS), "left_semi"
        )
        store.replace_keys(
            VISITS,
            visit_keys,
            merge_visits(new_visits.unionByName(existing)),
            stamp=batch_id,
        )

    events = knocks.select("knock_id", "id", "volunteer_id", "knocked_at")
    if not store.exists(VISITS):
        _create_bucketed_table(
            store, VISITS, to_single_knock_visits(empty_batch(events)), members
        )
    return for_each_batch(
        events.dropDuplicates(["knock_id"]), store, VISITS, merge_batch
    )

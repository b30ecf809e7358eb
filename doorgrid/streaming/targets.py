"""Incremental updates to lists and tile counts as targets are added, moved and removed."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from doorgrid.columns import CUT_COLUMNS, POINT_COLUMNS, POSITION
from doorgrid.functions.tiles import enclosing_tiles, truncate_valid_key
from doorgrid.operators.changes import (
    with_baseline_version,
    latest_changes,
    newer_changes,
)
from doorgrid.operators.cut import Cut
from doorgrid.operators.density import leaf_counts, tile_counts
from doorgrid.operators.nearest import PointIndex
from doorgrid.operators.reassign import SELF_MATCH_CONDITION, build_receiver_index
from doorgrid.operators.universe import DEFAULT_FILTER, as_universe
from doorgrid.rules import DEFAULT_RULES, TurfRules
from doorgrid.sources.scratch import materialize, scratch_scope
from doorgrid.sources.store import TableStore
from doorgrid.streaming.feeds import append_exactly_once, for_each_batch
from doorgrid.streaming.lookups import build_index_lookup, build_table_lookup

LIVE_TARGETS = "live_targets"
LIVE_LISTS = "live_lists"
LAST_CHANGES = "live_last_changes"
TILE_MEMBERS = "live_tile_members"
TILE_COUNTS = "live_tile_counts"
PLACEMENTS = "placements"


@dataclass(frozen=True)
class LiveLists:
    """Persisted targets and their lists, updated by recutting only the geos affected by changes.

    Targets are bucketed by ID and lists by geo, so each batch reads only the buckets it needs.
    If ``buckets`` is not set, the bucket count is estimated from the size of the targets.
    """

    store: TableStore
    rules: TurfRules = DEFAULT_RULES
    geo: str = "county"
    where: str = DEFAULT_FILTER
    buckets: int | None = None

    def start(self, keyed_targets: DataFrame) -> None:
        """Initialize the target and list tables if they do not already exist."""
        if not self.store.exists(LIVE_TARGETS):
            targets = with_baseline_version(keyed_targets)
            self.store.replace(
                LIVE_TARGETS, targets, bucket_by=["id"], buckets=self.buckets
            )
        if not self.store.exists(LIVE_LISTS):
            with scratch_scope():
                lists = self._cut(
                    self._universe(self.store.read(LIVE_TARGETS)), rewritten=False
                )
                self.store.replace(
                    LIVE_LISTS, lists, bucket_by=["geo"], buckets=self.buckets
                )

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch of changes. This is idempotent, even when retried after a failure.

        New changes are staged first and stamped with the target table's version. Until that
        version advances, every call applies the staged changes before processing new ones.
        """
        self._finish_stored_changes()
        latest = latest_changes(changes, self.rules.max_zoom)
        updates = newer_changes(self.store.read(LIVE_TARGETS, changes), latest)
        self.store.replace(
            LAST_CHANGES, updates, stamp=self.store.version(LIVE_TARGETS)
        )
        self._finish_stored_changes()

    def follow(self, changes: DataFrame) -> DataStreamWriter:
        """Apply a change stream one micro-batch at a time."""
        return for_each_batch(
            changes, self.store, LIVE_LISTS, lambda batch_df, _: self.apply(batch_df)
        )

    def lists(self) -> DataFrame:
        """Return the current lists; ``rewritten`` flags geos recut since the initial load."""
        return self.store.read(LIVE_LISTS).select(
            "id", "geo", *CUT_COLUMNS, "rewritten"
        )

    @scratch_scope()
    def _finish_stored_changes(self) -> None:
        if self.store.stamp(LAST_CHANGES) != self.store.version(LIVE_TARGETS):
            return
        updates = self.store.read(LAST_CHANGES)
        if updates.isEmpty():
            return
        old_targets = self.store.read(LIVE_TARGETS, updates).join(
            updates, "id", "left_semi"
        )
        old_points = self._universe(old_targets)
        new_points = self._universe(updates)
        affected_geos = materialize(
            old_points.unionByName(new_points).select("geo").distinct()
        )
        existing = self.store.read(LIVE_LISTS, affected_geos).select(*POINT_COLUMNS)
        affected_points = existing.join(
            affected_geos, existing.geo.eqNullSafe(affected_geos.geo), "left_semi"
        )
        merged_points = affected_points.join(updates, "id", "left_anti").unionByName(
            new_points
        )
        self.store.replace_keys(
            LIVE_LISTS, affected_geos, self._cut(merged_points, rewritten=True)
        )
        self.store.upsert(LIVE_TARGETS, updates, ["id"])

    def _universe(self, targets: DataFrame) -> DataFrame:
        eligible = targets.filter("NOT removed").filter(self.where)
        return as_universe(eligible, self.geo).select(*POINT_COLUMNS)

    def _cut(self, universe: DataFrame, rewritten: bool) -> DataFrame:
        # Use bulk search: a persisted receiver index would be rebuilt per batch and queried only once.
        lists = Cut(universe, replace(self.rules, bulk_search=True)).lists
        return lists.select(
            *POINT_COLUMNS, *CUT_COLUMNS, F.lit(rewritten).alias("rewritten")
        )


def count_tiles(
    changes: DataFrame,
    store: TableStore,
    keyed_targets: DataFrame,
    rules: TurfRules = DEFAULT_RULES,
    geo_col: str = "county",
    filter_expr: str = DEFAULT_FILTER,
) -> DataStreamWriter:
    """Maintain ``start_count`` and ``current_count`` per geo and tile, from each batch's deltas."""

    def to_tile_members(targets: DataFrame) -> DataFrame:
        geo_expr = f"if(NOT removed AND ({filter_expr}), `{geo_col}`, NULL) AS geo"
        return targets.selectExpr(
            "id", geo_expr, "quadkey", "last_changed_at", "last_change_id"
        )

    def roll_up_to_tiles(leaves: DataFrame) -> DataFrame:
        return tile_counts(leaves, ["geo"], rules.min_zoom, rules.max_zoom)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        members = store.read(TILE_MEMBERS, batch_df)
        latest = to_tile_members(latest_changes(batch_df, rules.max_zoom))
        updates = materialize(newer_changes(members, latest))
        if store.stamp(TILE_COUNTS) != batch_id:
            retractions = leaf_counts(members.join(updates, "id", "left_semi"))
            retractions = retractions.withColumn("n", F.expr("-n"))
            deltas = materialize(
                roll_up_to_tiles(leaf_counts(updates).union(retractions)).filter(
                    "n != 0"
                )
            )
            existing = store.read(TILE_COUNTS, deltas)
            counts = deltas.join(existing, ["geo", "tile", "zoom"], "left").fillna(0)
            counts = counts.withColumn(
                "current_count", F.expr("current_count + n")
            ).drop("n")
            store.upsert(TILE_COUNTS, counts, ["geo", "tile"], stamp=batch_id)
        store.upsert(TILE_MEMBERS, updates, ["id"])

    if not store.exists(TILE_COUNTS):
        initial_members = to_tile_members(with_baseline_version(keyed_targets))
        initial_members = store.replace(TILE_MEMBERS, initial_members, bucket_by=["id"])
        initial_counts = roll_up_to_tiles(leaf_counts(initial_members)).selectExpr(
            "geo", "tile", "zoom", "n AS start_count", "n AS current_count"
        )
        store.replace(TILE_COUNTS, initial_counts, bucket_by=["geo"])
    return for_each_batch(changes, store, TILE_COUNTS, upsert_batch)


def place_additions(
    changes: DataFrame,
    store: TableStore,
    cut: Cut,
    geo_col: str = "county",
    filter_expr: str = DEFAULT_FILTER,
) -> DataStreamWriter:
    """Append one placement per addition matching the filter, assigning it a list in a static cut."""
    additions = (
        changes.filter("change_type = 'add'")
        .select("change_id", "id", "new_row.*")
        .filter(filter_expr)
        .withColumn("quadkey", truncate_valid_key("quadkey", cut.rules.max_zoom))
        .selectExpr("change_id", "id", f"`{geo_col}` AS geo", "quadkey", *POSITION)
        .dropDuplicates(["change_id"])
    )
    lookup_turfs = build_table_lookup(cut.turfs, ["geo"])
    lookup_neighbors = build_index_lookup(
        build_receiver_index(cut.assigned, cut.rules, k=2)
    )

    def assign_batch(batch_df: DataFrame) -> DataFrame:
        return _place(
            batch_df, lookup_turfs(batch_df), lookup_neighbors(batch_df), cut.rules
        )

    return append_exactly_once(additions, store, PLACEMENTS, assign_batch)


def _place(
    additions: DataFrame, turfs: DataFrame, neighbor_index: PointIndex, rules: TurfRules
) -> DataFrame:
    """Assign each addition to the turf containing its quadkey, else its nearest eligible neighbor's."""
    tiles = enclosing_tiles("quadkey", rules.min_zoom, rules.max_zoom)
    tile_matches = (
        additions.select("change_id", "geo", tiles)
        .join(turfs.selectExpr("geo", "turf AS tile"), ["geo", "tile"])
        .groupBy("change_id")
        .agg(F.expr("max(tile) AS tile"))
    )
    unmatched = additions.join(tile_matches, "change_id", "left_anti")
    neighbor_matches = neighbor_index.nearest(
        unmatched, ["change_id"], itself=SELF_MATCH_CONDITION
    )
    placed_by_expr = (
        "if(tile IS NOT NULL, 'tile', if(turf IS NOT NULL, 'neighbor', 'none'))"
    )
    return (
        additions.join(tile_matches, "change_id", "left")
        .join(
            neighbor_matches.select("change_id", "secondary_quadkey"),
            "change_id",
            "left",
        )
        .withColumn("turf", F.coalesce("tile", "secondary_quadkey"))
        .join(turfs, ["geo", "turf"], "left")
        .selectExpr(
            "change_id",
            "id",
            "geo",
            "turf",
            f"{placed_by_expr} AS placed_by",
            "list_label",
        )
    )

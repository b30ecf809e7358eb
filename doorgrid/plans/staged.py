"""Three-stage turf-cutting pipeline with persisted, resumable stages.

1. ``my_quadkey_universe``: the filtered targets, each with its density-adjusted tile.
2. ``alternative_quadkeys``: adds the initial list and the turf after small-turf reassignment.
3. ``alternative_list_number``: adds the size and label of the final turf.

Each table has a stamp recording the inputs and settings that produced it. A stage is reused if its
stamp matches and rebuilt otherwise, so rerunning an interrupted job resumes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgrid.columns import (
    FINAL_TURF,
    INITIAL_TURF,
    INITIAL_COUNT,
    INITIAL_LIST,
    LAT,
    LON,
    POINT_COLUMNS,
)
from doorgrid.functions.sphere import geocoded
from doorgrid.functions.tiles import quadkey
from doorgrid.operators.changes import (
    with_baseline_version,
    latest_changes,
    upsert_changes,
)
from doorgrid.operators.cut import assign_final_lists, assign_final_turfs
from doorgrid.operators.density import assign_turfs
from doorgrid.operators.universe import (
    DEFAULT_FILTER,
    TARGET_COLUMNS,
    as_universe,
    deduplicate_targets,
    with_supplied_keys,
)
from doorgrid.plans.loading import CONFLICTING_TARGETS, quarantine_conflicts
from doorgrid.rules import DEFAULT_RULES, TurfRules
from doorgrid.sources.scratch import scratch_scope
from doorgrid.sources.store import TableStore
from doorgrid.sources.tables import (
    CATALOG_PREFIX,
    files_signature,
    read_source,
    require_columns,
    table_path,
)

FIRST_STAGE = "my_quadkey_universe"
SECOND_STAGE = "alternative_quadkeys"
THIRD_STAGE = "alternative_list_number"
STAGES = (FIRST_STAGE, SECOND_STAGE, THIRD_STAGE)

FIRST_STAGE_COLUMNS = (*POINT_COLUMNS, "size", INITIAL_TURF)
SECOND_STAGE_COLUMNS = (
    *("max_zoom_level_quadkey" if c == "quadkey" else c for c in FIRST_STAGE_COLUMNS),
    INITIAL_LIST,
    FINAL_TURF,
)
_CHANGE_COLUMNS = ("change_id", "id", "change_type", "changed_at", "new_row")


@dataclass(frozen=True)
class CutInputs:
    """Inputs that define the target universe. Tables are Parquet paths or ``table:<catalog name>``.

    Attributes:
        targets: Table of people, with names, addresses and any filter columns.
        keys: Table of precomputed quadkeys for the targets.
        changes: Optional change feed of upserts and deletes to apply first.
        where: SQL predicate on the targets' columns that defines the universe.
        geo: Geography column of the targets table. Turfs never cross its boundaries.
        carry: Additional target columns to pass through, e.g. for a candidate filter.
        snapshot: Identifier for the current version of the tables. File sources don't need one,
            since changes are detected from file sizes and modification times. Catalog tables
            without one are reread on every run.
    """

    targets: str
    keys: str
    changes: str | None = None
    where: str = DEFAULT_FILTER
    geo: str = "county"
    carry: tuple[str, ...] = ()
    snapshot: str | None = None

    id_column = "id"

    @classmethod
    def in_folder(cls, data_dir: str, **settings) -> CutInputs:
        """Create inputs from the targets and quadkey tables in a data directory."""
        keys_path = table_path(data_dir, "person_quadkeys")
        return cls(table_path(data_dir, "targets"), keys_path, **settings)

    @property
    def sources(self) -> list[str]:
        """The source tables to read."""
        return [source for source in (self.targets, self.keys, self.changes) if source]

    def read(self, spark: SparkSession, extra_cols: Sequence[str]) -> DataFrame:
        """Read the raw targets table."""
        return read_source(
            spark, self.targets, [*TARGET_COLUMNS, self.geo, *extra_cols], "targets"
        )

    def screen(
        self, raw_df: DataFrame, zoom: int, extra_cols: Sequence[str]
    ) -> DataFrame:
        """Return the universe together with the ``conflicting`` ids, so one pass finds both."""
        spark = raw_df.sparkSession
        keys_df = read_source(spark, self.keys, ["id", "quadkey"], "person_quadkeys")
        current_df = with_supplied_keys(
            deduplicate_targets(raw_df, self.where), keys_df, zoom
        )
        if self.changes:
            changes_df = read_source(
                spark, self.changes, _CHANGE_COLUMNS, "target_changes"
            )
            latest_df = latest_changes(changes_df, zoom).selectExpr(
                "*", "false AS conflicting"
            )
            predicate = f"NOT removed AND (conflicting OR ({self.where}))"
            current_df = upsert_changes(
                with_baseline_version(current_df), latest_df
            ).filter(predicate)
        return as_universe(current_df, self.geo, [*extra_cols, "conflicting"])


@dataclass(frozen=True)
class GeocodedInputs:
    """An input table with an id, a geography and coordinates from which quadkeys are derived.

    Rows with invalid or (0, 0) coordinates are kept with a null quadkey. ``table``, ``where``,
    ``carry`` and ``snapshot`` work as in :class:`CutInputs`; the other fields are column names.
    """

    table: str
    id_column: str = "id"
    geo: str = "county"
    latitude: str = LAT
    longitude: str = LON
    where: str = "true"
    carry: tuple[str, ...] = ()
    snapshot: str | None = None

    @property
    def sources(self) -> list[str]:
        """The source tables to read."""
        return [self.table]

    def read(self, spark: SparkSession, extra_cols: Sequence[str]) -> DataFrame:
        """Read the raw source table."""
        required_cols = [
            self.id_column,
            self.geo,
            self.latitude,
            self.longitude,
            *extra_cols,
        ]
        return read_source(spark, self.table, required_cols)

    def screen(
        self, raw_df: DataFrame, zoom: int, extra_cols: Sequence[str]
    ) -> DataFrame:
        """Return the universe together with the ``conflicting`` ids, which include null ids."""
        points_df = deduplicate_targets(raw_df, self.where, self.id_column).withColumns(
            {
                "id": F.col(self.id_column),
                "geo": F.col(self.geo),
                LAT: F.col(self.latitude).try_cast("double"),
                LON: F.col(self.longitude).try_cast("double"),
                "conflicting": F.col("conflicting") | F.isnull(self.id_column),
            }
        )
        keyed_df = points_df.withColumn(
            "quadkey", F.when(geocoded(LAT, LON), quadkey(LAT, LON, zoom))
        )
        return keyed_df.select(
            *dict.fromkeys([*POINT_COLUMNS, *extra_cols, "conflicting"])
        )


Inputs = CutInputs | GeocodedInputs


def run_stages(
    store: TableStore, inputs: Inputs, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Refresh all three stage tables and return the last one.

    Missing columns and unresolvable predicates raise ``ValueError`` before anything is written.
    """
    run_first_stage(store, inputs, rules)
    run_second_stage(store, rules)
    return run_third_stage(store, rules)


def run_first_stage(
    store: TableStore, inputs: Inputs, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Write the universe with its initial turfs and quarantine rows with conflicting ids.

    If only the thresholds or the minimum zoom changed, the stored universe is reused and re-tiled.
    """
    extra_cols = [*inputs.carry, *rules.barriers, *rules.cut_by, *rules.per_row]
    raw_df = inputs.read(store.spark, extra_cols)
    try:
        flagged_df = inputs.screen(raw_df, rules.max_zoom, extra_cols)
        flagged_df.selectExpr(rules.candidate_filter or "true")
    except AnalysisException as error:
        raise ValueError(
            f"the settings do not fit the tables: {error.getMessage()}"
        ) from error
    input_stamp = {
        "inputs": repr(inputs),
        "content": _content_signature(store.spark, inputs),
        "carry": extra_cols,
        "key_length": rules.max_zoom,
    }
    stamp = {
        **input_stamp,
        "scope": rules.scope,
        "zooms": [rules.min_zoom, rules.max_zoom],
        "split_at": [rules.threshold(zoom) for zoom in rules.child_zooms],
    }

    def build_stage() -> DataFrame:
        stored_stamps = (
            store.stamp(table) or {} for table in (FIRST_STAGE, CONFLICTING_TARGETS)
        )
        if all(
            input_stamp.items() <= stored_stamp.items()
            for stored_stamp in stored_stamps
        ):
            universe_df = store.read(FIRST_STAGE).drop("size", INITIAL_TURF)
        else:
            universe_df = quarantine_conflicts(
                store, raw_df, flagged_df, inputs.id_column, input_stamp
            )
        return assign_turfs(universe_df, rules).drop(INITIAL_COUNT)

    return _refresh_stage(store, FIRST_STAGE, stamp, build_stage)


def run_second_stage(store: TableStore, rules: TurfRules = DEFAULT_RULES) -> DataFrame:
    """Write each target's turf before and after reassignment, reading only the first stage."""
    first_df = store.read(FIRST_STAGE)
    require_columns(
        first_df, [*FIRST_STAGE_COLUMNS, *rules.scope, *rules.barriers], FIRST_STAGE
    )
    stamp = {"from": _stage_lineage(store, FIRST_STAGE), "rules": repr(rules)}
    return _refresh_stage(
        store, SECOND_STAGE, stamp, lambda: assign_final_turfs(first_df, rules)
    )


def run_third_stage(store: TableStore, rules: TurfRules = DEFAULT_RULES) -> DataFrame:
    """Write the numbered lists, reading only the second stage."""
    second_df = store.read(SECOND_STAGE)
    require_columns(second_df, [*SECOND_STAGE_COLUMNS, *rules.scope], SECOND_STAGE)
    stamp = {"from": _stage_lineage(store, SECOND_STAGE), "scope": rules.scope}
    return _refresh_stage(
        store, THIRD_STAGE, stamp, lambda: assign_final_lists(second_df, rules)
    )


def _content_signature(spark: SparkSession, inputs: Inputs) -> str:
    """Return a fingerprint that matches between two runs only if they read the same rows."""
    if inputs.snapshot or any(
        source.startswith(CATALOG_PREFIX) for source in inputs.sources
    ):
        return inputs.snapshot or uuid.uuid4().hex
    return files_signature(spark, inputs.sources)


def _stage_lineage(store: TableStore, stage: str) -> dict:
    return {
        "table": stage,
        "version": store.version(stage),
        "stamp": store.stamp(stage),
    }


def _refresh_stage(
    store: TableStore, stage: str, stamp: dict, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    if store.stamp(stage) == stamp:
        return store.read(stage)
    with scratch_scope():
        return store.replace(stage, build_fn(), stamp)

"""Apply a change feed of additions and removals to keyed targets.

The latest change per id wins, so out-of-order and duplicate delivery do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.columns import LAT, LON
from doorgrid.functions.tiles import truncate_valid_key
from doorgrid.operators.universe import DEFAULT_FILTER
from doorgrid.rules import DEFAULT_RULES
from doorgrid.sources.scratch import materialize

_IS_VALID_CHANGE = (
    "(change_type = 'remove' OR change_type = 'add' AND new_row IS NOT NULL)"
)
_VERSION = "struct(last_changed_at, last_change_id)"


def ignored_changes(changes: DataFrame) -> DataFrame:
    """Return invalid changes, deduplicated by ``change_id``, with a ``reason``."""
    reason = F.expr("if(change_type = 'add', 'no_new_row', 'unknown_type')")
    ignored = changes.filter(f"{_IS_VALID_CHANGE} IS NOT TRUE").dropDuplicates(
        ["change_id"]
    )
    return ignored.withColumn("reason", reason)


def latest_changes(
    changes: DataFrame, zoom: int = DEFAULT_RULES.max_zoom, per: Sequence[str] = ()
) -> DataFrame:
    """Return each id's latest change as a keyed target row with ``removed`` and version columns.

    ``per`` lists additional columns to group by alongside ``id``.
    """
    change = """struct(new_row, change_type = 'remove' AS removed,
                       changed_at AS last_changed_at, change_id AS last_change_id)"""
    latest = F.expr(f"max_by({change}, struct(changed_at, change_id)) AS change")
    flat = (
        changes.filter(_IS_VALID_CHANGE)
        .groupBy("id", *per)
        .agg(latest)
        .select("id", *per, "change.*")
    )
    flat = flat.select(
        "id", *per, "new_row.*", "removed", "last_changed_at", "last_change_id"
    )
    return flat.withColumn("quadkey", truncate_valid_key("quadkey", zoom))


def with_baseline_version(keyed_targets: DataFrame) -> DataFrame:
    """Add the metadata columns of :func:`latest_changes`, with a version older than any change."""
    return keyed_targets.selectExpr(
        "*",
        "false AS removed",
        "CAST(NULL AS timestamp) AS last_changed_at",
        "CAST(NULL AS bigint) AS last_change_id",
    )


def newer_changes(current: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the rows of ``latest`` that are newer than their id's version in ``current``."""
    versions = current.filter("last_change_id IS NOT NULL").selectExpr(
        "id", f"{_VERSION} AS _held"
    )
    newer = latest.join(versions, "id", "left").filter(
        f"_held IS NULL OR {_VERSION} > _held"
    )
    return newer.drop("_held")


def upsert_changes(current: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert ``latest`` into ``current`` by id.

    Rows marked ``removed`` are kept as tombstones, so a late, older addition cannot restore them.
    """
    return current.join(latest, "id", "left_anti").unionByName(
        latest.select(*current.columns)
    )


def add_and_remove(
    targets: DataFrame, additions: DataFrame, removals: DataFrame
) -> DataFrame:
    """Apply tables of new rows and ids to remove, for teams without a timestamped change feed.

    Removals are applied first, then additions are upserted by id.
    """
    return upsert_changes(targets.join(removals, "id", "left_anti"), additions)


def build_validity_spans(
    keyed_targets: DataFrame,
    changes: DataFrame,
    first_run: int,
    last_run: int,
    geo: str = "county",
    where: str = DEFAULT_FILTER,
    zoom: int = DEFAULT_RULES.max_zoom,
) -> DataFrame:
    """Return each id's ``point`` versions in the universe, valid from run ``since`` to ``until``.

    Run 0 contains only the baseline targets. The ``run`` column of ``changes`` is the first run
    in which a change is visible.
    """
    latest = latest_changes(changes.filter(f"run <= {last_run}"), zoom, per=["run"])
    versions = (
        with_baseline_version(keyed_targets)
        .withColumn("run", F.lit(0))
        .unionByName(latest)
    )
    point = f"if(NOT removed AND ({where}), struct(`{geo}` AS geo, {LAT}, {LON}, quadkey), NULL)"
    window = "OVER (PARTITION BY id ORDER BY run)"
    states = versions.selectExpr(
        "id", "run", f"struct({_VERSION}, {point} AS point) AS state"
    )
    spans = states.selectExpr(
        "id",
        f"(max(state) {window}).point AS point",
        f"greatest(run, {first_run}) AS since",
        f"coalesce(lead(run) {window} - 1, {last_run}) AS until",
    )
    return spans.filter("point IS NOT NULL AND since <= until")


def sort_by_tile(spans: DataFrame) -> DataFrame:
    """Range-partition and sort spans by location, so few tasks count each tile across all runs."""
    sort_keys = ["point.geo", "point.quadkey", f"point.{LAT}", "id"]
    return spans.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def universes_by_run(spans: DataFrame) -> DataFrame:
    """Explode spans into a universe snapshot per ``run``, so all runs can be cut in one pass."""
    return spans.selectExpr("explode(sequence(since, until)) AS run", "id", "point.*")


def changed_universes(spans: DataFrame) -> DataFrame:
    """Like :func:`universes_by_run`, but a geo appears only in the runs in which it changes.

    Its rows are valid through ``to_run``. ``spans`` is read twice, so materialize it first.
    """
    change_points = (
        spans.selectExpr("point.geo AS _geo", "explode(array(since, until + 1)) AS run")
        .groupBy("_geo")
        .agg(F.expr("sort_array(collect_set(run)) AS runs"))
    )
    periods = "transform(runs, (run, i) -> struct(run, get(runs, i + 1) - 1 AS to_run))"
    span_periods = (
        f"inline(filter({periods}, period -> period.run BETWEEN since AND until))"
    )
    joined = spans.join(materialize(change_points), F.expr("point.geo <=> _geo"))
    return joined.selectExpr(span_periods, "id", "point.*")

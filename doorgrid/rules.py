"""Configuration for turf cutting."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from doorgrid.columns import INITIAL_COUNT
from doorgrid.functions.tiles import DEEPEST_ZOOM

NUMERIC_SETTINGS = (
    "min_zoom",
    "max_zoom",
    "split_at",
    "small_below",
    "target_min",
    "target_max",
)
REPAIR_METHODS = ("neighbor", "centroid")


@dataclass(frozen=True)
class TurfRules:
    """Rules for sizing turfs and reassigning the targets of undersized ones.

    Attributes:
        min_zoom: Zoom level of the largest turfs.
        max_zoom: Zoom level of the smallest turfs, and the length quadkeys are truncated to.
        split_at: A tile splits when its densest child has at least this many targets. Either a
            single threshold or one per child zoom level.
        small_below: Turfs with fewer targets than this have their targets reassigned.
        target_min: Minimum size of a turf that may receive reassigned targets.
        target_max: Maximum size of a turf that may receive reassigned targets.
        repair: Reassignment method. "neighbor" picks the turf of the nearest eligible candidate;
            "centroid" picks the nearest centroid among turfs that contain an eligible candidate.
        barriers: Columns, such as county, that must match between a target and its candidates.
        candidate_filter: SQL predicate a target must satisfy to be a neighbor candidate.
        max_move_m: Maximum distance in meters to the matched neighbor or centroid.
        on_no_neighbor: Whether a target with no eligible candidate loses its turf ("unassign")
            or stays in it ("keep").
        cut_by: Grouping columns, in addition to ``geo``, that split a table into independent cuts.
        per_row: Numeric settings read from non-null columns of the same name, which must be
            constant within a geo. ``min_zoom`` and ``max_zoom`` then bound the zoom columns.
        bulk_search: Run the nearest-neighbor search with one shuffle and NumPy in each task,
            instead of joins alone. Results are the same; it is faster for very many reassignments.
    """

    min_zoom: int = 9
    max_zoom: int = 14
    split_at: int | Mapping[int, int] = 20
    small_below: int = 5
    target_min: int = 5
    target_max: int = 40
    barriers: tuple[str, ...] = ()
    candidate_filter: str | None = None
    max_move_m: float | None = None
    on_no_neighbor: str = "unassign"
    cut_by: tuple[str, ...] = ()
    per_row: tuple[str, ...] = ()
    repair: str = "neighbor"
    bulk_search: bool = field(default=False, repr=False)

    def __post_init__(self) -> None:
        missing_settings = [
            name for name in NUMERIC_SETTINGS if getattr(self, name) is None
        ]
        if missing_settings:
            raise ValueError(f"settings without a value: {', '.join(missing_settings)}")
        if not 1 <= self.min_zoom <= self.max_zoom <= DEEPEST_ZOOM:
            raise ValueError(
                f"zooms must satisfy 1 <= min_zoom <= max_zoom <= {DEEPEST_ZOOM}"
            )
        if self.turfs_may_nest and set(self.split_at) != set(self.child_zooms):
            raise ValueError(
                f"split_at needs a value for each of zooms {list(self.child_zooms)}"
            )
        thresholds = self.split_at.values() if self.turfs_may_nest else [self.split_at]
        if any(threshold < 1 for threshold in thresholds):
            raise ValueError("split_at must be positive")
        if self.target_min > self.target_max:
            raise ValueError("target_min must not exceed target_max")
        if self.max_move_m is not None and not self.max_move_m >= 0:
            raise ValueError("max_move_m must not be negative")
        if self.on_no_neighbor not in ("unassign", "keep"):
            raise ValueError("on_no_neighbor must be 'unassign' or 'keep'")
        if self.repair not in REPAIR_METHODS:
            raise ValueError("repair must be 'neighbor' or 'centroid'")
        if not set(self.per_row) <= set(NUMERIC_SETTINGS):
            raise ValueError(f"per_row may only name {', '.join(NUMERIC_SETTINGS)}")

    @property
    def scope(self) -> list[str]:
        """The grouping columns for counting, matching and numbering."""
        return [*self.cut_by, "geo", *self.per_row]

    @property
    def child_zooms(self) -> range:
        """The zoom levels that a split can produce."""
        return range(self.min_zoom + 1, self.max_zoom + 1)

    @property
    def turfs_may_nest(self) -> bool:
        """Whether thresholds are per zoom, which lets a tile split when its ancestor does not."""
        return isinstance(self.split_at, Mapping)

    def require_free_moves(self, method: str) -> None:
        """Raise ``ValueError`` if reassignment constraints are set, as ``method`` ignores them."""
        if self.barriers or self.candidate_filter or self.max_move_m is not None:
            raise ValueError(
                f"{method} supports no barriers, candidate filter or distance limit"
            )

    def setting(self, name: str) -> str:
        """Return the SQL expression for a numeric setting: a column name or a literal."""
        return name if name in self.per_row else str(getattr(self, name))

    def threshold(self, zoom: int) -> str:
        """Return SQL for the count at which a tile at this zoom causes its parent to split."""
        return (
            str(self.split_at[zoom])
            if self.turfs_may_nest
            else self.setting("split_at")
        )

    def is_small(self, count_expr: str = INITIAL_COUNT) -> str:
        """Return a SQL predicate matching undersized turfs, whose targets are reassigned."""
        return f"({count_expr} < {self.setting('small_below')})"

    def is_workable(self, count_expr: str = INITIAL_COUNT) -> str:
        """Return a SQL predicate matching turfs in the size range to receive reassigned targets."""
        return f"({count_expr} BETWEEN {self.setting('target_min')} AND {self.setting('target_max')})"


DEFAULT_RULES = TurfRules()

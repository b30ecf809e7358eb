"""Turf-cutting jobs for outreach programs with custom universes, units of work or settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgrid.columns import CUT_COLUMNS, LAT, LON, POINT_COLUMNS
from doorgrid.operators import programs
from doorgrid.operators.contacts import unfinished_targets
from doorgrid.operators.cut import Cut
from doorgrid.operators.doors import cut_by_doors
from doorgrid.operators.forms import form_universe
from doorgrid.operators.universe import DEFAULT_FILTER, as_universe, with_supplied_keys
from doorgrid.plans.inputs import read_clean_targets, read_points
from doorgrid.plans.loading import load_forms
from doorgrid.rules import DEFAULT_RULES, NUMERIC_SETTINGS, TurfRules
from doorgrid.sources.scratch import materialize, scratch_scope
from doorgrid.sources.store import TableStore
from doorgrid.sources.tables import read_table

PROGRAM_LISTS = "program_lists"
REFUSED_PROGRAMS = "refused_programs"


@scratch_scope()
def cut_turfs_per_program(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    only: Sequence[str] = (),
) -> DataFrame:
    """Cut turfs for all valid programs in one pass, each with its own universe and settings.

    Programs with invalid settings are written to ``refused_programs`` with a reason. If ``only`` is
    set, just those programs are recomputed and all other stored lists are left unchanged.
    """
    store = TableStore(spark, output)
    validated = programs.validate_programs(read_table(spark, data_dir, "programs"))
    store.replace(REFUSED_PROGRAMS, validated.filter("refusal IS NOT NULL"))
    if only:
        validated = validated.filter(F.col("program_name").isin(*only))
    valid = validated.filter("refusal IS NULL")

    zooms = valid.selectExpr(
        "coalesce(min(min_zoom), 1)", "coalesce(max(max_zoom), 1)"
    ).first()
    rules = TurfRules(
        *zooms, cut_by=("program_name",), per_row=NUMERIC_SETTINGS, bulk_search=True
    )
    quadkeys = read_table(spark, data_dir, "person_quadkeys")
    universes = programs.program_universes(
        read_clean_targets(spark, data_dir), quadkeys, valid
    )
    lists = Cut(universes, rules).lists.select(
        "program_name", "id", "geo", *CUT_COLUMNS
    )
    if not only:
        return store.replace(PROGRAM_LISTS, lists)
    store.replace_keys(PROGRAM_LISTS, validated.select("program_name"), lists)
    return store.read(PROGRAM_LISTS)


def cut_turfs_local_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut all counties in one pass, using each county's maximum zoom and split threshold."""
    settings = programs.local_settings(read_table(spark, data_dir, "counties"))
    max_zoom = settings.selectExpr(
        f"greatest(max(max_zoom), {DEFAULT_RULES.max_zoom})"
    ).first()[0]
    rules = TurfRules(max_zoom=max_zoom, per_row=("max_zoom", "split_at"))
    targets = read_clean_targets(spark, data_dir).filter(DEFAULT_FILTER)
    quadkeys = read_table(spark, data_dir, "person_quadkeys")
    cut = Cut(programs.universe_with_local_settings(targets, quadkeys, settings), rules)
    return cut.lists.select("id", "geo", *rules.per_row, *CUT_COLUMNS)


@scratch_scope()
def business_turfs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and store lists of about 10 to 20 businesses from inspection records."""
    store = TableStore(spark, output)
    rules = programs.BUSINESS_RULES
    inspections = read_table(spark, data_dir, "inspections")
    businesses = materialize(programs.locate_businesses(inspections, rules.max_zoom))
    missing_geo = businesses.filter("geo IS NULL").selectExpr("id AS business_id")
    store.replace("unplaced_businesses", missing_geo)
    coordinate_exprs = [f"{LAT} AS latitude", f"{LON} AS longitude"]
    lists = Cut(businesses.filter("geo IS NOT NULL"), rules).lists.selectExpr(
        "id AS business_id", "geo", *coordinate_exprs, "quadkey", *CUT_COLUMNS
    )
    return store.replace("business_lists", lists)


def door_turfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size turfs by door count, so that each household counts once and stays on one list."""
    return cut_by_doors(read_points(spark, data_dir, "zip", "address"))


def survey_universe_turfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut get-out-the-vote turfs for regular voters who are declared or likely supporters."""
    knocks = read_table(spark, data_dir, "door_knocks")
    supporters = programs.likely_supporters(read_clean_targets(spark, data_dir), knocks)
    keyed_supporters = with_supplied_keys(
        supporters, read_table(spark, data_dir, "person_quadkeys")
    )
    universe = as_universe(keyed_supporters, carry=["answer"]).select(
        *POINT_COLUMNS, "answer"
    )
    return Cut(universe).lists.select("id", "geo", "answer", *CUT_COLUMNS)


@scratch_scope()
def ballot_chase_turfs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store separate lists for voters with unreturned ballots and with ballots that need curing."""
    updates = read_table(spark, data_dir, "ballot_updates")
    efforts = programs.ballot_efforts(read_points(spark, data_dir), updates)
    lists = Cut(efforts, TurfRules(cut_by=("effort",))).lists
    lists = lists.select("id", "effort", "status_at", "geo", *CUT_COLUMNS)
    return TableStore(spark, output).replace("ballot_lists", lists)


@scratch_scope()
def form_follow_up_turfs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest uploaded sign-up forms, then build and store follow-up lists."""
    store = TableStore(spark, output)
    accepted, _ = load_forms(store, read_table(spark, data_dir, "form_lines"))
    lists = Cut(form_universe(accepted)).lists
    lists = lists.selectExpr(
        "form_ref", "id AS line_id", "geo", "quadkey", *CUT_COLUMNS
    )
    return store.replace("follow_up_lists", lists)


@scratch_scope()
def returf_after_contacts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store lists for the next canvassing pass, excluding targets with a final contact outcome."""
    remaining = unfinished_targets(
        read_points(spark, data_dir), read_table(spark, data_dir, "door_knocks")
    )
    lists = Cut(remaining).lists.select("id", "geo", "attempts", *CUT_COLUMNS)
    return TableStore(spark, output).replace("next_pass_lists", lists)

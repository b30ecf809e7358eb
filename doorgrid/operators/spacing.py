"""Greedy selection of dense sites subject to a minimum spacing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from doorgrid.functions.tiles import tile_x, tile_y
from doorgrid.operators.radius import pairs_within
from doorgrid.operators.ranking import rank_turfs
from doorgrid.rules import DEFAULT_RULES
from doorgrid.sources.scratch import materialize_with_metrics

# A block is 2 ** 8 leaf tiles wide, so a task holds state for at most 65,536 sites at a time.
BLOCK_BITS = 8

_RESOLVED_SITES_SCHEMA = pa.schema(
    {
        "geo": pa.string(),
        "turf": pa.string(),
        "density": pa.int64(),
        "rivals": pa.list_(pa.string()),
        "accepted": pa.bool_(),
    }
)


def select_spaced_sites(
    sites: DataFrame,
    spacing_m: float,
    max_zoom: int = DEFAULT_RULES.max_zoom,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Accept each geo's sites, densest first, unless an accepted one is closer than ``spacing_m``.

    A site depends only on its ``rivals``, the higher-priority sites in range, whose count is
    bounded by the number of tiles in that range. Sites are partitioned into square blocks and
    resolved in priority order within each block. A site that depends on another block is deferred
    to the next iteration, which shifts the block boundaries.

    Args:
        sites: Materialized output of ``launch.candidate_sites``.

    Returns:
        The accepted sites, with their rank within the geo as ``pick``.
    """
    candidates = sites.selectExpr(
        "geo", "turf AS rival", "density AS rival_density", "lat", "lon"
    )
    is_higher_priority = (
        "rival_density > density OR rival_density = density AND rival < turf"
    )
    rivals = (
        pairs_within(sites, candidates, ["geo"], spacing_m)
        .where(f"distance_m < {spacing_m} AND ({is_higher_priority})")
        .groupBy("geo", "turf")
        .agg(F.expr("collect_list(rival) AS rivals"))
    )
    pending = sites.join(rivals, ["geo", "turf"], "left").selectExpr(
        "geo",
        "turf",
        "density",
        "coalesce(rivals, array()) AS rivals",
        "false AS blocked",
    )

    accepted_dfs = []
    for iteration in count():
        sorted_sites = (
            pending.withColumn("block", _block_key(max_zoom, block_bits, iteration))
            .repartition("block")
            .sortWithinPartitions("block", F.desc("density"), "turf")
        )
        decisions, metrics = materialize_with_metrics(
            sorted_sites.mapInArrow(
                _resolve_blocks, from_arrow_schema(_RESOLVED_SITES_SCHEMA)
            ),
            waiting="count_if(accepted IS NULL)",
        )
        accepted_dfs.append(
            decisions.where("accepted").select("geo", "turf", "density")
        )
        if not metrics["waiting"]:
            break
        pending = _propagate_block_decisions(decisions)
    ranked = rank_turfs(
        reduce(DataFrame.union, accepted_dfs), ["geo"], "density", max_zoom
    )
    return ranked.withColumnRenamed("rank", "pick")


def _block_key(max_zoom: int, block_bits: int, iteration: int) -> Column:
    """Build the (geo, column, row) block key, shifted by about 3/8 of a block per iteration."""
    corner_key = f"rpad(turf, {max_zoom}, '0')"
    offset = (iteration + 1) * (3 * 2**block_bits // 8 | 1)
    column, row = (
        F.shiftright(axis(corner_key) + offset, block_bits) for axis in (tile_x, tile_y)
    )
    return F.struct("geo", column, row)


def _resolve_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve each block's sites in order; ``accepted`` is null if it awaits an undecided rival."""
    current_block, decisions = None, {}
    for batch in batches:
        sites = batch.to_pylist()
        for site in sites:
            if site["block"] != current_block:
                current_block, decisions = site["block"], {}
            undecided = [rival for rival in site["rivals"] if rival not in decisions]
            if site["blocked"] or any(decisions.get(rival) for rival in site["rivals"]):
                decisions[site["turf"]], undecided = False, []
            elif not undecided:
                decisions[site["turf"]] = True
            site.update(rivals=undecided, accepted=decisions.get(site["turf"]))
        yield pa.RecordBatch.from_pylist(sites, _RESOLVED_SITES_SCHEMA)


def _propagate_block_decisions(decisions: DataFrame) -> DataFrame:
    """Return pending sites with resolved rivals removed, marked ``blocked`` if any was accepted."""
    rival_decisions = decisions.selectExpr(
        "geo", "turf AS rival", "accepted AS rival_accepted"
    )
    return (
        decisions.where("accepted IS NULL")
        .selectExpr("geo", "turf", "density", "explode(rivals) AS rival")
        .join(rival_decisions, ["geo", "rival"])
        .groupBy("geo", "turf", "density")
        .agg(
            F.expr("collect_list(if(rival_accepted IS NULL, rival, NULL)) AS rivals"),
            F.expr("count_if(rival_accepted) > 0 AS blocked"),
        )
    )

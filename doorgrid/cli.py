"""The command line: list the jobs, run one, or cut turfs with settings of one's own."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from doorgrid.columns import LAT, LON
from doorgrid.operators.universe import DEFAULT_FILTER
from doorgrid.plans.catalog import all_jobs
from doorgrid.plans.staged import (
    STAGES,
    THIRD_STAGE,
    CutInputs,
    GeocodedInputs,
    Inputs,
    run_stages,
)
from doorgrid.rules import DEFAULT_RULES, NUMERIC_SETTINGS, REPAIR_METHODS, TurfRules
from doorgrid.session import build_session
from doorgrid.sources.store import TableStore


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="doorgrid", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name and describe the jobs").set_defaults(
        act=_list_jobs
    )

    run = subparsers.add_parser("run", help="run a ready-made job")
    run.add_argument(
        "job", choices=all_jobs(), metavar="job", help="see the list command"
    )
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.add_argument(
        "--output", required=True, help="folder for the job's tables and its result"
    )
    run.set_defaults(act=_run_job)

    cut = subparsers.add_parser("cut", help="run or resume the three stages of a cut")
    cut.add_argument(
        "--targets", required=True, help="Parquet path, or table:<catalog name>"
    )
    cut.add_argument(
        "--keys", help="their tile keys; without, any table is keyed by position"
    )
    cut.add_argument("--id", default="id", help="without --keys: the id column")
    cut.add_argument(
        "--latitude", default=LAT, help="without --keys: the latitude column"
    )
    cut.add_argument(
        "--longitude", default=LON, help="without --keys: the longitude column"
    )
    cut.add_argument(
        "--changes", help="with --keys: additions and removals to apply first"
    )
    cut.add_argument("--output", required=True, help="folder for the stage tables")
    cut.add_argument(
        "--schema", help="catalog schema in which to show the stage tables as views"
    )
    cut.add_argument("--where", help="SQL condition: who is to be visited")
    cut.add_argument(
        "--geo", default="county", help="column whose boundaries turfs never cross"
    )
    for name in NUMERIC_SETTINGS:
        option = f"--{name.replace('_', '-')}"
        default = getattr(DEFAULT_RULES, name)
        arg_type = _parse_thresholds if name == "split_at" else int
        cut.add_argument(
            option, type=arg_type, default=default, help="default: %(default)s"
        )
    cut.add_argument("--repair", choices=REPAIR_METHODS, default=DEFAULT_RULES.repair)
    cut.add_argument(
        "--barrier", action="append", default=[], help="column a move must not change"
    )
    cut.add_argument(
        "--max-move-m", type=float, help="longest distance to a followed neighbor"
    )
    cut.add_argument(
        "--on-no-neighbor", choices=["unassign", "keep"], default="unassign"
    )
    cut.set_defaults(act=_cut)
    return parser


def _parse_thresholds(text: str) -> int | dict[int, int]:
    """Parse a single threshold (``20``) or per-zoom thresholds (``10=80,11=50``)."""
    if "=" not in text:
        return int(text)
    return dict(map(int, pair.split("=")) for pair in text.split(","))


def _build_inputs(options: argparse.Namespace) -> Inputs:
    if options.keys:
        predicate = options.where or DEFAULT_FILTER
        return CutInputs(
            options.targets, options.keys, options.changes, predicate, options.geo
        )
    if options.changes:
        raise ValueError("--changes needs --keys")
    columns = options.id, options.geo, options.latitude, options.longitude
    return GeocodedInputs(options.targets, *columns, where=options.where or "true")


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:29}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    store = TableStore(build_session(), options.output)
    job_kwargs = (
        {"output": options.output}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    table = f"{options.job}_result"
    store.replace(table, job(store.spark, options.data, **job_kwargs))
    print(store.data_folder(table))


def _cut(options: argparse.Namespace) -> None:
    rules = TurfRules(
        **{name: getattr(options, name) for name in NUMERIC_SETTINGS},
        barriers=tuple(options.barrier),
        max_move_m=options.max_move_m,
        on_no_neighbor=options.on_no_neighbor,
        repair=options.repair,
    )
    inputs = _build_inputs(options)
    store = TableStore(build_session(), options.output)
    run_stages(store, inputs, rules)
    if options.schema:
        for stage in STAGES:
            store.expose(stage, f"{options.schema}.{stage}")
    print(store.data_folder(THIRD_STAGE))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Subcommands that write a result print its output directory."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.act(options)
    except ValueError as exc:
        parser.error(str(exc))

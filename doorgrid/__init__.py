"""Density-adjusted walking turfs for door-to-door outreach, built on Spark."""

import sys

from pyspark import cloudpickle

from doorgrid.operators.cut import Cut
from doorgrid.operators.nearest import PointIndex
from doorgrid.operators.universe import build_universe
from doorgrid.rules import TurfRules
from doorgrid.session import build_session
from doorgrid.sources.store import TableStore

# Pickle the few functions that run in tasks by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Cut",
    "PointIndex",
    "TableStore",
    "TurfRules",
    "build_session",
    "build_universe",
]

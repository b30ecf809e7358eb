"""Aggregate door knocks and ballot reports into per-person contact and ballot status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terminal outcomes that need no follow-up visit.
FINISHING_OUTCOMES = ("talked", "refused", "moved")

# Postal ballot statuses in lifecycle order. The later status breaks ties between same-day reports.
BALLOT_STEPS = ("requested", "mailed", "returned", "rejected", "cured")


def contact_summary(knocks: DataFrame) -> DataFrame:
    """Aggregate knocks by id into ``attempts``, ``talked``, ``finished`` and last knock time."""
    deduplicated = knocks.select("knock_id", "id", "outcome", "knocked_at").distinct()
    return deduplicated.groupBy("id").agg(
        F.expr("count(*) AS attempts"),
        F.expr("count_if(outcome = 'talked') > 0 AS talked"),
        (F.count_if(F.col("outcome").isin(*FINISHING_OUTCOMES)) > 0).alias("finished"),
        F.expr("max(knocked_at) AS last_knocked_at"),
    )


def unfinished_targets(universe: DataFrame, knocks: DataFrame) -> DataFrame:
    """Return the targets that still need a visit, with their number of ``attempts`` so far."""
    joined = universe.join(contact_summary(knocks), "id", "left").filter(
        "finished IS NOT TRUE"
    )
    return joined.selectExpr(*universe.columns, "coalesce(attempts, 0) AS attempts")


def latest_answers(knocks: DataFrame) -> DataFrame:
    """Return each id's latest ``answer``, from 1 (opposed) to 5 (supportive), and its timestamp."""
    latest = F.expr("max(struct(knocked_at, knock_id, survey_answer)) AS knock")
    answered = knocks.filter("survey_answer BETWEEN 1 AND 5").groupBy("id").agg(latest)
    return answered.selectExpr(
        "id", "knock.survey_answer AS answer", "knock.knocked_at AS answered_at"
    )


def current_ballots(updates: DataFrame, by: Sequence[str] = ("id",)) -> DataFrame:
    """Return each person's latest ``ballot_status`` and ``status_at``. Supports streaming input."""
    step = F.array_position(F.lit(list(BALLOT_STEPS)), F.col("ballot_status"))
    latest = F.expr("max(struct(status_at, step, ballot_status)) AS report")
    reports = (
        updates.withColumn("step", step).filter("step > 0").groupBy(*by).agg(latest)
    )
    return reports.select(*by, "report.ballot_status", "report.status_at")


def turf_progress(members: DataFrame, turfs: DataFrame, knocks: DataFrame) -> DataFrame:
    """Summarize knock activity and remaining members for each numbered turf."""
    totals = (
        members.join(contact_summary(knocks), "id", "left")
        .groupBy("geo", "turf")
        .agg(
            F.expr("coalesce(sum(attempts), 0) AS knocks"),
            F.expr("count(attempts) AS attempted"),
            F.expr("count_if(talked) AS talked"),
            F.expr("count_if(finished IS NOT TRUE) AS remaining"),
            F.expr("max(last_knocked_at) AS last_knocked_at"),
        )
    )
    return turfs.select("geo", "turf", "list_label", "n").join(totals, ["geo", "turf"])

"""Jobs that train models on past door knocks and save each with its holdout evaluation metrics."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from doorgrid.models import scoring
from doorgrid.plans.inputs import read_clean_targets
from doorgrid.sources.scratch import materialize, scratch_scope
from doorgrid.sources.store import TableStore
from doorgrid.sources.tables import read_table

# Knocks before this timestamp are used for training; the rest are held out for evaluation.
CUTOFF = datetime(2025, 10, 13, tzinfo=timezone.utc)


@scratch_scope()
def contact_chance_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train a contact probability model and score the knocks at or after ``cutoff``."""
    store = TableStore(spark, output)
    targets = read_clean_targets(spark, data_dir)
    knocks = read_table(spark, data_dir, "door_knocks")
    examples = materialize(scoring.knock_examples(targets, knocks, cutoff))

    training = examples.filter("before_cutoff")
    model = scoring.fit_classifier(training, scoring.KNOCK_FEATURES, "answered")
    store.export("contact_model", model.save)

    scored = scoring.with_probability(model, examples.filter("NOT before_cutoff"))
    predictions = store.replace(
        "contact_chances", scored.select("knock_id", "id", "answered", "chance")
    )
    store.replace(
        "contact_model_quality", scoring.quality_report(model, predictions, "answered")
    )
    return predictions


@scratch_scope()
def support_score_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train a support model on canvass survey responses and persist a score for every target."""
    store = TableStore(spark, output)
    targets = read_clean_targets(spark, data_dir)
    knocks = read_table(spark, data_dir, "door_knocks")
    examples = materialize(scoring.supporter_examples(targets, knocks, cutoff))

    training = examples.filter("subset = 'train'")
    model = scoring.fit_classifier(training, scoring.PERSON_FEATURES, "supporter")
    store.export("support_model", model.save)

    scored = scoring.with_probability(model, examples)
    scores = store.replace(
        "support_scores",
        scored.selectExpr("id", "subset", "supporter", "100 * chance AS score"),
    )
    holdout = scores.filter("subset = 'test'").selectExpr(
        "supporter", "score / 100 AS chance"
    )
    store.replace(
        "support_model_quality", scoring.quality_report(model, holdout, "supporter")
    )
    return scores

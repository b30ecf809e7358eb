"""Logistic regression models that predict contact and support from target attributes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorgrid.functions.calendar import utc_day, utc_hour
from doorgrid.operators.contacts import latest_answers
from doorgrid.sources.scratch import materialize

ANSWERED_OUTCOMES = ("talked", "refused")
UNANSWERED_OUTCOMES = ("not_home", "moved", "no_access")

PERSON_FEATURES = ("age", "age_unknown", "elections", "in_flat", "county", "city")
KNOCK_FEATURES = (*PERSON_FEATURES, "hour", "weekday")

# L2 regularization strength, expressed as a number of examples. It shrinks towns with few knocks
# toward the mean and has less effect as the training set grows.
PRIOR_STRENGTH = 8.0
HASHED_FEATURES = 2**16
# Convergence tolerance on the relative loss decrease per iteration; the only stopping criterion.
TOLERANCE = 1e-6
_NO_LIMIT = 2**31 - 1
# Every iteration launches new tasks, so scheduling overhead dominates for smaller partitions.
EXAMPLES_PER_TASK = 50_000


def _person_features(year: int) -> dict[str, Column]:
    """Build person features, scaling numeric ones to roughly unit variance with 0 for missing.

    Birth year 1900 is a sentinel for unknown.
    """
    has_birth_year = f"coalesce(birth_year BETWEEN 1901 AND {year}, false)"
    elections = "array_size(array_distinct(array_compact(vote_history)))"
    return {
        "age": F.expr(f"if({has_birth_year}, ({year} - birth_year - 50) / 15, 0D)"),
        "age_unknown": F.expr(f"NOT {has_birth_year}"),
        "elections": F.expr(
            f"if(vote_history IS NULL, 0D, (least({elections}, 12) - 3) / 2)"
        ),
        "in_flat": F.col("address").rlike(r"(?i)\b(apt|apartment|unit|flat|suite)\b"),
    }


def knock_examples(
    targets: DataFrame, knocks: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return ``answered``, features and ``before_cutoff`` for each knock with a known outcome."""
    labeled = knocks.filter(
        F.col("outcome").isin(*ANSWERED_OUTCOMES, *UNANSWERED_OUTCOMES)
    )
    deduplicated = labeled.select("knock_id", "id", "knocked_at", "outcome").distinct()
    derived = {
        "answered": F.col("outcome").isin(*ANSWERED_OUTCOMES),
        "before_cutoff": F.col("knocked_at") < F.lit(cutoff),
        "hour": utc_hour("knocked_at").cast("string"),
        "weekday": F.weekday(utc_day("knocked_at")).cast("string"),
    }
    # Joining to a materialized table lets Spark split partitions skewed by people with many knocks.
    people = targets.withColumns(_person_features(cutoff.year)).select(
        "id", *PERSON_FEATURES
    )
    examples = deduplicated.join(materialize(people), "id").withColumns(derived)
    return examples.select(
        "knock_id", "id", "answered", "before_cutoff", *KNOCK_FEATURES
    )


def supporter_examples(
    targets: DataFrame, knocks: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each target's features, ``subset`` and ``supporter`` label from its latest answer."""
    subset = (
        F.when(F.isnull("answer"), "unlabeled")
        .when(F.col("answered_at") < F.lit(cutoff), "train")
        .otherwise("test")
    )
    derived = {
        "subset": subset,
        "supporter": F.expr("answer >= 4"),
        **_person_features(cutoff.year),
    }
    examples = targets.join(latest_answers(knocks), "id", "left").withColumns(derived)
    return examples.select("id", "subset", "supporter", *PERSON_FEATURES)


def fit_classifier(
    train_df: DataFrame, features: Sequence[str], label: str
) -> PipelineModel:
    """Fit a logistic regression on a boolean label. Feature hashing avoids a string vocabulary.

    One featureless example of each class is added (Laplace smoothing), which keeps the model
    defined when the training set is empty or has only one class.
    """
    prior = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    examples = train_df.selectExpr(*features, f"double({label}) AS label")
    examples = examples.unionByName(prior, allowMissingColumns=True)
    count = examples.count()
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        regParam=PRIOR_STRENGTH / count,
        standardization=False,
        tol=TOLERANCE,
        maxIter=_NO_LIMIT,
    )
    num_partitions = count // EXAMPLES_PER_TASK + 1
    return Pipeline(stages=[hasher, regression]).fit(examples.coalesce(num_partitions))


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``chance``, the predicted probability from 0 to 1."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias("chance"))


def quality_report(model: PipelineModel, test_df: DataFrame, label: str) -> DataFrame:
    """Report a newly fitted model's iterations, calibration, Brier score and ROC AUC in one row."""
    scored = test_df.selectExpr("chance", f"double({label}) AS label")
    summary = scored.selectExpr(
        f"{model.stages[-1].summary.totalIterations} AS iterations",
        "count(*) AS examples",
        "avg(label) AS observed_share",
        "avg(chance) AS mean_chance",
        "avg(pow(chance - label, 2)) AS brier_score",
    )
    has_both_classes = 0 < (summary.first()["observed_share"] or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="chance")
    auc = evaluator.evaluate(scored) if has_both_classes else None
    return summary.withColumn("area_under_roc", F.lit(auc).cast("double"))

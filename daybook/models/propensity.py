"""Predict each recently active user's probability of returning or purchasing within a week."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.frames import last_day
from daybook.operators.audience import user_days
from daybook.sources.files import HadoopFileSystem
from daybook.sources.scratch import materialize

HISTORY_DAYS = 28
OUTCOME_DAYS = 7

# Default number of weekly snapshots before the cutoff to train on.
TRAINING_WEEKS = 4

# SQL expressions over the output of `build_snapshots`. Rates are smoothed for users with few events.
FEATURES = {
    "active_days": "ln(active_days)",
    "idle_share": f"ln(1 - active_days / {HISTORY_DAYS + 1})",
    "recent_days": "ln(0.1 + recent_days)",
    "idle_days": "ln(1 + idle_days)",
    "days_known": "ln(1 + days_known)",
    "events_per_day": "ln(events / active_days)",
    "click_rate": "ln((clicks + 3) / (events + 10))",
    "purchases": "ln(1 + purchases)",
    "purchase_rate": "ln((purchases + 0.5) / (events + 10))",
}


@dataclass(frozen=True)
class Outcome:
    """Prediction target: whether a ``user_days`` column is positive on any day of the next week."""

    name: str
    column: str


RETURN = Outcome("came_back", "total_events")
PURCHASE = Outcome("purchased", "purchase_events")


@dataclass(frozen=True)
class PropensityModel:
    """A logistic regression over ``FEATURES``, evaluated as a native column expression."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the outcome probability for each row of :func:`build_snapshots`."""
        terms = (
            F.expr(FEATURES[name]) * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        HadoopFileSystem(spark, path).publish_text(
            path, json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved model."""
        return cls(**json.loads(HadoopFileSystem(spark, path).read_text(path)))


def build_snapshots(
    activity: DataFrame, outcome: Outcome, cutoffs: Sequence[date]
) -> DataFrame:
    """Return four-week activity aggregates and the label per cutoff and user active in that window.

    ``activity`` is the output of ``user_days``. Days after a cutoff affect only the label column.
    """
    start_date = min(cutoffs) - timedelta(HISTORY_DAYS - 1)
    end_date = max(cutoffs) + timedelta(OUTCOME_DAYS)
    age = F.col("age")

    def mask_future(value: Column) -> Column:
        return F.when(age >= 0, value)

    return (
        activity.filter(F.col("dt").between(start_date, end_date))
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .withColumn("age", F.datediff("cutoff", "dt"))
        .filter(age.between(-OUTCOME_DAYS, HISTORY_DAYS - 1))
        .groupBy("cutoff", "user_id")
        .agg(
            F.count(mask_future(age)).alias("active_days"),
            F.sum(mask_future(F.exp(-age / OUTCOME_DAYS))).alias("recent_days"),
            F.min(mask_future(age)).alias("idle_days"),
            F.max(mask_future(age)).alias("days_known"),
            F.sum(mask_future(F.col("total_events"))).alias("events"),
            F.sum(mask_future(F.col("click_events"))).alias("clicks"),
            F.sum(mask_future(F.col("purchase_events"))).alias("purchases"),
            F.bool_or((age < 0) & (F.col(outcome.column) > 0)).alias(outcome.name),
        )
        .filter(F.col("active_days") > 0)
    )


def train(
    activity: DataFrame, outcome: Outcome, cutoff: date, weeks: int = TRAINING_WEEKS
) -> PropensityModel:
    """Train on the last ``weeks`` weekly snapshots whose outcome windows end by ``cutoff``."""
    training_cutoffs = [
        cutoff - timedelta(OUTCOME_DAYS * week) for week in range(1, weeks + 1)
    ]
    examples = build_snapshots(activity, outcome, training_cutoffs).select(
        F.array(*map(F.expr, FEATURES.values())).alias("features"),
        F.col(outcome.name).cast("int").alias("label"),
    )
    examples = materialize(examples, "examples")
    num_examples, num_positive = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positive in (0, num_examples):
        return PropensityModel(
            math.log((num_positive + 1) / (num_examples - num_positive + 1)), {}
        )
    # The L2 penalty is a standard normal prior on each scaled weight, so it weakens as data grows.
    estimator = LogisticRegression(regParam=1 / num_examples, maxIter=25, tol=1e-4)
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    weights = dict(zip(FEATURES, model.coefficients.toArray().tolist(), strict=True))
    return PropensityModel(model.intercept, weights)


def backtest(
    events: DataFrame, outcome: Outcome, model_path: str, weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Train with the last week held out, save the model, and return scores with that week's labels."""
    spark = events.sparkSession
    cutoff = (last_day(events) or date.today()) - timedelta(OUTCOME_DAYS)
    activity = user_days(events)
    train(activity, outcome, cutoff, weeks).save(spark, model_path)
    score = PropensityModel.load(spark, model_path).score().alias("score")
    return build_snapshots(activity, outcome, [cutoff]).select(
        "user_id", outcome.name, score
    )

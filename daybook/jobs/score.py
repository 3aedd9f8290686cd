"""Score users from the lake's user-day table with a saved model."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.jobs.audit import Days, MissingInputError
from daybook.jobs.derive import DerivedTables
from daybook.models.propensity import (
    TRAINING_WEEKS,
    Outcome,
    PropensityModel,
    build_snapshots,
    train,
)
from daybook.schemas import DATE, DOUBLE, LONG, schema
from daybook.sources.days import DayStore, parse_days
from daybook.sources.files import HadoopFileSystem
from daybook.sources.lake import Lake
from daybook.sources.layout import rebalance_by_day

SCORE = schema(dt=DATE, user_id=LONG, score=DOUBLE)


def score_days(
    lake: Lake,
    outcome: Outcome,
    days: Days,
    retrain: bool = False,
    training_weeks: int = TRAINING_WEEKS,
) -> DayStore:
    """Write each recently active user's probability of the outcome in the week after each day.

    Models are saved by training cutoff date. Scoring uses the latest model whose cutoff is on or
    before the earliest of ``days``. A new model is trained on the ``training_weeks`` up to that day
    if none exists, or if ``retrain`` is set and the latest cutoff is earlier. Returns the scores
    table.
    """
    days = parse_days(days)
    user_days = DerivedTables(lake).user_days
    if missing_days := days - user_days.complete_days(days):
        raise MissingInputError("score", missing_days)
    table = lake.table(f"scores/{outcome.name}", SCORE)
    if days:
        activity_df = user_days.read()
        model_dir = f"{lake.root}/models/{outcome.name}"
        model = _load_or_train_model(
            activity_df, outcome, model_dir, min(days), retrain, training_weeks
        )
        scores_df = build_snapshots(activity_df, outcome, sorted(days)).withColumns(
            {"dt": F.col("cutoff"), "score": model.score()}
        )
        table.overwrite(rebalance_by_day(scores_df), days)
    return table


def _load_or_train_model(
    activity_df: DataFrame,
    outcome: Outcome,
    model_dir: str,
    cutoff: date,
    retrain: bool,
    training_weeks: int,
) -> PropensityModel:
    spark = activity_df.sparkSession
    cutoff_file = f"{cutoff.isoformat()}.json"
    saved_files = [
        name
        for name in HadoopFileSystem(spark, model_dir).names(model_dir)
        if name.endswith(".json")
    ]
    model_file = (
        cutoff_file
        if retrain
        else max((n for n in saved_files if n <= cutoff_file), default=cutoff_file)
    )
    if model_file not in saved_files:
        train(activity_df, outcome, cutoff, training_weeks).save(
            spark, f"{model_dir}/{model_file}"
        )
    return PropensityModel.load(spark, f"{model_dir}/{model_file}")

"""Metric forecasting, user behavior prediction and segmentation."""

from pyspark.sql import DataFrame, SparkSession

from daybook.models import next_type, propensity
from daybook.models.forecast import forecast_totals
from daybook.models.segments import segment_users
from daybook.models.user_states import project_states
from daybook.operators.metrics import daily_totals
from daybook.sources.dataset import load
from daybook.sources.scratch import create_scratch_dir


def forecast_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast event counts and DAU for the next two weeks using trend and weekly seasonality."""
    return forecast_totals(daily_totals(load(spark, data_dir, "curated_store")))


def user_state_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project active, recent, lapsed and dormant users four weeks ahead from past transitions."""
    return project_states(load(spark, data_dir, "curated_store"))


def predict_user_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recently active users' return probabilities against final-week outcomes."""
    model_path = f"{create_scratch_dir(spark, 'model')}/return.json"
    events_df = load(spark, data_dir, "curated_store")
    return propensity.backtest(events_df, propensity.RETURN, model_path)


def predict_user_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recently active users' purchase probabilities against final-week outcomes."""
    model_path = f"{create_scratch_dir(spark, 'model')}/purchase.json"
    events_df = load(spark, data_dir, "curated_store")
    return propensity.backtest(events_df, propensity.PURCHASE, model_path)


def predict_next_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict type probabilities for each event in the final week from the user's prior events."""
    return next_type.backtest(load(spark, data_dir, "curated_store"))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of four segments by activity level and event type mix."""
    return segment_users(load(spark, data_dir, "curated_store"))

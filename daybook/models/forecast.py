"""Forecast daily metrics using a shared linear trend and a per-weekday intercept."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.metrics import unpivot_totals


def forecast_totals(totals: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast each metric by least squares for ``horizon`` days after its last observation.

    With per-weekday intercepts the fit has a closed form: the slope is the pooled within-weekday
    covariance divided by the pooled variance, and each weekday's line passes through its own means.
    The forecast is null for unobserved weekdays, or if no weekday was observed at least twice.
    """
    epoch_day = F.unix_date("dt")
    weekday_stats_df = (
        unpivot_totals(totals)
        .groupBy("metric", F.weekday("dt").alias("weekday"))
        .agg(
            F.struct(
                F.avg(epoch_day).alias("day"), F.avg("metric_value").alias("value")
            ).alias("mean"),
            F.regr_sxy("metric_value", epoch_day).alias("co_moment"),
            F.regr_sxx("metric_value", epoch_day).alias("day_moment"),
            F.max("dt").alias("last_day"),
        )
    )
    trends_df = weekday_stats_df.groupBy("metric").agg(
        F.try_divide(F.sum("co_moment"), F.sum("day_moment")).alias("slope"),
        F.map_from_entries(F.collect_list(F.struct("weekday", "mean"))).alias("means"),
        F.max("last_day").alias("last_day"),
    )
    weekday_mean = F.try_element_at("means", F.weekday("dt"))
    forecast = weekday_mean["value"] + F.col("slope") * (
        epoch_day - weekday_mean["day"]
    )
    return (
        trends_df.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("dt", F.date_add("last_day", "ahead"))
        .select("dt", "metric", forecast.alias("forecast"))
    )

"""Forecast, churn and segmentation jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.operators import models, revenue
from venue_analytics.plans.visits import clean
from venue_analytics.sources.tables import Tables

FORECAST_START = dt.date(2025, 12, 1)
FORECAST_END = dt.date(2025, 12, 31)
ACTIVE_BEFORE = dt.date(2025, 11, 1)
CHURN_CUTOFF = dt.date(2025, 7, 1)


def visit_forecast(spark: SparkSession, folder: str) -> DataFrame:
    visits = clean(Tables(spark, folder)).visits
    daily = (visits.where(F.col("dt_entry") < F.lit(FORECAST_START).cast("timestamp_ntz"))
             .groupBy(F.col("id_club").alias("club_id"), F.to_date("dt_entry").alias("date"))
             .agg(F.count(F.lit(1)).alias("y")))
    return models.seasonal_median_forecast(daily, FORECAST_START, FORECAST_END, ACTIVE_BEFORE)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lines = revenue.sale_line_categories(t.sale_docs, t.tenant_rules)
    daily = (lines.where(F.col("sale_date") < F.lit(FORECAST_START))
             .groupBy("club_id", F.col("sale_date").alias("date"))
             .agg(F.sum("amount").alias("y")))
    return models.seasonal_median_forecast(daily, FORECAST_START, FORECAST_END, ACTIVE_BEFORE)


def churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Churn probability of regular clients; ids ending in 0, 1 or 2 are kept out of training."""
    t = Tables(spark, folder)
    held_out = F.substring(F.col("client_id"), -1, 1).isin("0", "1", "2")
    return models.churn_scores(clean(t).visits, t.sale_docs, CHURN_CUTOFF, ~held_out)


def client_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return models.client_segments(clean(t).visits, t.sale_docs)
